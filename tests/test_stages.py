"""Ingest, labelling, text and TF-IDF stages on small hand-built inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from burstline.config import FORUM_LABELS, TWEET_LABELS
from burstline.functions import text as T
from burstline.operators import forum, games, tweets


def ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def test_recent_labels_bounds(spark):
    plays = spark.createDataFrame(
        [("g", "Goal", ts(1000), True, False)],
        "game_id string, event_name string, event_datetime timestamp, is_scoring_event boolean, is_penalty_event boolean",
    )
    posts = spark.createDataFrame([("g", ts(t)) for t in (1000, 1001, 1029, 1030, 1059, 1060)],
                                  "game_id string, created_utc timestamp")
    f = [r.recent_goal for r in forum.label_recent(posts, plays, FORUM_LABELS).orderBy("created_utc").collect()]
    t = [r.recent_goal for r in forum.label_recent(posts, plays, TWEET_LABELS).orderBy("created_utc").collect()]
    assert f == [0, 1, 1, 1, 1, 0]
    assert t == [0, 1, 1, 0, 0, 0]


def test_inner_labels_drop_games_without_plays(spark):
    plays = spark.createDataFrame([("g", "Shot", ts(1000), False, False)],
                                  "game_id string, event_name string, event_datetime timestamp, "
                                  "is_scoring_event boolean, is_penalty_event boolean")
    posts = spark.createDataFrame([("g", ts(1001))], "game_id string, created_utc timestamp")
    assert forum.label_recent(posts, plays, FORUM_LABELS).count() == 0
    assert forum.label_recent(posts, plays, TWEET_LABELS).count() == 1


def test_local_time_zones(spark):
    rows = [(1, f"2021-10-12 17:00:00 {z}", "2021-10-12", "17:00:00", f"x_{z}_2021020001.json") for z in ("PDT", "PST", "EST")]
    df = spark.createDataFrame(rows, "id long, created_at string, date string, time string, source_file string")
    got = {r.created_at[-3:]: r.created_utc for r in tweets.tweets_utc(df).collect()}
    assert got == {"PDT": dt.datetime(2021, 10, 13, 0, 0), "PST": dt.datetime(2021, 10, 13, 1, 0)}
    assert [r.g for r in df.select(tweets.file_game_id().alias("g")).collect()] == ["2021020001"] * 3


def test_title_team_and_repair(spark):
    # Made-up thread titles for the test.
    df = spark.createDataFrame([
        ("Game Thread: Montréal Canadiens (1-2-3) at St. Louis Blues (3-2-1) - 02 Mar 2021",),
        ("Game Thread: Team A @ Team B",),
    ], "title string")
    got = [r.t for r in df.select(T.title_first_team("title").alias("t")).collect()]
    assert got == ["Montral Canadiens", "Team A  Team B"]


def test_tombstones(spark):
    df = spark.createDataFrame([(None,), ("",), ("[removed]",), ("[deleted]",), ("ok",)], "selftext string")
    assert sorted(r.selftext for r in forum.drop_tombstones(df).collect()) == ["", "ok"]


def test_linescore_drops_unfinished(spark):
    from burstline.schemas import LINESCORES
    rows = [
        ("1", None, {"home": {"team": {"id": 1, "name": "A"}}, "away": {"team": {"id": 2, "name": "B"}}},
         [{"startTime": "2021-01-01T00:00:00Z", "endTime": "2021-01-01T01:00:00Z"}]),
        ("2", None, {"home": {"team": {"id": 1, "name": "A"}}, "away": {"team": {"id": 2, "name": "B"}}}, []),
        ("3", None, {"home": {"team": {"id": 1, "name": "A"}}, "away": {"team": {"id": 2, "name": "B"}}},
         [{"startTime": "2021-01-01T00:00:00Z", "endTime": None}]),
        ("4", 2, None, None),
    ]
    df = spark.createDataFrame(rows, LINESCORES)
    assert [r.game_id for r in games.games_from_linescores(df).collect()] == ["1"]
    audit = {r.game_id: r.status for r in games.linescore_audit(df).collect()}
    assert audit == {"1": "ok", "2": "no_periods", "3": "in_progress", "4": "not_found"}


def test_play_flags(spark):
    from burstline.schemas import LIVEFEEDS
    plays = [{"result": {"event": e}, "about": {"dateTime": "2021-01-01T00:00:0%dZ" % i}}
             for i, e in enumerate(("Faceoff", "Goal", "Penalty"))]
    doc = (7, {"datetime": {"dateTime": "2021-01-01T00:00:00Z"}, "teams": {"home": {"name": "A b"}, "away": {"name": "C"}}},
           {"plays": {"scoringPlays": [1], "penaltyPlays": [2], "allPlays": plays}})
    df = spark.createDataFrame([doc], LIVEFEEDS)
    got = [(r.event_index, r.is_scoring_event, r.is_penalty_event, r.team_summary)
           for r in games.plays_from_livefeeds(df).orderBy("event_index").collect()]
    assert got == [(0, False, False, "A-b_v_C"), (1, True, False, "A-b_v_C"), (2, False, True, "A-b_v_C")]


def test_tokens_keep_order_and_repeats(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("GOAL!! goal, Édouard's 2nd_try 🔥",), (None,)], "body string")
    got = [r.t for r in df.select(T.word_tokens("body", ["s"]).alias("t")).collect()]
    assert got == [["goal", "goal", "édouard", "2nd_try"], []]
    letters = [r.t for r in df.select(T.letter_tokens("body").alias("t")).collect()]
    assert letters[0] == ["goal", "goal", "édouard", "s", "nd", "try"]


def test_team_document(spark, tmp_path):
    import json

    from burstline.sources.readers import read_team_document
    doc = {"teams": [{"id": 1, "name": "Alpha Ones", "teamName": "Ones", "abbreviation": "ALP"},
                     {"id": 2, "name": "Beta Twos", "teamName": "Twos", "abbreviation": "BET"}]}
    (tmp_path / "teams.json").write_text(json.dumps(doc, indent=2))
    rows = sorted(tuple(r) for r in read_team_document(spark, str(tmp_path)).collect())
    assert rows == [(1, "Alpha Ones", "Ones", "ALP"), (2, "Beta Twos", "Twos", "BET")]


def test_optional_thread_rules(spark):
    from burstline.schemas import SUBMISSIONS
    base = {c.name: None for c in SUBMISSIONS.fields}

    def sub(**kw):
        row = {**base, "selftext": "", "num_comments": 5, "author": "bot", "link_flair_text": "GDT"}
        row.update(kw)
        return tuple(row[c.name] for c in SUBMISSIONS.fields)

    # Made-up thread titles and channel names for the test.
    subs = spark.createDataFrame([
        sub(id="1", subreddit="a", title="GDT: x"),
        sub(id="2", subreddit="a", title="GDT: x Lottery"),
        sub(id="3", subreddit="b", title="GDT: y", author="modsbot", num_comments=0),
        sub(id="4", subreddit="b", title="GDT: y", author="modsbot", selftext="[deleted]"),
        sub(id="5", subreddit="b", title="GDT: y", author="other"),
    ], SUBMISSIONS)
    channels = spark.createDataFrame([
        ("a", 1, 0, ["GDT:"], None, ["Lottery"], None, None, None),
        ("b", 2, 0, ["GDT:"], None, None, ["mods"], 1, True),
    ], "channel string, team_id long, day_shift_seconds long, thread_prefixes array<string>, "
       "thread_flairs array<string>, title_excludes array<string>, author_prefixes array<string>, "
       "min_comments long, skip_text_check boolean")
    assert sorted(r.id for r in forum.game_threads(subs, channels).collect()) == ["1", "4"]


def test_post_anchored_windows(spark):
    from burstline.operators import detect
    posts = spark.createDataFrame([("g", ts(1001))], "game_id string, created_utc timestamp")
    for c, t in [("body", "string"), ("home_team_name", "string"), ("away_team_name", "string"),
                 ("subreddit", "string"), ("comment_id", "string"), ("recent_goal", "int"),
                 ("recent_penalty", "int"), ("gname", "string"), ("date", "date")]:
        posts = posts.withColumn(c, F.lit(None).cast(t))
    grid = sorted(r.in_window_starting_at for r in detect.windowed_posts(posts, 60, 5).collect())
    anchored = sorted(r.in_window_starting_at for r in detect.windowed_posts(posts, 60, 5, "post").collect())
    assert grid == list(range(945, 1001, 5)) and anchored == list(range(941, 1002, 5))
