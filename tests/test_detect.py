"""Burst detection, clustering and scoring on small hand-built inputs, including boundary cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from burstline.config import DetectorConfig
from burstline.operators import detect, evaluate

BASE = 1_600_000_000


def posts_at(spark, offsets, game="g1", body="x"):
    rows = [(game, body, dt.datetime.fromtimestamp(BASE + o, dt.timezone.utc).replace(tzinfo=None)) for o in offsets]
    return spark.createDataFrame(rows, "game_id string, body string, created_utc timestamp")


def windows(spark, offsets):
    secs = detect.post_seconds(posts_at(spark, offsets))
    return {(r.window_start - BASE): (r.valid_window_size, r.mid_window - BASE)
            for r in detect.burst_windows(secs).collect()}


def brute_force(offsets, sizes=(6, 10, 20, 30, 60)):
    out = {}
    starts = {s for t in offsets for s in range(t - 60, t + 1)}
    for s in starts:
        for z in sizes:
            h = z // 2
            left = sum(1 for t in offsets if s <= t < s + h)
            right = sum(1 for t in offsets if s + h <= t < s + z)
            if left + right >= z and left < right:
                out[s] = (z, s + h)
                break
    return out


@pytest.mark.parametrize("offsets,size", [
    ([0, 1, 3, 3, 4, 5], 6),
    ([0, 1, 2, 3, 4, 5], None),
    ([3, 4, 5, 5, 5], None),
    ([0, 1, 2, 5, 6, 7, 8, 9, 9, 9], 10),
    ([30] * 60, 60),
    ([60] * 60, None),
])
def test_window_at_start_zero(spark, offsets, size):
    got = windows(spark, offsets).get(0)
    assert (got[0] if got else None) == size


def test_burst_windows_match_brute_force(spark):
    rng = random.Random(7)
    for _ in range(3):
        offsets = sorted(rng.choice(range(0, 300)) for _ in range(rng.randint(20, 200)))
        offsets += [150] * rng.randint(0, 40)
        assert windows(spark, offsets) == brute_force(offsets)


def test_starts_are_only_listed_where_enough_posts_follow(spark):
    quiet, busy = [1000 * i for i in range(50)], [90_000] * 6
    starts = detect.candidate_starts(detect.post_seconds(posts_at(spark, quiet + busy)), DetectorConfig())
    assert sorted(r.s - BASE for r in starts.collect()) == quiet + list(range(89_995, 90_001))


def test_windowed_posts_closed_window(spark):
    w = detect.windowed_posts(posts_at(spark, [1000]).withColumns({
        c: F.lit(None).cast(t) for c, t in [("home_team_name", "string"), ("away_team_name", "string"),
                                            ("subreddit", "string"), ("comment_id", "string"),
                                            ("recent_goal", "int"), ("recent_penalty", "int"),
                                            ("gname", "string"), ("date", "date")]}))
    starts = sorted(r.in_window_starting_at - BASE for r in w.collect())
    assert starts == list(range(940, 1001))


def test_burst_posts_marks_midpoint(spark):
    p = posts_at(spark, [0, 1, 3, 3, 4, 5])
    b = detect.burst_windows(detect.post_seconds(p))
    bp = detect.burst_posts(p, b.where(F.col("window_start") == BASE)).collect()
    assert len(bp) == 6
    assert sorted(r.created_unix - BASE for r in bp if r.is_useful) == [3, 3]


def cands(spark, mids, game="g1"):
    return spark.createDataFrame([(game, m) for m in mids], "game_id string, mid_window long")


@pytest.mark.parametrize("mids,default,keep", [
    ([100], [100], [100]),
    ([100, 159], [129], [129]),
    ([100, 160], [100], [100, 160]),
    ([0, 50, 100, 300], [50], [50, 300]),
    ([0, 200, 210], [0, 205], [0, 205]),
])
def test_cluster_predictions(spark, mids, default, keep):
    got = sorted(r.goal_time for r in detect.cluster_predictions(cands(spark, mids)).collect())
    got_keep = sorted(r.goal_time for r in detect.cluster_predictions(cands(spark, mids), keep_last=True).collect())
    assert got == default and got_keep == keep


def goals_df(spark, times):
    rows = [("g1", t, i) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "game_id string, g long, event_index int")
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("game_id").orderBy("g", "event_index")))


@pytest.mark.parametrize("preds,goals,precision,recall_first,recall_any", [
    ([1000], [1180], 1.0, 1.0, 1.0),
    ([1000], [1181], 0.0, 0.0, 0.0),
    ([1000], [900, 1100], 1.0, 0.5, 1.0),
    ([1000, 1070], [950, 1100], 1.0, 0.5, 1.0),
])
def test_scores(spark, preds, goals, precision, recall_first, recall_any):
    p = spark.createDataFrame([("g1", x) for x in preds], "game_id string, goal_time long")
    first = evaluate.score_predictions(p, goals_df(spark, goals)).collect()[0]
    anyc = evaluate.score_predictions(p, goals_df(spark, goals), credit="any").collect()[0]
    assert (first.precision, first.recall, anyc.recall) == (precision, recall_first, recall_any)


def test_game_without_prediction_is_left_out(spark):
    p = spark.createDataFrame([("g2", 5)], "game_id string, goal_time long")
    assert evaluate.score_predictions(p, goals_df(spark, [1000])).count() == 0
    rows = {r.game_id: r for r in evaluate.score_predictions(p, goals_df(spark, [1000]), include_empty=True).collect()}
    assert rows["g1"].recall == 0.0 and rows["g1"].precision is None
    assert rows["g2"].precision == 0.0 and rows["g2"].recall is None


def test_vote_threshold_is_strict(spark):
    cfg = DetectorConfig(sizes=(60,), rate=0.05)
    secs = spark.createDataFrame([("g1", 130, 5, 1), ("g2", 130, 4, 1)],
                                 "game_id string, t long, n long, hits_goal long")
    votes = detect.vote(secs, "hits_goal", (60,), cfg)
    assert {(r.game_id, r.mid_window, r.n_posts, r.n_hits) for r in votes.collect()} == {("g1", 130, 5, 1), ("g2", 130, 4, 1)}
    assert [r.game_id for r in detect.candidate_events(votes, 0.2).collect()] == ["g2"]


def test_vote_counts_the_posts_around_the_midpoint(spark):
    cfg = DetectorConfig(sizes=(60,), rate=0.05, buffer=3)
    secs = spark.createDataFrame([("g1", 127, 9, 9), ("g1", 128, 2, 0), ("g1", 130, 3, 1), ("g1", 132, 4, 2), ("g1", 133, 9, 9)],
                                 "game_id string, t long, n long, hits_goal long")
    at = {r.mid_window: (r.n_posts, r.n_hits) for r in detect.vote(secs, "hits_goal", (60,), cfg).collect()}
    assert at[130] == (9, 3)


def test_report_names_the_nearest_prediction_of_each_goal(spark):
    p = spark.createDataFrame([("g1", 900), ("g1", 1100), ("g1", 1120), ("g2", 1181)], "game_id string, goal_time long")
    goals = spark.createDataFrame([("g1", 1000, 5, 1), ("g2", 1000, 7, 1), ("g3", 10, 1, 1)],
                                  "game_id string, g long, event_index int, rank int")
    rows = {r.game_id: (r.forum_prediction, r.forum_delay) for r in evaluate.goal_report(goals, {"forum": p}).collect()}
    assert rows == {"g1": (900, -100), "g2": (None, None), "g3": (None, None)}


def test_settings_of_a_season_come_from_the_other_seasons(spark):
    seasons = spark.createDataFrame([("2019",), ("2020",), ("2021",)], "season string")
    # 2019 alone would choose size 10 for itself; the other season's games speak for 6.
    scores = spark.createDataFrame(
        [("2019a", 6, 0.1, 0.2), ("2019a", 10, 1.0, 1.0), ("2020a", 6, 0.9, 0.9), ("2020a", 10, 0.5, 0.5)],
        "game_id string, window_size int, precision double, recall double")
    got = {r.season: (r.window_size, r.games_scored, r.mean_precision) for r in
           evaluate.cross_validate(scores, seasons, [(6,), (10,)], "window_size int").collect()}
    assert got == {"2019": (6, 1, 0.1), "2020": (10, 1, 0.5), "2021": (10, 0, None)}


def test_goals_are_detected_at_the_first_arrival_that_makes_a_candidate(spark):
    rng = random.Random(3)
    posts = [(rng.choice([rng.randint(0, 60), rng.randint(25, 60)]), rng.randint(100, 160), rng.random() < 0.3) for _ in range(150)]
    # Late posts before the midpoints undo what earlier arrivals showed.
    posts += [(rng.randint(0, 25), 170, False) for _ in range(200)]
    times = {"g1": [(0, 10), (1, 10), (2, 45), (3, 400)], "g2": [(0, 10)]}

    def detected(goal):
        for now in sorted({arrived for _, arrived, _ in posts}):
            seen = [(t, hit) for t, arrived, hit in posts if arrived <= now]
            for size, mid in brute_force([t for t, _ in seen]).values():
                votes = [hit for t, hit in seen if t == mid]
                if size == 60 and goal <= mid <= goal + 30 and votes and sum(votes) / len(votes) > 0.2:
                    return now
        return None

    df = spark.createDataFrame([("g1", BASE + t, arrived, "a goal" if hit else "x") for t, arrived, hit in posts],
                               "game_id string, t long, retrieved_on long, body string").withColumn("created_utc", F.timestamp_seconds("t"))
    goals = spark.createDataFrame([(g, i, BASE + t) for g, ts in times.items() for i, t in ts], "game_id string, event_index int, goal_time long")
    got = {(r.game_id, r.event_index): r.detected_at for r in detect.first_detections(df, goals, tolerance=30).collect()}
    assert got == {(g, i): detected(t) if g == "g1" else None for g, ts in times.items() for i, t in ts}
    assert got["g1", 0] is not None and got["g1", 3] is None


def test_channel_bursts_reach_over_midnight(spark):
    from burstline.operators.channel_events import DAY, channel_bursts
    rng = random.Random(5)
    times = [DAY * 20000 + rng.randint(-90, 90) for _ in range(250)]
    df = spark.createDataFrame([("c", t, "x") for t in times], "subreddit string, t long, body string")
    got = {r.window_start: (r.valid_window_size, r.mid_window) for r in channel_bursts(df).collect()}
    assert got == brute_force(times) and min(got) < DAY * 20000 <= max(got)
