"""Forum jobs: narrow the dumps, pick game threads, match comments to games, label them.

Channels and teams are fixed league tables (33 and 32 rows) and are broadcast.
Threads and games grow with the data, so their joins are left to adaptive
execution, which broadcasts them when they measure small at run time and
otherwise runs a skew-aware sort-merge join.  That matters here: a single
league thread can hold a tenth of all comments.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.config import DAY_ZONE, FORUM_LABELS, LabelConfig
from burstline.functions.text import ascii_letters, matchup, title_first_team
from burstline.functions.timefn import epoch_text_seconds, is_epoch_text, zone_date
from burstline.operators.games import drop_exhibition_games
from burstline.operators.joins import sized_broadcast
from burstline.schemas import COMMENT_FIELDS

THREAD_COLUMNS = ("title", "num_comments", "created_utc", "id", "subreddit")
MATCHED_COLUMNS = (
    "game_id", "body", "created_utc", "home_team_name", "away_team_name", "subreddit",
    "comment_id", "gname", "date",
)


def filter_channels(df: DataFrame, channels: DataFrame, col: str = "subreddit") -> DataFrame:
    """Rows from the followed channels (exact, case-sensitive); rows stay unchanged."""
    names = F.broadcast(channels.select(F.col("channel")))
    return df.join(names, df[col] == names["channel"], "left_semi")


def with_year(df: DataFrame) -> DataFrame:
    """UTC calendar year of an epoch-seconds text ``created_utc`` (null when unreadable)."""
    return df.withColumn("year", F.year(F.timestamp_seconds(epoch_text_seconds("created_utc"))))


def channel_rows(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Followed-channel rows of a dump, with their year."""
    return with_year(filter_channels(df, channels))


def drop_tombstones(df: DataFrame, col: str = "selftext") -> DataFrame:
    """Drop removed or deleted texts; null is dropped too, the empty string stays."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin("[removed]", "[deleted]"))


def _no_match(col: str, test):
    return lambda: F.col(col).isNull() | ~F.exists(col, test)


# Optional per-channel rule columns of the channel table, each a condition on the thread.
OPTIONAL_RULES = {
    "title_excludes": _no_match("title_excludes", lambda w: F.contains(F.col("title"), w)),
    "title_contains": lambda: F.col("title_contains").isNull()
    | F.forall("title_contains", lambda w: F.contains(F.col("title"), w)),
    "title_suffix_excludes": _no_match("title_suffix_excludes", lambda w: F.endswith(F.col("title"), w)),
    "author_prefixes": lambda: F.col("author_prefixes").isNull()
    | F.exists("author_prefixes", lambda p: F.startswith(F.col("author"), p)),
    "excluded_flairs": lambda: F.col("excluded_flairs").isNull()
    | (F.col("link_flair_text").isNotNull() & ~F.array_contains("excluded_flairs", F.col("link_flair_text"))),
    "min_comments": lambda: F.col("min_comments").isNull() | (F.col("num_comments") >= F.col("min_comments")),
    "skip_text_check": lambda: F.lit(True),
}


def _thread_candidates(submissions: DataFrame, channels: DataFrame, denylist: Iterable[tuple[str, str]]) -> DataFrame:
    """Submissions that meet every rule but the flair list, which ``flair_ok`` tells."""
    extra = [c for c in OPTIONAL_RULES if c in channels.columns]
    ch = F.broadcast(channels.select("channel", "thread_prefixes", "thread_flairs", *extra))
    s = submissions.join(ch, submissions["subreddit"] == ch["channel"])
    ok = F.exists("thread_prefixes", lambda p: F.startswith(F.col("title"), p))
    for rule in extra:
        ok = ok & F.coalesce(OPTIONAL_RULES[rule](), F.lit(False))
    s = s.where(ok)
    keep_text = F.col("selftext").isNotNull() & ~F.col("selftext").isin("[removed]", "[deleted]")
    if "skip_text_check" in channels.columns:
        keep_text = F.coalesce(F.col("skip_text_check"), F.lit(False)) | keep_text
    s = s.where(keep_text)
    pairs = list(denylist)
    if pairs:
        deny = submissions.sparkSession.createDataFrame(pairs, "subreddit string, id string")
        s = s.join(F.broadcast(deny), ["subreddit", "id"], "left_anti")
    flair_ok = F.col("thread_flairs").isNull() | F.array_contains("thread_flairs", F.col("link_flair_text"))
    return s.withColumn("flair_ok", F.coalesce(flair_ok, F.lit(False)))


def flair_rejections(submissions: DataFrame, channels: DataFrame, denylist: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Submissions that only their flair keeps from being game threads, counted per channel and flair."""
    rejected = _thread_candidates(submissions, channels, denylist).where(~F.col("flair_ok"))
    return rejected.groupBy("subreddit", "link_flair_text").agg(F.count(F.lit(1)).alias("threads"))


def game_threads(submissions: DataFrame, channels: DataFrame,
                 denylist: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Live game threads of the followed channels, all channel rules in one pass.

    A thread's title starts with one of its channel's prefixes; when the channel
    lists flairs, the thread's flair equals one; its text is not removed.
    ``denylist`` holds (channel, id) pairs to leave out.  A channel table may
    carry further rule columns (see ``OPTIONAL_RULES``): words the title must
    lack or contain, title endings to reject, author prefixes, rejected flairs,
    a minimum comment count, and a flag to skip the removed-text check.  A
    null in such a column means the rule does not apply to that channel.
    """
    return _thread_candidates(submissions, channels, denylist).where("flair_ok").select(*THREAD_COLUMNS)


def prefix_columns(df: DataFrame, prefix: str, cols: Iterable[str]) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})


def thread_comments(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Followed-channel comments joined to the game thread they were posted in."""
    t = prefix_columns(threads, "sub_", THREAD_COLUMNS)
    # A single thread may hold a tenth of all comments, so these stay where they are while the threads fit into memory.
    t = sized_broadcast(t.withColumn("_link", F.concat(F.lit("t3_"), F.col("sub_id"))))
    joined = comments.join(t, comments["link_id"] == t["_link"])
    return joined.select(*COMMENT_FIELDS, *[f"sub_{c}" for c in THREAD_COLUMNS])


def thread_keys(threads: DataFrame, channels: DataFrame, teams: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Game day and team of each thread.

    Day: the zone's date of the creation time plus the channel's day shift.
    Team: in the league channel (no team), the first team of the title,
    repaired to the official name with the same ASCII-letter form; elsewhere the
    channel's team.
    """
    ch = F.broadcast(channels.select(F.col("channel").alias("subreddit"), "team_id", "day_shift_seconds"))
    tm = teams.select("id", "name")
    official = F.broadcast(tm.select(F.col("id").alias("team_id"), F.col("name").alias("channel_team")))
    by_form = F.broadcast(
        tm.select(ascii_letters("name").alias("title_team"), F.col("name").alias("repaired"))
        .groupBy("title_team").agg(F.min("repaired").alias("repaired"))
    )
    created = epoch_text_seconds("created_utc") + F.col("day_shift_seconds")
    t = (
        threads.join(ch, ["subreddit"])
        .withColumn("thread_day", zone_date(F.timestamp_seconds(created), zone))
        .withColumn("title_team", F.when(F.col("team_id").isNull(), title_first_team("title")))
        .join(official, ["team_id"], "left")
        .join(by_form, ["title_team"], "left")
    )
    team = F.when(F.col("team_id").isNull(), F.coalesce("repaired", "title_team")).otherwise(F.col("channel_team"))
    return t.select(*THREAD_COLUMNS, "thread_day", team.alias("thread_team"), F.col("team_id").isNull().alias("league"))


def game_sides(games: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Each matchable game twice, once per side, keyed by the zone's start date and team."""
    g = drop_exhibition_games(games).withColumn("game_day", zone_date("start_time", zone))
    return g.select("*", F.explode(F.array("home_team_name", "away_team_name")).alias("team")).dropDuplicates(
        ["game_id", "game_day", "team"]
    )


def thread_games(threads: DataFrame, channels: DataFrame, teams: DataFrame, games: DataFrame,
                 zone: str = DAY_ZONE) -> DataFrame:
    """Threads paired with every game of their day whose home or away side is their team."""
    keys = thread_keys(threads, channels, teams, zone)
    sides = game_sides(games, zone)
    return keys.join(
        sides, (keys["thread_day"] == sides["game_day"]) & (keys["thread_team"] == sides["team"])
    ).drop("team", "game_day")


MATCH_COLUMNS = (*COMMENT_FIELDS, "league", "game_id", "home_team_name", "away_team_name", "thread_day", "_t")


def thread_links(threads: DataFrame, channels: DataFrame, teams: DataFrame, games: DataFrame,
                 zone: str = DAY_ZONE) -> DataFrame:
    """Comment link id of each game thread, paired with every game it discusses."""
    return thread_games(threads, channels, teams, games, zone).select(
        F.concat(F.lit("t3_"), F.col("id")).alias("_link"),
        "league", "game_id", "home_team_name", "away_team_name", "start_time", "end_time", "thread_day",
    )


def match_to_links(comments: DataFrame, links: DataFrame) -> DataFrame:
    """Comments joined to their thread's games and kept when written strictly inside play."""
    c = comments.select(*COMMENT_FIELDS)
    t = epoch_text_seconds(c["created_utc"])
    tg = sized_broadcast(links)
    j = c.join(tg, c["link_id"] == tg["_link"]).withColumn("_t", t)
    j = j.where((F.col("_t") > F.unix_seconds("start_time")) & (F.col("_t") < F.unix_seconds("end_time")))
    return j.select(*MATCH_COLUMNS)


def match_comments(comments: DataFrame, threads: DataFrame, channels: DataFrame, teams: DataFrame,
                   games: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Followed-channel comments paired with the games their thread discusses, written during play.

    Raw comment columns are kept, with the game, the thread day, whether the
    thread is in the league channel and the comment time ``_t``.
    """
    return match_to_links(comments, thread_links(threads, channels, teams, games, zone))


def collapse_league_repeats(matched: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Posts from matched comments; exact repeats collapse in the league channel, elsewhere all stay.

    ``also`` names further comment columns to keep.

    The collapse is one aggregate over whole rows, which combines map-side and
    then re-expands the kept multiplicities, so the league thread's volume
    never lands on one key.  Outside the league channel only the columns of
    the post layout take part, so those rows shuffle no unused columns.
    """
    kept = {"body", "subreddit", "id", *also}
    slim = matched.select(*[
        F.when(F.col("league"), F.col(c)).alias(c) if c in COMMENT_FIELDS and c not in kept else F.col(c)
        for c in MATCH_COLUMNS
    ])
    grouped = slim.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    times = F.when(F.col("league"), F.lit(1)).otherwise(F.col("_n"))
    expanded = grouped.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
    return expanded.select(
        "game_id",
        "body",
        F.timestamp_seconds("_t").alias("created_utc"),
        "home_team_name",
        "away_team_name",
        "subreddit",
        F.col("id").alias("comment_id"),
        matchup(F.col("away_team_name"), F.col("home_team_name")).alias("gname"),
        F.col("thread_day").alias("date"),
        *also,
    )


def comments_in_games(comments: DataFrame, threads: DataFrame, channels: DataFrame, teams: DataFrame,
                      games: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Followed-channel comments matched to the game their thread discusses, written during play."""
    return collapse_league_repeats(match_comments(comments, threads, channels, teams, games, zone))


def play_times(plays: DataFrame, by_flags: bool) -> DataFrame:
    """Per game, epoch seconds of goals and penalties, and whether it has any.

    By name (``Goal``, ``Penalty``) or by the scoring and penalty flags.  The
    lists are bounded by the plays of one game.
    """
    t = F.unix_seconds("event_datetime")
    is_goal = F.col("is_scoring_event") if by_flags else (F.col("event_name") == "Goal")
    is_pen = F.col("is_penalty_event") if by_flags else (F.col("event_name") == "Penalty")
    return plays.groupBy("game_id").agg(
        F.collect_list(F.when(is_goal, t)).alias("_goals"),
        F.collect_list(F.when(is_pen, t)).alias("_pens"),
        F.max((is_goal | is_pen).cast("int")).alias("_has_named"),
    )


def label_recent(posts: DataFrame, plays: DataFrame, cfg: LabelConfig = FORUM_LABELS) -> DataFrame:
    """Flag posts written within ``horizon`` seconds after a goal or a penalty of their game.

    Bounds are strict: 0 < t - play < horizon.  With ``how='inner'`` only games
    having a goal or penalty keep their posts; with ``how='left'`` every post
    stays, unflagged when its game has none.
    """
    pt = play_times(plays, cfg.by_flags)
    if cfg.how == "inner":
        pt = pt.where(F.col("_has_named") == 1)
    t = F.unix_seconds(posts["created_utc"])
    h = cfg.horizon

    def recent(col):
        return F.coalesce(F.exists(col, lambda p: ((t - p) > 0) & ((t - p) < h)), F.lit(False)).cast("int")

    j = posts.join(sized_broadcast(pt), ["game_id"], cfg.how)
    return j.withColumn("recent_goal", recent("_goals")).withColumn("recent_penalty", recent("_pens")).drop(
        "_goals", "_pens", "_has_named"
    )


def forum_posts(matched: DataFrame, plays: DataFrame) -> DataFrame:
    """Labelled forum posts in the shared post layout."""
    from burstline.schemas import POST_COLUMNS

    return label_recent(matched, plays, FORUM_LABELS).select(*POST_COLUMNS)


def comment_faults() -> Column:
    """What keeps a raw comment out of the game jobs: ``bad_time`` and ``no_body``."""
    return F.array_compact(F.array(
        F.when(~is_epoch_text("created_utc"), F.lit("bad_time")),
        F.when(F.col("body").isNull(), F.lit("no_body")),
    ))


def threads_per_game(threads: DataFrame, channels: DataFrame, teams: DataFrame, games: DataFrame,
                     zone: str = DAY_ZONE) -> DataFrame:
    """Number of live game threads per game and channel."""
    return (
        thread_games(threads, channels, teams, games, zone)
        .groupBy("game_id", "subreddit")
        .agg(F.count(F.lit(1)).alias("threads"))
    )


def unmatched_threads(threads: DataFrame, channels: DataFrame, teams: DataFrame, games: DataFrame,
                      zone: str = DAY_ZONE) -> DataFrame:
    """Game threads that match no game by team and day."""
    keys = thread_keys(threads, channels, teams, zone)
    sides = game_sides(games, zone).select("game_day", "team")
    miss = keys.join(
        sides, (keys["thread_day"] == sides["game_day"]) & (keys["thread_team"] == sides["team"]), "left_anti"
    )
    return miss.select("id", "subreddit", "title", "thread_day", "thread_team")


def latest_crawls(comments: DataFrame) -> DataFrame:
    """One row per comment id: its latest crawl.

    The winner has the greatest ``retrieved_on``, then ``score``, then body
    (nulls lowest); remaining ties are settled on the other columns, so the
    result does not depend on how rows were split into dumps.
    """
    others = [c for c in COMMENT_FIELDS if c not in ("retrieved_on", "score", "body", "id")]
    order = F.struct("retrieved_on", "score", "body", *others)
    return comments.groupBy("id").agg(F.max_by(F.struct(*COMMENT_FIELDS), order).alias("r")).select("r.*")


def thread_comment_gaps(threads: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments that each thread reports, and how many of them the dump holds.

    A thread's count is as old as its crawl, so only comments written by then are held against it.  All
    crawls of a comment count once.
    """
    crawled = submissions.select("id", F.col("retrieved_on").alias("_crawled"))
    t = threads.join(crawled, "id").select("id", "subreddit", F.col("num_comments").alias("reported"), "_crawled")
    link = F.concat(F.lit("t3_"), F.col("id")).alias("link_id")
    rows = comments.select("link_id", F.col("id").alias("_comment"), epoch_text_seconds("created_utc").alias("_t"))
    rows = rows.join(sized_broadcast(t.select(link)), "link_id", "left_semi")
    each = rows.groupBy("link_id", "_comment").agg(F.min("_t").alias("_t"))
    j = t.withColumn("link_id", link).join(each, "link_id", "left")
    found = j.groupBy("id", "subreddit", "reported").agg(
        F.count("_comment").alias("found"), F.count_if(F.col("_t") <= F.col("_crawled")).alias("found_when_counted"))
    gap = F.col("reported") - F.col("found_when_counted")
    return found.withColumn("missing", F.when(gap < 0, 0).otherwise(gap))


def recovered_posts(comments: DataFrame, matched: DataFrame, channels: DataFrame, teams: DataFrame, games: DataFrame,
                    plays: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Labelled posts from comments of a team's channel during its games that thread matching (``matched``) missed.

    ``comments`` holds each comment once.  Games meet them by team and hour, so a comment is only looked up in games of its time.
    """
    team = F.broadcast(teams.select(F.col("id").alias("team_id"), F.col("name").alias("team")))
    of_team = F.broadcast(channels.select(F.col("channel").alias("subreddit"), "team_id").join(team, "team_id").drop("team_id"))
    hour = lambda t: F.floor(t / 3600)
    start, end = F.unix_seconds("start_time"), F.unix_seconds("end_time")
    sides = game_sides(games, zone).where(start < end).select(
        "game_id", "home_team_name", "away_team_name", "start_time", "end_time", "team", F.explode(F.sequence(hour(start), hour(end))).alias("_hour"))
    c = comments.select("id", "body", "subreddit", epoch_text_seconds("created_utc").alias("_t")).withColumn("_hour", hour(F.col("_t")))
    j = c.join(of_team, "subreddit").join(sized_broadcast(sides), ["team", "_hour"]).where((F.col("_t") > start) & (F.col("_t") < end))
    posts = j.select(
        "game_id", "body", F.timestamp_seconds("_t").alias("created_utc"), "home_team_name", "away_team_name", "subreddit",
        F.col("id").alias("comment_id"), matchup(F.col("away_team_name"), F.col("home_team_name")).alias("gname"),
        zone_date("start_time", zone).alias("date"))
    return forum_posts(posts.join(matched.select("game_id", "comment_id"), ["game_id", "comment_id"], "left_anti"), plays)
