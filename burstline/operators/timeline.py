"""Minute timelines, histograms and volume summaries for reporting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNTIMED_EVENTS = ("Game Scheduled", "Game Official")


def minute_spine(bounds: DataFrame, lo: str = "_lo", hi: str = "_hi", out: str = "event_datetime_minute") -> DataFrame:
    """One row per minute from ``lo`` to ``hi`` inclusive, per game (bounded by the game's length)."""
    return bounds.select(
        "game_id", F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 minute"))).alias(out)
    )


def truth_timeline(plays: DataFrame, exclude: Iterable[str] = UNTIMED_EVENTS) -> DataFrame:
    """Per game and minute of play: play count and goal and penalty flags; quiet minutes are 0."""
    p = plays.where(~F.col("event_name").isin(list(exclude)) & F.col("event_datetime").isNotNull())
    per_min = p.groupBy("game_id", F.date_trunc("minute", "event_datetime").alias("event_datetime_minute")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_or("is_scoring_event").alias("_goal"),
        F.bool_or("is_penalty_event").alias("_pen"),
    )
    bounds = per_min.groupBy("game_id").agg(
        F.min("event_datetime_minute").alias("_lo"), F.max("event_datetime_minute").alias("_hi")
    )
    t = minute_spine(bounds).join(per_min, ["game_id", "event_datetime_minute"], "left")
    goal = F.coalesce("_goal", F.lit(False))
    return t.select(
        "game_id", "event_datetime_minute",
        F.coalesce("_n", F.lit(0)).cast("int").alias("count"),
        goal.alias("is_scoring_event"),
        F.coalesce("_pen", F.lit(False)).alias("is_penalty_event"),
        F.when(goal, F.lit("Goal Scored!")).alias("event"),
    )


def activity_timeline(posts: DataFrame, predictions: DataFrame, games: Iterable[str] | None = None) -> DataFrame:
    """Per chosen game and minute: post count, and 'Goal Detected!!' where a prediction falls."""
    p = posts
    if games is not None:
        ids = p.sparkSession.createDataFrame([(g,) for g in games], "game_id string")
        p = p.join(F.broadcast(ids), ["game_id"], "left_semi")
    per_min = p.groupBy("game_id", F.date_trunc("minute", "created_utc").alias("event_datetime_minute")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    bounds = per_min.groupBy("game_id").agg(
        F.min("event_datetime_minute").alias("_lo"), F.max("event_datetime_minute").alias("_hi")
    )
    marks = predictions.select(
        "game_id", F.date_trunc("minute", F.timestamp_seconds("goal_time")).alias("event_datetime_minute")
    ).distinct().withColumn("_mark", F.lit(True))
    t = minute_spine(bounds).join(per_min, ["game_id", "event_datetime_minute"], "left")
    t = t.join(marks, ["game_id", "event_datetime_minute"], "left")
    return t.select(
        "game_id", "event_datetime_minute",
        F.coalesce("_n", F.lit(0)).cast("int").alias("count"),
        F.when(F.col("_mark"), F.lit("Goal Detected!!")).alias("event"),
    )


def timeline_comparison(activity: DataFrame, truth: DataFrame) -> DataFrame:
    a = activity.select("game_id", "event_datetime_minute", F.col("count").alias("activity_count"),
                        F.col("event").alias("event_detected"))
    t = truth.select("game_id", "event_datetime_minute", F.col("event").alias("event_ground_truth"))
    return a.join(t, ["game_id", "event_datetime_minute"])


def activity_histogram(posts: DataFrame, seconds: int = 30) -> DataFrame:
    """Posts with a body per game in epoch-aligned bins; empty bins are absent."""
    t = F.unix_seconds("created_utc")
    b = F.timestamp_seconds(F.floor(t / seconds) * seconds)
    return posts.groupBy("game_id", b.alias("time_interval")).agg(F.count("body").alias("bin_count"))


def source_of(subreddit_col: str = "subreddit"):
    return F.when(F.col(subreddit_col) == "twitter", F.lit("twitter")).otherwise(F.lit("forum"))


def activity_by_source(posts: DataFrame) -> DataFrame:
    return posts.groupBy(
        "game_id", F.date_trunc("minute", "created_utc").alias("minute"), source_of().alias("source")
    ).agg(F.count(F.lit(1)).alias("posts"))


def activity_summary(posts: DataFrame) -> DataFrame:
    """Post volume by year, by channel and by team, as one aggregate over generated (grouping, value) pairs."""
    pairs = F.array(
        F.struct(F.lit("year").alias("grouping"), F.year("created_utc").cast("string").alias("value")),
        F.struct(F.lit("channel").alias("grouping"), F.col("subreddit").alias("value")),
        F.struct(F.lit("team").alias("grouping"), F.col("home_team_name").alias("value")),
        F.struct(F.lit("team").alias("grouping"), F.col("away_team_name").alias("value")),
    )
    return posts.select(F.inline(pairs)).groupBy("grouping", "value").agg(F.count(F.lit(1)).alias("posts"))


def game_post_volume(games: DataFrame, forum: DataFrame, tweets: DataFrame, plays: DataFrame) -> DataFrame:
    f = forum.groupBy("game_id").agg(F.count(F.lit(1)).alias("forum_posts"))
    t = tweets.groupBy("game_id").agg(F.count(F.lit(1)).alias("tweet_posts"))
    g = plays.where(F.col("event_name") == "Goal").groupBy("game_id").agg(F.count(F.lit(1)).alias("goals"))
    out = games.select("game_id").join(f, ["game_id"], "left").join(t, ["game_id"], "left").join(g, ["game_id"], "left")
    return out.select("game_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("forum_posts", "tweet_posts", "goals")])


def play_reactions(posts: DataFrame, plays: DataFrame, before: int = 60, after: int = 180) -> DataFrame:
    """Posts at every second from ``before`` a play to ``after`` it, by kind of play and source of the posts.

    Posts are counted by second first, so their number doesn't matter to the join.
    """
    width = before + after + 1
    n = F.count(F.lit(1))
    seconds = posts.groupBy("game_id", source_of().alias("source"), F.unix_seconds("created_utc").alias("t")).agg(n.alias("n"))
    kinds = plays.where("event_name is not null and event_datetime is not null").groupBy(
        "game_id", "event_name", F.unix_seconds("event_datetime").alias("play")).agg(n.alias("k"))
    first = F.floor((F.col("play") - before) / width)
    near = kinds.withColumn("bucket", F.explode(F.array(first, first + 1)))
    offset = (F.col("t") - F.col("play")).cast("int")
    pairs = seconds.withColumn("bucket", F.floor(F.col("t") / width)).join(near, ["game_id", "bucket"]).withColumn("second_offset", offset)
    key = ["event_name", "source", "second_offset"]
    counts = pairs.where(F.col("second_offset").between(-before, after)).groupBy(*key).agg(F.sum(F.col("n") * F.col("k")).alias("posts"))
    known = kinds.join(seconds.select("game_id", "source").distinct(), "game_id").groupBy("event_name", "source").agg(F.sum("k").alias("plays"))
    grid = known.withColumn("second_offset", F.explode(F.sequence(F.lit(-before), F.lit(after))))
    return grid.join(counts, key, "left").select(*key, "plays", F.coalesce("posts", F.lit(0)).alias("posts"))
