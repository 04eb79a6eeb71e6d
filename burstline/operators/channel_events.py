"""Events of a channel found without a schedule, each described by its most telling words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstline.config import DetectorConfig
from burstline.functions.text import word_tokens
from burstline.operators import detect
from burstline.sources.scratch import stored

DAY = 86400


def channel_bursts(comments: DataFrame, cfg: DetectorConfig = DetectorConfig()) -> DataFrame:
    """Burst windows of every channel in ``comments`` (subreddit, t, body).

    A channel's history has no end, so it is cut into days that are searched apart.  Seconds just
    after midnight are also given to the day before, whose last windows reach over them.
    """
    reach = max(cfg.size, *cfg.sizes)
    seconds = comments.groupBy("subreddit", "t").agg(F.count("*").alias("n"))
    days = F.array_distinct(F.array(F.floor(F.col("t") / DAY), F.floor((F.col("t") - reach) / DAY)))
    by_day = seconds.select("subreddit", "t", "n", F.explode(days).alias("day"))
    bursts = detect.burst_windows(by_day.select(F.struct("subreddit", "day").alias("game_id"), "t", "n"), cfg)
    own = bursts.where(F.floor(F.col("window_start") / DAY) == F.col("game_id.day"))
    return own.select("game_id.subreddit", "window_start", "valid_window_size", "mid_window")


def chained(bursts: DataFrame, gap: int) -> DataFrame:
    """(subreddit, event_start, event_end) for each chain of midpoints less than ``gap`` seconds apart."""
    mids = bursts.groupBy("subreddit", "mid_window").agg(
        F.min("window_start").alias("start"), F.max(F.col("window_start") + F.col("valid_window_size")).alias("end"))
    order = Window.partitionBy("subreddit").orderBy("mid_window")
    new = F.coalesce(F.col("mid_window") - F.lag("mid_window").over(order) >= gap, F.lit(True)).cast("int")
    chains = mids.withColumn("new", new).withColumn("chain", F.sum("new").over(order)).groupBy("subreddit", "chain")
    return chains.agg(F.min("start").alias("event_start"), F.max("end").alias("event_end")).drop("chain")


def channel_events(comments: DataFrame, cfg: DetectorConfig = DetectorConfig(), words: int = 10, stopwords: Iterable[str] = ()) -> DataFrame:
    """Events of each channel with their number of comments and their ``words`` best words.

    A word scores by its occurrences in the event and by how few events of all channels have it.  Scores
    that differ by rounding only are equal; then the smaller word comes first.
    """
    events = stored(chained(channel_bursts(comments, cfg), cfg.gap), "channel-events")
    key = ["subreddit", "event_start"]
    hour = lambda t: F.floor(t / 3600)
    spans = events.select("*", F.explode(F.sequence(hour(F.col("event_start")), hour(F.col("event_end")))).alias("hour"))
    inside = comments.withColumn("hour", hour(F.col("t"))).join(spans, ["subreddit", "hour"]).where("t >= event_start and t < event_end")
    inside = stored(inside.select(*key, word_tokens("body", stopwords).alias("tokens")), "event-comments")
    counts = inside.select(*key, F.explode("tokens").alias("token")).groupBy(*key, "token").agg(F.count("*").alias("n"))
    spread = counts.groupBy("token").agg(F.count("*").alias("events"))
    total = events.agg(F.count("*")).scalar()
    score = F.round(F.col("n") * F.log((total + 1) / (F.col("events") + 1)), 9)
    best = Window.partitionBy(*key).orderBy(F.desc("score"), "token")
    top = counts.join(spread, "token").withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words)
    top = top.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("top"))
    sizes = inside.groupBy(*key).agg(F.count("*").alias("comments"))
    none = F.array().cast("array<string>")
    return events.join(sizes, key, "left").join(top, key, "left").select(
        *key, "event_end", F.coalesce("comments", F.lit(0)).alias("comments"), F.coalesce("top.token", none).alias("top_words"))
