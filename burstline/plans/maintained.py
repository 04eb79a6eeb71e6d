"""Posts, bursts, predictions and scores per game, stored and kept current as raw rows arrive.

Each batch of comments, or of live feeds, is matched and stored under (game, batch).  Then only
the games that it touches are worked out again, from all their stored rows, and their
partitions replaced.  Adding a batch twice rewrites the same partitions, so a job that
stopped may repeat its last batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from burstline.config import DetectorConfig
from burstline.operators import detect, evaluate, forum, games, timeline
from burstline.plans.chain import LEXICONS, Chain
from burstline.schemas import COMMENT_FIELDS, COMMENTS, LIVEFEEDS, POSTS, struct
from burstline.sources.scratch import stored
from burstline.sources.sinks import write_partitioned

_LONG, _TIMES = LongType(), ArrayType(LongType())
_ARRIVED = struct(("game_id", StringType()), ("batch", _LONG))


def _maintained(*fields) -> StructType:
    return struct(("game_id", StringType()), *fields, ("_marker", BooleanType()))


# What arrived, by game and batch.
ARRIVALS = {
    "matched": StructType([*(COMMENTS[c] for c in COMMENT_FIELDS), *struct(
        ("league", BooleanType()), ("home_team_name", StringType()), ("away_team_name", StringType()),
        ("thread_day", DateType()), ("_t", _LONG)), *_ARRIVED]),
    "feeds": StructType([*LIVEFEEDS, *_ARRIVED]),
    "touched": _ARRIVED,
}
# What is worked out from it, by game.
RESULTS = {
    "forum_posts": StructType([*POSTS, *struct(("_marker", BooleanType()))]),
    "histogram": _maintained(("time_interval", TimestampType()), ("bin_count", _LONG)),
    "bursts": _maintained(("window_start", _LONG), ("valid_window_size", IntegerType()), ("mid_window", _LONG)),
    "candidates": _maintained(("mid_window", _LONG), ("n_posts", _LONG), ("n_hits", _LONG), ("share", DoubleType())),
    "predictions": _maintained(("goal_time", _LONG)),
    "scores": _maintained(("predicted_goal_times", _TIMES), ("actual_goal_times", _TIMES), ("precision", DoubleType()), ("recall", DoubleType())),
    "confirmations": _maintained(("goal_time", _LONG), ("official_time", _LONG)),
}
# The tables of burst detection as it goes on; the last two of ``RESULTS`` need official goals.
DETECTION = ("histogram", "bursts", "candidates", "predictions")


class GameTables:
    """The stored tables under ``out_dir``.  ``results`` names those to keep besides posts and predictions.

    Plays come from the chain's live feeds, or with ``live_feeds`` from those that arrive in batches.
    """

    def __init__(self, chain: Chain, out_dir: str, detector: DetectorConfig, results: Iterable[str] = ("scores",), live_feeds: bool = False):
        self.chain, self.spark, self.out, self.detector = chain, chain.spark, out_dir, detector
        self.results, self.live_feeds = {"forum_posts", "predictions", *results}, live_feeds
        self.channels = chain.raw.channels()
        links = forum.thread_links(chain.threads, self.channels, chain.raw.teams(), chain.games)
        links.write.mode("overwrite").parquet(self.path("thread_links"))
        self.links = self.spark.read.schema(links.schema).parquet(self.path("thread_links"))
        for name, schema in (ARRIVALS | RESULTS).items():  # an empty append makes a missing table and leaves others alone
            keys = {"touched": ["batch"]}.get(name, ["game_id", "batch"] if name in ARRIVALS else ["game_id"])
            self.spark.createDataFrame([], schema).write.mode("append").partitionBy(*keys).parquet(self.path(name))

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _arrived(self, name: str) -> DataFrame:
        return self.spark.read.schema(ARRIVALS[name]).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A stored table, read with its own schema."""
        return self.spark.read.schema(RESULTS[name]).parquet(self.path(name)).where(~F.col("_marker")).drop("_marker")

    def add(self, comments: DataFrame, batch: int, feeds: DataFrame | None = None) -> None:
        """Take in a batch of raw comments, and of live feeds if these arrive too, and rework the games it touches."""
        matched = forum.match_to_links(forum.filter_channels(comments, self.channels), self.links)
        write_partitioned(matched.withColumn("batch", F.lit(batch)), self.path("matched"), ["game_id", "batch"])
        new = self._arrived("matched").where(F.col("batch") == batch).select("game_id")
        if feeds is not None:
            rows = feeds.where("gamePk is not null").select("*", F.col("gamePk").cast("string").alias("game_id"), F.lit(batch).alias("batch"))
            write_partitioned(rows, self.path("feeds"), ["game_id", "batch"])
            new = new.union(self._arrived("feeds").where(F.col("batch") == batch).select("game_id"))
        write_partitioned(new.distinct().withColumn("batch", F.lit(batch)), self.path("touched"), ["batch"])
        touched = self._arrived("touched").where(F.col("batch") == batch).select("game_id")
        if not touched.isEmpty():
            self._refresh(touched)

    def _of(self, df: DataFrame, touched: DataFrame) -> DataFrame:
        """The touched games' rows.  A league plays some thousand games a season, so their ids are broadcast and prune partitions."""
        return df.join(F.broadcast(touched), "game_id", "left_semi")

    def _replace(self, df: DataFrame, name: str, touched: DataFrame) -> DataFrame:
        """Replace the touched games' partitions of a table, even with no rows, and read them back.

        One marker row per game keeps a game's partition present, so a game
        whose result became empty is replaced rather than left stale.
        """
        if name not in self.results:
            return df
        fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != "game_id"]
        markers = touched.select("game_id", *fill, F.lit(True).alias("_marker"))
        write_partitioned(df.withColumn("_marker", F.lit(False)).unionByName(markers), self.path(name), ["game_id"])
        return self._of(self.read(name), touched).select(*df.columns)

    def _refresh(self, touched: DataFrame) -> None:
        """Work out every table again for the touched games, from all their rows so far."""
        plays = games.plays_from_livefeeds(self._of(self._arrived("feeds"), touched)) if self.live_feeds else self._of(self.chain.plays, touched)
        matched = self._of(self._arrived("matched"), touched).select(*forum.MATCH_COLUMNS)
        posts = self._replace(forum.forum_posts(forum.collapse_league_repeats(matched), plays), "forum_posts", touched)
        seconds = stored(detect.post_seconds(posts, LEXICONS), "seconds")
        if "histogram" in self.results:
            self._replace(timeline.activity_histogram(posts, 30), "histogram", touched)
        if "bursts" in self.results:
            self._replace(detect.burst_windows(seconds, self.detector), "bursts", touched)
        votes = detect.vote(seconds, "hits_goal", (self.detector.classify_size,), self.detector)
        found = self._replace(detect.candidate_events(votes, self.detector.threshold), "candidates", touched)
        found = self._replace(detect.cluster_predictions(found, self.detector.gap, self.detector.keep_last), "predictions", touched)
        tolerance = self.chain.score.tolerance
        if "scores" in self.results:
            self._replace(evaluate.score_predictions(found, evaluate.goal_events(plays), tolerance), "scores", touched)
        if "confirmations" in self.results:
            self._replace(evaluate.confirm_predictions(found, evaluate.goal_events(plays), tolerance), "confirmations", touched)

    def overview(self) -> DataFrame:
        """Number of posts and predicted goal times of each game that has posts."""
        posts = self.read("forum_posts").groupBy("game_id").agg(F.count("*").alias("posts"))
        goals = self.read("predictions").groupBy("game_id").agg(F.sort_array(F.collect_list("goal_time")).alias("goals"))
        return posts.join(goals, "game_id", "left")


def changed_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """Games whose number of posts differs between two overviews, with what both say."""
    none = F.array().cast("array<bigint>")
    both = before.toDF("game_id", "posts_before", "goals_before").join(after.toDF("game_id", "posts_after", "goals_after"), "game_id", "full")
    return both.select("game_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts_before", "posts_after")),
                       *(F.coalesce(c, none).alias(c) for c in ("goals_before", "goals_after"))).where("posts_before <> posts_after")
