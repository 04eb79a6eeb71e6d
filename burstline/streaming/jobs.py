"""Streaming jobs over landing folders of raw files.

Raw comment or tweet files land in a folder; each job reads them with a file
stream source and a checkpoint, so a stopped job resumes where it left off.

* Ingest jobs append through the file sink, which commits each micro-batch
  exactly once.
* Count jobs write what each batch adds into partitions of its own, late rows
  included, and keep no state; ``current`` and ``current_posts`` put the batches together.
* Forum detection and goal confirmation hand each micro-batch to ``GameTables``,
  which reworks only the games it touches.  Replaying a batch rewrites the same
  partitions, so no row is lost or repeated after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstline.functions.timefn import epoch_text_seconds, is_epoch_text
from burstline.operators import forum
from burstline.operators import tweets as tweet_ops
from burstline.plans.maintained import GameTables
from burstline.schemas import COMMENTS, LIVEFEEDS, TWEETS
from burstline.sources.sinks import write_partitioned


def read_landing(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def _write_batches(stream: DataFrame, summed: Callable[[DataFrame], DataFrame], out_dir: str, day: Column, checkpoint: str,
                   available_now: bool) -> StreamingQuery:
    """Run a stream that adds what ``summed`` makes of each batch to ``out_dir`` by day and batch; a repeated batch replaces itself."""
    def add(rows: DataFrame, batch: int) -> None:
        write_partitioned(summed(rows).select("*", day.alias("_day"), F.lit(batch).alias("_batch")), out_dir, ["_day", "_batch"])

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def current(spark: SparkSession, path: str, key: Iterable[str]) -> DataFrame:
    """The counts by ``key`` of a table that ``channel_activity`` writes: the sums over all batches."""
    parts = spark.read.parquet(path)
    return parts.groupBy(*key).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in (*key, "_day", "_batch")))


def current_posts(spark: SparkSession, path: str) -> DataFrame:
    """One post per tweet id of a table that ``tweet_posts`` writes, whichever batches its rows came in."""
    return tweet_ops.merge_posts(spark.read.parquet(path))


def comment_ingest(spark: SparkSession, landing_dir: str, channels: DataFrame, out_dir: str, checkpoint: str,
                   files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Followed-channel comments appended by year, exactly once per landed row."""
    rows = forum.channel_rows(read_landing(spark, landing_dir, COMMENTS, files_per_batch), channels)
    w = rows.writeStream.format("parquet").partitionBy("year").option("checkpointLocation", checkpoint).option(
        "path", out_dir)
    return _run(w, available_now)


def channel_activity(spark: SparkSession, landing_dir: str, channels: DataFrame, out_dir: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Followed-channel comments per channel and minute."""
    minute = F.date_trunc("minute", F.timestamp_seconds(epoch_text_seconds("created_utc"))).alias("minute")

    def counts(rows: DataFrame) -> DataFrame:
        followed = forum.filter_channels(rows, channels).where(is_epoch_text("created_utc"))
        return followed.groupBy("subreddit", minute).agg(F.count(F.lit(1)).alias("posts"))

    return _write_batches(read_landing(spark, landing_dir, COMMENTS, files_per_batch), counts, out_dir, F.to_date("minute"), checkpoint, available_now)


def tweet_posts(spark: SparkSession, landing_dir: str, games: DataFrame, plays: DataFrame, out_dir: str,
                checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Labelled posts as tweets of any game arrive, one per tweet id and batch; ``current_posts`` reads one per tweet id."""
    posts = lambda rows: tweet_ops.tweet_posts(tweet_ops.tweets_in_games(rows, games), plays)
    return _write_batches(read_landing(spark, landing_dir, TWEETS, files_per_batch), posts, out_dir, F.to_date("created_utc"), checkpoint, available_now)


def forum_detection(tables: GameTables, landing_dir: str, checkpoint: str, files_per_batch: int = 2,
                    available_now: bool = True) -> StreamingQuery:
    """Posts, histogram, bursts, candidates and predictions of ``tables`` kept current as comment files land."""
    stream = read_landing(tables.spark, landing_dir, COMMENTS, files_per_batch)
    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(tables.add), available_now)


def goal_confirmation(tables: GameTables, comments_dir: str, feeds_dir: str, checkpoint: str, files_per_batch: int = 2,
                      available_now: bool = True) -> StreamingQuery:
    """Predictions of ``tables`` confirmed or refuted as comment and live feed files land, in any order.

    Both streams run as one, so a batch holds what arrived of either and no two batches work on a game at once.  An
    answer is withdrawn when later rows change it.
    """
    rows = {"comment": (comments_dir, COMMENTS), "feed": (feeds_dir, LIVEFEEDS)}
    streams = [read_landing(tables.spark, folder, schema, files_per_batch).select(
        *(F.struct(*schema.fieldNames()).alias(c) if c == kind else F.lit(None).cast(rows[c][1]).alias(c) for c in rows))
        for kind, (folder, schema) in rows.items()]

    def add(batch: DataFrame, batch_id: int) -> None:
        comments, feeds = (batch.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in rows)
        tables.add(comments, batch_id, feeds)

    return _run(streams[0].unionByName(streams[1]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)
