"""End-to-end jobs that write every stage and read it back.

Each stage is written and the next one reads the written table, which cuts the
lineage.  Every run takes a new folder, so runs over the same or other inputs
never mix; an output folder that is given belongs to one data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burstline.operators import evaluate
from burstline.plans.chain import Chain
from burstline.schemas import POSTS
from burstline.sources.scratch import fresh_dir
from burstline.sources.sinks import write_parquet, write_partitioned


def _stage(spark: SparkSession, df: DataFrame, path: str, keys=(), schema=None) -> DataFrame:
    """Write a stage and read it back with its own schema (also when it has no rows)."""
    if keys:
        write_partitioned(df, path, list(keys))
    else:
        write_parquet(df, path)
    return spark.read.schema(schema or df.schema).parquet(path).select(*df.columns)


def _ordered(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*like.columns)


def _detection_tail(spark: SparkSession, c: Chain, posts: DataFrame, out: str, source: str) -> DataFrame:
    """Bursts to scores over written posts; writes burst posts, predictions, scores and summary."""
    c.use("posts", posts, source)
    _stage(spark, c.burst_posts(source), os.path.join(out, "burst_posts"), ["game_id"])
    preds = _stage(spark, c.predictions(source), os.path.join(out, "predictions"))
    scores_df = evaluate.score_predictions(preds, c.goals, c.score.tolerance, c.score.credit, c.score.include_empty)
    scores = _stage(spark, scores_df, os.path.join(out, "scores"))
    _stage(spark, evaluate.summarize(scores), os.path.join(out, "summary"))
    return scores


def forum_goal_detection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole forum chain from raw dumps to per-game goal detection scores, every stage written."""
    out = out_dir or fresh_dir(spark, "forum-goal-detection")
    c = Chain(spark, data_dir)
    games = _stage(spark, c.games, os.path.join(out, "games"))
    plays = _stage(spark, c.plays, os.path.join(out, "plays"), ["game_date", "game_id"], schema=c.plays.schema)
    c.use("games", _ordered(games, c.games))
    c.use("plays", _ordered(plays, c.plays))
    c.use("threads", _stage(spark, c.threads, os.path.join(out, "threads")))
    posts = _stage(spark, c.forum_posts, os.path.join(out, "forum_posts"), ["game_id"], schema=POSTS)
    return _detection_tail(spark, c, posts.select(*POSTS.fieldNames()), out, "forum")


def tweet_goal_detection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole tweet chain from landed tweet files to per-game goal detection scores, every stage written."""
    out = out_dir or fresh_dir(spark, "tweet-goal-detection")
    c = Chain(spark, data_dir)
    games = _stage(spark, c.games, os.path.join(out, "games"))
    plays = _stage(spark, c.plays, os.path.join(out, "plays"), ["game_date", "game_id"], schema=c.plays.schema)
    c.use("games", _ordered(games, c.games))
    c.use("plays", _ordered(plays, c.plays))
    c.use("tweets_in_games", _stage(spark, c.tweets_in_games, os.path.join(out, "tweets_in_games")))
    posts = _stage(spark, c.tweet_posts, os.path.join(out, "tweet_posts"))
    return _detection_tail(spark, c, posts.select(*POSTS.fieldNames()), out, "twitter")
