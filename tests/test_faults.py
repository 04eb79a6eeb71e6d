"""Rows and settings that once gave wrong results."""

import os

from pyspark.sql import functions as F

from burstline.config import DetectorConfig
from burstline.functions.timefn import epoch_text_seconds
from burstline.operators.tweets import keyword_matched_tweets
from burstline.plans import pipelines, queries
from burstline.plans.chain import Chain
from burstline.sources.sinks import write_partitioned


def test_epoch_beyond_timestamps_is_null(spark):
    df = spark.createDataFrame([("99999999999999",), ("1577836800",)], "t string")
    rows = df.select(F.year(F.timestamp_seconds(epoch_text_seconds("t")))).collect()
    assert [r[0] for r in rows] == [None, 2020]


def test_tweet_crawled_twice_matches_once(spark):
    rows = spark.sql("select '1' game_id, 5L tweet_id, timestamp'2021-01-01 00:00:0' + make_dt_interval(0, 0, 0, id) created_utc from range(2)")
    assert [r.created_utc.second for r in keyword_matched_tweets(rows).collect()] == [0]


def test_detector_uses_its_word_list(spark, sf001):
    hits = lambda **c: Chain(spark, sf001, detector=DetectorConfig(**c)).seconds().agg(F.sum("hits_goal")).first()[0]
    assert hits() > 0
    assert not hits(lexicon=("zzzz",))


def test_partitioned_write_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "a")], "v int, k string"), path, ["k"])
    write_partitioned(spark.createDataFrame([(3, "b")], "v int, k string"), path, ["k"])
    write_partitioned(spark.createDataFrame([(4, "a")], "v int, k string"), path, ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).select("v", "k").collect())) == [(3, "b"), (4, "a")]


def test_end_to_end_runs_over_different_inputs_do_not_mix(spark):
    folder = os.environ["TEST_DATA_DIR"]
    pipelines.forum_goal_detection(spark, f"{folder}/sf0.01")
    got = pipelines.forum_goal_detection(spark, f"{folder}/sf0.001").collect()
    assert sorted(got) == sorted(queries.prediction_scores(spark, f"{folder}/sf0.001").collect())


def test_word_list_grows_until_scores_stop_improving(spark):
    rows = queries.lexicon_bootstrap(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").orderBy("round").collect()
    f1 = [2 * r.mean_precision * r.mean_recall / (r.mean_precision + r.mean_recall) if r.mean_precision and r.mean_recall else 0 for r in rows]
    assert [r.round for r in rows] == list(range(len(rows)))
    assert all(a < b for a, b in zip(f1[:-1], f1[1:-1]))
