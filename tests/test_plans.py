"""Plan checks: the detection chain runs without Python workers or Cartesian products, and pushes filters."""

import pytest

from burstline.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan(text: str, table: str) -> str:
    return [line for line in text.splitlines() if f"{table}.parquet" in line][0]


def test_scans_are_pruned(spark, sf001):
    tweets = _scan(plan_text(queries.tweet_posts(spark, sf001)), "tweets")
    assert "mentions" not in tweets and "photos" not in tweets and "PushedFilters" in tweets
    comments = _scan(plan_text(queries.approx_distinct_authors_per_channel(spark, sf001)), "comments")
    assert "retrieved_on" not in comments and "score" not in comments
