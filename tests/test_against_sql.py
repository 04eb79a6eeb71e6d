"""Every query with a SQL statement returns exactly the statement's rows."""

import os

import pytest

import compare
from burstline.plans import queries
from burstline.plans.queries_sql import ORACLES


def _check(spark, data_dir, name):
    con = compare.duck(data_dir)
    missing, extra, n_spark, n_sql = compare.diff(getattr(queries, name)(spark, data_dir), con, ORACLES[name])
    assert not missing and not extra, (name, missing, extra)
    assert n_spark == n_sql


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_smallest_scale(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ("forum_posts", "tweet_posts", "burst_posts", "goal_predictions",))
def test_dirty_tables(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    _check(spark, odd, name)


def test_every_query_returns_rows(spark, sf001):
    for name in ("forum_posts", "tweet_posts", "burst_windows", "goal_predictions", "prediction_scores"):
        assert getattr(queries, name)(spark, sf001).count() > 0, name
