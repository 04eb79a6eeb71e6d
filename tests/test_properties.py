"""Property tests: clustering and scoring against brute force; results independent of partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from burstline.operators import detect, evaluate
from burstline.plans import queries

import compare


def brute_clusters(mids, gap=60, keep_last=False):
    mids = sorted(set(mids))
    chains, cur = [], [mids[0]]
    for m in mids[1:]:
        if m - cur[-1] < gap:
            cur.append(m)
        else:
            chains.append(cur)
            cur = [m]
    chains.append(cur)
    if not keep_last and len(chains[-1]) == 1 and len(mids) > 1:
        chains = chains[:-1]
    return sorted((c[0] + c[-1]) // 2 for c in chains)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(0, 2000), min_size=1, max_size=30), st.booleans())
def test_clusters_match_brute_force(spark, mids, keep_last):
    df = spark.createDataFrame([("g", m) for m in sorted(set(mids))], "game_id string, mid_window long")
    got = sorted(r.goal_time for r in detect.cluster_predictions(df, keep_last=keep_last).collect())
    assert got == brute_clusters(mids, keep_last=keep_last)


@SETTINGS
@given(st.lists(st.integers(0, 3000), min_size=1, max_size=12, unique=True),
       st.lists(st.integers(0, 3000), min_size=1, max_size=8))
def test_scores_match_brute_force(spark, preds, goals):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    p = spark.createDataFrame([("g", x) for x in preds], "game_id string, goal_time long")
    g = spark.createDataFrame([("g", x, i) for i, x in enumerate(goals)], "game_id string, g long, event_index int")
    g = g.withColumn("rank", F.row_number().over(Window.partitionBy("game_id").orderBy("g", "event_index")))
    row = evaluate.score_predictions(p, g).collect()[0]
    order = sorted(range(len(goals)), key=lambda i: (goals[i], i))
    precision = sum(any(abs(x - y) <= 180 for y in goals) for x in preds) / len(preds)
    credited = set()
    for x in preds:
        for i in order:
            if abs(x - goals[i]) <= 180:
                credited.add(i)
                break
    assert abs(row.precision - precision) < 1e-9
    assert abs(row.recall - len(credited) / len(goals)) < 1e-9


def test_partition_count_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = compare.spark_rows(queries.candidate_events(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = compare.spark_rows(queries.candidate_events(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and sum(a.values()) > 0
