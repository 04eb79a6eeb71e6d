"""Round trips of sources and sinks, each in a fresh folder."""

import json
import os
import tempfile

from pyspark.sql import functions as F

import compare
from burstline import schemas
from burstline.plans import queries
from burstline.sources import readers, sinks


def fresh():
    return tempfile.mkdtemp(prefix="burstline-io-")


def test_json_lines_with_bad_line(spark):
    d = fresh()
    with open(os.path.join(d, "part.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"id": "a1", "created_utc": "1600000000", "score": 3, "archived": False}) + "\n")
        fh.write("{not json\n")
        fh.write(json.dumps({"id": "a2", "score": "high"}) + "\n")
    rows = readers.read_json_typed(spark, d, schemas.COMMENTS).orderBy(F.col("id").asc_nulls_first()).collect()
    assert len(rows) == 3
    assert rows[0].id is None
    assert (rows[1].id, rows[1].score) == ("a1", 3)
    assert (rows[2].id, rows[2].score) == ("a2", None)


def test_key_from_file_name(spark):
    d = fresh()
    path = os.path.join(d, "Finished_Home_Team_v_Away_Team_2021-01-02_2021020007.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"id": 1, "tweet": "hi"}) + "\n")
    df = readers.read_json_typed(spark, d, schemas.TWEETS)
    assert [r.game_id for r in readers.key_from_filename(df).collect()] == ["2021020007"]


def test_json_raw_tables_match_parquet(spark, sf001):
    d = fresh()
    for name in ("linescores", "teams", "channels"):
        src = readers.RawTables(spark, sf001).read(name)
        if name in readers.MULTILINE:
            src.coalesce(1).write.json(os.path.join(d, name))
        else:
            src.write.json(os.path.join(d, name))
    a = queries.games_from_linescores(spark, sf001)
    b = readers.RawTables(spark, d, fmt="json")
    from burstline.operators.games import games_from_linescores
    assert compare.spark_rows(a) == compare.spark_rows(games_from_linescores(b.linescores()))


def test_partitioned_rerun_replaces_partitions(spark):
    d = os.path.join(fresh(), "t")
    df = spark.createDataFrame([("g1", 1), ("g2", 2)], "game_id string, v int")
    sinks.write_partitioned(df, d, ["game_id"])
    sinks.write_partitioned(spark.createDataFrame([("g1", 5)], "game_id string, v int"), d, ["game_id"])
    sinks.write_partitioned(spark.createDataFrame([("g1", 5)], "game_id string, v int"), d, ["game_id"])
    got = sorted((r.game_id, r.v) for r in spark.read.schema("v int, game_id string").parquet(d).collect())
    assert got == [("g1", 5), ("g2", 2)]
