"""Intermediate tables in the session's shared folder.

A job that reads a result more than once, or whose lineage would grow with each
pass, writes it here and reads it back.  The files outlive lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from burstline.config import checkpoint_root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder name that no other run uses."""
    return f"{checkpoint_root(spark)}/burstline/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back with its own schema, also when empty."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
