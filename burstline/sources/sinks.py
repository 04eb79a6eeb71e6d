"""Sinks for derived tables and reports.

Partitioned sinks use dynamic partition overwrite, so a rerun replaces exactly
the partitions it writes and never duplicates rows.  Rows are clustered by the
partition keys first, so each task writes few files; Spark splits a large key
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet sink: ``overwrite``, ``append`` or ``errorifexists``."""
    df.write.mode(mode).parquet(path)


def clustered(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` with the rows of a key in few tasks, a large key split over several."""
    return df.hint("rebalance", *(F.col(k) for k in keys))


def write_partitioned(df: DataFrame, path: str, keys: list[str] | tuple[str, ...], cluster: bool = True) -> None:
    """Parquet partitioned by ``keys``; a rerun replaces only the partitions it writes.

    Without ``cluster`` rows are written where they are, for tables whose rows are ``clustered`` already.
    """
    keys = list(keys)
    (
        (clustered(df, keys) if cluster else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """A small report as one headerless CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", "false").csv(path)


def export_json(df: DataFrame, path: str, order: list[str] | tuple[str, ...]) -> None:
    """A small report as one JSON-lines file, rows in ``order``."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").json(path)


def written(df: DataFrame, path: str, keys: list[str] | tuple[str, ...] = (), cluster: bool = True) -> DataFrame:
    """Write a table, by ``keys`` if there are any, and read it back with its own schema, also when it has no rows."""
    write_partitioned(df, path, keys, cluster) if keys else write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def routed(df: DataFrame, reasons: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write sound rows to ``path``/good and the others to ``path``/quarantine, in one pass over ``df``.

    ``reasons`` lists what is wrong with a row.  Returns both tables; quarantined rows carry their ``reasons``.
    """
    rows = df.withColumn("reasons", reasons)
    table = F.when(F.size("reasons") == 0, "good").otherwise("quarantine")
    rows.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(path)
    back = df.sparkSession.read.schema(rows.schema.add("table", "string")).parquet(path)
    return back.where("table = 'good'").select(*df.columns), back.where("table = 'quarantine'").drop("table")
