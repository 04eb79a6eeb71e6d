"""A table with one row per key, kept current by merging further rows into it.

Rows lie in a fixed number of buckets by a hash of their key.  A merge rewrites the buckets
that its rows fall into, in a folder of its own, and then appends one small file to the
table's history, which makes all of them current at once.  A merge that stops before that
leaves the table as it was, and may be run again.  One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_HISTORY = "bucket int, version long, folder string"


class KeyedTable:
    """``merge`` makes one row per key of the rows given; its result must not depend on their order.

    The number of buckets is fixed when the table is first written; each should fit a task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.merge, self.buckets = spark, path, schema, key, merge, buckets
        spark.createDataFrame([], _HISTORY).write.mode("append").parquet(f"{path}/history")

    def _current(self) -> list:
        """The newest version and folder of each bucket: at most one row per bucket."""
        history = self.spark.read.schema(_HISTORY).parquet(f"{self.path}/history")
        return history.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("x")).select("bucket", "x.*").collect()

    def _read(self, current: list) -> DataFrame:
        if not current:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{x.folder}/bucket={x.bucket}" for x in current))

    def read(self) -> DataFrame:
        """All rows, as of the last merge that ended."""
        return self._read(self._current())

    def add(self, rows: DataFrame) -> None:
        """Merge rows into the table; adding the same ones again changes nothing."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.schema.fieldNames())
        touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        current = self._current()
        version, folder = max((x.version for x in current), default=0) + 1, uuid.uuid4().hex
        merged = self.merge(self._read([x for x in current if x.bucket in touched]).unionByName(rows))
        merged.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        now = self.spark.createDataFrame([(b, version, folder) for b in sorted(touched)], _HISTORY)
        now.coalesce(1).write.mode("append").parquet(f"{self.path}/history")
