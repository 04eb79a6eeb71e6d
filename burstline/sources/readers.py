"""Readers of the raw dumps with fixed schemas.

Raw dumps are JSON lines (forum, tweets, linescores), one JSON document per
file (live feeds, the team list) or Parquet copies of either.  Schemas are never
inferred: a fixed schema keeps the scan pruned to the columns a job reads and
turns mistyped fields into nulls instead of failures.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from burstline import schemas

# Raw tables whose JSON form holds one document per file rather than one per line.
MULTILINE = {"livefeeds", "teams"}


def read_json_typed(spark: SparkSession, paths, schema: StructType, multiline: bool = False) -> DataFrame:
    """JSON with a fixed schema; a bad line becomes a row of nulls."""
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.option("recursiveFileLookup", "true").json(paths)


def read_json_schema_file(spark: SparkSession, paths, schema_file: str, multiline: bool = False) -> DataFrame:
    """JSON with a schema kept as a Spark JSON schema document, in any storage that Spark reads."""
    document = spark.read.text(schema_file, wholetext=True).first()[0]
    return read_json_typed(spark, paths, StructType.fromJson(json.loads(document)), multiline)


def read_parquet_typed(spark: SparkSession, paths, schema: StructType, base_path: str | None = None) -> DataFrame:
    """Parquet with a fixed schema, optionally with partition discovery under ``base_path``."""
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*([paths] if isinstance(paths, str) else paths))


def key_from_filename(df: DataFrame, out: str = "game_id", file_col: str | None = None) -> DataFrame:
    """Game id from a landing file name: the text after the last ``_`` up to the next ``.``.

    ``file_col`` names a column holding the file name; by default the scan's
    own file metadata is used.
    """
    name = F.col(file_col) if file_col else F.col("_metadata.file_name")
    return df.withColumn(out, F.substring_index(F.substring_index(name, "_", -1), ".", 1))


def read_team_document(spark: SparkSession, path: str) -> DataFrame:
    """The league's team list stored as one JSON document holding ``teams[]``, one row per team."""
    doc = StructType([StructField("teams", ArrayType(schemas.TEAMS), True)])
    return read_json_typed(spark, path, doc, multiline=True).select(F.inline("teams"))


class RawTables:
    """The raw dumps of one data folder, read with their fixed schemas.

    ``fmt`` is ``parquet`` (``<dir>/<name>.parquet``) or ``json``
    (``<dir>/<name>/`` folders of JSON files).  The session time zone is set to
    UTC, since all derived times are UTC instants.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, name: str) -> str:
        if self.fmt == "parquet":
            return os.path.join(self.data_dir, f"{name}.parquet")
        return os.path.join(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        schema = schemas.RAW[name]
        if self.fmt == "parquet":
            return read_parquet_typed(self.spark, self.path(name), schema)
        return read_json_typed(self.spark, self.path(name), schema, multiline=name in MULTILINE)

    def comments(self) -> DataFrame:
        return self.read("comments")

    def submissions(self) -> DataFrame:
        return self.read("submissions")

    def archive_submissions(self) -> DataFrame:
        return self.read("archive_submissions")

    def tweets(self) -> DataFrame:
        return self.read("tweets")

    def linescores(self) -> DataFrame:
        return self.read("linescores")

    def livefeeds(self) -> DataFrame:
        return self.read("livefeeds")

    def teams(self) -> DataFrame:
        return self.read("teams")

    def channels(self) -> DataFrame:
        return self.read("channels")
