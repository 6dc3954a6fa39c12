"""Batch readers for files as they land in object storage.

These read the raw files directly, for deployments where exports and feed
documents land as individual files rather than as rows of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.cleaning import normalize_headers
from sluice.sources import schemas
from sluice.storage import path_exists

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _ntz(ts):
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def read_csv_text(spark: SparkSession, path: str, corrupt_column: str | None = None) -> DataFrame:
    """Headed CSV files with every column as text; CRLF and LF both accepted.

    Doubled quotes inside quoted fields read as one quote. Header names lose
    surrounding white space and name the columns, in any order; a column that
    they lack is NULL. All files must have the same header: one that differs
    fails the read instead of swapping values. Short lines are padded with NULLs; with
    ``corrupt_column`` set, lines with too few or too many fields keep their
    raw text in that column. Files are split across tasks (no multiLine).
    Adds ``src_file``, the path of the file each line came from.
    """
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    fields = [T.StructField(c, T.StringType()) for c in header]
    if corrupt_column:
        fields.append(T.StructField(corrupt_column, T.StringType()))
    reader = spark.read.schema(T.StructType(fields)).option("header", True).option("escape", '"')
    reader = reader.option("enforceSchema", False).option("mode", "PERMISSIVE")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    df = reader.csv(path)
    named = normalize_headers(df.withColumn("src_file", F.col("_metadata.file_path")))
    kept = [*schemas.TXN_COLUMNS, *[corrupt_column] * bool(corrupt_column), "src_file"]
    return named.select(*(F.col(c) if c in named.columns else F.lit(None).cast("string").alias(c) for c in kept))


def read_landed_documents(spark: SparkSession, path: str, system_from_path: str = "gbfs/([^/]+)/") -> DataFrame:
    """Landed JSON documents, one row per file, in the station payload shape.

    object_key is the file path, received_at the file's modification time
    (zoneless UTC), system_id the first group of ``system_from_path`` in the
    path, body the whole text.
    """
    df = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    key = F.col("_metadata.file_path")
    return df.select(
        key.alias("object_key"),
        F.regexp_extract(key, system_from_path, 1).alias("system_id"),
        _ntz(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("body"),
    )


def partition_scan(spark: SparkSession, path: str, days: list[str], schema: T.StructType = schemas.STATION_STATUS,
                   column: str = "dt") -> DataFrame:
    """The stored rows of the given days of a partitioned table; a missing day is empty.

    Only the folders of those days are listed and read, however many others
    the table has.
    """
    folders = [f"{path}/{column}={day}" for day in sorted(set(days))]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)
