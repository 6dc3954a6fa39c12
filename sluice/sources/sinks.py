"""Parquet sinks and SQL table publication.

Tables are external: dropping one leaves its files in place, and the files
are the source of truth. Partitioned tables are created once and grow by
registering partitions as they are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Full refresh of ``path`` as Snappy-compressed Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def partition_overwrite(df: DataFrame, path: str, by: Sequence[str], files_per_partition: int | None = None,
                        sort_within: Sequence[str] = ()) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their files.

    Rows are rebalanced on the partition columns: adaptive execution then
    merges small partition values into few tasks (a day in one file when it
    is small) and splits a large value over several tasks of the advisory
    size, so no single task writes a whole large day. ``files_per_partition``
    instead salts each value over a fixed number of files.
    """
    from pyspark.sql import functions as F

    if files_per_partition and files_per_partition > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in by], salt)
    else:
        df = df.hint("rebalance", *by)
    if sort_within:
        df = df.sortWithinPartitions(*by, *sort_within)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy").partitionBy(*by).parquet(path))


def empty_partitions(df: DataFrame, path: str, by: str, values: Sequence) -> None:
    """Leave the partitions ``values`` of a table partitioned by ``by`` without rows.

    Overwriting by partition only reaches partitions that have new rows, so
    each emptied one is overwritten with a file of no rows.
    """
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.drop(by).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/{by}={folder}")


def _ddl(schema: T.StructType, exclude: Sequence[str] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude)


def _split_name(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    db, _ = _split_name(name)
    if db:
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")


def publish_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                  schema_location: str | None = None) -> None:
    """Create the schema if missing, then drop and recreate ``name`` over ``path``."""
    ensure_schema(spark, name, schema_location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def publish_partitioned_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                              by: Sequence[str], schema_location: str | None = None) -> bool:
    """Create the partitioned external table once; a second call changes nothing.

    Returns whether the table is new, so that none of its partitions are registered yet.
    """
    ensure_schema(spark, name, schema_location)
    new = not spark.catalog.tableExists(name)
    cols = _ddl(schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'"
    )
    return new


def partition_sync(spark: SparkSession, name: str, column: str | None = None, values: Sequence[str] = ()) -> None:
    """Register partitions written since the last sync; none are removed.

    With ``column``, only its partitions ``values`` are registered. Without, the
    table's whole folder is listed, which takes longer the more partitions it has.
    """
    if column is None:
        spark.catalog.recoverPartitions(name)
    elif values:
        added = " ".join(f"PARTITION (`{column}` = '{value}')" for value in values)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
    spark.catalog.refreshTable(name)


def table_count(spark: SparkSession, name: str) -> int:
    """Row count read back through the published table."""
    return spark.table(name).count()
