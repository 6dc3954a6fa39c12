"""Readers for the landed tables, each with its fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.sources import schemas

_SCHEMAS = {
    "txn_raw": schemas.TXN_RAW,
    "txn_files": schemas.TXN_FILES,
    "txn_exporter_files": schemas.TXN_FILES,
    "station_payloads": schemas.STATION_PAYLOADS,
    "station_status_stored": schemas.STATION_STATUS,
    "station_information": schemas.STATION_PAYLOADS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def txn_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def txn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_files")


def station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_payloads")


def station_status_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_status_stored")


def station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_information")


def txn_exporter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_exporter_files")
