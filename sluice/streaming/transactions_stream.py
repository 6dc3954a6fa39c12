"""Continuous ingestion of landed CSV batch files into the current per-id table.

State lives in files, so a restart from the streaming checkpoint resumes
after the last committed batch:

* the current table, partitioned by created_at;
* pair counts per source: the raw lines (``batch=-1``) and each micro-batch
  (``batch=<id>``), written with overwrite so a replayed batch replaces its
  own counts instead of adding them twice.

Per micro-batch: scan the lines of its files, quarantine lines with too many
fields, record its pair counts, clean each file's lines with the mapping of all
counts up to that file, keep the last version per id within the batch, and
rewrite only the created_at partitions the batch touches (where its ids now
live, and where their previous versions lived). The result is the same however
files are spread over batches. As new ids are created on most days, a batch
rewrites much of the table, so a backlog is best taken in few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import imputation
from sluice.operators.dedup import keep_last_by_struct
from sluice.plans import transaction_jobs as J
from sluice.plans import transactions as T_
from sluice.sources import csv_batches, schemas, sinks
from sluice.storage import path_exists

PAIRS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("company_id", T.StringType()),
    T.StructField("freq", T.LongType()), T.StructField("batch", T.LongType()),
])


def _write_pairs(pairs: DataFrame, pairs_path: str, batch: int) -> None:
    sinks.partition_overwrite(pairs.withColumn("batch", F.lit(batch).cast("bigint")), pairs_path, ["batch"])


def bootstrap(spark: SparkSession, raw: DataFrame, table_path: str, pairs_path: str) -> None:
    """The starting state: the current table and pair counts built from the raw lines alone."""
    _write_pairs(T_.name_company_pairs(raw), pairs_path, -1)
    J.write_current(spark, J.current_by_id(J.versions(raw, None)), table_path)


def apply_files(spark: SparkSession, files: DataFrame, batch_id: int, table_path: str, pairs_path: str,
                work_dir: str) -> None:
    run = f"{work_dir}/batch={batch_id}"
    sinks.parquet_overwrite(csv_batches.scan_bodies(files), f"{run}/scanned")
    scanned = spark.read.parquet(f"{run}/scanned")
    sinks.parquet_overwrite(csv_batches.overlong_lines(scanned), f"{run}/quarantine/overlong_lines")
    accepted = csv_batches.accepted_lines(scanned)

    versions = J.versions(None, accepted).withColumn("_file", F.struct("_arrival.landed_at", "_arrival.file"))
    prepared = T_.prepared_lines(versions)
    own = prepared.where("name IS NOT NULL AND company_id IS NOT NULL").groupBy("name", "company_id", "_file")
    sinks.parquet_overwrite(own.agg(F.count(F.lit(1)).alias("freq")), f"{run}/pairs")
    own = spark.read.parquet(f"{run}/pairs")
    _write_pairs(own.groupBy("name", "company_id").agg(F.sum("freq").alias("freq")), pairs_path, batch_id)
    earlier = (spark.read.schema(PAIRS_SCHEMA).parquet(pairs_path).where(F.col("batch") < batch_id)
               .groupBy("name", "company_id").agg(F.sum("freq").alias("freq")))
    mapping = imputation.dominant_mapping_by_step(prepared, earlier, own, "_file")
    clean = T_.clean_with_mapping(prepared, mapping, keep=("source", "source_line", "_arrival", "_file"), step="_file").drop("_file")
    latest = keep_last_by_struct(clean, ["id"], ["_arrival"]).select(*J.CURRENT)
    sinks.parquet_overwrite(latest, f"{run}/incoming")
    incoming = spark.read.schema(schemas.CURRENT_TXN).parquet(f"{run}/incoming")

    if path_exists(spark, table_path):
        current = spark.read.schema(schemas.CURRENT_TXN).parquet(table_path)
        previous_days = current.select("id", "created_at").join(incoming.select("id"), "id", "left_semi")
        touched = incoming.select("created_at").unionByName(previous_days.select("created_at")).distinct()
        days = [r["created_at"] for r in touched.collect()]
        wanted = F.col("created_at").isin([d for d in days if d is not None])
        if None in days:
            wanted = wanted | F.col("created_at").isNull()
        kept = current.where(wanted).join(incoming.select("id"), "id", "left_anti")
        merged = kept.select(*J.CURRENT).unionByName(incoming.select(*J.CURRENT))
    else:
        merged, days = incoming, []
    sinks.parquet_overwrite(merged, f"{run}/merged")
    J.replace_days(spark.read.schema(schemas.CURRENT_TXN).parquet(f"{run}/merged"), table_path, days)


def start_transactions_stream(files: DataFrame, table_path: str, pairs_path: str, checkpoint_dir: str,
                              work_dir: str, available_now: bool = False,
                              interval: str = "10 minutes") -> StreamingQuery:
    """Start the stream over ``files`` (a streaming frame of file_name, landed_at, body)."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_files(batch.sparkSession, batch, batch_id, table_path, pairs_path, work_dir)

    writer = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
