"""The station status job: landed snapshots to the dt-partitioned status table.

Per run:

1. Every payload is parsed once and staged with its verdict and its typed
   readings, so rejects and readings come from one parse; the valid readings
   are staged as rows too, as the merge and the audit both read them.
2. The days the incoming readings touch are the only data collected to the
   driver; only those partitions of the table are read (partition pruning),
   merged and rewritten.
3. Keep-last per (dt, station_id, last_reported) ranks stored rows below
   incoming ones, then by arrival (received_at, object_key, array position).
4. The merged days are staged, audited, then written with dynamic partition
   overwrite, so days without incoming rows keep their files untouched.
5. New partitions are registered in the catalog.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import dedup
from sluice.sources import landed_files, schemas, sinks, station_feed, tables
from sluice.storage import path_exists
from sluice.workspace import staged

log = logging.getLogger("sluice.stations")

STATUS_COLUMNS = list(schemas.STATION_COLUMNS)
KEY = ["dt", "station_id", "last_reported"]
ARRIVAL = ["_src", "received_at", "object_key", "position"]
ORDER_IN_FILE = ["last_reported", "station_id"]
#: What a station reports about itself, without its key and the snapshot it came with.
REPORTED = STATUS_COLUMNS[STATUS_COLUMNS.index("num_bikes_available"):STATUS_COLUMNS.index("last_reported")]
#: Tasks that parse documents, so that cores which are done early take over from others.
TASKS_PER_CORE = 3
DEFAULT_STATUS_TABLE = "bronze.station_status"


def readings_with_arrival(payloads: DataFrame) -> DataFrame:
    """Valid readings with the document's arrival columns, before deduplication."""
    decoded = station_feed.decode_documents(payloads)
    return station_feed.valid_readings(decoded, keep=("object_key", "system_id", "received_at"))


def station_readings(payloads: DataFrame) -> DataFrame:
    """Typed, valid readings: object_key, position and the 13 status columns."""
    return readings_with_arrival(payloads).select("object_key", "position", *STATUS_COLUMNS)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    return station_feed.rejected(station_feed.decode_documents(payloads))


def _tag_stored(stored: DataFrame) -> DataFrame:
    return stored.select(
        *STATUS_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("object_key"), F.lit(None).cast("int").alias("position"),
    )


def _tag_incoming(incoming: DataFrame) -> DataFrame:
    return incoming.select(*STATUS_COLUMNS, F.lit(1).alias("_src"), "received_at", "object_key", "position")


def _arrival_order() -> list[Column]:
    return [F.col(c) for c in ARRIVAL]


def keep_last_readings(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge stored rows and incoming readings, keeping the last arrival per key."""
    parts = _tag_incoming(incoming)
    if stored is not None:
        parts = _tag_stored(stored).unionByName(parts)
    return dedup.keep_last(parts, KEY, _arrival_order()).select(*STATUS_COLUMNS)


def merged_status(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole table after an upsert, as a lazy plan.

    Only days with incoming rows are merged; the other days' stored rows pass
    through unchanged (an anti-join against the small set of touched days).
    """
    touched = incoming.select("dt").distinct()
    untouched = stored.join(touched, "dt", "left_anti").select(*STATUS_COLUMNS)
    stored_touched = stored.join(touched, "dt", "left_semi")
    return untouched.unionByName(keep_last_readings(stored_touched, incoming))


def merge_audit(stored: DataFrame, incoming: DataFrame, merged: DataFrame) -> DataFrame:
    """Per touched day: stored rows before, incoming rows and rows after the merge."""
    inc = incoming.groupBy("dt").agg(F.count(F.lit(1)).alias("incoming"))
    st = stored.join(inc.select("dt"), "dt", "left_semi").groupBy("dt").agg(F.count(F.lit(1)).alias("stored"))
    mg = merged.join(inc.select("dt"), "dt", "left_semi").groupBy("dt").agg(F.count(F.lit(1)).alias("merged"))
    return (
        inc.join(st, "dt", "left").join(mg, "dt", "left")
        .select("dt", F.coalesce("stored", F.lit(0)).alias("stored"), "incoming",
                F.coalesce("merged", F.lit(0)).alias("merged"))
    )


@dataclass
class IngestRun:
    table: str
    path: str
    days: list[str]
    audit: list[tuple[str, int, int, int]] = field(default_factory=list)
    rejects_path: str = ""


def _stage_payloads(payloads: DataFrame, stage_path: str) -> None:
    """Parse every body once and keep the verdict and the typed readings.

    Parsing takes most of the time of an ingest, so documents are dealt out
    evenly first, however few files they landed in.
    """
    tasks = TASKS_PER_CORE * payloads.sparkSession.sparkContext.defaultParallelism
    decoded = station_feed.decode_documents(payloads.repartition(tasks, "object_key"))
    docs = station_feed.with_readings(decoded).select(
        "object_key", "system_id", "received_at", "snapshot_ts", "dt", "reason", "missing", "readings")
    sinks.parquet_overwrite(docs, stage_path)


def read_status_table(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schemas.STATION_STATUS).parquet(path)


def ingest_payloads(spark: SparkSession, payloads: DataFrame, table_path: str, table: str, run_dir: str,
                    files_per_day: int | None = None) -> IngestRun:
    """Upsert a batch of landed payloads into the station status table.

    Rejected documents are written to ``<run_dir>/rejects`` with their
    reason instead of failing the run.
    """
    stage = f"{run_dir}/staged_payloads"
    _stage_payloads(payloads, stage)
    documents = spark.read.parquet(stage)
    rejects_path = f"{run_dir}/rejects"
    sinks.parquet_overwrite(documents.where(F.col("reason").isNotNull()).select(
        "object_key", "system_id", "received_at", "reason", "missing"), rejects_path)

    incoming_path = f"{run_dir}/incoming"
    sinks.parquet_overwrite(
        station_feed.valid_readings(documents, keep=("object_key", "system_id", "received_at")), incoming_path)
    incoming = spark.read.parquet(incoming_path)
    days = sorted(r["dt"] for r in incoming.select("dt").distinct().collect())

    new = sinks.publish_partitioned_table(spark, table, table_path, schemas.STATION_STATUS, ["dt"],
                                          f"{run_dir}/schema")
    run = IngestRun(table, table_path, days, rejects_path=rejects_path)
    if not days:
        sinks.partition_sync(spark, table, None if new else "dt")
        return run

    stored_touched = (landed_files.partition_scan(spark, table_path, days)
                      if path_exists(spark, table_path) else None)
    merged_path = f"{run_dir}/merged"
    sinks.parquet_overwrite(keep_last_readings(stored_touched, incoming), merged_path)
    merged = spark.read.schema(schemas.STATION_STATUS).parquet(merged_path)

    stored_for_audit = stored_touched if stored_touched is not None else spark.createDataFrame([], schemas.STATION_STATUS)
    run.audit = [
        (r["dt"], r["stored"], r["incoming"], r["merged"])
        for r in merge_audit(stored_for_audit, incoming, merged).orderBy("dt").collect()
    ]
    for dt, s, i, m in run.audit:
        log.info("partition dt=%s: stored=%d + incoming=%d -> merged=%d", dt, s, i, m)

    sinks.partition_overwrite(merged, table_path, ["dt"], files_per_day, ORDER_IN_FILE)
    sinks.partition_sync(spark, table, None if new else "dt", days)
    return run


def rebuild_days(spark: SparkSession, payloads: DataFrame, table_path: str, table: str, run_dir: str,
                 days: list[str] | None = None, files_per_day: int | None = None) -> IngestRun:
    """Rebuild whole days of the table from the kept raw documents alone.

    The chosen days are recomputed as an upsert into an empty table and
    replace only their own partitions; other days are neither read nor
    changed. A chosen day for which the documents hold no valid reading is
    left without rows. ``days=None`` rebuilds every day found in the documents.
    """
    incoming = readings_with_arrival(payloads)
    if days is not None:
        incoming = incoming.where(F.col("dt").isin(list(days)))
    rebuilt_path = f"{run_dir}/rebuilt"
    sinks.parquet_overwrite(keep_last_readings(None, incoming), rebuilt_path)
    rebuilt = spark.read.schema(schemas.STATION_STATUS).parquet(rebuilt_path)
    new = sinks.publish_partitioned_table(spark, table, table_path, schemas.STATION_STATUS, ["dt"],
                                          f"{run_dir}/schema")
    found = sorted(r["dt"] for r in rebuilt.select("dt").distinct().collect())
    sinks.partition_overwrite(rebuilt, table_path, ["dt"], files_per_day, ORDER_IN_FILE)
    vacated = [d for d in days or [] if d not in found and path_exists(spark, f"{table_path}/dt={d}")]
    sinks.empty_partitions(rebuilt, table_path, "dt", vacated)
    sinks.partition_sync(spark, table, None if new else "dt", [*found, *vacated])
    return IngestRun(table, table_path, found)


def reading_revisions(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Readings whose versions, stored or landed, contradict each other.

    The upsert keeps the last version and overwrites the others silently; this
    names the columns in which they differ, a NULL being a value of its own.
    One aggregate that combines before the shuffle, so a reading that was sent
    very often costs one row per task.
    """
    versions = dedup.union_common_columns(None if stored is None else _tag_stored(stored), _tag_incoming(incoming))
    names = sorted(REPORTED)
    arrival = F.struct(*ARRIVAL)
    found = versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        *[((F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)).alias(f"_{c}") for c in names],
        F.min_by("num_bikes_available", arrival).alias("first_bikes"),
        F.max_by("num_bikes_available", arrival).alias("last_bikes"),
    )
    changed = F.concat_ws(",", *[F.when(F.col(f"_{c}"), F.lit(c)) for c in names])
    return found.withColumn("changed", changed).where(F.col("changed") != "").select(
        *KEY, "versions", "changed", "first_bikes", "last_bikes")


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows per partition visible through the published table."""
    return spark.table(table).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def readings_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_readings(tables.station_payloads(spark, data_dir))


def payload_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_rejects(tables.station_payloads(spark, data_dir))


def _landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every landed document, decoded once however often they are read."""
    return staged(readings_with_arrival(tables.station_payloads(spark, data_dir)), "landed_readings")


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table an ingest of every landed document leaves, as a lazy plan."""
    return merged_status(tables.station_status_stored(spark, data_dir), _landed_readings(spark, data_dir))


def merge_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = tables.station_status_stored(spark, data_dir)
    incoming = _landed_readings(spark, data_dir)
    return merge_audit(stored, incoming, merged_status(stored, incoming))


def reading_revisions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_revisions(tables.station_status_stored(spark, data_dir),
                             readings_with_arrival(tables.station_payloads(spark, data_dir)))


def day_rebuild_table(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Rebuild every day of the documents into a fresh table and return those rows."""
    from sluice import workspace

    run_dir = workspace.new_run_dir(spark, "station_day_rebuild")
    table = f"bronze_{workspace.run_suffix(run_dir)}.station_status"
    run = rebuild_days(spark, tables.station_payloads(spark, data_dir), f"{run_dir}/table", table, run_dir, days)
    return spark.table(run.table).where(F.col("dt").isin(run.days)).select(*STATUS_COLUMNS)
