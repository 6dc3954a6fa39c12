"""Loads that change the published transactions beyond new rows: further columns,
kept versions, and creation days that lose all of their rows."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import workspace
from sluice.operators import imputation
from sluice.operators.timeline import with_neighbour, with_number
from sluice.plans import transaction_jobs as jobs
from sluice.plans import transactions as T
from sluice.sources import csv_batches, schemas, sinks, tables
from sluice.storage import path_exists

log = logging.getLogger("sluice.transactions")

TXN = list(schemas.TXN_COLUMNS)
#: Columns that only some exporters send.
OPTIONAL = ["currency", "channel"]
VALUES = TXN[1:]
#: Lines of one id that a single task still sorts.
MANY_LINES = 100_000


# Files of exporters that name and order their columns as they like.

def scan_exporter_files(spark: SparkSession, files: DataFrame, run_dir: str) -> DataFrame:
    """Lines of files whose headers differ, each column found by its name.

    Returns file_name, landed_at, line_no, the transaction columns and the
    OPTIONAL ones as text. Set aside under ``<run_dir>/quarantine``, with their
    reason: whole files whose header lacks a transaction column or repeats a
    name, and lines with more fields than their header.
    """
    names = csv_batches.header_names(F.col("body"))
    reason = F.when(~F.forall(F.array(*map(F.lit, TXN)), lambda c: F.array_contains(names, c)), F.lit("missing_column")).when(
        F.size(F.array_distinct(names)) < F.size(names), F.lit("repeated_column"))
    judged = files.withColumn("reason", reason)
    sinks.parquet_overwrite(judged.where("reason IS NOT NULL").select("file_name", "landed_at", "reason", "body"), f"{run_dir}/quarantine/files")
    stage = f"{run_dir}/scanned"
    sinks.parquet_overwrite(csv_batches.scan_bodies(judged.where("reason IS NULL"), [*TXN, *OPTIONAL]), stage)
    scanned = spark.read.parquet(stage)
    sinks.parquet_overwrite(scanned.where("_fields > _named").select("file_name", "line_no", F.lit("too_many_fields").alias("reason"), "line"),
                            f"{run_dir}/quarantine/lines")
    return scanned.where("_fields <= _named").drop("_fields", "_named", "line")


def load_lines(spark: SparkSession, lines: DataFrame, batch: str, table: str, path: str, run_dir: str) -> None:
    """Clean one batch of lines (source, source_line and text columns) and add it to the published ``table``.

    Each batch is a partition of its own, so loading it again replaces it and
    earlier rows keep their files. Columns that the table lacks are added to it;
    they are NULL in earlier rows.
    """
    extra = [c for c in lines.columns if c not in TXN]
    clean = T.clean_transactions(lines, keep=tuple(extra)).select("source", "source_line", *TXN, *(c for c in extra if c in OPTIONAL))
    kind = clean.withColumn("batch", F.lit(batch))
    created = sinks.publish_partitioned_table(spark, table, path, kind.schema, ["batch"], f"{run_dir}/schema")
    known = spark.table(table).columns
    new = [f for f in clean.schema.fields if f.name not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
        log.info("%s gained columns %s", table, [f.name for f in new])
    sinks.partition_overwrite(kind, path, ["batch"])
    # A batch without rows leaves no folder to register.
    written = [batch] if path_exists(spark, f"{path}/batch={batch}") else []
    sinks.partition_sync(spark, table, None if created else "batch", written)


# Every version of a transaction.

def version_history(all_versions: DataFrame) -> DataFrame:
    """One row per id and version, with the lines that brought and replaced it.

    A line that says the same as the id's line before it brings no version. A
    line that was loaded twice counts once. The cleaned lines are written once
    and dealt out by id, which finds the versions of nearly all ids in a single
    sort. An id with more than MANY_LINES lines is followed file by file, so
    that it is spread over as many tasks as files.
    """
    prepared = T.prepared_lines(all_versions)
    paired = prepared.where("name IS NOT NULL AND company_id IS NOT NULL").groupBy("source", "source_line").agg(
        F.max(F.struct("name", "company_id")).alias("_pair")).select("_pair.*")
    pairs = workspace.staged(imputation.pair_frequency(paired), "name_company_pairs")
    lines = workspace.staged(T.clean_with_mapping(prepared, imputation.dominant_mapping(pairs), keep=("_arrival",)), "cleaned_lines")
    often = workspace.staged(lines.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_LINES).select("id"), "ids_sent_often")
    if often.isEmpty():
        found = _versions_by_id(lines)
    else:
        found = _versions_by_id(lines.join(often, "id", "left_anti")).unionByName(
            _versions_by_file(workspace.staged(lines.join(often, "id", "left_semi"), "lines_sent_often")))
    return found.select("id", F.col("version").cast("int").alias("version"), *VALUES, F.col("_arrival.file").alias("source"),
                        F.col("_arrival.line").alias("source_line"), F.col("_until.file").alias("until_source"), F.col("_until.line").alias("until_line"))


def _versions_by_id(lines: DataFrame) -> DataFrame:
    """Lines that bring a version, with its number and the arrival of the next; every id in one task."""
    order = Window.partitionBy("id").orderBy("_arrival")
    before = lines.withColumns({"_first": F.lag(F.lit(False), 1, True).over(order), **{f"_old_{c}": F.lag(c).over(order) for c in VALUES}})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in VALUES))
    kept = before.where(F.col("_first") | ~same).select(*lines.columns)
    return kept.withColumns({"version": F.row_number().over(order), "_until": F.lead("_arrival").over(order)})


def _versions_by_file(lines: DataFrame) -> DataFrame:
    """The same, with the lines of an id dealt out by their file."""
    file = F.struct("_arrival.batch", "_arrival.landed_at", "_arrival.file")
    lines = lines.dropDuplicates(["id", "_arrival"]).withColumn("_said", F.struct(*VALUES))
    lines = with_neighbour(lines, ["id"], "_arrival", ["_said"], "_before", ahead=False, block=file)
    kept = lines.where(F.col("_before").isNull() | ~F.col("_said").eqNullSafe(F.col("_before._said"))).drop("_before", "_said")
    kept = workspace.staged(kept, "lines_with_news")
    kept = workspace.staged(with_number(kept, ["id"], "_arrival", "version", block=file), "numbered_versions")
    kept = with_neighbour(kept, ["id"], "_arrival", ["_arrival"], "_next", ahead=True, block=file)
    return kept.withColumn("_until", F.col("_next._arrival")).drop("_next")


def as_of(history: DataFrame, loaded: DataFrame) -> DataFrame:
    """The table as it was when only the sources in ``loaded`` (a prefix of the arrivals) had been loaded."""
    known = history.join(loaded.select(F.col("source").alias("_loaded")).distinct(), F.col("source") == F.col("_loaded"), "left_semi")
    last = known.groupBy("id").agg(F.max_by(F.struct(*[c for c in known.columns if c != "id"]), "version").alias("_last"))
    return last.select("id", "_last.*").select("id", *VALUES, "source", "source_line")


# Creation days that ids move between.

def partition_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per creation day: rows before and after a load, and ids that moved out and in. Both states have one row per id."""
    def tagged(rows: DataFrame, own: str, other: str) -> DataFrame:
        day = F.struct("created_at")
        return rows.select("id", day.alias(own), F.lit(None).cast("struct<created_at:date>").alias(other))

    ids = tagged(before, "old", "new").unionByName(tagged(after, "new", "old")).groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    moved = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old.created_at").eqNullSafe(F.col("new.created_at"))
    one, none = F.lit(1), F.lit(0)
    sides = F.array(*(F.struct(F.col(side).alias("day"), (one if side == "old" else none).alias("before"), (one if side == "new" else none).alias("after"))
                      for side in ("old", "new")))
    rows = ids.select(F.explode(sides).alias("s"), moved.alias("moved")).where("s.day IS NOT NULL")
    days = rows.groupBy(F.col("s.day.created_at").alias("created_at")).agg(
        F.sum("s.before").alias("rows_before"), F.sum("s.after").alias("rows_after"),
        F.count_if(F.col("moved") & (F.col("s.before") == 1)).alias("moved_out"), F.count_if(F.col("moved") & (F.col("s.after") == 1)).alias("moved_in"))
    return days.withColumn("state", F.when(F.col("rows_after") == 0, "emptied").when(F.col("rows_before") == 0, "new").otherwise("kept"))


def create_current_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Create ``table``, which owns its files, partitioned by creation day."""
    sinks.ensure_schema(spark, table)
    rows.hint("rebalance", "created_at").write.partitionBy("created_at").saveAsTable(table, format="parquet")


def apply_load(spark: SparkSession, before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` from the state ``before`` to ``after`` and return the moves between its partitions.

    Only partitions whose rows changed are written. Those left without rows are
    dropped, which removes their catalog entry and, as the table owns them, their files.
    """
    moves = workspace.staged(partition_moves(before, after), "partition_moves")
    changed = workspace.staged(jobs.changed_partitions(before, after), "changed_partitions")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    same_day = F.col("created_at").eqNullSafe(F.col("_day"))
    sinks.partition_overwrite(after.join(F.broadcast(changed.select(F.col("created_at").alias("_day"))), same_day, "left_semi"), location, ["created_at"])
    sinks.partition_sync(spark, table)
    for row in moves.where("state = 'emptied'").select("created_at").collect():
        day = "NULL" if row.created_at is None else f"DATE'{row.created_at}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (created_at = {day})")
    return moves


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def schema_evolution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines published, then the exporters' files loaded, which add two columns."""
    run_dir = workspace.new_run_dir(spark, "transactions_schema_evolution")
    table, path = f"bronze_{workspace.run_suffix(run_dir)}.transactions", f"{run_dir}/table"
    raw = tables.txn_raw(spark, data_dir).withColumnsRenamed({"src_file": "source", "src_line": "source_line"})
    load_lines(spark, raw, "raw", table, path, run_dir)
    lines = scan_exporter_files(spark, tables.txn_exporter_files(spark, data_dir), run_dir)
    lines = lines.drop("landed_at").withColumnsRenamed({"file_name": "source", "line_no": "source_line"})
    load_lines(spark, lines, "exporters", table, path, run_dir)
    return spark.table(table).select("source", "source_line", *TXN, *OPTIONAL)


def version_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = workspace.new_run_dir(spark, "transactions_version_history")
    accepted = jobs.csv_scan_job(spark, tables.txn_files(spark, data_dir), run_dir)
    history = version_history(jobs.versions(tables.txn_raw(spark, data_dir), accepted))
    sinks.parquet_overwrite(history, f"{run_dir}/history")
    table = f"bronze_{workspace.run_suffix(run_dir)}.transactions_history"
    sinks.publish_table(spark, table, f"{run_dir}/history", history.schema, f"{run_dir}/schema")
    return spark.table(table)


def emptied_partitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exporters' files to the current table of the raw lines, and report the moves between its days."""
    run_dir = workspace.new_run_dir(spark, "transactions_emptied_partitions")
    raw = tables.txn_raw(spark, data_dir)
    lines = scan_exporter_files(spark, tables.txn_exporter_files(spark, data_dir), run_dir).select("file_name", "landed_at", "line_no", *TXN)
    before, after = jobs.before_and_after(raw, lines)
    table = f"bronze_{workspace.run_suffix(run_dir)}.transactions_current"
    create_current_table(spark, before, table)
    return apply_load(spark, before, after, table)
