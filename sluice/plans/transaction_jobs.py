"""Batch loads, quarantine, reports, profiles and checks around the
transactions master table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import workspace
from sluice.functions import dates, numbers, text
from sluice.operators import cleaning, drift, graph, imputation, profiling, quality, stats
from sluice.operators.dedup import keep_last_by_struct
from sluice.operators.projection import evaluate_once
from sluice.plans import transactions as T
from sluice.sources import csv_batches, schemas, sinks, tables

log = logging.getLogger("sluice.transactions")

TXN = list(schemas.TXN_COLUMNS)
CURRENT = [f.name for f in schemas.CURRENT_TXN.fields]


def text_lines(raw: DataFrame) -> DataFrame:
    """Raw lines after null tokens and trimming only, as the profiles judge them."""
    return raw.transform(cleaning.null_tokens, TXN).transform(cleaning.trim_strings)


# Landed CSV batches.

def scan_landed_files(files: DataFrame) -> DataFrame:
    return csv_batches.scan_bodies(files)


def csv_lines_as_raw(accepted: DataFrame) -> DataFrame:
    """Accepted CSV lines in the shape of raw transaction lines."""
    return accepted.select(*TXN, F.col("file_name").alias("src_file"), F.col("line_no").alias("src_line"))


def csv_scan_job(spark: SparkSession, files: DataFrame, run_dir: str) -> DataFrame:
    """Scan the bodies; write lines with too many fields to the quarantine.

    Returns the accepted lines (file_name, landed_at, line_no and the seven
    text fields).
    """
    stage = f"{run_dir}/scanned"
    sinks.parquet_overwrite(scan_landed_files(files), stage)
    scanned = spark.read.parquet(stage)
    sinks.parquet_overwrite(csv_batches.overlong_lines(scanned), f"{run_dir}/quarantine/overlong_lines")
    return csv_batches.accepted_lines(scanned).select("file_name", "landed_at", "line_no", *TXN)


def landing_to_master_job(spark: SparkSession, files: DataFrame, run_dir: str, table: str) -> T.MasterRun:
    """Landed CSV files to the published master table, all files as one batch."""
    accepted = csv_scan_job(spark, files, run_dir)
    return T.run_master_job(spark, csv_lines_as_raw(accepted), run_dir, table)


# Incremental load by id.

def versions(raw: DataFrame | None, accepted_csv: DataFrame | None) -> DataFrame:
    """All versions with their source, source line and arrival order.

    Raw lines arrive first, by src_file then src_line; CSV lines after them,
    by landed_at, file_name and line_no.
    """
    parts = []
    if raw is not None:
        parts.append(raw.select(
            *TXN, F.col("src_file").alias("source"), F.col("src_line").alias("source_line"),
            F.struct(F.lit(0).alias("batch"), F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                     F.col("src_file").alias("file"), F.col("src_line").alias("line")).alias("_arrival")))
    if accepted_csv is not None:
        parts.append(accepted_csv.select(
            *TXN, F.col("file_name").alias("source"), F.col("line_no").alias("source_line"),
            F.struct(F.lit(1).alias("batch"), F.col("landed_at"), F.col("file_name").alias("file"),
                     F.col("line_no").alias("line")).alias("_arrival")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_by_id(all_versions: DataFrame) -> DataFrame:
    """Clean every version together, then keep the last-arriving version per id."""
    clean = T.clean_transactions(all_versions, keep=("source", "source_line", "_arrival"))
    latest = keep_last_by_struct(clean, ["id"], ["_arrival"])
    return latest.select(*CURRENT)


def before_and_after(raw: DataFrame, accepted_csv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``current_by_id`` of the raw lines alone, and of the raw and landed lines together.

    Which line of an id is its last does not depend on the repair of names and
    company ids, the only step in which the two differ. So one shuffle of the
    lines finds both states; they are written once and repaired when read.
    """
    lines = T.prepared_lines(versions(raw, accepted_csv))
    counted = lines.where("name IS NOT NULL AND company_id IS NOT NULL").groupBy("name", "company_id")
    pairs = workspace.staged(counted.agg(
        F.count_if(F.col("_arrival.batch") == 0).alias("before"), F.count(F.lit(1)).alias("after")), "name_company_pairs")
    line = F.struct("_arrival", *TXN[1:])
    typed = cleaning.apply_business_rules(cleaning.drop_missing_key(evaluate_once(lines.select(*TXN, "_arrival"))))
    last = workspace.staged(typed.groupBy("id").agg(
        *(F.max(F.when(F.col("_arrival.batch") == batch, line)).alias(name) for batch, name in enumerate(("raw", "landed")))), "last_lines")

    def repaired(newest: Column, count: str) -> DataFrame:
        known = pairs.where(F.col(count) > 0).select("name", "company_id", F.col(count).alias("freq"))
        rows = last.select("id", newest.alias("_line")).where("_line IS NOT NULL").select("id", "_line.*")
        whole = imputation.impute_pair(rows, imputation.dominant_mapping(known))
        return whole.select(*TXN, F.col("_arrival.file").alias("source"), F.col("_arrival.line").alias("source_line"))

    return repaired(F.col("raw"), "before"), repaired(F.coalesce("landed", "raw"), "after")


def row_digest(cols: Sequence[str]) -> Column:
    """A 64-bit digest of a row; NULL flags keep (NULL, x) apart from (x, NULL)."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def _partition_digest(df: DataFrame) -> DataFrame:
    """Per created_at partition: row count and an order-free digest of its rows."""
    h = row_digest(CURRENT)
    return df.groupBy("created_at").agg(F.count(F.lit(1)).alias("_n"), F.sum(h.cast("decimal(38,0)")).alias("_h"))


def changed_partitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """created_at values whose rows differ between two versions of the table."""
    o, n = _partition_digest(old), _partition_digest(new)
    joined = o.alias("o").join(n.alias("n"), F.col("o.created_at").eqNullSafe(F.col("n.created_at")), "full")
    differs = ~(F.col("o._n").eqNullSafe(F.col("n._n")) & F.col("o._h").eqNullSafe(F.col("n._h")))
    return joined.where(differs).select(F.coalesce("n.created_at", "o.created_at").alias("created_at"))


def replace_days(rows: DataFrame, path: str, days: list) -> None:
    """Make ``rows`` the whole content of the created_at partitions ``days``, also of those left without rows."""
    there = {r["created_at"] for r in rows.select("created_at").distinct().collect()}
    sinks.partition_overwrite(rows, path, ["created_at"])
    sinks.empty_partitions(rows, path, "created_at", [d for d in days if d not in there])


def write_current(spark: SparkSession, new_state: DataFrame, path: str) -> list | None:
    """Rewrite only the created_at partitions whose rows changed.

    A table that does not exist yet is written whole (returns None).
    Otherwise the comparison runs on per-partition digests (partial
    aggregates), only the changed partition values reach the driver, and
    ``new_state`` is read again for the write, so callers pass a frame that
    starts from staged rows. Rows with NULL created_at live in a partition of their own.
    """
    from sluice.storage import path_exists

    if not path_exists(spark, path):
        sinks.partition_overwrite(new_state, path, ["created_at"])
        return None
    old = spark.read.schema(schemas.CURRENT_TXN).parquet(path)
    changed = [r["created_at"] for r in changed_partitions(old, new_state).collect()]
    if not changed:
        return []
    wanted = F.col("created_at").isin([d for d in changed if d is not None])
    if None in changed:
        wanted = wanted | F.col("created_at").isNull()
    replace_days(new_state.where(wanted), path, changed)
    log.info("rewrote %d created_at partitions", len(changed))
    return changed


def upsert_by_id_job(spark: SparkSession, raw: DataFrame, files: DataFrame, run_dir: str) -> str:
    """Build the current table from the raw lines, then apply the landed CSV batches."""
    path = f"{run_dir}/current"
    before, after = before_and_after(raw, csv_scan_job(spark, files, run_dir))
    write_current(spark, before, path)
    write_current(spark, after, path)
    return path


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CURRENT_TXN).parquet(path).select(*CURRENT)


def brand_day_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Brand-days whose paid amount later loads have changed.

    Both states have one row per id. An id counts as changed in a brand-day
    if its paid amount there differs, having none being different from any
    amount. Brand-days without rows before can't have been reported, so they
    give no row.
    """
    paid = F.when(F.col("status") == "paid", F.col("amount"))
    none = F.lit(None).cast("double")
    day = ["name", "created_at"]
    rows = before.select("id", *day, paid.alias("_before"), none.alias("_after"), F.lit(True).alias("_known")).unionByName(
        after.select("id", *day, none.alias("_before"), paid.alias("_after"), F.lit(False).alias("_known")))
    per_id = rows.groupBy("id", *day).agg(
        F.max("_before").alias("_before"), F.max("_after").alias("_after"), F.max("_known").alias("_known"))
    return per_id.groupBy(*day).agg(
        F.count_if(~F.col("_before").eqNullSafe(F.col("_after"))).alias("changed_ids"),
        F.coalesce(F.sum("_before"), F.lit(0.0)).alias("paid_before"),
        F.coalesce(F.sum("_after"), F.lit(0.0)).alias("paid_after"),
        F.max("_known").alias("_known"),
    ).where(F.col("_known") & (F.col("changed_ids") > 0)).drop("_known")


# Quarantine.

QUARANTINE_RULES = (
    "id_missing", "id_malformed", "name_missing", "name_corrupt", "company_id_missing",
    "company_id_malformed", "status_invalid", "amount_missing", "amount_invalid",
    "created_at_missing", "created_at_invalid", "paid_at_invalid", "paid_at_before_created",
)


def quarantine(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line that cleaning drops or alters, with the sorted list of failed checks.

    Columns in ``keep`` are carried along unchanged.
    """
    t = text_lines(raw)
    c = F.col
    created, paid = dates.parse_date(c("created_at")), dates.parse_date(c("paid_at"))
    checks = {
        "id_missing": c("id").isNull(),
        "id_malformed": c("id").isNotNull() & ~text.is_hex_id(c("id")),
        "name_missing": c("name").isNull(),
        "name_corrupt": text.has_marker(c("name")),
        "company_id_missing": c("company_id").isNull(),
        "company_id_malformed": c("company_id").isNotNull() & ~text.is_hex_id(c("company_id")),
        "status_invalid": ~F.coalesce(c("status").isin(*cleaning.VALID_STATUSES), F.lit(False)),
        "amount_missing": c("amount").isNull(),
        "amount_invalid": c("amount").isNotNull() & numbers.parse_amount(c("amount")).isNull(),
        "created_at_missing": c("created_at").isNull(),
        "created_at_invalid": c("created_at").isNotNull() & created.isNull(),
        "paid_at_invalid": c("paid_at").isNotNull() & paid.isNull(),
        "paid_at_before_created": paid < created,
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in sorted(QUARANTINE_RULES)]))
    return (
        t.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("src_file", "src_line", "reasons",
                (~F.coalesce(text.is_hex_id(c("id")), F.lit(False))).alias("dropped"), *keep)
    )


def quarantine_job(spark: SparkSession, raw: DataFrame, master_dir: str) -> DataFrame:
    """Write the quarantined lines, with their raw text, next to the master table.

    Returns them from the written files, without the raw text.
    """
    raw_text = {f"raw_{c}": F.col(c) for c in TXN}
    path = f"{master_dir}/quarantine"
    sinks.parquet_overwrite(quarantine(raw.withColumns(raw_text), keep=list(raw_text)), path)
    return spark.read.parquet(path).drop(*raw_text)


# Reports over the master table.

def status_distribution(master: DataFrame) -> DataFrame:
    return master.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def null_amount_count(master: DataFrame) -> DataFrame:
    return master.agg(F.count_if(F.col("amount").isNull()).alias("null_amount_rows"))


def date_order_violations(master: DataFrame) -> DataFrame:
    return master.agg(F.count_if(F.col("paid_at") < F.col("created_at")).alias("violations"))


def duplicate_ids(clean: DataFrame) -> DataFrame:
    """Ids on two or more kept rows, with the number of distinct versions.

    Versions are the distinct value tuples (grouping treats NULLs as equal);
    the first aggregate is partial, so a hot id costs one row per version
    and task.
    """
    version = ["name", "company_id", "amount", "status", "created_at", "paid_at"]
    per_version = clean.groupBy("id", *version).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("lines") >= 2)
    )


def amount_quantiles_approx(clean: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 100000) -> DataFrame:
    """Approximate amount quantiles from a mergeable sketch (rank error <= n / accuracy)."""
    q = F.percentile_approx("amount", list(qs), accuracy)
    values = clean.where(F.col("amount").isNotNull()).agg(q.alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "amount")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in qs]), F.col("_i") + 1).alias("q"), "amount")


def distinct_ids_approx(clean: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct ids per (name, created_at) from one mergeable sketch per group.

    The sketch is exact up to ``2 ** log_entries`` ids; beyond, its relative
    standard error is about ``2 ** (-log_entries / 2)``.
    """
    sketch = F.theta_sketch_agg("id", log_entries)
    return clean.groupBy("name", "created_at").agg(F.theta_sketch_estimate(sketch).alias("approx_ids"))


def brand_day_anomalies(daily: DataFrame, factor: float = 5.0, min_days: int = 7,
                        accuracy: int = 10000) -> DataFrame:
    """Brand-days whose amount sum is more than ``factor`` times the brand's median day.

    The median comes from a mergeable quantile sketch per brand over the
    daily statistics (one row per brand and day), so the data shuffled is
    the small aggregate, never the transactions.
    """
    named = daily.where(F.col("name").isNotNull() & F.col("created_at").isNotNull())
    medians = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("amount_sum_by_name_day", 0.5, accuracy).alias("median_day_sum"))
    return (
        named.join(medians.where(F.col("days") >= min_days), "name")
        .where(F.col("amount_sum_by_name_day") > F.lit(factor) * F.col("median_day_sum"))
        .select("name", "created_at", "amount_sum_by_name_day", "median_day_sum",
                (F.col("amount_sum_by_name_day") / F.col("median_day_sum")).alias("ratio"), "days")
    )


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def _raw(spark, data_dir):
    return tables.txn_raw(spark, data_dir)


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    run_dir = workspace.new_run_dir(spark, job)
    return run_dir, f"bronze_{workspace.run_suffix(run_dir)}.transactions_master"


def csv_scan_table(spark, data_dir):
    run_dir = workspace.new_run_dir(spark, "transactions_csv_scan")
    accepted = csv_scan_job(spark, tables.txn_files(spark, data_dir), run_dir)
    return accepted.select("file_name", "line_no", *TXN)


def landing_to_master_table(spark, data_dir):
    run_dir, table = _run(spark, "transactions_landing_to_master")
    run = landing_to_master_job(spark, tables.txn_files(spark, data_dir), run_dir, table)
    return spark.table(run.table).select(*T.MASTER_COLUMNS)


def upsert_by_id_table(spark, data_dir):
    run_dir = workspace.new_run_dir(spark, "transactions_upsert_by_id")
    path = upsert_by_id_job(spark, _raw(spark, data_dir), tables.txn_files(spark, data_dir), run_dir)
    return read_current(spark, path)


def quarantine_table(spark, data_dir):
    """A master run and, beside its table, the lines that it dropped or altered."""
    run_dir, table = _run(spark, "transactions_quarantine")
    T.run_master_job(spark, _raw(spark, data_dir), run_dir, table)
    return quarantine_job(spark, _raw(spark, data_dir), run_dir)


def brand_day_restatements_table(spark, data_dir):
    """Restatements that the landed CSV files cause to what the raw lines alone had reported."""
    run_dir = workspace.new_run_dir(spark, "brand_day_restatements")
    accepted = csv_scan_job(spark, tables.txn_files(spark, data_dir), run_dir)
    return brand_day_restatements(*before_and_after(_raw(spark, data_dir), accepted))


def status_distribution_table(spark, data_dir):
    return status_distribution(T.master_rows(spark, data_dir))


def null_amount_count_table(spark, data_dir):
    return null_amount_count(T.master_rows(spark, data_dir))


def date_order_violations_table(spark, data_dir):
    return date_order_violations(T.master_rows(spark, data_dir))


def duplicate_ids_table(spark, data_dir):
    return duplicate_ids(T.cleaned_transactions(spark, data_dir))


def amount_quantiles_table(spark, data_dir):
    return amount_quantiles_approx(T.cleaned_transactions(spark, data_dir))


def distinct_ids_table(spark, data_dir):
    return distinct_ids_approx(T.cleaned_transactions(spark, data_dir))


def master_publish_table(spark, data_dir):
    """Publish the master files as a table and report the row count read back through it."""
    run_dir, table = _run(spark, "master_table_publish")
    run = T.run_master_job(spark, _raw(spark, data_dir), run_dir, table)
    return spark.table(run.table).agg(F.count(F.lit(1)).alias("table_rows"))


def column_validity_table(spark, data_dir):
    return profiling.column_validity(text_lines(_raw(spark, data_dir)), TXN)


def key_uniqueness_table(spark, data_dir):
    return profiling.key_uniqueness(text_lines(_raw(spark, data_dir)),
                                    [("id",), ("name", "company_id", "amount", "created_at")])


def name_company_dependency_table(spark, data_dir):
    return profiling.dependency(T.pair_frequency_table(spark, data_dir))


def amount_distribution_table(spark, data_dir):
    t = text_lines(_raw(spark, data_dir))
    status = F.when(F.col("status").isin(*cleaning.VALID_STATUSES), F.col("status")).otherwise(
        F.lit(cleaning.UNKNOWN_STATUS))
    return profiling.amount_distribution(t, status)


def status_domain_table(spark, data_dir):
    return profiling.status_domain(text_lines(_raw(spark, data_dir)))


def date_formats_table(spark, data_dir):
    nulled = _raw(spark, data_dir).transform(cleaning.null_tokens, TXN)
    return profiling.date_formats(nulled, ["created_at", "paid_at"])


def paid_at_by_status_table(spark, data_dir):
    return profiling.paid_at_by_status(text_lines(_raw(spark, data_dir)))


def status_drift_table(spark, data_dir):
    files = tables.txn_files(spark, data_dir)
    new = csv_batches.accepted_lines(csv_batches.scan_bodies(files))
    known = text_lines(_raw(spark, data_dir))
    new_t = new.transform(cleaning.trim_strings, ["status"])
    return drift.new_values(known, new_t, "status")


def brand_drift_table(spark, data_dir):
    files = tables.txn_files(spark, data_dir)
    new = csv_batches.accepted_lines(csv_batches.scan_bodies(files))
    known = T.prepared_lines(_raw(spark, data_dir))
    new_t = new.transform(cleaning.trim_strings, ["name"]).transform(cleaning.null_on_marker)
    return drift.new_values(known, new_t, "name")


def entity_components_table(spark, data_dir):
    return graph.pair_components(T.pair_frequency_table(spark, data_dir), min_freq=5)


def quality_gate_table(spark, data_dir):
    run_dir, table = _run(spark, "transactions_quality_gate")
    return quality.gated_master_run(spark, _raw(spark, data_dir), run_dir, table)


def brand_day_anomalies_table(spark, data_dir):
    return brand_day_anomalies(stats.daily_stats(T.cleaned_transactions(spark, data_dir)))
