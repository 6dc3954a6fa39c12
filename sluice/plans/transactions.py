"""The transactions batch job: raw export lines to the published master table.

Plan shape, for any input size:

1. One narrow projection cleans the text of every line (null tokens,
   Unicode trimming, id checks, the corruption marker).
2. Pair counts and the two-way dominant mapping are small aggregates with
   map-side partial counts.
3. Only lines that lack exactly one of name and company id join the
   mapping; the rest of the table passes by without a shuffle.
4. Business rules are another narrow projection.
5. Per-brand daily statistics are a partial aggregate joined back on
   (name, created_at); adaptive execution broadcasts them when small.

The job stages the cleaned lines as Parquet in the run folder before the
statistics, so the cleaning chain runs once and lineage is cut for the
later stages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cleaning, imputation, stats
from sluice.operators.projection import evaluate_once
from sluice.sources import schemas, sinks, tables
from sluice import workspace

log = logging.getLogger("sluice.transactions")

TXN_COLUMNS = list(schemas.TXN_COLUMNS)
MASTER_COLUMNS = [f.name for f in schemas.MASTER.fields]
DEFAULT_MASTER_TABLE = "bronze.transactions_master"


def prepared_lines(raw: DataFrame) -> DataFrame:
    """Text cleaning that comes before imputation; other columns pass through."""
    return cleaning.prepare_text(raw, TXN_COLUMNS)


def name_company_pairs(raw: DataFrame) -> DataFrame:
    """(name, company_id, freq) over every line, dropped lines included."""
    return imputation.pair_frequency(prepared_lines(raw))


def name_company_mapping(raw: DataFrame) -> DataFrame:
    """The dominant partner of every name and company id, both directions."""
    return imputation.dominant_mapping(name_company_pairs(raw))


def clean_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned transactions: one row per line whose id is a valid hex id.

    ``keep`` names extra input columns to carry along (such as the source
    file and line), placed after the seven transaction columns.
    """
    prepared = prepared_lines(raw)
    mapping = imputation.dominant_mapping(imputation.pair_frequency(prepared))
    return clean_with_mapping(prepared, mapping, keep)


def clean_with_mapping(prepared: DataFrame, mapping: DataFrame, keep: tuple[str, ...] = (), step: str | None = None) -> DataFrame:
    """Imputation from a given mapping, then the business rules, on prepared lines.

    The prepared values are computed once per line here, since several
    filters (kept ids, lines needing repair) test them; the pair counts read
    the same lines without this step, so their scan keeps only two columns.
    ``step`` names a column in ``keep`` if the mapping differs by it.
    """
    kept = cleaning.drop_missing_key(evaluate_once(prepared.select(*TXN_COLUMNS, *keep)))
    repaired = imputation.impute_pair(kept, mapping, step=step)
    return cleaning.apply_business_rules(repaired).select(*TXN_COLUMNS, *keep)


def master_from_clean(clean: DataFrame) -> DataFrame:
    """The eleven-column master table: cleaned rows with their daily statistics."""
    clean = clean.select(*TXN_COLUMNS)
    return stats.attach_daily_stats(clean, stats.daily_stats(clean))


def row_audit(raw: DataFrame) -> DataFrame:
    """Lines read, kept and dropped by the cleaning, in one aggregate pass.

    The kept count depends only on the id check, so the audit needs neither
    the imputation nor the statistics.
    """
    return prepared_lines(raw).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("id").isNotNull()).alias("rows_out"),
    ).withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))


@dataclass
class MasterRun:
    table: str
    path: str
    rows_in: int
    rows_out: int
    rows_dropped: int
    published_rows: int


def run_master_job(spark: SparkSession, raw: DataFrame, run_dir: str,
                   table: str = DEFAULT_MASTER_TABLE, write_gate=None) -> MasterRun:
    """Clean, enrich, write and publish the master table.

    Steps: stage the cleaned lines (counting lines in and kept while they
    are written), compute the statistics from the staged files, replace the
    master Parquet files, drop and recreate the SQL table over them, and
    count the published table. ``write_gate``, when given, receives the
    master frame before it is written and returns False to stop the run
    with the previous master untouched.
    """
    stage_path = f"{run_dir}/staging/clean"
    master_path = f"{run_dir}/master"
    return _run_master(spark, raw, stage_path, master_path, table, f"{run_dir}/schema", write_gate)


def _run_master(spark, raw, stage_path, master_path, table, schema_location, write_gate=None) -> MasterRun:
    prepared = prepared_lines(raw)
    mapping = imputation.dominant_mapping(imputation.pair_frequency(prepared))
    obs = Observation("transactions_rows")
    counted = prepared.observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("id").isNotNull()).alias("rows_out")
    )
    clean = clean_with_mapping(counted, mapping)
    sinks.parquet_overwrite(clean, stage_path)
    metrics = obs.get
    rows_in, rows_out = int(metrics["rows_in"]), int(metrics["rows_out"])

    staged = spark.read.schema(schemas.CLEAN_TXN).parquet(stage_path)
    master = master_from_clean(staged)
    if write_gate is not None and not write_gate(master, rows_in, rows_out):
        log.warning("quality gate failed; master at %s left untouched", master_path)
        return MasterRun(table, master_path, rows_in, rows_out, rows_in - rows_out, -1)
    sinks.parquet_overwrite(master, master_path)
    sinks.publish_table(spark, table, master_path, schemas.MASTER, schema_location)
    published = sinks.table_count(spark, table)
    log.info("rows in: %d | rows out: %d | dropped: %d", rows_in, rows_out, rows_in - rows_out)
    return MasterRun(table, master_path, rows_in, rows_out, rows_in - rows_out, published)


def _run_table(spark: SparkSession, job: str) -> tuple[str, str]:
    run_dir = workspace.new_run_dir(spark, job)
    return run_dir, f"bronze_{workspace.run_suffix(run_dir)}.transactions_master"


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(tables.txn_raw(spark, data_dir))


def transactions_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job and return the published table."""
    run_dir, table = _run_table(spark, "transactions_master")
    run = run_master_job(spark, tables.txn_raw(spark, data_dir), run_dir, table)
    return spark.table(run.table).select(*MASTER_COLUMNS)


def master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master rows as a lazy plan, without writing (for reports over them)."""
    return master_from_clean(cleaned_transactions(spark, data_dir))


def pair_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_company_pairs(tables.txn_raw(spark, data_dir))


def mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_company_mapping(tables.txn_raw(spark, data_dir))


def brand_daily_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_stats(cleaned_transactions(spark, data_dir))


def transactions_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_audit(tables.txn_raw(spark, data_dir))


def top_brand_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_days(brand_daily_stats_table(spark, data_dir))


def top_brand_days_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_days_from_master(master_rows(spark, data_dir))
