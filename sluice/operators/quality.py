"""Quality gate for a cleaned transactions batch, checked before it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_LIMITS = {
    "dropped_share": 0.01,
    "null_amount_share": 0.01,
    "unknown_status_share": 0.01,
    "null_created_share": 0.01,
    "date_order_violations": 0.0,
}
CHECK_ORDER = tuple(DEFAULT_LIMITS)


def check_values(master: DataFrame, rows_in: int, rows_out: int) -> dict[str, float]:
    """The measured value of each check, from one aggregate pass over the master rows."""
    r = master.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("status") == F.lit("unknown")).alias("unknown"),
        F.count_if(F.col("created_at").isNull()).alias("null_created"),
        F.count_if(F.col("paid_at") < F.col("created_at")).alias("violations"),
    ).first()
    n = r["n"]
    share = lambda x: float(x) / n if n else 0.0
    return {
        "dropped_share": float(rows_in - rows_out) / rows_in if rows_in else 0.0,
        "null_amount_share": share(r["null_amount"]),
        "unknown_status_share": share(r["unknown"]),
        "null_created_share": share(r["null_created"]),
        "date_order_violations": float(r["violations"]),
    }


def gate_report(spark: SparkSession, values: dict[str, float], limits: dict[str, float] | None = None) -> DataFrame:
    limits = {**DEFAULT_LIMITS, **(limits or {})}
    rows = [(name, float(values[name]), float(limits[name]), bool(values[name] <= limits[name])) for name in CHECK_ORDER]
    return spark.createDataFrame(rows, "check_name string, value double, limit double, passed boolean")


def gated_master_run(spark: SparkSession, raw: DataFrame, run_dir: str, table: str,
                     limits: dict[str, float] | None = None) -> DataFrame:
    """Run the master job, writing the master only when every check passes.

    On a failed check the previous master files and table stay untouched.
    Returns one row per check with its value, limit and verdict.
    """
    from sluice.plans import transactions

    report = {}

    def gate(master: DataFrame, rows_in: int, rows_out: int) -> bool:
        report.update(check_values(master, rows_in, rows_out))
        merged = {**DEFAULT_LIMITS, **(limits or {})}
        return all(report[k] <= merged[k] for k in CHECK_ORDER)

    transactions.run_master_job(spark, raw, run_dir, table, write_gate=gate)
    return gate_report(spark, report, limits)
