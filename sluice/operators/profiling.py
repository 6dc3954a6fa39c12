"""Data profiling of raw transaction lines.

Every profile is one or two aggregate passes: conditional counts in a single
``agg`` (unpivoted afterwards), or a ``groupBy`` with map-side partial
aggregation. Exact percentiles come from a two-pass selection that never
gathers a group's values in one task (see ``quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import dates, numbers, text
from sluice.operators import quantiles
from sluice.operators.cleaning import UNKNOWN_STATUS, UNPAID_STATUSES, VALID_STATUSES


def _valid_rules() -> dict[str, Column]:
    """Validity of each prepared (null-tokened, trimmed) raw column."""
    c = F.col
    return {
        "id": text.is_hex_id(c("id")),
        "name": (c("name") != F.lit("")) & ~text.has_marker(c("name")),
        "company_id": text.is_hex_id(c("company_id")),
        "amount": numbers.parse_amount(c("amount")).isNotNull(),
        "status": c("status").isin(*VALID_STATUSES),
        "created_at": dates.parse_date(c("created_at")).isNotNull(),
        "paid_at": dates.parse_date(c("paid_at")).isNotNull(),
    }


def column_validity(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: missing (NULL), malformed and valid counts, in one pass."""
    rules = _valid_rules()
    aggs = []
    for col in columns:
        aggs += [
            F.count_if(F.col(col).isNull()).alias(f"{col}__missing"),
            F.count_if(F.col(col).isNotNull() & ~F.coalesce(rules[col], F.lit(False))).alias(f"{col}__malformed"),
            F.count_if(F.col(col).isNotNull() & F.coalesce(rules[col], F.lit(False))).alias(f"{col}__valid"),
        ]
    wide = prepared.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(f"{col}__missing").alias("missing"),
                 F.col(f"{col}__malformed").alias("malformed"), F.col(f"{col}__valid").alias("valid"))
        for col in columns
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def key_uniqueness(prepared: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Duplicate counts for each candidate key (lines with all key columns non-NULL)."""
    out = None
    for key in keys:
        complete = prepared.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False)) if len(key) > 1 \
            else prepared.where(F.col(key[0]).isNotNull())
        per_key = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        summary = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("n") >= 2).alias("duplicated_keys"),
        ).select(F.lit(",".join(key)).alias("key_columns"), "rows", "distinct_keys", "duplicated_keys",
                 (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"))
        out = summary if out is None else out.unionByName(summary)
    return out


def dependency(pairs: DataFrame, a: str = "name", b: str = "company_id") -> DataFrame:
    """Values tied to two or more distinct partners, in both directions."""
    def side(key: str, direction: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("partners"), F.sum("freq").cast("bigint").alias("lines"))
            .where(F.col("partners") >= 2)
            .select(F.lit(direction).alias("direction"), F.col(key).alias("value"), "partners", "lines")
        )
    return side(a, "name_to_company").unionByName(side(b, "company_to_name"))


def amount_distribution(prepared: DataFrame, status: Column, amount: str = "amount",
                        qs: Sequence[float] = (0.99, 0.999)) -> DataFrame:
    """Amount profile per cleaned status and overall (status NULL).

    p99 and p999 are exact, interpolated percentiles of the valid amounts,
    found by the two-pass selection in ``quantiles`` rather than by
    gathering a group's values.
    """
    parsed = numbers.parse_plain_number(F.col(amount))
    df = prepared.select(status.alias("status"), F.col(amount).alias("_text"), parsed.alias("_x"))
    valid = (F.col("_x") >= 0) & (F.col("_x") < F.lit(numbers.AMOUNT_HIGH))
    non_finite = F.isnan("_x") | (F.abs("_x") == F.lit(float("inf")))
    aggs = [
        F.count_if(valid).alias("valid_rows"),
        F.max(F.when(valid, F.col("_x"))).alias("max_valid"),
        F.count_if(F.col("_x").isNotNull() & (non_finite | (F.col("_x") >= F.lit(numbers.AMOUNT_HIGH)))).alias("outliers"),
        F.count_if(F.col("_x") < 0).alias("negatives"),
        F.count_if(F.col("_x") == 0).alias("zeros"),
        F.count_if(F.col("_text").isNotNull() & F.col("_x").isNull()).alias("unparseable"),
    ]
    # Cleaned statuses are never NULL, so the overall profile is the group
    # whose status is NULL: every line feeds its own status and that group,
    # from one scan.
    both = df.select(F.explode(F.array(F.col("status"), F.lit(None).cast("string"))).alias("status"), "_text", "_x")
    summary = both.groupBy("status").agg(*aggs)
    pct = quantiles.exact_percentiles(both.where(valid), "status", "_x", list(qs))
    wide = pct.groupBy(F.col("status").alias("_s")).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("_x"))).alias(f"_p{i}") for i, q in enumerate(qs)])
    out = summary.join(wide, summary["status"].eqNullSafe(wide["_s"]), "left")
    return out.select("status", "valid_rows", F.col("_p0").alias("p99"), F.col("_p1").alias("p999"), "max_valid",
                      "outliers", "negatives", "zeros", "unparseable")


def status_domain(prepared: DataFrame, col: str = "status", allowed: Sequence[str] = VALID_STATUSES) -> DataFrame:
    return prepared.groupBy(col).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(col).alias("status"), "n", F.coalesce(F.col(col).isin(*allowed), F.lit(False)).alias("valid"))


def date_formats(nulled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, first matching format), with the parsed date range."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), dates.date_format_name(F.col(c)).alias("format"),
                 dates.parse_date(F.col(c)).alias("d"))
        for c in columns
    ]))
    return (
        nulled.select(rows.alias("r"))
        .groupBy(F.col("r.column_name").alias("column_name"), F.col("r.format").alias("format"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("r.d").alias("min_date"), F.max("r.d").alias("max_date"))
    )


def paid_at_by_status(prepared: DataFrame, unpaid: Sequence[str] = UNPAID_STATUSES) -> DataFrame:
    """Whether payment dates are missing exactly for the unpaid statuses."""
    status = F.when(F.col("status").isin(*VALID_STATUSES), F.col("status")).otherwise(F.lit(UNKNOWN_STATUS))
    paid = dates.parse_date(F.col("paid_at"))
    out = (
        prepared.select(status.alias("status"), paid.alias("_paid"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_paid").isNull()).alias("paid_at_null"),
             F.count_if(F.col("_paid").isNotNull()).alias("paid_at_set"))
        .withColumn("unpaid", F.col("status").isin(*unpaid))
    )
    return out.withColumn(
        "mismatches", F.when(F.col("unpaid"), F.col("paid_at_set")).otherwise(F.col("paid_at_null")))
