"""Per-brand daily statistics and the reports ranked from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEYS = ("name", "created_at")
STAT_COLUMNS = (
    "tx_count_by_name_day", "amount_sum_by_name_day",
    "amount_avg_by_name_day", "paid_count_by_name_day",
)


def daily_stats(df: DataFrame, keys: Sequence[str] = DAY_KEYS, amount: str = "amount",
                status: str = "status", paid: str = "paid") -> DataFrame:
    """Per group: row count (NULL amounts included), amount sum (0.0 when no
    amount), amount mean (NULL when none) and count of ``paid`` rows.

    NULL is a group value of its own. The aggregate is partial map-side, so
    a brand holding a large share of rows costs one row per task and day.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count_by_name_day"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_sum_by_name_day"),
        F.avg(amount).alias("amount_avg_by_name_day"),
        F.count_if(F.col(status) == F.lit(paid)).alias("paid_count_by_name_day"),
    )


def attach_daily_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Left equi-join of the statistics onto every row.

    Rows whose key has a NULL get NULL measures, since NULL never equals.
    The statistics side is an aggregate, so adaptive execution broadcasts it
    when its measured size is small and falls back to a sort-merge join,
    with skewed partitions split, when it is not.
    """
    return df.join(stats, list(keys), "left").select(*df.columns, *STAT_COLUMNS)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit already gathered.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_days(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k brand-days with the largest amount sum, NULL sums last, then by
    name and day with NULLs last; ``rank`` 1..k. Spark plans this as a
    distributed top-k (TakeOrderedAndProject), not a full sort."""
    order = [F.desc_nulls_last("amount_sum_by_name_day"), F.asc_nulls_last("name"),
             F.asc_nulls_last("created_at")]
    return _ranked(stats, order, k).select(
        "rank", "name", "created_at", "amount_sum_by_name_day", "paid_count_by_name_day"
    )


def top_days_from_master(master: DataFrame, k: int = 10) -> DataFrame:
    """The documented SQL report: distinct (name, day, sum, paid count) tuples
    of the master table, top k by sum."""
    tuples = master.select("name", "created_at", "amount_sum_by_name_day", "paid_count_by_name_day").distinct()
    return top_days(tuples, k)
