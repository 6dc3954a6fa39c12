"""Repair of brand names and company ids from each other.

The evidence is how often each (name, company_id) pair occurs. Each value's
dominant partner becomes a small two-way mapping, which fills in the missing
side of a row. Only rows that lack exactly one side take part in the lookup
join, so the bulk of the fact table is never shuffled for it, and a hot
brand does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME_TO_COMPANY = "name_to_company"
COMPANY_TO_NAME = "company_to_name"


def pair_frequency(df: DataFrame, a: str = "name", b: str = "company_id") -> DataFrame:
    """``freq`` of every (a, b) pair with both sides non-NULL.

    A hash aggregate with a map-side partial count, so only one row per pair
    and task crosses the shuffle, however skewed the brands are.
    """
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def _dominant(pairs: DataFrame, key: str, value: str, direction: str) -> DataFrame:
    # The smallest (-freq, value) struct is the most frequent partner, ties
    # going to the smallest value in code-point (UTF-8 byte) order.
    best = F.min(F.struct(F.negative(F.col("freq")).alias("nf"), F.col(value).alias("v")))
    return (
        pairs.groupBy(key)
        .agg(best.alias("best"))
        .select(
            F.lit(direction).alias("direction"),
            F.col(key).alias("key_value"),
            F.col("best.v").alias("mapped_value"),
            F.negative(F.col("best.nf")).alias("freq"),
        )
    )


def dominant_mapping(pairs: DataFrame, a: str = "name", b: str = "company_id") -> DataFrame:
    """For each value, its most frequent partner, in both directions.

    Columns: direction, key_value, mapped_value, freq.
    """
    return _dominant(pairs, b, a, COMPANY_TO_NAME).unionByName(_dominant(pairs, a, b, NAME_TO_COMPANY))


def dominant_mapping_by_step(lines: DataFrame, known: DataFrame, counted: DataFrame, step: str,
                             a: str = "name", b: str = "company_id") -> DataFrame:
    """What ``dominant_mapping`` would say at each step of a load, for the values that ``lines`` lack a partner for.

    ``known`` has the pair counts from before the load and ``counted`` those of
    each step, in a further column ``step`` that sorts in the order of the load.
    Returns the columns of ``dominant_mapping`` without freq, and ``step``.
    """
    # Counts only grow, so the partner with the greatest count at any step so far is the dominant one.
    so_far = Window.partitionBy(a, b).orderBy(F.asc_nulls_first(step))
    first = known.withColumn(step, F.lit(None).cast(counted.schema[step].dataType))
    totals = first.select(a, b, step, "freq").unionByName(counted.select(a, b, step, "freq")).withColumn("freq", F.sum("freq").over(so_far))

    def one_way(key: str, value: str, direction: str) -> DataFrame:
        best = totals.select(F.col(key).alias("key_value"), step, F.struct(F.negative("freq").alias("nf"), F.col(value).alias("v")).alias("best"))
        asked = lines.where(F.col(value).isNull() & F.col(key).isNotNull()).select(
            F.col(key).alias("key_value"), step, F.lit(None).cast(best.schema["best"].dataType).alias("best"))
        steps = best.unionByName(asked).groupBy("key_value", step).agg(F.min("best").alias("best"))
        until_now = Window.partitionBy("key_value").orderBy(F.asc_nulls_first(step))
        return steps.select(F.lit(direction).alias("direction"), "key_value", F.min("best").over(until_now)["v"].alias("mapped_value"), step)

    return one_way(b, a, COMPANY_TO_NAME).unionByName(one_way(a, b, NAME_TO_COMPANY))


def impute_pair(df: DataFrame, mapping: DataFrame, a: str = "name", b: str = "company_id", step: str | None = None) -> DataFrame:
    """Fill a NULL ``a`` from its ``b`` and a NULL ``b`` from its ``a``.

    Conflicting values stay as they are; a row missing both stays missing
    both, and an unmapped key stays NULL. Row count and column order are kept.
    With ``step``, a column of both, each row uses the mapping of its own step.
    """
    cols = df.columns
    steps = [step] if step else []
    only_a_missing = F.col(a).isNull() & F.col(b).isNotNull()
    only_b_missing = F.col(b).isNull() & F.col(a).isNotNull()
    needs = only_a_missing | only_b_missing

    complete = df.where(~needs)
    lookup = (
        df.where(needs)
        .withColumn("_dir", F.when(only_a_missing, F.lit(COMPANY_TO_NAME)).otherwise(F.lit(NAME_TO_COMPANY)))
        .withColumn("_key", F.when(only_a_missing, F.col(b)).otherwise(F.col(a)))
    )
    m = mapping.select(
        F.col("direction").alias("_dir"), F.col("key_value").alias("_key"), F.col("mapped_value").alias("_mapped"), *steps
    )
    repaired = (
        lookup.join(m, ["_dir", "_key", *steps], "left")
        .withColumn(a, F.coalesce(F.col(a), F.when(F.col("_dir") == COMPANY_TO_NAME, F.col("_mapped"))))
        .withColumn(b, F.coalesce(F.col(b), F.when(F.col("_dir") == NAME_TO_COMPANY, F.col("_mapped"))))
        .select(*cols)
    )
    return complete.unionByName(repaired)
