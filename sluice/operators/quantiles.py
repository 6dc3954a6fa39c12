"""Exact and approximate percentiles that scale with the data.

``exact_percentiles`` never gathers a group's values in one task. It is a
two-pass selection:

1. A histogram of each group over fixed logarithmic buckets (partial
   aggregation; at most ``BUCKETS_PER_E * ln(max)`` rows per group, however
   large the group) gives cumulative counts, and so the bucket that holds
   each wanted rank.
2. Only rows inside those target buckets are reduced to (value, count)
   pairs; cumulative counts within the bucket give the exact value at the
   rank.

Values must be non-negative and finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_E = 2000


def _bucket(x):
    return F.floor(F.log1p(x) * F.lit(BUCKETS_PER_E)).cast("bigint")


def exact_percentiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Per group and q: the percentile by linear interpolation at rank 1 + q(n-1).

    Returns (group, q, value); groups without values are absent. ``group``
    may be NULL; NULL is a group of its own.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(group).alias("_g"), F.col(value).alias("_x"))
    vals = vals.withColumn("_b", _bucket(F.col("_x")))
    hist = vals.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    cum_w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(cum_w)).withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))

    qcol = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    # Wanted 1-based ranks: floor and ceil of the interpolation position.
    ranks = (
        hist.select("_g", "_n").distinct().select(F.col("_g").alias("_rg"), "_n", qcol)
        .withColumn("_pos", F.lit(1.0) + F.col("q") * (F.col("_n") - 1))
        .withColumn("_frac", F.col("_pos") - F.floor("_pos"))
        .select("_rg", "q", "_frac", F.explode(F.array(
            F.struct(F.lit(0).alias("_side"), F.floor("_pos").cast("bigint").alias("_rank")),
            F.struct(F.lit(1).alias("_side"), F.ceil("_pos").cast("bigint").alias("_rank")))).alias("_r"))
        .select("_rg", "q", "_frac", "_r._side", "_r._rank")
    )
    # The bucket holding each rank, and the rank within that bucket.
    located = ranks.join(
        hist, F.col("_rg").eqNullSafe(F.col("_g")) & (F.col("_rank") <= F.col("_cum"))
        & (F.col("_rank") > F.col("_cum") - F.col("_c")),
    ).select(F.col("_rg").alias("_lg"), "q", "_frac", "_side", F.col("_b").alias("_lb"),
             (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_in"))

    targets = located.select(F.col("_lg").alias("_tg"), F.col("_lb").alias("_tb")).distinct()
    inside = vals.join(targets, F.col("_g").eqNullSafe(F.col("_tg")) & (F.col("_b") == F.col("_tb")), "left_semi")
    counts = inside.groupBy("_g", "_b", "_x").agg(F.count(F.lit(1)).alias("_k"))
    in_w = Window.partitionBy("_g", "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_k").over(in_w))
    picked = located.join(
        counts,
        F.col("_lg").eqNullSafe(F.col("_g")) & (F.col("_lb") == F.col("_b"))
        & (F.col("_in") <= F.col("_upto")) & (F.col("_in") > F.col("_upto") - F.col("_k")),
    ).select(F.col("_lg").alias("_g"), "q", "_frac", "_side", "_x")
    lo = F.max(F.when(F.col("_side") == 0, F.col("_x")))
    hi = F.max(F.when(F.col("_side") == 1, F.col("_x")))
    return picked.groupBy("_g", "q", "_frac").agg(lo.alias("_lo"), hi.alias("_hi")).select(
        F.col("_g").alias(group), "q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias(value))
