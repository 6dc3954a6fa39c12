"""Keep-last deduplication and the unions that feed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_common_columns(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """UNION ALL on the columns both frames share, in the new frame's order.

    An absent ``existing`` yields ``new`` whole.
    """
    if existing is None:
        return new
    common = [c for c in new.columns if c in existing.columns]
    return existing.select(*common).unionByName(new.select(*common))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (the last to arrive).

    A ranking window with limit 1; Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so a key repeated in many input
    partitions ships one candidate per partition.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_last_by_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep-last as an aggregate: ``max_by`` of the row over the arrival order.

    The partial aggregate runs map-side, so even a key holding a large share
    of all rows leaves each task as one row.
    """
    values = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)
