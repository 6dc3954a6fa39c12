"""Neighbours in an order within a key: the row before or after, its number, and the latest point of another table.

Each works within one key and block of that order (a day, if rows are ordered
by time), and carries what a block hands on through a table with one row per
key and block. So no task sorts the whole history of a key, and times are
matched without a join on ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_blocks(rows: DataFrame, blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join what a block hands on, by key and ``_block``, NULL keys included."""
    names = [*key, "_block"]
    renamed = blocks.withColumnsRenamed({c: f"_of_{c}" for c in names})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in names]
    return rows.join(renamed, same, "left").drop(*(f"_of_{c}" for c in names))


def with_neighbour(rows: DataFrame, key: Sequence[str], at: str, values: Sequence[str], name: str, ahead: bool,
                   block: Column | None = None) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the key's next row by ``at``
    (``ahead``) or its previous one; NULL where there is none. ``at`` is unique
    within a key, and ``block`` (its day unless given) ascends with it.
    """
    rows = rows.withColumns({"_block": F.to_date(at) if block is None else block, "_own": F.struct(*values)})

    def towards(c: str) -> Column:
        return F.col(c) if ahead else F.desc(c)

    inner = rows.withColumn("_near", F.lead("_own").over(Window.partitionBy(*key, "_block").orderBy(towards(at))))
    edges = rows.groupBy(*key, "_block").agg((F.min_by if ahead else F.max_by)("_own", at).alias("_edge"))
    edges = edges.select(*key, "_block", F.lead("_edge").over(Window.partitionBy(*key).orderBy(towards("_block"))).alias("_far"))
    return _with_blocks(inner, edges, key).withColumn(name, F.coalesce("_near", "_far")).drop("_block", "_own", "_near", "_far")


def with_number(rows: DataFrame, key: Sequence[str], at: str, name: str, block: Column | None = None) -> DataFrame:
    """Number the rows of every key from 1 by ``at``; the other arguments are those of ``with_neighbour``."""
    rows = rows.withColumn("_block", F.to_date(at) if block is None else block)
    inner = rows.withColumn("_near", F.row_number().over(Window.partitionBy(*key, "_block").orderBy(at)))
    sizes = rows.groupBy(*key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*key, "_block", (F.sum("_n").over(Window.partitionBy(*key).orderBy("_block")) - F.col("_n")).alias("_far"))
    return _with_blocks(inner, sizes, key).withColumn(name, F.col("_near") + F.col("_far")).drop("_block", "_near", "_far")


def with_latest(rows: DataFrame, points: DataFrame, key: str, at: str, since: str, values: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the key's last point with
    ``since`` not after the row's ``at``; NULL before the first. ``rows`` has no NULL key.
    """
    points = points.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.to_date(since).alias("_day"),
                           F.lit(0).alias("_row"), F.struct(*values).alias("_point"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_own"))
    tagged = points.unionByName(rows.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.to_date(at).alias("_day"), F.lit(1).alias("_row"),
        F.lit(None).cast(points.schema["_point"].dataType).alias("_point"), F.struct("*").alias("_own")))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, 0)
    matched = tagged.withColumn("_in_day", F.last("_point", ignorenulls=True).over(so_far)).where("_row = 1")
    days = tagged.groupBy("_key", "_day").agg(F.max_by("_point", F.when(F.col("_row") == 0, F.col("_at"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return matched.join(carried, ["_key", "_day"], "left").select("_own.*", F.coalesce("_in_day", "_carried").alias(name))
