"""Alerts on category values that newly landed data introduces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_values(known: DataFrame, new: DataFrame, col: str, file_col: str = "file_name",
               landed_col: str = "landed_at") -> DataFrame:
    """Values of ``col`` in the new lines that never occur in the known lines.

    One row per new value: ``lines`` carrying it, and ``first_file``, the
    earliest file by landing time then name. The known side is reduced to
    its distinct values before the anti-join, so adaptive execution can
    broadcast it when it is small.
    """
    seen = known.where(F.col(col).isNotNull()).select(col).distinct()
    first = F.min_by(F.col(file_col), F.struct(F.col(landed_col), F.col(file_col)))
    return (
        new.where(F.col(col).isNotNull())
        .join(seen, col, "left_anti")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("lines"), first.alias("first_file"))
    )
