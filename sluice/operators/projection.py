"""Keep an expensive projection from being evaluated more than once per row.

Catalyst pushes filters below projections by substituting the projected
expressions into the filter, and collapses projections by inlining them.
For cheap expressions that is a win; for text parsing it means the same
regular expressions or JSON parse run again in every filter and derived
column. Emitting the projected row as the single output of a generator
stops that inlining: everything above reads the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
