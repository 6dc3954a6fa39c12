"""Lenient date parsing over several accepted text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order; the first that parses the whole
# text wins. Single-letter month, day, hour, minute and second fields also
# accept unpadded values. The date-time form keeps only its date part.
DATE_FORMATS = (
    ("dashed", "yyyy-M-d"),
    ("compact", "yyyyMMdd"),
    ("datetime", "yyyy-M-d'T'H:m:s"),
)


def parse_date(c: Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """First successful parse of ``c`` over ``formats``, else NULL."""
    return F.coalesce(*[F.try_to_date(c, fmt) for _, fmt in formats])


def date_format_name(c: Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """Name of the first format that parses ``c``: ``null`` for NULL, else ``unparsed``."""
    expr = F.when(c.isNull(), F.lit("null"))
    for name, fmt in formats:
        expr = expr.when(F.try_to_date(c, fmt).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparsed"))
