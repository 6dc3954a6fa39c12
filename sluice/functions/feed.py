"""Conversions for fields of bike-share status feeds.

Feed values arrive as JSON text (numbers, booleans, numeric strings); each
function turns that text into a typed value or NULL without raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.numbers import INTEGER_PATTERN, integer_bigint

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC; epochs
# outside become NULL instead of overflowing.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

_EPOCH_ZERO = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (bigint) to a zoneless UTC timestamp.

    Adding seconds to the zoneless epoch keeps the result independent of the
    session time zone, unlike casting ``timestamp_seconds``.
    """
    ok = (seconds >= F.lit(EPOCH_MIN)) & (seconds <= F.lit(EPOCH_MAX))
    return F.when(ok, F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_ZERO)))


def epoch_text_to_timestamp(text: Column) -> Column:
    """Integer epoch text to a zoneless UTC timestamp, NULL when invalid."""
    return epoch_to_timestamp(integer_bigint(text))


def int_or_bool_flag(text: Column) -> Column:
    """0/1 style flags: integer text, 0 false and any other integer true.

    The words true and false are taken as such; anything else is NULL.
    """
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.rlike("[1-9]"))
        .when(text == F.lit("true"), F.lit(True))
        .when(text == F.lit("false"), F.lit(False))
    )
