"""Lenient numeric parsing that behaves the same under ANSI and legacy modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional point (or a
# leading point), optional exponent. Rejects inf, NaN, hex floats, the Java
# suffixes 1d/1f, thousands separators and padded text, all of which a bare
# cast to double would accept.
PLAIN_NUMBER_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Integer text: optional sign and digits only.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

AMOUNT_LOW = 0.0
AMOUNT_HIGH = 1e9

_INT32_LOW = -2147483649.0
_INT32_HIGH = 2147483648.0


def is_plain_number(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER_PATTERN)


def parse_plain_number(c: Column) -> Column:
    """The text as a double when it is plain decimal text, else NULL."""
    return F.when(is_plain_number(c), c.try_cast("double"))


def bounded_amount(x: Column, low: float = AMOUNT_LOW, high: float = AMOUNT_HIGH) -> Column:
    """Keep a parsed amount only when ``low <= x < high``.

    The upper bound also removes NaN and infinity, so no separate finiteness
    test is needed.
    """
    return F.when((x >= F.lit(low)) & (x < F.lit(high)), x)


def parse_amount(c: Column, low: float = AMOUNT_LOW, high: float = AMOUNT_HIGH) -> Column:
    """Amount text to double, NULL when unparseable or out of range."""
    return bounded_amount(parse_plain_number(c), low, high)


def truncated_int32(c: Column) -> Column:
    """Integer or numeric text truncated toward zero, NULL unless it fits 32 bits."""
    d = parse_plain_number(c)
    return F.when((d > F.lit(_INT32_LOW)) & (d < F.lit(_INT32_HIGH)), d.cast("int"))


def integer_bigint(c: Column) -> Column:
    """Integer text as bigint, NULL when not an integer or out of range."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
