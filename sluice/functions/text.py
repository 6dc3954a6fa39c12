"""Text predicates and normalisers for dirty exported fields.

All of these build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that exporters write instead of a missing value; matched exactly,
# before any trimming.
NULL_TOKENS = ("", "NULL", "null", "NaN", "nan")

# The Unicode White_Space code points: tab, LF, VT, FF, CR, space, NEL,
# no-break space, ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Exactly forty hexadecimal digits, either case; \z so a trailing newline
# does not sneak through as it would with $.
HEX40_PATTERN = "^[0-9a-fA-F]{40}\\z"

# Marker that corrupted exports leave inside brand names.
CORRUPT_NAME_MARKER = "0x"


def null_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the null tokens, else the text."""
    return F.when(~c.isin(*tokens), c)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (not only ASCII spaces).

    ``btrim`` with an explicit character set is a plain scan from both ends,
    cheaper than a regular expression.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_hex_id(c: Column, length: int = 40) -> Column:
    """True when the text is exactly ``length`` hex digits, either case."""
    pattern = HEX40_PATTERN if length == 40 else f"^[0-9a-fA-F]{{{length}}}\\z"
    return c.rlike(pattern)


def valid_hex_id(c: Column, length: int = 40) -> Column:
    """The text when it is a well-formed hex id, else NULL; case is kept."""
    return F.when(is_hex_id(c, length), c)


def has_marker(c: Column, marker: str = CORRUPT_NAME_MARKER) -> Column:
    """True when the text contains the literal, case-sensitive marker."""
    return c.contains(marker)


def null_on_marker(c: Column, marker: str = CORRUPT_NAME_MARKER) -> Column:
    """NULL for texts carrying the corruption marker, else the text."""
    return F.when(~has_marker(c, marker), c)
