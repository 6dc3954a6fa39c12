"""Scan landed CSV batch files, held as whole bodies, into all-text rows.

Each body is one file: a header line, then one transaction per line, with
LF or CRLF endings (mixed allowed). Fields are comma-separated and may be
double-quoted; inside quotes a doubled quote is one quote and commas are
literal. The split is a narrow explode of lines followed by plain column
expressions, so it runs in generated code; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import text
from sluice.operators.projection import evaluate_once
from sluice.sources import schemas

# One field behind its comma: enclosed in quotes up to the next comma or the
# end, or else anything without a comma, stray quotes included.
FIELD = ',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
LINE_BREAK = "\r?\n"
# White space characters as a regular-expression class body.
_CLASS = "".join(f"\\x{{{ord(c):04X}}}" for c in text.WHITESPACE_CHARS)


def _unquote_expr(field: Column) -> Column:
    """A field enclosed in double quotes loses them, and doubled quotes inside become one."""
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"\\z', "")
    return F.when(field.rlike('^"[\\s\\S]*"\\z'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def header_names(body: Column) -> Column:
    """The column names in the first line of a file."""
    first = F.regexp_extract(body, "^([^\\r\\n]*)", 1)
    # Header names hold no commas: drop quotes and white space around every
    # comma and at both ends, then split.
    edge = f"[{_CLASS}\"]*"
    return F.split(F.regexp_replace(F.regexp_replace(first, f"{edge},{edge}", ","), f"^{edge}|{edge}$", ""), ",")


def split_lines(files: DataFrame, keep: Sequence[str] = ("file_name", "landed_at")) -> DataFrame:
    """One row per line of every body: ``keep`` columns, the header fields,
    line_no (1-based; the header is line 1) and the raw line."""
    # The header is computed below the explode, so the exploded lines carry
    # only the small header array, never a copy of the whole body.
    with_header = files.select(*keep, header_names(F.col("body")).alias("_header"), "body")
    return with_header.select(
        *keep, "_header", F.posexplode(F.split(F.col("body"), LINE_BREAK)).alias("_pos", "line")
    ).select(*keep, "_header", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def scan_bodies(files: DataFrame, columns: Sequence[str] = schemas.TXN_COLUMNS,
                keep: Sequence[str] = ("file_name", "landed_at")) -> DataFrame:
    """All data lines with their field count and the named fields as text.

    Adds ``_fields`` and ``_named`` (the numbers of fields on the line and in
    the header) so callers can split accepted lines from those with too many fields. Blank lines are skipped.
    Header names are matched after trimming, so columns may come in any
    order; a field missing at the end of a short line is NULL, and so is a
    field that is empty or a null token.
    """
    lines = split_lines(files, keep)
    blank = F.btrim(F.col("line"), F.lit(text.WHITESPACE_CHARS)) == F.lit("")
    data = lines.where((F.col("line_no") > 1) & ~blank)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), F.lit(1))
    # Split each line once; the seven columns then read the parts.
    data = evaluate_once(data.withColumn("_parts", fields))
    cols = {}
    for c in columns:
        idx = F.array_position(F.col("_header"), F.lit(c)) - 1
        value = _unquote_expr(F.get(F.col("_parts"), idx.cast("int")))
        cols[c] = text.null_token(value)
    return data.select(*keep, "line_no", "line", F.size("_parts").alias("_fields"), F.size("_header").alias("_named"),
                       *[v.alias(c) for c, v in cols.items()])


def accepted_lines(scanned: DataFrame, max_fields: int = len(schemas.TXN_COLUMNS)) -> DataFrame:
    return scanned.where(F.col("_fields") <= max_fields).drop("_fields", "_named", "line")


def overlong_lines(scanned: DataFrame, max_fields: int = len(schemas.TXN_COLUMNS)) -> DataFrame:
    """Lines with more fields than the header names: set aside with the raw line."""
    return scanned.where(F.col("_fields") > max_fields).select("file_name", "line_no", "line")
