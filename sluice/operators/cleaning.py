"""Row-wise cleaning operators for exported transaction rows.

Each operator maps a ``DataFrame`` to a ``DataFrame`` of the same rows
(except ``drop_missing_key``) and only rewrites the named columns, so they
compose with ``DataFrame.transform`` and fuse into one projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import dates, numbers, text

# The eight statuses a transaction may carry, case-sensitive.
VALID_STATUSES = (
    "paid", "voided", "pending_payment", "refunded",
    "charged_back", "pre_authorized", "expired", "partially_refunded",
)
# Statuses for which a payment date cannot exist.
UNPAID_STATUSES = ("voided", "pending_payment", "expired", "pre_authorized")
UNKNOWN_STATUS = "unknown"

TRIMMED_COLUMNS = ("id", "name", "company_id", "status")
HEX_ID_COLUMNS = ("id", "company_id")
DATE_COLUMNS = ("created_at", "paid_at")


def _replace(df: DataFrame, mapping: dict) -> DataFrame:
    return df.withColumns(mapping) if mapping else df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def null_tokens(df: DataFrame, cols: Iterable[str], tokens: tuple[str, ...] = text.NULL_TOKENS) -> DataFrame:
    """Exact null tokens become NULL in the given text columns."""
    return _replace(df, {c: text.null_token(F.col(c), tokens) for c in cols})


def trim_strings(df: DataFrame, cols: Iterable[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Strip outer Unicode white space from the given columns."""
    return _replace(df, {c: text.trim_unicode(F.col(c)) for c in cols})


def validate_hex_ids(df: DataFrame, cols: Iterable[str] = HEX_ID_COLUMNS, length: int = 40) -> DataFrame:
    """Ids that are not exactly ``length`` hex digits become NULL."""
    return _replace(df, {c: text.valid_hex_id(F.col(c), length) for c in cols})


def null_on_marker(df: DataFrame, col: str = "name", marker: str = text.CORRUPT_NAME_MARKER) -> DataFrame:
    """A value containing the corruption marker becomes NULL."""
    return df.withColumn(col, text.null_on_marker(F.col(col), marker))


def normalize_status(
    df: DataFrame, col: str = "status", allowed: tuple[str, ...] = VALID_STATUSES,
    fallback: str = UNKNOWN_STATUS,
) -> DataFrame:
    """Statuses outside ``allowed`` (NULL included) become ``fallback``."""
    return df.withColumn(col, F.when(F.col(col).isin(*allowed), F.col(col)).otherwise(F.lit(fallback)))


def sanitize_amount(df: DataFrame, col: str = "amount", low: float = numbers.AMOUNT_LOW,
                    high: float = numbers.AMOUNT_HIGH) -> DataFrame:
    """Amount text to double; unparseable or out-of-range values become NULL."""
    return df.withColumn(col, numbers.parse_amount(F.col(col), low, high))


def parse_dates(df: DataFrame, cols: Iterable[str] = DATE_COLUMNS,
                formats: tuple[tuple[str, str], ...] = dates.DATE_FORMATS) -> DataFrame:
    """Date text to ``date`` by the first matching format, else NULL."""
    return _replace(df, {c: dates.parse_date(F.col(c), formats) for c in cols})


def null_unpaid_date(df: DataFrame, col: str = "paid_at", status_col: str = "status",
                     unpaid: tuple[str, ...] = UNPAID_STATUSES) -> DataFrame:
    """Clear the payment date of rows whose status cannot have one."""
    return df.withColumn(col, F.when(~F.col(status_col).isin(*unpaid), F.col(col)))


def null_inverted_date(df: DataFrame, start: str = "created_at", end: str = "paid_at") -> DataFrame:
    """Clear ``end`` when it is strictly before ``start``; equal or unknown keeps it."""
    bad = F.col(end) < F.col(start)
    return df.withColumn(end, F.when(bad, F.lit(None)).otherwise(F.col(end)))


def drop_missing_key(df: DataFrame, key: str = "id") -> DataFrame:
    """The one row filter of the cleaning: rows without a key are dropped."""
    return df.where(F.col(key).isNotNull())


def prepare_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cleaning that precedes imputation: null tokens, trimming, id checks, marker.

    ``columns`` are the seven transaction text columns; other columns pass
    through untouched.
    """
    return (
        df.transform(null_tokens, columns)
        .transform(trim_strings)
        .transform(validate_hex_ids)
        .transform(null_on_marker)
    )


def apply_business_rules(df: DataFrame) -> DataFrame:
    """Cleaning that follows imputation: status, amount, dates and paid_at rules."""
    return (
        df.transform(normalize_status)
        .transform(sanitize_amount)
        .transform(parse_dates)
        .transform(null_unpaid_date)
        .transform(null_inverted_date)
    )
