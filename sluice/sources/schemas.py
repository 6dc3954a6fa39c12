"""Explicit schemas of every input and output table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Transaction columns in export order.
TXN_COLUMNS = ("id", "name", "company_id", "amount", "status", "created_at", "paid_at")

TXN_RAW = _struct(*[(c, S) for c in TXN_COLUMNS], ("src_file", S), ("src_line", L))

TXN_FILES = _struct(("file_name", S), ("landed_at", TS), ("body", S))

CLEAN_TXN = _struct(
    ("id", S), ("name", S), ("company_id", S), ("amount", D), ("status", S),
    ("created_at", DT), ("paid_at", DT),
)

MASTER = T.StructType(
    CLEAN_TXN.fields
    + _struct(
        ("tx_count_by_name_day", L), ("amount_sum_by_name_day", D),
        ("amount_avg_by_name_day", D), ("paid_count_by_name_day", L),
    ).fields
)

CURRENT_TXN = T.StructType(CLEAN_TXN.fields + _struct(("source", S), ("source_line", L)).fields)

CSV_LINE = _struct(("file_name", S), ("line_no", L), *[(c, S) for c in TXN_COLUMNS])

STATION_PAYLOADS = _struct(("object_key", S), ("system_id", S), ("received_at", TS), ("body", S))

# The station status table, partition column last.
STATION_STATUS = _struct(
    ("station_id", S),
    ("num_bikes_available", I), ("num_bikes_disabled", I),
    ("num_docks_available", I), ("num_docks_disabled", I),
    ("is_installed", B), ("is_renting", B), ("is_returning", B),
    ("is_charging", B), ("eightd_has_available_keys", B),
    ("last_reported", TS), ("snapshot_ts", TS), ("dt", S),
)
STATION_COLUMNS = tuple(f.name for f in STATION_STATUS.fields)

# What stations declared about themselves, and when.
STATION_DIRECTORY = _struct(
    ("station_id", S), ("valid_from", TS), ("valid_to", TS), ("name", S), ("lat", D), ("lon", D), ("capacity", I))

# Station fields the feed decoder knows, in table order.
STATION_FIELDS = (
    "station_id", "num_bikes_available", "num_bikes_disabled", "num_docks_available",
    "num_docks_disabled", "last_reported", "is_installed", "is_renting", "is_returning",
    "is_charging", "eightd_has_available_keys",
)
# Fields every document must carry in at least one element.
REQUIRED_STATION_FIELDS = ("station_id", "last_reported", "num_bikes_available", "num_docks_available")
