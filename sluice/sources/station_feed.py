"""Decoding of landed bike-share feed documents (``station_status``, ``station_information``).

Each body is parsed once, to variants that keep JSON types: text stays apart
from numbers and booleans, and an absent field from a null one. Station
elements are typed one by one before they become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import feed, numbers
from sluice.sources import schemas

REJECT_REASONS = ("invalid_json", "no_last_updated", "no_stations", "empty_stations", "missing_field")


#: Only what the JSON standard allows.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _enclosed(body: Column) -> Column:
    """The body parsed as a member of a larger object, with a checksum behind it.

    The parser stops where a value ends, so only the checksum shows that all of
    the body was read. An object that names a member twice is none.
    """
    end = F.xxhash64(body).cast("string")
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":'), end, F.lit("}")), "variant", _STRICT)


def _members(whole: Column, body: Column) -> Column:
    """The members of a body that is one JSON object and nothing else, else NULL."""
    members = F.try_variant_get(whole, "$.body", "map<string,variant>")
    return F.when(F.try_variant_get(whole, "$.end", "bigint") == F.xxhash64(body), members)


def _raw(m: Column, name: str) -> Column:
    return F.try_element_at(m, F.lit(name))


def _is_a(value: Column, *kinds: str) -> Column:
    kind = F.schema_of_variant(value)
    return F.coalesce(F.regexp_extract(kind, "^[A-Z]+", 0).isin(*kinds), F.lit(False))


def field_text(m: Column, name: str) -> Column:
    """The value as text, whether it was a JSON string or not."""
    return _raw(m, name).try_cast("string")


def is_text(m: Column, name: str) -> Column:
    return _is_a(_raw(m, name), "STRING")


def _whole_text(m: Column, name: str) -> Column:
    """The same without numbers that have a fraction or an exponent."""
    fraction = F.schema_of_variant(_raw(m, name)).rlike(r"^(DOUBLE|DECIMAL\(\d+,[1-9]\d*\))$")
    return F.when(~fraction, field_text(m, name))


def station_id(m: Column) -> Column:
    """Text as given; a number as its integer text."""
    text = field_text(m, "station_id")
    is_fraction = _is_a(_raw(m, "station_id"), "DOUBLE", "DECIMAL") & ~text.rlike(numbers.INTEGER_PATTERN)
    return F.when(is_fraction, text.try_cast("decimal(38,9)").cast("decimal(29,0)").cast("string")).otherwise(text)


def _has_key(m: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))


def field_present(stations: Column, name: str) -> Column:
    """True when at least one element of the station list has the key, even with a null value."""
    return F.coalesce(F.exists(stations, lambda m: _has_key(m, name)), F.lit(False))


def decode_documents(payloads: DataFrame, required: tuple[str, ...] = schemas.REQUIRED_STATION_FIELDS) -> DataFrame:
    """Parse every payload body once; adds ``last_updated`` (bigint),
    ``snapshot_ts``, ``dt``, ``stations`` (array of maps of variants), ``reason``
    (NULL when the document is accepted) and ``missing``: those of the
    ``required`` station fields that no element has.
    """
    # The parse is the output of a (one-element) generator, so the optimizer
    # cannot inline it into every filter and column derived from it: each
    # body is parsed exactly once.
    parsed = payloads.select("*", F.explode(F.array(_enclosed(F.col("body")))).alias("_whole"))
    parsed = parsed.select("*", F.explode(F.array(_members(F.col("_whole"), F.col("body")))).alias("_doc")).drop("_whole")
    parsed = parsed.select("*", F.explode(F.array(
        F.try_variant_get(_raw(F.col("_doc"), "data"), "$.stations", "array<map<string,variant>>"))).alias("_stations"))
    stations = F.when(~F.exists("_stations", lambda m: m.isNull()), F.col("_stations"))
    # A time outside years 1 to 9999, such as milliseconds, is none that a day can be told from.
    epoch = _raw(F.col("_doc"), "last_updated")
    last_updated = F.when(_is_a(epoch, "BIGINT"), epoch.try_cast("bigint"))
    last_updated = F.when(feed.epoch_to_timestamp(last_updated).isNotNull(), last_updated)
    # Required fields absent from every element, in sorted order.
    absent = F.array_compact(F.array(*[
        F.when(~field_present(stations, f), F.lit(f)) for f in sorted(required)
    ]))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(last_updated.isNull(), F.lit("no_last_updated"))
        .when(stations.isNull(), F.lit("no_stations"))
        .when(F.size(stations) == 0, F.lit("empty_stations"))
        .when(F.size(absent) > 0, F.lit("missing_field"))
    )
    snapshot_ts = feed.epoch_to_timestamp(last_updated)
    return (
        parsed.withColumn("last_updated", last_updated)
        .withColumn("stations", stations)
        .withColumn("reason", reason)
        .withColumn("missing", F.when(F.col("reason") == "missing_field", F.array_join(absent, ",")))
        .withColumn("snapshot_ts", snapshot_ts)
        .withColumn("dt", F.date_format(snapshot_ts, "yyyy-MM-dd"))
        .drop("_doc", "_stations")
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Documents that cannot be ingested, with the first reason that applies."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "object_key", "system_id", "received_at", "reason", "missing"
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


_COUNTS = ("num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled")
_FLAGS = ("is_installed", "is_renting", "is_returning")
_BOOLEANS = ("is_charging", "eightd_has_available_keys")


def _reading_texts(m: Column) -> Column:
    """The station fields of one element (a map of variants), each looked up and turned to text once."""
    return F.struct(
        station_id(m).alias("station_id"),
        *(field_text(m, c).alias(c) for c in _COUNTS),
        *(_whole_text(m, c).alias(c) for c in _FLAGS),
        *(F.when(_is_a(_raw(m, c), "BOOLEAN"), _raw(m, c).try_cast("boolean")).alias(c) for c in _BOOLEANS),
        _whole_text(m, "last_reported").alias("last_reported"),
    )


def _typed_reading(t: Column) -> Column:
    """Typed fields from those of ``_reading_texts``."""
    return F.struct(
        t["station_id"].alias("station_id"),
        *(numbers.truncated_int32(t[c]).alias(c) for c in _COUNTS),
        *(feed.int_or_bool_flag(t[c]).alias(c) for c in _FLAGS),
        *(t[c].alias(c) for c in _BOOLEANS),
        feed.epoch_text_to_timestamp(t["last_reported"]).alias("last_reported"),
    )


def _readings() -> Column:
    return F.transform(F.transform("stations", _reading_texts), _typed_reading)


def with_readings(decoded: DataFrame) -> DataFrame:
    """``readings`` instead of ``stations``: the typed elements of each accepted document, valid or not.

    They take far less room than variants, so this is the form to store decoded documents in.
    """
    return decoded.withColumn("readings", F.when(F.col("reason").isNull(), _readings())).drop("stations")


def is_valid_reading() -> Column:
    """The reading filter: id and report time present, both available counts >= 0."""
    return (
        F.col("station_id").isNotNull() & F.col("last_reported").isNotNull()
        & F.coalesce(F.col("num_bikes_available") >= 0, F.lit(False))
        & F.coalesce(F.col("num_docks_available") >= 0, F.lit(False))
    )


def typed_elements(decoded: DataFrame, keep: tuple[str, ...] = ("object_key",), outer: bool = False) -> DataFrame:
    """One row per station element of the accepted documents, typed, valid or not.

    ``decoded`` may have its ``readings`` already. Elements are typed before the
    explode: as columns behind it, their expressions would be repeated in every
    filter and grow to one function too large for the JVM to compile. With
    ``outer``, a document whose list yields nothing still gives one row of NULLs.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    typed = "readings" if "readings" in decoded.columns else _readings()
    rows = accepted(decoded).select(*keep, "snapshot_ts", "dt", explode(typed).alias("position", "_reading"))
    return rows.select(*keep, F.col("position").cast("int").alias("position"), "_reading.*", "snapshot_ts", "dt")


def valid_readings(decoded: DataFrame, keep: tuple[str, ...] = ("object_key",)) -> DataFrame:
    """One row per valid reading: ``keep`` columns, position, the 13 status columns."""
    return typed_elements(decoded, keep).where(is_valid_reading())
