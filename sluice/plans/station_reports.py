"""Reports over the station status table and the landed feed documents.

Aggregations group by (station, day) or (system, day) with partial
aggregation. Sequential analyses (flows and stock-out episodes) never
window a station's whole history in one task: they window one station-day
at a time and carry the state across days through a small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import forecast
from sluice.plans import stations as S
from sluice.sources import schemas, station_feed, tables

PEAK_HOURS = (7, 8, 9, 17, 18, 19)
STALE_AFTER_SECONDS = 3600


def _seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds between two zoneless times, whatever the session's time zone."""
    gap = later - earlier
    parts = [F.extract(F.lit(part), gap).cast("bigint") * seconds for part, seconds in (
        ("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return parts[0] + parts[1] + parts[2] + parts[3]


def daily_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.avg("num_bikes_available").alias("avg_bikes"),
        F.avg("num_docks_available").alias("avg_docks"),
        F.min("last_reported").alias("first_report"),
        F.max("last_reported").alias("last_report"),
    )


def hourly_occupancy(status: DataFrame) -> DataFrame:
    total = F.col("num_bikes_available") + F.col("num_docks_available")
    occupancy = F.when(total > 0, F.col("num_bikes_available") / total)
    return (
        status.withColumn("hour", F.hour("last_reported").cast("int"))
        .groupBy("station_id", "hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("num_bikes_available").alias("avg_bikes"),
             F.avg(occupancy).alias("avg_occupancy"))
    )


def peak_offpeak(status: DataFrame, peak_hours: tuple[int, ...] = PEAK_HOURS) -> DataFrame:
    peak = F.hour("last_reported").isin(*peak_hours)
    bikes = F.col("num_bikes_available")
    out = status.groupBy("station_id").agg(
        F.count_if(peak).alias("peak_readings"),
        F.count_if(~peak).alias("offpeak_readings"),
        F.avg(F.when(peak, bikes)).alias("peak_avg_bikes"),
        F.avg(F.when(~peak, bikes)).alias("offpeak_avg_bikes"),
    )
    return out.withColumn("difference", F.col("peak_avg_bikes") - F.col("offpeak_avg_bikes"))


def service_flags_daily(status: DataFrame) -> DataFrame:
    flags = ["is_installed", "is_renting", "is_returning"]
    unknown = F.col(flags[0]).isNull() | F.col(flags[1]).isNull() | F.col(flags[2]).isNull()
    return status.groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~F.col("is_installed")).alias("not_installed"),
        F.count_if(~F.col("is_renting")).alias("not_renting"),
        F.count_if(~F.col("is_returning")).alias("not_returning"),
        F.count_if(unknown).alias("flags_unknown"),
    )


def report_lag(status: DataFrame, stale_after: int = STALE_AFTER_SECONDS) -> DataFrame:
    lag = _seconds_between(F.col("snapshot_ts"), F.col("last_reported"))
    return status.withColumn("_lag", lag).groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("_lag").alias("avg_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") > F.lit(stale_after)).alias("stale_readings"),
    )


def bikes_quantiles(status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 per station from a mergeable quantile sketch.

    Rank error is at most n / accuracy, well inside one percent of n.
    """
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], accuracy)
    return (
        status.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("station_id", "readings", F.col("_q")[0].cast("int").alias("median_bikes"),
                F.col("_q")[1].cast("int").alias("p90_bikes"))
    )


def station_readings_latest_day(status: DataFrame) -> DataFrame:
    """One row per (station_id, last_reported): the row of the greatest dt."""
    values = [c for c in status.columns if c not in ("station_id", "last_reported")]
    best = F.max_by(F.struct(*values), F.col("dt")).alias("_b")
    return status.groupBy("station_id", "last_reported").agg(best).select("station_id", "last_reported", "_b.*")


def flow_deltas(status: DataFrame) -> DataFrame:
    """Bikes in and out per station and day from consecutive readings.

    The previous reading of a station's first reading in a day is the last
    reading of its previous reporting day, carried through a per-day table.
    """
    r = station_readings_latest_day(status).select(
        "station_id", "last_reported", "num_bikes_available",
        F.to_date("last_reported").alias("day"))
    in_day = Window.partitionBy("station_id", "day").orderBy("last_reported")
    r = r.withColumn("_prev", F.lag("num_bikes_available").over(in_day))
    per_day = r.groupBy("station_id", "day").agg(
        F.max_by("num_bikes_available", "last_reported").alias("_last"))
    carry = per_day.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("station_id").orderBy("day"))
    ).select("station_id", "day", "_carry")
    delta = F.col("num_bikes_available") - F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        r.join(carry, ["station_id", "day"], "left")
        .withColumn("_delta", delta.cast("bigint"))
        .groupBy("station_id", "day")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_delta") > 0, F.col("_delta"))), F.lit(0)).cast("bigint").alias("bikes_in"),
            F.coalesce(F.sum(F.when(F.col("_delta") < 0, -F.col("_delta"))), F.lit(0)).cast("bigint").alias("bikes_out"),
            F.count_if(F.col("_delta") != 0).alias("changes"),
        )
    )


def stockout_episodes(status: DataFrame) -> DataFrame:
    """Maximal runs of readings with no bikes (empty) or no free docks (full).

    A reading belongs to the run opened after the latest out-of-state reading
    before it; the run ends at the first out-of-state reading after it. Both
    are running extremes, computed within each station-day and carried
    across days through a per-day table, so no task holds a station's whole
    history. Each run is then a plain group.
    """
    r = station_readings_latest_day(status).select(
        "station_id", "last_reported", "num_bikes_available", "num_docks_available")
    kinds = F.explode(F.array(
        F.struct(F.lit("empty").alias("kind"), (F.col("num_bikes_available") == 0).alias("in_state")),
        F.struct(F.lit("full").alias("kind"), (F.col("num_docks_available") == 0).alias("in_state")),
    ))
    r = r.select("station_id", "last_reported", F.to_date("last_reported").alias("day"), kinds.alias("k"))
    r = r.select("station_id", "last_reported", "day", "k.kind", "k.in_state")
    out_ts = F.when(~F.col("in_state"), F.col("last_reported"))
    day_w = Window.partitionBy("station_id", "kind", "day").orderBy("last_reported")
    # Running minimum from the day's end: a frame that is open to the end would be read anew for every row.
    back_w = Window.partitionBy("station_id", "kind", "day").orderBy(F.desc("last_reported"))
    r = (
        r.withColumn("_prev_out", F.max(out_ts).over(day_w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next_out", F.min(out_ts).over(back_w.rowsBetween(Window.unboundedPreceding, -1)))
    )
    per_day = r.groupBy("station_id", "kind", "day").agg(
        F.max(out_ts).alias("_day_max_out"), F.min(out_ts).alias("_day_min_out"))
    across = Window.partitionBy("station_id", "kind").orderBy("day")
    carry = per_day.select(
        "station_id", "kind", "day",
        F.max("_day_max_out").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.min("_day_min_out").over(Window.partitionBy("station_id", "kind").orderBy(F.desc("day")).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry_next"),
    )
    runs = (
        r.where(F.col("in_state"))
        .join(carry, ["station_id", "kind", "day"], "left")
        .withColumn("_opened_after", F.coalesce("_prev_out", "_carry_prev"))
        .withColumn("_closed_by", F.coalesce("_next_out", "_carry_next"))
    )
    return runs.groupBy("station_id", "kind", "_opened_after").agg(
        F.min("last_reported").alias("start_ts"),
        F.min("_closed_by").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
    ).select("station_id", "kind", "start_ts", "end_ts", "readings")


def capacity_changes(status: DataFrame) -> DataFrame:
    """Per station and day: readings whose total capacity differs from the previous reading.

    Capacity is bikes available + bikes disabled + docks available + docks
    disabled (negative sentinels count as zero); a change means docks were
    added, removed or taken out of service. Windows run per station-day,
    with the previous day's last capacity carried through a per-day table.
    """
    part = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))
    cap = part("num_bikes_available") + part("num_bikes_disabled") + part("num_docks_available") + part("num_docks_disabled")
    r = station_readings_latest_day(status).select(
        "station_id", "last_reported", cap.alias("capacity"), F.to_date("last_reported").alias("day"))
    in_day = Window.partitionBy("station_id", "day").orderBy("last_reported")
    r = r.withColumn("_prev", F.lag("capacity").over(in_day))
    per_day = r.groupBy("station_id", "day").agg(F.max_by("capacity", "last_reported").alias("_last"))
    carry = per_day.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("station_id").orderBy("day"))).select("station_id", "day", "_carry")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        r.join(carry, ["station_id", "day"], "left")
        .groupBy("station_id", "day")
        .agg(F.count(F.lit(1)).alias("readings"),
             F.count_if(F.col("capacity") != prev).alias("capacity_changes"),
             F.min("capacity").alias("min_capacity"), F.max("capacity").alias("max_capacity"))
    )


# Reports over the landed documents.

def bikes_per_snapshot(payloads: DataFrame) -> DataFrame:
    """Per accepted document: stations with valid readings and their bike and dock totals."""
    keep = ("object_key", "system_id", "received_at")
    rows = station_feed.typed_elements(station_feed.decode_documents(payloads), keep, outer=True)
    valid = station_feed.is_valid_reading()
    total = lambda c: F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0)).cast("bigint")
    return rows.groupBy(*keep, "snapshot_ts").agg(
        F.count_if(valid).alias("stations"),
        total("num_bikes_available").alias("bikes"),
        total("num_docks_available").alias("docks"),
    ).select("object_key", "system_id", "snapshot_ts", "stations", "bikes", "docks")


def field_presence(payloads: DataFrame) -> DataFrame:
    """Per system, day and known field: accepted documents, and those carrying the field."""
    docs = station_feed.accepted(station_feed.decode_documents(payloads))
    flags = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), station_feed.field_present(F.col("stations"), f).alias("has"))
        for f in schemas.STATION_FIELDS
    ]))
    return (
        docs.select("system_id", "dt", flags.alias("f"))
        .groupBy("system_id", "dt", F.col("f.field").alias("field"))
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("f.has")).alias("with_field"))
    )


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Groups of documents with byte-identical bodies.

    The shuffle carries two independent digests of the body, not the body.
    """
    first = F.min_by(F.struct("object_key", "system_id"), F.struct("received_at", "object_key"))
    return (
        payloads.groupBy(F.sha2("body", 256).alias("_h"), F.xxhash64("body").alias("_x"))
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("last_received"))
        .where(F.col("copies") >= 2)
        .select(F.col("_first.object_key").alias("first_key"), F.col("_first.system_id").alias("system_id"),
                "copies", "last_received")
    )


def distinct_stations_approx(payloads: DataFrame, rsd: float = 0.005) -> DataFrame:
    readings = S.readings_with_arrival(payloads)
    return readings.groupBy("system_id", "dt").agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"))


HOUR, DAY = 3600, 86400


def _window_cover(lo: Column, hi: Column) -> Column:
    """Disjoint hour and day buckets that exactly cover the seconds (lo, hi].

    Whole days inside the window are one day bucket each; the partial days
    at both ends are covered hour by hour, and partial hours are covered by
    their hour bucket (the exact bound is checked after the join). So a
    window of n days costs at most n + 48 buckets.
    """
    first_h, last_h = F.floor((lo + 1) / HOUR), F.floor(hi / HOUR)
    full_lo = F.ceil((lo + 1) / DAY)          # first whole day inside
    full_hi = F.floor((hi + 1) / DAY) - 1     # last whole day inside
    has_full = full_lo <= full_hi
    day_keys = F.when(has_full, F.transform(F.sequence(full_lo, full_hi), lambda d: F.struct(F.lit("d").alias("res"), d.alias("b"))))

    def hours(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    edges = F.when(has_full, F.concat(hours(first_h, full_lo * 24 - 1), hours((full_hi + 1) * 24, last_h))).otherwise(hours(first_h, last_h))
    edge_hours = F.transform(edges, lambda h: F.struct(F.lit("h").alias("res"), h.alias("b")))
    return F.when(hi > lo, F.concat(F.coalesce(day_keys, F.array()), edge_hours)).otherwise(F.array())


def late_payloads(payloads: DataFrame) -> DataFrame:
    """Documents that landed after a newer snapshot of the same system.

    For a document d (snapshot u, landing r) the newer snapshots e landed
    before it (e.u > d.u and e.r < d.r) are of two kinds:

    * e.u <= d.r: e's snapshot time lies in d's own delay window (d.u, d.r];
      d is joined on (system, bucket) to the documents whose snapshot time
      falls in a disjoint hour/day cover of that window, so the work grows
      with d's delay;
    * e.u > d.r: e's snapshot time runs ahead of its own landing; only such
      documents are bucketed, by day over their lead (e.r, e.u), and joined
      on d's landing day.

    Neither side ever pairs all documents of a system.
    """
    docs = station_feed.decode_documents(payloads).where(
        ~F.coalesce(F.col("reason").isin("invalid_json", "no_last_updated"), F.lit(False))
    ).select("object_key", "system_id", "received_at", "last_updated", "snapshot_ts")
    recv = _seconds_between(F.col("received_at"), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    docs = docs.withColumn("_r", recv).withColumnRenamed("last_updated", "_u")

    # Kind one: snapshot inside the document's delay window.
    left = docs.select("object_key", "system_id", "received_at", "_u", "_r",
                       F.explode(_window_cover(F.col("_u"), F.col("_r"))).alias("_k"))
    index = docs.select(
        F.col("system_id").alias("_s2"), F.col("_u").alias("_u2"), F.col("received_at").alias("_landed2"),
        F.explode(F.array(F.struct(F.lit("h").alias("res"), F.floor(F.col("_u") / HOUR).alias("b")),
                          F.struct(F.lit("d").alias("res"), F.floor(F.col("_u") / DAY).alias("b")))).alias("_k2"))
    inside = left.join(index, (F.col("system_id") == F.col("_s2")) & (F.col("_k") == F.col("_k2"))).where(
        (F.col("_u2") > F.col("_u")) & (F.col("_u2") <= F.col("_r")) & (F.col("_landed2") < F.col("received_at")))

    # Kind two: snapshot clock ahead of its landing, beyond the document's landing.
    ahead = docs.where(F.col("_u") > F.col("_r")).select(
        F.col("system_id").alias("_s2"), F.col("_u").alias("_u2"), F.col("received_at").alias("_landed2"),
        F.explode(F.sequence(F.floor(F.col("_r") / DAY), F.floor(F.col("_u") / DAY))).alias("_day"))
    probe = docs.select("object_key", "system_id", "received_at", "_u", "_r", F.floor(F.col("_r") / DAY).alias("_day"))
    beyond = probe.join(ahead, (F.col("system_id") == F.col("_s2")) & (probe["_day"] == ahead["_day"])).where(
        (F.col("_u2") > F.col("_r")) & (F.col("_u2") > F.col("_u")) & (F.col("_landed2") < F.col("received_at")))

    pairs = inside.select("object_key").unionByName(beyond.select("object_key"))
    counts = pairs.groupBy("object_key").agg(F.count(F.lit(1)).alias("newer_before"))
    return docs.join(counts, "object_key").select(
        "object_key", "system_id", "snapshot_ts", "received_at",
        _seconds_between(F.col("received_at"), F.col("snapshot_ts")).alias("delay_seconds"),
        "newer_before",
    )


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.status_rows(spark, data_dir)


def daily_summary_table(spark, data_dir):
    return daily_summary(_status(spark, data_dir))


def hourly_occupancy_table(spark, data_dir):
    return hourly_occupancy(_status(spark, data_dir))


def peak_offpeak_table(spark, data_dir):
    return peak_offpeak(_status(spark, data_dir))


def service_flags_table(spark, data_dir):
    return service_flags_daily(_status(spark, data_dir))


def report_lag_table(spark, data_dir):
    return report_lag(_status(spark, data_dir))


def bikes_quantiles_table(spark, data_dir):
    return bikes_quantiles(_status(spark, data_dir))


def flow_deltas_table(spark, data_dir):
    return flow_deltas(_status(spark, data_dir))


def stockout_episodes_table(spark, data_dir):
    return stockout_episodes(_status(spark, data_dir))


def bikes_per_snapshot_table(spark, data_dir):
    return bikes_per_snapshot(tables.station_payloads(spark, data_dir))


def field_presence_table(spark, data_dir):
    return field_presence(tables.station_payloads(spark, data_dir))


def duplicate_payloads_table(spark, data_dir):
    return duplicate_payloads(tables.station_payloads(spark, data_dir))


def distinct_stations_table(spark, data_dir):
    return distinct_stations_approx(tables.station_payloads(spark, data_dir))


def late_payloads_table(spark, data_dir):
    return late_payloads(tables.station_payloads(spark, data_dir))


def bikes_forecast_table(spark, data_dir):
    """Bikes available per station for the six hours after its last reading."""
    return forecast.forecast_bikes(station_readings_latest_day(_status(spark, data_dir)))


def capacity_changes_table(spark, data_dir):
    return capacity_changes(_status(spark, data_dir))
