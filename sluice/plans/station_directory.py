"""The station directory: every name, place and declared capacity that a station has had, and since when.

Built from landed ``station_information`` documents, in whatever order they
landed. Reports that need a station's declared data look it up as of a time.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import workspace
from sluice.functions import numbers, text
from sluice.operators.timeline import with_latest, with_neighbour, with_number
from sluice.plans import station_reports, stations
from sluice.sources import schemas, sinks, station_feed, tables

DECLARED = ["name", "lat", "lon", "capacity"]
EARTH_RADIUS_M = 6_371_000.0
#: Edge of the smallest grid cells, in units of the earth's radius (about 200 m), and how it grows from ring to ring.
FIRST_CELL, CELL_GROWTH = 2.0 ** -15, 8


def declared_elements(decoded: DataFrame) -> DataFrame:
    """What every listed station declares, typed: one row per element with a station_id."""
    rows = station_feed.accepted(decoded).select("object_key", "received_at", "snapshot_ts", F.posexplode("stations").alias("position", "_m"))
    m = F.col("_m")
    name = F.when(station_feed.is_text(m, "name"), text.trim_unicode(station_feed.field_text(m, "name")))
    capacity = numbers.truncated_int32(station_feed.field_text(m, "capacity"))
    return rows.select(
        station_feed.station_id(m).alias("station_id"), "snapshot_ts", "received_at", "object_key", "position",
        F.when(name != "", name).alias("name"),
        *(numbers.parse_plain_number(station_feed.field_text(m, c)).alias(c) for c in ("lat", "lon")),
        F.when(capacity >= 0, capacity).alias("capacity")).where("station_id IS NOT NULL")


def periods(elements: DataFrame) -> DataFrame:
    """One row for each time that a station's declared data changed, valid until the next.

    Of several elements for one snapshot the last received counts. Periods of a
    station follow each other without gap or overlap, in any landing order.
    """
    last = F.max_by(F.struct(*DECLARED), F.struct("received_at", "object_key", "position"))
    states = elements.groupBy("station_id", "snapshot_ts").agg(last.alias("declared"))
    states = with_neighbour(states, ["station_id"], "snapshot_ts", ["declared"], "before", ahead=False)
    changes = states.where(F.col("before").isNull() | ~F.col("declared").eqNullSafe(F.col("before.declared"))).select(
        "station_id", F.col("snapshot_ts").alias("valid_from"), "declared")
    changes = with_neighbour(changes, ["station_id"], "valid_from", ["valid_from"], "next", ahead=True)
    return changes.select("station_id", "valid_from", F.col("next.valid_from").alias("valid_to"), "declared.*")


def ingest_documents(spark: SparkSession, documents: DataFrame, table: str, run_dir: str) -> None:
    """Build the directory from all landed documents and publish it as ``table``.

    Documents that cannot be read are written to ``<run_dir>/rejects`` with
    their reason. The files of a run are never changed; the table moves to those
    of the latest run.
    """
    decoded = f"{run_dir}/decoded"
    sinks.parquet_overwrite(station_feed.decode_documents(documents, required=("station_id",)).drop("body"), decoded)
    staged = spark.read.parquet(decoded)
    sinks.parquet_overwrite(station_feed.rejected(staged), f"{run_dir}/rejects")
    sinks.parquet_overwrite(periods(declared_elements(staged)), f"{run_dir}/directory")
    sinks.publish_table(spark, table, f"{run_dir}/directory", schemas.STATION_DIRECTORY, f"{run_dir}/schema")


def declared_occupancy(status: DataFrame, directory: DataFrame) -> DataFrame:
    """Per station and day: occupancy against the declared capacity in force at each reading.

    ``above_declared`` and ``below_declared`` count readings whose bikes and docks
    together disagree with it, which tells docks out of use or a stale directory.
    """
    rows = with_latest(status, directory, "station_id", "last_reported", "valid_from", ["capacity"], "_in_force")
    capacity = F.col("_in_force.capacity")
    counts = ("num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled")
    observed = sum((F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long") for c in counts), F.lit(0).cast("long"))
    rated = F.coalesce(capacity > 0, F.lit(False))
    return rows.groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(rated).alias("rated"),
        F.avg(F.when(rated, F.col("num_bikes_available") / capacity)).alias("avg_occupancy"),
        F.count_if(rated & (observed > capacity)).alias("above_declared"),
        F.count_if(rated & (observed < capacity)).alias("below_declared"))


def _on_sphere() -> Column:
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return F.when(placed, F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))


def _distance(a: Column, b: Column) -> Column:
    """Great-circle distance in metres between two points on the unit sphere, exact for near ones too."""
    chord = F.sqrt(sum(((a[c] - b[c]) * (a[c] - b[c]) for c in "xyz"), F.lit(0.0)))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))


def bikes_over_time(readings: DataFrame, directory: DataFrame, until: Column) -> DataFrame:
    """(hour, station_id, since, to, bikes, at): where bikes could be had, cut at every full hour.

    A station's reading holds until its next one, the last one until ``until``.
    """
    spans = with_neighbour(readings, ["station_id"], "last_reported", ["last_reported"], "next", ahead=True).where("num_bikes_available > 0")
    places = directory.select("station_id", "valid_from", "valid_to", _on_sphere().alias("at")).where("at IS NOT NULL")
    to = F.least("next.last_reported", "valid_to", until)
    spans = spans.join(places, "station_id").select(
        "station_id", F.greatest("last_reported", "valid_from").alias("since"), to.alias("to"), F.col("num_bikes_available").alias("bikes"), "at").where("since < to")
    hours = F.sequence(F.date_trunc("hour", "since").cast("timestamp_ntz"), F.col("to"), F.expr("INTERVAL 1 HOUR"))
    return spans.select(F.explode(hours).alias("hour"), "*")


def empty_alternatives(status: DataFrame, directory: DataFrame) -> DataFrame:
    """For each time that a station ran out of bikes, the nearest other station that had some then.

    Stations are looked for in the cells of a grid around the empty one. A hit
    within one cell's width is the nearest; other episodes go on with larger
    cells, until one holds the whole earth. Episodes without a place, or with
    no bikes anywhere, have NULLs.
    """
    readings = workspace.staged(station_reports.station_readings_latest_day(status), "station_readings")
    episodes = workspace.staged(station_reports.stockout_episodes(readings.withColumn("dt", F.lit(""))).where("kind = 'empty'").select(
        "station_id", "start_ts"), "empty_episodes")
    last = episodes.agg(F.max("start_ts")).first()[0]
    places = with_latest(episodes, directory, "station_id", "start_ts", "valid_from", ["lat", "lon"], "_place").select("station_id", "start_ts", "_place.*")
    left = places.select("station_id", "start_ts", _on_sphere().alias("at")).where("at IS NOT NULL")
    offers = workspace.staged(bikes_over_time(readings, directory, F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND")), "bikes_over_time")
    found, cell = None, FIRST_CELL
    while True:
        own = [F.floor(F.col("at")[c] / cell) for c in "xyz"]
        around = F.explode(F.array(*(F.struct(*((x + step).alias(c) for x, step, c in zip(own, steps, "xyz", strict=True)))
                                     for steps in product((-1, 0, 1), repeat=3))))
        asked = left.select("station_id", "start_ts", "at", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("hour"), around.alias("cell"))
        offered = offers.select("hour", F.struct(*(x.alias(c) for x, c in zip(own, "xyz", strict=True))).alias("cell"), F.col("station_id").alias("other"),
                                "since", "to", "bikes", F.col("at").alias("there"))
        hits = asked.join(offered, ["hour", "cell"]).where("since <= start_ts AND start_ts < to AND other <> station_id")
        best = F.min(F.struct(_distance(F.col("at"), F.col("there")).alias("distance_m"), F.col("other").alias("nearest_id"), "bikes"))
        nearest = hits.groupBy("station_id", "start_ts").agg(best.alias("best"))
        # All that is nearer than one cell's width lies in the cells around.
        sure = workspace.staged(nearest.where((F.col("best.distance_m") < cell * EARTH_RADIUS_M) | F.lit(cell >= 2)), "nearest_stations")
        found = sure if found is None else found.unionByName(sure)
        if cell >= 2:
            break
        left = workspace.staged(left.join(sure, ["station_id", "start_ts"], "left_anti"), "episodes_left")
        if left.isEmpty():
            break
        cell *= CELL_GROWTH
    return episodes.join(found, ["station_id", "start_ts"], "left").select(
        "station_id", "start_ts", "best.nearest_id", "best.distance_m", "best.bikes")


def offline_periods(payloads: DataFrame, offline_after: int = 3600) -> DataFrame:
    """Periods in which a station sent no new report while the feed of its system went on.

    At every snapshot a station stands at its latest report so far, listed there
    or not. Periods count if a snapshot came more than ``offline_after`` seconds
    after that report. Landing order and repeated documents do not matter.
    """
    decoded = workspace.staged(station_feed.decode_documents(payloads).where("reason IS NULL").drop("body"), "accepted_documents")
    snapshots = decoded.select("system_id", "snapshot_ts").distinct()
    numbered = with_number(snapshots, ["system_id"], "snapshot_ts", "number")
    numbered = workspace.staged(with_neighbour(numbered, ["system_id"], "snapshot_ts", ["snapshot_ts"], "before", ahead=False), "snapshots")

    # A report is the latest from the first snapshot that has it, unless a newer one was there before.
    readings = station_feed.valid_readings(decoded, keep=("system_id",))
    key = ["system_id", "station_id"]
    first = readings.groupBy(*key, "last_reported").agg(F.min("snapshot_ts").alias("seen"))
    tops = first.groupBy(*key, "seen").agg(F.max("last_reported").alias("last_report"))
    before = Window.partitionBy(*key, F.to_date("seen")).orderBy("seen").rowsBetween(Window.unboundedPreceding, -1)
    days = tops.groupBy(*key, F.to_date("seen").alias("day")).agg(F.max("last_report").alias("top"))
    carried = days.select(*key, "day", F.max("top").over(Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    newest = tops.select("*", F.to_date("seen").alias("day"), F.max("last_report").over(before).alias("so_far")).join(carried, [*key, "day"])
    newest = newest.where(F.coalesce(F.col("last_report") > F.greatest("so_far", "carried"), F.lit(True))).select(*key, "last_report", "seen")
    newest = with_neighbour(newest, key, "seen", ["seen", "last_report"], "next", ahead=True)

    ends = numbered.groupBy("system_id").agg(F.max("snapshot_ts").alias("end"), F.max("number").alias("all"))
    start = numbered.select("system_id", F.col("snapshot_ts").alias("seen"), F.col("number").alias("from"))
    stop = numbered.select("system_id", F.col("snapshot_ts").alias("until"), F.col("number").alias("stop"), F.col("before.snapshot_ts").alias("silent"))
    spans = newest.withColumn("until", F.col("next.seen")).join(start, ["system_id", "seen"]).join(stop, ["system_id", "until"], "left").join(ends, "system_id")
    spans = spans.withColumn("last_silent", F.coalesce("silent", "end"))
    offline = F.timestamp_diff("SECOND", "last_report", "last_silent")
    return spans.select(*key, "last_report", "last_silent", F.col("next.last_report").alias("back_at"),
                        (F.coalesce("stop", F.col("all") + 1) - F.col("from")).alias("snapshots"), offline.alias("offline_seconds")).where(
        F.col("offline_seconds") > offline_after)


# Jobs over a folder of landed tables; each takes (spark, data_dir).

def directory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory as published from all landed documents."""
    run_dir = workspace.new_run_dir(spark, "station_information_ingest")
    table = f"bronze_{workspace.run_suffix(run_dir)}.station_directory"
    ingest_documents(spark, tables.station_information(spark, data_dir), table, run_dir)
    return spark.table(table)


def declared_occupancy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return declared_occupancy(stations.status_rows(spark, data_dir), directory_table(spark, data_dir))


def empty_alternatives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_alternatives(stations.status_rows(spark, data_dir), directory_table(spark, data_dir))


def offline_periods_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline_periods(tables.station_payloads(spark, data_dir))
