"""Inputs that exporters and feeds rarely send: odd JSON, stray quotes, clock changes, emptied days."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sluice.plans import station_reports, stations, transaction_jobs
from sluice.sources import csv_batches, landed_files, schemas, station_feed

T0 = 1709510400
STATION = {"station_id": "7", "last_reported": T0, "num_bikes_available": 1, "num_docks_available": 2}


def payloads(spark, *bodies):
    at = dt.datetime(2024, 3, 4, 1)
    return spark.createDataFrame([(f"k{i}", "s", at, b) for i, b in enumerate(bodies)], schemas.STATION_PAYLOADS)


def document(**changes):
    return json.dumps({"last_updated": T0, "data": {"stations": [STATION]}} | changes)


@pytest.mark.parametrize(("body", "reason"), [
    (document(), None),
    (document() + " ", None),
    (document() + " x", "invalid_json"),
    (document() + document(), "invalid_json"),
    (document() + "]", "invalid_json"),
    (document() + "] junk", "invalid_json"),
    (document() + "], [" + document(), "invalid_json"),
    (document() + "}", "invalid_json"),
    (document() + ',"end":1', "invalid_json"),
    ("[" + document() + "]", "invalid_json"),
    (document(data={"stations": [STATION, None]}), "no_stations"),
    (document().replace('"', "'"), "invalid_json"),
    (document(last_updated=str(T0)), "no_last_updated"),
    (document(last_updated=T0 * 1000), "no_last_updated"),
    (document(data="text"), "no_stations"),
    (document(data={"stations": {"a": 1}}), "no_stations"),
    (document(data={"stations": []}), "empty_stations"),
])
def test_reject_reason(spark, body, reason):
    assert station_feed.decode_documents(payloads(spark, body)).select("reason").first()[0] == reason


def test_json_types_stay_apart(spark):
    given = [STATION | {"station_id": 77.0, "is_charging": "true", "is_renting": "1"},
             STATION | {"station_id": "77.0", "is_charging": True, "num_bikes_available": "3", "name": 'a "quoted": name, }'}]
    rows = stations.station_readings(payloads(spark, document(data={"stations": given}))).orderBy("position").collect()
    assert [(r.station_id, r.is_charging, r.is_renting, r.num_bikes_available) for r in rows] == [("77", None, True, 1), ("77.0", True, None, 3)]


def test_stray_quotes_do_not_join_fields(spark):
    body = 'id,name,company_id\na1,5" pipe,c1\na2,"x, ""y""",c2\n'
    files = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), body)], schemas.TXN_FILES)
    rows = csv_batches.scan_bodies(files).orderBy("line_no").collect()
    assert [(r.id, r.name, r.company_id) for r in rows] == [("a1", '5" pipe', "c1"), ("a2", 'x, "y"', "c2")]


def test_csv_columns_follow_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name, id\nBrand,a1\n")
    row = landed_files.read_csv_text(spark, str(tmp_path)).first()
    assert (row.id, row.name, row.amount) == ("a1", "Brand", None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_seconds_across_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT timestamp_ntz'2024-03-10 01:50:00' a, timestamp_ntz'2024-03-10 02:30:00' b")
        assert times.select(station_reports._seconds_between(F.col("b"), F.col("a"))).first()[0] == 2400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("old_day", [dt.date(2024, 1, 1), None])
def test_emptied_day_keeps_no_old_version(spark, tmp_path, old_day):
    def state(day):
        return spark.createDataFrame([("a", "n", "c", 1.0, "paid", day, None, "f", 1), ("b", "n", "c", 1.0, "paid", dt.date(2024, 1, 3), None, "f", 2)],
                                     schemas.CURRENT_TXN)

    path = str(tmp_path / "current")
    transaction_jobs.write_current(spark, state(old_day), path)
    transaction_jobs.write_current(spark, state(dt.date(2024, 1, 2)), path)
    rows = transaction_jobs.read_current(spark, path).orderBy("id").collect()
    assert [(r.id, r.created_at) for r in rows] == [("a", dt.date(2024, 1, 2)), ("b", dt.date(2024, 1, 3))]


def test_distinct_ids_of_small_and_large_groups(spark):
    ids = spark.range(30000).select(F.when(F.col("id") < 90, "small").otherwise("large").alias("name"),
                                    F.lit(None).cast("date").alias("created_at"), F.col("id").cast("string").alias("id"))
    found = {r.name: r.approx_ids for r in transaction_jobs.distinct_ids_approx(ids.unionByName(ids)).collect()}
    assert found["small"] == 90 and abs(found["large"] / 29910 - 1) < 0.05


def test_rebuilt_day_without_readings_is_emptied(spark, tmp_path):
    path, table = str(tmp_path / "table"), "rebuilt_days.station_status"
    later = document(last_updated=T0 + 86400)
    stations.rebuild_days(spark, payloads(spark, document(), later), path, table, str(tmp_path / "first"))
    assert [r.dt for r in spark.table(table).orderBy("dt").collect()] == ["2024-03-04", "2024-03-05"]
    # The kept documents of the second day turn out to hold nothing valid; the third day was never there.
    stations.rebuild_days(spark, payloads(spark, document(), "{"), path, table, str(tmp_path / "second"), ["2024-03-05", "2024-03-06"])
    assert [r.dt for r in spark.table(table).collect()] == ["2024-03-04"]


def test_reading_revisions_name_what_differs(spark):
    def reading(**changes):
        return document(data={"stations": [STATION | changes]})

    bodies = [reading(), reading(num_bikes_available=4, is_charging=True), reading(num_bikes_available=2),
              reading(station_id="8"), reading(station_id="8")]
    rows = stations.reading_revisions(None, stations.readings_with_arrival(payloads(spark, *bodies))).collect()
    assert [(r.station_id, r.versions, r.changed, r.first_bikes, r.last_bikes) for r in rows] == [
        ("7", 3, "is_charging,num_bikes_available", 1, 2)]


def test_restated_brand_days(spark):
    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def state(*rows):
        return spark.createDataFrame([(i, name, "c", amount, status, on, None, "f", 1) for i, name, amount, status, on in rows], schemas.CURRENT_TXN)

    before = state(("a", "x", 1.0, "paid", day), ("b", "x", 2.0, "paid", day), ("c", "y", 5.0, "paid", day),
                   ("d", None, 3.0, "paid", None), ("e", "z", 7.0, "voided", day), ("g", "w", None, "paid", day))
    after = state(("a", "x", 1.0, "paid", day), ("b", "x", 2.0, "paid", next_day), ("c", "y", 5.0, "paid", day),
                  ("d", None, 3.0, "refunded", None), ("e", "z", 8.0, "voided", day), ("f", "x", 4.0, "paid", day), ("g", "w", 0.0, "paid", day))
    rows = transaction_jobs.brand_day_restatements(before, after).collect()
    assert {tuple(r) for r in rows} == {("x", day, 2, 3.0, 5.0), (None, None, 1, 3.0, 0.0), ("w", day, 1, 0.0, 0.0)}


def test_quarantine_keeps_the_raw_text(spark, tmp_path):
    line = (" bad ", "NULL", "c", "1.0", "paid", "2024-01-01", None, "f", 1)
    raw = spark.createDataFrame([line, line], schemas.TXN_RAW)
    found = transaction_jobs.quarantine_job(spark, raw, str(tmp_path))
    assert found.count() == 2 and found.columns == ["src_file", "src_line", "reasons", "dropped"]
    assert {(r.raw_id, r.raw_name) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {(" bad ", "NULL")}
