"""Keep-last upserts on hand-built snapshots, applied one at a time.

The snapshots are made up for the test: station ids, counts and times are
invented. Times are UTC on 2024-01-01 unless stated.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest

from sluice.plans import stations
from sluice.sources import schemas

DAY = 1704067200  # 2024-01-01 00:00:00 UTC


def t(h, m):
    return DAY + h * 3600 + m * 60


def doc(last_updated, stations_list):
    return json.dumps({"last_updated": last_updated, "ttl": 10, "data": {"stations": stations_list}})


def st(sid, reported, bikes, docks=10, **extra):
    e = {"station_id": sid, "num_bikes_available": bikes, "num_docks_available": docks,
         "num_bikes_disabled": 0, "num_docks_disabled": 0, "last_reported": reported,
         "is_installed": 1, "is_renting": 1, "is_returning": 1}
    e.update(extra)
    return e


SNAPSHOTS = [
    ("s1.json", datetime(2024, 1, 1, 23, 41), doc(t(23, 40), [
        st("1", t(23, 35), 5),
        st("2", t(23, 30), 3, num_bikes_disabled=-1),
        st("3", t(23, 30), -1),
        st(None, t(23, 30), 1),
        st("4", t(23, 30), 2, docks=None),
    ])),
    ("s2.json", datetime(2024, 1, 1, 23, 51), doc(t(23, 50), [
        st("1", t(23, 35), 6),
        st("2", t(23, 45), 8),
        st("2", t(23, 45), 9),
    ])),
    ("s3.json", datetime(2024, 1, 2, 0, 1), doc(t(24, 0), [st("1", t(23, 35), 6)])),
]


def payloads(spark, items):
    return spark.createDataFrame([(k, "sys", r, b) for k, r, b in items], schemas.STATION_PAYLOADS)


def table_rows(spark, path):
    df = spark.read.schema(schemas.STATION_STATUS).parquet(path)
    return sorted((r.dt, r.station_id, r.last_reported, r.num_bikes_available, r.snapshot_ts) for r in df.collect())


@pytest.fixture()
def table(spark):
    root = tempfile.mkdtemp(prefix="station-golden-")
    return root, f"golden_{os.path.basename(root).replace('-', '_')}.station_status"


def run(spark, root, table, n, items):
    return stations.ingest_payloads(spark, payloads(spark, items), f"{root}/table", table, f"{root}/run{n}")


def test_snapshots_applied_in_order(spark, table):
    root, name = table
    audits = [run(spark, root, name, i, [s]).audit for i, s in enumerate(SNAPSHOTS)]
    assert audits == [[("2024-01-01", 0, 2, 2)], [("2024-01-01", 2, 3, 3)], [("2024-01-02", 0, 1, 1)]]
    ts = lambda h, m: datetime(2024, 1, 1, h, m)
    assert table_rows(spark, f"{root}/table") == [
        ("2024-01-01", "1", ts(23, 35), 6, ts(23, 50)),
        ("2024-01-01", "2", ts(23, 30), 3, ts(23, 40)),
        ("2024-01-01", "2", ts(23, 45), 9, ts(23, 50)),
        ("2024-01-02", "1", ts(23, 35), 6, datetime(2024, 1, 2, 0, 0)),
    ]
    # The published table shows every written day once its partitions are registered.
    assert spark.table(name).count() == 4


def test_replaying_is_a_no_op_and_old_snapshots_win_on_arrival(spark, table):
    root, name = table
    for i, s in enumerate(SNAPSHOTS):
        run(spark, root, name, i, [s])
    before = table_rows(spark, f"{root}/table")
    run(spark, root, name, 10, [SNAPSHOTS[2]])
    assert table_rows(spark, f"{root}/table") == before
    # Replaying the first snapshot later makes it the last arrival for its keys.
    late = (SNAPSHOTS[0][0] + ".retry", datetime(2024, 1, 2, 1, 0), SNAPSHOTS[0][2])
    run(spark, root, name, 11, [late])
    rows = table_rows(spark, f"{root}/table")
    assert ("2024-01-01", "1", datetime(2024, 1, 1, 23, 35), 5, datetime(2024, 1, 1, 23, 40)) in rows


def test_untouched_days_keep_their_files(spark, table):
    root, name = table
    for i, s in enumerate(SNAPSHOTS):
        run(spark, root, name, i, [s])
    day2 = f"{root}/table/dt=2024-01-02"
    files_before = sorted(os.listdir(day2))
    stamp = {f: os.path.getmtime(os.path.join(day2, f)) for f in files_before}
    run(spark, root, name, 20, [SNAPSHOTS[1]])
    assert sorted(os.listdir(day2)) == files_before
    assert all(os.path.getmtime(os.path.join(day2, f)) == stamp[f] for f in files_before)


def test_rows_in_a_day_file_are_ordered(spark, table):
    root, name = table
    for i, s in enumerate(SNAPSHOTS):
        run(spark, root, name, i, [s])
    day = spark.read.parquet(f"{root}/table/dt=2024-01-01")
    got = [(r.last_reported, r.station_id) for r in day.collect()]
    assert got == sorted(got)


def test_documents_that_cannot_be_ingested_are_set_aside(spark, table):
    root, name = table
    bad = [
        ("cut.json", datetime(2024, 1, 1, 1), '{"last_updated": 1704070000, "data": {"stations": [{"station_id"'),
        ("empty.json", datetime(2024, 1, 1, 2), doc(t(2, 0), [])),
        ("nodocks.json", datetime(2024, 1, 1, 3), json.dumps(
            {"last_updated": t(3, 0), "data": {"stations": [{"station_id": "9", "num_bikes_available": 1,
                                                              "last_reported": t(2, 59)}]}})),
        ("nolist.json", datetime(2024, 1, 1, 4), json.dumps({"last_updated": t(4, 0), "data": {}})),
        ("noepoch.json", datetime(2024, 1, 1, 5), json.dumps({"data": {"stations": [st("1", t(4, 0), 1)]}})),
    ]
    res = run(spark, root, name, 0, bad + [SNAPSHOTS[0]])
    rejects = {r.object_key: (r.reason, r.missing) for r in spark.read.parquet(res.rejects_path).collect()}
    assert rejects == {
        "cut.json": ("invalid_json", None),
        "empty.json": ("empty_stations", None),
        "nodocks.json": ("missing_field", "num_docks_available"),
        "nolist.json": ("no_stations", None),
        "noepoch.json": ("no_last_updated", None),
    }
    assert len(table_rows(spark, f"{root}/table")) == 2


def test_lenient_field_types(spark):
    # Counts as text or fractions, flags as text or booleans, ids as numbers.
    body = json.dumps({"last_updated": t(12, 0), "data": {"stations": [
        {"station_id": 77, "num_bikes_available": "3.9", "num_docks_available": 4.2, "last_reported": str(t(11, 0)),
         "is_installed": "1", "is_renting": True, "is_returning": 0, "is_charging": 1},
        {"station_id": "78", "num_bikes_available": 2, "num_docks_available": 1, "last_reported": t(11, 0),
         "num_bikes_disabled": 99999999999},
    ]}})
    rows = stations.station_readings(payloads(spark, [("k", datetime(2024, 1, 1, 12), body)])).orderBy("position").collect()
    a, b = rows
    assert (a.station_id, a.num_bikes_available, a.num_docks_available) == ("77", 3, 4)
    assert (a.is_installed, a.is_renting, a.is_returning, a.is_charging) == (True, True, False, None)
    assert a.last_reported == datetime(2024, 1, 1, 11, 0) and a.dt == "2024-01-01"
    assert b.num_bikes_disabled is None and b.is_returning is None
