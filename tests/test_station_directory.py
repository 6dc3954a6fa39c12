"""The station directory and the reports that read it, against plain Python over the same documents."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from reference import data_dir
from sluice.plans import station_directory as directory
from sluice.plans import station_reports, stations
from sluice.sources import schemas, station_feed, tables

ZERO = dt.datetime(1970, 1, 1)
T0 = 1709510400


def accepted_documents(rows, required):
    for r in rows:
        try:
            doc = json.loads(r.body)
            elements, at = doc["data"]["stations"], doc["last_updated"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(at, int) and isinstance(elements, list) and elements and all(any(f in e for e in elements) for f in required):
            yield r, ZERO + dt.timedelta(seconds=at), elements


def number(x):
    try:
        return float(x) if isinstance(x, (int, float, str)) and not isinstance(x, bool) else None
    except ValueError:
        return None


def expected_periods(rows):
    last = {}
    for r, at, elements in accepted_documents(rows, ["station_id"]):
        for position, e in enumerate(elements):
            if e.get("station_id") is not None:
                key = (str(e["station_id"]), at)
                capacity = number(e.get("capacity"))
                state = ((e.get("name") or "").strip() or None, number(e.get("lat")), number(e.get("lon")),
                         int(capacity) if capacity is not None and capacity >= 0 else None)
                order = (r.received_at, r.object_key, position)
                if key not in last or order > last[key][0]:
                    last[key] = (order, state)
    found, open_state = [], {}
    for (station, at), (_, state) in sorted(last.items(), key=lambda x: x[0]):
        if station not in open_state or open_state[station][1] != state:
            if station in open_state:
                found.append((station, open_state[station][0], at, *open_state[station][1]))
            open_state[station] = (at, state)
    return sorted(found + [(s, at, None, *state) for s, (at, state) in open_state.items()], key=lambda x: x[:2])


def in_force(periods):
    by_station = defaultdict(list)
    for p in periods:
        by_station[p[0]].append(p)
    return lambda station, at: next((p for p in by_station[station] if p[1] <= at and (p[2] is None or at < p[2])), None)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables_of(request, spark):
    folder = data_dir(request.param)
    rows = tables.station_information(spark, folder).collect()
    return folder, expected_periods(rows), stations.status_rows(spark, folder)


def test_periods(spark, tables_of):
    folder, want, _ = tables_of
    assert sorted(map(tuple, directory.directory_table(spark, folder).collect()), key=lambda x: x[:2]) == want


def test_periods_in_any_landing_order(spark):
    # Documents made up for this test: a rename, a change back, and a copy that lands late.
    def doc(k, at, received, **e):
        return (f"k{k}", "s", dt.datetime(2024, 3, 4) + dt.timedelta(hours=received), json.dumps({"last_updated": at, "data": {"stations": [{"station_id": 7} | e]}}))

    docs = [doc(0, T0, 1, name=" A "), doc(1, T0 + 60, 2, name="B", capacity="5"), doc(2, T0 + 90000, 3, name="A"), doc(3, T0 + 60, 4, name="B", capacity=-1),
            ("k4", "s", dt.datetime(2024, 3, 4), "{}]"), ("k5", "s", dt.datetime(2024, 3, 4), '{"last_updated": 1}')]
    for seed in range(2):
        random.Random(seed).shuffle(docs)
        decoded = station_feed.decode_documents(spark.createDataFrame(docs, schemas.STATION_PAYLOADS), ("station_id",))
        rows = directory.periods(directory.declared_elements(decoded)).orderBy("valid_from").collect()
        assert [(r.name, r.capacity) for r in rows] == [("A", None), ("B", None), ("A", None)]
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]


def test_declared_occupancy(spark, tables_of):
    folder, periods, status = tables_of
    look, want = in_force(periods), defaultdict(lambda: [0, 0, 0.0, 0, 0])
    for r in status.collect():
        row, period = want[r.station_id, r.dt], look(r.station_id, r.last_reported)
        row[0] += 1
        if period and (period[6] or 0) > 0:
            total = sum(max(0, x or 0) for x in (r.num_bikes_available, r.num_bikes_disabled, r.num_docks_available, r.num_docks_disabled))
            for k, x in enumerate((1, r.num_bikes_available / period[6], total > period[6], total < period[6]), 1):
                row[k] += x
    got = {(r.station_id, r.dt): r for r in directory.declared_occupancy_table(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (readings, rated, occupancy, above, below) in want.items():
        r = got[key]
        assert (r.readings, r.rated, r.above_declared, r.below_declared) == (readings, rated, above, below)
        assert r.avg_occupancy == (pytest.approx(occupancy / rated) if rated else None)


def distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def check_alternatives(got, readings, episodes, periods):
    look, history = in_force(periods), defaultdict(list)
    for r in sorted(readings, key=lambda r: r.last_reported):
        history[r.station_id].append((r.last_reported, r.num_bikes_available))

    def place(station, at):
        p = look(station, at)
        return p[4:6] if p and None not in p[4:6] and abs(p[4]) <= 90 and abs(p[5]) <= 180 else None

    assert len(got) == len(episodes)
    got = {(r.station_id, r.start_ts): r for r in got}
    for e in episodes:
        own, found = place(e.station_id, e.start_ts), []
        for other, past in history.items():
            latest = next((bikes for at, bikes in reversed(past) if at <= e.start_ts), 0)
            there = place(other, e.start_ts)
            if own and there and latest > 0 and other != e.station_id:
                found.append((distance(own, there), other, latest))
        r = got[e.station_id, e.start_ts]
        if found:
            best = min(found)
            assert r.distance_m == pytest.approx(best[0], rel=1e-6, abs=1e-3)
            assert (r.nearest_id, r.bikes) in [x[1:] for x in found if x[0] <= best[0] + 1e-3]
        else:
            assert (r.nearest_id, r.distance_m, r.bikes) == (None, None, None)


def test_nearest_station_with_bikes(spark, tables_of):
    folder, periods, status = tables_of
    episodes = station_reports.stockout_episodes(status).where("kind = 'empty'").collect()
    check_alternatives(directory.empty_alternatives_table(spark, folder).collect(),
                       station_reports.station_readings_latest_day(status).collect(), episodes, periods)


def test_nearest_station_over_the_poles_and_the_date_line(spark):
    # Places made up for this test.
    places = {"a": (10.0, 179.9999), "b": (10.0, -179.9999), "c": (10.0, 179.0), "d": (89.99, 0.0), "e": (89.99, 180.0), "f": (-40.0, 20.0), "g": (91.0, 0.0), "h": None}
    start = dt.datetime(2024, 3, 4)
    periods = [(s, start, None, s, *(p or (None, None)), 5) for s, p in places.items()]
    rows = []
    for k, s in enumerate(places):
        for step in range(6):
            bikes = 0 if step % len(places) == k % 5 else 3 + k
            rows.append((s, bikes, 0, 5, 0, True, True, True, None, None, start + dt.timedelta(hours=7 * step, minutes=k), start, "2024-03-04"))
    status = spark.createDataFrame(rows, schemas.STATION_STATUS)
    episodes = station_reports.stockout_episodes(status).where("kind = 'empty'").collect()
    got = directory.empty_alternatives(status, spark.createDataFrame(periods, schemas.STATION_DIRECTORY)).collect()
    check_alternatives(got, status.collect(), episodes, periods)


def test_offline_periods(spark, tables_of):
    folder = tables_of[0]
    payloads = tables.station_payloads(spark, folder)
    snapshots, seen = defaultdict(set), defaultdict(list)
    for r, at, _ in accepted_documents(payloads.collect(), schemas.REQUIRED_STATION_FIELDS):
        snapshots[r.system_id].add(at)
    for r in stations.readings_with_arrival(payloads).collect():
        seen[r.system_id, r.station_id].append((r.snapshot_ts, r.last_reported))
    want = []
    for (system, station), reports in seen.items():
        latest = [(at, max((x for s, x in reports if s <= at), default=None)) for at in sorted(snapshots[system])]
        for report in sorted({x for _, x in latest if x}):
            held = [k for k, (_, x) in enumerate(latest) if x == report]
            silent = int((latest[held[-1]][0] - report).total_seconds())
            if silent > 3600:
                want.append((system, station, report, latest[held[-1]][0], latest[held[-1] + 1][1] if held[-1] + 1 < len(latest) else None, len(held), silent))
    assert sorted(map(tuple, directory.offline_periods_table(spark, folder).collect()), key=lambda x: x[:3]) == sorted(want, key=lambda x: x[:3])
