"""Queries whose result SQL cannot state exactly: checked against brute-force
versions, error bounds or held-out accuracy."""

from __future__ import annotations

import csv
import math
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reference import data_dir
from sluice.operators import forecast
from sluice.plans import station_reports as R
from sluice.plans import stations as S
from sluice.plans import transaction_jobs as J
from sluice.plans import transactions as T
from sluice.sources import tables

NULLS = {"", "NULL", "null", "NaN", "nan"}
COLS = ["id", "name", "company_id", "amount", "status", "created_at", "paid_at"]


def python_csv_scan(files):
    """Reference scan with Python's csv module, one file at a time."""
    accepted, overlong = [], []
    for f in files:
        lines = f["body"].replace("\r\n", "\n").split("\n")
        header = [h.strip() for h in next(csv.reader([lines[0]]))]
        for no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            if len(fields) > 7:
                overlong.append((f["file_name"], no))
                continue
            row = dict(zip(header, fields))
            accepted.append((f["file_name"], no, *[None if row.get(c) in NULLS or c not in row else row[c] for c in COLS]))
    return accepted, overlong


def test_csv_scan_matches_python_csv_module(spark):
    folder = data_dir("sf0.1")
    files = tables.txn_files(spark, folder)
    want_acc, want_long = python_csv_scan([r.asDict() for r in files.collect()])
    got = J.csv_scan_table(spark, folder)
    assert Counter(tuple(r) for r in got.collect()) == Counter(want_acc)
    from sluice.sources import csv_batches

    long = csv_batches.overlong_lines(csv_batches.scan_bodies(files))
    assert sorted((r.file_name, r.line_no) for r in long.collect()) == sorted(want_long)


def test_csv_quoting_and_line_endings(spark):
    # A made-up batch file: quoted commas, doubled quotes, CRLF and LF mixed,
    # padded header, a short line, a long line and a trailing blank line.
    body = (' id , name ,company_id,amount,status,created_at,paid_at\r\n'
            'a1,"Acme, ""North""",c1,1.5,paid,2023-01-01,2023-01-02\n'
            'a2,Bolt,c2,NULL,voided,2023-01-01\r\n'
            'a3,Cora,c3,2,paid,2023-01-01,2023-01-01,extra\n'
            '\n')
    from datetime import datetime

    files = spark.createDataFrame([("f.csv", datetime(2023, 5, 22), body)], "file_name string, landed_at timestamp_ntz, body string")
    from sluice.sources import csv_batches

    scanned = csv_batches.scan_bodies(files)
    acc = {r.line_no: r for r in csv_batches.accepted_lines(scanned).collect()}
    assert acc[2].name == 'Acme, "North"' and acc[2].paid_at == "2023-01-02"
    assert acc[3].amount is None and acc[3].paid_at is None
    assert [r.line_no for r in csv_batches.overlong_lines(scanned).collect()] == [4]
    assert set(acc) == {2, 3}


def test_amount_quantiles_within_rank_bound(spark, sf):
    clean = T.cleaned_transactions(spark, sf)
    values = sorted(r.amount for r in clean.where(F.col("amount").isNotNull()).select("amount").collect())
    n = len(values)
    for r in J.amount_quantiles_table(spark, sf).collect():
        lo = sum(1 for v in values if v < r.amount) + 1
        hi = sum(1 for v in values if v <= r.amount)
        assert r.amount in values
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n + 1, (r.q, r.amount, lo, hi)


def test_distinct_ids_within_bound(spark, sf):
    exact = {(r.name, r.created_at): r.n for r in T.cleaned_transactions(spark, sf).groupBy("name", "created_at")
             .agg(F.count_distinct("id").alias("n")).collect()}
    got = {(r.name, r.created_at): r.approx_ids for r in J.distinct_ids_table(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_stations_within_bound(spark, sf):
    readings = S.readings_with_arrival(tables.station_payloads(spark, sf))
    exact = {(r.system_id, r.dt): r.n for r in readings.groupBy("system_id", "dt")
             .agg(F.count_distinct("station_id").alias("n")).collect()}
    got = {(r.system_id, r.dt): r.approx_stations for r in R.distinct_stations_table(spark, sf).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())


def test_bikes_quantiles_within_rank_bound(spark, sf):
    per_station = defaultdict(list)
    for r in S.status_rows(spark, sf).select("station_id", "num_bikes_available").collect():
        per_station[r.station_id].append(r.num_bikes_available)
    for r in R.bikes_quantiles_table(spark, sf).collect():
        v = sorted(per_station[r.station_id])
        n = len(v)
        assert r.readings == n
        for q, x in ((0.5, r.median_bikes), (0.9, r.p90_bikes)):
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert x in v and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_entity_components_match_union_find(spark, sf):
    pairs = [r for r in T.pair_frequency_table(spark, sf).collect() if r.freq >= 5]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        parent[find(("name", p.name))] = find(("company_id", p.company_id))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for nodes in groups.values():
        entity = min(v for t, v in nodes if t == "company_id")
        for t, v in nodes:
            want[(t, v)] = (entity, len(nodes))
    got = {(r.node_type, r.node_value): (r.entity_id, r.entity_size) for r in J.entity_components_table(spark, sf).collect()}
    assert got == want


def test_upsert_by_id_keeps_the_last_version(spark, sf):
    current = J.upsert_by_id_table(spark, sf)
    rows = current.collect()
    assert len(rows) == len({r.id for r in rows})
    accepted = J.csv_scan_job(spark, tables.txn_files(spark, sf), tempfile.mkdtemp(prefix="csv-scan-"))
    all_versions = J.versions(tables.txn_raw(spark, sf), accepted)
    clean = T.clean_transactions(all_versions, keep=("source", "source_line", "_arrival")).collect()
    last = {}
    for r in sorted(clean, key=lambda r: (r._arrival.batch, r._arrival.landed_at or 0, r._arrival.file, r._arrival.line)):
        last[r.id] = (r.source, r.source_line)
    assert {r.id: (r.source, r.source_line) for r in rows} == last


def test_forecast_beats_persistence_on_held_out_hours(spark):
    readings = R.station_readings_latest_day(S.status_rows(spark, data_dir("sf0.1")))
    cutoff = F.lit("2024-03-12 17:00:00").cast("timestamp_ntz")
    history = readings.where(F.col("last_reported") < cutoff)
    future = readings.where((F.col("last_reported") >= cutoff)
                            & (F.col("last_reported") < F.timestamp_add("HOUR", F.lit(6), cutoff)))
    score = forecast.evaluate(forecast.forecast_bikes(history), future).first()
    assert score.scored > 100
    assert score.mae_forecast < score.mae_last_value
    fc = R.bikes_forecast_table(spark, data_dir("sf0.01")).collect()
    assert all(0 <= r.bikes_forecast for r in fc) and {r.horizon_hours for r in fc} == set(range(1, 7))


def test_capacity_changes_match_brute_force(spark, sf):
    readings = R.station_readings_latest_day(S.status_rows(spark, sf)).collect()
    by_station = defaultdict(list)
    for r in readings:
        cap = sum(max(v or 0, 0) for v in (r.num_bikes_available, r.num_bikes_disabled,
                                           r.num_docks_available, r.num_docks_disabled))
        by_station[r.station_id].append((r.last_reported, cap))
    want = {}
    for sid, items in by_station.items():
        items.sort()
        prev = None
        for ts, cap in items:
            key = (sid, ts.date())
            n, ch, lo, hi = want.get(key, (0, 0, cap, cap))
            want[key] = (n + 1, ch + (prev is not None and cap != prev), min(lo, cap), max(hi, cap))
            prev = cap
    got = {(r.station_id, r.day): (r.readings, r.capacity_changes, r.min_capacity, r.max_capacity)
           for r in R.capacity_changes_table(spark, sf).collect()}
    assert got == want


def test_brand_day_anomalies_match_exact_medians(spark, sf):
    from sluice.operators import stats

    daily = stats.daily_stats(T.cleaned_transactions(spark, sf)).collect()
    sums = defaultdict(list)
    for r in daily:
        if r.name is not None and r.created_at is not None:
            sums[r.name].append((r.created_at, r.amount_sum_by_name_day))
    want = set()
    for name, items in sums.items():
        if len(items) < 7:
            continue
        values = sorted(v for _, v in items)
        median = values[math.ceil(0.5 * len(values)) - 1]
        want |= {(name, d) for d, v in items if v > 5 * median}
    got = {(r.name, r.created_at) for r in J.brand_day_anomalies_table(spark, sf).collect()}
    assert got == want


def test_failed_quality_gate_keeps_the_previous_master(spark, small):
    from sluice.operators import quality

    folder = tempfile.mkdtemp(prefix="gate-")
    raw = tables.txn_raw(spark, small)
    first = T.run_master_job(spark, raw, folder, "gate_db.master")
    before = sorted(tuple(r) for r in spark.table("gate_db.master").collect())
    report = {r.check_name: r for r in quality.gated_master_run(
        spark, raw, folder, "gate_db.master", limits={"dropped_share": -1.0}).collect()}
    assert report["dropped_share"].passed is False
    assert sorted(tuple(r) for r in spark.read.parquet(first.path).collect()) == before
    assert spark.table("gate_db.master").count() == len(before)
    passed = quality.gated_master_run(spark, raw, folder, "gate_db.master").collect()
    assert all(r.passed for r in passed) and len(passed) == 5


def test_publishing_recreates_the_table_and_dropping_keeps_files(spark, small):
    folder = tempfile.mkdtemp(prefix="publish-")
    run = T.run_master_job(spark, tables.txn_raw(spark, small), folder, "publish_db.master")
    assert run.published_rows == run.rows_out == spark.table("publish_db.master").count()
    assert [f.name for f in spark.table("publish_db.master").schema.fields] == T.MASTER_COLUMNS
    again = T.run_master_job(spark, tables.txn_raw(spark, small), folder, "publish_db.master")
    assert again.published_rows == run.published_rows
    spark.sql("DROP TABLE publish_db.master")
    assert spark.read.parquet(run.path).count() == run.rows_out


def test_late_documents_match_brute_force_with_long_delays_and_clocks_ahead(spark):
    import json
    import random
    from datetime import datetime, timedelta

    from sluice.sources import schemas

    # Made-up feed: snapshots every 10 minutes for three systems, some landing
    # days late, some with a snapshot clock running hours or days ahead.
    rng = random.Random(7)
    base = datetime(2024, 3, 1)
    rows = []
    for system in ("s1", "s2", "s3"):
        for i in range(400):
            u = base + timedelta(minutes=10 * i)
            r = u + timedelta(seconds=rng.randint(1, 90))
            roll = rng.random()
            if roll < 0.05:
                r = u + timedelta(hours=rng.randint(1, 80), seconds=rng.randint(0, 3599))
            elif roll < 0.08:
                r = u - timedelta(hours=rng.randint(1, 60))
            body = json.dumps({"last_updated": int((u - datetime(1970, 1, 1)).total_seconds()),
                               "data": {"stations": [{"station_id": "1"}]}})
            rows.append((f"{system}/{i}.json", system, r, body))
    payloads = spark.createDataFrame(rows, schemas.STATION_PAYLOADS)
    got = {r.object_key: (r.newer_before, r.delay_seconds) for r in R.late_payloads(payloads).collect()}

    docs = [(k, s, r, json.loads(b)["last_updated"]) for k, s, r, b in rows]
    want = {}
    for k, s, r, u in docs:
        n = sum(1 for k2, s2, r2, u2 in docs if s2 == s and u2 > u and r2 < r)
        if n:
            want[k] = (n, int((r - datetime(1970, 1, 1)).total_seconds()) - u)
    assert got == want and len(want) > 50


def test_late_documents_within_one_second_and_from_an_old_clock(spark):
    from datetime import datetime

    from sluice.sources import schemas

    # Made-up feed: a newer snapshot lands 0.6 s before an older one, and one document dates itself to the year 68.
    at = int((datetime(2024, 3, 4, 10) - datetime(1970, 1, 1)).total_seconds())
    old = int((datetime(68, 1, 1) - datetime(1970, 1, 1)).total_seconds())
    rows = [(key, "s1", datetime(2024, 3, 4, 10, 30, 0, micros), f'{{"last_updated": {u}, "data": {{"stations": [{{"station_id": "1"}}]}}}}')
            for key, micros, u in (("newer", 200_000, at + 600), ("older", 800_000, at), ("ancient", 900_000, old))]
    got = {r.object_key: r.newer_before for r in R.late_payloads(spark.createDataFrame(rows, schemas.STATION_PAYLOADS)).collect()}
    assert got == {"older": 1, "ancient": 2}
