"""Loads with further columns, kept versions and emptied days, on landed tables and on small files made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reference import data_dir
from sluice.plans import transaction_jobs as jobs
from sluice.plans import transaction_loads as loads
from sluice.plans import transactions as T
from sluice.sources import schemas, tables

A, B = "a" * 40, "b" * 40
LANDED = dt.datetime(2024, 1, 1)


def files(spark, *bodies):
    return spark.createDataFrame([(f"f{i}", LANDED + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)], schemas.TXN_FILES)


def raw(spark, *rows):
    full = [(i, n, None, "5", s, c, None, "raw", k) for k, (i, n, s, c) in enumerate(rows, 2)]
    return spark.createDataFrame(full, schemas.TXN_RAW)


def test_columns_follow_each_header(spark, tmp_path):
    straight = f'id,name,company_id,amount,status,created_at,paid_at,currency\n{A},"X, ""Y""",{B},5,paid,2024-01-02,2024-01-03,MXN\n{B},Z\n'
    turned = f'currency, paid_at ,created_at,status,amount,company_id,name,id,extra\r\nNaN,2024-01-03,2024-01-02,paid,5,{B},"X, ""Y""",{A},?\r\n,,,,,,Z,{B},,too many\r\n\r\n'
    lacking, repeated = "id,name,amount,Status\n1,2,3,4\n", "id,name,company_id,amount,status,created_at,paid_at,name\n"
    lines = loads.scan_exporter_files(spark, files(spark, straight, turned, lacking, repeated, ""), str(tmp_path)).collect()
    texts = {(r.file_name, r.line_no): tuple(r[c] for c in [*loads.TXN, "currency", "channel"]) for r in lines}
    said = (A, 'X, "Y"', B, "5", "paid", "2024-01-02", "2024-01-03")
    assert texts == {("f0", 2): (*said, "MXN", None), ("f0", 3): (B, "Z", *[None] * 7), ("f1", 2): (*said, None, None)}
    aside = {r.file_name: r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine/files").collect()}
    assert aside == {"f2": "missing_column", "f3": "repeated_column", "f4": "missing_column"}
    assert [(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{tmp_path}/quarantine/lines").collect()] == [("f1", 3, "too_many_fields")]


def test_new_files_change_no_earlier_row(spark, small):
    rows = loads.schema_evolution_table(spark, small)
    names = [r.file_name for r in tables.txn_exporter_files(spark, small).select("file_name").collect()]
    earlier = rows.where(~rows.source.isin(names))
    cleaned = T.clean_transactions(tables.txn_raw(spark, small), keep=("src_file", "src_line"))
    assert Counter(map(tuple, earlier.select("source", "source_line", *loads.TXN).collect())) == Counter(
        map(tuple, cleaned.select("src_file", "src_line", *loads.TXN).collect()))
    assert earlier.where("currency IS NOT NULL OR channel IS NOT NULL").isEmpty()
    assert not rows.where("currency IS NOT NULL").isEmpty()


def test_loading_a_batch_again_replaces_it(spark, tmp_path):
    lines = raw(spark, (A, "N", "paid", "2024-01-02")).withColumnsRenamed({"src_file": "source", "src_line": "source_line"})
    for _ in range(2):
        loads.load_lines(spark, lines, "one", "loads_db.again", f"{tmp_path}/table", str(tmp_path))
    assert spark.table("loads_db.again").count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_version_history(spark, scale, tmp_path):
    folder = data_dir(scale)
    accepted = jobs.csv_scan_job(spark, tables.txn_files(spark, folder), str(tmp_path))
    every = jobs.versions(tables.txn_raw(spark, folder), accepted)
    said = defaultdict(list)
    clean = T.clean_transactions(every.dropDuplicates(["source", "source_line"]), keep=("source", "source_line", "_arrival")).collect()
    for r in sorted(clean, key=lambda r: (r._arrival.batch, r._arrival.landed_at or LANDED, r._arrival.file, r._arrival.line)):
        values = tuple(r[c] for c in loads.VALUES)
        if not said[r.id] or said[r.id][-1][0] != values:
            said[r.id].append((values, (r.source, r.source_line)))
    want = sorted((i, k, *values, *line, *(v[k][1] if k < len(v) else (None, None))) for i, v in said.items() for k, (values, line) in enumerate(v, 1))
    history = loads.version_history(every.unionByName(accepted.transform(lambda x: jobs.versions(None, x)))).persist()
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == want
    now = history.where("until_source IS NULL").select("id", *loads.VALUES)
    current = jobs.current_by_id(every).select("id", *loads.VALUES)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty()
    first = tables.txn_raw(spark, folder)
    earlier = loads.as_of(history, first.selectExpr("src_file AS source")).select("id", *loads.VALUES)
    assert earlier.count() == T.clean_transactions(first).select("id").distinct().count()
    history.unpersist()


def test_a_return_to_older_values_is_a_version(spark):
    rows = [(A, "N", "paid", "2024-01-02"), (A, "N", "voided", "2024-01-02"), (A, "N", "voided", "2024-01-02"), (A, "N", "paid", "2024-01-02"), ("short", "N", "paid", None)]
    found = loads.version_history(jobs.versions(raw(spark, *rows), None)).orderBy("version").collect()
    assert [(r.version, r.status, r.source_line, r.until_line) for r in found] == [(1, "paid", 2, 3), (2, "voided", 3, 5), (3, "paid", 5, None)]


def test_history_reads_the_cleaned_lines_once(spark):
    found = loads.version_history(jobs.versions(raw(spark, (A, "N", "paid", "2024-01-02")), None))
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_ids_sent_often_have_the_same_versions(spark, monkeypatch):
    ids = ["a" * 40, "b" * 40]
    rows = [(ids[k % 5 == 0], "N", ("paid", "voided")[k // 3 % 2], "2024-01-02") for k in range(40)]
    every = jobs.versions(raw(spark, *rows), None)
    want = sorted(map(tuple, loads.version_history(every).collect()), key=lambda r: r[:2])
    monkeypatch.setattr(loads, "MANY_LINES", 20)
    assert sorted(map(tuple, loads.version_history(every.unionByName(every.limit(9))).collect()), key=lambda r: r[:2]) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_states_before_and_after_a_load(spark, scale, tmp_path):
    first, files = tables.txn_raw(spark, data_dir(scale)), tables.txn_files(spark, data_dir(scale))
    accepted = jobs.csv_scan_job(spark, files, str(tmp_path))
    for got, lines in zip(jobs.before_and_after(first, accepted), (jobs.versions(first, None), jobs.versions(first, accepted)), strict=True):
        want = jobs.current_by_id(lines)
        assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert "Aggregate [id" not in got._jdf.queryExecution().optimizedPlan().toString()


def layout(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    return {d.removeprefix("created_at="): sorted(x for x in os.listdir(f"{location}/{d}") if x.endswith(".parquet"))
            for d in os.listdir(location) if d.startswith("created_at=")}


def test_days_left_without_rows_are_removed(spark):
    ids = [c * 40 for c in "abcdef"]
    before = [(ids[0], "N", "paid", "2024-01-01"), (ids[1], "N", "paid", None), (ids[2], "N", "paid", "2024-01-03"), (ids[3], "N", "paid", "2024-01-04")]
    after = [(ids[0], "N", "paid", "2024-01-02"), (ids[1], "N", "paid", "2024-01-02"), (ids[2], "N", "paid", "2024-01-03"), (ids[4], "N", "paid", "2024-01-04"), before[3]]
    old, new = (jobs.current_by_id(jobs.versions(raw(spark, *rows), None)).withColumn("source_line", F.lit(2).cast("long")) for rows in (before, after))
    loads.create_current_table(spark, old, "loads_db.moving")
    kept = layout(spark, "loads_db.moving")
    moves = {r.created_at and r.created_at.day: tuple(r)[1:] for r in loads.apply_load(spark, old, new, "loads_db.moving").collect()}
    assert moves == {1: (1, 0, 1, 0, "emptied"), None: (1, 0, 1, 0, "emptied"), 2: (0, 2, 0, 2, "new"), 3: (1, 1, 0, 0, "kept"), 4: (1, 2, 0, 0, "kept")}
    now = layout(spark, "loads_db.moving")
    assert sorted(now) == ["2024-01-02", "2024-01-03", "2024-01-04"] and now["2024-01-03"] == kept["2024-01-03"]
    assert {r[0] for r in spark.sql("SHOW PARTITIONS loads_db.moving").collect()} == {f"created_at={d}" for d in now}
    assert spark.table("loads_db.moving").count() == 5


def test_moves_between_days(spark, small):
    got = loads.emptied_partitions_table(spark, small).collect()
    assert sum(r.rows_before for r in got) == T.clean_transactions(tables.txn_raw(spark, small)).select("id").distinct().count()
    assert sum(r.moved_out for r in got) == sum(r.moved_in for r in got) > 0
    assert all((r.state == "emptied") == (r.rows_after == 0) and (r.state == "new") == (r.rows_before == 0) for r in got)
