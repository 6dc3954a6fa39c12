"""Readers for raw landed files: CSV exports and JSON feed documents."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from sluice.plans import stations
from sluice.sources import landed_files


def test_csv_files_read_as_text(spark):
    # A made-up export: padded header, quoted comma, doubled quotes, CRLF and
    # LF mixed, a short line and a long line.
    folder = tempfile.mkdtemp(prefix="landed-csv-")
    with open(os.path.join(folder, "export.csv"), "w", newline="") as f:
        f.write(' id , name ,company_id,amount,status,created_at,paid_at\r\n'
                'a1,"Acme, ""North""",c1,1.50,paid,2023-01-01,2023-01-02\n'
                'a2,Bolt,c2,7,voided,2023-01-01\r\n'
                'a3,Cora,c3,2,paid,2023-01-01,2023-01-01,extra\n')
    df = landed_files.read_csv_text(spark, folder, corrupt_column="_corrupt")
    rows = {r.id: r for r in df.collect()}
    assert df.columns[:7] == ["id", "name", "company_id", "amount", "status", "created_at", "paid_at"]
    assert rows["a1"].name == 'Acme, "North"' and rows["a1"].amount == "1.50" and rows["a1"]._corrupt is None
    assert rows["a2"].paid_at is None and rows["a2"]._corrupt is not None
    assert rows["a3"]._corrupt is not None
    assert all(r.src_file.endswith("export.csv") for r in rows.values())


def test_landed_documents_decode_like_table_rows(spark):
    folder = tempfile.mkdtemp(prefix="landed-json-")
    os.makedirs(os.path.join(folder, "gbfs", "city9", "station_status"))
    body = {"last_updated": 1704067200, "data": {"stations": [
        {"station_id": "5", "num_bikes_available": 3, "num_docks_available": 7, "last_reported": 1704067000}]}}
    path = os.path.join(folder, "gbfs", "city9", "station_status", "a.json")
    with open(path, "w") as f:
        json.dump(body, f)
    docs = landed_files.read_landed_documents(spark, folder)
    (d,) = docs.collect()
    assert d.system_id == "city9" and d.object_key.endswith("a.json")
    (r,) = stations.station_readings(docs).collect()
    assert (r.station_id, r.num_bikes_available, r.dt) == ("5", 3, "2024-01-01")


def test_partition_scan_lists_only_its_days(spark):
    folder = tempfile.mkdtemp(prefix="days-")
    rows = spark.createDataFrame([("1", "2024-01-01"), ("2", "2024-01-02")], "station_id string, dt string")
    rows.write.partitionBy("dt").parquet(f"{folder}/t")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("dt", T.StringType())])
    scan = landed_files.partition_scan(spark, f"{folder}/t", ["2024-01-02", "2024-01-09"], schema)
    assert [r.station_id for r in scan.collect()] == ["2"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "(1 paths)" in plan and "dt=2024-01-02" in plan
    assert landed_files.partition_scan(spark, f"{folder}/t", ["2024-01-09"], schema).isEmpty()


def test_partition_sync_registers_only_the_named_partitions(spark):
    from sluice.sources import sinks

    folder = tempfile.mkdtemp(prefix="sync-")
    table = f"sync_{os.path.basename(folder).split('-')[-1]}.days".lower()
    rows = spark.range(3).select("id", F.concat(F.lit("2024-01-0"), F.col("id") + 1).alias("dt"))

    def registered():
        return {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def publish():
        return sinks.publish_partitioned_table(spark, table, f"{folder}/t", rows.schema, ["dt"], f"{folder}/db")

    sinks.partition_overwrite(rows.where("id = 0"), f"{folder}/t", ["dt"])
    assert publish()
    sinks.partition_sync(spark, table)
    assert registered() == {"dt=2024-01-01"}
    sinks.partition_overwrite(rows.where("id > 0"), f"{folder}/t", ["dt"])
    assert not publish()
    for _ in range(2):
        sinks.partition_sync(spark, table, "dt", ["2024-01-02"])
    assert registered() == {"dt=2024-01-01", "dt=2024-01-02"}
    assert spark.table(table).count() == 2


def test_large_partitions_are_split_over_files(spark):
    from sluice.sources import sinks

    folder = tempfile.mkdtemp(prefix="split-")
    rows = spark.range(0, 200000).select(F.lit("2024-01-01").alias("dt"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("h"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        sinks.partition_overwrite(rows, f"{folder}/t", ["dt"], sort_within=("id",))
    finally:
        spark.conf.set(key, before)
    files = [f for f in os.listdir(f"{folder}/t/dt=2024-01-01") if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(f"{folder}/t").count() == 200000
    sinks.partition_overwrite(rows, f"{folder}/u", ["dt"], files_per_partition=3)
    assert len([f for f in os.listdir(f"{folder}/u/dt=2024-01-01") if f.endswith(".parquet")]) <= 3


def test_union_keeps_shared_columns_in_new_order(spark):
    from sluice.operators.dedup import union_common_columns

    old = spark.createDataFrame([("1", 5, "x")], "station_id string, bikes int, extra string")
    new = spark.createDataFrame([(7, "2")], "bikes int, station_id string")
    out = union_common_columns(old, new)
    assert out.columns == ["bikes", "station_id"]
    assert sorted(tuple(r) for r in out.collect()) == [(5, "1"), (7, "2")]
    assert union_common_columns(None, new).columns == new.columns
