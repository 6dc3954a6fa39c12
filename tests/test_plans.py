"""Physical-plan properties that row comparisons cannot see."""

from __future__ import annotations

import pytest

from sluice.plans import station_reports as R
from sluice.plans import stations as S
from sluice.plans import transaction_jobs as J
from sluice.plans import transactions as T

LAZY = [
    T.cleaned_transactions, T.master_rows, T.pair_frequency_table, T.brand_daily_stats_table,
    T.top_brand_days_report, J.quarantine, J.amount_distribution_table, J.duplicate_ids_table,
    J.distinct_ids_table, S.readings_clean_table, S.status_rows, R.flow_deltas_table, R.stockout_episodes_table,
    R.late_payloads_table, R.bikes_per_snapshot_table, R.bikes_forecast_table,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY, ids=[j.__name__ for j in LAZY])
def test_no_python_in_plans(spark, sf, job):
    from sluice.sources import tables

    df = job(tables.txn_raw(spark, sf)) if job is J.quarantine else job(spark, sf)
    plan = plan_of(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_pair_counts_read_two_columns(spark, sf):
    plan = plan_of(T.pair_frequency_table(spark, sf))
    read = plan.split("ReadSchema: ", 1)[1].split(">", 1)[0]
    assert "name:string" in read and "company_id:string" in read
    assert not any(f"{c}:string" in read for c in ("amount", "status", "created_at", "paid_at", "id:"))


def test_feed_bodies_are_parsed_once(spark, sf):
    plan = plan_of(S.readings_clean_table(spark, sf))
    assert plan.count("from_json") == 1


def test_station_fields_are_typed_in_one_place(spark, sf):
    plan = plan_of(S.readings_clean_table(spark, sf))
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_documents_of_one_file_are_parsed_by_several_tasks(spark, sf, tmp_path):
    from sluice.sources import tables

    documents = tables.station_payloads(spark, sf).coalesce(1)
    S._stage_payloads(documents, f"{tmp_path}/staged")
    staged = spark.read.parquet(f"{tmp_path}/staged")
    assert staged.count() == documents.count()
    assert len(staged.inputFiles()) > 1


def test_top_days_is_a_distributed_top_k(spark, sf):
    plan = plan_of(T.top_brand_days_report(spark, sf))
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "GlobalLimit" in plan
