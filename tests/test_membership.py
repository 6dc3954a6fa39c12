"""Rows picked by the keys of another table."""

from __future__ import annotations

from sluice.operators.membership import likely_members


def test_all_members_and_few_others_pass_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text").unionByName(
        spark.sql("SELECT CAST(NULL AS long) AS doc_id, 'none' AS text"))
    named = spark.range(-5000, 5000, 7).selectExpr("id AS doc_id")
    found = likely_members(rows, named, "doc_id")
    ids = [r.doc_id for r in found.collect()]
    assert set(range(-5000, 5000, 7)) <= set(ids)
    assert len(ids) < 1500 and len(ids) == len(set(ids))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert likely_members(rows, named.where("false"), "doc_id").count() == 0
