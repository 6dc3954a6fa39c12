"""The current table that a stream of landed files leaves."""

from __future__ import annotations

from sluice.plans import transaction_jobs as jobs
from sluice.sources import schemas
from sluice.streaming import transactions_stream

HEADER = "id,name,company_id,amount,status,created_at,paid_at"


def test_files_have_the_same_result_in_one_batch_and_in_many(spark, tmp_path):
    # Made up for the test: the usual company of a brand changes from file to file.
    companies = [c * 40 for c in "cde"]
    bodies = ["\n".join([HEADER, *(f"{file}{k}{'a' * 38},Brand,{companies[file]},1,paid,2024-01-0{k + 1},2024-01-09" for k in range(file * 2 + 1)),
                         f"{file}f{'a' * 38},Brand,,1,paid,2024-01-05,2024-01-09"]) for file in range(3)]
    files = spark.createDataFrame([(f"f{k}.csv", None, body) for k, body in enumerate(bodies)], schemas.TXN_FILES)
    raw = spark.createDataFrame([], schemas.TXN_RAW)
    found = []
    for name, batches in (("one", [files]), ("many", [files.where(f"file_name = 'f{k}.csv'") for k in range(3)])):
        at = [f"{tmp_path}/{name}/{x}" for x in ("table", "pairs", "work")]
        transactions_stream.bootstrap(spark, raw, *at[:2])
        for number, batch in enumerate(batches):
            transactions_stream.apply_files(spark, batch, number, *at)
        found.append(sorted(map(str, jobs.read_current(spark, at[0]).collect())))
        repaired = {r.source: r.company_id for r in jobs.read_current(spark, at[0]).where("substr(id, 2, 1) = 'f'").collect()}
        assert repaired == {f"f{k}.csv": companies[k] for k in range(3)}
    assert found[0] == found[1]
