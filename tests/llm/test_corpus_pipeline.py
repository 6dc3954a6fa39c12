"""The stages from documents to packed sequences, with repeated and NULL ids among the rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from sluice.llm import line_dedup, quality, simhash, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "so", "an", "de", "vi", "pu"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "h", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    return [
        (1, f"aa {prose(2, 40)}\n{shared}\n{prose(3, 40)}"), (1, f"{prose(4, 50)}\n{shared}"),  # one id, two texts in order
        (2, prose(5, 80)), (2, prose(5, 80)),  # a row twice
        (None, prose(6, 80)), (None, f"{prose(7, 30)}\n{prose(8, 90)}\n{shared}"), (None, None), (3, ""), (4, prose(9, 70))]


def test_rows_with_one_id_keep_their_own_text(spark, rows):
    shared = prose(1, 60)
    expected = Counter([rows[0], (1, prose(4, 50)), rows[2], rows[4], (None, f"{prose(7, 30)}\n{prose(8, 90)}"), *rows[6:]])
    docs = table(spark, rows)
    for stage in (line_dedup.without_repeated_lines, substring_dedup.without_shared_passages):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert Counter((r.doc_id, r.text and r.text.rstrip("\n")) for r in kept.collect()) == expected, stage.__name__
    assert sum(shared in (t or "") for _, t in expected) == 1


def test_one_row_of_each_group_stays(spark, rows):
    kept = Counter((r.doc_id, r.text) for r in simhash.one_of_each_group(table(spark, rows)).collect())
    # NULL and empty texts have the same fingerprint; the row with an id comes first.
    assert kept == Counter(x for i, x in enumerate(rows) if i not in (3, 6))


def test_rejected_rows_go_whatever_their_id(spark, rows):
    docs = table(spark, [*rows, (None, "too short"), (4, "too short")])
    labels = spark.createDataFrame([(1, 1), (2, 1), (4, 1), (None, 0)], "doc_id long, quality int")
    judged = {r.text for r in quality.without_rejected(docs, labels).collect()}
    assert judged.isdisjoint({None, "", "too short"}) and {rows[0][1], rows[2][1]} <= judged


def test_all_stages(spark, rows, tmp_path):
    table(spark, rows + [(10 + i, prose(100 + i, 60 + i)) for i in range(60)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(10, 60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    used = Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert len({r.doc_id for r in packed}) > 50 and max(used.values()) <= 1024


def test_all_stages_without_documents(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
