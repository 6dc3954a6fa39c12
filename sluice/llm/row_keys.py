"""A key for every row of a table of documents, whatever its ids are like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.workspace import staged

ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ROW that no two rows share, in the order of doc_id.

    The key is doc_id itself where all are different and none is NULL. Otherwise
    rows are numbered by doc_id and text, NULL ids last, and written once so that
    every reader sees the same numbers.
    """
    twice = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id IS NULL OR rows > 1")
    if twice.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), "text")
    return staged(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")


def by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of rows from ``with_row_keys``, with the key as doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")
