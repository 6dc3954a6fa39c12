"""Remove lines that repeat an earlier line, up to one changed word in five or more.

Lines of different texts are compared by deletion neighbourhoods: every line
emits hashes of itself with each single word left out. Two lines that differ in
one replaced word share the hash that leaves out this place; a line with one
word more has a variant equal to the shorter line. Equal hashes are joined, the
edit distance is verified on the words, and links are followed to groups, of
which the earliest line stays.

One changed word leaves the front half or the back half of a line as it was, so
only lines that share a half with a different line need to emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.row_keys import ROW, by_row, with_row_keys
from sluice.llm.text_arrays import Spans, Texts, slices
from sluice.operators.components import connected_components
from sluice.workspace import staged

#: Shorter lines count as repeated only if they are equal: one other word gives them another meaning.
MIN_WORDS_EDITED = 5

_U = np.uint64
_BACK, _REPLACED = _U(0xA24BAED4963EE407), _U(0x9FB21C651E98DF25)


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def lines(docs: DataFrame) -> DataFrame:
    """Lines that have words: doc_id, line (from 0), n_words, the
    hash of the words, and hashes of the line's halves. Lines with an odd
    number of words have two front and two back halves, with and without the
    middle word."""
    names = ["doc_id", "line", "n_words", "hash", "front", "back", "front_long", "back_long"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            starts, ends, owner = texts.lines()
            number = np.arange(len(starts)) - np.searchsorted(owner, owner)
            a, b = (np.searchsorted(texts.words[0], x) for x in (starts, ends))
            solid = b > a
            a, b, number, owner = a[solid], b[solid], number[solid], owner[solid]
            words = Spans(texts.word_hashes)
            short, more = (b - a) // 2, (b - a + 1) // 2
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array((b - a).astype(np.int32)),
                *map(_signed, (words.hashes(a, b), words.hashes(a, a + short), words.hashes(b - short, b) ^ _BACK,
                               words.hashes(a, a + more), words.hashes(b - more, b) ^ _BACK))], names)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, line int, n_words int, hash long, front long, back long, front_long long, back_long long")


def _with_text(chosen: DataFrame, docs: DataFrame) -> DataFrame:
    """(hash, text) for rows (doc_id, line)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts with the same doc_id may have fewer lines or other ones, so hashes are taken from the lines found.
            found = pa.array([text[i] for own, text in zip(
                batch.column("chosen").to_pylist(), ((t or "").split("\n") for t in batch.column("text").to_pylist()), strict=True)
                for i in own if i < len(text)], pa.string())
            texts = Texts.of(found)
            at = texts.word_offsets
            yield pa.record_batch([_signed(Spans(texts.word_hashes).hashes(at[:-1], at[1:])), found], ["hash", "text"])

    by_doc = chosen.groupBy("doc_id").agg(F.collect_list("line").alias("chosen"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(by_doc, "doc_id").select("chosen", "text").mapInArrow(run, "hash long, text string").dropDuplicates(["hash"])


def variants(chosen: DataFrame) -> DataFrame:
    """(key, hash): each line of (hash, text) itself, with its hash as key, and with every single word left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            own = part.column("hash").to_numpy()
            at = texts.word_offsets
            words, n = Spans(texts.word_hashes), np.diff(at)
            line = np.repeat(np.arange(len(own)), n)
            out = np.arange(len(line))
            shorter = words.hashes_without(at[:-1][line], at[1:][line], out)
            replaced = (shorter ^ _REPLACED) + (out - at[:-1][line]).astype(_U) * _REPLACED
            keys = np.concatenate([words.hashes(at[:-1], at[1:]), shorter, replaced])
            yield pa.record_batch([_signed(keys), pa.array(np.concatenate([own, own[line], own[line]]))], ["key", "hash"])

    return chosen.mapInArrow(run, "key long, hash long")


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether replacing, adding or deleting at most one word turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    front = next((i for i in range(n) if a[i] != b[i]), n)
    back = next((i for i in range(n - front) if a[-1 - i] != b[-1 - i]), n - front)
    return max(len(a), len(b)) - front - back <= 1


def _verified(links: DataFrame, texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = [one_edit_apart(a.split(), b.split()) for a, b in zip(*(batch.column(c).to_pylist() for c in ("text_a", "text_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    sides = [texts.select(F.col("hash").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return links.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def edited_links(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between hashes of different lines that are one word edit apart.

    All lines that share a variant with one place left out are within one edit
    of each other, so linking them to the smallest loses none.
    """
    halves = distinct.where(F.col("n_words") >= MIN_WORDS_EDITED).select(
        F.explode(F.array_distinct(F.array("front", "back", "front_long", "back_long"))).alias("half"), "hash")
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("half")
    chosen = distinct.join(halves.join(shared, "half", "left_semi").select("hash").distinct(), "hash").select("first.doc_id", "first.line")
    texts = staged(_with_text(chosen, docs), "lines_sharing_a_half")
    keyed = variants(texts)
    centres = keyed.groupBy("key").agg(
        F.min("hash").alias("low"), F.max("hash").alias("high"), F.max(F.when(F.col("key") == F.col("hash"), F.col("hash"))).alias("whole_line")
    ).where("low <> high").select("key", F.coalesce("whole_line", "low").alias("b"))
    links = keyed.join(centres, "key").select(F.col("hash").alias("a"), "b").where("a <> b").distinct()
    return _verified(links, texts)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, or differs from it in one word
    if both have at least MIN_WORDS_EDITED words. Lines without words do not count.

    Returns doc_id, line (from 0), and kept_doc_id, kept_line: the earliest line
    of its group by doc_id and line. Only doc_id and text are read. Lines are
    compared by their words, so spacing does not count. Rows without doc_id or
    text have no lines; rows with the same doc_id count as one document.
    """
    found = staged(lines(docs), "lines")
    distinct = found.groupBy("hash", "n_words", "front", "back", "front_long", "back_long").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct, "distinct_lines")
    groups = connected_components(edited_links(distinct, docs)).withColumnRenamed("node", "hash")
    several = distinct.join(groups, "hash", "left").where("copies > 1 OR component IS NOT NULL").select(
        "hash", "first", F.coalesce("component", "hash").alias("component"))
    kept = several.groupBy("component").agg(F.min("first").alias("kept"))
    named = several.join(kept, "component").select("hash", "kept")
    return found.join(named, "hash").where(F.struct("doc_id", "line") != F.col("kept")).select(
        "doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated lines; a document that loses all its words goes.

    Every row counts as a document of its own, also if its doc_id is NULL or not the only one.
    """
    schema = docs.schema
    docs = with_row_keys(docs)
    gone = repeated_lines(by_row(docs)).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                if own:
                    own = set(own)
                    text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in own)
                texts.append(text)
                keep.append(not own or bool(text.strip()))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in schema.names]
            yield pa.record_batch(columns, schema.names).filter(pa.array(keep, pa.bool_()))

    joined = docs.join(gone.select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_gone")), F.col(ROW) == F.col("_doc"), "left")
    return joined.drop("_doc", ROW).mapInArrow(cut, schema)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
