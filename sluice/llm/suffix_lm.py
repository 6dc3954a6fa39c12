"""Score texts with a probabilistic suffix tree over letters.

The tree holds the contexts of up to DEPTH bytes whose next-letter distribution
differs from that of the next shorter context. Distributions are smoothed with
those of the shorter context, and each letter is scored by the longest context
in the tree that ends before it.

The tree is a table: the chance of each letter after each DEPTH letters that
occur, whatever context that chance stems from. It grows with the texts, so no
task holds all of it. Texts are dealt into chunks, and each chunk gets the rows
for its own letters by a join.

A text counts as its words in lower case with one space between them, then an
end mark, so its score is comparable with one over word tokens. Such a word
score, from plain word counts with half a count added, is returned beside it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import distinct
from sluice.workspace import staged

DEPTH = 5
#: Least log-likelihood ratio (nats) by which a context must improve on the next shorter one.
MIN_GAIN = 20.0
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 300_000

END = b"\n"
_BATCH_BYTES = 1 << 20
#: Letters that are scored together. More make fewer rows to join, as most letter groups repeat.
CHUNK_BYTES = 32 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """One fifth of the documents, by a checksum of their id, takes no part in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def normalised(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _chunks(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts, each behind DEPTH end marks and before one, in arrays of about
    _BATCH_BYTES; and where each starts, with the array's length at the end."""
    held, at = [], [0]
    for text in texts:
        held.append(END * DEPTH + text + END)
        at.append(at[-1] + len(held[-1]))
        if at[-1] >= _BATCH_BYTES:
            yield np.frombuffer(b"".join(held), np.uint8), np.array(at)
            held, at = [], [0]
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(at)


def _grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Every letter (lowest byte) with the DEPTH letters before it."""
    wide, n = data.astype(np.int64), len(data) - DEPTH
    out = np.zeros(n, np.int64)
    for k in range(DEPTH + 1):
        out |= wide[DEPTH - k:DEPTH - k + n] << (8 * k)
    real = np.ones(len(data), bool)
    for k in range(DEPTH):
        real[at[:-1] + k] = False
    return out[real[DEPTH:]]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def letter_counts(docs: DataFrame) -> DataFrame:
    """(gram, n): how often each letter follows each DEPTH letters, summed up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (b" ".join(normalised(t.as_py())) for b in batches for t in b.column("text"))
        parts = []
        for data, at in _chunks(texts):
            parts.append(np.unique(_grams(data, at), return_counts=True))
            if len(parts) == 32:
                parts = [_merged(parts)]
        if parts:
            keys, counts = _merged(parts)
            yield pa.record_batch([pa.array(keys), pa.array(counts.astype(np.int64))], ["gram", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with the end mark as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(normalised(text.as_py()))
                seen[END] += 1
                if len(seen) > 250_000:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_chances(counts: DataFrame) -> DataFrame:
    """(gram, chance): the probability of the last letter of each gram after the others.

    ``counts`` has (gram, n), with n = 0 for grams that only occur in texts to
    score. Each round lengthens the contexts by one letter. A context that does
    not improve on the shorter one by MIN_GAIN takes over its chances.
    """
    in_context = Window.partitionBy(F.shiftright("gram", 8))
    chances = None
    for length in range(DEPTH + 1):
        level = counts.groupBy(F.col("gram").bitwiseAND((1 << (8 * length + 8)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        if chances is None:
            level = level.withColumn("base", F.lit(1 / 256))
        else:
            shorter = chances.select(F.col("gram").alias("ending"), F.col("chance").alias("base"))
            level = level.withColumn("ending", F.col("gram").bitwiseAND((1 << (8 * length)) - 1)).join(shorter, "ending")
        # A context has at most 256 next letters, so its window is small.
        level = level.select(
            "gram", "n", "base", F.sum("n").over(in_context).alias("total"), F.count_if(F.col("n") > 0).over(in_context).alias("kinds"),
            F.sum(F.when(F.col("n") > 0, F.col("n") * F.ln(F.col("n") / F.col("base")))).over(in_context).alias("fit"))
        weight = F.col("kinds") if length else F.lit(128)
        kept = F.col("fit") - F.col("total") * F.ln("total") >= MIN_GAIN if length else F.lit(True)
        chances = level.select("gram", F.when(
            kept, (F.col("n") + weight * F.col("base")) / (F.col("total") + weight)).otherwise(F.col("base")).alias("chance"))
    return chances


def _unpacked(letters: bytes, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return _chunks(iter(pa.decompress(letters, size, "zstd", asbytes=True).split(END)))


def chunk_grams(chunks: DataFrame) -> DataFrame:
    """(chunk, gram): the different grams of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = distinct(np.concatenate([distinct(_grams(*x)) for x in _unpacked(row["letters"], row["size"])]))
                yield pa.record_batch([pa.array(np.full(len(grams), row["chunk"])), pa.array(grams)], ["chunk", "gram"])

    return chunks.mapInArrow(run, "chunk long, gram long")


def chunk_scores(chunks: DataFrame, chances: DataFrame) -> DataFrame:
    """(row, score) of all texts of ``chunks``, from the (chunk, gram, chance) of their grams."""

    def run(chunk: pa.Table, known: pa.Table) -> pa.Table:
        own = chunk.to_pylist()[0]
        grams, logs = pd.Index(known.column("gram").to_numpy()), np.log10(known.column("chance").to_numpy())
        scores = [np.zeros(0)]
        for data, at in _unpacked(own["letters"], own["size"]):
            # Each text has as many grams as letters, with the end mark.
            starts = at[:-1] - DEPTH * np.arange(len(at) - 1)
            scores.append(np.add.reduceat(logs[grams.get_indexer(_grams(data, at))], starts))
        score = np.concatenate(scores)
        return pa.table({"row": own["chunk"] + np.arange(len(score)), "score": score})

    return chunks.groupBy("chunk").cogroup(chances.groupBy("chunk")).applyInArrow(run, "row long, score double")


def _held_words(counts: DataFrame) -> tuple[int, dict[bytes, int]]:
    """The least count that at most HELD_WORDS words reach, and those words."""
    left, least = HELD_WORDS, None
    steps = counts.groupBy(F.floor(F.log2("n") * 8).cast("int").alias("step")).count().collect()
    for step, words in sorted(steps, reverse=True):
        left -= words
        if left < 0:
            break
        least = step
    if least is None:
        return 1 << 62, {}
    least = int(np.ceil(2 ** (least / 8)))
    table = counts.where(F.col("n") >= least).toArrow()
    return least, dict(zip(table.column("word").to_pylist(), table.column("n").to_pylist(), strict=True))


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model of all texts of ``training``.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and the end),
    n_known (those seen in training), train_tokens, base_score (log10, word
    counts) and score (log10, suffix tree). NULL and empty texts consist of the
    end only. Without training texts both scores are NULL.
    """
    counts = staged(word_counts(training), "word_counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if not tokens:
        return docs.select(F.col("doc_id").cast("long"), F.expr("size(filter(split(coalesce(text, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), x -> x <> '')) + 1L").alias("n_tokens"),
                           F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("train_tokens"),
                           F.lit(None).cast("double").alias("base_score"), F.lit(None).cast("double").alias("score"))
    least, words = _held_words(counts)
    room = tokens + 0.5 * (kinds + 1)
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast({w: float(np.log10((n + 0.5) / room)) for w, n in words.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each chunk of texts, named by its first row."""
        get = known.value.get
        row = chunk = TaskContext.get().partitionId() << 33
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            letters = END.join(held)
            return pa.RecordBatch.from_pylist([{
                "chunk": chunk, "size": len(letters), "letters": pa.compress(letters, "zstd", asbytes=True)}], schema)

        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = normalised(text.as_py())
                found = np.fromiter(map(get, [*own, END], repeat(0.0)), float, len(own) + 1)
                missing = np.flatnonzero(found == 0.0)
                others = Counter(own[i] if i < len(own) else END for i in missing)
                rows.append({"row": row, "doc_id": doc_id, "n_tokens": len(found), "n_known": len(found) - len(missing),
                             "base_score": found.sum(), "others": [{"word": w, "times": n} for w, n in others.items()]})
                held.append(b" ".join(own))
                size += len(held[-1]) + 1
                row += 1
                if size >= CHUNK_BYTES:
                    yield packed()
                    held, size, chunk = [], 0, row
            yield pa.RecordBatch.from_pylist(rows, schema)
        if held:
            yield packed()

    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
        ("others", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))),
        ("chunk", pa.int64()), ("size", pa.int64()), ("letters", pa.binary())])
    found = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base_score double, others array<struct<word binary, times long>>, "
             "chunk long, size long, letters binary"), "scored_texts")
    part = found.where("row IS NOT NULL").drop("chunk", "size", "letters")
    chunks = found.where("chunk IS NOT NULL").select("chunk", "size", "letters")
    grams = staged(chunk_grams(chunks), "chunk_grams")
    unseen = grams.select("gram").distinct().withColumn("n", F.lit(0).cast("long"))
    letters = staged(letter_counts(training).unionByName(unseen).groupBy("gram").agg(F.sum("n").alias("n")), "letter_counts")
    scores = chunk_scores(chunks, grams.join(letter_chances(letters), "gram"))
    rare = counts.where(F.col("n") < least)
    joined = part.select("row", F.inline("others")).join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(room))).alias("more"))
    return part.drop("others").join(scores, "row").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents from a model of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = scored(docs, docs.where(~held_out()))
    return result.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
