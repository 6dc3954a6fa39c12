"""Pack tokenised documents into training sequences of a fixed length.

Documents are packed by their lengths alone. All patterns of up to three
lengths that fill a sequence are listed, and non-negative least squares finds
how often to use each so that together they use up the histogram of lengths.
Counts are rounded down; what is left over is packed best fit, longest first.
The histogram has one entry for each possible length, so planning costs the
same for any number of documents; each document finds its place from its
number among those of the same length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import distinct
from sluice.workspace import staged

SEQUENCE_TOKENS, END_ID = 1024, 2
END_OF_TEXT = "<|endoftext|>"

#: How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str):
    """The tokenizer of a file of ranks: a token in base 64 and its id on every line.

    END_OF_TEXT is a token of its own, with the id behind those of the file.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut_lengths(tokens: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the pieces of a document: full sequences, with what is over in front."""
    over = tokens % most
    return [over] * bool(over) + [most] * (tokens // most)


def pieces(docs: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, each with END_ID behind it, and cut only those longer than a sequence.

    Returns doc_id, piece, start, length, ids_crc32, and task and rank, which
    number the pieces of a length within one task. ``with_ids`` adds the ids as
    little-endian unsigned 32-bit numbers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_bpe(ranks_path), TaskContext.get().partitionId()
        seen = [0] * (SEQUENCE_TOKENS + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(*(batch.column(c) for c in ("doc_id", "text")), strict=True):
                doc, ids = doc.as_py(), np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                start = 0
                for k, length in enumerate(cut_lengths(len(ids))):
                    own = ids[start:start + length].tobytes()
                    rows.append((doc, k, start, length, crc32(own), task, seen[length], *[own] * with_ids))
                    seen[length] += 1
                    start += length
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * with_ids]
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, rank long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def full_patterns(lengths: np.ndarray, total: int) -> np.ndarray:
    """All ways to fill ``total`` with one, two or three of ``lengths``, longest first; 0 for none."""
    there = np.zeros(total + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = total - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.column_stack([a, b, c])[there[c]]


def pattern_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often
    to use each pattern so that the lengths used come close to the histogram."""
    scale = 1.0 / np.sqrt(np.maximum(histogram, 1.0))
    scale[0] = 0.0
    target = histogram * scale
    use = lambda x: scale * np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram))
    # The largest eigenvalue, by power iteration, bounds the step.
    probe = np.ones(len(patterns))
    for _ in range(30):
        probe = (scale[patterns] * use(probe)[patterns]).sum(axis=1)
        norm = np.linalg.norm(probe)
        probe /= max(norm, 1e-300)
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        slope = (scale[patterns] * (use(ahead) - target)[patterns]).sum(axis=1)
        new = np.maximum(0.0, ahead - slope / (1.05 * max(norm, 1e-300)))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often to use each, for ``histogram[length]`` pieces.

    Every piece is used exactly once.
    """
    total = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = []
    if left.any():
        patterns = full_patterns(np.flatnonzero(left), total)
        wanted = np.floor(pattern_counts(patterns, left.astype(float)) + 1e-6).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
        for k in np.argsort(-wanted, kind="stable")[:np.count_nonzero(wanted)]:
            lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            count = int(min(wanted[k], (left[lengths] // times).min()))
            if count:
                left[lengths] -= count * times
                plan.append((patterns[k][patterns[k] > 0].tolist(), count))
    while left.any():
        pattern, free, rest = [], total, left.copy()
        while (fit := np.flatnonzero(rest[:free + 1])).size:
            pattern.append(int(fit[-1]))
            rest[fit[-1]] -= 1
            free -= int(fit[-1])
        lengths, times = np.unique(pattern, return_counts=True)
        count = int((left[lengths] // times).min())
        left[lengths] -= count * times
        plan.append((pattern, count))
    return plan


def _slots(plan: list[tuple[list[int], int]], total: int) -> tuple[np.ndarray, ...]:
    """For each length, which of its pieces go where: runs (length, first rank, first sequence, offset) in order."""
    runs, used, sequence = [], [0] * (total + 1), 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    runs.sort()
    return tuple(np.array(x, np.int64) for x in zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64),) * 4


def packed(docs: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of SEQUENCE_TOKENS.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset
    (and ids). Offsets in a sequence have no gaps. NULL and empty texts are one
    end token; rows with the same doc_id are packed as documents of their own.
    Only doc_id and text are read.
    """
    found = staged(pieces(docs, ranks_path, with_ids), "pieces")
    counts = found.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    histogram = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    lengths, ranks, sequences, offsets = _slots(packing_plan(histogram), SEQUENCE_TOKENS)
    first = np.searchsorted(lengths, np.arange(SEQUENCE_TOKENS + 2))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.zeros(len(length), np.int64)
            for n in distinct(length):
                own = length == n
                run[own] = first[n] + np.searchsorted(ranks[first[n]:first[n + 1]], rank[own], "right") - 1
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])],
                                  [*columns, "sequence_id", "offset"])

    # One row for each length and task, so the ids need not be shuffled.
    numbered = found.join(F.broadcast(before), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).select(*columns, "rank")
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, " + "ids binary, " * with_ids + "sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed, with the tokenizer file in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumn("length", F.col("length").cast("long"))
