"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Every document gets a 64-bit fingerprint: a bit is set if more than half of
its shingle hashes have it. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and links are followed to groups.

Fingerprints are cut into ``max_bits + 1`` bands of bits. Two linked ones agree
in at least one band, so they meet in a task that holds one band's values.
There, fingerprints are sorted by their rank in the Gray code, which places
those with common bits together. Upper nodes of the index hold the bits that
all fingerprints below them share; where the shared bits of two nodes already
differ too much, everything below both is left out at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.row_keys import ROW, by_row, with_row_keys
from sluice.operators.components import connected_components
from sluice.workspace import staged

HASH_SEED = 42
_FANOUT = 4
#: Fingerprints indexed at once, and node pairs compared at once, in a task.
_INDEXED, _PAIRS = 1 << 20, 1 << 21


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text. Fewer words than a shingle make one shingle; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _rotated(codes: np.ndarray, by: int) -> np.ndarray:
    return (codes << np.uint64(by)) | (codes >> np.uint64(64 - by)) if by else codes


def _index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the codes up to one root: per node the bits set in all and in any code below."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        at = np.arange(0, len(every), _FANOUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
    return levels


def close_pairs(codes: np.ndarray, max_bits: int, band: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct codes, sorted by Gray rank, that agree in their
    ``band`` highest bits and differ in at most ``max_bits`` bits.

    Nodes whose codes vary in at most ``max_bits`` bits are linked in a row, as
    all of them lie close together.
    """
    levels = _index(codes)
    head = np.uint64(((1 << band) - 1) << (64 - band))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > _PAIRS:
            stack += [(level, a[at:at + _PAIRS], b[at:at + _PAIRS]) for at in range(0, len(a), _PAIRS)]
            continue
        every, some = levels[level]
        vary = (every ^ some)[a] | (every ^ some)[b]
        differ = (every[a] ^ every[b]) & ~vary
        near = ((differ & head) == 0) & (np.bitwise_count(differ) <= max_bits)
        a, b, vary = a[near], b[near], vary[near]
        if not level:
            yield a[a < b], b[a < b]
            continue
        tight = (a == b) & (np.bitwise_count(vary) <= max_bits) & ((vary & head) == 0)
        width = _FANOUT ** level
        for node in a[tight]:
            run = np.arange(node * width, min((node + 1) * width, len(codes)))
            yield run[:-1], run[1:]
        a, b = a[~tight], b[~tight]
        below = len(levels[level - 1][0])
        left = (a[:, None] * _FANOUT + np.repeat(np.arange(_FANOUT), _FANOUT)).ravel()
        right = (b[:, None] * _FANOUT + np.tile(np.arange(_FANOUT), _FANOUT)).ravel()
        real = (left < below) & (right < below) & (left <= right)
        stack.append((level - 1, left[real], right[real]))


def spanning_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node that each reaches over ``pairs``."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = root[root]
                if (up == root).all():
                    break
                root = up
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints in ``distinct.bits`` within
    ``max_bits`` bits of each other; at most one link for each fingerprint and
    band, however many lie close together."""
    bands = max_bits + 1
    width = 64 // bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(band: int, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
            codes = _rotated(codes, band * width)
            codes = codes[np.argsort(gray_rank(codes))]
            root = spanning_roots(len(codes), close_pairs(codes, max_bits, width))
            linked = np.flatnonzero(root != np.arange(len(codes)))
            back = (64 - band * width) % 64
            yield pa.record_batch([pa.array(_rotated(codes[x], back).view(np.int64)) for x in (linked, root[linked])], ["a", "b"])

        held: list[np.ndarray] = []
        last, size = None, 0
        for batch in batches:
            band, head, bits = (batch.column(k).to_numpy() for k in range(3))
            at = 0
            # Search when enough is held, but only between one value of the band and the next.
            cuts = np.flatnonzero((band[1:] != band[:-1]) | (head[1:] != head[:-1])) + 1
            for to in [*(c for c in [0, *cuts] if c < len(band)), None]:
                if to is None:
                    held.append(bits[at:])
                    size += len(bits) - at
                    last = (band[-1], head[-1]) if len(band) else last
                    break
                here = (band[to], head[to])
                if last is not None and here != last and (size + to - at > _INDEXED or here[0] != last[0]):
                    yield from search(int(last[0]), np.concatenate([*held, bits[at:to]]).view(np.uint64))
                    held, size, at = [], 0, to
                last = here
        if last is not None:
            yield from search(int(last[0]), np.concatenate(held).view(np.uint64))

    # The highest bits of the rotated code, as in ``_rotated``.
    heads = [F.shiftrightunsigned(F.shiftleft("bits", k * width).bitwiseOR(
        F.shiftrightunsigned("bits", 64 - k * width)) if k else F.col("bits"), 64 - width) for k in range(bands)]
    keyed = distinct.select(F.posexplode(F.array(*heads)).alias("band", "head"), "bits")
    return keyed.repartition("band", "head").sortWithinPartitions("band", "head").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents by links between their fingerprints.

    Returns one row for each row of ``docs``: doc_id, bits (the fingerprint as a
    signed number) and component_id, the smallest doc_id that can be reached
    over links. A NULL or empty text has fingerprint 0 and is linked like any
    other. Only doc_id and text are read, so further columns of any name do no
    harm; rows with a NULL doc_id take part but never name a group.
    """
    found = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    labels = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    grouped = distinct.join(labels, "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "component").select("bits", "component_id")
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id from each group of near duplicates.

    Every row counts as a document of its own, also if its doc_id is NULL or not the only one.
    """
    docs = with_row_keys(docs)
    others = near_duplicates(by_row(docs), shingle_words, max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others.distinct(), F.col(ROW) == F.col("_other"), "left_anti").drop(ROW)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits), component_id."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
