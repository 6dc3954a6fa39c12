"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped links.

The shingles of a text are hashed once. The hash range is cut into SLOTS equal
slots, and each keeps the smallest hash that falls into it; an empty slot takes
over the value of another one, chosen by a fixed random sequence that is the
same for all texts (optimal densification). Two texts agree in a slot as often
as their sets are similar.

Texts that agree in all slots of a band share a bucket. In a bucket every text
is paired with one centre only, and pairs are confirmed on the full sets. That
finds most groups at once. Where a centre turned out not to be similar to all,
its texts meet again in many narrower buckets, each with a random centre and one
from the middle of its group, and pairs that are not yet connected are confirmed
in the same way. So pairs grow with the
number of texts, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import Texts, distinct, mixed, shingled, slices
from sluice.operators.components import connected_components
from sluice.operators.membership import likely_members
from sluice.workspace import staged

SLOTS = 256
#: (bands, slots in a band) of the first and the second pass. A pair at 0.85 shares 10 buckets of the first on average and 19 of the second.
WIDE, NARROW = (50, 10), (250, 16)
#: Slots that a pair must agree in to be compared exactly. At 0.8 or more, fewer are over four standard deviations away.
AGREEING = int(0.68 * SLOTS)

_U = np.uint64
_SET = "doc_id long, n_shingles long, content binary, signature binary"


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles. Fewer words than a shingle make one shingle."""
    texts = texts.lowered()
    words, at = texts.word_hashes, texts.word_offsets
    all_shingles = shingled(words, size)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= size:
            yield distinct(all_shingles[a:b - size + 1])
        else:
            yield shingled(words[a:b], b - a) + _U(b - a) if b > a else words[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte for every slot of every set; sets without shingles have zeros."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([np.zeros(0, _U), *sets])
    slot = owner * SLOTS + (hashes >> _U(56)).astype(np.int64)
    first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else np.zeros(0, np.int64)
    low, filled = np.zeros(len(sets) * SLOTS, _U), np.zeros(len(sets) * SLOTS, bool)
    low[slot[first]], filled[slot[first]] = mixed(hashes[first]), True
    open_slots = np.flatnonzero(~filled & np.repeat([len(s) > 0 for s in sets], SLOTS))
    step = 0
    while len(open_slots):
        step += 1
        taken = open_slots // SLOTS * SLOTS + (mixed((open_slots % SLOTS).astype(_U) * _U(0x10001) + _U(step << 20)) >> _U(56)).astype(np.int64)
        found = filled[taken]
        low[open_slots[found]] = low[taken[found]]
        open_slots = open_slots[~found]
    return (low.reshape(-1, SLOTS) & _U(255)).astype(np.uint8)


def described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, content, signature); equal sets have equal content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            sets = list(shingle_sets(texts, shingle_words))
            yield pa.record_batch([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in signatures(sets)], pa.binary())], ["doc_id", "n_shingles", "content", "signature"])

    return docs.mapInArrow(run, _SET)


def buckets(signed: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """(bucket, doc_id, crowd): one row for each band of each signature."""
    bands, size = shape
    slots = np.stack([np.random.default_rng([size, band]).permutation(SLOTS)[:size] for band in range(bands)])
    seeds = mixed(np.arange(1, bands + 1, dtype=_U))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                codes = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
                keys = np.tile(seeds, (len(codes), 1))
                for k in range(size):
                    keys = mixed(keys * _U(0x100000001B3) + codes[:, slots[:, k]])
                own = (pa.array(np.repeat(part.column(c).to_numpy(), bands)) for c in ("doc_id", "crowd"))
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), *own], ["bucket", "doc_id", "crowd"])

    return signed.select("doc_id", "signature", "crowd").mapInArrow(run, "bucket long, doc_id long, crowd long")


def stars(dealt: DataFrame, *orders: Column) -> DataFrame:
    """Pairs (a, b) of every text with the centres of its bucket: the texts that come first in one of ``orders``."""
    # One shuffle of the buckets serves both the centres and the pairs.
    bucket = Window.partitionBy("bucket")
    centres = F.array_distinct(F.array(*(F.min(F.struct(order.alias("at"), "doc_id")).over(bucket)["doc_id"] for order in orders)))
    placed = dealt.select("doc_id", centres.alias("centres"), F.count(F.lit(1)).over(bucket).alias("n")).where("n > 1")
    return placed.select(F.col("doc_id").alias("a"), F.explode("centres").alias("b")).where("a <> b").distinct()


def with_crowd(signed: DataFrame) -> DataFrame:
    """Set how many texts stand in all wide buckets of each text; it is largest in the middle of a group."""
    dealt = buckets(signed, WIDE)
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return signed.drop("crowd").join(dealt.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("n").alias("crowd")), "doc_id")


def full_sets(docs: DataFrame, named: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles): the sorted hashes of all shingles of the documents in ``named``, and of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            yield pa.record_batch([part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(texts, shingle_words)], pa.binary())],
                                  ["doc_id", "shingles"])

    return likely_members(docs, named, "doc_id").mapInArrow(run, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` hundredths of their union."""

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= AGREEING))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for pair in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), _U) for x in pair)
                common = len(a) + len(b) - len(distinct(np.concatenate([a, b])))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def both(pairs: DataFrame, rows: DataFrame, *values: str) -> DataFrame:
        for x in "ab":
            pairs = pairs.hint("merge").join(rows.select(F.col("doc_id").alias(x), *(F.col(v).alias(f"{v}_{x}") for v in values)), x)
        return pairs

    likely = both(pairs, signed, "signature", "n_shingles").where(
        F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent).select(
        "a", "b", "signature_a", "signature_b").mapInArrow(agreeing, "a long, b long")
    return both(likely, sets, "shingles").select("a", "b", "shingles_a", "shingles_b").mapInArrow(similar, "a long, b long").distinct()


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("doc_id")).distinct().unionByName(pairs.select(F.col("b").alias("doc_id")).distinct()).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of lower-case word shingles share at least
    ``percent`` hundredths of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over links, once for each row of ``docs`` with a doc_id. Texts
    without words are linked with nothing. Rows with the same doc_id count as
    one document with the links of all its texts. Only doc_id and text are read.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = staged(described(docs, shingle_words), "minhash_sets")
    # Equal sets have equal signatures, so one row stands for all of them.
    signed = staged(found.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")).withColumn("crowd", F.lit(0).cast("long")), "minhash_texts")

    pairs = staged(stars(buckets(signed, WIDE), F.xxhash64("doc_id")), "minhash_stars")
    # Texts stay where they are read: only the sets of those that share a bucket are written and dealt out.
    sets = staged(full_sets(docs, _members(pairs), shingle_words), "minhash_shingles")
    links = staged(confirmed(pairs, signed, sets, percent), "minhash_links")
    groups = staged(connected_components(links), "minhash_groups")

    # Texts around a centre that is not connected with all of them.
    open_centres = _between_groups(pairs, groups).select("b").distinct()
    unsettled = _members(pairs.join(open_centres, "b"))
    # Few different orders for all buckets, so that a large group has few centres.
    open_texts = signed.select("doc_id", "signature", "crowd").hint("merge").join(unsettled, "doc_id", "left_semi")
    crowded = staged(with_crowd(staged(open_texts, "minhash_unsettled")), "minhash_crowded")
    narrow = stars(buckets(crowded, NARROW), F.xxhash64("doc_id", F.pmod("bucket", F.lit(4))), -F.col("crowd"))
    more = confirmed(_between_groups(narrow, groups), signed, sets, percent)

    copied = signed.where("doc_id < last").select("content", F.col("doc_id").alias("b"))
    same = found.select("content", F.col("doc_id").alias("a")).hint("merge").join(copied, "content").where("a > b").select("a", "b")
    # Components read their edges several times; without this, each time would compare the sets again.
    edges = staged(links.unionByName(more).unionByName(same), "minhash_edges")
    named = connected_components(edges).withColumnRenamed("node", "doc_id")
    return found.hint("merge").join(named, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    sides = [groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab"]
    return pairs.hint("merge").join(sides[0], "a", "left").hint("merge").join(sides[1], "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their three-word shingles; the smallest doc_id of each is kept."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
