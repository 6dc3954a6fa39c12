"""Find passages that several documents share: whole paragraphs by MinHash bands, parts of them by common cores.

A paragraph is a line. Its shingles are summed up in MinHash values, and
paragraphs that agree in all values of a band meet. Those that meet a different
one are grouped by the exact Jaccard similarity of their shingles, so a paragraph
with a few changed words is found and removed whole.

Shared passages also stand in the middle of a line, so lines are cut into
short paragraphs at places that only depend on the words nearby: the same
passage is cut alike wherever it stands. Neighbouring lines too short for a
paragraph of their own, as in verse or lists, are read as one line. Equal paragraphs count once. Two
different ones are linked if their word shingles have a Jaccard similarity of
0.8 or more. Paragraphs are too short for that if they differ inside, so
similar ones share all but a few shingles at their ends: each emits hashes of
what is left without those, and equal hashes are joined. Links are followed to
groups. The earliest document of a group keeps its paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.minhash import near_duplicates
from sluice.llm.row_keys import ROW, by_row, with_row_keys
from sluice.llm.text_arrays import Spans, Texts, distinct, mixed, shingled, slices
from sluice.operators.components import connected_components
from sluice.workspace import staged

#: Similar paragraphs have at least COMMON shingles in common for each that only one has (a Jaccard similarity of 0.8).
SHINGLE_WORDS, COMMON = 5, 4
#: Bands of whole paragraphs and MinHash values in each. Of pairs at 0.8, 99.7 % agree in a band; at 0.84, 99.9 %.
BANDS, VALUES = 8, 3
#: Cuts lie more than REACH words apart and on average twice as far.
REACH = 6
#: Rare longer stretches without a cut are cut at multiples of this. Under 40
#: words, a difference inside always takes the similarity below 0.8.
LONGEST = 32
#: Shorter runs of shared paragraphs are common phrases, not passages.
MIN_PASSAGE_WORDS = 20
#: Bytes between two shared paragraphs that still count as one passage.
GAP_BYTES = 40


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for every size, end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def joined_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text index of every line with words, where neighbours under SHINGLE_WORDS words form one."""
    line_start, line_end, owner = texts.lines()
    first, end = (np.searchsorted(texts.words[0], x) for x in (line_start, line_end))
    solid = end > first
    first, end, owner = first[solid], end[solid], owner[solid]
    short = end - first < SHINGLE_WORDS
    opens = np.ones(len(first), bool)
    opens[1:] = ~(short[1:] & short[:-1]) | (owner[1:] != owner[:-1])
    return first[opens], end[np.append(opens[1:], True)] if len(end) else end, owner[opens]


def paragraphs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text index of every paragraph of at least SHINGLE_WORDS words."""
    first, end, owner = joined_lines(texts)
    n = len(texts.words[0])
    line = np.repeat(np.arange(len(first)), end - first)
    here = shingled(np.append(texts.word_hashes, np.zeros(1, np.uint64)), 2)
    lowest = np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        same = line[k:] == line[:-k]
        lowest[k:] &= ~same | (here[k:] < here[:-k])
        lowest[:-k] &= ~same | (here[:-k] <= here[k:])
    word = np.arange(n)
    # Neither the first nor the last paragraph of a line is shorter than the others.
    inner = lowest & (word - first[line] >= REACH) & (end[line] - word >= REACH)
    cuts = distinct(np.concatenate([first[end > first], word[inner]]))
    ends = np.append(cuts[1:], n)
    ends = np.minimum(ends, end[line[cuts]]) if n else ends[:0]
    cuts = cuts[:len(ends)]
    pieces = np.maximum(ends - cuts - REACH - 1, 0) // LONGEST + 1
    nth = _counted(pieces)
    cuts, ends = np.repeat(cuts, pieces) + nth * LONGEST, np.repeat(ends, pieces)
    ends = np.where(nth + 1 < np.repeat(pieces, pieces), cuts + LONGEST, ends)
    long = ends - cuts >= SHINGLE_WORDS
    return cuts[long], ends[long], owner[line[cuts[long]]]


def _cores(words: Spans, a: np.ndarray, b: np.ndarray) -> pa.Array:
    """Hashes of each paragraph without up to a fifth of its shingles at the ends:
    first the whole, then the two that lack one, the three that lack two, and so on."""
    most = (b - a - SHINGLE_WORDS + 1) // (COMMON + 1)
    sizes = (most + 1) * (most + 2) // 2
    nth = _counted(sizes)
    less = np.repeat(np.arange(LONGEST), np.arange(1, LONGEST + 1))[nth]
    front = nth - less * (less + 1) // 2
    hashes = words.hashes(np.repeat(a, sizes) + front, np.repeat(b, sizes) - (less - front))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(hashes.view(np.int64)))


PLACE = ["doc_id", "word", "start", "stop"]
_PLACE_TYPES = "doc_id long, word int, start int, stop int"


def _rows(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _places(part: pa.RecordBatch, texts: Texts, a: np.ndarray, b: np.ndarray, owner: np.ndarray) -> list[pa.Array]:
    """Columns PLACE of the words a to b of the texts ``owner``."""
    at = texts.offsets[owner]
    return [part.column("doc_id").take(pa.array(owner)), *(pa.array(x.astype(np.int32)) for x in (
        a - texts.word_offsets[owner], texts.words[0][a] - at, texts.words[1][b - 1] - at))]


def document_paragraphs(docs: DataFrame, with_cores: bool) -> DataFrame:
    """Hash and n_words of every short paragraph, with the hashes of its cores or else
    its place: doc_id, word (number of its first word), start and stop (bytes of the UTF-8 text)."""
    names = ["hash", "n_words", *(["cores"] if with_cores else PLACE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            a, b, owner = paragraphs(texts)
            words = Spans(texts.word_hashes)
            columns = [pa.array(words.hashes(a, b).view(np.int64)), pa.array((b - a).astype(np.int32))]
            if with_cores:
                columns.append(_cores(words, a, b))
            else:
                columns += _places(part, texts, a, b, owner)
            yield pa.record_batch(columns, names)

    return _rows(docs).mapInArrow(run, "hash long, n_words int, " + ("cores array<long>" if with_cores else _PLACE_TYPES))


def _minhash_bands(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key for each band of each run shingles[a:b]; runs must not be empty."""
    seeds = mixed(np.arange(1, BANDS * VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    bounds = np.column_stack([a, b]).ravel()
    closed = np.append(shingles, np.zeros(1, np.uint64))
    keys = np.tile(seeds[:BANDS], (len(a), 1))
    for k, seed in enumerate(seeds if len(a) else ()):
        lowest = np.minimum.reduceat((closed ^ seed) * seed, bounds)[::2]
        keys[:, k % BANDS] = mixed(keys[:, k % BANDS] * seed + lowest)
    return keys


def whole_paragraphs(docs: DataFrame, with_text: bool) -> DataFrame:
    """Hash of every paragraph of at least MIN_PASSAGE_WORDS words, with its
    text, or else n_words, its place and the keys of its MinHash bands."""
    names = ["hash", *(["text"] if with_text else ["n_words", *PLACE, "bands"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            a, b, owner = joined_lines(texts)
            long = b - a >= MIN_PASSAGE_WORDS
            a, b, owner = a[long], b[long], owner[long]
            words = texts.lowered().word_hashes
            columns = [pa.array(Spans(words).hashes(a, b).view(np.int64))]
            if with_text:
                data = texts.data.tobytes()
                columns.append(pa.array([data[x:y].decode() for x, y in zip(texts.words[0][a], texts.words[1][b - 1], strict=True)], pa.string()))
            else:
                keys = _minhash_bands(shingled(words, SHINGLE_WORDS), a, b - SHINGLE_WORDS + 1)
                at = pa.array(np.arange(len(a) + 1, dtype=np.int32) * BANDS)
                columns += [pa.array((b - a).astype(np.int32)), *_places(part, texts, a, b, owner),
                            pa.ListArray.from_arrays(at, pa.array(keys.ravel().view(np.int64)))]
            yield pa.record_batch(columns, names)

    return _rows(docs).mapInArrow(run, "hash long, " + ("text string" if with_text else f"n_words int, {_PLACE_TYPES}, bands array<long>"))


def similar_whole(docs: DataFrame) -> DataFrame:
    """Places of whole paragraphs that are similar to a different one, with the
    component they form: component, n_words, doc_id, word, start, stop.

    The bands only choose which paragraphs to compare: most meet no other. The
    others are compared on their full sets of shingles.
    """
    found = staged(whole_paragraphs(docs, False), "whole_paragraphs")
    keyed = found.select("hash", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("band")
    meeting = staged(keyed.join(shared, "band", "left_semi").select("hash").distinct(), "meeting_paragraphs")
    texts = whole_paragraphs(docs, True).join(meeting, "hash", "left_semi").dropDuplicates(["hash"])
    groups = near_duplicates(staged(texts.withColumnRenamed("hash", "doc_id"), "meeting_texts"), SHINGLE_WORDS, 100 * COMMON // (COMMON + 1))
    named = groups.select(F.col("doc_id").alias("hash"), F.col("component_id").alias("component"))
    return found.join(named, "hash").select("component", "n_words", *PLACE)


def similar(found: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar paragraphs; one that occurs several times is linked to itself too.

    Each paragraph is linked to the shortest one with the same core. That loses
    none: if two are similar by a core, the shortest is similar to both. Equal
    paragraphs are counted first, so only different ones meet at a core.
    """
    distinct = found.groupBy("hash", "n_words", "cores").agg((F.count(F.lit(1)) > 1).alias("several"))
    keyed = distinct.select("hash", "n_words", "several", F.posexplode("cores").alias("nth", "core")).select(
        "core", "hash", "n_words", "several", F.floor((F.sqrt(8 * F.col("nth") + 1) - 1) / 2).cast("int").alias("less"))
    top = F.first(F.struct("less", "hash")).over(Window.partitionBy("core").orderBy("less", "hash"))
    common = F.col("n_words") - F.col("less") - (SHINGLE_WORDS - 1)
    return keyed.withColumn("top", top).where(F.when(
        F.col("hash") == F.col("top.hash"), F.col("several") & (F.col("less") == 0)).otherwise(
        COMMON * (F.col("less") + F.col("top.less")) <= common)).select(F.col("hash").alias("a"), F.col("top.hash").alias("b"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages that an earlier document has too.

    Returns doc_id, start and stop (bytes of the UTF-8 text), n_words, and
    kept_doc_ids: the documents that keep the passage. Only doc_id and text are
    read. A passage repeated only inside one document does not count. Rows
    without doc_id or text have no passages; rows with the same doc_id count as
    one document.
    """
    links = staged(similar(document_paragraphs(docs, True)), "similar_paragraphs")
    several = connected_components(links).withColumnRenamed("node", "hash")
    found = document_paragraphs(docs, False).join(several, "hash").select("component", "n_words", *PLACE)
    found = staged(found.unionByName(similar_whole(docs)), "repeated_paragraphs")
    kept = found.groupBy("component").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).where("kept < last")
    repeated = found.join(kept, "component").where("doc_id <> kept").select("n_words", *PLACE, "kept").distinct()
    # Short paragraphs may lie within whole ones, so what came before counts up to its furthest end.
    in_text = Window.partitionBy("doc_id").orderBy("start", F.desc("stop"), "kept")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    end_word = F.col("word") + F.col("n_words")
    runs = repeated.withColumn("opens", F.coalesce(F.col("start") - F.max("stop").over(before) > GAP_BYTES, F.lit(True)).cast("int"))
    runs = runs.withColumn("new_words", F.greatest(F.lit(0), end_word - F.greatest("word", F.coalesce(F.max(end_word).over(before), F.lit(0)))))
    runs = runs.withColumn("run", F.sum("opens").over(in_text))
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("new_words").alias("n_words"),
        F.sort_array(F.collect_set("kept")).alias("kept_doc_ids")).where(F.col("n_words") >= MIN_PASSAGE_WORDS).drop("run")


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with shared passages cut from all but the earliest document; one that loses all its words goes.

    Every row counts as a document of its own, also if its doc_id is NULL or not the only one.
    """
    schema = docs.schema
    docs = with_row_keys(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, own in zip(*(batch.column(c).to_pylist() for c in ("text", "_gone")), strict=True):
                if own:
                    data, at, rest = text.encode(), 0, []
                    for x in sorted(own, key=lambda x: x["start"]):
                        rest.append(data[at:x["start"]])
                        at = x["stop"]
                    text = b"".join([*rest, data[at:]]).decode()
                texts.append(text)
                keep.append(not own or bool(text.strip()))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in schema.names]
            yield pa.record_batch(columns, schema.names).filter(pa.array(keep, pa.bool_()))

    gone = shared_passages(by_row(docs)).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "stop")).alias("_gone"))
    return docs.join(gone, F.col(ROW) == F.col("_doc"), "left").drop("_doc", ROW).mapInArrow(cut, schema)


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
