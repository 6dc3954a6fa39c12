"""Phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

Every word starts one gram of up to LONGEST words. Full grams are the edges of
the graph, which lead from their first words to their last words; a gram cut
short by the end of a piece adds to its node alone. So only the longest grams
are counted, and a shorter phrase occurs as often as its node's edges and ends
together.

Where a node passes on all that it gets to one edge, the two edges are joined.
The paths left over are texts that always go on the same way, and one count
holds for all phrases inside. A path cannot close to a ring, since every piece
has an end where its last words are not continued.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import LOWER, Spans, Texts, slices
from sluice.workspace import staged

LONGEST = 3
#: Words whose grams are written at once.
_WORDS = 1 << 18
_U = np.uint64

#: Bytes in lower case, with all that ends a piece as a line break.
_PIECES = LOWER.copy()
_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = 10


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes data[start:end] of all spans end to end, and where each begins."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - at[:-1], ends - starts) + np.arange(at[-1])], at


def grams(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, lang, n, grams): for every word the gram that it starts.

    Equal grams of neighbouring texts are counted at once. All that begin with
    the same node are in one of ``buckets``; a row holds many, one to a line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            texts = Texts(_PIECES[texts.data], texts.offsets)
            starts, ends = texts.words
            if not len(starts):
                continue
            owner = np.repeat(np.arange(part.num_rows), np.diff(texts.word_offsets))
            piece = np.cumsum(texts.data == 10)[starts] + owner
            data, at = _spans(np.append(texts.data, np.uint8(32)), starts, ends + 1)
            data[at[1:] - 1] = 32
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[owner]
            first, behind, spans = np.arange(len(starts)), np.searchsorted(piece, piece, "right"), Spans(data)
            gram, node = (spans.hashes(at[:-1], at[np.minimum(first + k, behind)]) for k in (LONGEST, LONGEST - 1))
            _, first, count = np.unique(gram + lang.astype(_U), return_index=True, return_counts=True)
            keys = np.stack([node[first] % _U(buckets), lang[first], count]).astype(np.int64)
            order = np.lexsort((node[first], *keys))
            first, keys = first[order], keys[:, order]
            for a in range(0, len(first), _WORDS):
                own, key = first[a:a + _WORDS], keys[:, a:a + _WORDS]
                text, cuts = _spans(data, at[own], at[np.minimum(own + LONGEST, behind[own])])
                text[cuts[1:] - 1] = 10
                row = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
                cuts = np.append(cuts[row], len(text)).astype(np.int32)
                yield pa.record_batch([
                    pa.array(key[0, row].astype(np.int32)), langs.dictionary.take(pa.array(key[1, row])), pa.array(key[2, row]),
                    pa.StringArray.from_buffers(len(row), pa.py_buffer(cuts), pa.py_buffer(text))], ["bucket", "lang", "n", "grams"])

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")).mapInArrow(
        run, "bucket int, lang string, n long, grams string")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n) for all words, and for phrases of up to LONGEST words that occur ``least`` times."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Edges of a node are in one bucket, so it is complete there; only words are added up over all buckets.
    dealt = grams(docs, buckets).repartition("bucket").select("bucket", "lang", "n", F.explode(F.split("grams", "\n")).alias("gram")).where("gram <> ''")
    edges = dealt.groupBy("bucket", "lang", "gram").agg(F.sum("n").alias("n"))
    spaces = F.length("gram") - F.length(F.replace("gram", F.lit(" "), F.lit("")))
    nodes = [F.when(spaces >= k - 1, F.substring_index("gram", " ", k)) for k in range(1, LONGEST)]
    full = F.when((spaces == LONGEST - 1) & (F.col("n") >= least), F.col("gram"))
    flows = edges.select("bucket", "lang", F.explode(F.array(*nodes, full)).alias("phrase"), "n").where("phrase IS NOT NULL")
    flows = flows.groupBy("bucket", "lang", "phrase").agg(F.sum("n").alias("n")).withColumn("size", F.size(F.split("phrase", " "))).where(
        (F.col("n") >= least) | (F.col("size") < LONGEST - 1))
    return flows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def compacted(counts: DataFrame) -> DataFrame:
    """(lang, words, n): the edges among ``counts``, joined to paths at nodes that have one way in and one way out."""
    edges = counts.where(F.col("size") == LONGEST).select(
        "lang", F.col("phrase").alias("edge"), "n", F.substring_index("phrase", " ", LONGEST - 1).alias("first"),
        F.substring_index("phrase", " ", 1 - LONGEST).alias("last"))
    nodes = counts.where(F.col("size") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    # An edge as frequent as its node is the only one there.
    into = edges.select("lang", F.col("last").alias("node"), "n", "edge")
    out = edges.select("lang", F.col("first").alias("node"), "n", F.col("edge").alias("to"))
    ways = staged(nodes.join(into, ["lang", "node", "n"]).join(out, ["lang", "node", "n"]).select("lang", "edge", "to", F.lit(1).alias("steps")), "phrase_ways")
    # Each round doubles the steps that every edge looks ahead, up to the end of its path.
    while True:
        ahead = ways.select("lang", F.col("edge").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        if ways.join(ahead, ["lang", "to"], "left_semi").isEmpty():
            break
        ways = staged(ways.join(ahead, ["lang", "to"], "left").select(
            "lang", "edge", F.coalesce("next", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "phrase_ways")
    paths = edges.join(ways, ["lang", "edge"], "left").groupBy("lang", F.coalesce("to", "edge").alias("to")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.coalesce("steps", F.lit(0)).alias("steps"), "edge")), False).alias("edges"))
    return paths.select("lang", F.concat(
        F.slice(F.split(F.col("edges")[0]["edge"], " "), 1, LONGEST - 1), F.transform("edges.edge", lambda x: F.substring_index(x, " ", -1))).alias("words"), "n")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words in each language whose words belong together.

    Texts are lower-cased (A-Z) and cut to pieces at line breaks and .,;:!? signs.
    With a the number of times that a phrase occurs, and l and r those of its
    two parts, its score is a * a / (l * r) in millionths, for the cut where that
    is lowest. Phrases found fewer than ``least`` times do not count, nor do
    those that stand inside a longer one at least ``inside`` % of the time.

    Returns lang (NULL as ``und``), rank, phrase, a, l, r, n (all words of the
    language) and score. Ties go to the more frequent, then to the first phrase
    by its bytes. NULL and empty texts have no words; repeated rows count again.
    """
    counts = staged(phrase_counts(docs, least), "phrase_counts")
    paths = staged(compacted(counts), "phrase_paths")

    def pieces(size: int, start: int, end: int):
        """Neighbouring words of a path, without those at ``start`` places in front and ``end`` behind."""
        places = F.sequence(F.lit(1 + start), F.size("words") - size + 1 - end)
        return F.explode(F.transform(places, lambda k: F.array_join(F.slice("words", k, size), " "))).alias("phrase")

    long_ones = paths.select("lang", pieces(LONGEST, 0, 0), F.col("n").alias("a"))
    # Inner nodes of a path always stand inside a longer phrase; others touch only the ends of paths.
    inner = paths.where(F.size("words") > LONGEST).select("lang", pieces(LONGEST - 1, 1, 1))
    ends = paths.select("lang", F.explode(F.array(
        F.array_join(F.slice("words", 1, LONGEST - 1), " "), F.array_join(F.slice("words", 1 - LONGEST, LONGEST - 1), " "))).alias("phrase"), "n")
    longer = ends.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    short_ones = counts.where(F.col("size") == LONGEST - 1).join(inner, ["lang", "phrase"], "left_anti").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("n"))).select("lang", "phrase", F.col("n").alias("a"))

    words = F.size(F.split("phrase", " "))
    cuts = long_ones.unionByName(short_ones).select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), words - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alr"}
    cuts = cuts.withColumn("over", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", exact["l"] * exact["r"])
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("long")
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
