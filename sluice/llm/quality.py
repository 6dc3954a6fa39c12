"""Quality rules: an isolation forest over simple statistics of each text.

Rule statistics (word counts, symbols, repeated lines and passages, capitals,
punctuation) are measured on every whole text. Trees that split a small sample
at random isolate unusual texts after few splits; the mean path length over all
trees gives an anomaly score. Labelled documents set the score from which a
text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.row_keys import ROW, by_row, with_row_keys
from sluice.llm.text_arrays import Texts, distinct, mixed, shingled, slices, sums_between
from sluice.workspace import staged

REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Characters that hint at markup, code or filler.
SYMBOLS = b"#*$%&|<>"

#: The forest reads TREES x TREE_ROWS documents, whatever the size of the table.
TREES, TREE_ROWS = 100, 256
#: Share of the labelled good documents that the calibrated threshold may reject.
GOOD_REJECTED = 0.01
_SCORE_STEPS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL, _CAPITAL, _MARK = _flags(SYMBOLS), _flags(bytes(range(65, 91))), _flags(b"!?;:.,()[]{}\"'=+~^@_/\\-0123456789")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The rule statistics of each text."""
    n = len(texts.offsets) - 1
    (starts, _), at = texts.words, texts.word_offsets
    per = np.diff(at)
    inside = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(inside, texts.words[0], 1)
    np.add.at(inside, texts.words[1], -1)
    solid = np.cumsum(inside[:-1]).astype(bool)

    owner = np.repeat(np.arange(n), per)
    windows = shingled(texts.word_hashes, REPEAT_WINDOW)
    whole = np.arange(len(windows)) + REPEAT_WINDOW <= at[1:][owner[:len(windows)]]
    first = np.flatnonzero(whole)
    first = first[_repeated(mixed(windows[first] + owner[first].astype(np.uint64)))]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + REPEAT_WINDOW, -1)

    line_start, line_end, line_text = texts.lines()
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    keys = mixed(texts.hashes(line_start[worded], line_end[worded]) + line_text[worded].astype(np.uint64))
    first_lines = np.unique(keys, return_index=True)[1]

    return {
        "n_words": per,
        "word_chars": sums_between(solid & ((texts.data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": sums_between(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_text[worded], minlength=n) - np.bincount(line_text[worded][first_lines], minlength=n),
        "n_repeat_words": sums_between(np.cumsum(covered[:-1]) > 0, at),
        "n_capitals": sums_between(_CAPITAL[texts.data], texts.offsets),
        "n_marks": sums_between(_MARK[texts.data], texts.offsets),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of every text; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            found = statistics(texts)
            yield pa.record_batch([part.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def features(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as rates, so that the length of a text does not count as unusual.

    Repeated lines and passages are left to the fixed rules: many good texts repeat a line.
    """
    words, chars = np.maximum(columns["n_words"], 1), np.maximum(columns["word_chars"], 1)
    return np.column_stack([
        columns["word_chars"] / words, columns["n_symbols"] / chars, columns["n_capitals"] / chars, columns["n_marks"] / chars])


def _expected_depth(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 0.0 if n < 2 else 2.0 * (np.log(n - 1) + np.euler_gamma) - 2.0 * (n - 1) / n if n > 2 else 1.0


@dataclass
class Forest:
    """Trees as arrays: node i of a tree splits ``feature[i]`` at ``split[i]``
    into nodes left[i] and left[i] + 1; leaves have feature -1 and a depth."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @staticmethod
    def fit(sample: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 11) -> Forest:
        rng = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        limit = int(np.ceil(np.log2(max(rows, 2))))
        grown = []
        for _ in range(trees):
            nodes = [(sample[rng.choice(len(sample), rows, replace=False)], 0)]
            feature, split, left, depth = [], [], [], []
            for own, level in nodes:  # grows while it runs
                low, high = own.min(axis=0), own.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level >= limit or not len(varied):
                    feature, split, left = [*feature, -1], [*split, 0.0], [*left, 0]
                    depth.append(level + _expected_depth(len(own)))
                    continue
                f = int(rng.choice(varied))
                at = rng.uniform(low[f], high[f])
                below = own[:, f] <= at
                feature, split, left, depth = [*feature, f], [*split, at], [*left, len(nodes)], [*depth, 0.0]
                nodes += [(own[below], level + 1), (own[~below], level + 1)]
            grown.append((np.array(feature), np.array(split), np.array(left), np.array(depth)))
        return Forest(grown, rows)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: near 1 for rows that few random splits isolate."""
        total = np.zeros(len(x))
        every = np.arange(len(x))
        for feature, split, left, depth in self.trees:
            at = np.zeros(len(x), np.int64)
            while (inner := feature[at] >= 0).any():
                i = every[inner]
                node = at[i]
                at[i] = left[node] + (x[i, feature[node]] > split[node])
            total += depth[at]
        return 2.0 ** (-total / len(self.trees) / max(_expected_depth(self.rows), 1.0))


def fit_forest(stats: DataFrame, trees: int = TREES, rows: int = TREE_ROWS) -> Forest | None:
    """Fit on at most ``trees * rows`` documents, spread over the table by a hash of their id."""
    order = F.xxhash64("doc_id", F.lit(5))
    # Each task offers its share of the sample and some more, not a whole sample.
    share = min(1.0, 1.5 * trees * rows / max(stats.count(), 1))
    offered = stats.where(order <= F.lit(int((2 * share - 1) * (2 ** 63 - 1)))) if share < 1 else stats
    sample = offered.orderBy(order, *COUNTS).select(*COUNTS).limit(trees * rows).toPandas()
    return Forest.fit(features({c: sample[c].to_numpy() for c in COUNTS}), trees, rows) if len(sample) else None


def anomaly_scores(stats: DataFrame, forest: Forest) -> DataFrame:
    """``stats`` with a column anomaly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(c).to_numpy() for c in COUNTS})
            yield pa.record_batch([*batch.columns, pa.array(forest.scores(x))], [*batch.schema.names, "anomaly"])

    return stats.mapInArrow(run, f"{SCHEMA}, anomaly double")


def calibrated_threshold(scored: DataFrame, labels: DataFrame, good_rejected: float = GOOD_REJECTED) -> float:
    """The anomaly above which at most ``good_rejected`` of the good documents lie.

    Good documents have quality 1 and pass the fixed rules. All labelled
    documents count, through a histogram. Without good ones, nothing is rejected.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    steps = scored.where(~base_failed()).join(good, "doc_id").groupBy(
        F.floor(F.col("anomaly") * _SCORE_STEPS).cast("int").alias("step")).count().collect()
    seen = np.zeros(_SCORE_STEPS + 2)
    for step, count in steps:
        seen[step] = count
    if not seen.sum():
        return float("inf")
    above = seen.sum() - np.cumsum(seen)
    return float(np.flatnonzero(above <= good_rejected * seen.sum())[0] + 1) / _SCORE_STEPS


def base_failed() -> Column:
    """Too few words, or too large a share of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics of every document with anomaly, base_failed and kept.

    One row per row of ``docs``, of which only doc_id and text are read. NULL
    and empty texts have no words, so the fixed rules reject them. ``labels``
    needs doc_id and quality; rows with NULLs in either do not count.
    """
    stats = staged(rule_statistics(docs), "rule_statistics")
    forest = fit_forest(stats)
    if forest is None:
        return stats.select("*", F.lit(0.0).alias("anomaly"), base_failed().alias("base_failed"), F.lit(False).alias("kept"))
    scored = anomaly_scores(stats, forest)
    threshold = calibrated_threshold(scored, labels)
    return scored.select("*", base_failed().alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with the statistics behind it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judged(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject.

    Every row counts as a document of its own, also if its doc_id is NULL or not
    the only one; a label holds for all rows with its doc_id.
    """
    docs = with_row_keys(docs)
    named = docs.select("doc_id", F.col(ROW)).join(labels.select("doc_id", "quality"), "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    rejected = judged(by_row(docs), named).where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col(ROW) == F.col("_rejected"), "left_anti").drop(ROW)
