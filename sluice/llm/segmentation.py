"""The N best ways to cut a text into pieces of a vocabulary, and back to text.

The lattice of a word has an edge for every piece at every place. Forward
Viterbi scores say exactly how good the best way to any place is, so an A-star
search from the end with these scores finds complete ways in order, best first.
No piece spans two words, so the best ways through a text differ from the very
best one in the few words where another way costs least.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import insort
from collections.abc import Iterator
from math import inf, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.token_counts import START, vocabulary

N_BEST = 3
#: Ids of the 256 single bytes, which spell out what the vocabulary lacks.
FIRST_BYTE_ID = 3
#: A remembered word takes about 250 bytes, in every Python worker.
_REMEMBERED_WORDS = 400_000
#: Scores closer than this may differ by rounding only.
_EQUAL = 1e-9

#: A word with the space before it; spaces and line breaks that stand alone.
_PARTS = re.compile(r" ?[^ \n]+|[ \n]")

Way = tuple[float, tuple[int, ...]]


class Pieces:
    """Scored pieces. Ranks are read as Zipf's law: a piece's chance falls with its rank."""

    def __init__(self, ranked: dict[str, tuple[int, int]]):
        total = log(sum(1 / (rank + 1) for _, rank in ranked.values()) or 1)
        #: By letter, what may follow in a piece, and the score and id (-1: none) of the piece that ends there.
        self.begins: dict[str, tuple[dict, float, int]] = {}
        for piece, (i, rank) in sorted(ranked.items()):
            node = self.begins
            for letter in piece[:-1]:
                node = node.setdefault(letter, ({}, 0.0, -1))[0]
            node[piece[-1]] = ({}, -log(rank + 1) - total, i)
        self.byte_score = -2 * log(len(ranked) + 2) - 1
        self.text = {i: p.replace(START, " ").encode() for p, (i, _) in ranked.items()}

    def _lattice(self, part: str) -> tuple[list[float], list[list[tuple[int, float, int]]], dict[int, tuple[int, ...]]]:
        """For every place in one part, the score of the best way to it and the
        edges into it (start, score, id or -1); and the ids of what is spelled out, by start."""
        marked = START + part[1:] if part[0] == " " else part
        size = len(marked)
        best = [0.0] + [-1e300] * size
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
        spelled: dict[int, tuple[int, ...]] = {}
        begins = self.begins
        for a in range(size):
            here, node = best[a], begins
            # A mark that stands in the text itself is spelled out.
            first = begins.get(marked[a]) if a == 0 and part[0] == " " or marked[a] != START else None
            if first is None or first[2] < 0:
                letter = (part if a == 0 else marked)[a].encode()
                spelled[a] = tuple(FIRST_BYTE_ID + x for x in letter)
                score = self.byte_score * len(letter)
                into[a + 1].append((a, score, -1))
                if here + score > best[a + 1]:
                    best[a + 1] = here + score
                if first is None:
                    continue
            b = a
            for letter in marked[a:]:
                if letter not in node:
                    break
                node, score, own = node[letter]
                b += 1
                if own >= 0:
                    into[b].append((a, score, own))
                    if here + score > best[b]:
                        best[b] = here + score
        return best, into, spelled

    def lead(self, part: str, n: int) -> tuple[Way, float]:
        """The best of up to ``n`` ways to cut one part, and by how much it beats the second.

        The second way leaves the best one at a single place, so one walk back
        along the best way finds both. Where several ways are equally good, the
        search of ``ways`` decides.
        """
        best, into, spelled = self._lattice(part)
        at, behind = len(best) - 1, 0.0
        ids: list[int] = []
        nearest = next_nearest = inf
        other = (0, 0.0)
        while at:
            top, taken = best[at], None
            for edge in into[at]:
                gap = top - best[edge[0]] - edge[1]
                if taken is None and best[edge[0]] + edge[1] == top:
                    taken = edge
                elif gap < nearest:
                    nearest, next_nearest, other = gap, nearest, (edge[0], edge[1] + behind)
                elif gap < next_nearest:
                    next_nearest = gap
            at, score, own = taken
            ids += (own,) if own >= 0 else spelled[at][::-1]
            behind = score + behind
        ids.reverse()
        if nearest == inf:
            return (behind, tuple(ids)), inf
        if nearest < _EQUAL or next_nearest - nearest < _EQUAL:
            first, second = self.ways(part, n)[:2]
            return first, first[0] - second[0]
        at, second_score = other
        while at:
            at, score, _ = next(edge for edge in into[at] if best[edge[0]] + edge[1] == best[at])
            second_score = score + second_score
        return (behind, tuple(ids)), behind - second_score

    def ways(self, part: str, n: int) -> list[Way]:
        """Up to ``n`` best ways to cut one part: score and ids, best first."""
        best, into, spelled = self._lattice(part)
        size = len(best) - 1
        found: list[Way] = []
        # Every open way ends in at least one complete way of its cost, so as many as are still sought suffice.
        open_ways = [(-best[size], 0, 0, size, 0.0)]
        # Each step of a way: its ids, and the step behind it in the text.
        steps: list[tuple[tuple[int, ...], int]] = [((), -1)]
        while open_ways and len(found) < n:
            _, count, step, at, behind = open_ways.pop(0)
            if not at:
                ids: list[int] = []
                while step >= 0:
                    own_ids, step = steps[step]
                    ids += own_ids
                found.append((behind, tuple(ids)))
                continue
            room = n - len(found)
            for a, score, own in into[at]:
                cost = -(best[a] + score + behind)
                if len(open_ways) >= room and cost >= open_ways[room - 1][0]:
                    continue
                more = (own,) if own >= 0 else spelled[a]
                steps.append((more, step))
                insort(open_ways, (cost, count + len(more), len(steps) - 1, a, score + behind))
                del open_ways[room:]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of the ids of a segmentation."""
        data = b"".join(self.text[i] if i in self.text else bytes([i - FIRST_BYTE_ID]) for i in ids)
        return data.decode()[1:]


class Segmenter:
    """N best segmentations of whole texts; remembers the ways through each word."""

    def __init__(self, pieces: Pieces, n: int = N_BEST, remembered: int = _REMEMBERED_WORDS):
        self.pieces, self.n, self.remembered = pieces, n, remembered
        self.known: dict[str, int] = {}
        self.parts: list[str] = []
        # Compact arrays, which numpy copies as a whole.
        self.score, self.extra, self.at, self.ids = array("d"), array("d"), array("q", [0]), array("q")
        # Whether a word came up again after the texts that brought it.
        self.again = bytearray()
        # All ways through words that were among the cheapest to change in some text.
        self.changed: dict[int, list[Way]] = {}

    def _forget(self) -> None:
        """Forget the words that did not come up again since the last time: most words are rare.

        If too many did, all are forgotten.
        """
        keep = np.flatnonzero(np.frombuffer(self.again, np.uint8))
        if len(keep) > self.remembered // 2:
            keep = keep[:0]
        at, ids = np.array(self.at), np.array(self.ids)
        lengths = at[keep + 1] - at[keep]
        ends = np.cumsum(lengths)
        total = int(lengths.sum())
        self.ids = array("q", ids[np.arange(total) + np.repeat(at[keep] - ends + lengths, lengths)].tobytes())
        self.at = array("q", [0, *ends.tolist()])
        self.score, self.extra = (array("d", np.array(x)[keep].tobytes()) for x in (self.score, self.extra))
        numbers = keep.tolist()
        self.changed = {new: self.changed[old] for new, old in enumerate(numbers) if old in self.changed}
        self.parts = [self.parts[old] for old in numbers]
        self.known = {part: new for new, part in enumerate(self.parts)}
        self.again = bytearray(len(numbers))

    def _number(self, part: str) -> int:
        (score, ids), extra = self.pieces.lead(part, self.n)
        number = self.known[part] = len(self.parts)
        self.parts.append(part)
        self.score.append(score)
        self.extra.append(extra)
        self.again.append(0)
        self.ids.extend(ids)
        self.at.append(len(self.ids))
        return number

    def segment(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For each text its best segmentations: score and ids. An empty text has one, without ids."""
        if len(self.known) > self.remembered:
            self._forget()
        known, before = self.known, len(self.known)
        numbers = []
        for text in texts:
            parts = _PARTS.findall(" " + text) if text else []
            numbers.append(np.array([known[p] if p in known else self._number(p) for p in parts], np.int64))
        for own in numbers:
            np.frombuffer(self.again, np.uint8)[own[own < before]] = 1
        # Views, not copies: the arrays do not grow until all of these texts are done.
        score, extra, at, ids = (np.frombuffer(x, x.typecode) if x else np.array(x) for x in (self.score, self.extra, self.at, self.ids))
        for own in numbers:
            lengths = at[own + 1] - at[own]
            ends = np.cumsum(lengths)
            best = ids[np.arange(ends[-1]) + np.repeat(at[own] - ends + lengths, lengths)] if len(own) else np.zeros(0, np.int64)
            total = float(score[own].sum()) if len(own) else 0.0
            # Only the words whose second way costs least can differ among the n best.
            cheap = np.argsort(extra[own], kind="stable")[:self.n - 1] if len(own) <= 4 * self.n else np.argpartition(extra[own], self.n - 1)[:self.n - 1]
            ways: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
            others: dict[int, list[Way]] = {}
            for place in sorted(cheap.tolist()):
                word = int(own[place])
                if word not in self.changed:
                    self.changed[word] = self.pieces.ways(self.parts[word], self.n)
                other = others[place] = self.changed[word]
                ways = sorted(((cost + other[0][0] - way[0], (*swaps, (place, k)) if k else swaps) for cost, swaps in ways for k, way in enumerate(other)))[:self.n]
            result = []
            for cost, swaps in ways:
                parts, start = [], 0
                for place, k in swaps:
                    parts += [best[start:ends[place] - lengths[place]], np.array(others[place][k][1])]
                    start = ends[place]
                result.append((total - cost, np.concatenate([*parts, best[start:]]) if parts else best))
            yield result


def segmentations(docs: DataFrame, ranked: dict[str, tuple[int, int]], n: int = N_BEST, with_ids: bool = False) -> DataFrame:
    """The ``n`` best segmentations of every text.

    Returns doc_id, rank (from 1), n_pieces, score, ids_crc32 (of little-endian
    unsigned 32-bit ids) and, if asked for, the ids. Short texts may have fewer
    ways. NULL and empty texts have one, without pieces. Decoding any of them
    gives the text back exactly. Only doc_id and text are read.
    """
    names = ["doc_id", "rank", "n_pieces", "score", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), *[pa.list_(pa.int32())] * with_ids]

    shared = docs.sparkSession.sparkContext.broadcast({"ranked": ranked})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One for all tasks of a Python worker: it remembers the words that it has cut.
        if "segmenter" not in shared.value:
            shared.value["segmenter"] = Segmenter(Pieces(shared.value["ranked"]), n)
        segmenter = shared.value["segmenter"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                docs, texts = part.column("doc_id").to_pylist(), [t or "" for t in part.column("text").to_pylist()]
                rows = [(doc, k, len(ids), score, crc32(ids.astype("<u4").tobytes()), *[ids] * with_ids)
                        for doc, ways in zip(docs, segmenter.segment(texts), strict=True) for k, (score, ids) in enumerate(ways, 1)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    schema = "doc_id long, rank int, n_pieces long, score double, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def decoded(segmented: DataFrame, ranked: dict[str, tuple[int, int]]) -> DataFrame:
    """Read ``ids`` of ``segmentations`` back: the same rows with ``text`` in place of the ids."""
    shared = segmented.sparkSession.sparkContext.broadcast(ranked)
    others = [c for c in segmented.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = {FIRST_BYTE_ID + x: bytes([x]) for x in range(256)} | {i: p.replace(START, " ").encode() for p, (i, _) in shared.value.items()}
        pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        letters, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = part.column("ids")
                ids, counts = own.flatten().to_numpy(), pc.list_value_length(own).to_numpy()
                rows = np.concatenate([[0], np.cumsum(counts)])
                begin, size = begins[ids], sizes[ids]
                # A text has no space before its first word.
                first = rows[:-1][counts > 0]
                begin[first] += 1
                size[first] -= 1
                ends = np.concatenate([[0], np.cumsum(size)])
                data = letters[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends[rows].astype(np.int64)), pa.py_buffer(data))
                yield pa.record_batch([*(part.column(c) for c in others), texts.cast(pa.string())], [*others, "text"])

    return segmented.select(*others, "ids").mapInArrow(run, segmented.select(*others).schema.add("text", "string"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentations of all documents, with the vocabulary in the folder TOKENIZER_DIR.

    Each is read back from its ids; text_crc32 is the checksum of the text that they give.
    """
    ranked = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = segmentations(spark.read.parquet(f"{data_dir}/documents.parquet"), ranked, with_ids=True)
    return decoded(found, ranked).withColumn("text_crc32", F.crc32("text")).drop("text")
