"""Texts of an Arrow column as one byte array, with words and hashes found by numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return. UTF-8 never uses those bytes inside a character, so byte
positions of words are character boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text handled at once; the arrays made for them take about 60 times as much.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that each has about SLICE_BYTES of text in ``column``.

    A single longer text stays whole, in a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            part = batch.slice(at, to - at)
            yield part, Texts.of(part.column(column))
            at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different numbers in order. For millions of them, sorting takes a tenth of the time of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class Spans:
    """Hashes of any spans of a sequence of numbers, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, _U)
        np.cumsum((values.astype(_U) + _U(1)) * powers(_BASE, len(values)), out=self._sums[1:])
        self._inverse = powers(_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of values[start:end]; equal spans have equal hashes wherever they stand."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(_U))

    def hashes_without(self, starts: np.ndarray, ends: np.ndarray, out: np.ndarray) -> np.ndarray:
        """The same for values[start:end] with the value at ``out`` deleted."""
        rest = (self._sums[ends] - self._sums[out + 1]) * _U(_INVERSE)
        return mixed((self._sums[out] - self._sums[starts] + rest) * self._inverse[starts] + (ends - starts - 1).astype(_U))


@dataclass
class Texts:
    """Bytes of several texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Texts:
        column = pc.fill_null(column, "").cast(pa.large_string())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return Texts(data[at[0]:at[-1]], at - at[0])

    def lowered(self) -> Texts:
        """The same with A to Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word, and the byte behind it."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~SPACE[self.data]
        opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        # Words end where their text ends.
        inner = distinct(self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))])
        opens[inner] |= solid[1:-1][inner]
        closes[inner - 1] |= solid[1:-1][inner - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Where each text's words start in ``words``, and their number at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _spans(self) -> Spans:
        return Spans(self.data)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
        return self._spans.hashes(starts, ends)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (before the line break) and text index of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(self.offsets) - 1), np.searchsorted(self.offsets, breaks, "right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        last = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
        ends = np.append(starts[1:] - 1, 0) if len(text) else starts
        return starts, np.where(last, self.offsets[text + 1], ends), text


def shingled(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words, given the words' hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, _U)
    for k in range(size):
        out = (out * _U(_BASE)) + words[k:k + n]
    return mixed(out)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for every i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
