"""Count greedy word-piece tokens without building the pieces.

Words are cut by repeatedly taking the longest piece of the vocabulary. A trie
of the vocabulary has failure links: where no piece goes on with the next
letter, the link leads to the node for what is left after taking the longest
pieces, and how many were taken is known beforehand. Every letter is read once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the start of a word, in the vocabulary and before every word.
START = "▁"
_REMEMBERED_WORDS = 1_000_000


def vocabulary(path: str) -> dict[str, tuple[int, int]]:
    """Pieces of a SentencePiece model file: id and rank by frequency. Control
    and byte pieces are left out, and so are pieces with an inner word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {p: (i, rank) for rank, i in enumerate(ranked) if START not in (p := model.id_to_piece(i))[1:]}


class LongestMatch:
    """The automaton: by node, its children, its failure link (-1: none) and the pieces taken on the way."""

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for letter in piece:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][letter]
            whole[node] = True
        self.link, self.taken = [-1] * len(whole), [0] * len(whole)
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, node in self.children[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.link[node], self.taken[node] = 0, 1
                        continue
                    at, taken = self.link[parent], self.taken[parent]
                    while at >= 0 and letter not in self.children[at]:
                        taken += self.taken[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.taken[node] = self.children[at][letter], taken
            level = below

    def count(self, word: str) -> int:
        """Number of pieces of a word, 0 if the vocabulary can't cut it."""
        node, taken = 0, 0
        children, link = self.children, self.link
        for letter in START + word:
            while letter not in children[node]:
                taken += self.taken[node]
                node = link[node]
                if node < 0:
                    return 0
            node = children[node][letter]
        while node:
            taken += self.taken[node]
            node = link[node]
            if node < 0:
                return 0
        return taken


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Words and tokens of every text: doc_id, n_words, n_tokens, n_unknown.

    Words stand between white space. A word that the vocabulary can't cut is one
    unknown token, as is one that holds the mark for a word start. One row per
    row of ``docs``, of which only doc_id and text are read; NULL and empty
    texts have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LongestMatch(pieces)

        class Counts(dict):
            def __missing__(self, word: bytes) -> int:
                text = word.decode()
                n = self[word] = 0 if START in text else automaton.count(text)
                return n

        counts = Counts()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                own = list(map(counts.__getitem__, words))
                unknown = own.count(0)
                rows.append((len(words), sum(own) + unknown, unknown))
                if len(counts) > _REMEMBERED_WORDS:
                    counts.clear()
            yield pa.record_batch([batch.column("doc_id"), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3))],
                                  ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in the folder TOKENIZER_DIR."""
    pieces = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), list(pieces))
