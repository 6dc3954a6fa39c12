"""Language-model data operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import functools
import itertools
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import (
    chat, line_dedup, neighbours, packing, quality, segmentation, simhash, substring_dedup, suffix_lm, text_arrays, token_counts)

SCHEMA = "doc_id long, text string, hash string, n int"
WORDS = [a + b for a, b in itertools.product(("ka", "lo", "mi", "tu", "ré", "so", "An", "de"), repeat=2)]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    return [None, "", " \t\n ", "one", "x" * 50_000, base, base, " ".join(edited), prose(2, 40) + "\n" + base + "\n" + prose(3, 30),
            "a b " * 200, prose(4, 3000), "### | %% " * 30, "ein\u2581Wort \\ </turn>\n\n zwei  "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "h", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_rule_statistics(docs, texts, empty):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.split()]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = {r[0]: tuple(r)[1:6] for r in quality.rule_statistics(docs).collect()}
    assert got == {i: counts(t or "") for i, t in enumerate(texts)}
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality.judged(docs, labels).count() == len(texts)
    assert quality.judged(empty, labels).count() == 0


def test_fingerprints_and_groups(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert simhash.near_duplicates(empty).count() == 0
    codes = np.unique(np.random.default_rng(2).integers(0, 4096, 700).astype(np.uint64) << np.uint64(30))
    found = simhash.fingerprint_links(spark.createDataFrame([(int(c),) for c in codes], "bits long")).collect()
    at = {int(c): i for i, c in enumerate(codes)}
    near = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2)
    got = simhash.spanning_roots(len(codes), iter([(np.array([at[x.a] for x in found]), np.array([at[x.b] for x in found]))]))
    assert (got == simhash.spanning_roots(len(codes), iter([near]))).all()


def test_repeated_lines(docs, empty):
    rows = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in line_dedup.repeated_lines(docs).collect()}
    assert rows == {(6, 0): (5, 0), (7, 0): (5, 0), (8, 1): (5, 0)}
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert {6, 7}.isdisjoint(kept) and kept[8].count("\n") == 1 and kept[0] is None
    assert line_dedup.repeated_lines(empty).count() == 0


def test_repeated_short_lines(spark):
    rows = spark.createDataFrame([
        (1, "All rights reserved.\nthe shop opens at nine\n\nyes"), (2, "All rights  reserved.\nthe shop opens at ten\n\nno"),
        (3, "All rights waived.\nyes\nnow the shop opens at nine")], "doc_id long, text string")
    found = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in line_dedup.repeated_lines(rows).collect()}
    assert found == {(2, 0): (1, 0), (2, 1): (1, 1), (3, 1): (1, 3), (3, 2): (1, 1)}


def test_shared_passages(spark, docs, empty):
    passage = prose(50, 55)
    both = spark.createDataFrame([(100 + i, f"{prose(60 + i, 80)} {passage} {prose(70 + i, 80)}", "h", 0) for i in range(3)], SCHEMA)
    rows = substring_dedup.shared_passages(docs.unionByName(both)).collect()
    assert {r.doc_id: r.kept_doc_ids for r in rows if r.doc_id >= 100} == {101: [100], 102: [100]}
    assert {r.doc_id for r in rows if r.doc_id < 100} == {6, 7, 8}
    assert substring_dedup.without_shared_passages(empty).count() == 0


def test_similar_paragraphs_are_all_joined(spark):
    # Many different lines hold one phrase; a few pairs among them differ in their last word only.
    phrase, rng = prose(80, 6), random.Random(5)
    lines = [f"{prose(1000 + i, rng.randint(1, 3))} {phrase} {prose(3000 + i, rng.randint(2, 4))}" for i in range(400)]
    lines += [f"{x} {prose(5000 + i, 1)}" for i, x in enumerate(lines[::7])]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    texts = substring_dedup.Texts.of(pa.array(lines))
    a, b, _ = substring_dedup.paragraphs(texts)
    spans = texts.data.tobytes()
    found = sorted({tuple(spans[texts.words[0][x]:texts.words[1][y - 1]].split()) for x, y in zip(a, b, strict=True)})
    sets = [{w[i:i + 5] for i in range(len(w) - 4)} for w in found]
    near = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    links = substring_dedup.similar(substring_dedup.document_paragraphs(rows, True)).collect()
    hashes = substring_dedup.Texts.of(pa.array([b" ".join(w).decode() for w in found]))
    at = hashes.word_offsets
    place = {int(h): i for i, h in enumerate(substring_dedup.Spans(hashes.word_hashes).hashes(at[:-1], at[1:]).view(np.int64))}

    def roots(pairs):
        return simhash.spanning_roots(len(found), iter([tuple(np.array(pairs, int).reshape(-1, 2).T)])).tolist()

    assert len(near) > 20 and roots([(place[x.a], place[x.b]) for x in links]) == roots(near)


def test_edited_paragraphs_are_removed_whole(spark):
    # Every second document repeats the paragraph before it with one or two words changed.
    rng, rows, edited = random.Random(8), [], {}
    for i in range(0, 600, 2):
        words = prose(20_000 + i, rng.randint(60, 110)).split()
        other = list(words)
        for at in rng.sample(range(len(words)), 1 if len(words) < 100 else 2):
            other[at] = "changed"
        rows += [(i, f"{prose(30_000 + i, 30)}\n{' '.join(words)}"), (i + 1, f"{' '.join(other)}\n{prose(40_000 + i, 30)}")]
        shingles = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (words, other)]
        if len(shingles[0] & shingles[1]) >= 0.8 * len(shingles[0] | shingles[1]):
            edited[i + 1] = len(" ".join(other).encode())
    found = {(r.doc_id, r.start, r.stop): r for r in substring_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    whole = [i for i, size in edited.items() if (i, 0, size) in found and found[i, 0, size].kept_doc_ids == [i - 1]]
    assert len(edited) > 250 and len(whole) >= 0.98 * len(edited)
    texts = dict(rows)
    assert all(found[i, 0, edited[i]].n_words == len(texts[i].split("\n")[0].split()) for i in whole)
    assert all(r.doc_id % 2 for r in found.values())


def test_passages_in_short_lines(spark):
    words = prose(90, 60).split()
    verse = "\n".join(" ".join(words[i:i + 4]) for i in range(0, 60, 4))
    rows = spark.createDataFrame([(i, f"{prose(91 + i, 30)}\n\n{verse}\n{prose(95 + i, 30)}") for i in range(3)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.kept_doc_ids) for r in substring_dedup.shared_passages(rows).collect()}
    assert found == {1: (60, [0]), 2: (60, [0])}
    assert all(verse[:20] not in r.text for r in substring_dedup.without_shared_passages(rows).where("doc_id > 0").collect())


def test_packing_round_trip(docs, texts, empty, folder):
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = packing.packed(docs, ranks, with_ids=True).collect()
    encoder, ids, places = packing.byte_bpe(ranks), {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: encoder.decode(x[:-1]) for i, x in ids.items()} == {i: t or "" for i, t in enumerate(texts)}
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.packed(empty, ranks).count() == 0


def test_tokenizer_files_agree(texts, folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = packing.byte_bpe(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = [*filter(None, texts), "one <|endoftext|> two<|endoftext|>", "<|endoftext"]
    assert all(plain.encode(t, add_special_tokens=False).ids == ranks.encode(t, allowed_special="all") for t in texts)


def test_suffix_tree_scores(docs, texts, empty):
    rows = {r.doc_id: r for r in suffix_lm.scored(docs, docs).collect()}
    seen = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b"\n"])
    room = seen.total() + 0.5 * (len(seen) + 1)
    for i, text in enumerate(texts):
        words = [*(text or "").encode().lower().split(), b"\n"]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), len(words))
        assert rows[i].base_score == pytest.approx(sum(np.log10((seen[w] + 0.5) / room) for w in words))
    assert suffix_lm.scored(docs, empty).where("score IS NULL").count() == len(texts)


def test_suffix_tree_matches_naive_contexts(docs, texts, monkeypatch):
    """Scores of seen and unseen texts, dealt into several chunks, against contexts counted one by one."""
    monkeypatch.setattr(suffix_lm, "CHUNK_BYTES", 3000)
    lead = b"\n" * suffix_lm.DEPTH
    letters = [lead + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    after = {}
    for i, text in enumerate(letters):
        for at in range(suffix_lm.DEPTH, len(text) if i % 2 == 0 else 0):
            for length in range(suffix_lm.DEPTH + 1):
                after.setdefault(text[at - length:at], Counter())[text[at]] += 1

    @functools.cache
    def chance(context: bytes, letter: int) -> float:
        seen = after.get(context, Counter())
        if not context:
            return (seen[letter] + 0.5) / (seen.total() + 128)
        shorter = chance(context[1:], letter)
        gain = sum(n * np.log(n / seen.total() / chance(context[1:], x)) for x, n in seen.items())
        return (seen[letter] + len(seen) * shorter) / (seen.total() + len(seen)) if gain >= suffix_lm.MIN_GAIN else shorter

    assert sum(chance(b"", x) for x in range(256)) == pytest.approx(1)
    rows = {r.doc_id: r.score for r in suffix_lm.scored(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(letters):
        expected = sum(np.log10(chance(text[at - suffix_lm.DEPTH:at], text[at])) for at in range(suffix_lm.DEPTH, len(text)))
        assert rows[i] == pytest.approx(expected, rel=1e-9), i


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors[700:900] = vectors[700]
    # Rows that take no part: NULL, zero, a NULL and a non-finite component.
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for q, got in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        hits += len(set(best) & set(got))
    assert sorted(found) == list(range(0, 1500, 50)) and hits >= 0.9 * 10 * len(found)


def test_token_counts(docs, texts, folder):
    pieces = token_counts.vocabulary(os.path.join(folder, "piece_bpe_32k.model"))

    def greedy(word):
        text, n = token_counts.START + word, 0
        while text:
            size = next((k for k in range(min(len(text), 40), 0, -1) if text[:k] in pieces), 0)
            if not size or token_counts.START in word:
                return 1
            text, n = text[size:], n + 1
        return n

    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, list(pieces)).collect()}
    assert got == {i: sum(map(greedy, (t or "").split())) for i, t in enumerate(texts)}


def test_segmentations(docs, texts, folder):
    pieces = token_counts.vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    scored = segmentation.Pieces(pieces)
    rows = segmentation.segmentations(docs, pieces, 3, with_ids=True).collect()
    assert all(scored.decode(r.ids) == (texts[r.doc_id] or "") for r in rows)
    first, second, third = (w[0] for w in next(segmentation.Segmenter(scored, 3).segment(["the cat of"])))
    sums = sorted((sum(w[0] for w in ways) for ways in itertools.product(*(scored.ways(p, 3) for p in (" the", " cat", " of")))), reverse=True)
    assert [first, second, third] == pytest.approx(sums[:3])


def test_segmentations_are_read_back_as_a_table(spark, docs, texts, folder, tmp_path, monkeypatch):
    pieces = token_counts.vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    segmented = segmentation.segmentations(docs, pieces, 3, with_ids=True)
    rows = segmentation.decoded(segmented, pieces).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and all(r.text == (texts[r.doc_id] or "") for r in rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setenv("TOKENIZER_DIR", folder)
    found = segmentation.document_segmentations(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.text_crc32 == crc32((texts[r.doc_id] or "").encode()) for r in found)


def test_chat_windows_read_back(spark, folder):
    # Made up for the test: turns that hold the marks of the template.
    turns = [("system", "be <turn kind>"), *(("user" if k % 2 else "assistant", f"\\</turn> {prose(k, 90)}") for k in range(40)), (None, None)]
    rows = spark.createDataFrame([(5, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(rows, os.path.join(folder, "byte_bpe_50k.tiktoken"), 1024, 256).orderBy("window").collect()
    assert len(windows) > 3 and all(w.n_tokens <= 1024 and chat.turns_of(w.text)[0] == turns[0] for w in windows)
    assert [t for w in windows for t in chat.turns_of(w.text[w.new_from:])] == [(r or "", t or "") for r, t in turns]
    learned = [chat.unescaped(w.text[s.start:s.stop]) for w in windows for s in w.loss]
    assert learned == [t for r, t in turns if r == "assistant"]


def test_chat_history_after_long_system_turn(spark, folder):
    # Made up for the test: short questions and answers after system turns of several lengths.
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    encoder = packing.byte_bpe(ranks)
    talks = {n: [("system", prose(n, n)), *(("assistant" if k % 2 else "user", prose(100 + k, 6)) for k in range(30))] for n in (5, 120, 160, 400)}
    rows = spark.createDataFrame([(n, i, r, t) for n, own in talks.items() for i, (r, t) in enumerate(own)], "conv_id long, turn long, role string, text string")
    for w in chat.chat_windows(rows, ranks, 1024, 256).collect():
        turns = talks[w.conv_id]
        size = [len(encoder.encode_ordinary(chat.formatted_turn(*x))) for x in turns]
        first = turns.index(chat.turns_of(w.text[w.new_from:])[0])
        expected = [x for i, x in enumerate(turns[:first]) if i == 0 or sum(size[i:first]) <= 256]
        assert chat.turns_of(w.text[:w.new_from]) == expected
        assert w.n_tokens <= max(1024, size[0] + 256 + 64 + max(size[1:]))


def test_first_cut_of_a_word_is_the_best_of_all(folder):
    pieces = segmentation.Pieces(token_counts.vocabulary(os.path.join(folder, "piece_bpe_32k.model")))
    rng = random.Random(3)
    parts = ["".join(rng.choices("abeint▁é漢", k=rng.randrange(1, 12))) for _ in range(2000)]
    for part in [*parts, *(" " + p for p in parts), " abab", "aaaaaa", " ", "\n"]:
        ways = pieces.ways(part, 3)
        best, ahead = pieces.lead(part, 3)
        assert best == ways[0]
        assert ahead == pytest.approx(ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf, abs=1e-12)


def test_distinct_numbers():
    for values in ([], [3], [5, 1, 5, 2**64 - 1, 1]):
        values = np.array(values, np.uint64)
        assert np.array_equal(text_arrays.distinct(values), np.unique(values))


def test_segmenter_forgets_rare_words_only(folder):
    pieces = segmentation.Pieces(token_counts.vocabulary(os.path.join(folder, "piece_bpe_32k.model")))
    small, large = segmentation.Segmenter(pieces, 3, remembered=60), segmentation.Segmenter(pieces, 3)
    for k in range(40):
        texts = [f"the common words of {k}x{i} texts {i * 7919 + k}" for i in range(5)] + [""]
        ours, theirs = ([[(round(score, 9), ids.tolist()) for score, ids in ways] for ways in s.segment(texts)] for s in (small, large))
        assert ours == theirs
        assert len(small.known) <= 60 + 20
        assert k == 0 or " common" in small.known
    assert len(large.known) > 200
