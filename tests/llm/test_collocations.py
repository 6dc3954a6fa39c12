"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from sluice.llm.collocations import collocations, compacted, phrase_counts

SCHEMA = "doc_id long, lang string, text string, n long, phrase string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows):
    f = {}
    for _, lang, text, *_ in rows:
        own = f.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return f


def expected(rows, least, top):
    out = []
    for lang, f in counted(rows).items():
        found = []
        longer = {p: a for p, a in f.items() if len(p) == 3 and a >= least}
        for p, a in f.items():
            if len(p) < 2 or a < least or any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in longer.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows():
    rng = random.Random(3)
    words = ["new", "York", "city", "É", "the", "of", "a", " ", "x" * 300]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)]
    texts += ["One line, that\tnever changes at all and goes on for long.\r\nEnd", "ha ha ha ha ha ha ha ha", ". ; !", "", None] * 6
    return [(i, ("en", "de", None, "und")[i % 4], t, i, "a") for i, t in enumerate(texts)]


def test_matches_plain_counting(spark):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA)
    for least, top in ((3, 1000), (10, 5)):
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == expected(data, least, top)


def test_paths_join_what_always_goes_on_the_same_way(spark):
    text = "this notice is printed below every single page of it"
    data = [(i, "en", t, 0, "") for i, t in enumerate([text] * 4 + ["every single day"])]
    paths = compacted(phrase_counts(spark.createDataFrame(data, SCHEMA), 2)).collect()
    assert sorted((" ".join(p.words), p.n) for p in paths) == [("every single page of it", 4), ("this notice is printed below every single", 4)]


def test_counts_beyond_64_bits_and_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    data = [(0, "en", "so much " * 30_000, 0, "")]
    assert sorted(map(tuple, collocations(spark.createDataFrame(data, SCHEMA)).collect())) == expected(data, 10, 2000)
