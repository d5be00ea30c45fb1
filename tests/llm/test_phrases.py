"""Phrase mining against plain counting, and the filter's round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reefscore.llm import phrases
from reefscore.llm.phrases import collocations, permute, read_filter, restore, tally, write_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        known = [p for p, a in f.items() if a >= least and len(p) > 1]
        inner = {p[i:j] for p in known for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p in known:
            if p not in inner:
                score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_filter_loses_nothing():
    rng = np.random.default_rng(4)
    for bits in (16, 34, 62):
        phrase = tuple(rng.integers(0, 1 << bits, 5000, dtype=np.uint64) >> np.uint64(rng.integers(0, bits - 3)) for _ in range(2))
        moved = permute(phrase, bits)
        assert all((x < 1 << bits).all() for x in moved) and all((a == b).all() for a, b in zip(restore(moved, bits), phrase))
        counters = tally(*moved, rng.integers(1, 400, 5000) ** 4)
        assert all((a == b).all() for a, b in zip(read_filter(write_filter(*counters, bits), bits), counters))


@pytest.mark.parametrize("small", [False, True])
def test_collocations(spark, monkeypatch, small):
    if small:
        for name, size in (("CHUNK", 500), ("HELD", 100)):
            monkeypatch.setattr(phrases, name, size)
    rng = random.Random(7)
    words = ["New", "york", "city", "é", "the", "of", "a\x00b", "x"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))).replace("x", "new york  city") + rng.choice(["", ".", "\n end, of"]), rng.choice(["en", None]), "n") for _ in range(200)]
    rows += [(None, "en", "n"), ("", "fr", "n"), ("ha " * 3000, "long", "n"), (rows[0][0], rows[0][1], "n")]
    table = spark.createDataFrame(rows, "text string, lang string, words string").repartition(3)
    assert sorted(tuple(r) for r in collocations(table, least=5, top=15).collect()) == expected(rows, 5, 15)
    assert collocations(table.where("false")).count() == 0
