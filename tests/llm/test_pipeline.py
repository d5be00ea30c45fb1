"""Pipeline stages return documents with their own columns, whatever these are called."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES


def test_columns_that_operators_also_use_come_through(spark):
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=5))
    # Made-up texts in two made-up languages; the last one has no letter.
    rows = [(i, " ".join(word("abcdef" if i % 2 else "uvwxyz") for _ in range(40)), "left" if i % 2 else "right", i, f"r{i}", None) for i in range(40)]
    rows.append((40, "123 456", "left", 40, "r40", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, removed string, n_lines string")
    for _, stage in STAGES[:2]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns
        assert sorted(tuple(r) for r in docs.collect()) == rows[:40]
