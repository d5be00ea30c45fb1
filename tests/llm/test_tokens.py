"""Byte-level BPE against the tiktoken library, and the round trip back to the text."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from reefscore.llm import tokens
from reefscore.llm.tokens import decode, encode

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library, monkeypatch):
    monkeypatch.setattr(tokens, "TOKENS", 100)
    rng = random.Random(3)
    alphabet = "aabcdeetnoist  \n\t'sl12,.!é漢字😀  \x1c\x00"
    texts = [None, "", " ", "it's  they'll\n\n  go <|endoftext|>", "x" * 700, "".join(rng.choices("abcdefgh", k=900))]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(150)]
    table = spark.createDataFrame([(i, t, "extra", "extra") for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, ids string, decoded string")
    rows = {r.doc_id: r for r in decode(encode(table)).collect()}
    for i, text in enumerate([*texts, texts[3]]):
        assert rows[i].ids == library.encode_ordinary(text or "") and bytes(rows[i].decoded) == (text or "").encode()
    assert decode(encode(table.where("false"))).count() == 0


def test_missing_ids_decode_to_nothing(spark):
    assert [bytes(r.decoded) for r in decode(spark.createDataFrame([(None,), ([],)], "ids array<int>")).collect()] == [b"", b""]
