"""Encode texts to byte-level BPE token ids and decode them again.

Every task works through its texts with a DuckDB of its own.  Words start as single-byte tokens; a
recursive query joins the tokens at neighbouring positions with the merge table and contracts each word's
leftmost pair of minimum rank, until no word has a pair left to merge.  Decoding joins ids with the
vocabulary and aggregates their bytes in order of position.

A Python worker encodes a word once, however often it occurs.  Time grows with the square of a single
word's length, memory in proportion to it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The vocabulary's split into words that merges never cross.
SPLIT = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TEXT_BYTES = 1 << 20
#: Words encoded by one query, tokens decoded by one, and words whose ids a Python worker remembers.
WORDS, TOKENS, REMEMBERED = 1 << 14, 1 << 17, 1 << 19

MERGES = """
CREATE TABLE merges AS
SELECT a.id::BIGINT << 32 | b.id AS pair, whole.id AS merged
FROM (SELECT id, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS a ON a.bytes = left(whole.bytes, cut)
JOIN vocabulary AS b ON b.bytes = substr(whole.bytes, cut + 1)
"""

# A pair's rank is the id of the token it merges to; rank and position share a number, so the least is the leftmost.
ENCODE = """
WITH RECURSIVE state(word, ids) USING KEY (word) AS (
  SELECT word, list(id ORDER BY position) FROM single_bytes GROUP BY word
  UNION
  (WITH pairs AS (
     SELECT word, position, ids[position]::BIGINT << 32 | ids[position + 1] AS pair
     FROM (SELECT word, ids, unnest(range(1, len(ids))) AS position FROM state)
   ),
   chosen AS (
     SELECT word, min(merged::BIGINT << 32 | position) AS least FROM pairs JOIN merges USING (pair) GROUP BY word
   )
   SELECT word, ids[:(least & 4294967295) - 1] || [(least >> 32)::INTEGER] || ids[(least & 4294967295) + 2:]
   FROM state JOIN chosen USING (word))
)
SELECT ids FROM state ORDER BY word
"""

DECODE = """
SELECT row, unhex(string_agg(bytes, '')) AS part
FROM (SELECT row, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY position)
GROUP BY row
"""


@cache
def _database(path: str) -> tuple[duckdb.DuckDBPyConnection, np.ndarray, dict[str, bytes]]:
    """A database with the vocabulary (bytes as hexadecimal) and its merges, the id of every single byte, known words."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
    loaded = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [token.hex().upper() for token in ranks]})
    db.register("loaded", loaded)
    db.execute("CREATE TABLE vocabulary AS SELECT * FROM loaded")
    db.execute(MERGES)
    return db, np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32), {}


def _path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_words(words: list[str], path: str) -> list[bytes]:
    """Token ids of each word, as 32-bit numbers."""
    db, single, _ = _database(path)
    raw = [word.encode() for word in words]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    sizes = np.array([len(r) for r in raw])
    word = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
    position = np.arange(len(data), dtype=np.int32)
    db.register("single_bytes", pa.table({"word": word, "position": position, "id": single[data]}))
    lists = db.sql(ENCODE).to_arrow_table()["ids"].combine_chunks()
    ids, cuts = lists.flatten().to_numpy().astype(np.int32).tobytes(), np.cumsum([0, *lists.value_lengths().to_pylist()]) * 4
    return [ids[i:j] for i, j in zip(cuts.tolist(), cuts[1:].tolist())]


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it, as ``ids`` (array of int).

    A null or empty text has no ids.  Special tokens are not known: their strings are ordinary text.
    All other columns stay as they are, one of the name ``ids`` excepted, which is replaced; repeated rows
    are encoded each.  ``tokenizer_dir`` holds the vocabulary on every executor and defaults to
    ``TOKENIZER_DIR`` there.
    """
    docs = docs.drop("ids")
    others = [c for c in docs.columns if c != "text"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = _path(tokenizer_dir)
        known = _database(path)[2]
        for rows, _, _ in chunks(batches, size=TEXT_BYTES):
            texts = [SPLIT.findall(text or "") for text in rows.column("text").to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = sorted({word for text in texts for word in text} - known.keys(), key=len)
            for i in range(0, len(new), WORDS):
                known.update(zip(new[i : i + WORDS], encode_words(new[i : i + WORDS], path)))
            ids = [b"".join(map(known.__getitem__, text)) for text in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*map(rows.column, others), lists], names=[*others, "ids"])

    schema = docs.select(*others, F.array().cast("array<int>").alias("ids")).schema
    return docs.mapInArrow(encoded, schema)


def decode(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` with the bytes that ``ids`` stand for added as ``decoded``.

    Null or empty ids give no bytes; an id outside the vocabulary is an error.  A column named
    ``decoded`` is replaced.
    """
    tokens = tokens.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db, _, _ = _database(_path(tokenizer_dir))
        for batch in batches:
            lists = batch.column("ids")
            ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
            row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            parts: list[list[bytes]] = [[] for _ in sizes]
            for i in range(0, len(ids), TOKENS):
                part = slice(i, i + TOKENS)
                db.register("tokens", pa.table({"row": row[part], "id": ids[part], "position": np.arange(len(ids[part]), dtype=np.int32)}))
                for at, piece in db.sql(DECODE).fetchall():
                    parts[at].append(piece)
            whole = pa.array([b"".join(p) for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, whole], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(decoded, tokens.withColumn("decoded", F.lit(b"")).schema)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count, the digest of its ids and that of the text decoded from them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode(encode(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
