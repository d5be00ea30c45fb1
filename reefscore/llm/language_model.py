"""Score texts by a word model with deleted interpolation.

Bigram, unigram and uniform estimates are mixed.  How far each is trusted depends on how often the
preceding word was seen: the mixture weights of every frequency bucket are learned by
expectation-maximisation on counts from which the predicted occurrence itself has been deleted.

The counts grow with the corpus, so no task holds them all.  Texts are read in chunks; a chunk asks
for the corpus-wide count of each of its distinct words and word pairs, the hash space is divided
into slices that add up and answer, and the answers return to the chunk.  A frequent word is asked
for once per chunk, so it weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks, mix, running_hash, span_hash, whole_runs, words
from reefscore.llm.language import held_out
from reefscore.sources.workspace import materialize

CHUNK = 4 << 20
SLICE_BYTES = 8 << 20
BUCKETS = 24
ROUNDS = 50
END = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each row closed by END, and where each row's tokens begin."""
    starts, ends, rows = words(data, bounds)
    hashed = span_hash(running_hash(data, lower=True), starts, ends)
    first = rows + np.arange(len(rows))
    found = np.full(first[-1], END, dtype=np.uint64)
    found[np.arange(len(hashed)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))] = hashed
    return found, first


def _keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of the words (odd) and pairs (even), and the places of both kinds in them."""
    before = np.concatenate(([END], found[:-1]))
    one = np.uint64(1)
    return np.unique(np.concatenate((found | one, mix(before * _ODD + found) & ~one)), return_inverse=True)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Chunks with an id that is the same each time the same rows are read in the same way."""
    for n, (rows, data, bounds) in enumerate(chunks(batches, size=CHUNK)):
        name = f"{TaskContext.get().partitionId()} {n} {rows.num_rows}".encode() + bounds.tobytes()
        yield int.from_bytes(blake2b(name, digest_size=8).digest(), "little", signed=True), rows, data, bounds


def _write_numbers(numbers: np.ndarray) -> bytes:
    """All highest bytes first, then all second ones, and so on.

    Of sorted keys and of counts the higher ones hardly change from number to number, so this compresses well.
    """
    return np.ascontiguousarray(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _read_numbers(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(">u8")[:, 0].astype(np.uint64)


def _asker(slices: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows, data, bounds in _numbered(batches):
            found, first = tokens(data, bounds)
            keys, place = _keys(found)
            train = np.repeat(rows.column("train").to_numpy(zero_copy_only=False), np.diff(first))
            counts = np.bincount(place, weights=np.tile(train, 2), minlength=len(keys)).astype(np.int32)
            piece = ((keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
            cuts = np.searchsorted(piece, np.arange(slices + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(slices, chunk)), pa.array(np.arange(slices), pa.int32()),
                 pa.array([_write_numbers(keys[i:j]) for i, j in zip(cuts, cuts[1:])]), pa.array([_write_numbers(counts[i:j]) for i, j in zip(cuts, cuts[1:])])],
                names=["chunk", "slice", "keys", "counts"],
            )

    return ask


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus-wide counts for every chunk's keys; ``n_words`` and ``n_tokens`` count once per slice."""
    for rows in whole_runs(batches, "slice"):
        slices = rows["slice"].to_numpy()
        for s in np.unique(slices):
            part = rows.filter(pa.array(slices == s))
            keys = [_read_numbers(x) for x in part["keys"].to_pylist()]
            known, place = np.unique(np.concatenate(keys), return_inverse=True)
            own = np.concatenate([_read_numbers(x) for x in part["counts"].to_pylist()])
            total = np.bincount(place, weights=own, minlength=len(known))
            single = (known & np.uint64(1)) == 1
            answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
            once = np.arange(len(keys)) == 0
            yield pa.RecordBatch.from_arrays(
                [part["chunk"].combine_chunks(), part["slice"].combine_chunks(), pa.array([_write_numbers(a) for a in answers]),
                 pa.array(once * int((single & (total > 0)).sum())), pa.array(once * int(total[single].sum()))],
                names=["chunk", "slice", "counts", "n_words", "n_tokens"],
            )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk as one row before its answers: ids, training flags, row lengths and bytes."""
    for chunk, rows, data, bounds in _numbered(batches):
        train = rows.column("train").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.array([-1], pa.int32()), pa.array([data.tobytes()]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([np.where(train, np.diff(bounds), -1 - np.diff(bounds))])],
            names=["chunk", "slice", "counts", "ids", "lengths"],
        )


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Chunks together with the counts of their tokens: ids, training flags, row starts, c(w), c(h, w), c(h)."""
    for rows in whole_runs(batches, "chunk"):
        cuts = [*np.flatnonzero(rows["slice"].to_numpy() == -1), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            part = rows.slice(start, end - start)
            lengths = np.array(part["lengths"][0].as_py(), dtype=np.int64)
            train = lengths >= 0
            bounds = np.concatenate(([0], np.cumsum(np.where(train, lengths, -1 - lengths))))
            found, first = tokens(np.frombuffer(part["counts"][0].as_py(), np.uint8), bounds)
            keys, place = _keys(found)
            counts = np.concatenate([_read_numbers(x) for x in part["counts"][1:].to_pylist()] or [[]]).astype(np.float64)
            if len(counts) != len(keys):
                raise RuntimeError("the documents were not read in the same chunks twice; their files changed meanwhile")
            word, pair = counts[place[: len(found)]], counts[place[len(found) :]]
            before = np.concatenate(([0], np.arange(len(found) - 1)))
            context = word[before]
            context[0] = word[first[1] - 1]
            yield part["ids"][0].as_py(), train, first, word, pair, context


def _estimates(word: np.ndarray, pair: np.ndarray, context: np.ndarray, total: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bigram and unigram maximum-likelihood estimates and the context's frequency bucket."""
    bucket = np.minimum(np.log2(context + 1).astype(int), BUCKETS - 1)
    return pair / np.maximum(context, 1), word / max(total, 1), bucket


def _cells(total: float):
    """Deleted estimates of the training tokens, counted in cells of a sixteenth of a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, train, first, word, pair, context in _met(batches):
            use = np.repeat(train, np.diff(first))
            two, one, bucket = _estimates(word[use] - 1, pair[use] - 1, context[use] - 1, total - 1)
            level = lambda p: np.where(p > 0, np.round(-16 * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)
            cell, n = np.unique((bucket << 40) | ((level(two) + 1) << 20) | (level(one) + 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    return count


def mixture(cells: np.ndarray, n: np.ndarray, uniform: float) -> np.ndarray:
    """Weights (bigram, unigram, uniform) of every bucket, by expectation-maximisation."""
    level = lambda x: np.where(x > 0, 2.0 ** (-(x - 1) / 16), 0.0)
    bucket = cells >> 40
    chance = np.stack((level((cells >> 20) & 0xFFFFF), level(cells & 0xFFFFF), np.full(len(cells), uniform)), axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[bucket] * chance
        share *= (n / share.sum(axis=1))[:, None]
        seen = np.stack([np.bincount(bucket, weights=share[:, k], minlength=BUCKETS) for k in range(3)], axis=1) + 0.01
        weights = seen / seen.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: F.Column) -> DataFrame:
    """log10 probability of every row's whole text, learned from the rows where ``train`` holds.

    ``docs`` has doc_id (integer) and text; words are compared with A-Z lowered.  ``base_score`` is
    the add-one unigram score over the same tokens, ``n_known`` the tokens seen in training.  A
    null or empty text has one token, its end.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(size // SLICE_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    asked = docs.mapInArrow(_asker(slices), "chunk long, slice int, keys binary, counts binary")
    answers = materialize(
        asked.repartition("slice").sortWithinPartitions("slice").mapInArrow(
            _answer, "chunk long, slice int, counts binary, n_words long, n_tokens long"
        ),
        "word-counts",
    )
    distinct, total = (x or 0 for x in answers.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    texts = docs.mapInArrow(_texts, "chunk long, slice int, counts binary, ids array<long>, lengths array<long>")
    every = texts.unionByName(answers.select("chunk", "slice", "counts"), allowMissingColumns=True)

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("chunk").sortWithinPartitions("chunk", "slice")

    cells = dealt(every).mapInArrow(_cells(total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    uniform = 1 / (distinct + 1)
    weights = mixture(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), uniform)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, first, word, pair, context in _met(batches):
            two, one, bucket = _estimates(word, pair, context, total)
            w = weights[bucket]
            chance = np.log10(w[:, 0] * two + w[:, 1] * one + w[:, 2] * uniform)
            base = np.log10((word + 1) / (total + distinct + 1))
            at = first[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.diff(first)), pa.array(np.add.reduceat((word > 0).astype(np.int64), at)),
                 pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(chance, at))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    found = dealt(every).mapInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document, one seventh of them held out from learning."""
    found = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out(7, 2))
    return found.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
