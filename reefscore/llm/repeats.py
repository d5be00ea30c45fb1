"""Remove byte strings that an earlier document already has, found with suffix arrays.

A string of SPAN bytes is filed under the smallest hash among its shorter substrings, so equal
strings meet wherever they stand.  Neighbouring strings with the same smallest hash make one piece
of text.  Only hashes of pieces are dealt out at first: a piece that a smaller doc_id has too is a
copy, whatever stands around it.  What is left are pieces that share a hash with others but differ
from them, as at the edges of a quoted passage.  Their text goes to one task a hash, which sorts
its suffixes: equal strings are then neighbours, and the smallest doc_id among them keeps its copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks, running_hash, runs, span_hash, whole_runs
from reefscore.sources.workspace import discard, materialize

SPAN = 50
CORE = 20
#: Pieces are compared in this many parts, one after the other, so that less is on disk at a time.
PARTS = 2
#: Bytes of text under one hash that a single task sorts.  With more, as around a passage that very many
#: documents quote, every string is a piece of its own and filed under its own hash.
GROUP_BYTES = 1 << 21
#: Texts are hashed in chunks whose arrays stay in a processor's cache.
HASH_BYTES = 1 << 17

_RANGE = "doc_id long, start int, size int, mark int"


def sorted_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes ordered by their first ``depth`` bytes, and each suffix's rank.

    Suffixes that agree in all these bytes have the same rank.  Ranks by a few bytes are doubled: a
    suffix is placed by its own rank and that of the suffix which starts where its known bytes end.
    """
    n = len(data)
    codes = np.zeros(n + 7, dtype=np.uint64)
    codes[:n] = data
    codes[:n] += np.uint64(1)
    keys = np.zeros(n, dtype=np.uint64)
    known = min(7, depth)
    for k in range(known):
        keys <<= np.uint64(9)
        keys |= codes[k : k + n]
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        places = np.ones(n, dtype=np.uint64)
        np.cumsum(keys[1:] != keys[:-1], out=places[1:])
        places[1:] += np.uint64(1)
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = places
        if known >= depth or not n or places[-1] == n:
            return order, rank.astype(np.int64)
        step = min(known, depth - known)
        keys = rank << np.uint64(32)
        keys[: max(n - step, 0)] |= rank[step:]
        known += step


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    return sorted_suffixes(np.frombuffer(text, dtype=np.uint8), len(text))[0].tolist()


def _mark(hashes: np.ndarray) -> np.ndarray:
    """What a range of text is recognised by, since several rows may share a doc_id."""
    return hashes.astype(np.uint32).view(np.int32)


def _filed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, runs of strings with the same smallest hash: that hash, the piece's own, its start, end and row."""
    n = len(data) - SPAN + 1
    if n < 1:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none, none
    sums = running_hash(data)
    least = span_hash(sums, slice(0, len(data) - CORE + 1), slice(CORE, None))
    for step in (1, 2, 4, 8, SPAN - CORE - 15):
        least = np.minimum(least[:-step], least[step:])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:n] == row[SPAN - 1 :]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (row[1:n] != row[: n - 1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], n) - 1 + SPAN
    whole = inside[first]
    first, end = first[whole], end[whole]
    # 44 bits tell hashes apart well enough, as pieces are compared in full.
    return (least[first] >> np.uint64(20)).view(np.int64), span_hash(sums, first, end).view(np.int64), first, end, row[first]


def _pieces(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of all documents whose hash is in one of the PARTS."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches, size=HASH_BYTES):
            task, piece, start, end, row = _filed(data, bounds)
            own = np.flatnonzero(task % PARTS == part)
            start, end, row = start[own], end[own], row[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(task[own]), pa.array(piece[own]), pa.array((start - bounds[row]).astype(np.int32)),
                 pa.array((end - start).astype(np.int32)), rows.column("doc_id").take(pa.array(row))],
                names=["task", "piece", "start", "size", "doc_id"],
            )

    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that a smaller doc_id has (``copied``), and first ones that share their hash with others.

    Rows come sorted by task, piece and doc_id.  First pieces are held back until their task turns out
    to have another piece and another document; copies are passed on at once.
    """
    task = piece = None
    head = owner = 0
    pieces = docs = False
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        t, p, d = (batch.column(name).to_numpy() for name in ("task", "piece", "doc_id"))
        new_task = np.concatenate(([task is None or t[0] != task], t[1:] != t[:-1]))
        new_piece = new_task | np.concatenate(([piece is None or p[0] != piece], p[1:] != p[:-1]))
        at = np.arange(len(t))
        heads, owners = (
            np.where(since < 0, before, d[since])
            for since, before in ((np.maximum.accumulate(np.where(new, at, -1)), before) for new, before in ((new_task, head), (new_piece, owner)))
        )
        run = np.cumsum(new_task)
        several = np.zeros((2, run[-1] + 1), dtype=bool)
        several[:, 0] = pieces, docs
        several[0, run[new_piece & ~new_task]] = True
        several[1, run[d != heads]] = True
        mixed = several.all(axis=0)
        copied = d > owners
        marked = pa.RecordBatch.from_arrays(
            [batch.column("task"), batch.column("doc_id"), batch.column("start"), batch.column("size"), pa.array(_mark(p)), pa.array(copied)],
            names=["task", "doc_id", "start", "size", "mark", "copied"],
        )
        if not new_task[0] and mixed[0]:
            yield from held
        if run[-1] > 0 or mixed[0]:
            held = []
        yield marked.filter(pa.array(copied | mixed[run]))
        if not mixed[-1]:
            held.append(marked.filter(pa.array(~copied & (run == run[-1]))))
        task, piece, head, owner = t[-1], p[-1], heads[-1], owners[-1]
        pieces, docs = several[:, -1]


def _ranges(rows: pa.RecordBatch, column: str, sums: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Start, end and row of the ranges listed in ``column`` that are indeed in their row's text, and the list entries."""
    lists = rows.column(column)
    listed = lists.flatten()
    row = np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())
    start = bounds[row] + listed.field("start").to_numpy()
    end = start + listed.field("size").to_numpy()
    fits = np.flatnonzero(end <= bounds[row + 1])
    fits = fits[_mark(span_hash(sums, start[fits], end[fits])) == listed.field("mark").to_numpy()[fits]]
    return start[fits], end[fits], row[fits], listed.take(pa.array(fits))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the pieces listed as ``wanted``."""
    for rows, data, bounds in chunks(batches, size=HASH_BYTES):
        start, end, row, listed = _ranges(rows, "wanted", running_hash(data), bounds)
        yield pa.RecordBatch.from_arrays(
            [listed.field("task"), rows.column("doc_id").take(pa.array(row)), listed.field("start"),
             pa.array([data[i:j].tobytes() for i, j in zip(start.tolist(), end.tolist())], pa.binary())],
            names=["task", "doc_id", "start", "text"],
        )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the pieces listed as ``wanted``, as a piece of its own."""
    for rows, data, bounds in chunks(batches, size=HASH_BYTES):
        sums = running_hash(data)
        start, end, row, _ = _ranges(rows, "wanted", sums, bounds)
        count = end - start - SPAN + 1
        start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.repeat(row, count)
        hashes = pa.array(span_hash(sums, start, start + SPAN).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [hashes, hashes, pa.array((start - bounds[row]).astype(np.int32)), pa.array(np.full(len(row), SPAN, dtype=np.int32)),
             rows.column("doc_id").take(pa.array(row))],
            names=["task", "piece", "start", "size", "doc_id"],
        )


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of documents whose strings a smaller doc_id has, from the sorted suffixes of whole tasks."""
    for rows in whole_runs(batches, "task"):
        doc, start, texts = rows["doc_id"].to_numpy(), rows["start"].to_numpy(), rows["text"].to_pylist()
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        row = np.repeat(np.arange(len(rows)), np.diff(bounds))
        order, rank = sorted_suffixes(data, SPAN)
        order = order[order + SPAN <= bounds[row[order] + 1]]
        same = runs(rank[order])
        holder = doc[row[order]]
        owner = np.repeat(np.minimum.reduceat(holder, same), np.diff(np.append(same, len(order))))
        known = np.sort(order[owner < holder])
        # Strings that start next to each other are one range.
        first = runs(known - np.arange(len(known)))
        last = known[np.append(first[1:], len(known))[: len(first)] - 1]
        first = known[first]
        found = row[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[found]), pa.array((start[found] + first - bounds[found]).astype(np.int32)), pa.array((last + SPAN - first).astype(np.int32)),
             pa.array(_mark(span_hash(running_hash(data), first, last + SPAN)))],
            names=["doc_id", "start", "size", "mark"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches, size=HASH_BYTES):
        start, end, _, _ = _ranges(rows, "ranges", running_hash(data), bounds)
        depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        out = []
        for i, j in zip(bounds.tolist(), bounds[1:].tolist()):
            own = gone[i:j]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            kept = data[i:j][~own].tobytes()
            out.append((j - i, int(own.sum()), spans, sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def _compare(pieces: DataFrame) -> DataFrame:
    """What ``_compared`` tells about pieces (task, piece, start, size, doc_id)."""
    dealt = pieces.repartition("task").sortWithinPartitions("task", "piece", "doc_id")
    return dealt.mapInArrow(_compared, f"task long, {_RANGE}, copied boolean")


def _by_document(ranges: DataFrame, name: str, *columns: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct(*columns, "start", "size", "mark")).alias(name))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id: integer, text) without the bytes of strings that a smaller doc_id has.

    Returns the remaining bytes as ``kept`` with their digest and counts.  Strings never cross
    documents and are judged on the input.  A null text is empty; texts under SPAN bytes stay whole.
    Rows that share a doc_id are judged against the others alike; one with a null doc_id stays whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id IS NOT NULL")
    filed = "task long, piece long, start int, size int, doc_id long"
    parts = [materialize(_compare(named.mapInArrow(_pieces(part), filed)), "shared-pieces") for part in range(PARTS)]
    shared = reduce(DataFrame.union, parts)
    first = shared.where("NOT copied")
    crowded = materialize(first.groupBy("task").agg(F.sum("size").alias("size")).where(F.col("size") > GROUP_BYTES).select("task"), "crowded-hashes")
    # Only text that differs from others with its hash is moved, so each document is told which of its own does.
    texts = named.join(_by_document(first.join(crowded, "task", "left_anti"), "wanted", "task"), "doc_id")
    texts = texts.mapInArrow(_texts, "task long, doc_id long, start int, text binary")
    found = [materialize(texts.repartition("task").sortWithinPartitions("task").mapInArrow(_covered, _RANGE), "repeated-ranges")]
    if not crowded.isEmpty():
        strings = named.join(_by_document(first.join(crowded, "task", "left_semi"), "wanted"), "doc_id").mapInArrow(_strings, filed)
        found.append(materialize(_compare(strings).where("copied").select(found[0].columns), "repeated-strings"))
    ranges = reduce(DataFrame.union, found, shared.where("copied").select(found[0].columns))
    ranges = materialize(_by_document(ranges, "ranges"), "ranges-by-document")
    discard(*parts, crowded, *found)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, schema)


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts and digest after removing what earlier documents have."""
    return drop_repeats(spark.read.parquet(f"{tables}/documents.parquet")).drop("kept")
