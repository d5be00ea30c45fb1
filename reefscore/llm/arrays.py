"""Whole texts as numpy arrays inside Spark tasks: bounded chunks, word spans and hashes.

Tasks read Arrow batches in chunks of a few megabytes, so memory follows the longest single
document and never the size of a partition.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 60_000
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``size`` bytes of text.

    Yields the rows, their text as one byte array and the row boundaries in it.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
            last = min(last, len(texts), first + CHUNK_ROWS)
            part = bounds[first : last + 1]
            yield batch.slice(first, last - first), data[part[0] : part[-1]], part - part[0]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def running_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any byte span."""
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= _powers_to(len(data) + 1)[0][: len(data)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def words(data: np.ndarray, bounds: np.ndarray, blanks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word spans (runs of bytes other than ``blanks``) and the first word of each row.

    Returns starts, ends and an array with one entry more than rows: words of row i are
    ``rows[i]`` to ``rows[i + 1]``.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~blanks[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    edge[begins] = inside[begins]
    starts = np.flatnonzero(edge)
    stop = np.zeros(len(data) + 1, dtype=bool)
    stop[1:] = inside[:-1] & ~inside[1:]
    cut = bounds[1:][bounds[1:] > 0]
    stop[cut] = inside[cut - 1]
    return starts, np.flatnonzero(stop), np.searchsorted(starts, bounds)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    if not len(keys):
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``key`` values is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if first:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over arrays: the roots after each a[i] has been joined to b[i], smallest index first."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]
