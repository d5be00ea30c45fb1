"""Remove lines that repeat across the corpus, word for word or nearly so.

Lines are compared by the Jaccard similarity of their character shingles.  Min-hash signatures cut
into bands find candidates, whole signatures rule out lines that met in a band by chance, whole
shingle sets confirm the rest, and a distributed union-find joins them into groups.  Of each group only the first line stays: the one with the smallest document and
line number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reefscore.llm.arrays import SPACES, chunks, mix, running_hash, runs, span_hash, whole_runs
from reefscore.llm.components import components
from reefscore.llm.similarity import BLOCK, BUCKET, SIMILARITY, in_blocks, likely_links
from reefscore.sources.workspace import discard, materialize

CHARS = 7
#: Bands and rows: lines of similarity 0.8 meet in a band with 99.98 %.  Sketches have 64 values, for which the
#: limit of ``likely_links`` is set.
BANDS, ROWS = 16, 4
#: Bands are dealt out in lists, one for each of this many remainders, as a row for every band costs far more.
DEALS = 4096
#: Lines are hashed in chunks whose arrays stay in a processor's cache.
HASH_BYTES = 1 << 17
_ODD = np.random.default_rng(11).integers(0, 1 << 31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = np.random.default_rng(13).integers(0, 1 << 31, CHARS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number in its row of every line that holds a word."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((bounds[1:], breaks)), kind="stable")
    per_row = 1 + np.diff(np.searchsorted(breaks, bounds))
    row = np.repeat(np.arange(len(per_row)), per_row)
    number = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    inked = np.concatenate(([0], np.cumsum(~SPACES[data])))
    worded = inked[ends] > inked[starts]
    return starts[worded], ends[worded], row[worded], number[worded]


def shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hash of the CHARS characters from each character on, and from where to where each span's shingles lie.

    A span with fewer characters has one shingle of them all.  Spans are not empty and do not overlap.
    """
    codes = data.astype(np.uint32)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    if len(chars) < len(data):
        width = np.diff(np.append(chars, len(data)))
        for k in range(1, 4):
            longer = chars[width > k]
            codes[longer] |= codes[longer + k] << np.uint32(8 * k)
        codes = codes[chars]
        starts, ends = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    grams = np.zeros(len(codes) + 1, dtype=np.uint32)
    for k in range(CHARS):
        part = codes[k:] * _PLACES[k]
        grams[: len(part)] += part
    for k in range(1, CHARS):
        short = starts[(ends - starts <= k) & (starts + k < len(codes))]
        grams[short] -= codes[short + k] * _PLACES[k]
    grams ^= grams >> np.uint32(16)
    grams *= np.uint32(0x85EBCA6B)
    grams ^= grams >> np.uint32(13)
    return grams, starts, np.maximum(ends - CHARS + 1, starts + 1)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches, size=HASH_BYTES):
        starts, ends, row, number = line_spans(data, bounds)
        hashed = span_hash(running_hash(data), starts, ends).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(hashed)], names=["doc_id", "number", "line"]
        )


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The min-hash sketch and the band keys of every distinct line of a chunk."""
    for _, data, bounds in chunks(batches, size=HASH_BYTES):
        starts, ends, _, _ = line_spans(data, bounds)
        if not len(starts):
            continue
        hashed = span_hash(running_hash(data), starts, ends)
        own = np.sort(np.unique(hashed, return_index=True)[1])
        grams, first, last = shingles(data, starts[own], ends[own])
        cuts = np.stack((first, last), axis=1).reshape(-1)
        least, hashes = np.empty((len(own), BANDS * ROWS), dtype=np.uint64), np.empty_like(grams)
        for k, (x, y) in enumerate(_ODD.T):
            np.multiply(np.bitwise_xor(grams, x, out=hashes), y, out=hashes)
            least[:, k] = np.minimum.reduceat(hashes, cuts)[::2]
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(own), 1))
        for k in range(ROWS):
            keys = mix(keys + least[:, k::ROWS])
        sketch = pa.array((mix(least) & np.uint64(255)).astype(np.uint8).reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashed[own].view(np.int64)),
             pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), len(own), [None, sketch.buffers()[1]]).cast(pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))],
            names=["line", "sketch", "bands"],
        )


def _dealt_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bands of many lines as lists of (band, line), by the band's remainder."""
    for rows in batches:
        bands = rows.column("bands").flatten().to_numpy()
        pairs = np.stack((bands, np.repeat(rows.column("line").to_numpy(), BANDS)), axis=1)
        deal = (bands % DEALS).astype(np.uint16)
        pairs = pairs[np.argsort(deal, kind="stable")]
        deals, count = np.unique(deal, return_counts=True)
        cuts = np.concatenate(([0], np.cumsum(count))) * pairs.itemsize * 2
        lists = pa.Array.from_buffers(pa.binary(), len(deals), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(pairs)])
        yield pa.RecordBatch.from_arrays([pa.array(deals.astype(np.int32)), lists], names=["deal", "pairs"])


def _shared_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line once for every band that it shares with other lines, and how many lines have that band."""
    for rows in whole_runs(batches, "deal"):
        pairs = np.frombuffer(b"".join(rows["pairs"].to_pylist()), dtype=np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0])
        band = pairs[order, 0]
        again = np.zeros(len(band), dtype=bool)
        again[1:] = band[1:] == band[:-1]
        again[:-1] |= again[1:]
        # Most bands occur once, so only the rest is sorted by line too.
        band, line = pairs[order[again]].T
        order = np.lexsort((line, band))
        band, line = band[order], line[order]
        own = np.flatnonzero(np.concatenate(([True], (band[1:] != band[:-1]) | (line[1:] != line[:-1])))[: len(band)])
        band, line = band[own], line[own]
        first = runs(band)
        members = np.diff(np.append(first, len(band)))
        members = np.repeat(members, members)
        met = members > 1
        yield pa.RecordBatch.from_arrays([pa.array(band[met]), pa.array(line[met]), pa.array(members[met])], names=["band", "id", "members"])


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines asked for, each with its place among the tasks; one that has changed since is left out."""
    names = [("task", pa.int64()), ("id", pa.int64()), ("block", pa.int32()), ("across", pa.bool_())]
    for rows, data, bounds in chunks(batches, size=HASH_BYTES):
        starts, ends, row, number = line_spans(data, bounds)
        hashed = span_hash(running_hash(data), starts, ends).view(np.int64).tolist()
        place = {(r, n, h): i for i, (r, n, h) in enumerate(zip(row.tolist(), number.tolist(), hashed))}
        wanted = [(place.get((r, w["number"], w["id"])), w) for r, own in enumerate(rows.column("wanted").to_pylist()) for w in own]
        wanted = [(i, w) for i, w in wanted if i is not None]
        lines = [data[starts[i] : ends[i]].tobytes() for i, _ in wanted]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array([w[name] for _, w in wanted], kind) for name, kind in names], pa.array(lines, pa.binary())],
            names=[*[name for name, _ in names], "line"],
        )


def _line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each line by the set of its shingles."""
    for rows, data, bounds in chunks(batches, column="line", size=HASH_BYTES):
        grams, first, last = shingles(data, bounds[:-1], bounds[1:])
        count = last - first
        owner = np.repeat(np.arange(len(count)), count)
        grams = grams[np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count)]
        keys = np.sort((owner.astype(np.uint64) << np.uint64(32)) | grams)
        keys = keys[runs(keys)]
        cuts = np.searchsorted(keys >> np.uint64(32), np.arange(len(count) + 1))
        sets = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array((keys & np.uint64(0xFFFFFFFF)).view(np.int64)))
        names = ["task", "id", "block", "across"]
        yield pa.RecordBatch.from_arrays([*map(rows.column, names), sets], names=[*names, "grams"])


def connected_sets(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each set the first one it is connected to by a chain of similar sets.

    A set that has been reached is not compared with others that have, so a group of near copies
    costs about one comparison per set.
    """
    _, column = np.unique(grams, return_inverse=True)
    first = np.searchsorted(owner, np.arange(len(sizes) + 1))
    root = np.full(len(sizes), -1)
    mark = np.zeros(column.max(initial=-1) + 1, dtype=bool)
    for seed in range(len(sizes)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        reached = [seed]
        open_owner, open_column = owner[first[seed + 1] :], column[first[seed + 1] :]
        while reached and len(open_owner):
            left = root[open_owner] < 0
            open_owner, open_column = open_owner[left], open_column[left]
            own = column[first[reached[-1]] : first[reached[-1] + 1]]
            size = sizes[reached.pop()]
            mark[own] = True
            common = np.bincount(open_owner[mark[open_column]], minlength=len(sizes))
            mark[own] = False
            near = np.flatnonzero((root < 0) & (common > 0) & (common >= similarity * (size + sizes - common) - 1e-6))
            root[near] = seed
            reached += near.tolist()
    return root


def like_the_next(grams: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each set but the last is similar to the one after it."""
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    common = np.zeros(len(sizes) + 1, dtype=np.int64)
    for odd in (0, 1):
        pair = (owner + np.uint64(odd)) >> np.uint64(1)
        keys = np.sort((pair << np.uint64(32)) | grams.view(np.uint64))
        both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64), minlength=len(sizes) // 2 + 1)
        own = np.arange(odd, len(sizes), 2)
        common[own] = both[(own + odd) // 2]
    common = common[: len(sizes) - 1]
    return common >= similarity * (sizes[:-1] + sizes[1:] - common) - 1e-6


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each line to the first of its task that a chain of similar ones leads to.

    Neighbours are compared all at once, which settles pairs and most groups of near copies.
    """
    for rows in whole_runs(_line_sets(batches), "task"):
        cuts = np.append(runs(rows["task"].to_numpy()), len(rows))
        ids, lists = rows["id"].to_numpy(), rows["grams"].combine_chunks()
        grams, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        first = np.concatenate(([0], np.cumsum(sizes)))
        length = np.diff(cuts)
        start = np.repeat(cuts[:-1], length)
        apart = np.append(True, ~like_the_next(grams, sizes, SIMILARITY)) & (start != np.arange(len(ids)))
        roots = np.where(apart, np.arange(len(ids)), start)
        open_tasks = np.flatnonzero((np.add.reduceat(apart, cuts[:-1], dtype=np.int64) > 0) & (length > 2))
        for i, j in zip(cuts[open_tasks], cuts[open_tasks + 1]):
            roots[i:j] = i + connected_sets(grams[first[i] : first[j]], np.repeat(np.arange(j - i), sizes[i:j]), sizes[i:j], SIMILARITY)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], names=["a", "b"])


def _without(text: str, removed: list[int]) -> str:
    gone = set(removed)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in chunks(batches):
        whole, removed = rows.column("text").to_pylist(), rows.column("removed").to_pylist()
        text = [t if not gone or t is None else _without(t, gone) for t, gone in zip(whole, removed)]
        n_lines = [0 if t is None else t.count("\n") + 1 for t in whole]
        n_removed = [len(set(gone or ())) for gone in removed]
        kept = {"text": pa.array(text, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        names = [n for n in rows.schema.names if n != "removed"]
        yield pa.RecordBatch.from_arrays([kept[n] if n in kept else rows.column(n) for n in [*names, "n_lines", "n_removed"]], names=[*names, "n_lines", "n_removed"])


def likely_groups(docs: DataFrame) -> DataFrame:
    """(node, root) for lines, by their hash, that share a band and whose sketches agree."""
    lines = materialize(docs.select("text").mapInArrow(_signatures, "line long, sketch binary, bands array<long>"), "line-signatures")
    dealt = lines.select("line", "bands").mapInArrow(_dealt_bands, "deal int, pairs binary").repartition("deal").sortWithinPartitions("deal")
    shared = materialize(dealt.mapInArrow(_shared_bands, "band long, id long, members long"), "shared-bands")
    tasks = in_blocks(shared, "band", "members", BUCKET).select("task", "id")
    sketches = lines.select(F.col("line").alias("id"), "sketch").join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    dealt = tasks.join(sketches, "id").repartition("task").sortWithinPartitions("task")
    groups = components(dealt.mapInArrow(likely_links, "a long, b long"))
    discard(lines, shared)
    return groups


def similar_lines(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """(node, root) for every line, by its hash, that is nearly equal to another one."""
    likely = materialize(likely_groups(docs), "likely-lines")
    groups = likely.join(likely.groupBy("root").agg(F.count("*").alias("members")), "root")
    where = occurrences.join(groups, F.col("line") == F.col("node")).groupBy("node", "root", "members").agg(F.min(F.struct("doc_id", "number")).alias("at"))
    where = materialize(where, "line-groups")
    tasks = in_blocks(where.withColumnRenamed("node", "id"), "root", "members", BLOCK)
    wanted = tasks.select("at.*", F.struct("at.number", "task", "id", "block", "across").alias("w")).groupBy("doc_id").agg(F.collect_list("w").alias("wanted"))
    lines = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        _wanted_lines, "task long, id long, block int, across boolean, line binary"
    )
    groups = components(lines.repartition("task").sortWithinPartitions("task", "id").mapInArrow(_joined, "a long, b long"))
    discard(likely, where)
    return groups


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with repeated lines taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``.  Lines without a word stay and so do null texts.  Ties are
    broken by doc_id, then line number; of rows that share a doc_id and a text, each keeps the same
    lines.  Rows with a null doc_id are neither cut nor compared.  Columns named ``n_lines``,
    ``n_removed`` or ``removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed", "removed")
    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    occurrences = materialize(named.mapInArrow(_occurrences, f"doc_id {kind}, number int, line long"), "line-places")
    same = similar_lines(named, occurrences)
    grouped = occurrences.join(same, F.col("line") == F.col("node"), "left").select("doc_id", "number", F.coalesce("root", "line").alias("line"))
    grouped = materialize(grouped, "grouped-lines")
    discard(occurrences)
    kept = grouped.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    removed = (
        grouped.join(kept, "line").where("struct(doc_id, number) != kept").groupBy("doc_id").agg(F.collect_list("number").alias("removed"))
    )
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    return docs.join(removed, "doc_id", "left").select(*docs.columns, "removed").mapInArrow(_cut, schema)


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the lines taken out that another document or line already has."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
