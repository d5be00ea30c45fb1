"""Join documents whose sets of word n-grams are similar, by chosen paths.

Each set picks a few of its n-grams by a hash that all sets share, so similar sets tend to pick
the same.  Sets that picked a common n-gram form a bucket; a bucket that is too large is split
again by the next level's picks, which unrelated texts around one common passage rarely share.
Small buckets are compared by brute force.  Several independent runs bring the chance of missing a
similar pair below the target.  Candidates are then verified on their whole sets.

Identical sets are merged first, so copies cost one comparison.  Groups larger than a block are
compared block by block, each pair of blocks in a task of its own.

Everything that is joined here grows with the documents, so all joins are merge joins: a broadcast
would pass ids by the million through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks, join_roots, mix, running_hash, runs, span_hash, whole_runs, words
from reefscore.llm.components import components
from reefscore.sources.workspace import materialize

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: N-grams that a set picks per run and level, on average.
PICKS = 4
LEVELS = 4
#: A bucket above this size is split by the next level, or compared in blocks of this size.
BUCKET = 2048
BLOCK = 1024
SKETCH = 64
#: Estimated similarity from which a pair is verified: four standard deviations below SIMILARITY.
LIKELY = 0.6
#: In a large bucket, sets this similar to its pivot need no further comparison there, because any
#: set similar to one of them is at least NEAR the pivot as well (distances add up) and is joined to it.
CLOSE, NEAR = 0.75, 0.2

RUNS = ceil(log(1 - RECALL) / log(1 - (1 - exp(-SIMILARITY * PICKS)) ** LEVELS))
_ODD = np.random.default_rng(7).integers(1, 1 << 62, SKETCH + RUNS * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW48 = np.uint64((1 << 48) - 1)


def ngram_sets(data: np.ndarray, bounds: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, distinct 48-bit hashes of each row's word n-grams, and where each row's begin.

    A text with fewer words has one n-gram of all its words; one without words has none.
    """
    starts, ends, rows = words(data, bounds)
    hashed = span_hash(running_hash(data), starts, ends)
    n_words = np.diff(rows)
    grams = np.zeros(len(hashed), dtype=np.uint64)
    for k in range(size):
        part = hashed[k:] * _ODD[k]
        grams[: len(part)] += part
    keep = np.arange(len(hashed)) < np.repeat(rows[1:] - size + 1, n_words)
    for row in np.flatnonzero((n_words > 0) & (n_words < size)):
        own = slice(rows[row], rows[row + 1])
        grams[rows[row]] = (hashed[own] * _ODD[: n_words[row]]).sum(dtype=np.uint64)
        keep[rows[row]] = True
    row_of = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)[keep]
    keys = np.sort((row_of << np.uint64(48)) | (mix(grams[keep]) & _LOW48))
    keys = keys[runs(keys)]
    return keys & _LOW48, np.searchsorted(keys >> np.uint64(48), np.arange(len(n_words) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two set hashes, a min-hash sketch and the picks of every run and level."""
    for rows, data, bounds in chunks(batches):
        grams, first = ngram_sets(data, bounds)
        size = np.diff(first)
        full = size > 0
        sketch = np.zeros((len(size), SKETCH), dtype=np.uint8)
        total = np.zeros((2, len(size)), dtype=np.uint64)
        picks = []
        if len(grams):
            at = first[:-1][full]
            low = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32) ^ (grams >> np.uint64(16)).astype(np.uint32)
            for k in range(SKETCH):
                least = np.minimum.reduceat((low ^ np.uint32(_ODD[k] >> np.uint64(32))) * np.uint32(_ODD[k] & np.uint64(0xFFFFFFFF)), at)
                sketch[full, k] = mix(least.astype(np.uint64)) & np.uint64(255)
            for k in range(2):
                total[k, full] = np.add.reduceat(mix(grams + _ODD[k]), at)
        share = np.repeat((np.minimum(1.0, PICKS / np.maximum(size, 1)) * float(1 << 53)).astype(np.uint64), size)
        for k in range(RUNS * LEVELS):
            chosen = np.flatnonzero((mix(grams * _ODD[SKETCH + k]) >> np.uint64(11)) < share)
            picks.append(_lists(grams[chosen].astype(np.int64), np.searchsorted(chosen, first)))
        flat = pa.array(sketch.reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(size), *map(pa.array, total.view(np.int64)),
             pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), len(size), [None, flat.buffers()[1]]).cast(pa.binary()), *picks],
            names=["id", "size", "key1", "key2", "sketch", *[f"p{k}" for k in range(RUNS * LEVELS)]],
        )


def _to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Estimated similarity of each row's set to its bucket's pivot."""
    for rows in batches:
        a, b = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("sketch", "pivot_sketch"))
        yield pa.RecordBatch.from_arrays(
            [*map(rows.column, ("id", "run", "bucket", "pivot", "picked")), pa.array((a == b).mean(axis=1))],
            names=["id", "run", "bucket", "pivot", "picked", "near"],
        )


def _different(level: DataFrame) -> DataFrame:
    """(bucket, members, pivot) for the buckets with two sets or more, once for each set of members.

    Sets around one common passage often pick several of its n-grams, which gives the same bucket
    again and again.  One is enough to compare; of those to be split, each run keeps its own.
    """
    sizes = level.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("id").alias("pivot"), F.bit_xor(F.xxhash64("id")).alias("who"), F.first("run").alias("run")
    )
    split_run = F.when(F.col("members") > BUCKET, F.col("run")).alias("split_run")
    return sizes.where("members > 1").groupBy("members", "pivot", "who", split_run).agg(F.min("bucket").alias("bucket")).select("bucket", "members", "pivot")


def _buckets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bucket, id, members) for every bucket with two sets or more, and the pairs (a, b) joined to a pivot.

    A large bucket that is mostly one group of near copies loses the sets close to its pivot, which
    settles them at once; what is left of large buckets is split by the next level's picks.
    """
    picks = [f"p{k}" for k in range(RUNS * LEVELS)]
    level = sets.select("id", F.explode(F.array(*[F.struct(F.lit(r).alias("run"), F.col(picks[r * LEVELS]).alias("picked")) for r in range(RUNS)])).alias("x"))
    level = level.select("id", "x.run", F.explode("x.picked").alias("gram")).select("id", "run", F.xxhash64("run", "gram").alias("bucket"))
    found = edges = None
    for depth in range(1, LEVELS + 1):
        different = _different(level).alias("d").join(sets.alias("s").hint("merge"), F.expr(f"d.pivot = s.id AND d.members > {BUCKET}"), "left")
        different = different.select("d.*", F.col("s.sketch").alias("pivot_sketch"))
        level = materialize(level.join(different.hint("merge"), "bucket"), "buckets")
        large = level.where(f"members > {BUCKET}")
        done = (level if depth == LEVELS else level.where(f"members <= {BUCKET}")).select("bucket", "id", "members")
        found = found.union(done) if found else done
        if depth == LEVELS or large.isEmpty():
            break
        next_picks = F.array(*[picks[r * LEVELS + depth] for r in range(RUNS)]).alias("next_picks")
        compared = materialize(
            large.join(sets.select("id", "sketch", next_picks).hint("merge"), "id")
            .select("id", "run", "bucket", "pivot", F.get("next_picks", F.col("run")).alias("picked"), "sketch", "pivot_sketch")
            .mapInArrow(_to_pivot, "id long, run int, bucket long, pivot long, picked array<long>, near double"),
            "near-pivots",
        )
        copied = compared.groupBy("bucket").agg((2 * F.count_if(F.col("near") >= CLOSE) > F.count("*")).alias("copied"))
        compared = compared.join(copied.hint("merge"), "bucket")
        joined = compared.where(f"copied AND near >= {NEAR} AND id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        edges = edges.union(joined) if edges else joined
        left = compared.where(f"NOT copied OR near < {CLOSE}").select("id", "run", "bucket", "picked").repartition("id")
        level = left.select("id", "run", "bucket", F.explode("picked").alias("gram")).select("id", "run", F.xxhash64("bucket", "gram").alias("bucket"))
    return found, edges if edges else found.where("false").select(F.col("id").alias("a"), F.col("id").alias("b"))


def in_blocks(groups: DataFrame, key: str, members: str, size: int) -> DataFrame:
    """Spread large groups over pairs of blocks: adds ``task``, ``block`` and ``across``.

    Each pair of members meets in exactly one task: in that of their own block, or in the one
    across their two blocks.
    """
    blocks = F.ceil(F.col(members) / size).cast("int")
    spread = groups.withColumn("block", F.pmod(F.xxhash64("id", F.lit(3)), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    return spread.withColumn("across", F.col("block") != F.col("other")).withColumn(
        "task", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    ).drop("other")


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the members of a bucket whose sketches agree: (a, b) with b the smallest index joined."""
    for rows in whole_runs(batches, "task"):
        task, ids = rows["task"].to_numpy(), rows["id"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        roots = np.arange(len(ids))
        left = np.arange(len(ids) - 1)
        step = 1
        while len(left := left[left < len(ids) - step]):
            left = left[task[left] == task[left + step]]
            apart = left[roots[left] != roots[left + step]]
            for part in np.array_split(apart, len(apart) // 100_000 + 1):
                same = (sketch[part] == sketch[part + step]).mean(axis=1) >= LIKELY
                roots = join_roots(roots, part[same], part[same] + step)
            step += 1
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[roots[moved]])], names=["a", "b"])


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches):
        grams, first = ngram_sets(data, bounds)
        yield pa.RecordBatch.from_arrays(
            [rows.column("task"), rows.column("id"), rows.column("block"), rows.column("across"), _lists(grams.astype(np.int64), first)],
            names=["task", "id", "block", "across", "grams"],
        )


def similar_pairs(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets have at least that Jaccard similarity, as a square matrix."""
    order = np.argsort(grams, kind="stable")
    column = np.cumsum(np.concatenate(([0], grams[order][1:] != grams[order][:-1])))
    shared = np.bincount(column)[column] > 1
    rank = np.cumsum(np.bincount(column) > 1) - 1
    rows, columns = owner[order][shared], rank[column[shared]]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, (start, start + width)))
        table = np.zeros((len(sizes), width), dtype=np.float32)
        table[rows[part], columns[part] - start] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    return common >= similarity * union - 1e-6


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each member and the smallest member it was joined to, from whole n-gram sets."""
    for rows in whole_runs(batches, "task"):
        cuts = [*runs(rows["task"].to_numpy()), len(rows)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            part = rows.slice(start, end - start).combine_chunks()
            ids, block = part["id"].to_numpy(), part["block"].to_numpy()
            lists = part["grams"].combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            grams = lists.flatten().to_numpy()
            links = similar_pairs(grams, np.repeat(np.arange(len(ids)), sizes), sizes, SIMILARITY)
            if part["across"][0].as_py():
                links &= block[:, None] != block[None, :]
            np.fill_diagonal(links, False)
            a, b = np.nonzero(links)
            roots = join_roots(np.arange(len(ids)), a, b)
            found.append((ids, ids[roots], links.sum(axis=1)))
        a, b, n = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], names=["a", "b", "links"])


def verified_links(members: DataFrame) -> DataFrame:
    """Exact links of the sets in ``members`` (task, id, block, across, grams): (a, b, links).

    ``a`` is similar to ``links`` others in that task and connected to ``b``.
    """
    dealt = members.repartition("task").sortWithinPartitions("task", "id")
    return materialize(dealt.mapInArrow(_verified, "a long, b long, links long"), "links")


def join_similar(docs: DataFrame) -> DataFrame:
    """Class and links of every row of ``docs`` (doc_id: integer, text).

    Documents with the same n-grams share ``copy_id``; documents joined by a chain of similar ones
    share ``class_id``; both are the smallest doc_id of the group.  ``n_links`` counts the
    different texts that are similar to the row's own.  A text without words is in a class of its
    own.  Rows that share a doc_id count as one document; a null doc_id gets null ids and no links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    picks = ", ".join(f"p{k} array<long>" for k in range(RUNS * LEVELS))
    rows = materialize(
        docs.mapInArrow(_signatures, f"id long, size long, key1 long, key2 long, sketch binary, {picks}"), "signatures"
    )
    named = rows.where("id IS NOT NULL AND size > 0")
    copies = materialize(named.groupBy("size", "key1", "key2").agg(F.min("id").alias("id")), "copies")
    sets = named.join(copies.hint("merge"), ["size", "key1", "key2", "id"], "left_semi").dropDuplicates(["id", "key1", "key2"])
    sets = materialize(sets.drop("size", "key1", "key2"), "distinct-sets")
    buckets, near = _buckets(sets)
    buckets = in_blocks(buckets, "bucket", "members", BUCKET).select("task", "id")
    candidates = buckets.join(sets.select("id", "sketch").hint("merge"), "id").repartition("task").sortWithinPartitions("task")
    groups = components(near.union(candidates.mapInArrow(likely_links, "a long, b long")))
    groups = materialize(groups.join(groups.groupBy("root").agg(F.count("*").alias("members")).hint("merge"), "root"), "groups")
    tasks = in_blocks(groups.withColumnRenamed("node", "id"), "root", "members", BLOCK).select("task", "id", "block", "across")
    texts = docs.join(tasks.select("id").distinct().hint("merge"), F.col("doc_id") == F.col("id")).select("id", "text")
    whole = texts.join(tasks.hint("merge"), "id").mapInArrow(_gram_rows, "task long, id long, block int, across boolean, grams array<long>")
    links = verified_links(whole)
    classes = components(links)
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    known = copies.join(counts.hint("merge"), "id", "left").join(classes.withColumnRenamed("node", "id").hint("merge"), "id", "left").select(
        "size", "key1", "key2", F.col("id").alias("copy_id"), F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return rows.select("id", "size", "key1", "key2").join(known.hint("merge"), ["size", "key1", "key2"], "left").select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN id IS NOT NULL THEN coalesce(class_id, id) END").alias("class_id"),
        F.expr("CASE WHEN id IS NOT NULL THEN coalesce(copy_id, id) END").alias("copy_id"),
        F.expr("CASE WHEN id IS NULL THEN 0L ELSE coalesce(n_links, 0L) END").alias("n_links"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return join_similar(spark.read.parquet(f"{tables}/documents.parquet"))
