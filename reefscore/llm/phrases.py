"""Mine collocations: phrases whose words stand together more often than their parts do alone.

Phrases are counted in a counting quotient filter.  The ids of a phrase's words are packed into one number, which
a Feistel network permutes; it can be inverted, so the filter loses nothing.  The first bits of the result, the
quotient, say where a counter belongs, and the rest is stored in full.  Every task sorts its phrases into such a
filter, one row a quotient, and filters are merged by quotient: a frequent phrase weighs one counter per task.

A phrase cannot be more frequent than its words, so only frequent words have ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks, mix, runs, words
from reefscore.sources.workspace import materialize

LONGEST = 4
CHUNK = 4 << 20
#: First bits of a permuted phrase.  The rows of one quotient are merged by one task.
QUOTIENT = 13
#: Counters that a task holds before it writes them out.
HELD = 3 << 20
#: Words are numbered within this many groups, so that no task numbers them all.
GROUPS = 1024

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKS = _BREAKS.copy()
_BLANKS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEYS = [np.uint64(k) for k in (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89)]

Phrases = tuple[np.ndarray, np.ndarray]


def permute(phrases: Phrases, bits: int) -> Phrases:
    """Scramble pairs of numbers below 2 ** bits; ``restore`` undoes it."""
    left, right = phrases
    for key in _KEYS:
        left, right = right, left ^ (mix(right ^ key) >> np.uint64(64 - bits))
    return left, right


def restore(phrases: Phrases, bits: int) -> Phrases:
    left, right = phrases
    for key in reversed(_KEYS):
        left, right = right ^ (mix(left ^ key) >> np.uint64(64 - bits)), left
    return left, right


def tally(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct pairs with their summed counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))[: len(left)]
    return left[first], right[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    ends = pa.array(ends.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))])


def _remainders(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """What the quotient leaves of each phrase, right half first, in as few bytes as hold it."""
    rest = left & np.uint64((1 << bits - QUOTIENT) - 1)
    parts = np.stack((right | (rest << np.uint64(bits)), rest >> np.uint64(64 - bits)), axis=1)
    return parts.astype("<u8").view(np.uint8)[:, : -(-(2 * bits - QUOTIENT) // 8)]


def write_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted counters as rows of (quotient, remainders, counts, large): counts from 255 on stand in ``large``."""
    quotient = left >> np.uint64(bits - QUOTIENT)
    first = np.append(runs(quotient), len(quotient))
    rest = _remainders(left, right, bits)
    large = counts >= 255
    return pa.RecordBatch.from_arrays(
        [pa.array(quotient[first[:-1]].astype(np.int32)), _binary(rest, first * rest.shape[1]), _binary(np.minimum(counts, 255).astype(np.uint8), first),
         _binary(counts[large].astype("<u8").view(np.uint8), np.concatenate(([0], np.cumsum(large)))[first] * 8)],
        names=["quotient", "remainders", "counts", "large"],
    )


def read_filter(rows: pa.RecordBatch, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters (left, right, count) of rows from ``write_filter``."""
    joined = {c: np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8) for c in ("remainders", "counts", "large")}
    counts = joined["counts"].astype(np.int64)
    counts[counts == 255] = joined["large"].view("<u8")
    width = -(-(2 * bits - QUOTIENT) // 8)
    rest = np.zeros((len(counts), 16), dtype=np.uint8)
    rest[:, :width] = joined["remainders"].reshape(-1, width)
    low, high = rest.view("<u8").T
    left, right = (low >> np.uint64(bits)) | (high << np.uint64(64 - bits)), low & np.uint64((1 << bits) - 1)
    quotient = np.repeat(rows.column("quotient").to_numpy().astype(np.uint64), pc.binary_length(rows.column("counts")).to_numpy())
    return (quotient << np.uint64(bits - QUOTIENT)) | left, right, counts


def _write_places(place: np.ndarray, opens: np.ndarray) -> bytes:
    """Places and whether a piece of text begins there; all lowest bytes come first, then all second ones, which compresses well."""
    return np.ascontiguousarray((2 * place + opens).astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _read_places(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
    return both >> 1, (both & 1) == 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk and language its distinct words with their counts, and its text as places among them.

    Frequent words come first, so most places are small numbers.
    """
    number = TaskContext.get().partitionId() << 32
    for rows, data, bounds in chunks(batches, size=CHUNK):
        starts, ends, first = words(data, bounds, _BLANKS)
        if not len(starts):
            continue
        broken = np.concatenate(([0], np.cumsum(_BREAKS[data])))
        opens = np.append(True, broken[starts[1:]] != broken[ends[:-1]])
        opens[first[:-1][first[:-1] < len(starts)]] = True
        langs = pc.fill_null(rows.column("lang"), "und").dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
        order = np.argsort(lang, kind="stable")
        found = _binary(_LOWER[data[~_BLANKS[data]]], np.concatenate(([0], np.cumsum(ends - starts)))).take(pa.array(order))
        cuts = np.append(runs(lang[order]), len(order))
        out = []
        for i, j in zip(cuts, cuts[1:]):
            coded = found.slice(i, j - i).dictionary_encode()
            counts = np.bincount(coded.indices)
            ranked = np.argsort(-counts, kind="stable")
            place = np.argsort(ranked)[coded.indices]
            out.append((number, langs.dictionary[int(lang[order[i]])].as_py(), coded.dictionary.cast(pa.string()).take(pa.array(ranked)),
                        counts[ranked], _write_places(place, opens[order[i:j]])))
            number += 1
        chunk, lang, distinct, counts, places = zip(*out)
        cuts = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
        lists = (pa.ListArray.from_arrays(cuts, x) for x in (pa.concat_arrays(distinct), pa.array(np.concatenate(counts))))
        yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(lang, pa.string()), *lists, pa.array(places)], names=["chunk", "lang", "words", "counts", "places"])


def _phrases(word: np.ndarray, opens: np.ndarray, bits: int) -> Phrases:
    """All phrases of two words to LONGEST without a zero, as two numbers of ``bits`` bits that hold two words each."""
    half = np.uint64(bits // 2)
    follows = np.append(~opens[1:] & (word[1:] > 0) & (word[:-1] > 0), np.zeros(LONGEST, dtype=bool))
    word = np.append(word, np.zeros(LONGEST, dtype=np.uint64))
    at, found = np.arange(len(opens)), []
    for size in range(2, LONGEST + 1):
        at = at[follows[at + size - 2]]
        third, fourth = (word[at + k] if size > k else np.uint64(0) for k in (2, 3))
        found.append(((word[at] << half) | word[at + 1], np.broadcast_to((third << half) | fourth, at.shape)))
    left, right = map(np.concatenate, zip(*found))
    return left, right


def _filters(bits: int):
    """Count the phrases of every chunk in which ``known`` gives the ids of frequent words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for i in range(len(batch)):
                place, opens = _read_places(batch["places"][i].as_py())
                known = batch["known"][i].values
                ids = np.zeros(int(place.max()) + 1, dtype=np.uint64)
                ids[known.field("place").to_numpy()] = known.field("id").to_numpy()
                left, right = permute(_phrases(ids[place], opens, bits), bits)
                held.append(tally(left, right, np.ones(len(left), dtype=np.int32)))
                if sum(len(left) for left, _, _ in held) > HELD:
                    yield write_filter(*tally(*map(np.concatenate, zip(*held))), bits)
                    held = []
        if held:
            yield write_filter(*tally(*map(np.concatenate, zip(*held))), bits)

    return build


def _merged(bits: int, least: int):
    """Merge filters sorted by quotient; phrases that occur ``least`` times get their words back."""

    def ready(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        often = counts >= least
        half, low = np.uint64(bits // 2), np.uint64((1 << bits // 2) - 1)
        left, right = restore((left[often], right[often]), bits)
        ids = [left >> half, left & low, right >> half, right & low]
        return pa.RecordBatch.from_arrays([*(pa.array(w.astype(np.int64)) for w in ids), pa.array(counts[often])], names=["w1", "w2", "w3", "w4", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            part = read_filter(batch, bits)
            held = tally(*(part if held is None else map(np.concatenate, zip(held, part))))
            # The last quotient may go on in the next batch.
            done = np.searchsorted(held[0], np.uint64(batch["quotient"][-1].as_py()) << np.uint64(bits - QUOTIENT))
            yield ready(*(x[:done] for x in held))
            held = tuple(x[done:] for x in held)
        if held:
            yield ready(*held)

    return merge


NUMBERED = f"""
SELECT lang, word, n, (row_number() OVER (PARTITION BY part ORDER BY lang, word) - 1) * {GROUPS} + part + 1 AS id
FROM (SELECT *, pmod(xxhash64(lang, word), {GROUPS}) AS part FROM {{words}})
"""

# Every way to cut a phrase in two.  Single words are parts too; a phrase's first word also tells its language.
SCORED = """
WITH parts AS (
  SELECT id AS w1, 0L AS w2, 0L AS w3, 0L AS w4, n, lang FROM {words} UNION ALL SELECT *, CAST(NULL AS STRING) FROM {phrases}
),
cuts AS (
  SELECT *, explode(CASE WHEN w3 = 0 THEN array(1) WHEN w4 = 0 THEN array(1, 2) ELSE array(1, 2, 3) END) AS k FROM {phrases}
),
halves AS (
  SELECT *, w1 AS a1, IF(k > 1, w2, 0) AS a2, IF(k > 2, w3, 0) AS a3,
    CASE k WHEN 1 THEN w2 WHEN 2 THEN w3 ELSE w4 END AS b1, CASE k WHEN 1 THEN w3 WHEN 2 THEN w4 ELSE 0 END AS b2, IF(k = 1, w4, 0) AS b3
  FROM cuts
),
scores AS (
  SELECT h.w1, h.w2, h.w3, h.w4, h.n AS a, h.k, l.n AS l, r.n AS r, l.lang,
    CAST(h.n AS DECIMAL(19)) * 2000000 DIV (CAST(l.n AS DECIMAL(19)) + r.n) AS score
  FROM halves h
  JOIN parts l ON l.w1 = a1 AND l.w2 = a2 AND l.w3 = a3 AND l.w4 = 0
  JOIN parts r ON r.w1 = b1 AND r.w2 = b2 AND r.w3 = b3 AND r.w4 = 0
)
SELECT w1, w2, w3, w4, a, max(lang) AS lang, min(struct(score, k, l, r)) AS cut FROM scores GROUP BY w1, w2, w3, w4, a
"""

# Phrases that stand inside a longer one nearly as frequent.
INNER = """
SELECT part[0] AS w1, part[1] AS w2, part[2] AS w3, max(n) AS n FROM (
  SELECT n, explode(IF(w4 = 0,
    array(array(w1, w2, 0L), array(w2, w3, 0L)),
    array(array(w1, w2, w3), array(w2, w3, w4), array(w1, w2, 0L), array(w2, w3, 0L), array(w3, w4, 0L)))) AS part
  FROM {phrases} WHERE w3 > 0
) GROUP BY part
"""

# Ranks without the text keep all ties, so that few phrases need their text; each language is first ranked in parts.
RANKED = """
WITH own AS (
  SELECT s.*, pmod(xxhash64(s.w1, s.w2, s.w3, s.w4), 64) AS part
  FROM {scored} s LEFT JOIN {inner} i ON s.w1 = i.w1 AND s.w2 = i.w2 AND s.w3 = i.w3 AND s.w4 = 0
  WHERE i.n IS NULL OR 100 * i.n < {share} * a
),
first AS (SELECT *, rank() OVER (PARTITION BY lang, part ORDER BY cut.score DESC, a DESC) AS place FROM own),
best AS (SELECT *, rank() OVER (PARTITION BY lang ORDER BY cut.score DESC, a DESC) AS among FROM first WHERE place <= {top}),
spelt AS (
  SELECT b.lang, w1, w2, w3, w4, a, cut, array_join(transform(array_sort(collect_list(struct(k, word))), x -> x.word), ' ') AS phrase
  FROM (SELECT *, posexplode(array(w1, w2, w3, w4)) AS (k, id) FROM best WHERE among <= {top}) b JOIN {words} w ON b.id = w.id
  GROUP BY b.lang, w1, w2, w3, w4, a, cut
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cut.score DESC, a DESC, phrase) AS rank, phrase, a, cut.l, cut.r, cut.score
FROM spelt
"""


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language in ``docs`` (text, lang).

    Texts are cut at punctuation and line ends, then at blanks, with A-Z lowered.  A phrase of two to four words
    that occurs ``least`` times is scored at its weakest cut: twice its count over the counts of both parts, in
    millionths.  One that stands inside a longer phrase with ``share`` percent of its count is left out.

    Returns lang, rank, phrase, its count ``a``, those of its parts ``l`` and ``r``, the language's words ``n`` and
    the score.  Ties go to the greater count, then to the phrase that sorts first.  A null text is empty, a null lang
    is ``und``, repeated rows count each, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    read = materialize(texts.mapInArrow(_read, "chunk long, lang string, words array<string>, counts array<long>, places binary"), "phrase-texts")
    places = read.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "x")).select("chunk", "lang", "place", F.col("x.words").alias("word"), F.col("x.counts").alias("n"))
    frequent = places.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = materialize(spark.sql(NUMBERED, words=frequent), "frequent-words")
    bits = 2 * max(QUOTIENT // 2 + 1, int(frequent.agg(F.max("id")).first()[0] or 0).bit_length())
    known = places.join(frequent.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    filters = read.select("chunk", "places").join(known, "chunk").select("places", "known").mapInArrow(
        _filters(bits), "quotient int, remainders binary, counts binary, large binary"
    )
    merged = filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_merged(bits, least), "w1 long, w2 long, w3 long, w4 long, n long")
    phrases = materialize(merged, "frequent-phrases")
    scored = spark.sql(SCORED, words=frequent, phrases=phrases)
    ranked = spark.sql(RANKED, scored=scored, inner=spark.sql(INNER, phrases=phrases), words=frequent, share=share, top=top)
    totals = read.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The leading collocations of every language of the corpus."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
