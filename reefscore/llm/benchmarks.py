"""Find benchmark passages that leaked into training documents, paraphrased ones included.

Latent semantic retrieval: the benchmark's TF-IDF matrix is factored by a randomised SVD whose
products run as Spark tasks.  Windows of every document are projected onto the factors and compared
with the benchmark by cosine.  Windows around an item's answer are candidates at any cosine, as a
paraphrase may have lost the words that weigh most.  Candidates are confirmed on their words: by a
long common subsequence, or by a shorter one together with the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks, mix, running_hash, span_hash, words

#: Words are hashed to this many terms.
TERMS = 1 << 16
#: Benchmark items handled in one pass over the documents, about; more items take more passes.  A pass has
#: as many factors as items, so that no part of an item is lost.
ITEMS = 256
#: Copies with a fifth of their words replaced, the answer's among them, stay above this.
COSINE = 0.35
#: Share of an item's words that a document must hold in order: alone, or together with its answer.
COPIED, PARAPHRASED = 0.8, 0.5
ANSWER_WORDS = 4
SHORTEST = 8


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = words(data, bounds)
    return span_hash(running_hash(data, lower=True), starts, ends), rows


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(TERMS, dtype=np.int64)
    for _, data, bounds in chunks(batches):
        counts += np.bincount((_terms(data, bounds)[0] % np.uint64(TERMS)).astype(np.int64), minlength=TERMS)
    term = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], names=["term", "n"])


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each hashed term over all words of ``docs``, squared to favour telling words; 0 to 1."""
    counts = np.zeros(TERMS)
    found = docs.select("text").mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts[found["term"]] = found["n"]
    total = max(counts.sum(), 2.0)
    return ((np.log(total / (counts + 1)) / np.log(total)).clip(0.01) ** 2).astype(np.float32)


def factor(items: DataFrame, weights: np.ndarray, place: np.ndarray, rank: int) -> np.ndarray:
    """Right singular vectors of the items' TF-IDF matrix A, by a randomised SVD.

    ``place`` numbers the terms that occur in the items from 1; the result has a row for each.

    Each round multiplies a thin matrix by A'A: tasks do so for their own items and send back the
    rows of the terms that occur in them.
    """

    def multiply(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, data, bounds in chunks(batches):
                hashed, rows = _terms(data, bounds)
                term = (hashed % np.uint64(TERMS)).astype(np.int64)
                weight = weights[term, None]
                owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                product = np.zeros((len(rows) - 1, basis.shape[1]), dtype=np.float32)
                np.add.at(product, owner, basis[place[term] - 1] * weight)
                seen, column = np.unique(place[term] - 1, return_inverse=True)
                back = np.zeros((len(seen), basis.shape[1]), dtype=np.float32)
                np.add.at(back, column, product[owner] * weight)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([row.tobytes() for row in back])], names=["term", "row"])

        total = np.zeros_like(basis)
        for term, row in items.select("text").mapInArrow(part, "term long, row binary").toPandas().itertuples(index=False):
            total[term] += np.frombuffer(row, dtype=np.float32)
        return total

    basis = np.random.default_rng(5).standard_normal((place.max(), rank), dtype=np.float32)
    for _ in range(2):
        basis = np.linalg.qr(multiply(basis))[0]
    _, turn = np.linalg.eigh(basis.T @ multiply(basis))
    return np.ascontiguousarray(basis @ turn[:, ::-1])


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


def _phrases(hashed: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on."""
    found = hashed[: max(0, len(hashed) - length + 1)]
    for k in range(1, length):
        found = mix(found) + hashed[k : k + len(found)]
    return found


def _contains(part: list[int], text: list[int]) -> bool:
    return any(text[i : i + len(part)] == part for i in range(len(text) - len(part) + 1))


def _search(docs: DataFrame, items: DataFrame, weights: np.ndarray) -> DataFrame:
    """Leaks of one block of items."""
    found = [r for r in items.collect() if r.text]
    texts = pa.RecordBatch.from_arrays([pa.array([r.text for r in found], pa.string())], names=["text"])
    questions: list[list[int]] = []
    for _, data, bounds in chunks([texts]):
        hashed, rows = _terms(data, bounds)
        questions += [hashed[i:j].tolist() for i, j in zip(rows, rows[1:])]
    answers = [[] for _ in found]
    if "answer" in items.columns:
        for i, r in enumerate(found):
            raw = np.frombuffer((r.answer or "").encode(), dtype=np.uint8)
            answers[i] = _terms(raw, np.array([0, len(raw)]))[0].tolist()
    answers = [a or q[-ANSWER_WORDS:] for a, q in zip(answers, questions)]
    keep = [i for i, q in enumerate(questions) if q]
    if not keep:
        return docs.where("false").selectExpr("doc_id", "0L AS item_id", "0D AS cosine", "0D AS common_share")
    terms = [np.array(q, dtype=np.uint64) % np.uint64(TERMS) for q in questions]
    own = np.unique(np.concatenate([terms[i] for i in keep]))
    place = np.zeros(TERMS, dtype=np.int64)
    place[own] = np.arange(1, len(own) + 1)
    factors = factor(items.where("text IS NOT NULL"), weights, place, min(len(keep), len(own)))
    widths = np.array([max(SHORTEST, 1 << round(np.log2(max(1, len(q))))) for q in questions])
    groups = []
    for width in np.unique(widths[keep]).tolist():
        mine = np.array([i for i in keep if widths[i] == width])
        vectors = [(factors[place[terms[i]] - 1] * weights[terms[i], None]).sum(axis=0) / np.sqrt((weights[terms[i]] ** 2).sum()) for i in mine]
        # What each term adds to the product of its window with every item, in the space of the factors.
        table = (factors * weights[own, None]) @ np.array(vectors, dtype=np.float32).T
        groups.append((width, mine, np.concatenate((np.zeros((1, len(mine)), np.float32), table))))
    ids = [r.item_id for r in found]
    column = {int(i): (g, k) for g, (_, mine, _) in enumerate(groups) for k, i in enumerate(mine)}
    phrases: dict[int, dict[int, list[int]]] = {}
    for i in keep:
        phrase = int(_phrases(np.array(answers[i], dtype=np.uint64), len(answers[i]))[0])
        phrases.setdefault(len(answers[i]), {}).setdefault(phrase, []).append(i)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches, size=1 << 20):
            hashed, first = _terms(data, bounds)
            term = (hashed % np.uint64(TERMS)).astype(np.int64)
            square = weights[term].astype(np.float64) ** 2
            norm = np.concatenate(([0.0], np.cumsum(square)))
            norm_known = np.concatenate(([0.0], np.cumsum(square * (place[term] > 0))))
            best: dict[tuple[int, int], tuple] = {}

            def confirm(r: int, item: int, start: int, end: int, cosine: float, answered: bool = False) -> None:
                size = len(questions[item])
                text = hashed[max(first[r], start - size) : min(first[r + 1], end + size)].tolist()
                share = common_subsequence(questions[item], text) / size
                if share >= COPIED or (share >= PARAPHRASED and (answered or _contains(answers[item], text))):
                    best[r, item] = max(best.get((r, item), (0.0, 0.0)), (share, min(1.0, cosine)))

            for width, mine, table in groups:
                step = width // 4
                count = np.maximum(-(-(np.diff(first) - width) // step), 0) + 1
                count[np.diff(first) == 0] = 0
                row = np.repeat(np.arange(len(count)), count)
                start = first[row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
                end = np.minimum(start + width, first[row + 1])
                length = norm[end] - norm[start]
                # A cosine cannot exceed the share of the window's length that lies in benchmark words.
                hopeful = np.flatnonzero(norm_known[end] - norm_known[start] >= COSINE**2 * length)
                for part in np.array_split(hopeful, len(hopeful) // 1024 + 1):
                    if not len(part):
                        continue
                    at = np.minimum(start[part][:, None] + np.arange(width), len(term) - 1)
                    inside = start[part][:, None] + np.arange(width) < end[part][:, None]
                    product = np.zeros((len(part), len(mine)), dtype=np.float32)
                    places = np.where(inside, place[term[at]], 0)
                    for k in range(width):
                        product += table[places[:, k]]
                    cosine = product / np.sqrt(length[part])[:, None]
                    for w, i in zip(*np.nonzero(cosine >= COSINE)):
                        confirm(int(row[part[w]]), int(mine[i]), start[part[w]], end[part[w]], float(cosine[w, i]))
            for length, known in phrases.items():
                said = _phrases(hashed, length)
                at = np.flatnonzero(np.isin(said, np.array(list(known), dtype=np.uint64)))
                row = np.searchsorted(first, at, side="right") - 1
                at, row = at[at + length <= first[row + 1]], row[at + length <= first[row + 1]]
                for phrase in np.unique(said[at]).tolist():
                    here = said[at] == phrase
                    for item in known[phrase]:
                        group, k = column[item]
                        width, _, table = groups[group]
                        size = len(questions[item])
                        start = np.maximum(first[row[here]], at[here] + min(0, (length - width) // 2))
                        end = np.minimum(start + width, first[row[here] + 1])
                        # Without half of the item's words around it, an answer stands there by chance.
                        own = np.concatenate(([0], np.cumsum(np.isin(term, terms[item].astype(np.int64)))))
                        near = own[np.minimum(end + size, first[row[here] + 1])] - own[np.maximum(start - size, first[row[here]])]
                        for w in np.flatnonzero(near >= PARAPHRASED * size):
                            product = table[place[term[start[w] : end[w]]], k].sum()
                            confirm(int(row[here][w]), item, start[w], end[w], float(product / np.sqrt(norm[end[w]] - norm[start[w]])), answered=True)
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array([r for r, _ in keys], pa.int64())), pa.array([ids[i] for _, i in keys], pa.int64()),
                 pa.array([best[k][1] for k in keys], pa.float64()), pa.array([best[k][0] for k in keys], pa.float64())],
                names=["doc_id", "item_id", "cosine", "common_share"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(matched, f"doc_id {kind}, item_id long, cosine double, common_share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a row of ``docs`` (doc_id, text): one row per document and item.

    ``benchmark`` has item_id (integer), text and maybe ``answer``; without one, an item's last
    words stand for it.  ``common_share`` is the share of the item's words that the document holds
    in order.  Items and documents without words match nothing; repeated rows are reported each.
    """
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    benchmark = benchmark.select(*columns)
    blocks = ceil(benchmark.count() / ITEMS)
    weights = term_weights(docs)
    found = docs.select("doc_id").where("false").selectExpr("doc_id", "0L AS item_id", "0D AS cosine", "0D AS common_share")
    for block in range(blocks):
        found = found.union(_search(docs, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), weights))
    return found


def leaked_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
