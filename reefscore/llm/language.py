"""Language identification with error-correcting output codes.

Every language gets a codeword; one binary classifier per bit, built on byte trigrams, tells the
languages whose bit is one from the others.  The classifiers' margins for a text are compared
with all codewords by their logistic loss, so a few wrong bits do not change the answer, and two
codewords with nearly equal loss mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from reefscore.llm.arrays import chunks

GRAMS = 1 << 14
#: Rows per language that the classifiers are fitted to, about; more rows change nothing.
ROWS_PER_LANGUAGE = 5000
UNKNOWN = "und"
#: Letters as they are (capital ASCII ones lowered), bytes of other scripts as they are, the rest one blank.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = range(97, 123)
_LETTERS[65:91] = range(97, 123)
_LETTERS[128:] = range(128, 256)


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram of the bytes before each byte; those that would start before their row or hold no letter are GRAMS."""
    x = np.concatenate(([32, 32], _LETTERS[data])).astype(np.uint32)
    gram = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    blank = gram == 0x202020
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - 14)
    gram[blank] = GRAMS
    for shift in (0, 1):
        first = bounds[:-1] + shift
        gram[first[first < np.minimum(bounds[1:], len(data))]] = GRAMS
    return gram, np.minimum(bounds[:-1], max(len(data) - 1, 0))


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: all different splits for up to 7 languages, else random ones far apart."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, dtype=float).T
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = (np.random.default_rng(seed).choice((-1.0, 1.0), (languages, bits)) for seed in range(50))
    return min(draws, key=lambda code: (code @ code.T - bits * np.eye(languages)).max())


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from ``labelled`` (doc_id, text, lang): the languages and a weight per trigram and bit.

    Rows without a text or language are skipped.  Each language is thinned to about
    ROWS_PER_LANGUAGE rows by a hash of doc_id; whole texts of those are counted.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return [], np.zeros((GRAMS + 1, 1), dtype=np.float32)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, ROWS_PER_LANGUAGE / rows[k]))])
    place = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * (GRAMS + 1), dtype=np.int64)
        for rows, data, bounds in chunks(batches):
            language = np.repeat(rows.column("place").to_numpy(), np.diff(bounds))
            gram, _ = _trigrams(data, bounds)
            counts += np.bincount(language * (GRAMS + 1) + gram, minlength=len(counts))
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell])], names=["cell", "n"])

    cells = sample.select("text", place[F.col("lang")].alias("place")).mapInArrow(counted, "cell long, n long")
    counts = np.zeros(len(languages) * (GRAMS + 1))
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[cell] = n
    counts = counts.reshape(len(languages), GRAMS + 1)[:, :GRAMS] + 0.1
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((GRAMS + 1, code.shape[1]), dtype=np.float32)
    for bit in range(code.shape[1]):
        ones, zeros = shares[code[:, bit] > 0], shares[code[:, bit] < 0]
        if len(zeros):
            weights[:GRAMS, bit] = np.log(ones.mean(axis=0) / zeros.mean(axis=0))
    return languages, weights


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Predictions are made from the text alone.  A null text, one without a letter, or any text when the model knows no
    language is ``und`` with score 0.  Repeated rows each get their answer.
    """
    languages, weights = model
    code = codewords(len(languages))
    names = np.array([*languages, UNKNOWN], dtype=object)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches, size=1 << 19):
            lengths = np.diff(bounds)
            best = np.full(len(lengths), len(languages))
            score = np.zeros(len(lengths))
            close = np.zeros(len(lengths), dtype=bool)
            if len(data) and languages:
                gram, first = _trigrams(data, bounds)
                full = lengths > 0
                margin = np.zeros((len(lengths), code.shape[1]))
                margin[full] = np.add.reduceat(weights[gram], first[full], axis=0)
                loss = np.logaddexp(0, -np.clip(margin, -20, 20)[:, None, :] * code[None]).mean(axis=2)
                chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                chance /= chance.sum(axis=1, keepdims=True)
                letters = np.add.reduceat(np.isin(data | 32, np.arange(97, 123)), first) > 0
                for i in np.flatnonzero(~letters & full):
                    letters[i] = any(map(str.isalpha, rows.column("text")[int(i)].as_py()))
                letters &= full
                best[letters] = chance.argmax(axis=1)[letters]
                score[letters] = chance.max(axis=1)[letters]
                if len(languages) > 1:
                    top = np.sort(chance, axis=1)
                    close = letters & (top[:, -1] < 1.5 * top[:, -2])
            yield pa.RecordBatch.from_arrays(
                [*map(rows.column, keep), pa.array(names[best], pa.string()), pa.array(score), pa.array(close)],
                names=[*keep, "lang_pred", "score", "ambiguous"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    schema = StructType([*[docs.schema[name] for name in keep], *added])
    return docs.select(*{*keep, "text"}).mapInArrow(predicted, schema)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is kept from learning: the checksum of its id as text falls into ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")
