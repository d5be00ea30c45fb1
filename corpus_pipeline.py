"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables), docs being what the stage before it kept, and the folder of
the corpus tables.  All but the last return documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.benchmarks import find_leaks
from reefscore.llm.language import fit, identify
from reefscore.llm.lines import drop_repeated_lines
from reefscore.llm.packing import pack
from reefscore.llm.similarity import join_similar
from reefscore.sources.workspace import materialize


def _packed_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text in one, so that none can clash with what an operator adds."""
    others = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("c"), *others).alias("others"))


def _unpacked_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*[c if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language is recognised; unknown and ambiguous ones go."""
    found = identify(_packed_columns(docs), fit(docs), ("doc_id", "text", "others"))
    return _unpacked_columns(found.where("lang_pred != 'und' AND NOT ambiguous"), docs)


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that an earlier document or line already has; documents left without a word go."""
    cut = drop_repeated_lines(_packed_columns(docs)).where(F.col("doc_id").isNull() | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    cut = _unpacked_columns(cut, docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    others = join_similar(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
