"""Find personal data, and the words that would give a person away once it is removed.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Each such value is a
protected entity.  Across all lines of the corpus, the pointwise mutual information between a word
and an entity, as a share of all there is to learn about that entity, says how much the word alone
discloses.  Words above the threshold are reported beside the personal data, and the sanitised text
has the kind of each in its place.  Everything runs on built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefscore.llm.native import count_kind, found_spans, let, span_text, words
from reefscore.sources.workspace import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of an entity's information that a word may disclose.
MAX_DISCLOSURE = 0.8
#: Different lines in which a word must stand with an entity before their tie counts as known.
MIN_LINES = 3

#: Equal to the plain patterns, with possessive runs and a start that is never inside a run, so
#: that texts made of one long run take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def worth(c: Column, i: Column) -> Column:
        n = c.cast("int") * (i % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    each = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Every e-mail, IP address, card and phone number as (start, kind, end, value)."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    email = F.when(F.contains(text, F.lit("@")), found_spans(text, EMAIL, 0)).otherwise(none)
    ip = F.filter(
        found_spans(text, IP, 1),
        lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    )
    card = F.filter(found_spans(text, CARD, 2), lambda s: let(_digits(s["value"]), lambda d: F.length(d).between(12, 19) & _luhn(d)))
    phone = F.filter(found_spans(text, PHONE, 3), lambda s: F.length(_digits(s["value"])).between(9, 15))
    phone = F.when(F.contains(text, F.lit("+")), phone).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(ip, card, phone)).otherwise(none)
    return F.sort_array(F.concat(email, numbers))


def _placed(rows: DataFrame, keys: list[str], parts: Column, name: str) -> DataFrame:
    """One row per part of a text split at single characters, with its start in the text."""
    order = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    split = rows.select("*", F.posexplode(parts).alias("part", name))
    return split.withColumn(f"{name}_start", F.coalesce(F.sum(F.length(name) + 1).over(order), F.lit(0)).cast("int")).drop("part")


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Word spans that disclose an entity of their text, on whatever line: (row, terms).

    ``found`` holds row, spans, n_lines and text.  A word discloses
    entity e by PMI(word, e) / IC(e), with probabilities over all lines of ``docs``.
    """
    lines = _placed(found.where(F.size("spans") > 0).select("row", "spans", "text"), ["row"], F.split("text", "\n", -1), "line").select(
        "row", "line", "line_start",
        F.filter("spans", lambda s: (s["start"] >= F.col("line_start")) & (s["end"] <= F.col("line_start") + F.length("line"))).alias("spans"),
    ).where(F.size("spans") > 0)
    lines = materialize(lines, "lines-with-personal-data")
    entity = F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"])))))
    per_line = lines.select(F.xxhash64("line").alias("line_hash"), "line", entity.alias("entity"))
    # Copies of a line are one piece of evidence: they are merged before words are paired with entities.
    merged = per_line.groupBy("entity", "line_hash").agg(F.count("*").alias("n"), F.first("line").alias("line"))
    entities = merged.groupBy("entity").agg(F.sum("n").alias("entity_lines"), F.count("*").alias("different")).where(
        F.col("different") >= MIN_LINES
    )
    pairs = (
        merged.join(entities.select("entity"), "entity", "left_semi")
        .select("entity", "n", F.explode(F.array_distinct(words(F.lower("line")))).alias("term"))
        .groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("different")).where(F.col("different") >= MIN_LINES)
    )
    line_words = F.flatten(F.transform(F.split(F.lower("text"), "\n", -1), lambda line: F.array_distinct(words(line))))
    terms = docs.select(F.explode(line_words).alias("term")).groupBy("term").agg(F.count("*").alias("term_lines"))
    all_lines = found.agg(F.sum("n_lines")).first()[0] or 0
    disclosure = F.expr(f"ln(both * {all_lines}D / (entity_lines * term_lines)) / nullif(ln({all_lines}D / entity_lines), 0)")
    known = (
        pairs.join(terms, "term").join(entities, "entity")
        .where(disclosure >= MAX_DISCLOSURE).select("entity", "term")
    )
    held = found.where(F.size("spans") > 0).select("row", entity.alias("entity"))
    wanted = materialize(held.join(known, "entity").select("row", "term").distinct(), "disclosing-terms")
    texts = found.join(wanted.select("row").distinct(), "row", "left_semi").select("row", "text")
    spoken = _placed(texts, ["row"], F.split("text", "[\\x20\\x09-\\x0D]", -1), "word").select(
        "row", F.lower("word").alias("term"), F.col("word_start").alias("start"), (F.col("word_start") + F.length("word")).alias("end")
    )
    outside = ~F.exists("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    return (
        spoken.join(wanted, ["row", "term"]).join(found.select("row", "spans"), "row").where(outside)
        .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end", F.col("term").alias("value"))).alias("terms"))
    )


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with the kind of every span, such as ``[email]``, in its place; overlapping spans leave the first one's."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def step(done: Column, s: Column) -> Column:
        between = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], between)).otherwise(done["parts"])
        return F.struct(parts.alias("parts"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    replaced = F.aggregate(F.sort_array(spans), start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and disclosing words of every row of ``docs`` (doc_id, text).

    Returns counts per kind, a digest of the pattern spans and ``spans``, all of them with the
    disclosing words as kind ``term``; ``text`` has them all replaced by their kind.  A null text has
    none and stays null; repeated rows are reported each.
    """
    docs = docs.select("doc_id", "text")
    whole = F.coalesce("text", F.lit(""))
    found = materialize(
        docs.select("doc_id", "text", personal_spans(whole).alias("spans")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "spans", F.size(F.split(whole, "\n", -1)).alias("n_lines"), "text",
        ),
        "personal-data",
    )
    terms = disclosing_terms(docs, found)
    counts = [count_kind(F.col("spans"), k).alias(f"n_{KINDS[k]}") for k in range(4)]
    every = found.join(terms, "row", "left").withColumn("terms", F.coalesce("terms", F.array().cast(found.schema["spans"].dataType)))
    return every.select(
        "doc_id", *counts, F.sha2(span_text(F.col("spans"), KINDS), 256).alias("base_sha256"),
        span_text(F.concat("spans", "terms"), KINDS).alias("spans"), F.size("terms").cast("long").alias("n_term"),
        sanitised(F.col("text"), F.concat("spans", "terms")).alias("text"),
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet")).drop("text")
