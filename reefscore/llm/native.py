"""Small column helpers for texts, all of them built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of characters other than these blanks.
BLANKS = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, BLANKS, -1), "")


def count_chars(text: Column, others: str) -> Column:
    """Characters left when all runs of ``others`` (a negated class) are taken out."""
    return F.length(F.regexp_replace(text, others + "+", "")).cast("long")


def found_spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost, non-overlapping matches as (start, kind, end, value), in code points."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, gap: F.struct(v.alias("v"), gap.alias("gap")))
        none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

        def step(done: Column, x: Column) -> Column:
            start = done["at"] + x["gap"]
            end = start + F.length(x["v"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["v"].alias("value"))
            return F.struct(F.concat(done["spans"], F.array(span)).alias("spans"), end.alias("at"))

        return F.aggregate(pairs, F.struct(none.alias("spans"), F.lit(0).alias("at")), step, lambda done: done["spans"])

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none)
    )


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of every span, sorted by start and kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    parts = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def count_kind(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
