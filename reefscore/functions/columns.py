"""Column expressions shared by every job.

Survey uploads are typed by hand in the field, so the helpers here pin down how text, nulls,
NaN and empty denominators behave.  All of them are built from Spark's own expressions so they
stay inside whole-stage code generation, and they give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed in the field: optional sign, digits with an optional fraction, or a
# bare fraction, up to the very end (``$`` would allow a final newline).  Exponents, 'NA', 'NaN', 'Inf' and words are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)(?s:(?!.))"

# A whole number code such as a taxon code: digits only.
DIGITS_PATTERN = r"^[0-9]+(?s:(?!.))"

# A deployment time as the metadata standard writes it: date, 'T', time, then 'Z' or an offset.
DATE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])(?s:(?!.))"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql(c: str) -> str:
    """A column name as SQL text; anything else is taken to be SQL already."""
    return f"`{c}`" if c.isidentifier() else c


# The helpers below accept either Columns or SQL text (a column name or an expression).  Given
# text they build one SQL expression, which reaches the JVM in a single call however large it
# is; given Columns they compose Column objects.



def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def in_set(c: Column | str, values: Iterable[str]) -> Column:
    """Two-valued membership: never null, so a null value is simply not in the set."""
    values = list(values)
    if isinstance(c, str):
        return F.expr(f"coalesce({_sql(c)} IN ({', '.join(_literal(v) for v in values)}), false)")
    return F.coalesce(c.isin(values), F.lit(False))


def is_text(c: Column | str, value: str) -> Column:
    """True when the text equals ``value`` exactly; null is never equal."""
    if isinstance(c, str):
        return F.expr(f"coalesce({_sql(c)} = {_literal(value)}, false)")
    return F.coalesce(c == F.lit(value), F.lit(False))


def decimal_sql(c: str) -> str:
    trimmed = f"trim(CAST({_sql(c)} AS STRING))"
    return f"CASE WHEN {trimmed} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({trimmed} AS DOUBLE) END"


def parse_decimal(c: Column | str) -> Column:
    """Text to double: trimmed text that is a decimal number, else null.  Never raises."""
    if isinstance(c, str):
        return F.expr(decimal_sql(c))
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def code_sql(c: str) -> str:
    trimmed = f"trim(CAST({_sql(c)} AS STRING))"
    return f"CASE WHEN {trimmed} RLIKE '{DIGITS_PATTERN}' THEN try_cast({trimmed} AS INT) END"


def parse_code(c: Column | str) -> Column:
    """Text to int when it is all digits after trimming spaces, else null.  Never raises."""
    if isinstance(c, str):
        return F.expr(code_sql(c))
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast("int"))


def null_if_sql(c: str, sentinel) -> str:
    return f"CASE WHEN NOT coalesce({_sql(c)} = {_literal(sentinel)}, false) THEN {_sql(c)} END"


def null_if(c: Column | str, sentinel) -> Column:
    """A placeholder value becomes null (depth 0, observer 'Unknown')."""
    if isinstance(c, str):
        return F.expr(null_if_sql(c, sentinel))
    return F.when(~F.coalesce(c == F.lit(sentinel), F.lit(False)), c)


def scientific_name(genus: Column | str = "genus", species: Column | str = "species") -> Column:
    """Genus, a space and species; a missing part is written 'NA'."""
    if isinstance(genus, str) and isinstance(species, str):
        return F.expr(f"concat(coalesce({_sql(genus)}, 'NA'), ' ', coalesce({_sql(species)}, 'NA'))")
    return F.concat(
        F.coalesce(_col(genus), F.lit("NA")), F.lit(" "), F.coalesce(_col(species), F.lit("NA"))
    )


def percent_sql(num: str, den: str) -> str:
    n, d = f"CAST(({_sql(num)}) AS DOUBLE)", f"CAST(({_sql(den)}) AS DOUBLE)"
    return (
        f"CASE WHEN {d} IS NULL OR {n} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {d} = 0 THEN (CASE WHEN {n} = 0 THEN double('NaN') WHEN {n} > 0 THEN double('Infinity') "
        f"ELSE double('-Infinity') END) "
        f"ELSE {n} / {d} * 100.0 END"
    )


def percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` as an unrounded double.

    A zero denominator gives NaN when the numerator is zero and +/-Infinity otherwise; a null
    on either side gives null.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(percent_sql(num, den))
    num = _col(num).cast("double")
    den = _col(den).cast("double")
    zero_den = (
        F.when(num == 0, F.lit(float("nan")))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
    )
    return F.when(den.isNull() | num.isNull(), F.lit(None).cast("double")).when(
        den == 0, zero_den
    ).otherwise(num / den * F.lit(100.0))



def strict_sum(c: Column | str) -> Column:
    """Sum that is null as soon as one input is null (an empty group sums to null too)."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN count({_sql(c)}) = count(1) THEN sum({_sql(c)}) END")
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    if isinstance(c, str):
        d = f"CAST({_sql(c)} AS DOUBLE)"
        return F.expr(f"{d} IS NOT NULL AND NOT isnan({d}) AND abs({d}) != double('Infinity')")
    c = c.cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
