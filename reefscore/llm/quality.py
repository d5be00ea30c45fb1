"""Keep or drop documents by a learned decision list over plain text statistics.

Sequential covering: one rule at a time is grown as a conjunction of thresholds that best
separates low-quality rows, pruned on rows it was not grown on, and its rows are set aside before
the next rule is learned.  The finished list is an ordered Spark CASE expression that people can
read and edit.  Statistics, learning and verdict are all built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.native import count_chars, let, words
from reefscore.sources.workspace import materialize

WINDOW = 8
MIN_WORDS = 20
REPEAT_PERCENT = 30
MAX_RULES = 8
MAX_CONDITIONS = 3
CUTS = 24
#: A rule must be right about this share of the rows it was pruned on.
MIN_PRECISION = 0.9

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "words": "n_words",
}


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more, windows compared by hash."""

    def covered(windows: Column) -> Column:
        def same(pairs: Column) -> Column:
            def twin(p: Column, k: Column) -> Column:
                return F.get(pairs, k - 1)["h"].eqNullSafe(p["h"]) | F.get(pairs, k + 1)["h"].eqNullSafe(p["h"])

            return F.sort_array(F.transform(F.filter(pairs, twin), lambda p: p["i"]))

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            let(pairs, same),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda done, i: F.struct((done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"],
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    )
    repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) > WINDOW, repeated).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every row's whole text, a null text counting as empty."""
    text = F.coalesce("text", F.lit(""))

    def of_words(found: Column) -> Column:
        return let(
            F.transform(found, lambda w: F.xxhash64(w)),
            lambda h: F.struct(
                F.size(h).cast("long").alias("n_words"),
                F.size(F.array_distinct(h)).cast("long").alias("n_distinct_words"),
                _repeat_words(h).cast("long").alias("n_repeat_words"),
            ),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return docs.select(
        "doc_id",
        let(words(text), of_words).alias("w"),
        of_lines.alias("l"),
        (F.length(text) - count_chars(text, "[^\\x20\\x09-\\x0D]")).alias("word_chars"),
        count_chars(text, "[^#*$%&|<>]").alias("n_symbols"),
        count_chars(text, "[^\\p{Lu}]").alias("n_capitals"),
        count_chars(text, "[^!?]").alias("n_marks"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals", "n_marks")


def features() -> list[Column]:
    """The learned rules' inputs, null where a text has no word."""
    return [F.expr(f"CAST(try_divide({sql.replace(' / ', ', ')}) AS double)" if "/" in sql else f"CAST({sql} AS double)").alias(name) for name, sql in FEATURES.items()]


def _gain(good: float, bad: float, before_good: float, before_bad: float) -> float:
    """FOIL's information gain for the rows that a condition keeps."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(before_bad / (before_bad + before_good)))


def learn_rules(labelled: DataFrame) -> list[list[str]]:
    """Rules for low quality from ``labelled``: the FEATURES columns and ``low`` (boolean).

    Each rule is a list of SQL conditions that must all hold.  The rows stay in Spark; only counts
    per feature and bin, CUTS at most, come to the driver.  Without rows of both kinds there are
    no rules.
    """
    names = list(FEATURES)
    cuts = labelled.where("low").agg(
        *[F.percentile_approx(n, [k / CUTS for k in range(CUTS + 1)], 1000).alias(n) for n in names]
    ).first()
    cuts = {n: sorted(set(cuts[n] or [])) for n in names}
    if not any(cuts.values()):
        return []
    places = ", ".join(
        f"struct({i} AS feature, size(filter({edges}, c -> c <= {n})) AS at_least, size(filter({edges}, c -> c < {n})) AS above)"
        for i, n in enumerate(names)
        for edges in ["array(" + ", ".join(f"{c!r}D" for c in cuts[n]) + ")"]
    )

    def totals(rows: DataFrame) -> tuple[int, int]:
        r = rows.agg(F.count_if(~F.col("low")), F.count_if("low")).first()
        return r[0], r[1]

    def grow(rows: DataFrame) -> list[str]:
        rule: list[str] = []
        good, bad = totals(rows)
        while bad and good and len(rule) < MAX_CONDITIONS:
            bins = rows.select("low", F.expr(f"explode(array({places}))").alias("x")).groupBy("x.feature", "x.at_least", "x.above").agg(
                F.count_if(~F.col("low")).alias("good"), F.count_if("low").alias("bad")
            ).collect()
            best = (0.0, "", 0, 0)
            for i, name in enumerate(names):
                own = [b for b in bins if b.feature == i]
                for k, cut in enumerate(cuts[name]):
                    for sign, kept in ((">=", [b for b in own if b.at_least > k]), ("<=", [b for b in own if b.above <= k])):
                        g, b = sum(x.good for x in kept), sum(x.bad for x in kept)
                        best = max(best, (_gain(g, b, good, bad), f"{name} {sign} {cut!r}D", g, b))
            if best[0] <= 1e-9 or (best[2], best[3]) == (good, bad):
                break
            _, condition, good, bad = best
            rule.append(condition)
            rows = rows.where(condition)
        return rule

    def prune(rule: list[str], rows: DataFrame) -> tuple[list[str], float]:
        """The start of the rule that is worth most on rows it was not grown on, and its precision there."""
        starts = [" AND ".join(rule[: k + 1]) for k in range(len(rule))]
        counts = rows.agg(*[F.count_if(F.expr(f"({s}) AND {kind}")) for s in starts for kind in ("low", "NOT low")]).first()
        scored = []
        for k in range(len(rule)):
            bad, good = counts[2 * k], counts[2 * k + 1]
            scored.append(((bad - good) / (bad + good + 1), bad / max(1, bad + good), k + 1))
        worth, precision, size = max(scored)
        return rule[:size], precision

    rules: list[list[str]] = []
    rest = labelled
    while len(rules) < MAX_RULES:
        rule = grow(rest.where("NOT pruning"))
        if not rule:
            break
        rule, precision = prune(rule, rest.where("pruning"))
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        rest = rest.where(f"NOT ({' AND '.join(rule)})")
    return rules


def verdict(rules: list[list[str]]) -> Column:
    """The decision list as one ordered conditional: the first rule that holds drops the row."""
    matched = reduce(lambda done, i: done.when(F.expr(" AND ".join(rules[i])), F.lit(i + 1)), range(len(rules)), F.when(F.lit(False), 0))
    return matched.otherwise(0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    ``base_failed`` marks texts under MIN_WORDS words or with too many repeated windows; ``rule``
    is the number of the learned rule that dropped the row, or 0.  Null texts have no words and
    fail.  Labels that are null, contradict each other or name no document teach nothing.
    """
    counted = materialize(text_statistics(docs).select("*", *features()), "text-statistics")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("quality").alias("top")).where("q = top")
    known = known.select("doc_id", (F.col("q") == 0).alias("low"))
    labelled = counted.where("n_words > 0").join(known, "doc_id").select(
        *FEATURES, "low", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")
    )
    rules = learn_rules(materialize(labelled, "labelled-statistics"))
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {REPEAT_PERCENT} * n_words")
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), verdict(rules).alias("rule")).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
