"""Samples as statistical models need them: covariates beside abundances, and a Poisson regression on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reefscore.functions import is_text, null_if, parse_decimal
from reefscore.functions.columns import DATE_TIME_PATTERN
from reefscore.operators.explore import sample_maxn
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON, large_bodied_carnivores
from reefscore.sources.tables import latest_uploads

#: Newton steps until a maximum must have been reached, and the longest step, in standard deviations, that counts as none.
STEPS, REACHED = 60, 1e-9
#: Values of a curve's table that are worked out at a time.
CELLS = 1 << 18


def describe_samples(metadata: DataFrame, covariates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per sample of the current ``metadata`` with typed attributes and its latest covariates.

    Coordinates and depth are numbers (placeholders as null); the deployment's local date and hour come from a
    well-formed ``date_time``.  A sample without covariates keeps nulls, and so does one described as NaN.
    """
    text = F.col("date_time")
    day = F.when(text.rlike(DATE_TIME_PATTERN), F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")))
    samples = metadata.select(
        *by,
        "sample_url",
        "campaignid",
        "sample",
        parse_decimal("latitude_dd").alias("latitude_dd"),
        parse_decimal("longitude_dd").alias("longitude_dd"),
        null_if(parse_decimal("depth_m"), 0.0).alias("depth_m"),
        F.to_date(day).alias("deployment_date"),
        F.when(day.isNotNull(), F.substring(text, 12, 2).cast("int")).alias("local_hour"),
        "site",
        "location",
        "status",
    )
    numbers = ("relief", "visibility_m", "distance_to_coast_km")
    latest = latest_uploads(covariates).select("sample_url", "habitat", *[F.nanvl(c, F.lit(None)).alias(c) for c in numbers])
    return natural_join(samples, latest, "left", ["sample_url"])


def sample_abundance(count: DataFrame, life_history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sample: total abundance, species richness and carnivores, each from the sample's MaxN per taxon."""
    carnivores = large_bodied_carnivores(life_history).select(*TAXON, F.lit(True).alias("carnivore")).distinct()
    maxn = natural_join(sample_maxn(count, [*by, "sample_url"]), carnivores, "left", TAXON)
    return maxn.groupBy(*by, "sample_url").agg(
        F.sum("maxn").alias("total_abundance"),
        F.count_if(F.col("maxn") > 0).alias("species_richness"),
        F.sum(F.when(F.col("carnivore"), F.col("maxn"))).alias("carnivore_maxn"),
    )


def mature_carnivores(length: DataFrame, life_history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sample: measured carnivores that have reached the length at maturity of some listing of their taxon."""
    mature = large_bodied_carnivores(life_history).groupBy(*TAXON).agg(F.min("fb_length_at_maturity_cm").alias("mature_cm"))
    fish = natural_join(length.where(~F.isnan("length_mm")), mature, "inner", TAXON).where("length_mm >= 10 * mature_cm")
    return fish.groupBy(*by, "sample_url").agg(F.sum("number").alias("mature_carnivores"))


def abundance_table(
    metadata: DataFrame, count: DataFrame, length: DataFrame, life_history: DataFrame, covariates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Every counted sample's covariates beside its responses, absences as zero.

    Facts are reduced to one row per sample before they meet the samples; orphans drop out there.
    """
    keys = [*by, "sample_url"]
    counted = metadata.where(is_text("successful_count", "TRUE"))
    samples = describe_samples(counted, covariates, by)
    measured = counted.select(*keys, is_text("successful_length", "TRUE").alias("__measured"))
    out = natural_join(samples, measured, "inner", keys)
    out = natural_join(out, sample_abundance(count, life_history, by), "left", keys)
    out = natural_join(out, mature_carnivores(length, life_history, by), "left", keys)
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("total_abundance", "species_richness", "carnivore_maxn")]
    mature = F.when(F.col("__measured"), F.coalesce("mature_carnivores", F.lit(0))).alias("mature_carnivores")
    return out.select(*samples.columns, *filled, mature)


def fit_poisson(rows: DataFrame, response: str, terms: Sequence[str]) -> DataFrame:
    """Poisson regression of ``response`` on an intercept and ``terms`` (finite numbers), by maximum likelihood.

    Every Newton step is one aggregation: Spark sums the gradient and the information matrix, the driver solves
    for as many unknowns as there are terms.  Steps that would lower the likelihood are halved.  If the maximum is
    not unique the information matrix is singular; if it lies at infinity the steps never get short.  Estimates
    are null then.  ``rows`` is read once a step, so store it first if it is costly.

    Returns term, estimate, ratio (its exponential), std_error (scaled by the Pearson dispersion) and samples.
    """
    names = ["intercept", *terms]
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = rows.agg(F.count(F.lit(1)), F.avg(response), *[f(t) for t in terms for f in (F.avg, F.stddev_pop)]).first()
    n, mean, centre, scale = spread[0], spread[1], spread[2::2], spread[3::2]

    def report(estimate: Sequence, error: Sequence) -> DataFrame:
        found = [(t, e, None if e is None else float(np.exp(e)), s, n) for t, e, s in zip(names, estimate, error)]
        return rows.sparkSession.createDataFrame(found, "term string, estimate double, ratio double, std_error double, samples bigint")

    nothing = report([None] * k, [None] * k)
    if n < k or not mean or not all(s > 0 for s in scale):
        return nothing
    x = ["1D", *(f"((`{t}` - {c!r}D) / {s!r}D)" for t, c, s in zip(terms, centre, scale))]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
        """Log-likelihood, gradient, information matrix and Pearson's chi-square at ``beta``."""
        eta = " + ".join(f"({float(b)!r}D * {c})" for b, c in zip(beta, x))
        fitted = rows.selectExpr(f"CAST(`{response}` AS DOUBLE) AS y", f"{eta} AS eta", *[f"{c} AS x{i}" for i, c in enumerate(x)]).withColumn("mu", F.exp("eta"))
        asked = ["sum(y * eta - mu)", "sum((y - mu) * (y - mu) / mu)", *(f"sum((y - mu) * x{i})" for i in range(k)), *(f"sum(mu * x{i} * x{j})" for i, j in pairs)]
        got = [float(v) for v in fitted.selectExpr(*asked).first()]
        information = np.zeros((k, k))
        for (i, j), v in zip(pairs, got[2 + k :]):
            information[i, j] = information[j, i] = v
        return got[0], np.array(got[2 : 2 + k]), information, got[1]

    beta = np.array([np.log(mean), *[0.0] * (k - 1)])
    likelihood, gradient, information, chi = sums(beta)
    for _ in range(STEPS):
        if not np.isfinite(information).all() or np.linalg.cond(information) > 1e12:
            return nothing
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < REACHED:
            break
        while True:
            found = sums(beta + step)
            if np.isfinite(found[0]) and found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta, (likelihood, gradient, information, chi) = beta + step, found
    else:
        return nothing
    # Back from standardised terms to their own units.
    back = np.eye(k)
    back[0, 1:] = -np.array(centre) / scale
    back[range(1, k), range(1, k)] = 1 / np.array(scale)
    variance = np.diag(back @ np.linalg.inv(information) @ back.T)
    error = np.sqrt(variance * chi / (n - k)).tolist() if n > k else [None] * k
    return report((back @ beta).tolist(), error)


def _curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expected taxa for 1 to ``size`` samples of each row, in stretches that fit in memory."""
    for rows in batches:
        keys = rows.schema.names[:-2]
        for i, (size, seen) in enumerate(zip(rows.column("size").to_pylist(), rows.column("seen").to_pylist())):
            found_in = np.array([s["found_in"] for s in seen or ()], dtype=float)[:, None]
            taxa = np.array([s["taxa"] for s in seen or ()], dtype=float)
            missed, highest = np.zeros((len(taxa), 1)), 0.0
            step = max(1, CELLS // max(len(taxa), 16))
            for first in range(1, size + 1, step):
                drawn = np.arange(first, min(first + step, size + 1))
                with np.errstate(divide="ignore"):
                    missed = missed[:, -1:] + np.cumsum(np.log(np.maximum(size - found_in - drawn + 1, 0) / (size - drawn + 1)), axis=1)
                # Rounding must not make the curve fall.
                expected = np.maximum.accumulate(np.maximum(taxa @ (1 - np.exp(missed)), highest))
                highest = expected[-1]
                own = rows.select(keys).take(pa.array(np.full(len(drawn), i)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(drawn), pa.array(expected)], names=[*keys, "samples", "expected_taxa"])


def expected_taxa(samples: DataFrame, present: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group ``keys``, the taxa expected among any number of its samples: (*keys, samples, expected_taxa).

    ``samples`` has a row per sample, ``present`` one per sample and taxon seen in it.  Taxa found in equally many
    samples are expected alike, so each such frequency is worked out once.  The chance that k samples miss a taxon
    is a product over samples drawn one by one, summed as logarithms because its factors may be many.  A group is
    one row, its size and frequencies, until its curve is written out.
    """
    sizes = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    found = present.groupBy(*keys, *TAXON).agg(F.count(F.lit(1)).alias("found_in"))
    frequencies = found.groupBy(*keys, "found_in").agg(F.count(F.lit(1)).alias("taxa"))
    seen = frequencies.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("found_in", "taxa"))).alias("seen"))
    # A group without taxa still has a curve, of zeros.
    both = natural_join(sizes, seen, "left", keys).select(*keys, "size", "seen")
    schema = StructType([*both.select(*keys).schema, StructField("samples", LongType()), StructField("expected_taxa", DoubleType())])
    return both.mapInArrow(_curves, schema)
