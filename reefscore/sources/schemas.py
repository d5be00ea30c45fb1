"""Declared schemas of the survey archive tables.

Every read goes through these, so a file whose columns do not have the declared types fails
loudly instead of turning into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

SAMPLE_METADATA = T.StructType(
    [
        T.StructField("sample_url", _S),
        T.StructField("campaignid", _S),
        T.StructField("sample", _S),
        T.StructField("latitude_dd", _S),
        T.StructField("longitude_dd", _S),
        T.StructField("date_time", _S),
        T.StructField("site", _S),
        T.StructField("location", _S),
        T.StructField("status", _S),
        T.StructField("depth_m", _S),
        T.StructField("successful_count", _S),
        T.StructField("successful_length", _S),
        T.StructField("observer_count", _S),
        T.StructField("observer_length", _S),
        T.StructField("synthesis_id", _S),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

COUNT_RECORDS = T.StructType(
    [
        T.StructField("sample_url", _S),
        T.StructField("family", _S),
        T.StructField("genus", _S),
        T.StructField("species", _S),
        T.StructField("count", T.LongType()),
        T.StructField("synthesis_id", _S),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

LENGTH_RECORDS = T.StructType(
    [
        T.StructField("sample_url", _S),
        T.StructField("family", _S),
        T.StructField("genus", _S),
        T.StructField("species", _S),
        T.StructField("caab_code", T.IntegerType()),
        T.StructField("scientific_name", _S),
        T.StructField("length_mm", T.DoubleType()),
        T.StructField("number", T.LongType()),
        T.StructField("comment", _S),
        T.StructField("synthesis_id", _S),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

SAMPLE_COVARIATES = T.StructType(
    [
        T.StructField("sample_url", _S),
        T.StructField("habitat", _S),
        T.StructField("relief", T.DoubleType()),
        T.StructField("visibility_m", T.DoubleType()),
        T.StructField("distance_to_coast_km", T.DoubleType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

LIFE_HISTORY = T.StructType(
    [
        T.StructField("family", _S),
        T.StructField("genus", _S),
        T.StructField("species", _S),
        T.StructField("caab_code", _S),
        T.StructField("class", _S),
        T.StructField("order", _S),
        T.StructField("fb_trophic_level", T.DoubleType()),
        T.StructField("length_max_cm", T.DoubleType()),
        T.StructField("fb_length_at_maturity_cm", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "sample_metadata": SAMPLE_METADATA,
    "count_records": COUNT_RECORDS,
    "length_records": LENGTH_RECORDS,
    "life_history": LIFE_HISTORY,
    "sample_covariates": SAMPLE_COVARIATES,
}

# Tables that carry one synthesis per partition once staged.
SURVEY_TABLES = ("sample_metadata", "count_records", "length_records")

# The scorecard: one row per campaign, ten scores in this order.
SCORE_COLUMNS = (
    "metadata_format",
    "metadata_matches_count",
    "metadata_matches_length",
    "count_matches_schema",
    "count_vs_length",
    "count_less_length",
    "count_greater_length",
    "count_less_length_large_bodied_carnivores",
    "count_greater_length_large_bodied_carnivores",
    "length_greater_maximum_size",
)

SCORECARD = T.StructType(
    [T.StructField("campaignid", _S)] + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
)
