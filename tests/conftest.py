"""Shared test fixtures: a local Spark session, the table folders and a small golden survey."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reefscore.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    """A folder of archive tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reefscore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reefscore-test-"))
    yield session


# The golden survey: every row below is invented for the tests.  T1 to T5 name five taxa.
TAXA = {
    "T1": ("Carangidae", "Pseudocaranx", "spp"),
    "T2": ("Labridae", "Coris", "auricularis"),
    "T3": ("Muraenidae", "Gymnothorax", "prasinus"),
    "T4": ("Sparidae", "Chrysophrys", "auratus"),
    "T5": ("Gobiidae", None, "sp1"),
}
CODES = {"T1": 101, "T2": 102, "T3": 103, "T4": 104, "T5": 105}
UPLOADED = dt.datetime(2024, 3, 1, 0, 0, 0)
WHEN = "2024-02-01T08:00:00+08:00"

# sample_url, campaignid, sample, lat, lon, status, depth, successful_count, successful_length,
# observer_count, observer_length
METADATA = [
    ("u1", "A", "s1", "-32", "115", "Fished", "20", "TRUE", "TRUE", "o1", "o2"),
    ("u2", "A", "s2", "-33", "116", "No-Take", "25", "TRUE", "TRUE", "o1", "o2"),
    ("u3", "A", "s3", "-34", "117", "No-take", "30", "TRUE", "FALSE", "o1", None),
    ("u4", "A", "s4", "90", "180", "II", "10", "TRUE", "TRUE", "o1", "o2"),
    ("u5", "B", "s1", "-20", "150", "Fished", "0", "TRUE", "TRUE", "o1", "o2"),
    ("u6", "B", "s2", "-21", "151", "IV", "15", "FALSE", "TRUE", "Unknown", "o2"),
    ("u7", "C", "s1", "-22", "152", "Fished", "15", "TRUE", "No", "o1", None),
    ("u8", "D", "s1", "-23", "153", None, "15", "TRUE", "TRUE", "o1", "o2"),
    ("u9", "E", None, "-24", "154", "Fished", "15", "TRUE", "TRUE", "o1", "o2"),
    ("u10", "F", "s1", "-25", "155", "Fished", "15", "TRUE", "TRUE", "o1", "o2"),
]
COUNTS = [
    ("u1", "T1", 4), ("u1", "T2", 2), ("u2", "T1", 2), ("u2", "T4", 8), ("u2", "T5", 1),
    ("u3", "T1", 3), ("u5", "T1", 3), ("u5", "T3", 1), ("u6", "T4", 5), ("u7", "T2", 6),
    ("u9", "T1", 0), ("u10", "T1", 2), ("u99", "T1", 9),
]
LENGTHS = [
    ("u1", "T1", 300.0, 1), ("u1", "T1", 950.0, 1), ("u1", "T1", None, 2), ("u1", "T2", 400.0, 3),
    ("u2", "T1", 500.0, 3), ("u2", "T3", 700.0, 8), ("u2", "T5", 100.0, 1), ("u5", "T1", 350.0, 3),
    ("u5", "T3", 1600.0, 2), ("u6", "T4", 450.0, 2), ("u9", "T1", 200.0, 1), ("u10", "T1", 1000.0, None),
    ("u10", "T1", 300.0, 1), ("u99", "T1", 250.0, 1),
]
# taxon, order, trophic level, maximum length (cm), length at maturity (cm); T5 is not listed.
LIFE = [
    ("T1", "Perciformes", 3.9, 90.0, 28.0),
    ("T2", "Perciformes", 3.5, 40.0, 20.0),
    ("T3", "Anguilliformes", 4.0, 150.0, 60.0),
    ("T4", None, 3.6, 130.0, 30.0),
]


def golden_rows():
    metadata = [
        (u, c, s, lat, lon, WHEN, f"site {u}", "loc", st, d, sc, sl, oc, ol, "21", UPLOADED)
        for (u, c, s, lat, lon, st, d, sc, sl, oc, ol) in METADATA
    ]
    count = [(u, *TAXA[t], n, "21", UPLOADED) for (u, t, n) in COUNTS]
    length = [
        (u, *TAXA[t], CODES[t], " ".join(x or "NA" for x in TAXA[t][1:]), mm, n, None, "21", UPLOADED)
        for (u, t, mm, n) in LENGTHS
    ]
    life = [(*TAXA[t], str(CODES[t]), "Actinopterygii", o, tl, mx, mat) for (t, o, tl, mx, mat) in LIFE]
    return {"sample_metadata": metadata, "count_records": count, "length_records": length, "life_history": life}


def write_tables(spark, root: Path, rows: dict) -> str:
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            str(root / f"{name}.parquet")
        )
    return str(root)


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory) -> str:
    """A folder holding the golden survey tables."""
    return write_tables(spark, tmp_path_factory.mktemp("golden"), golden_rows())
