"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest
from conftest import data_dir
from oracle import SQL_DIR, assert_same

MODULES = [
    "reefscore.plans.scoring",
    "reefscore.plans.checking",
    "reefscore.plans.exploring",
    "reefscore.plans.community",
    "reefscore.plans.curating",
    "reefscore.plans.modelling",
    "reefscore.plans.staging",
    "reefscore.streaming.ingest",
    "reefscore.streaming.species_totals",
    "reefscore.streaming.metadata_stream",
    "reefscore.streaming.scorecard_stream",
]

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


# The dirty copy of the tables (nulls, repeats, orphans) exercises every rule; the clean smallest
# scale is added for the scorecard family.
CASES = [(name, "odd") for name in NAMES] + [
    (name, "sf0.001") for name in NAMES if "scorecard" in name or name.startswith(("count_", "metadata_"))
]


@pytest.mark.parametrize(("name", "scale"), CASES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(job(name)(spark, root), root, (SQL_DIR / f"{name}.sql").read_text())
