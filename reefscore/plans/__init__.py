"""Jobs over the survey archive: each takes a Spark session and the table folder.

``JOBS`` names every job; the command line (``python -m reefscore``) runs them by name.
"""

from __future__ import annotations

from reefscore.plans import checking, community, curating, exploring, modelling, scoring, staging


def all_jobs() -> dict:
    """Every job by name, batch and streaming."""
    from reefscore.streaming import ingest, metadata_stream, scorecard_stream, species_totals

    jobs = {}
    for module in (scoring, checking, community, curating, exploring, modelling, staging, ingest, species_totals, metadata_stream, scorecard_stream):
        for name in getattr(module, "JOB_NAMES", ()):
            jobs[name] = getattr(module, name)
    return jobs
