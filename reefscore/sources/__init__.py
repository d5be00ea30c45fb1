"""Readers and writers for the survey archive: declared schemas, staging, current metadata."""

from reefscore.sources.schemas import SCHEMAS, SCORE_COLUMNS, SCORECARD, SURVEY_TABLES
from reefscore.sources.tables import (
    SchemaMismatchError,
    Synthesis,
    latest_uploads,
    load_inputs,
    read_table,
    stage_synthesis,
    table_path,
    write_table,
)
from reefscore.sources.workspace import job_dir, shared_dir

__all__ = [
    "SCHEMAS",
    "SCORE_COLUMNS",
    "SCORECARD",
    "SURVEY_TABLES",
    "SchemaMismatchError",
    "Synthesis",
    "job_dir",
    "latest_uploads",
    "load_inputs",
    "read_table",
    "shared_dir",
    "stage_synthesis",
    "table_path",
    "write_table",
]
