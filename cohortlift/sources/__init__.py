"""Readers and writers: feed tables, cohort exports, scored files and reports."""

from cohortlift.sources.sinks import write_ordered_csv, write_partitions, write_report, write_scores
from cohortlift.sources.tables import (
    MISSING_TOKENS,
    SCHEMAS,
    clean_cohort,
    distinct_cohort,
    infer_text_schema,
    read_cohort,
    read_table,
    table_path,
)

__all__ = [
    "MISSING_TOKENS",
    "SCHEMAS",
    "clean_cohort",
    "distinct_cohort",
    "infer_text_schema",
    "read_cohort",
    "read_table",
    "table_path",
    "write_ordered_csv",
    "write_partitions",
    "write_report",
    "write_scores",
]
