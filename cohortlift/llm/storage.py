"""Results kept in the folder that the whole cluster shares, and their schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlift.session import shared_dir


def checkpointed(table: DataFrame) -> DataFrame:
    """The table, computed once and written to the shared checkpoint folder."""
    shared_dir(table.sparkSession)
    return table.checkpoint(eager=True)


def with_fields(table: DataFrame, more: str) -> StructType:
    """The table's schema with more columns after its own."""
    return StructType([*table.schema.fields, *StructType.fromDDL(more).fields])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 400) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs many times a text's size.
    An empty batch stays."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)
