"""Blocks of neighbouring documents, the unit in which jobs work on texts.

A block holds a few megabytes of text. Numbers of blocks ascend with doc_id, so
an order of blocks is an order of documents. A job that needs facts from other
blocks sends keys in packed arrays, one row for each block and bucket of keys:
a key that stands in very many documents costs one entry for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def by_block(docs: DataFrame, size: int, block_bytes: int) -> DataFrame:
    """Columns block, doc_id, text. Blocks are ranges of doc_id with about
    ``block_bytes`` of the ``size`` bytes of text; a null id comes first."""
    docs = docs.select("doc_id", "text")
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    count = math.ceil(size / block_bytes)
    cuts: list[float] = []
    if count > 1:
        shares = [i / count for i in range(1, count)]
        cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("double"), shares, 20 * count)).first()[0] or []
    bounds = [-math.inf, *sorted(set(cuts)), math.inf]
    split = Bucketizer(splits=bounds if len(bounds) > 2 else [-math.inf, 0.0, math.inf], inputCol="at", outputCol="block")
    return split.transform(docs.withColumn("at", order)).select(F.col("block").cast("long").alias("block"), "doc_id", "text")


def in_order(table: pa.Table) -> pa.Table:
    """The block's rows by doc_id, null first; equal ids by text."""
    return table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))


def packed(bucket: np.ndarray, count: int, *arrays: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The arrays' entries for each bucket that has any, in their order."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(count + 1))
    sorted_arrays = [x[order] for x in arrays]
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), [x[edges[i] : edges[i + 1]].tobytes() for x in sorted_arrays]


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of a column joined, and the number of entries of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array([len(x) for x in parts], np.int64)
