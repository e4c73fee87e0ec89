"""Clusters of vectors by distance to centroids, over dictionaries of subvectors.

Vectors become integers and are cut into blocks of neighbouring dimensions. Each portion
of vectors keeps its distinct subvectors once for each block, and for each vector only
their numbers, so nothing is lost. In a round, a subvector's distances to the centroids are
computed once, and a vector's distance is the sum over its blocks. Sums for the next
centroids come from the same dictionaries. Only centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.storage import checkpointed, slices

#: Dimensions of a block.
WIDTH = 2
#: Vectors of a portion, which share their dictionaries.
PORTION = 20_000
#: Larger integers count as this one, so that sums of squares fit 64 bits.
LARGEST = 1 << 26


def as_integers(vectors: pa.Array | pa.ChunkedArray, components: int, scale: int) -> np.ndarray:
    flat = np.array(vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten(), np.float64)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, components)


def encode(rows: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """For each block: the distinct subvectors, and each vector's number among them."""
    entries, codes = [], []
    for first in range(0, rows.shape[1], WIDTH):
        distinct, code = np.unique(rows[:, first : first + WIDTH], axis=0, return_inverse=True)
        entries.append(distinct.astype(np.int32).tobytes())
        codes.append(code.ravel().astype(np.int32).tobytes())
    return entries, codes


class Portion:
    """Encoded vectors, and their nearest centroids."""

    def __init__(self, entries: list[bytes], codes: list[bytes], centroids: np.ndarray):
        starts = range(0, centroids.shape[1], WIDTH)
        self.blocks = []
        distances = 0
        for first, entry, code in zip(starts, entries, codes, strict=True):
            near = centroids[:, first : first + WIDTH]
            distinct = np.frombuffer(entry, np.int32).reshape(-1, near.shape[1]).astype(np.int64)
            numbers = np.frombuffer(code, np.int32)
            distances = distances + ((distinct[:, None] - near[None]) ** 2).sum(axis=2)[numbers]
            self.blocks.append((distinct, numbers))
        self.cluster = distances.argmin(axis=1)
        self.distance = distances[np.arange(len(distances)), self.cluster]

    def sums(self, k: int) -> np.ndarray:
        """The sum of each cluster's vectors: how often it has a subvector, times that."""
        parts = []
        for distinct, numbers in self.blocks:
            times = np.bincount(self.cluster * len(distinct) + numbers, minlength=k * len(distinct))
            parts.append(times.reshape(k, -1) @ distinct)
        return np.hstack(parts)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Each vector's nearest centroid, and the centroids.

    ``vectors`` has vec_id and embedding; vectors with another number of ``components``, or with
    any that is null or not finite, are left out. A component x becomes floor(scale * x), up to
    LARGEST. The first centroids are the ``k`` vectors with the least SHA-256 of seed and vec_id
    (null: empty; equal ones by their components). Each round moves every vector to the nearest
    centroid, the first of equal ones, and each centroid to the mean of its vectors, rounded down;
    one without vectors stays. All of it is exact.

    The first table has vec_id, cluster and distance (squared), one row for each row kept, repeated
    ones too. The second has cluster, centroid, size and inertia (sum of distances; null if it
    does not fit a long). With fewer than ``k`` vectors there are as many clusters; without any,
    both are empty. Other columns are ignored.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == components) & fits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "embedding").limit(k).select("embedding").toArrow()["embedding"]
    centroids = as_integers(first, components, scale)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PORTION):
            if batch.num_rows:
                entries, codes = encode(as_integers(batch["embedding"], components, scale))
                yield pa.RecordBatch.from_pylist([{"ids": batch["vec_id"].to_pylist(), "entries": entries, "codes": codes}], PACKED)

    packed = checkpointed(kept.mapInArrow(pack, "ids array<long>, entries array<binary>, codes array<binary>"))

    def portions(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, Portion]]:
        for batch in slices(batches, 1):
            if batch.num_rows:
                yield batch["ids"].flatten(), Portion(batch["entries"][0].as_py(), batch["codes"][0].as_py(), centroids)

    for _ in range(rounds if len(centroids) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            for _, portion in portions(batches, centroids):
                n = np.bincount(portion.cluster, minlength=len(centroids))
                yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(n), dtype=np.int32), "n": n, "sums": list(portion.sums(len(n)))}, SUMS)

        sums = packed.mapInArrow(add_up, "cluster int, n long, sums array<long>")
        totals = sums.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(components)])
        centroids = centroids.copy()
        for row in totals.where("n > 0").collect():  # one row for each centroid
            centroids[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(components)]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, portion in portions(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(portion.cluster, pa.int32()), pa.array(portion.distance)], ["vec_id", "cluster", "distance"])

    found = checkpointed(packed.mapInArrow(label, "vec_id long, cluster int, distance long"))
    sizes = found.groupBy("cluster").agg(F.count("*").alias("size"), F.try_sum("distance").alias("inertia"))
    table = vectors.sparkSession.createDataFrame([(i, x.tolist()) for i, x in enumerate(centroids)], "cluster int, centroid array<long>")
    filled = F.when(F.col("size").isNull(), 0).otherwise(F.col("inertia"))
    return found, table.join(sizes, "cluster", "left").select("cluster", "centroid", F.coalesce("size", F.lit(0)).alias("size"), filled.alias("inertia"))


PACKED = pa.schema([("ids", pa.list_(pa.int64())), ("entries", pa.list_(pa.binary())), ("codes", pa.list_(pa.binary()))])
SUMS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
