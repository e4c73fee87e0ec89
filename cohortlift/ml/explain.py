"""Why a score is what it is: Shapley values of a boosted-tree model's features.

In every tree the features that are not known yet are averaged out by how many training rows
went each way.  What a leaf adds then depends only on which features of its path the row
satisfies.  These few cases are tabulated once per leaf, so explaining a row is a lookup for
each leaf.  All 0/1 slots of a category count as one feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cohortlift.columns import check_scoring_columns
from cohortlift.ml.model import CohortModel
from cohortlift.session import active_session, new_work_path

_VECTOR = "__explained"


class Leaf(NamedTuple):
    """One leaf: for each feature of its path the splits as (slot, values that go left or a
    threshold, is it a threshold, must the row go left), and what the leaf gives each feature
    for every combination of satisfied features."""

    features: list[int]
    splits: list[list[tuple[int, tuple[float, ...], bool, bool]]]
    gives: np.ndarray


def shares(value: float, ratio: np.ndarray) -> np.ndarray:
    """Shapley values in the game ``value`` times, for each player, 1 or 0 if known (satisfied or
    not) and ``ratio`` if unknown: one row for each combination of satisfied players, whose bits
    number it."""
    m = len(ratio)
    satisfied = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    out = np.zeros((1 << m, m))
    for i in range(m):
        # sums over coalitions of the others, by size
        by_size = np.ones((1, 1 << m))
        for j in range(m):
            if j != i:
                by_size = np.vstack([by_size * ratio[j], np.zeros((1, 1 << m))]) + np.vstack([np.zeros((1, 1 << m)), by_size * satisfied[:, j]])
        weight = np.array([factorial(s) * factorial(m - s - 1) / factorial(m) for s in range(m)])
        out[:, i] = value * (satisfied[:, i] - ratio[i]) * (weight @ by_size)
    return out


def leaves(model: CohortModel, features: Sequence[str]) -> tuple[list[Leaf], float]:
    """The leaves of all trees, in log odds, and the log odds expected of a training row.

    The trees are read from the model as Spark saves it.  Their size is set by the model's settings.
    """
    if not isinstance(model.classifier, GBTClassificationModel):
        raise TypeError("only scores of boosted trees can be explained")
    spark = active_session()
    path = new_work_path(spark, "explained_model")
    model.classifier.write().overwrite().save(path)
    nodes = {(r["treeID"], r["id"]): r for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    found, base = [], 0.0
    for tree, weight in enumerate(model.classifier.treeWeights):
        todo = [(0, {}, {})]
        while todo:
            at, splits, ratios = todo.pop()
            node = nodes[tree, at]
            if node["leftChild"] < 0:
                value = 2 * weight * node["prediction"]  # the log odds are twice the sum of the trees
                ratio = np.array(list(ratios.values()))
                base += value * ratio.prod()
                if splits:
                    found.append(Leaf(list(splits), list(splits.values()), shares(value, ratio)))
                continue
            slot, values, categories = node["split"]
            feature = features.index(model.sources[slot])
            for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
                part = nodes[tree, child]["rawCount"] / node["rawCount"]
                split = (slot, tuple(values), categories < 0, left)
                todo.append((child, splits | {feature: [*splits.get(feature, []), split]}, ratios | {feature: ratios.get(feature, 1.0) * part}))
    return found, base


def contributions(rows: np.ndarray, found: list[Leaf], n_features: int) -> np.ndarray:
    """What each feature adds to the log odds of each row of slot values."""
    out = np.zeros((n_features, len(rows)))
    slots = np.ascontiguousarray(rows.T)
    for leaf in found:
        case = np.zeros(len(rows), np.int64)
        for i, splits in enumerate(leaf.splits):
            fits = np.ones(len(rows), bool)
            for slot, values, is_threshold, left in splits:
                fits &= (slots[slot] <= values[0] if is_threshold else np.isin(slots[slot], values)) == left
            case |= fits.astype(np.int64) << i
        for i, feature in enumerate(leaf.features):
            out[feature] += leaf.gives[case, i]
    return out.T


def explain_scores(model: CohortModel, df: DataFrame, keys: Sequence[str], features: Sequence[str] | None = None,
                   score_col: str = "propensity_score") -> DataFrame:
    """One row for each row of ``df`` and feature: the keys, ``feature``, ``contribution`` (its Shapley
    value in the row's log odds), ``base_value`` (the log odds before any feature is known) and the score.

    A row's contributions and the base value add up to the log odds of its score.  ``features`` may
    name more than the model uses; those contribute 0.
    """
    names = list(features or model.features)
    check_scoring_columns(df, model.features)
    found, base = leaves(model, names)
    score = vector_to_array("probability")[1].alias(score_col)
    scored = model.pipeline.transform(df).select(*keys, score, vector_to_array(model.classifier.getFeaturesCol()).alias(_VECTOR))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch[_VECTOR].flatten().to_numpy(zero_copy_only=False)
            added = contributions(flat.reshape(batch.num_rows, -1), found, len(names)) if batch.num_rows else np.zeros((0, len(names)))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(names)
            column = pa.ListArray.from_arrays(ends, added.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], "added"])

    kept = scored.select(*keys, score_col).schema
    explained = scored.mapInArrow(explain, StructType([*kept.fields, StructField("added", ArrayType(DoubleType()))]))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in names]).alias("feature"), F.col("added").alias("contribution"))
    return (explained.select(*keys, score_col, F.inline(pairs).alias("feature", "contribution"))
            .select(*keys, "feature", "contribution", F.lit(base).alias("base_value"), score_col))
