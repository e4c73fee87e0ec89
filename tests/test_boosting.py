"""The faster fit of boosted trees learns the trees of MLlib's own fit."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlift.columns import resolve_roles
from cohortlift.ml.boosting import BoostedTrees, Block, Layout, blocks_of, slots_of, sums, thresholds
from cohortlift.ml.model import ModelSettings, boosted_trees, fit_model

SETTINGS = ModelSettings(num_trees=12, learning_rate=0.1, checkpoint_interval=5)


@pytest.fixture(scope="module")
def rows(spark):
    """Users with 40 cities and some missing values; big spenders of few cities come back more often."""
    draw = lambda k, n: F.pmod(F.xxhash64("user_id", F.lit(k)), F.lit(n))
    users = spark.range(6_000).withColumnRenamed("id", "user_id")
    made = users.select("user_id", F.lit("2026-01-05").cast("date").alias("cohort_recharge_date"),
                        F.when(draw(1, 50) > 0, draw(2, 3_000) / 7).alias("spend"), draw(3, 4).alias("visits"),
                        F.when(draw(4, 30) > 0, F.concat(F.lit("city "), draw(5, 40))).alias("city"),
                        F.when(draw(6, 3) > 0, F.lit("android")).otherwise("ios").alias("device"))
    chance = F.coalesce("spend", F.lit(0)) / 6 + F.when(F.col("city").isin("city 3", "city 8", "city 21"), 30).otherwise(0) + 3 * F.col("visits")
    return made.withColumn("future_recharged", (draw(7, 100) < chance).cast("int")).persist()


def test_trees_equal_those_of_mllib(rows):
    roles = resolve_roles(rows.schema)
    plain = GBTClassifier(maxIter=12, stepSize=0.1, maxDepth=5, minInstancesPerNode=20, maxBins=255, seed=42)
    expected, found = fit_model(rows, roles, settings=SETTINGS, classifier=plain), fit_model(rows, roles, settings=SETTINGS)
    assert isinstance(boosted_trees(SETTINGS), BoostedTrees)
    both = found.score(expected.score(rows, "expected"), "found")
    assert both.where("abs(expected - found) > 1e-9").isEmpty()
    assert [t.numNodes for t in found.classifier.trees] == [t.numNodes for t in expected.classifier.trees]
    assert np.allclose(found.classifier.treeWeights, expected.classifier.treeWeights)
    assert found.classifier.getMaxDepth() == 5


def test_a_row_is_held_by_its_features_not_by_its_slots(rows):
    roles = resolve_roles(rows.schema)
    model = fit_model(rows, roles, settings=ModelSettings(num_trees=1))
    vectors = model.pipeline.transform(rows).select(F.lit(1.0).alias("label"), F.lit(1.0).alias("weight"), F.col("__features").alias("features"))
    layout = Layout([0, 1], [np.array([100.0]), np.array([0.0, 1.0])], list(range(2, len(model.slots))))
    blocks = blocks_of(vectors, layout).collect()
    assert len(model.slots) == 44 and sum(len(x.label) for x in blocks) == 6_000
    assert {(len(x.bins), len(x.ones)) for x in blocks} == {(2, 2)}
    slots = np.array([r[0] for r in vectors.select(vector_to_array("features")).collect()])
    set_slots = np.bincount(np.concatenate([x.ones.ravel() for x in blocks]), minlength=42)
    assert (set_slots == slots[:, 2:].sum(axis=0)).all()


def test_many_values_are_parted_evenly():
    values = np.arange(1_000.0)
    assert thresholds(values[:4], np.ones(4), 3).tolist() == [0.5, 1.5, 2.5]
    assert thresholds(values, np.ones(1_000), 3).tolist() == [249.5, 499.5, 749.5]


def test_sums_take_no_room_for_bins_that_a_number_lacks():
    layout = Layout([0, 1], [np.arange(254.0), np.array([0.5])], [2, 3])
    block = Block(np.array([[0, 254, 7], [1, 0, 1]], np.uint8), np.array([[0, 2, 1]], np.uint8), np.array([1, -1, 1]), np.array([2.0, 1.0, 1.0]),
                  np.zeros(3), np.array([1.0, -1.0, 0.5]))
    found = sums(block, {}, [0], layout)
    assert found.shape == (3, 1, 255 + 2 + 2 + 1)
    assert found[:, 0, 255:].tolist() == [[1, 2, 1, 1, 3], [1, 3, 2, 1, 4], [-1, 2.5, 2, 0.5, 1.5]]


def test_sparse_and_dense_vectors_give_the_same_slots():
    kept = [{"type": 0, "size": 4, "indices": [1, 3], "values": [5.0, 1.0]}, {"type": 1, "size": None, "indices": None, "values": [0.0, 5.0, 0.0, 1.0]},
            {"type": 0, "size": 4, "indices": [], "values": []}]
    vectors = pa.array(kept, pa.struct({"type": pa.int8(), "size": pa.int32(), "indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}))
    assert slots_of(vectors, 4).tolist() == [[0, 5, 0, 1], [0, 5, 0, 1], [0, 0, 0, 0]]


def test_other_labels_are_an_error(rows):
    with pytest.raises(ValueError, match="label"):
        fit_model(rows.withColumn("future_recharged", F.col("visits")), resolve_roles(rows.schema), settings=SETTINGS)
