"""From raw columns to the model's feature vector."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array

from cohortlift.columns import resolve_roles
from cohortlift.ml.model import CohortModel, ModelSettings, fit_model, preprocessing
from cohortlift.ml.prep import feature_array, fit_fill_values

COLUMNS = "user_id long, amount double, campaign string, campaign_group string, empty string, future_recharged long"


def test_vector_has_a_slot_for_each_training_value(spark):
    rows = [(1, 1.0, "b", "x'y", None, 0), (2, None, "a", "", None, 1), (3, 3.0, "b", "x'y", "", 1)]
    train = spark.createDataFrame(rows, COLUMNS)
    new = spark.createDataFrame([(4, float("nan"), None, "x'y", "new", 0), (5, 7.0, "unseen", None, None, 0)], COLUMNS)
    fills = fit_fill_values(train, resolve_roles(train.schema))
    made = Pipeline(stages=preprocessing(fills)).fit(train).transform(new)
    found = {r.user_id: (r.made, r.array) for r in made.select("user_id", vector_to_array("__features").alias("made"), feature_array(fills).alias("array")).collect()}
    assert found == {4: ([2.0, 0.0, 1.0, 1.0],) * 2, 5: ([7.0, 0.0, 0.0, 1.0],) * 2}
    assert fills.slot_names() == ["amount", "campaign_a", "campaign_b", "campaign_group_x'y"]
    assert fills.slot_sources() == ["amount", "campaign", "campaign", "campaign_group"]


def test_category_of_ten_thousand_values(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id user_id", "id % 7D amount", "concat('c', id % 10000) campaign", "'g' campaign_group",
                                          "cast(null as string) empty", "cast(id % 7 > 3 as long) future_recharged")
    model = fit_model(rows, resolve_roles(rows.schema), settings=ModelSettings(num_trees=2, max_depth=2, fit_rows=15_000))
    assert 8_000 < len(model.slots) < 10_003
    assert model.slot_sources()[-1] == ("campaign_group_g", "campaign_group", "indicator")
    scored = model.score(rows)
    assert scored.columns == [*rows.columns, "propensity_score"]
    assert scored.where("(propensity_score > 0.5) != (future_recharged = 1)").count() == 0
    model.save(str(tmp_path))
    assert CohortModel.load(spark, str(tmp_path)).slot_sources() == model.slot_sources()
