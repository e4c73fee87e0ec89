from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from cohortlift.columns import FeatureRoles, feature_roles, resolve_roles
from cohortlift.ml.prep import feature_array, fit_fill_values, impute_median, impute_mode, one_hot_long
from cohortlift.operators.sampling import balanced_weights, stratified_split, holdout_quotas
from cohortlift.sources.tables import read_cohort


def test_median_interpolates_between_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = impute_median(df, ["x"]).first()
    assert (row.fill_value, row.non_null) == (2.5, 4)


def test_median_of_all_null_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = impute_median(df, ["x"]).first()
    assert (row.fill_value, row.non_null) == (None, 0)


def test_mode_ties_go_to_the_smallest_value(spark):
    vals = ["b", "b", "a", "a", "c", None, None, None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    row = impute_mode(df, ["c"]).first()
    assert (row.fill_value, row.rows) == ("a", 2)


def test_one_hot_unseen_value_is_all_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "c string")
    fills = fit_fill_values(train, FeatureRoles(("c",), (), ("c",)))
    score = spark.createDataFrame([(1, "a"), (2, "z")], "k long, c string")
    vectors = {r.k: r.v for r in score.select("k", feature_array(fills).alias("v")).collect()}
    assert vectors == {1: [1.0, 0.0, 0.0], 2: [0.0, 0.0, 0.0]}
    long_rows = one_hot_long(score, fills, ["k"]).collect()
    assert sorted((r.k, r.encoded, r.indicator) for r in long_rows) == [
        (1, "c_a", 1), (1, "c_b", 0), (1, "c_c", 0), (2, "c_a", 0), (2, "c_b", 0), (2, "c_c", 0)]


def test_quotas_share_test_rows_by_largest_remainder():
    assert holdout_quotas({1: 7, 0: 3}, 0.2) == {1: 1, 0: 1}
    assert holdout_quotas({1: 5, 0: 5}, 0.25) == {0: 2, 1: 1}


def test_stratified_split_is_exact_disjoint_and_layout_free(spark):
    rows = [(i, "2026-01-05", int(i % 10 < 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id long, cohort_recharge_date string, future_recharged long") \
        .withColumn("cohort_recharge_date", F.col("cohort_recharge_date").cast("date"))
    a = {r.user_id: r.split for r in stratified_split(df).collect()}
    b = {r.user_id: r.split for r in stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 1000
    test = [u for u, s in a.items() if s == "test"]
    assert len(test) == 200
    assert sum(1 for u in test if u % 10 < 7) == 140


def test_balanced_weights(spark):
    df = spark.createDataFrame([(i, int(i < 7)) for i in range(10)], "k long, future_recharged long")
    w = {r.future_recharged: r.weight for r in balanced_weights(df).collect()}
    assert abs(w[1] - 10 / 14) < 1e-12 and abs(w[0] - 10 / 6) < 1e-12


def test_roles_follow_table_order(spark):
    df = spark.createDataFrame([], "user_id long, cohort_recharge_date date, a double, flag boolean, "
                                   "c string, future_recharged long, exported_at timestamp")
    roles = resolve_roles(df.schema)
    assert roles.features == ("a", "flag", "c") and roles.numeric == ("a", "flag")
    assert [(r.position, r.feature, r.feature_type) for r in feature_roles(df).collect()] == [
        (1, "a", "numeric"), (2, "flag", "numeric"), (3, "c", "categorical")]


def test_read_cohort_csv_nulls_tokens_and_keeps_numbers(spark, tmp_path):
    path = tmp_path / "cohort.csv"
    path.write_text('user_id,amount,country\n1,1.5,India\n2,NA,""\n2,NA,""\n3,2.0,N/A\n')
    schema = "user_id long, amount double, country string"
    rows = read_cohort(spark, str(path), fmt="csv", schema=_parse_datatype_string(schema)).orderBy("user_id").collect()
    assert [(r.user_id, r.amount, r.country) for r in rows] == [(1, 1.5, "India"), (2, None, None), (3, 2.0, None)]


def test_read_cohort_csv_infers_types_after_nulling_tokens(spark, tmp_path):
    path = tmp_path / "infer.csv"
    path.write_text("user_id,cohort_recharge_date,amount,flag,country\n"
                    "1,2026-01-05,1.5,true,India\n2,2026-01-06,NA,false,NA\n3,null,7,,UAE\n")
    df = read_cohort(spark, str(path), fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "date", "double", "boolean", "string"]
    rows = sorted(df.collect(), key=lambda r: r.user_id)
    assert [(r.amount, r.flag, r.country) for r in rows] == [(1.5, True, "India"), (None, False, None),
                                                             (7.0, None, "UAE")]
