from pyspark.sql import functions as F

from cohortlift.functions.scalar import round4

DAY = "2026-01-27"


def frame(spark, rows, schema="user_id long, propensity_score double, future_recharged long"):
    return spark.createDataFrame(rows, schema).withColumn("cohort_recharge_date", F.lit(DAY).cast("date"))


def test_round4_halves_to_even(spark):
    assert spark.range(1).select(round4(F.lit(0.03125)).alias("r")).first().r == 0.0312
