"""Dense vectors agree with the fill values and indicators; written files keep rank order."""

from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.columns import resolve_roles
from cohortlift.operators.ranking import ranked_users
from cohortlift.session import new_work_path
from cohortlift.sources.sinks import write_ordered_csv
from cohortlift.sources.tables import distinct_cohort


def test_vector_is_fills_then_indicators(spark, sf0001):
    vectors = {(r.user_id, r.cohort_recharge_date): r.features
               for r in jobs.assemble_features(spark, sf0001).collect()}
    fills = {r.feature: r.fill_value for r in jobs.impute_median_fill(spark, sf0001).collect()}
    numeric = [f for f, v in fills.items() if v is not None]
    onehot = {}
    for r in jobs.one_hot_encode(spark, sf0001).orderBy("feature").collect():
        onehot.setdefault((r.user_id, r.cohort_recharge_date), []).append((r.feature, r.encoded, r.indicator))
    rows = distinct_cohort(spark, sf0001, "cohort_score").collect()
    assert len(vectors) == len(rows)
    lengths = {len(v) for v in vectors.values()}
    assert len(lengths) == 1
    for row in rows:
        key = (row.user_id, row.cohort_recharge_date)
        vec = vectors[key]
        for i, f in enumerate(numeric):
            raw = row[f]
            expected = fills[f] if raw is None or raw != raw else float(raw)
            assert vec[i] == expected
        order = {f: i for i, f in enumerate(resolve_roles(distinct_cohort(spark, sf0001, "cohort_train")
                                                                .schema).categorical)}
        indicators = [x[2] for x in sorted(onehot[key], key=lambda x: (order[x[0]], x[1]))]
        assert vec[len(numeric):] == [float(x) for x in indicators]
        assert len(vec) == len(numeric) + len(indicators)


def test_ranked_file_has_header_and_rank_order(spark):
    df = spark.range(300).select(F.col("id").alias("user_id"),
                                 F.lit("2026-01-27").cast("date").alias("cohort_recharge_date"),
                                 ((F.col("id") * 37) % 101 / 100.0).alias("propensity_score"))
    path = new_work_path(spark, "ranked_csv")
    write_ordered_csv(ranked_users(df), path, ["score_rank"], drop=["score_rank"])
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["user_id", "cohort_recharge_date", "propensity_score", "score_decile"]
    files = sorted(spark.sparkContext.wholeTextFiles(path + "/part-*").collect())
    lines = [line for _, text in files for line in text.splitlines() if not line.startswith("user_id")]
    scores = [(-float(x.split(",")[2]), int(x.split(",")[0])) for x in lines]
    assert scores == sorted(scores) and len(scores) == 300
