from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlift.operators.ranking import rank_rows, running_counts, score_deciles, score_rank, top_percent

DAY = "2026-01-27"


def scored(spark, scores):
    rows = [(i, float(s) if s is not None else None) for i, s in enumerate(scores)]
    return (spark.createDataFrame(rows, "user_id long, propensity_score double")
            .withColumn("cohort_recharge_date", F.lit(DAY).cast("date")))


def deciles_by_rank(spark, n):
    out = score_deciles(scored(spark, [n - i for i in range(n)])).orderBy(F.desc("propensity_score"))
    return [r.score_decile for r in out.collect()]


def test_deciles_cut_rank_quantiles_not_ntile(spark):
    assert deciles_by_rank(spark, 13) == [1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10]


def test_decile_sizes_for_25_rows(spark):
    sizes = Counter(deciles_by_rank(spark, 25))
    assert [sizes[d] for d in range(1, 11)] == [3, 2, 3, 2, 3, 2, 2, 3, 2, 3]


@pytest.mark.parametrize("n,expected", [(5, [1, 3, 5, 8, 10]), (2, [1, 10]), (1, [1])])
def test_deciles_of_tiny_cohorts(spark, n, expected):
    assert deciles_by_rank(spark, n) == expected


def test_equal_scores_rank_by_key_under_any_partitioning(spark):
    df = scored(spark, [0.5] * 2000).repartition(13)
    ranks = {r.user_id: r.score_rank for r in score_rank(df).collect()}
    assert ranks == {i: i + 1 for i in range(2000)}


def test_ranks_are_a_permutation_and_independent_of_layout(spark):
    scores = [((i * 7919) % 101) / 100 for i in range(3000)]
    a = {r.user_id: r.score_rank for r in score_rank(scored(spark, scores)).collect()}
    b = {r.user_id: r.score_rank for r in score_rank(scored(spark, scores).repartition(5)).collect()}
    assert sorted(a.values()) == list(range(1, 3001))
    assert a == b
    brute = sorted(range(3000), key=lambda i: (-scores[i], i))
    assert all(a[u] == pos + 1 for pos, u in enumerate(brute))


def test_grouped_ranks_restart_per_group(spark):
    rows = [(i, i % 3, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g long, s double")
    out = rank_rows(df, [F.col("s").desc(), F.col("k").asc()], ["g"], rank_col="r", count_col="n").collect()
    for g in range(3):
        members = sorted((r for r in out if r.g == g), key=lambda r: r.r)
        assert [r.r for r in members] == list(range(1, 101))
        assert all(r.n == 100 for r in members)
        brute = sorted((x for x in rows if x[1] == g), key=lambda x: (-x[2], x[0]))
        assert [r.k for r in members] == [x[0] for x in brute]


@pytest.mark.parametrize("n,pct,rows", [(1500, 10, 150), (64, 10, 6), (5, 10, 1), (0, 10, 0), (64, 20, 12)])
def test_top_slice_sizes(spark, n, pct, rows):
    df = scored(spark, [(i * 37 % 1000) / 1000 for i in range(n)]) if n else \
        spark.createDataFrame([], "user_id long, propensity_score double, cohort_recharge_date date")
    assert top_percent(df, pct).count() == rows


def test_top_slice_is_not_decile_one(spark):
    df = scored(spark, [(i * 37 % 1000) / 1000 for i in range(64)])
    decile_one = score_deciles(df).where("score_decile = 1").count()
    assert decile_one == 7
    assert top_percent(df, 10).count() == 6


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_offsets_across_many_range_partitions(spark, parts):
    rows = [(i, float((i * 31) % 17), i % 4) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, s double, g long")
    flat = {r.k: r.r for r in rank_rows(df, [F.col("s").desc(), F.col("k").asc()], rank_col="r",
                                        num_partitions=parts).collect()}
    brute = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert all(flat[x[0]] == i + 1 for i, x in enumerate(brute))
    grouped = rank_rows(df, [F.col("s").asc(), F.col("k").asc()], ["g"], rank_col="r", count_col="n",
                        num_partitions=parts).collect()
    for g in range(4):
        members = sorted((x for x in rows if x[2] == g), key=lambda x: (x[1], x[0]))
        got = {r.k: (r.r, r.n) for r in grouped if r.g == g}
        assert all(got[x[0]] == (i + 1, 500) for i, x in enumerate(members))


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_a_missing_score_stops_the_ranking(spark, missing):
    with pytest.raises(Exception, match="propensity_score is missing"):
        score_rank(scored(spark, [0.5, missing, 0.1])).collect()


def test_running_counts_of_values_that_most_rows_share(spark):
    rows = [(g, v, 900 if v == 0 else 1) for g in ("a", "b") for v in range(100)]
    df = spark.createDataFrame(rows, "g string, v long, n long").repartition(7)
    out = running_counts(df, [F.col("v").asc()], "n", ["g"]).collect()
    assert len(out) == 200
    assert all(r.rows_before == (0 if r.v == 0 else 899 + r.v) and r.rows_total == 999 for r in out)
