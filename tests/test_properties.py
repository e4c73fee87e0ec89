"""Property tests: decile sizes, split quotas and layout independence."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlift.operators.ranking import rank_rows, score_deciles
from cohortlift.operators.sampling import holdout_quotas


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=0, max_value=5000), st.integers(min_value=0, max_value=5000),
       st.sampled_from([0.1, 0.2, 0.25, 0.33, 0.5]))
def test_quotas_are_exact_and_close_to_shares(n0, n1, share):
    counts = {0: n0, 1: n1}
    q = holdout_quotas(counts, share)
    n = n0 + n1
    assert sum(q.values()) == (math.ceil(share * n) if n else 0)
    for c, k in counts.items():
        assert 0 <= q[c] <= k
        if n:
            assert abs(q[c] - math.ceil(share * n) * k / n) < 1


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=10, max_value=400), st.integers(min_value=1, max_value=6))
def test_decile_sizes_differ_by_at_most_one(spark, n, parts):
    df = spark.range(n).select(F.col("id").alias("user_id"), (F.col("id") % 17 / 16.0).alias("propensity_score"),
                               F.lit("2026-01-27").cast("date").alias("cohort_recharge_date")).repartition(parts)
    rows = score_deciles(df).collect()
    sizes = Counter(r.score_decile for r in rows)
    assert set(sizes) == set(range(1, 11))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    ordered = sorted(rows, key=lambda r: (-r.propensity_score, r.user_id))
    assert [r.score_decile for r in ordered] == sorted(r.score_decile for r in ordered)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300), st.integers(1, 5))
def test_ranks_do_not_depend_on_partition_count(spark, scores, parts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "k long, s long")
    got = {r.k: r.r for r in rank_rows(df, [F.col("s").desc(), F.col("k")], rank_col="r",
                                       num_partitions=parts).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(enumerate(scores), key=lambda x: (-x[1], x[0])))}
    assert got == want
