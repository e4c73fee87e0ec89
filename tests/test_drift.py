"""Feature drift equals a direct computation of the population stability index."""

import math

from cohortlift.operators.drift import feature_drift, numeric_cut_points


def psi(p_counts, q_counts, eps=1e-4):
    buckets = set(p_counts) | set(q_counts)
    tp, tq = sum(p_counts.values()), sum(q_counts.values())
    total = 0.0
    for b in buckets:
        p = max(p_counts.get(b, 0) / tp, eps)
        q = max(q_counts.get(b, 0) / tq, eps)
        total += (q - p) * math.log(q / p)
    return total


def test_drift_matches_brute_force(spark):
    train_rows = [(float(i % 37) if i % 11 else None, "a" if i % 3 else ("b" if i % 5 else None)) for i in range(600)]
    score_rows = [(float(i % 53) if i % 7 else float("nan"), "a" if i % 2 else ("c" if i % 4 else "")) for i in range(300)]
    train = spark.createDataFrame(train_rows, "x double, c string")
    score = spark.createDataFrame(score_rows, "x double, c string")
    got = {r.feature: r for r in feature_drift(train, score, ["x"], ["c"]).collect()}
    cuts = numeric_cut_points(train, ["x"])["x"]

    def bucket(v):
        if v is None or v != v:
            return "missing"
        return sum(1 for c in cuts if c < v)

    def counts(values, f):
        out = {}
        for v in values:
            out[f(v)] = out.get(f(v), 0) + 1
        return out

    px = counts([r[0] for r in train_rows], bucket)
    qx = counts([r[0] for r in score_rows], bucket)
    assert abs(got["x"].psi - psi(px, qx)) < 1e-9
    assert abs(got["x"].train_missing_share - px["missing"] / 600) < 1e-12
    train_c = ["unknown" if not r[1] else r[1] for r in train_rows]
    top = {"a", "b", "unknown"}
    collapse = lambda v: ("unknown" if not v else v) if ("unknown" if not v else v) in top else "Other"
    pc = counts([r[1] for r in train_rows], collapse)
    qc = counts([r[1] for r in score_rows], collapse)
    assert abs(got["c"].psi - psi(pc, qc)) < 1e-9
    assert got["c"].buckets == len(set(pc) | set(qc))
    assert got["c"].feature_type == "categorical" and got["x"].feature_type == "numeric"
    assert set(train_c) == top


def test_same_cohort_has_no_drift(spark, sf001):
    from cohortlift import jobs
    from cohortlift.columns import resolve_roles
    from cohortlift.sources.tables import distinct_cohort
    rows = distinct_cohort(spark, sf001, "cohort_train")
    roles = resolve_roles(rows.schema)
    out = feature_drift(rows, rows, roles.numeric, roles.categorical).collect()
    assert len(out) == len(roles.features) and all(abs(r.psi) < 1e-12 for r in out)
    assert jobs.feature_drift(spark, sf001).count() == len(roles.features)
