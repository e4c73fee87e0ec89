"""Spelling groups, source mixes and clusters against direct computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlift.llm import source_mix, spelling
from cohortlift.llm.clustering import cluster_vectors
from cohortlift.llm.source_mix import mix_sources
from cohortlift.llm.spelling import group_spellings


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("portion", [4, 30, 16_000])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, portion):
    monkeypatch.setattr(spelling, "PORTION", portion)
    rng = random.Random(7)
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 8))) for _ in range(30)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaaa"]
    text = []
    for i, stem in enumerate(stems):
        text += [stem.upper().replace("É", "é") if i % 3 else stem] * rng.choice([1, 5, 6, 30, 200])
        for _ in range(4):
            at, letter = rng.randrange(len(stem)), rng.choice("abcé")
            text += [rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])] * rng.choice([4, 5, 6, 30])
    text += ["settled"] * 200 + ["Settle"] * 30 + ["settlé"] * 6  # a form of a form
    rng.shuffle(text)
    rows = [(i, " 7-".join(text[i::9])) for i in range(9)] + [(None, None), (9, ""), (9, "..")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in text)
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if differ_by_one(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    found = {r.word: r for r in group_spellings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.keys() == n.keys() and form["settlé"] == "settle" and form["settle"] == "settled"
    for w, row in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(row) == (w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]])


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "text string"), least_length=3)


def shares(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """What each source gives, by giving out what is left again and again."""
    budget, given = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in given]
        level = (budget - sum(given.values())) / (sum(weights[s] for s in free) or 1)
        above = [s for s in free if weights[s] * level > most * sizes[s]]
        if not above:
            return given | {s: weights[s] * level for s in free}
        given |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("limit", [0, 100_000])
def test_mixes_come_near_their_targets(spark, monkeypatch, limit):
    monkeypatch.setattr(source_mix, "BROADCAST_ROWS", limit)
    rng = random.Random(3)
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "é": 3.0, None: 1.0, "blank": 2.0}
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", "é", None]), " \t".join(["x"] * rng.choice([0, 1, 5, 50]))) for i in range(900)]
    rows += [(-1, "blank", None), (-2, "blank", ""), (None, "b", "no id"), (None, "b", None), (5000, "a", "y " * 700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as place", "3 as row")
    named = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = {}
    for share in (0.3, 1.5, 1.5, 1.9):
        result = mix_sources(docs, named, share).collect()
        assert sorted(map(str, (r[:3] for r in result))) == sorted(map(str, rows)) and {r.place for r in result} == {2}
        sizes, taken = defaultdict(int), defaultdict(int)
        for r in result:
            assert r.size == len((r.text or "").split()) and r.taken in (0, r.size, 2 * r.size)
            sizes[r.source] += r.size
            taken[r.source] += r.taken
        targets = shares(sizes, weights, share, 2)
        for r in result:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert all(abs(taken[s] - targets[s]) <= 350 and abs(taken[s] - targets[s]) <= 25 + 325 * (s == "a") for s in sizes)
        times = {r.doc_id: r.taken for r in result if r.doc_id is not None}
        assert found.setdefault(share, times) == times
    # a larger mix has all that a smaller one has
    assert all(found[0.3][i] <= found[1.5][i] for i in found[0.3] if targets)
    assert mix_sources(docs.limit(0), named).collect() == []


def test_clusters_equal_a_direct_computation(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(300)] + [(i, [0.25, 0.5, 0.5, 1.0]) for i in range(300, 400)]
    rows += [(7, rows[7][1]), (None, [1.0, 2.0, 3.0, 4.0])]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [1.0, math.nan, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as n")
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(range(len(rows)), key=lambda j: (hashlib.sha256(f"3:{'' if rows[j][0] is None else rows[j][0]}".encode()).hexdigest(), rows[j][1]))
    centroids = [points[j][1] for j in order[:8]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(4):
        groups = defaultdict(list)
        for _, v in points:
            groups[nearest(v)[1]].append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found, table_of = cluster_vectors(table.repartition(5), rounds=4, components=4)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, *reversed(nearest(v)))) for i, v in points)
    got = {r.cluster: r for r in table_of.collect()}
    assert [got[i].centroid for i in range(8)] == centroids
    assert sum(r["size"] for r in got.values()) == len(rows) and sum(r.inertia for r in got.values()) == sum(nearest(v)[0] for _, v in points)
    for few in (table.where("vec_id > 899"), table.limit(0)):
        assert [x.collect() for x in cluster_vectors(few, components=4)] == [[], []]
    # values beyond all bounds do not stop the job
    huge = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [r["size"] for r in cluster_vectors(huge, components=2)[1].collect()] == [1, 1]
