"""Near-duplicate vectors against all pairs, on small rows with copies, odd vectors and crowded buckets."""

import math

import numpy as np
import pytest

from tally.llm import vectors
from tally.llm.components import connected_components

SCHEMA = "vec_id bigint, embedding array<float>, id string, n int, links int"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2) for i, v in rows], SCHEMA)


def all_pairs(rows, threshold):
    """Links and smallest reachable id of every row, from the cosine of every pair."""
    usable = [i for i, (_, v) in enumerate(rows) if v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    near = np.zeros((len(rows), len(rows)), bool)
    for a in usable:
        for b in usable:
            x, y = np.float32(rows[a][1]).astype(float), np.float32(rows[b][1]).astype(float)
            near[a, b] = a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold
    label = vectors._roots(near)
    ids = [i for i, _ in rows]
    smallest = {k: min((i for i, other in zip(ids, label) if other == k and i is not None), default=None) for k in set(label)}
    return sorted(((i, int(near[r].sum()), smallest[label[r]], i == smallest[label[r]]) for r, i in enumerate(ids)), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 24))
    found = [(100 + i, c) for i, c in enumerate(rng.standard_normal((40, 24)))]
    found += [(200 + i, centres[i % 6] + rng.standard_normal(24) * (0.05 + 0.2 * (i % 5))) for i in range(90)]
    found += [(400 - i, centres[0]) for i in range(30)] + [(7, centres[0]), (7, centres[0]), (None, centres[1])]  # copies, a repeated id, no id
    found += [(1, None), (2, []), (3, [0.0] * 24), (4, [None] * 24), (5, [float("nan")] * 24), (6, [float("inf")] + [1.0] * 23), (8, [1.0] * 3), (9, [1.0] * 3)]
    return found


def test_equals_all_pairs(spark, rows):
    got = vectors.near_duplicate_vectors(frame(spark, rows).repartition(5))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == all_pairs(rows, 0.9)


def test_crowded_buckets_are_cut_into_chunks_without_losing_or_repeating_links(spark, rows):
    usable = [(i, [float(x) for x in v], 1) for i, (_, v) in enumerate(rows[:130])]
    distinct = spark.createDataFrame(usable, "id bigint, vector array<float>, n bigint")
    plan, seen = vectors.plan_hashes(24, 130, 0.9), []
    for chunk in (7, 10_000):
        links = vectors.near_links(distinct, plan, 0.9, chunk).cache()
        counts = {r[0]: r[1] for r in links.groupBy("id").sum("links").collect()}
        groups = {r.node: r.component for r in connected_components(links.selectExpr("id a", "root b")).collect()}
        seen.append((counts, groups))
    assert seen[0] == seen[1]
    want = {i: n for i, (_, n, _, _) in enumerate(sorted(all_pairs([(i, v) for i, v, _ in usable], 0.9))) if n}
    assert seen[0][0] == want


def test_finds_nearly_all_pairs_at_the_threshold_with_several_hashes(spark):
    rng = np.random.default_rng(9)
    a, b = rng.standard_normal((2, 3000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    plan = vectors.plan_hashes(32, 10**7, 0.9)
    assert plan.hashes > 1
    x, y = a, 0.9 * a + math.sqrt(1 - 0.81) * b
    met = np.zeros(3000, bool)
    for t in range(plan.tables):
        p, q = plan.buckets(x, t), plan.buckets(y, t)
        met |= (p[:, :, None] == q[:, None, :]).any((1, 2))
    assert met.mean() > 0.99


def test_no_rows_and_no_usable_rows(spark):
    assert vectors.near_duplicate_vectors(frame(spark, [])).count() == 0
    assert [tuple(r) for r in vectors.near_duplicate_vectors(frame(spark, [(1, None)])).collect()] == [(1, 0, 1, True)]
    with pytest.raises(ValueError):
        vectors.near_duplicate_vectors(frame(spark, []), threshold=0)
