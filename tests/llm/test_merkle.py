"""Manifests against trees built level by level in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, i):
    found = []
    for level in tree[:-1]:
        found.append((bool(i & 1), level[i ^ 1] if i ^ 1 < len(level) else None))
        i >>= 1
    return found


def expected(rows):
    """(id, leaf, subroot, root, proof) of (group, id, value) rows."""
    groups = {}
    for group, i, value in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, value)))
        groups.setdefault(group, []).append(((i is not None, i or 0), leaf, i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([x[1] for x in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    return sorted(
        ((x[2], x[1], trees[g][-1][0], top[-1][0], siblings(trees[g], k) + siblings(top, j)) for j, g in enumerate(names) for k, x in enumerate(sorted(groups[g]))),
        key=repr,
    )


def rows_of(sizes):
    return [(g, i, f"ä{i}" if i % 3 else None) for g, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("levels_a_part", [1, 2, 11])
def test_manifest_equals_plain_trees(spark, levels_a_part):
    rows = rows_of({None: 1, "": 2, "z": 5, "é": 3, "en": 37}) + [("en", 5, "again"), ("en", 5, "again"), ("en", None, "x")]
    docs = spark.createDataFrame(rows, "lang string, doc_id bigint, text string").withColumn("tree", F.lit("clash")).withColumn("digest", F.lit(3))
    got = merkle.manifest(docs.repartition(3), merkle.row_digest("doc_id", "text"), keep=("tree", "digest"), levels=levels_a_part)
    found = got.withColumn("back", merkle.root_from(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.back == r.root and r.tree == "clash" and r.digest == 3 for r in found)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(n) for n in r.proof]) for r in found), key=repr) == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame(rows_of({"en": 9, "fr": 4}), "lang string, doc_id bigint, text string")
    # The altered text is made up for the test.
    received = F.when(F.col("doc_id") == 3, merkle.row_digest("doc_id", F.lit("forged"))).otherwise(merkle.row_digest("doc_id", "text"))
    got = merkle.manifest(docs.withColumn("received", received), merkle.row_digest("doc_id", "text"), keep=("received",))
    wrong = got.where(merkle.root_from(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3, 3]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([("en", 1, "a")], "lang string, doc_id bigint, text string")
    [row] = merkle.manifest(docs, merkle.row_digest("text")).collect()
    assert row.leaf == row.subroot == row.root == digest("1:a") and row.proof == []
    assert merkle.manifest(docs.where("false"), merkle.row_digest("text")).count() == 0


def test_missing_nodes_are_the_fewest_that_give_the_root():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 8, 13):
        tree = levels([str(i) for i in range(size)])
        for _ in range(20):
            known = np.flatnonzero(rng.random(size) < 0.4)
            if not len(known):
                continue
            have = {(0, int(i)) for i in known} | set(missing := merkle.missing_nodes(known, size))
            for level in range(1, len(tree)):
                have |= {(level, i) for i in range(len(tree[level])) if all((level - 1, c) in have for c in (2 * i, 2 * i + 1) if c < len(tree[level - 1]))}
            assert (len(tree) - 1, 0) in have
            # A node below which nothing is known can't be computed; any that has a known leaf below is not asked for.
            assert all(not (known >> level == i).any() for level, i in missing)
