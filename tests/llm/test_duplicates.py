"""Exact and near duplicates against brute force, on small rows with nulls, repeats and ties."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tally.llm import exact_dedup, simhash
from tally.llm.components import connected_components

ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, " a"), (7, "b"), (7, "b"), (None, "a"), (None, "lonely"), (8, "ä" * 50_000), (9, "ä" * 50_000)]


def expected():
    groups = {}
    for i, t in ROWS:
        groups.setdefault(t or "", []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""]) for i, t in ROWS), key=repr)


def test_exact_groups(frame):
    got = exact_dedup.duplicate_groups(frame(ROWS).repartition(5))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == expected()


def test_texts_that_share_a_digest_stay_apart(frame):
    got = exact_dedup.duplicate_groups(frame(ROWS), digest=lambda text: F.lit(b"same"))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == expected()
    assert exact_dedup.deduplicate(frame(ROWS), digest=lambda text: F.lit(b"same")).count() == 6


def test_deduplicate_keeps_one_whole_row_of_each_text(frame):
    docs = frame(ROWS)
    got = exact_dedup.deduplicate(docs)
    assert got.schema.names == docs.schema.names
    assert sorted((r.doc_id, (r.text or "")[:9]) for r in got.where("doc_id is not null").collect()) == [(2, "a"), (5, ""), (6, " a"), (7, "b"), (9, "ä" * 9)]
    assert exact_dedup.deduplicate(frame([])).count() == 0 and exact_dedup.duplicate_groups(frame([])).count() == 0


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values, bits):
    """Smallest index reachable from each value, by repeated minima over all pairs."""
    v = np.array(values, np.uint64)
    near = np.bitwise_count(v[:, None] ^ v[None, :]) <= bits
    label = np.arange(len(v))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_fingerprint_counts_repeated_shingles():
    for text in (None, "", " \n", "One", "ONE two", "a b c d", "É a b c d", "x y " * 40 + "z", "\u00a0 a\x0bb"):
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_near_duplicates_equal_all_pairs(frame):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 120)) for _ in range(12)]
    rows = [(100 - i, b) for i, b in enumerate(base)] + [(200 + i, base[i % 3].replace("w7", "v7", 1) + " end" * (i % 4)) for i in range(40)]
    rows += [(7, None), (5, "  "), (None, base[0]), (88, base[12 - 1]), (88, base[12 - 1])]
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(rows), max_bits=6).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    label = linked(prints, 6)
    small = {k: min(i for (i, _), x in zip(rows, label) if x == k and i is not None) for k in set(label)}
    assert got == {(i, f"{p:016x}", small[k]) for (i, _), p, k in zip(rows, prints, label)}
    kept = simhash.keep_first(frame(rows), max_bits=6)
    assert {r.doc_id for r in kept.collect()} == set(small.values()) | {None}


def test_crowded_blocks_are_cut_into_chunks_without_losing_links(spark):
    rng = np.random.default_rng(5)
    centre = 0x0123456789ABCDEF
    values = sorted({centre ^ sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 9), replace=False)) for _ in range(400)})
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp bigint")
    for chunk in (30, 10_000):
        labels = {int(np.int64(r.node).astype(np.uint64)): r.component for r in connected_components(simhash.near_links(frame, 3, chunk)).collect()}
        groups, want = {}, {}
        for v, k in zip(values, linked(values, 3)):
            groups.setdefault(labels.get(v, v), set()).add(v)
            want.setdefault(k, set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_chains_and_no_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30) if i != 11] + [(50, 50)], "a bigint, b bigint")
    got = dict(tuple(r) for r in connected_components(links).collect())
    assert got == {i: 0 if i <= 11 else 12 for i in range(31)}
    assert connected_components(links.where("false")).count() == 0
