"""One case per branch of the three SCD2 merges, with the run date 2024-03-01 (the day before is a leap day)."""

import datetime as dt

import pytest

from tally.operators import scd

D = dt.date(2024, 3, 1)
OPEN = dt.date(9999, 12, 31)


def d(md):
    return None if md == "-" else OPEN if md == "OPEN" else dt.date.fromisoformat(f"2024-{md}")


# case: (history versions, updates in order, pairwise, cumulative, sound merge); a version is "attr start end".
CASES = {
    "A": (["a 01-01 OPEN"], [], ["a 01-01 OPEN"], ["a 01-01 OPEN"], ["a 01-01 OPEN"]),
    "B": (["a 01-01 OPEN"], ["b"], ["a 01-01 02-29", "b 03-01 OPEN"], ["a 01-01 02-29", "b 03-01 OPEN"], ["a 01-01 02-29", "b 03-01 OPEN"]),
    "C": ([], ["a"], ["a - -"], ["a - -"], ["a 03-01 OPEN"]),
    "D": (["a 01-01 OPEN"], ["a"], ["a 01-01 02-29", "a 03-01 OPEN"], ["a 01-01 02-29", "a 03-01 OPEN"], ["a 01-01 OPEN"]),
    "E": (["a 01-01 01-31", "b 02-01 OPEN"], ["c"], [], ["a 01-01 01-31", "b 02-01 02-29", "c 03-01 OPEN"],
          ["a 01-01 01-31", "b 02-01 02-29", "c 03-01 OPEN"]),
    "F": (["a 01-01 01-31", "b 02-01 OPEN"], [], ["a 01-01 02-29", "b 02-01 02-29"], ["a 01-01 01-31", "b 02-01 02-29"],
          ["a 01-01 01-31", "b 02-01 OPEN"]),
    "G": (["a 01-01 01-31"], ["b"], ["a 01-01 02-29", "b 03-01 OPEN"], ["a 01-01 01-31", "b 03-01 OPEN"], ["a 01-01 01-31", "b 03-01 OPEN"]),
    "H": ([], ["a", "b"], ["a 03-01 OPEN", "b 03-01 OPEN"], ["a 03-01 OPEN", "b 03-01 OPEN"], ["b 03-01 OPEN"]),
    "I": (["a 03-01 OPEN"], ["b"], ["a 03-01 02-29", "b 03-01 OPEN"], ["a 03-01 02-29", "b 03-01 OPEN"], ["b 03-01 OPEN"]),
}


def version(key, text):
    attr, start, end = text.split()
    return (*key, attr, d(start), d(end))


def frames(spark, swap):
    hist, upd = [], []
    for case, (h, u, *_) in CASES.items():
        key = ("x", case) if swap else (case, "x")
        hist += [version(key, v) for v in h]
        upd += [(*key, a, i) for i, a in enumerate(u)]
    return (
        spark.createDataFrame(hist, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE"),
        spark.createDataFrame(upd, "k1 STRING, k2 STRING, attr STRING, seq BIGINT"),
    )


def expected(which, swap):
    out = []
    for case, spec in CASES.items():
        key = ("x", case) if swap else (case, "x")
        out += [version(key, v) for v in spec[which]]
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.select("k1", "k2", "attr", "start_date", "end_date").collect()), key=repr)


@pytest.mark.parametrize("swap", [False, True])
def test_pairwise(spark, swap):
    h, u = frames(spark, swap)
    assert rows(scd.scd2_pairwise(h, u, D)) == expected(2, swap)


@pytest.mark.parametrize("swap", [False, True])
def test_cumulative(spark, swap):
    h, u = frames(spark, swap)
    assert rows(scd.scd2_cumulative(h, u, D)) == expected(3, swap)


@pytest.mark.parametrize("swap", [False, True])
def test_sound_merge(spark, swap):
    h, u = frames(spark, swap)
    assert rows(scd.scd2_merge(h, u, D)) == expected(4, swap)


def test_sound_merge_is_idempotent(spark):
    h, u = frames(spark, False)
    once = scd.scd2_merge(h, u, D)
    assert rows(scd.scd2_merge(once, u, D)) == rows(once)


def test_sound_merge_keeps_null_values_and_compares_them(spark):
    h = spark.createDataFrame([("k", "x", None, dt.date(2024, 1, 1), OPEN)], "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    same = spark.createDataFrame([("k", "x", None, 1)], "k1 STRING, k2 STRING, attr STRING, seq BIGINT")
    assert rows(scd.scd2_merge(h, same, D)) == [("k", "x", None, dt.date(2024, 1, 1), OPEN)]
    new = spark.createDataFrame([("k", "x", "v", 1)], "k1 STRING, k2 STRING, attr STRING, seq BIGINT")
    assert rows(scd.scd2_merge(h, new, D)) == sorted(
        [("k", "x", None, dt.date(2024, 1, 1), dt.date(2024, 2, 29)), ("k", "x", "v", D, OPEN)], key=repr
    )


@pytest.mark.parametrize("history", [
    [("k", "x", "a", dt.date(2024, 3, 5), OPEN)],
    [("k", "x", "a", dt.date(2024, 1, 1), dt.date(2024, 3, 1))],
])
def test_sound_merge_refuses_dates_it_cannot_order(spark, history):
    h = spark.createDataFrame(history, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    u = spark.createDataFrame([("k", "x", "b", 1)], "k1 STRING, k2 STRING, attr STRING, seq BIGINT")
    with pytest.raises(Exception, match="cannot apply updates"):
        scd.scd2_merge(h, u, D).collect()


def test_key_row_counts_count_both_inputs(spark):
    h, u = frames(spark, False)
    got = {(r.k1, r.is_update): r.n for r in scd.scd_key_row_counts(h, u).collect()}
    assert got[("E", False)] == 3 and got[("E", True)] == 3 and got[("H", True)] == 2 and got[("A", False)] == 1


def test_history_check_finds_each_problem(spark):
    bad = spark.createDataFrame(
        [
            ("a", "x", "v", dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
            ("a", "x", "w", dt.date(2024, 1, 10), OPEN),
            ("b", "x", "v", dt.date(2024, 2, 1), dt.date(2024, 1, 1)),
            ("c", "x", "v", dt.date(2024, 1, 1), OPEN),
            ("c", "x", "w", dt.date(2025, 1, 1), OPEN),
            ("d", "x", "v", dt.date(2024, 1, 1), dt.date(2024, 1, 9)),
            ("d", "x", "w", dt.date(2024, 1, 10), OPEN),
        ],
        "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE",
    )
    got = {(r.k1, r.problem) for r in scd.scd_history_check(bad).collect()}
    assert got == {("a", "overlap"), ("b", "start_after_end"), ("c", "overlap"), ("c", "several_open")}


def test_merge_without_order_accepts_agreeing_updates_and_refuses_conflicts(spark):
    h = spark.createDataFrame([("k", "x", "a", dt.date(2024, 1, 1), OPEN)], "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    agree = spark.createDataFrame([("k", "x", "b"), ("k", "x", "b")], "k1 STRING, k2 STRING, attr STRING")
    assert rows(scd.scd2_merge(h, agree, D, order_by=None)) == sorted(
        [("k", "x", "a", dt.date(2024, 1, 1), dt.date(2024, 2, 29)), ("k", "x", "b", D, OPEN)], key=repr
    )
    clash = spark.createDataFrame([("k", "x", "b"), ("k", "x", None)], "k1 STRING, k2 STRING, attr STRING")
    with pytest.raises(Exception, match="conflicting updates"):
        scd.scd2_merge(h, clash, D, order_by=None).collect()


def test_history_check_finds_overlaps_across_slices_of_a_hot_key(spark):
    base = dt.date(2020, 1, 1)
    rows = [("hot", "x", "v", base + dt.timedelta(days=2 * i), base + dt.timedelta(days=2 * i + 1)) for i in range(3000)]
    rows.append(("hot", "x", "w", base + dt.timedelta(days=3001), base + dt.timedelta(days=3001)))  # inside version 1500
    rows += [("calm", "x", "v", base + dt.timedelta(days=2 * i), base + dt.timedelta(days=2 * i)) for i in range(50)]
    h = spark.createDataFrame(rows, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    for slices in (1, 4, 16):
        assert {(r.k1, r.problem) for r in scd.scd_history_check(h, slices).collect()} == {("hot", "overlap")}
    clean = h.where("attr = 'v'")
    assert scd.scd_history_check(clean, 16).count() == 0
