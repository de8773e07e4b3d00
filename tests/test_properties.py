"""Laws that hold for any input: conservation, score totals, order and partitioning independence."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators import results, scd, tournament

SCHEMA = "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT"
goal = st.one_of(st.none(), st.integers(0, 6))
match = st.tuples(st.integers(1, 30), st.integers(1, 6), st.integers(7, 12), goal, goal, st.one_of(st.none(), st.integers(0, 4)))


@settings(max_examples=15, deadline=None)
@given(st.lists(match, max_size=40))
def test_goals_conserved_and_points_per_match(spark, rows):
    m = spark.createDataFrame(rows, SCHEMA)
    total = sum((r[3] or 0) + (r[4] or 0) for r in rows)
    assert sum(r.goals or 0 for r in tournament.total_goals(m).collect()) == total
    assert tournament.team_goal_rows(m).count() == 2 * len(rows)
    scored = [r for r in rows if r[3] is not None and r[4] is not None]
    want = sum(2 if r[3] == r[4] else 3 for r in scored)
    assert sum(r.points or 0 for r in tournament.total_points(m).collect()) == want


@settings(max_examples=10, deadline=None)
@given(st.lists(match, max_size=40), st.integers(1, 5))
def test_results_ignore_partitioning_and_order(spark, rows, parts):
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts)
    for op in (tournament.total_goals, tournament.total_points, tournament.head_to_head, tournament.team_goal_lists):
        assert sorted(map(tuple, op(a).collect()), key=repr) == sorted(map(tuple, op(b).collect()), key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=30))
def test_latest_version_is_order_and_batch_independent(spark, deliveries):
    base = dt.datetime(2024, 1, 1)
    rows = [(m, 1, 2, g1, g2, 1, base, base + dt.timedelta(hours=m * 7 + g1 + g2), None) for m, g1, g2 in deliveries]
    schema = SCHEMA + ", played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING"
    feed = spark.createDataFrame(rows, schema)
    one = results.latest_results(feed)
    half = len(rows) // 2
    two = results.upsert_results(results.latest_results(spark.createDataFrame(rows[half:], schema)), spark.createDataFrame(rows[:half], schema))
    again = results.upsert_results(one, feed)
    key = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert key(one) == key(two) == key(again)
    assert one.count() == len({r[0] for r in rows})


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from(["v", "w", None])), max_size=12),
       st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from(["v", "w", None])), max_size=12))
def test_sound_merge_laws(spark, hist_keys, upd):
    open_end = dt.date(9999, 12, 31)
    hist = []
    for i, (k, v) in enumerate(dict(hist_keys).items()):
        hist.append((k, "x", v, dt.date(2024, 1, 1), open_end))
        hist.append((k, "x", "old", dt.date(2023, 1, 1), dt.date(2023, 12, 31)))
    h = spark.createDataFrame(hist, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    u = spark.createDataFrame([(k, "x", v, i) for i, (k, v) in enumerate(upd)], "k1 STRING, k2 STRING, attr STRING, seq BIGINT")
    day = dt.date(2024, 6, 1)
    merged = scd.scd2_merge(h, u, day)
    assert scd.scd_history_check(merged).count() == 0
    assert sorted(map(tuple, scd.scd2_merge(merged, u, day).collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    closed = {tuple(r) for r in h.where(F.col("end_date") < dt.date(2024, 1, 1)).collect()}
    assert closed <= {tuple(r) for r in merged.collect()}
    assert scd.scd2_cumulative(h, u, day).count() == len(hist) + len(upd)
