"""Profile timelines, full extracts, coaches' spells, unbeaten runs and restated points on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.operators import records, scd
from tally.plans import jobs

VERSIONS = "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE"
FEED = ("match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT, "
        "played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")
OPEN = dt.date(9999, 12, 31)


def jan(day):
    return dt.date(2024, 1, day)


def history(spark, rows):
    return spark.createDataFrame(rows, VERSIONS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("slices", [1, 5])
def test_profile_timeline(spark, slices):
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    try:
        got = scd.profile_timeline(history(spark, [
            ("1", "coach", "Ann", jan(1), jan(10)),
            ("1", "coach", "Ann", jan(11), jan(20)),  # an equal neighbour starts no new row
            ("1", "captain", None, jan(5), jan(6)),  # a version without a value changes nothing
            ("1", "captain", "Bo", jan(8), jan(12)),
            ("1", "coach", "Cy", jan(25), OPEN),  # after a gap
            ("1", "Coach", "Di", jan(1), OPEN),  # another key
            ("2", "coach", "Ed", jan(1), jan(31)),
            ("2", "coach", "Flo", jan(10), jan(12)),  # overlaps; Ed's is valid again afterwards
            ("2", "coach", "Flo", jan(10), jan(12)),  # repeated
            ("3", "captain", None, jan(3), jan(4)),  # a row without any value, since a version is valid
        ]), ("coach", "captain"))
        assert rows(got) == sorted([
            ("1", jan(1), jan(7), "Ann", None), ("1", jan(8), jan(12), "Ann", "Bo"), ("1", jan(13), jan(20), "Ann", None),
            ("1", jan(25), OPEN, "Cy", None),
            ("2", jan(1), jan(9), "Ed", None), ("2", jan(10), jan(12), "Flo", None), ("2", jan(13), jan(31), "Ed", None),
            ("3", jan(3), jan(4), None, None),
        ], key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert scd.profile_timeline(history(spark, [])).count() == 0


def test_profile_timeline_of_odd_versions(spark):
    got = scd.profile_timeline(history(spark, [
        (None, "coach", "Ann", jan(1), OPEN), ("1", None, "Bo", jan(1), OPEN), ("1", "coach", "Cy", jan(9), jan(2)),  # no key, or reversed
        ("1", "coach", "Di", None, OPEN), ("1", "coach", "Ed", jan(1), None), ("1", "referee", "Flo", jan(1), OPEN), ("", "coach", "", jan(1), jan(2)),
    ]), ("coach", "captain"))
    assert rows(got) == [("", jan(1), jan(2), "", None)]


def test_profile_timeline_moves_versions_once_and_changes_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = scd.profile_timeline(history(spark, [("1", "coach", "Ann", jan(1), OPEN)]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 3  # the versions for both sides of a join, which share one shuffle, and the changes


def test_full_extract_changes_adds_and_ends(spark, scratch):
    before = [
        ("1", "coach", "old", jan(1), jan(5)), ("1", "coach", "same", jan(6), OPEN),
        ("2", "coach", "was", jan(1), OPEN), ("3", "coach", "gone", jan(1), OPEN), ("4", "coach", None, jan(1), OPEN),
        ("5", "coach", "today", jan(20), OPEN), ("6", "coach", "today", jan(20), OPEN), ("7", "coach", "closed", jan(1), jan(2)),
    ]
    extract = spark.createDataFrame(
        [("1", "coach", "same"), ("2", "coach", None), ("4", "coach", None), ("5", "coach", "new"), ("7", "coach", "back"), ("8", "coach", "first")],
        "k1 STRING, k2 STRING, attr STRING",
    )
    after = sorted([
        *before[:2], ("2", "coach", "was", jan(1), jan(19)), ("2", "coach", None, jan(20), OPEN), ("3", "coach", "gone", jan(1), jan(19)), before[4],
        ("5", "coach", "new", jan(20), OPEN), before[7], ("7", "coach", "back", jan(20), OPEN), ("8", "coach", "first", jan(20), OPEN),
    ], key=repr)
    jobs.seed_typed_history(spark, scratch + "/store", history(spark, before))
    for _ in range(2):  # the second load changes nothing
        assert rows(jobs.scd2_full_extract_job(spark, scratch + "/store", extract, "2024-01-20")) == after
    assert rows(scd.scd_current(history(spark, after)).select("k1", "k2", "attr")) == rows(extract)
    with pytest.raises(Exception, match="starts after"):
        jobs.scd2_full_extract_job(spark, scratch + "/store", extract, "2024-01-10")
    assert rows(spark.read.parquet(f"{scratch}/store/v-*")) == sorted(after * 2 + before, key=repr)  # the failed load left nothing current
    with pytest.raises(Exception, match="conflicting"):
        scd.scd2_full_extract(history(spark, before), extract.union(extract.withColumn("attr", F.lit("x"))), "2024-01-20").collect()


def match(i, team1, team2, goals1, goals2, day, arrived=None):
    return (i, team1, team2, goals1, goals2, 1, dt.datetime(2024, 1, day, 12), arrived or dt.datetime(2024, 1, day, 14))


def test_spell_records(spark):
    current = spark.createDataFrame([
        match(1, 10, 20, 2, 1, 1), match(2, 20, 10, 1, 1, 10), match(3, 10, 20, 0, 3, 10), match(4, 10, 20, None, 1, 5), match(5, 10, 30, 1, 0, 21),
    ], FEED)
    spells = history(spark, [
        ("10", "coach", "Ann", jan(1), jan(10)), ("10", "coach", "Bo", jan(10), OPEN),  # both on the 10th
        ("10", "coach", None, dt.date(2023, 1, 1), OPEN), ("010", "coach", "Cy", jan(1), OPEN), ("20", "captain", "Di", jan(1), OPEN),
        ("20", "coach", "Ed", dt.date(2001, 5, 1), jan(1)), ("30", "coach", "Flo", jan(1), jan(20)),
        ("20", "coach", "Ed", dt.date(2001, 5, 1), jan(1)),  # repeated
    ])
    assert rows(records.spell_records(current, spells)) == [
        (10, jan(1), jan(10), "Ann", 3, 1, 1, 1, 3, 5, 4 / 3), (10, jan(10), OPEN, "Bo", 3, 1, 1, 1, 2, 4, 4 / 3),
        (20, dt.date(2001, 5, 1), jan(1), "Ed", 1, 0, 0, 1, 1, 2, 0.0),
    ]
    assert records.spell_records(current.where("false"), spells).count() == 0


@pytest.mark.parametrize("slices", [1, 7])
def test_unbeaten_runs(spark, slices):
    check_unbeaten_runs(spark, slices)


@pytest.mark.parametrize("tasks", [1, 3])  # no team has more than a task's share of the matches, or teams 10 and 20 have
def test_unbeaten_runs_of_busy_teams(spark, tasks):
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        check_unbeaten_runs(spark, None)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def check_unbeaten_runs(spark, slices):
    current = spark.createDataFrame([
        match(1, 10, 20, 1, 0, 1), match(2, 10, 20, 1, 1, 1), match(3, 10, 20, 0, 1, 2), match(4, 10, 20, 0, 0, 3), match(6, 10, 20, 2, 0, 4),
        match(5, 10, 20, 1, 2, 5), match(7, 10, 20, None, None, 6), match(8, 30, 10, 0, 4, 7),
    ], FEED)
    assert rows(records.unbeaten_runs(current, slices)) == [
        (10, 2, 1, 1, 2, False),  # as long as the run of matches 4 and 6, but earlier
        (20, 3, 1, 2, 4, False),
        (30, 0, 0, None, None, False),
    ]
    assert rows(records.unbeaten_runs(current.where("match_id in (3, 4, 8)"), slices)) == [(10, 2, 1, 4, 8, True), (20, 2, 1, 3, 4, True), (30, 0, 0, None, None, False)]
    assert records.unbeaten_runs(current.where("false")).count() == 0


def test_unbeaten_runs_of_odd_matches(spark):
    current = spark.createDataFrame([match(1, None, 20, 1, 0, 1), match(2, None, 20, 0, 0, 2), match(3, 20, 20, 1, 0, 3), match(4, 20, 30, None, 0, 4)], FEED)
    current = current.withColumn("played_at", F.when(F.col("match_id") > 1, F.col("played_at")))  # an unknown kick-off comes first
    got = {r.team_id: tuple(r)[1:] for r in records.unbeaten_runs(current.where("match_id != 3")).collect()}
    assert got == {None: (2, 1, 1, 2, True), 20: (1, 0, 2, 2, True)}
    assert {r.team_id for r in records.unbeaten_runs(current).collect()} == {None, 20}


def test_unbeaten_runs_move_each_side_once(spark):
    current = spark.createDataFrame([match(i, 2 * i, 2 * i + 1, 1, 0, 1) for i in range(20)], FEED)
    plan = records.unbeaten_runs(current)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_points_restatement(spark):
    late = dt.datetime(2024, 2, 9)
    feed = spark.createDataFrame([
        match(1, 10, 20, 1, 0, 1), match(1, 10, 20, 1, 1, 1, late), match(1, 10, 20, 1, 1, 1, late),  # corrected later, delivered twice
        match(2, 30, 40, 1, 0, 1), match(2, 30, 40, 3, 0, 1, late),  # another score, the same points
        match(3, 50, 60, 2, 0, 2, late),  # arrived late
        match(4, 70, 80, None, None, 2), match(4, 70, 80, 0, 0, 2, late),  # filled in
        match(5, 10, 20, 5, 0, 31, late),  # played afterwards
    ], FEED)
    assert rows(records.points_restatement(feed, "2024-01-20")) == [
        (10, 1, 3, 1, 1), (20, 1, 0, 1, 1), (50, 0, 0, 1, 3), (60, 0, 0, 1, 0), (70, 0, 0, 1, 1), (80, 0, 0, 1, 1),
    ]
    assert records.points_restatement(feed.where(F.col("ingested_at") < "2024-01-20"), "2024-01-20").count() == 0
