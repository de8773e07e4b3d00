"""Standings and quality reports on a few rows whose results were worked out by hand."""

import datetime as dt

import pytest

from tally.operators import quality

FEED = ("match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT, "
        "played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING")
NOON = dt.datetime(2024, 5, 1, 12)


def after(hours):
    return NOON + dt.timedelta(hours=hours)


def test_match_quality_report(spark):
    feed = spark.createDataFrame([
        (1, 10, 20, 1, 0, 1, NOON, after(2), None),
        (1, 10, 20, 1, 0, 1, NOON, after(2), None),  # delivered twice
        (1, 10, 20, 2, 0, 1, NOON, after(24), None),  # corrected, and just not late
        (2, 10, 99, None, 0, None, NOON, after(25), None),  # one side without goals, no stage, unknown team, late
        (3, 10, 10, None, None, 0, NOON, after(1), None),  # unknown stage, a team against itself
        (4, None, 20, 0, 0, 4, NOON, None, None),  # no team, no arrival
    ], FEED)
    teams = spark.createDataFrame([(10, "A", 1), (10, "A", 1), (20, "B", None)], "team_id BIGINT, team_name STRING, group_id BIGINT")
    stages = spark.createDataFrame([(1, "Group"), (4, "Final")], "stage_id BIGINT, stage_name STRING")
    report = {r.rule: r.row_count for r in quality.match_quality_report(feed, teams, stages).collect()}
    assert report == {"null_goals": 2, "null_stage": 1, "unknown_stage": 1, "same_team": 1, "late_rows": 1, "unknown_team": 2,
                      "repeated_rows": 1, "corrected_matches": 1}


def test_team_quality_report(spark):
    teams = spark.createDataFrame([
        (1, "Rovers", 1), (2, " rovers", 1), (3, "United", None), (4, "City", 9), (5, "x" * 101, 1),
    ], "team_id BIGINT, team_name STRING, group_id BIGINT")
    groups = spark.createDataFrame([(1, "A")], "group_id BIGINT, group_name STRING")
    report = {r.rule: r.row_count for r in quality.team_quality_report(teams, groups).collect()}
    assert report == {"null_group": 1, "unknown_group": 1, "untrimmed_name": 1, "long_name": 1, "shared_name_key": 2}
