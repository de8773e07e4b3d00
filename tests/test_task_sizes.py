"""Larger tables are dealt to more tasks, so that one task's memory does not grow with them."""

import datetime as dt

from tally.operators import tournament


def test_points_by_day_are_summed_in_as_many_tasks_as_the_matches_need(spark, monkeypatch):
    monkeypatch.setattr(tournament, "tasks_for", lambda df: 13)
    matches = spark.createDataFrame(
        [(1, 1, 10, 20, 2, 1, dt.datetime(2024, 1, 1, 12))],
        "match_id BIGINT, stage_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, played_at TIMESTAMP_NTZ",
    )
    points = tournament.cumulative_points_by_day(matches)
    assert points.rdd.getNumPartitions() == 13
    assert sorted(map(tuple, points.collect())) == [(10, dt.date(2024, 1, 1), 3, 3), (20, dt.date(2024, 1, 1), 0, 0)]
