"""The cumulative merge run once per day on what the day before left."""

import datetime as dt

import pytest

from tally.plans import jobs

OPEN = dt.date(9999, 12, 31)


def day(month, number, year=2025):
    return dt.date(year, month, number)


HISTORY = [("1", "coach", "Ann, \"A\"", day(1, 1, 2024), OPEN), ("2", "coach", None, day(1, 1, 2024), OPEN), ("2", "coach", "", day(1, 1, 2023), day(12, 31, 2023)),
           ("3", "coach", "Cy", day(1, 1, 2024), OPEN)]
UPDATES = [("1", "coach", "Bo", 1, day(1, 1)), ("1", "coach", "Bo", 1, day(1, 1)), ("4", "coach", None, 2, day(1, 1)), ("5", "coach", "Eve", 3, day(1, 2)),
           ("4", "coach", "Di", 4, day(1, 3)), (" 1", "coach", "other key", 5, day(1, 3))]
#: After the runs of January 1, 2 and 3. Any key with several rows has its open ones ended on every run.
WANT = [
    ("1", "coach", "Ann, \"A\"", day(1, 1, 2024), day(12, 31, 2024)), ("1", "coach", "Bo", day(1, 1), day(1, 1)), ("1", "coach", "Bo", day(1, 1), day(1, 1)),
    ("2", "coach", None, day(1, 1, 2024), day(12, 31, 2024)), ("2", "coach", "", day(1, 1, 2023), day(12, 31, 2023)), ("3", "coach", "Cy", day(1, 1, 2024), OPEN),
    ("4", "coach", None, day(1, 3), OPEN), ("4", "coach", "Di", day(1, 3), OPEN), ("5", "coach", "Eve", None, None), (" 1", "coach", "other key", None, None),
]


def frames(spark):
    return (spark.createDataFrame(HISTORY, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE"),
            spark.createDataFrame(UPDATES, "k1 STRING, k2 STRING, attr STRING, seq BIGINT, batch_date DATE"))


def test_without_updates_the_history_stays(spark, scratch):
    history, updates = frames(spark)
    assert jobs.scd2_cumulative_replay_job(spark, scratch, history, updates.where("false")).count() == len(HISTORY)
