"""Histories that are merged day after day lie in buckets by key, so that a merge moves only the updates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.operators import scd
from tally.streaming.scd_apply import DailyScdApplier

OPEN, START, DAY = dt.date(9999, 12, 31), dt.date(2024, 1, 1), dt.date(2025, 1, 1)


@pytest.fixture()
def history(spark):
    rows = [(k, "coach", f"v{k}", START, OPEN) for k in ("1", "2", "3", None)]
    return spark.createDataFrame(rows, "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")


def updates(spark, *rows):
    return spark.createDataFrame(rows, "k1 STRING, k2 STRING, attr STRING, seq BIGINT, batch_date DATE")


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def in_order(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_stream_keeps_its_history_in_buckets(spark, scratch, history):
    applier = DailyScdApplier(spark, scratch, history)
    applier(updates(spark, ("1", "coach", "a", 1, DAY), ("2", "coach", "b", 2, DAY + dt.timedelta(1))), 0)
    assert exchanges(applier.history.arranged().groupBy(*scd.KEYS).agg(F.count(F.lit(1)))) == 0
    assert applier.finish().count() == 6
