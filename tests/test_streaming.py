"""Streaming jobs give the batch result, including after a stop and a restart between files."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tally.operators import results, tournament
from tally.plans import jobs
from tally.sources.tables import Tables, table_path
from tally.streaming.results import read_latest_results, read_points_table, start_latest_results, start_points_table
from tally.streaming.scd_apply import DailyScdApplier, start_scd2_apply
from tests.conftest import tables_dir


def split_feed(folder, source, parts):
    """Copy a Parquet table into several files, in storage order, to stream them one by one."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def deliver(folder, piece, i):
    pq.write_table(piece, f"{folder}/.part-{i:03d}.tmp")
    os.replace(f"{folder}/.part-{i:03d}.tmp", f"{folder}/part-{i:03d}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_results_and_points_survive_restarts(spark, scratch):
    source = table_path(tables_dir("sf0.001"), "match_results")
    feed_dir = f"{scratch}/feed"
    pieces = split_feed(feed_dir, source, 4)
    for i, piece in enumerate(pieces):
        deliver(feed_dir, piece, i)
        start_latest_results(spark, feed_dir, f"{scratch}/latest", f"{scratch}/ck-latest", max_files_per_trigger=1).awaitTermination()
        start_points_table(spark, feed_dir, f"{scratch}/points", f"{scratch}/ck-points", max_files_per_trigger=1).awaitTermination()
    feed = spark.read.parquet(source)
    assert rows(read_latest_results(spark, f"{scratch}/latest")) == rows(results.latest_results(feed))
    assert rows(read_points_table(spark, f"{scratch}/points")) == rows(tournament.total_points(feed))


def test_scd_stream_equals_daily_replay(spark, scratch):
    tb = Tables(spark, tables_dir("sf0.001"))
    src = f"{scratch}/updates"
    table = pq.read_table(table_path(tables_dir("sf0.001"), "scd_updates")).sort_by("batch_date")
    os.makedirs(src, exist_ok=True)
    dates = sorted(set(table.column("batch_date").to_pylist()))
    for i, chunk in enumerate([dates[:10], dates[10:11], dates[11:]]):
        import pyarrow.compute as pc

        piece = table.filter(pc.is_in(table.column("batch_date"), value_set=__import__("pyarrow").array(chunk)))
        deliver(src, piece, i)
        query, applier = start_scd2_apply(spark, src, tb.scd_history, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
        query.awaitTermination()
    got = applier.finish()
    want = jobs.scd2_daily_replay(spark, f"{scratch}/replay", tb.scd_history, tb.scd_updates)
    assert rows(got) == rows(want)


def test_replayed_updates_are_taken_in_once(spark, scratch):
    history = spark.createDataFrame([("A", "x", "a", dt.date(2024, 1, 1), dt.date(9999, 12, 31))],
                                    "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    applier = DailyScdApplier(spark, scratch, history)

    def batch(*found):
        return spark.createDataFrame([("A", "x", attr, seq, day) for attr, seq, day in found], "k1 STRING, k2 STRING, attr STRING, seq BIGINT, batch_date DATE")

    first, second = batch(("b", 1, dt.date(2025, 1, 1)), ("c", 2, dt.date(2025, 1, 2))), batch(("d", 3, dt.date(2025, 1, 3)))
    for rows_, i in ((first, 0), (first, 0), (second, 1), (first, 0)):
        applier(rows_, i)
    assert applier.applied() == dt.date(2025, 1, 2)
    assert [r.attr for r in applier.waiting.read().collect()] == ["d"]  # applied days don't wait any longer
    assert sorted(r.attr for r in applier.finish().collect()) == ["a", "b", "c", "d"]


def test_scd_stream_refuses_rows_for_an_applied_day(spark, scratch):
    import pyarrow as pa
    import pytest
    from pyspark.errors import StreamingQueryException

    history = spark.createDataFrame([("A", "x", "a", dt.date(2024, 1, 1), dt.date(9999, 12, 31))],
                                    "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE")
    src = f"{scratch}/updates"
    os.makedirs(src, exist_ok=True)
    schema = pa.schema([("k1", pa.string()), ("k2", pa.string()), ("attr", pa.string()), ("seq", pa.int64()), ("batch_date", pa.date32())])

    def batch(rows):
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    deliver(src, batch([("A", "x", "b", 1, dt.date(2025, 1, 1)), ("A", "x", "c", 2, dt.date(2025, 1, 2))]), 0)
    query, applier = start_scd2_apply(spark, src, history, f"{scratch}/store", f"{scratch}/ck")
    query.awaitTermination()
    assert applier.applied() == dt.date(2025, 1, 1)
    deliver(src, batch([("A", "x", "late", 3, dt.date(2025, 1, 1))]), 1)
    query, applier = start_scd2_apply(spark, src, history, f"{scratch}/store", f"{scratch}/ck")
    with pytest.raises(StreamingQueryException, match="already applied"):
        query.awaitTermination()
    assert sorted(r.attr for r in applier.finish().collect()) == ["a", "b", "c"]
