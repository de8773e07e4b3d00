"""Named streaming queries over a folder of tables: each runs its stream until the input is drained.

The stream state (offsets, aggregation state) lives in a checkpoint folder and the results in a
table, both under a fresh folder of the session's checkpoint root; the function returns the final
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import job_dir
from tally.sources.tables import Tables, table_path
from tally.streaming.results import read_latest_results, read_points_table, start_latest_results, start_points_table
from tally.streaming.scd_apply import start_scd2_apply


def streaming_latest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current results table maintained from the feed read as a stream."""
    root = job_dir(spark, "stream-latest")
    start_latest_results(spark, table_path(tables_dir, "match_results"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_latest_results(spark, f"{root}/table")


def streaming_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-stage points table maintained from the feed read as a stream."""
    root = job_dir(spark, "stream-points")
    start_points_table(spark, table_path(tables_dir, "match_results"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_points_table(spark, f"{root}/table")


def streaming_scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after applying the update stream one complete day at a time."""
    root = job_dir(spark, "stream-scd2")
    history = Tables(spark, tables_dir).scd_history
    query, applier = start_scd2_apply(spark, table_path(tables_dir, "scd_updates"), history, f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return applier.finish()
