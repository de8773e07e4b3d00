"""Streaming jobs over the result feed: the current results table and the points table.

Both read the feed with the file source (new files are picked up as they land), store what a micro-batch
changed as one partition, and keep their progress in a checkpoint folder. Readers merge the partitions, so a
stop and a restart with the same folders give the same final table as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.results import latest_results
from tally.operators.tournament import team_match_points
from tally.streaming.batches import read_batches, write_batch


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files read as a stream; the schema is taken from the files present.

    ``path`` is a folder to watch, or a single file, in which case its folder is watched for files
    of that name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result feed read as a stream."""
    return parquet_stream(spark, path, max_files_per_trigger)


def _start(df: DataFrame, store, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


FEED_SCHEMA = (
    "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT, "
    "played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING"
)


def start_latest_results(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current version of every match from arriving result rows.

    The current version of a match is its row with the greatest ``ingested_at``, a rule that does not depend
    on arrival order or batching: each micro-batch stores its own latest rows, and ``read_latest_results``
    takes the latest of those. A late row older than the stored version never replaces it, and nothing is dropped.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_results(batch), batch_id, table)

    return _start(feed_stream(spark, feed_path, max_files_per_trigger), store, checkpoint, "append", available_now)


def read_latest_results(spark: SparkSession, table: str) -> DataFrame:
    return latest_results(read_batches(spark, table, FEED_SCHEMA).drop("batch_id"))


def start_points_table(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running 3/1/0 points per team over every delivered row.

    A streaming aggregation keeps the totals in the state store (checkpointed with the offsets); in update
    mode each micro-batch stores only the teams whose totals changed, and ``read_points_table`` takes each
    team's newest total. No watermark is set, so late rows count like any other.
    """
    totals = team_match_points(feed_stream(spark, feed_path, max_files_per_trigger)).groupBy("team_id").agg(
        F.sum("points").alias("points")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    return _start(totals, store, checkpoint, "update", available_now)


def read_points_table(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, "team_id BIGINT, points BIGINT").groupBy("team_id").agg(F.max_by("points", "batch_id").alias("points"))
