"""Apply team-attribute updates arriving as a stream to the history, one complete day at a time.

A ``batch_date`` is complete once rows of a later date have arrived (daily batches are delivered in date
order), or when the caller declares the stream drained with ``finish``. Complete days are applied in ascending
order with the sound merge; the history store records the last applied day with each version, so no day is
applied twice and a restart continues where it stopped. Rows of days still open wait in a store of their own,
which records the last micro-batch that it took in. A row arriving for a day that was already applied fails the
micro-batch instead of being dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.scd import KEYS, VERSION, scd2_merge
from tally.sources.store import VersionedStore
from tally.streaming.results import parquet_stream

UPDATE = ("k1", "k2", "attr", "seq", "batch_date")


class DailyScdApplier:
    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        self.spark = spark
        self.history = VersionedStore(spark, f"{root}/history", keys=KEYS)
        self.waiting = VersionedStore(spark, f"{root}/waiting")
        if self.history.current() is None:
            self.history.commit(history.select(*VERSION), {"applied": None})

    def applied(self) -> dt.date | None:
        last = self.history.current().meta.get("applied")
        return dt.date.fromisoformat(last) if last else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        waiting = self.waiting.current()
        if waiting is None or waiting.meta["batch"] < batch_id:  # else it is a replay of rows already taken in
            rows, applied = batch.select(*UPDATE), self.applied()
            if applied is not None:
                late = rows.where(F.col("batch_date") <= F.lit(applied)).select("batch_date").distinct().collect()
                if late:
                    raise RuntimeError(f"updates arrived for days already applied: {sorted(r[0] for r in late)}")
            self._keep(rows if waiting is None else self._open_days().unionByName(rows), batch_id)
        self.apply_complete(final=False)

    def _keep(self, rows: DataFrame, batch_id: int) -> None:
        self.waiting.commit(rows, {"batch": batch_id})
        self.waiting.drop_superseded()

    def _open_days(self) -> DataFrame:
        applied = self.applied()
        rows = self.waiting.read()
        return rows if applied is None else rows.where(F.col("batch_date") > F.lit(applied))

    def apply_complete(self, final: bool) -> None:
        if self.waiting.current() is None:
            return
        rows = self._open_days()
        days = sorted(r.batch_date for r in rows.select("batch_date").distinct().collect())
        if not final:
            days = days[:-1]
        for day in days:
            stored = self.history.arranged()
            merged = scd2_merge(stored, rows.where(F.col("batch_date") == F.lit(day)), day, buckets=self.history.buckets)
            self.history.commit(merged, {"applied": day.isoformat()})
            self.history.drop_superseded()
        if days:
            self._keep(self._open_days(), self.waiting.current().meta["batch"])

    def finish(self) -> DataFrame:
        """Apply every waiting day (the stream is drained) and return the history."""
        self.apply_complete(final=True)
        return self.history.read()


def start_scd2_apply(spark: SparkSession, updates_path: str, history: DataFrame, root: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, DailyScdApplier]:
    """Stream update files into the history store at ``root``; call ``finish`` once the feed is drained."""
    applier = DailyScdApplier(spark, root, history)
    writer = parquet_stream(spark, updates_path, max_files_per_trigger).writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), applier
