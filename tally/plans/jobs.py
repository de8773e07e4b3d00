"""Whole batch jobs: read delivered files, validate, compute, and write their text or table output.

Each job takes its inputs as DataFrames of raw lines ``(source_file, line_no, value)`` (from
``sources.lines.read_lines`` over a folder or pattern, or from a stored line table) or as paths,
and an output folder. Text outputs are exactly one headerless file; the jobs that replace their own
input go through a ``VersionedStore`` so a stop never leaves a broken history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import ratings, scd, tournament, tournament_report
from tally.sources import matches as match_src
from tally.sources import scd_lines as scd_src
from tally.sources.lines import read_lines, write_single_text
from tally.sources.lookups import read_lookup, TEAMS_SCHEMA
from tally.sources.store import VersionedStore
from tally.sources.totals import format_totals, read_totals


@dataclass
class ReportOutput:
    """Where a report job wrote: the single text file and the ingest tables."""

    text_file: str
    ingest_dir: str


def _report(lines: DataFrame, out_dir: str, measure, key: str, value: str) -> tuple[DataFrame, ReportOutput]:
    spark = lines.sparkSession
    good, _ = match_src.ingest_match_lines(lines, f"{out_dir}/ingest")
    totals = measure(good)
    text = write_single_text(format_totals(totals, key, value), f"{out_dir}/report")
    written = read_totals(spark, text).select(F.col("key").cast("bigint").alias(key), F.col("value").alias(value))
    return written, ReportOutput(text, f"{out_dir}/ingest")


def goals_report_job(lines: DataFrame, out_dir: str) -> tuple[DataFrame, ReportOutput]:
    """Goals per team over all stages from validated match lines, written as ``team_id: goals`` lines.

    Returns the totals read back from the written file.
    """
    return _report(lines, out_dir, tournament.total_goals, "team_id", "goals")


def points_report_job(lines: DataFrame, out_dir: str) -> tuple[DataFrame, ReportOutput]:
    """3/1/0 points per team over all stages, written as ``team_id: points`` lines."""
    return _report(lines, out_dir, tournament.total_points, "team_id", "points")


def group_stage_goals_report_job(lines: DataFrame, out_dir: str) -> tuple[DataFrame, ReportOutput]:
    """Group-round goals per team, written as ``team_id: goals`` lines."""
    return _report(lines, out_dir, tournament.group_stage_goals, "team_id", "goals")


def report_from_files(spark: SparkSession, job, folder: str, out_dir: str, name_glob: str = "batch-*"):
    """Run a report job over every file under ``folder`` (at any depth) whose name matches ``name_glob``."""
    return job(read_lines(spark, folder, name_glob=name_glob, recursive=True, relative_to=folder), out_dir)


def top_teams_report_job(spark: SparkSession, totals_path: str, out_dir: str, k: int = 3) -> tuple[DataFrame, str]:
    """Read a points totals file, keep the ``k`` best teams and write them as one ``team_id: points`` file.

    A malformed totals line fails the job before anything is committed.
    """
    totals = read_totals(spark, totals_path).select(F.col("key").cast("bigint").alias("team_id"), F.col("value").alias("points"))
    best = tournament.top_teams(totals, k)
    text = write_single_text(format_totals(best, "team_id", "points"), out_dir)
    ranked = tournament.top_teams(
        read_totals(spark, text).select(F.col("key").cast("bigint").alias("team_id"), F.col("value").alias("points")), k
    )
    return ranked, text


def team_goals_join_job(spark: SparkSession, totals_path: str, teams_path: str, out_dir: str) -> tuple[DataFrame, str]:
    """Pair each goal total with its team record and write the joined rows as one CSV file.

    The totals file has ``team_id: goals`` lines; the teams file is headerless
    ``team_id,team_name,group_id``. Ids present in only one file give no row.
    """
    totals = read_totals(spark, totals_path).select(F.col("key").cast("bigint").alias("team_id"), F.col("value").alias("goals"))
    teams = read_lookup(spark, teams_path, TEAMS_SCHEMA, header=False)
    joined = tournament.goals_with_team(totals, teams, "inner")
    (
        joined.repartition(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out_dir)
    )
    back = read_lookup(spark, out_dir, "team_id BIGINT, team_name STRING, group_id BIGINT, goals BIGINT", header=True)
    return back, out_dir


def _typed_scd(history_lines: DataFrame, update_lines: DataFrame, out_dir: str):
    lines = history_lines.withColumn("kind", F.lit("history")).unionByName(update_lines.withColumn("kind", F.lit("updates")))
    good, bad = scd_src.ingest_scd_lines(lines, out_dir)
    return good.where(F.col("is_history")), good.where(~F.col("is_history")), bad


def scd2_pairwise_job(spark: SparkSession, history_lines: DataFrame, update_lines: DataFrame, as_of, out_dir: str) -> tuple[DataFrame, str]:
    """Validate history and update lines, apply the pairwise merge and write one text file apart from both inputs."""
    history, updates, _ = _typed_scd(history_lines, update_lines, f"{out_dir}/ingest")
    merged = scd.scd2_pairwise(history, updates, as_of)
    text = write_single_text(scd_src.format_scd(merged), f"{out_dir}/result")
    return merged, text


def seed_typed_history(spark: SparkSession, store_root: str, history: DataFrame) -> None:
    """Start a history store from typed versions (only when the store is still empty)."""
    store = VersionedStore(spark, store_root)
    if store.current() is None:
        store.commit(history.select(*scd.VERSION))


def seed_history(spark: SparkSession, store_root: str, history_lines: DataFrame) -> None:
    """Start a history store from delivered history lines (only when the store is still empty)."""
    store = VersionedStore(spark, store_root, fmt="text")
    if store.current() is None:
        store.commit(history_lines.select("value"), {"seeded": True})


def scd2_cumulative_writeback_job(spark: SparkSession, store_root: str, update_lines: DataFrame, as_of, work_dir: str) -> DataFrame:
    """Merge update lines into the stored history with the cumulative rules and replace the history.

    The new history is written completely as a new store version before it becomes current, so a
    stop leaves the old or the new history whole; a rerun after a stop before the commit starts from
    the same old history and gives the uninterrupted result. The typed rows are stored beside the text, so
    later runs keep every value. A row without dates counts as an update again. Returns the merged rows.
    """
    store = VersionedStore(spark, store_root, fmt="text")
    current = store.current()
    if current is None:
        raise FileNotFoundError(f"no committed history in {store_root}")
    history, updates, _ = _typed_scd(read_lines(spark, current.path, name_glob="part-*"), update_lines, f"{work_dir}/ingest")
    if "typed" in current.meta:  # what an earlier run wrote is read as it was, not parsed from its text
        rows = spark.read.parquet(current.meta["typed"])
        undated = F.col("start_date").isNull()
        history, updates = rows.where(~undated), updates.select("k1", "k2", "attr").unionByName(rows.where(undated).select("k1", "k2", "attr"))
    typed = f"{store_root.rstrip('/')}/typed-{uuid.uuid4().hex}"
    scd.scd2_cumulative(history, updates, as_of).write.parquet(typed)
    merged = spark.read.parquet(typed)
    store.commit(scd_src.format_scd(merged), {"as_of": str(as_of), "typed": typed})
    return merged


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def scd2_daily_replay(spark: SparkSession, store_root: str, history: DataFrame, updates: DataFrame,
                      through=None, keep_versions: bool = False) -> DataFrame:
    """Apply the update batches day by day, in date order, with the sound merge, writing the history after each day.

    The store records the last applied ``batch_date`` with each committed version, so a run after a
    stop resumes with the next unapplied day and no day is applied twice. ``through`` stops after
    that day. Updates that arrive later for an applied day fail the run. Each day reads the previous day's stored history,
    which lies in buckets by key, so that only the day's updates are shuffled.
    """
    store = VersionedStore(spark, store_root, keys=scd.KEYS)
    if store.current() is None:
        store.commit(history.select(*scd.VERSION), {"applied": None})
    last, rows = store.current().meta.get("applied"), store.current().meta.get("rows", 0)
    per_day = updates.groupBy("batch_date").agg(F.count_distinct("seq").alias("n"))
    pending = per_day
    if last is not None:
        there = per_day.where(F.col("batch_date") <= F.lit(_as_date(last))).agg(F.sum("n")).first()[0]
        if (there or 0) > rows:
            raise ValueError(f"{there - rows} updates arrived for days up to {last}, which are already applied")
        pending = pending.where(F.col("batch_date") > F.lit(_as_date(last)))
    if through is not None:
        pending = pending.where(F.col("batch_date") <= F.lit(_as_date(through)))
    days = sorted((r.batch_date, r.n) for r in pending.collect())
    for day, n in days:
        stored = store.arranged()
        merged = scd.scd2_merge(stored, updates.where(F.col("batch_date") == F.lit(day)), day, buckets=store.buckets)
        rows += n
        store.commit(merged, {"applied": day.isoformat(), "rows": rows})
        if not keep_versions:
            store.drop_superseded()
    return store.read()


def scd2_cumulative_replay_job(spark: SparkSession, store_root: str, history: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the update batches in date order with the cumulative rules, each run to the history that the one before wrote.

    A row that a run leaves undated, the only one of its key, counts as an update again in the next run. Each stored version
    names its day, so that a run after a stop goes on with the next day and applies none twice. No row is lost: the result
    has as many rows as ``history`` and ``updates`` together.
    """
    store = VersionedStore(spark, store_root, keys=scd.KEYS)
    if store.current() is None:
        store.commit(history.select(*scd.VERSION), {"applied": None})
    last = store.current().meta["applied"]
    for day in sorted(r.batch_date for r in updates.select("batch_date").distinct().collect()):
        if last is None or day > _as_date(last):
            stored, new = store.arranged(), updates.where(F.col("batch_date") == F.lit(day))
            store.commit(scd.scd2_cumulative_again(stored, new, day, store.buckets), {"applied": day.isoformat()})
            store.drop_superseded()
    return store.read()


def scd2_full_extract_job(spark: SparkSession, store_root: str, extract: DataFrame, as_of) -> DataFrame:
    """Load a complete extract of all team attributes into the stored history and replace the history with the result.

    The result is written whole before it becomes current, so that a stop leaves the old or the new history. Loading the
    same extract again changes nothing. Returns the new history.
    """
    store = VersionedStore(spark, store_root)
    history = store.read()
    if history is None:
        raise FileNotFoundError(f"no committed history in {store_root}")
    store.commit(scd.scd2_full_extract(history, extract, as_of), {"extract": str(as_of)})
    return store.read()


def incremental_points_merge(spark: SparkSession, store_root: str, feed: DataFrame, through=None) -> DataFrame:
    """Merge the points of every day that arrived since the last run into the stored all-stage table.

    Days are calendar dates of ``ingested_at``. The last merged day may not have been over, so its points are
    stored apart from those of the finished days, and the next run counts that day anew with all its rows.
    ``through`` stops after that day. Table and last day are committed together: a run after a stop goes on
    from the last commit and counts no row twice. Returns ``(team_id, points)``.
    """
    store = VersionedStore(spark, store_root)
    current = store.current()
    last = current.meta.get("last_day") if current else None
    day = F.to_date("ingested_at")
    pending = feed
    if last is not None:
        pending = pending.where(day >= F.lit(_as_date(last)))
    if through is not None:
        pending = pending.where(day <= F.lit(_as_date(through)))
    newest = pending.agg(F.max(day)).first()[0]
    if newest is not None:
        finished = tournament.total_points(pending.where(day < F.lit(newest))).select("team_id", F.col("points").alias("finished"))
        open_day = tournament.total_points(pending.where(day == F.lit(newest))).select("team_id", F.col("points").alias("open_day"))
        table = finished.join(open_day, "team_id", "full")
        if current is not None:
            stored = store.read().select("team_id", F.col("finished").alias("_stored"))
            table = table.join(stored, "team_id", "full").withColumn("finished", _plus("_stored", "finished")).drop("_stored")
        store.commit(table, {"last_day": newest.isoformat()})
    elif current is None:
        return spark.createDataFrame([], "team_id BIGINT, points BIGINT")
    return store.read().select("team_id", _plus("finished", "open_day").alias("points"))


def _plus(a: str, b: str) -> Column:
    """Sum that skips nulls and is null only where both are."""
    return F.coalesce(F.col(a) + F.col(b), a, b)


def glicko_ratings_job(spark: SparkSession, store_root: str, current: DataFrame, through: int | None = None) -> DataFrame:
    """Carry every team's Glicko rating from month to month: ``(team_id, rating, deviation, rated_matches)``.

    The ratings after each month are a version of the store that names the month, so that a run after a stop, or with the
    next month's results, goes on from there. Months are rated in order and all teams of one at once. ``through`` stops
    after that month (months since year 0). Results that arrive for a rated month are not seen; start a new store for them.
    """
    store, work = VersionedStore(spark, store_root), f"{store_root.rstrip('/')}/scores-{uuid.uuid4().hex}"
    monthly = ratings.monthly_scores(current)
    monthly.write.partitionBy("month").parquet(work)
    scores, version = spark.read.schema(monthly.schema).parquet(work), store.current()
    last = version.meta["month"] if version else -1
    months = sorted(r.month for r in scores.select("month").distinct().collect() if r.month > last and (through is None or r.month <= through))
    state = store.read() if version else spark.createDataFrame([], ratings.STATE)
    for month in months:
        store.commit(ratings.rate_month(state, scores.where(F.col("month") == month), month), {"month": month})
        state = store.read()
        store.drop_superseded()
    return state.select("team_id", "rating", "deviation", "rated_matches")


def tournament_report_job(spark: SparkSession, store_root: str, current: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write how every team did in every tournament, and apart from it the tournaments without a champion.

    Both tables appear together: the report's commit names the list, which is written before. Returns them as written.
    """
    store, parts = VersionedStore(spark, store_root), f"{store_root.rstrip('/')}/parts-{uuid.uuid4().hex}"
    tournament_report.tournament_report(current, teams).write.parquet(f"{parts}/report")
    report = spark.read.parquet(f"{parts}/report")
    tournament_report.without_champion(report).write.parquet(f"{parts}/without_champion")
    store.commit(spark.createDataFrame([(parts,)], "folder STRING"), {"folder": parts})
    return read_tournament_report(spark, store_root)


def read_tournament_report(spark: SparkSession, store_root: str) -> tuple[DataFrame, DataFrame]:
    """The report and the tournaments without a champion of the last job that finished."""
    folder = VersionedStore(spark, store_root).current().meta["folder"]
    return spark.read.parquet(f"{folder}/report"), spark.read.parquet(f"{folder}/without_champion")
