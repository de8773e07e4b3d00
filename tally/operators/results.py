"""The result feed: redeliveries, corrections, current versions and what is built on them.

The feed holds one row per delivery. Rows equal in ``(match_id, ingested_at)`` are copies; a later
``ingested_at`` for the same ``match_id`` is a correction. The current version of a match is its
row with the greatest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import side_points
from tally.operators.keyed import sliced_row_number
from tally.operators.tournament import sides, top_k

def dedup_results(feed: DataFrame) -> DataFrame:
    """One row per distinct feed row (all columns compared, nulls equal); corrections stay."""
    return feed.dropDuplicates()


def latest_results(feed: DataFrame) -> DataFrame:
    """One row per match: the row with the greatest ``ingested_at``.

    The maximum of a struct led by ``ingested_at`` is an ordinary aggregate, so it is computed
    partially before the shuffle and a match delivered many times costs one row per task.
    """
    rest = [c for c in feed.columns if c not in ("match_id", "ingested_at")]
    latest = feed.groupBy("match_id").agg(F.max(F.struct("ingested_at", *rest)).alias("_r"))
    return latest.select("match_id", *[F.col(f"_r.{c}").alias(c) for c in feed.columns if c != "match_id"]).select(
        *feed.columns
    )


def upsert_results(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge arriving rows into a current results table; an older version never replaces a newer one."""
    merged = arriving if current is None else current.unionByName(arriving)
    return latest_results(merged)


def scored(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("team1_goals").isNotNull() & F.col("team2_goals").isNotNull())


def late_results(feed: DataFrame, hours: float = 24.0) -> DataFrame:
    """Distinct rows that arrived more than ``hours`` after kick-off, with the delay in hours."""
    delay_us = F.expr("timestampdiff(MICROSECOND, played_at, ingested_at)")
    late = feed.where(delay_us > int(hours * 3_600_000_000)).select(
        "match_id", "ingested_at", "team1", "team2", "stage_id", "played_at",
        (delay_us / 3_600_000_000.0).alias("delay_hours"),
    )
    return late.dropDuplicates()


def biggest_wins(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest margins: by margin, then total goals descending, then match id."""
    rows = scored(current).select(
        "match_id", "team1", "team2", "team1_goals", "team2_goals", "stage_id",
        F.abs(F.col("team1_goals") - F.col("team2_goals")).alias("margin"),
        (F.col("team1_goals") + F.col("team2_goals")).alias("_total"),
    )
    ranked = top_k(rows, k, [F.desc("margin"), F.desc("_total"), F.asc("match_id")])
    return ranked.drop("_total")


def team_recent_form(current: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last ``last`` results, most recent first, as a W/D/L string with their points.

    The per-team row limit is applied inside each task before the shuffle, so a team with very many
    matches ships only its newest few rows.
    """
    side_rows = sides(scored(current), "played_at")
    side_rows = side_rows.withColumn("points", side_points(F.col("goals_for"), F.col("goals_against")))
    newest = Window.partitionBy("team_id").orderBy(F.desc("played_at"), F.desc("match_id"))
    recent = side_rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= last)
    letter = F.when(F.col("points") == 3, "W").when(F.col("points") == 1, "D").otherwise("L")
    grouped = recent.groupBy("team_id").agg(
        F.sort_array(F.collect_list(F.struct("_rn", letter.alias("l")))).alias("_f"),
        F.sum("points").alias("points_last5"),
    )
    return grouped.select("team_id", F.array_join(F.transform("_f", lambda x: x["l"]), "").alias("form"), "points_last5")


def group_standings(matches: DataFrame, teams: DataFrame, stage_id: int = 1) -> DataFrame:
    """League table per group: played, won, drawn, lost, goals, difference, points and place.

    Sides are aggregated per team first; only then is the (one row per team) result joined to the
    team's group, and places are numbered within each group.
    """
    side_rows = sides(scored(matches.where(F.col("stage_id") == stage_id)))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    per_team = side_rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"),
    )
    grouped = per_team.join(teams.where(F.col("group_id").isNotNull()).select("team_id", "group_id"), "team_id")
    table = grouped.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("won") + F.col("drawn")
    )
    # Places are numbered over range-partitioned slices, so even a group holding a large share of
    # all teams is ranked by many tasks.
    order = [F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team_id")]
    table = sliced_row_number(table, ["group_id"], order, "place")
    return table.select("group_id", "team_id", "played", "won", "drawn", "lost", "goals_for",
                        "goals_against", "goal_diff", "points", "place")


def group_qualifiers(matches: DataFrame, teams: DataFrame, per_group: int = 2) -> DataFrame:
    """The teams placed 1 to ``per_group`` in each group table (points, goal difference, goals for, id)."""
    table = group_standings(matches, teams)
    return table.where(F.col("place") <= per_group).select("group_id", "place", "team_id", "points", "goal_diff", "goals_for")


def current_standings(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """The group table on the current version of every match."""
    played = feed.select("match_id", "ingested_at", "team1", "team2", "team1_goals", "team2_goals", "stage_id")
    return group_standings(latest_results(played), teams)
