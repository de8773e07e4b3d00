"""Knockout brackets of tournaments: who won each semi-final, and which later matches it fed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEMI_FINAL, THIRD_PLACE, FINAL = 2, 3, 4


def _plays(team: Column, match: Column) -> Column:
    return F.coalesce((team == match["team1"]) | (team == match["team2"]), F.lit(False))


def _ahead(one: str, two: str) -> Column:
    """1 or 2 for the side with more, else null."""
    return F.when(F.col(one) > F.col(two), 1).when(F.col(one) < F.col(two), 2)


def knockout_brackets(current: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per semi-final of ``current`` (one row per match) with its winner, loser, final and third-place match.

    The final (third-place match) is the latest of the same tournament in which at least one of the semi-final's
    teams plays. Goals decide, then penalties; where both leave it open, the only side that plays the final has
    won. A semi-final without a known winner has null names, as has a team without a record.
    """
    sides = ["team1", "team2", "team1_goals", "team2_goals", "team1_penalties", "team2_penalties"]
    semis = current.where(F.col("stage_id") == SEMI_FINAL).select(F.col("match_id").alias("semi_final_id"), "tournament_id", *sides)
    later = current.where(F.col("stage_id").isin(THIRD_PLACE, FINAL)).select(
        "tournament_id", F.col("stage_id").alias("_stage"), F.struct("played_at", "match_id", "team1", "team2").alias("_match")
    )
    fed = _plays(F.col("team1"), F.col("_match")) | _plays(F.col("team2"), F.col("_match"))
    linked = semis.join(later, "tournament_id", "left").groupBy("semi_final_id", "tournament_id", *sides).agg(
        F.max(F.when(fed & (F.col("_stage") == FINAL), F.col("_match"))).alias("_final"),
        F.max(F.when(fed & (F.col("_stage") == THIRD_PLACE), F.col("_match"))).alias("_third"),
    )
    one, two = _plays(F.col("team1"), F.col("_final")), _plays(F.col("team2"), F.col("_final"))
    by_penalties = F.when(F.col("team1_goals") == F.col("team2_goals"), _ahead("team1_penalties", "team2_penalties"))
    side = F.coalesce(_ahead("team1_goals", "team2_goals"), by_penalties, F.when(one & ~two, 1).when(two & ~one, 2))
    decided = linked.withColumn("_side", side).select(
        "semi_final_id", "tournament_id",
        F.when(F.col("_side") == 1, F.col("team1")).when(F.col("_side") == 2, F.col("team2")).alias("winner"),
        F.when(F.col("_side") == 1, F.col("team2")).when(F.col("_side") == 2, F.col("team1")).alias("loser"),
        F.col("_final.match_id").alias("final_id"), F.col("_third.match_id").alias("third_place_id"),
    )
    names = {who: teams.select(F.col("team_id").alias(who), F.col("team_name").alias(f"{who}_name")) for who in ("winner", "loser")}
    return decided.join(names["winner"], "winner", "left").join(names["loser"], "loser", "left").select(
        "semi_final_id", "tournament_id", "winner", "winner_name", "loser", "loser_name", "final_id", "third_place_id"
    )
