"""Glicko ratings of teams, with all matches of a rating period judged at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.results import scored
from tally.operators.tournament import sides

START, WIDEST, DRIFT = 1500.0, 350.0, 63.2  # first rating, largest deviation, growth of the variance's root per idle month
Q = math.log(10) / 400
STATE = "team_id BIGINT, rating DOUBLE, deviation DOUBLE, rated_matches BIGINT, last_month BIGINT"


def month_of(moment: str) -> Column:
    """Calendar months since year 0."""
    return (F.year(moment) * 12 + F.month(moment) - 1).cast("bigint")


def monthly_scores(current: DataFrame) -> DataFrame:
    """Per month, team and opponent: matches and points (1 a win, 0.5 a draw): the most that a rating needs to know."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    score = F.when(gf > ga, 1.0).when(gf == ga, 0.5).otherwise(0.0)
    return sides(scored(current), "played_at").groupBy(month_of("played_at").alias("month"), "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(score).alias("score")
    )


def _damping(deviation: Column) -> Column:
    """How much an opponent's rating counts, given how uncertain it is."""
    return 1 / F.sqrt(1 + 3 * Q**2 * deviation**2 / math.pi**2)


def rate_month(state: DataFrame, scores: DataFrame, month: int) -> DataFrame:
    """The ratings after one month's ``scores``, all judged by the ratings before it. Teams that don't play keep theirs."""
    idle = F.lit(month) - F.col("last_month")
    ready = state.select("team_id", "rating", F.least(F.lit(WIDEST), F.sqrt(F.col("deviation") ** 2 + DRIFT**2 * idle)).alias("ready"))
    own = ready.select("team_id", F.col("rating").alias("r"), F.col("ready").alias("rd"))
    other = ready.select(F.col("team_id").alias("opponent_id"), F.col("rating").alias("other"), F.col("ready").alias("other_rd"))
    met = scores.join(other, "opponent_id", "left").join(own, "team_id", "left").fillna({"r": START, "rd": WIDEST, "other": START, "other_rd": WIDEST})
    met = met.withColumn("g", _damping(F.col("other_rd")))
    met = met.withColumn("e", 1 / (1 + F.pow(F.lit(10.0), -F.col("g") * (F.col("r") - F.col("other")) / 400)))
    sums = met.groupBy("team_id").agg(
        F.max("r").alias("r"), F.max("rd").alias("rd"), F.sum("matches").alias("played"),
        F.sum(F.col("matches") * F.col("g") ** 2 * F.col("e") * (1 - F.col("e"))).alias("information"),
        F.sum(F.col("g") * (F.col("score") - F.col("matches") * F.col("e"))).alias("surplus"),
    )
    precision = 1 / F.col("rd") ** 2 + Q**2 * F.col("information")
    return state.join(sums, "team_id", "full").select(
        "team_id", F.coalesce(F.col("r") + Q / precision * F.col("surplus"), F.col("rating")).alias("rating"),
        F.coalesce(1 / F.sqrt(precision), F.col("deviation")).alias("deviation"),
        (F.coalesce("rated_matches", F.lit(0)) + F.coalesce("played", F.lit(0))).alias("rated_matches"),
        F.when(F.col("played").isNotNull(), F.lit(month)).otherwise(F.col("last_month")).cast("bigint").alias("last_month"),
    )
