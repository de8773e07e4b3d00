"""What teams achieved over spans of matches: under a coach, without a defeat, and before and after corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.columns import side_points
from tally.operators.keyed import sliced_running_sum
from tally.operators.results import scored
from tally.operators.tournament import sides

TALLY = ["matches", "won", "drawn", "lost", "goals_for", "goals_against"]


def daily_records(current: DataFrame) -> DataFrame:
    """Each team's record per day of play: ``(team_id, day, matches, won, drawn, lost, goals_for, goals_against)``."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides(scored(current), "played_at").groupBy("team_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(gf > ga).alias("won"), F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"), F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"),
    )


def spell_records(current: DataFrame, history: DataFrame, attribute: str = "coach") -> DataFrame:
    """How each team fared while one value of an attribute held: a row per version with at least one match.

    A version belongs to the team whose id, in decimal digits, is its ``k1``. Versions may overlap, and a match then counts
    for each of them. Versions without a value are left out; a repeated one counts once.

    Matches are first added up per team and day, so that the busiest team has one row a day. Spells and days then meet per
    team and year of play: the join compares a day only with the spells of its year, and a team's years are spread over tasks.
    """
    days = daily_records(current).withColumn("_year", F.year("day"))
    span = current.agg(F.year(F.min("played_at")).alias("a"), F.year(F.max("played_at")).alias("b")).first()
    first, last = F.greatest(F.year("start_date"), F.lit(span.a or 1)), F.least(F.year("end_date"), F.lit(span.b or 0))
    spells = (
        history.where((F.col("k2") == attribute) & F.col("attr").isNotNull()).select("k1", "start_date", "end_date", F.col("attr").alias(attribute)).distinct()
        .where(first <= last).withColumn("_year", F.explode(F.sequence(first, last)))
    )
    met = days.withColumn("k1", F.col("team_id").cast("string")).join(spells, ["k1", "_year"])
    spell = ["team_id", "start_date", "end_date", attribute]
    totals = met.where(F.col("day").between(F.col("start_date"), F.col("end_date"))).groupBy(*spell).agg(*[F.sum(c).alias(c) for c in TALLY])
    return totals.withColumn("points_per_match", (3 * F.col("won") + F.col("drawn")) / F.col("matches"))


def unbeaten_runs(current: DataFrame, slices: int | None = None) -> DataFrame:
    """Each team's longest series of matches without a defeat, the earliest of equally long ones, and whether it still lasts.

    ``(team_id, run_length, wins, first_match_id, last_match_id, is_current)``; matches are ordered by kick-off, then id. A
    team that lost every match has a run of length 0.

    A match's run is the number of defeats before it, counted over ordered slices of the matches if a team has very many.
    Runs are then ordinary sums.
    """
    gf, ga = F.col("goals_for"), F.col("goals_against")
    rows = sides(scored(current), "played_at").select("team_id", "played_at", "match_id", (gf < ga).cast("bigint").alias("_lost"), (gf > ga).alias("_won"))
    rows = sliced_running_sum(rows, ["team_id"], [F.col("played_at"), F.col("match_id")], "_lost", "_defeats", slices)
    match = F.when(F.col("_lost") == 0, F.struct("played_at", "match_id"))
    runs = rows.groupBy("team_id", "_defeats").agg(
        F.sum(1 - F.col("_lost")).alias("run_length"), F.count_if("_won").alias("wins"),
        F.min(match).alias("first"), F.max(match).alias("last"),
    )
    longest = F.max(F.struct("run_length", (-F.col("_defeats")).alias("earliest"), "wins", "first", "last")).alias("run")
    best = runs.groupBy("team_id").agg(longest, F.max("_defeats").alias("defeats"))
    return best.select(
        "team_id", "run.run_length", "run.wins", F.col("run.first.match_id").alias("first_match_id"), F.col("run.last.match_id").alias("last_match_id"),
        ((F.col("run.run_length") > 0) & (-F.col("run.earliest") == F.col("defeats"))).alias("is_current"),
    )


def points_restatement(feed: DataFrame, published_at: dt.datetime | str) -> DataFrame:
    """Teams whose matches or points before ``published_at`` look different now from what was known then.

    ``(team_id, matches_then, points_then, matches_now, points_now)`` over matches played before that moment. What was known
    then is each match's latest delivery before it, what is known now its latest of all; a match without both goals doesn't count.
    One aggregation per match finds both.
    """
    at = F.lit(published_at).cast("timestamp_ntz")
    delivery = F.struct("ingested_at", "team1", "team2", "team1_goals", "team2_goals")
    known = feed.where(F.col("played_at") < at).groupBy("match_id").agg(
        F.max(F.when(F.col("ingested_at") < at, delivery)).alias("then"), F.max(delivery).alias("now")
    )

    def side(when: str, one: str, two: str) -> Column:
        points = side_points(F.col(f"{when}.{one}_goals"), F.col(f"{when}.{two}_goals"))
        return F.struct(F.col(f"{when}.{one}").alias("team_id"), F.lit(when).alias("known"), points.alias("points"))

    both = [side(when, *teams) for when in ("then", "now") for teams in (("team1", "team2"), ("team2", "team1"))]
    totals = known.select(F.inline(F.array(*both))).where("points is not null").groupBy("team_id").agg(*[
        total.alias(f"{name}_{when}") for when in ("then", "now")
        for name, total in (("matches", F.count_if(F.col("known") == when)), ("points", F.coalesce(F.sum(F.when(F.col("known") == when, F.col("points"))), F.lit(0))))
    ])
    return totals.where("matches_then != matches_now or points_then != points_now")
