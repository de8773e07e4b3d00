"""Forecasts of match results from what teams did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.results import latest_results, scored
from tally.operators.tournament import sides

WIN, DRAW, LOSS = 0.0, 1.0, 2.0


def margin_ratings(matches: DataFrame, prior: float = 5.0, sweeps: int = 3) -> DataFrame:
    """How many goals better than the average team each team is: ``(team_id, rating)``.

    A rating is the mean goal difference plus the opponents' ratings, drawn towards 0 as if the team had played ``prior``
    more level matches. Each sweep uses the ratings of the sweep before. Matches are added up per pair of teams first.
    """
    pairs = sides(scored(matches)).groupBy("team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("goals_for") - F.col("goals_against")).alias("margin")
    ).checkpoint()
    found = pairs.select("team_id").distinct().withColumn("rating", F.lit(0.0))
    for sweep in range(sweeps):
        met = pairs.join(found.select(F.col("team_id").alias("opponent_id"), F.col("rating").alias("other")), "opponent_id")
        total = F.sum(F.col("margin") + F.col("n") * F.col("other")) / (F.sum("n") + prior)
        new = met.groupBy("team_id").agg(total.alias("new"))
        # Halfway steps from the second sweep on keep two teams that mostly meet each other from swinging to and fro.
        step = F.col("new") if sweep == 0 else (F.col("rating") + F.col("new")) / 2
        found = found.join(new, "team_id").select("team_id", step.alias("rating")).checkpoint()
    return found


def _advantage(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``ahead``: team1's rating less team2's; an unknown team counts as average."""
    one, two = (ratings.select(F.col("team_id").alias(team), F.col("rating").alias(f"_{team}")) for team in ("team1", "team2"))
    both = matches.join(one, "team1", "left").join(two, "team2", "left")
    return both.withColumn("ahead", F.coalesce("_team1", F.lit(0.0)) - F.coalesce("_team2", F.lit(0.0))).drop("_team1", "_team2")


def match_forecast(feed: DataFrame, cutoff: dt.datetime | str, held_back: float = 0.3) -> DataFrame:
    """Probabilities that team1 wins, draws or loses every match from ``cutoff`` on: ``(match_id, team1, team2, p_team1, p_draw, p_team2)``.

    Only rows that were played and had arrived before ``cutoff`` are learned from, of each match the last to arrive. How far a
    difference in ratings decides a match is learned on the last ``held_back`` share of these, with ratings from the
    matches before them, so that it holds for matches that the ratings have not seen. Then all of them make the ratings.
    All probabilities are above 0, and without anything to learn from they are equal.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    needed = feed.select("match_id", "ingested_at", "stage_id", "played_at", "team1", "team2", "team1_goals", "team2_goals")
    known = scored(latest_results(needed.where((F.col("played_at") < at) & (F.col("ingested_at") < at)))).checkpoint()
    seconds = F.unix_seconds(F.col("played_at").cast("timestamp"))
    split = known.agg(F.percentile_approx(seconds, 1 - held_back)).first()[0] or 0
    result = F.when(F.col("team1_goals") > F.col("team2_goals"), WIN).when(F.col("team1_goals") == F.col("team2_goals"), DRAW).otherwise(LOSS)
    seen = _advantage(known.where(seconds >= split), margin_ratings(known.where(seconds < split)))
    # Differences to a hundredth of a goal: few rows, however many matches there are. One level match of each result is added.
    counts = seen.groupBy(result.alias("label"), F.round("ahead", 2).alias("ahead")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    level = feed.sparkSession.createDataFrame([(r, 0.0, 1.0) for r in (WIN, DRAW, LOSS)], "label double, ahead double, weight double")
    features = VectorAssembler(inputCols=["ahead"], outputCol="features")
    model = LogisticRegression(family="multinomial", weightCol="weight", maxIter=50).fit(features.transform(counts.unionByName(level)))
    coming = latest_results(needed).where(F.col("played_at") >= at).select("match_id", "team1", "team2")
    judged = model.transform(features.transform(_advantage(coming, margin_ratings(known)))).withColumn("p", vector_to_array("probability"))
    return judged.select("match_id", "team1", "team2", *[F.col("p")[i].alias(name) for i, name in enumerate(("p_team1", "p_draw", "p_team2"))])
