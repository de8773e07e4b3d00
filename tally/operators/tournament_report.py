"""How every team did in every tournament, and which tournaments' matches break the format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.columns import side_points
from tally.operators.keyed import sliced_row_number
from tally.operators.tournament import FINAL, GROUP_ROUND, SEMI_FINAL, THIRD_PLACE, sides

TEAM = ["tournament_id", "team_id"]


def group_places(current: DataFrame) -> DataFrame:
    """Each team's ``group_no``, ``group_points`` and ``group_place`` in a tournament, from group matches with both goals.

    Places follow points, goal difference, goals for (all descending) and team id.
    """
    gf, ga = F.col("goals_for"), F.col("goals_against")
    rows = sides(current.where(F.col("stage_id") == GROUP_ROUND), "tournament_id", "group_no").where(gf.isNotNull() & ga.isNotNull())
    table = rows.groupBy(*TEAM).agg(
        F.min("group_no").alias("group_no"), F.sum(side_points(gf, ga)).alias("group_points"), F.sum(gf - ga).alias("_diff"), F.sum(gf).alias("_for")
    )
    order = [F.desc("group_points"), F.desc("_diff"), F.desc("_for"), F.asc("team_id")]
    return sliced_row_number(table, ["tournament_id", "group_no"], order, "group_place").drop("_diff", "_for")


def _winner(match: str) -> Column:
    """1 or 2 for the side that won a knockout match, by goals and then penalties; null while that is open."""
    def ahead(what: str) -> Column:
        one, two = F.col(f"{match}.team1_{what}"), F.col(f"{match}.team2_{what}")
        return F.when(one > two, 1).when(one < two, 2)

    level = F.col(f"{match}.team1_goals") == F.col(f"{match}.team2_goals")
    return F.coalesce(ahead("goals"), F.when(level, ahead("penalties")))


def tournament_report(current: DataFrame, teams: DataFrame) -> DataFrame:
    """Group place, goals and knockout outcome of every team in every tournament it played in.

    ``(tournament_id, team_id, team_name, group_no, group_points, group_place, goals, outcome)``. The outcome is the first that
    applies: champion, runner-up or (if undecided) finalist by the latest final; third or fourth by the latest third-place
    match if that was decided; semi-finalist; group round.
    """
    match = F.struct("played_at", "match_id", *[f"{team}{what}" for what in ("", "_goals", "_penalties") for team in ("team1", "team2")])
    last = current.groupBy("tournament_id").agg(
        F.max(F.when(F.col("stage_id") == FINAL, match)).alias("final"), F.max(F.when(F.col("stage_id") == THIRD_PLACE, match)).alias("third")
    ).select("tournament_id", *[F.col(f"{m}.{team}").alias(f"{m}_{i}") for m in ("final", "third") for i, team in ((1, "team1"), (2, "team2"))],
             _winner("final").alias("final_won"), _winner("third").alias("third_won"))
    played = sides(current, "tournament_id").groupBy(*TEAM).agg(
        F.sum(F.coalesce("goals_for", F.lit(0))).alias("goals"), F.coalesce(F.bool_or(F.col("stage_id") == SEMI_FINAL), F.lit(False)).alias("semi")
    )

    def side(m: str) -> Column:
        return F.when(F.col("team_id") == F.col(f"{m}_1"), 1).when(F.col("team_id") == F.col(f"{m}_2"), 2)

    final, third = side("final"), side("third")
    outcome = (
        F.when(final == F.col("final_won"), "champion").when(final != F.col("final_won"), "runner-up").when(final.isNotNull(), "finalist")
        .when(third == F.col("third_won"), "third").when(third != F.col("third_won"), "fourth")
        .when(F.col("semi"), "semi-finalist").otherwise("group round")
    )
    return (
        played.join(last, "tournament_id").withColumn("outcome", outcome).join(group_places(current), TEAM, "left")
        .join(teams.select("team_id", "team_name"), "team_id", "left")
        .select(*TEAM, "team_name", "group_no", "group_points", "group_place", "goals", "outcome")
    )


def without_champion(report: DataFrame) -> DataFrame:
    """The tournaments of a report that have no champion, each once."""
    return report.groupBy("tournament_id").agg(F.bool_or(F.col("outcome") == "champion").alias("won")).where(~F.col("won")).select("tournament_id")


def format_problems(current: DataFrame) -> DataFrame:
    """What breaks the format of a tournament: ``(tournament_id, problem, team_ids)``, the teams ascending and each once.

    ``missing_group_match``: two teams of a group that have no match there with both goals; ``unqualified_semi_finalist``: not
    among the first two of its group; ``finalist_without_semi_final``; ``third_place_finalist``: in both last matches;
    ``repeated_final``; ``no_final`` (without teams).
    """
    stage = F.col("stage_id")
    rows = sides(current, "tournament_id", "group_no")
    seats = rows.where((stage == GROUP_ROUND) & F.col("group_no").isNotNull())
    complete = F.max((F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()).cast("int")).alias("met")
    group, pair = ["tournament_id", "group_no"], ["tournament_id", "group_no", "team_id", "opponent_id"]
    met = seats.groupBy(*pair).agg(complete).where("met = 1").groupBy(*group, "team_id").agg(F.count(F.lit(1)).alias("opponents"))
    members = seats.select(*group, "team_id").distinct()
    size = members.groupBy(*group).agg((F.count(F.lit(1)) - 1).alias("others"))
    # A team has missed someone exactly if it has met fewer teams than there are others in its group.
    missing = members.join(size, group).join(met, [*group, "team_id"], "left").where(F.coalesce("opponents", F.lit(0)) < F.col("others"))
    stages = rows.groupBy(*TEAM).agg(*[
        F.coalesce(F.bool_or(stage == s), F.lit(False)).alias(name) for name, s in (("semi", SEMI_FINAL), ("third", THIRD_PLACE), ("final", FINAL))
    ])
    placed = stages.where("semi or third or final").join(group_places(current).select(*TEAM, "group_place"), TEAM, "left")
    finals = current.groupBy("tournament_id").agg(F.count_if(stage == FINAL).alias("finals"))
    flagged = placed.join(finals, "tournament_id").select(*TEAM, F.explode(F.array_compact(F.array(
        F.when(F.col("semi") & (F.coalesce("group_place", F.lit(99)) > 2), "unqualified_semi_finalist"),
        F.when(F.col("final") & ~F.col("semi"), "finalist_without_semi_final"),
        F.when(F.col("final") & F.col("third"), "third_place_finalist"),
        F.when(F.col("final") & (F.col("finals") > 1), "repeated_final"),
    ))).alias("problem"))
    problems = missing.select(*TEAM, F.lit("missing_group_match").alias("problem")).unionByName(flagged)
    named = problems.groupBy("tournament_id", "problem").agg(F.sort_array(F.collect_set("team_id")).alias("team_ids"))
    none = finals.where("finals = 0").select("tournament_id", F.lit("no_final").alias("problem"), F.array().cast("array<bigint>").alias("team_ids"))
    return named.unionByName(none)
