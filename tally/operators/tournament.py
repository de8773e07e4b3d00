"""Tournament analytics over match results: sides, goals, points, rankings, qualifiers.

A match row has ``match_id, team1, team2, team1_goals, team2_goals, stage_id`` (and, in the feed,
``played_at, ingested_at, venue``). Every operator counts rows as given, so a redelivered row counts
again, as a line-by-line total does; use ``operators.results.latest_results`` first for current
results. Aggregations run before joins to names, so joins see one row per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import side_points
from tally.operators.keyed import sorted_value_lists, tasks_for

GROUP_ROUND, SEMI_FINAL, THIRD_PLACE, FINAL = 1, 2, 3, 4


def sides(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per side of each match: team, opponent, goals for and against (and ``extra`` columns)."""
    keep = [F.col(c) for c in extra]
    one = F.struct(
        F.col("team1").alias("team_id"), F.col("team2").alias("opponent_id"),
        F.col("team1_goals").alias("goals_for"), F.col("team2_goals").alias("goals_against"),
    )
    two = F.struct(
        F.col("team2").alias("team_id"), F.col("team1").alias("opponent_id"),
        F.col("team2_goals").alias("goals_for"), F.col("team1_goals").alias("goals_against"),
    )
    return matches.select("match_id", "stage_id", *keep, F.inline(F.array(one, two)))


def with_points(side_rows: DataFrame, win: int = 3, draw: int = 1, loss: int = 0) -> DataFrame:
    return side_rows.withColumn("points", side_points(F.col("goals_for"), F.col("goals_against"), win, draw, loss))


def team_goal_rows(matches: DataFrame) -> DataFrame:
    """Unpivot: ``(match_id, stage_id, team_id, goals)``, two rows per match, nulls kept."""
    return sides(matches).select("match_id", "stage_id", "team_id", F.col("goals_for").alias("goals"))


def team_match_points(matches: DataFrame, win: int = 3, draw: int = 1, loss: int = 0) -> DataFrame:
    """Score both sides: ``(match_id, stage_id, team_id, points)``; a loser still has a 0 row."""
    return with_points(sides(matches), win, draw, loss).select("match_id", "stage_id", "team_id", "points")


def filter_stage(matches: DataFrame, stage_id: int) -> DataFrame:
    return matches.where(F.col("stage_id") == stage_id)


def total_goals(matches: DataFrame) -> DataFrame:
    """Goals per team over all stages: ``(team_id, goals)``."""
    return team_goal_rows(matches).groupBy("team_id").agg(F.sum("goals").alias("goals"))


def total_points(matches: DataFrame, win: int = 3, draw: int = 1, loss: int = 0) -> DataFrame:
    """3/1/0 points per team over all stages, knockouts included: ``(team_id, points)``."""
    return team_match_points(matches, win, draw, loss).groupBy("team_id").agg(F.sum("points").alias("points"))


def group_stage_goals(matches: DataFrame) -> DataFrame:
    """Goals per team in the group round only."""
    return total_goals(filter_stage(matches, GROUP_ROUND))


def stage_points(matches: DataFrame, stage_id: int = GROUP_ROUND) -> DataFrame:
    return total_points(filter_stage(matches, stage_id))


def _names(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team_name")


def points_table(matches: DataFrame, teams: DataFrame, stage_id: int = GROUP_ROUND) -> DataFrame:
    """Named points table of one stage: ``(team_id, team_name, points)``."""
    return stage_points(matches, stage_id).join(_names(teams), "team_id", "left").select("team_id", "team_name", "points")


def goals_by_stage(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Goals per team and stage with name and group: ``(team_id, stage_id, team_name, group_id, goals)``."""
    per_stage = team_goal_rows(matches).groupBy("team_id", "stage_id").agg(F.sum("goals").alias("goals"))
    return per_stage.join(teams.select("team_id", "team_name", "group_id"), "team_id", "left").select(
        "team_id", "stage_id", "team_name", "group_id", "goals"
    )


def team_goal_lists(matches: DataFrame) -> DataFrame:
    """Each team's per-side goal values, ascending, duplicates kept, nulls left out."""
    return sorted_value_lists(team_goal_rows(matches), ["team_id"], "goals")


def cogroup_goals_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Goal totals and team records side by side per team id, each as a list (empty when absent).

    Both inputs hold at most one row per id, so a full outer join gives the cogroup directly.
    """
    totals = total_goals(matches).withColumn("_g", F.lit(True))
    names = teams.select("team_id", "team_name", F.lit(True).alias("_t"))
    joined = totals.join(names, "team_id", "full")
    return joined.select(
        "team_id",
        F.when(F.col("_g"), F.array("goals")).otherwise(F.array().cast("array<bigint>")).alias("goal_totals"),
        F.when(F.col("_t"), F.array("team_name")).otherwise(F.array().cast("array<string>")).alias("team_names"),
    )


def goals_with_team(totals: DataFrame, teams: DataFrame, how: str = "inner") -> DataFrame:
    """Attach name and group to goal totals: ``(team_id, team_name, group_id, goals)``."""
    return totals.join(teams.select("team_id", "team_name", "group_id"), "team_id", how).select(
        "team_id", "team_name", "group_id", "goals"
    )


def furthest_stage_reached(matches: DataFrame, stages: DataFrame) -> DataFrame:
    """The highest stage each team played in (stages 1 to 4 only), with the stage's name."""
    played = sides(matches.where(F.col("stage_id").isin(1, 2, 3, 4)))
    furthest = played.groupBy("team_id").agg(F.max("stage_id").alias("max_stage_id"))
    names = F.broadcast(stages.select(F.col("stage_id").alias("max_stage_id"), "stage_name"))
    return furthest.join(names, "max_stage_id", "left").select("team_id", "max_stage_id", "stage_name")


def _decided(matches: DataFrame, stage_id: int) -> DataFrame:
    return sides(
        filter_stage(matches, stage_id).where(F.col("team1_goals").isNotNull() & F.col("team2_goals").isNotNull())
    )


def final_runners_up(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams that lost a final, once each, with the number of final rows lost."""
    lost = _decided(matches, FINAL).where(F.col("goals_for") < F.col("goals_against"))
    counts = lost.groupBy("team_id").agg(F.count(F.lit(1)).alias("finals_lost"))
    return counts.join(_names(teams), "team_id", "left").select("team_id", "team_name", "finals_lost")


def final_winners(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams that won a final, once each, with their points over all stages."""
    winners = _decided(matches, FINAL).where(F.col("goals_for") > F.col("goals_against")).select("team_id").distinct()
    points = total_points(matches).join(winners, "team_id", "left_semi")
    return points.join(_names(teams), "team_id", "left").select("team_id", "team_name", "points")


def stage_participants(matches: DataFrame, teams: DataFrame, stage_id: int = SEMI_FINAL) -> DataFrame:
    """Every team that played in ``stage_id``, with its group-round points: ``(team_id, team_name, points)``."""
    played = sides(filter_stage(matches, stage_id)).select("team_id").distinct()
    with_points_ = played.join(stage_points(matches, GROUP_ROUND), "team_id", "left")
    return with_points_.join(_names(teams), "team_id", "left").select("team_id", "team_name", "points")


def semifinal_participants(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team that played a semi-final, with its group-round points."""
    return stage_participants(matches, teams, SEMI_FINAL)


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Sides per team and sides where the opponent scored no goal."""
    return sides(matches).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("sides"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
    )


def _grouped(measure: DataFrame, teams: DataFrame, col: str) -> DataFrame:
    """Join a per-team measure to the team's group, leaving out teams without a group or value."""
    return measure.where(F.col(col).isNotNull()).join(
        teams.where(F.col("group_id").isNotNull()).select("team_id", "team_name", "group_id"), "team_id"
    )


def scorers_per_group(matches: DataFrame, teams: DataFrame, most: bool = True) -> DataFrame:
    """Per group, the team(s) with the most (or fewest) group-round goals; ties all kept."""
    grouped = _grouped(group_stage_goals(matches), teams, "goals")
    # The group's best is an aggregate (partial before the shuffle) joined back on (group, value),
    # so a group with very many teams is never sorted or buffered in one task.
    best = grouped.groupBy("group_id").agg((F.max if most else F.min)("goals").alias("goals"))
    return grouped.join(best, ["group_id", "goals"], "left_semi").select("group_id", "team_id", "team_name", "goals")


def top_scorer_per_group(matches: DataFrame, teams: DataFrame) -> DataFrame:
    return scorers_per_group(matches, teams, most=True)


def bottom_scorer_per_group(matches: DataFrame, teams: DataFrame) -> DataFrame:
    return scorers_per_group(matches, teams, most=False)


def semifinalists(matches: DataFrame, teams: DataFrame, per_group: int = 2) -> DataFrame:
    """The best ``per_group`` teams of each group by group-round points; ties go to the lower id."""
    grouped = _grouped(stage_points(matches, GROUP_ROUND), teams, "points")
    order = Window.partitionBy("group_id").orderBy(F.desc("points"), F.asc("team_id"))
    ranked = grouped.withColumn("place", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("place") <= per_group).select("group_id", "team_id", "team_name", "points", "place")


def top_k(df: DataFrame, k: int, order: list, place: str = "place") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1. Each task keeps its own top ``k`` first."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_teams(totals: DataFrame, k: int = 3, value: str = "points") -> DataFrame:
    """The ``k`` teams with most points (ties to the lower id): ``(team_id, points, place)``."""
    ranked = top_k(totals.where(F.col(value).isNotNull()), k, [F.desc(value), F.asc("team_id")])
    return ranked.select("team_id", value, "place")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair that met: matches, wins each way, draws and goals."""
    scored = matches.where(F.col("team1_goals").isNotNull() & F.col("team2_goals").isNotNull())
    a_first = F.col("team1") <= F.col("team2")
    pairs = scored.select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        F.when(a_first, F.col("team1_goals")).otherwise(F.col("team2_goals")).alias("ga"),
        F.when(a_first, F.col("team2_goals")).otherwise(F.col("team1_goals")).alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").alias("a_goals"),
        F.sum("gb").alias("b_goals"),
    )


def team_labels(teams: DataFrame, team_groups: DataFrame) -> DataFrame:
    """``(team_id, team_name, group_name)``: each team with its group's name (null when unknown)."""
    return teams.join(team_groups.select("group_id", "group_name"), "group_id", "left").select(
        "team_id", "team_name", "group_name"
    )


def attach_labels(df: DataFrame, stages: DataFrame | None = None, team_groups: DataFrame | None = None) -> DataFrame:
    """Add ``stage_name`` (by ``stage_id``) and ``group_name`` (by ``group_id``) where those columns exist.

    Unknown or null ids give null names; no row is dropped or repeated (ids are unique in lookups).
    Stages are a fixed four-row table and are broadcast.
    """
    out = df
    if stages is not None and "stage_id" in df.columns:
        out = out.join(F.broadcast(stages.select("stage_id", "stage_name")), "stage_id", "left")
    if team_groups is not None and "group_id" in df.columns:
        out = out.join(team_groups.select("group_id", "group_name"), "group_id", "left")
    return out.select(*df.columns, *[c for c in out.columns if c not in df.columns])


def matches_with_labels(matches: DataFrame, teams: DataFrame, team_groups: DataFrame, stages: DataFrame) -> DataFrame:
    """Every match row with stage, team and group names; a failed lookup gives null, never drops a row.

    Stages are a fixed four-row table and are broadcast; the team lookup is joined by key and Spark
    broadcasts it only when its measured size allows.
    """
    labels = team_labels(teams, team_groups)
    t1 = labels.select(F.col("team_id").alias("team1"), F.col("team_name").alias("team1_name"),
                       F.col("group_name").alias("team1_group_name"))
    t2 = labels.select(F.col("team_id").alias("team2"), F.col("team_name").alias("team2_name"),
                       F.col("group_name").alias("team2_group_name"))
    out = (
        matches.select("match_id", "ingested_at", "stage_id", "team1", "team2")
        .join(F.broadcast(stages.select("stage_id", "stage_name")), "stage_id", "left")
        .join(t1, "team1", "left")
        .join(t2, "team2", "left")
    )
    return out.select("match_id", "ingested_at", "stage_id", "stage_name", "team1", "team1_name",
                      "team1_group_name", "team2", "team2_name", "team2_group_name")


def scoreline_frequencies(matches: DataFrame) -> DataFrame:
    """How often each (higher, lower) score occurs, with its share of scored rows."""
    scored = matches.where(F.col("team1_goals").isNotNull() & F.col("team2_goals").isNotNull())
    lines = scored.select(
        F.greatest("team1_goals", "team2_goals").alias("high_goals"),
        F.least("team1_goals", "team2_goals").alias("low_goals"),
    )
    counts = lines.groupBy("high_goals", "low_goals").agg(F.count(F.lit(1)).alias("row_count"))
    # The total is summed over one row per distinct score, not over the matches.
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy()))


def stage_summary(matches: DataFrame) -> DataFrame:
    """Per stage: rows, scored rows, goals, mean goals, draws and draw share."""
    scored = F.col("team1_goals").isNotNull() & F.col("team2_goals").isNotNull()
    agg = matches.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(scored).alias("scored"),
        F.sum(F.when(scored, F.col("team1_goals") + F.col("team2_goals"))).alias("goals"),
        F.count_if(scored & (F.col("team1_goals") == F.col("team2_goals"))).alias("draws"),
    )
    some = F.col("scored") > 0
    return agg.select(
        "stage_id", "row_count", "scored", "goals",
        F.when(some, F.col("goals") / F.col("scored")).alias("mean_goals"),
        "draws",
        F.when(some, F.col("draws") / F.col("scored")).alias("draw_share"),
    )


def monthly_goals(matches: DataFrame) -> DataFrame:
    """Rows and goals per calendar month of play and stage."""
    month = F.trunc(F.to_date("played_at"), "month").alias("play_month")
    goals = F.coalesce(F.col("team1_goals"), F.lit(0)) + F.coalesce(F.col("team2_goals"), F.lit(0))
    return matches.groupBy(month, "stage_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(goals).cast("bigint").alias("goals")
    )


def cumulative_points_by_day(matches: DataFrame) -> DataFrame:
    """Points per team and day of play, with the running total up to that day.

    The window runs over one row per team and day, so even the busiest team's partition is small. More matches make more
    tasks, not larger ones.
    """
    tasks = tasks_for(matches)
    pts = with_points(sides(matches, "played_at")).select("team_id", F.to_date("played_at").alias("play_day"), "points")
    daily = pts.repartition(tasks, "team_id", "play_day").groupBy("team_id", "play_day").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("day_points"))
    running = Window.partitionBy("team_id").orderBy("play_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.repartition(tasks, "team_id").withColumn("cumulative_points", F.sum("day_points").over(running))
