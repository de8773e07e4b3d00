"""Named tournament queries over a folder of tables, each with the SQL that states its result.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the whole tables.
The ``*_SQL`` constants compute the same result in plain SQL over views named like the tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import tournament as t
from tally.sources.tables import Tables

# One row per side of every match row, shared by the SQL below.
SIDES_CTE = """sides AS (
  SELECT match_id, stage_id, team1 AS team_id, team2 AS opponent_id,
         team1_goals AS goals_for, team2_goals AS goals_against, played_at FROM match_results
  UNION ALL
  SELECT match_id, stage_id, team2, team1, team2_goals, team1_goals, played_at FROM match_results
), side_points AS (
  SELECT *, CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1
                      WHEN goals_for < goals_against THEN 0 END AS BIGINT) AS points FROM sides
)"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).match_results


def team_goal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match result as one row per side with that side's goals."""
    return t.team_goal_rows(_feed(spark, tables_dir))


TEAM_GOAL_ROWS_SQL = f"WITH {SIDES_CTE} SELECT match_id, stage_id, team_id, goals_for AS goals FROM sides"


def team_match_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides of every result scored 3/1/0."""
    return t.team_match_points(_feed(spark, tables_dir))


TEAM_MATCH_POINTS_SQL = f"WITH {SIDES_CTE} SELECT match_id, stage_id, team_id, points FROM side_points"


def total_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per team over all stages, every delivered row counting."""
    return t.total_goals(_feed(spark, tables_dir))


TOTAL_GOALS_SQL = f"WITH {SIDES_CTE} SELECT team_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides GROUP BY team_id"


def total_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3/1/0 points per team over all stages, knockouts included."""
    return t.total_points(_feed(spark, tables_dir))


TOTAL_POINTS_SQL = f"WITH {SIDES_CTE} SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points GROUP BY team_id"


def group_stage_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per team in the group round."""
    return t.group_stage_goals(_feed(spark, tables_dir))


GROUP_STAGE_GOALS_SQL = (
    f"WITH {SIDES_CTE} SELECT team_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides WHERE stage_id = 1 GROUP BY team_id"
)


def points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named group-round points table."""
    tb = Tables(spark, tables_dir)
    return t.points_table(tb.match_results, tb.teams)


POINTS_TABLE_SQL = f"""WITH {SIDES_CTE}, p AS (
  SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points WHERE stage_id = 1 GROUP BY team_id)
SELECT p.team_id, teams.team_name, p.points FROM p LEFT JOIN teams USING (team_id)"""


def goals_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals of each team in each stage, with name and group."""
    tb = Tables(spark, tables_dir)
    return t.goals_by_stage(tb.match_results, tb.teams)


GOALS_BY_STAGE_SQL = f"""WITH {SIDES_CTE}, g AS (
  SELECT team_id, stage_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides GROUP BY team_id, stage_id)
SELECT g.team_id, g.stage_id, teams.team_name, teams.group_id, g.goals FROM g LEFT JOIN teams USING (team_id)"""


def team_goal_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's per-side goal values as one ascending list."""
    return t.team_goal_lists(_feed(spark, tables_dir))


TEAM_GOAL_LISTS_SQL = f"""WITH {SIDES_CTE}
SELECT team_id, coalesce(list_sort(list(goals_for) FILTER (WHERE goals_for IS NOT NULL)), []::BIGINT[]) AS goals
FROM sides GROUP BY team_id"""


def cogroup_goals_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal totals and team names side by side for every team id found in either."""
    tb = Tables(spark, tables_dir)
    return t.cogroup_goals_teams(tb.match_results, tb.teams)


COGROUP_GOALS_TEAMS_SQL = f"""WITH {SIDES_CTE}, g AS (
  SELECT team_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides GROUP BY team_id)
SELECT coalesce(g.team_id, teams.team_id) AS team_id,
       CASE WHEN g.team_id IS NULL THEN []::BIGINT[] ELSE [g.goals] END AS goal_totals,
       CASE WHEN teams.team_id IS NULL THEN []::VARCHAR[] ELSE [teams.team_name] END AS team_names
FROM g FULL OUTER JOIN teams ON g.team_id = teams.team_id"""


def goals_with_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal totals with team name and group, for teams in both."""
    tb = Tables(spark, tables_dir)
    return t.goals_with_team(t.total_goals(tb.match_results), tb.teams)


GOALS_WITH_TEAM_SQL = f"""WITH {SIDES_CTE}, g AS (
  SELECT team_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides GROUP BY team_id)
SELECT g.team_id, teams.team_name, teams.group_id, g.goals FROM g JOIN teams USING (team_id)"""


def furthest_stage_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The furthest stage each team played in."""
    tb = Tables(spark, tables_dir)
    return t.furthest_stage_reached(tb.match_results, tb.stages)


FURTHEST_STAGE_REACHED_SQL = f"""WITH {SIDES_CTE}, f AS (
  SELECT team_id, max(stage_id) AS max_stage_id FROM sides WHERE stage_id IN (1, 2, 3, 4) GROUP BY team_id)
SELECT f.team_id, f.max_stage_id, stages.stage_name FROM f LEFT JOIN stages ON f.max_stage_id = stages.stage_id"""


def final_runners_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams that lost a final, with how many final rows they lost."""
    tb = Tables(spark, tables_dir)
    return t.final_runners_up(tb.match_results, tb.teams)


FINAL_RUNNERS_UP_SQL = f"""WITH {SIDES_CTE}, l AS (
  SELECT team_id, count(*) AS finals_lost FROM sides
  WHERE stage_id = 4 AND goals_for IS NOT NULL AND goals_against IS NOT NULL AND goals_for < goals_against
  GROUP BY team_id)
SELECT l.team_id, teams.team_name, l.finals_lost FROM l LEFT JOIN teams USING (team_id)"""


def final_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams that won a final, with their points over all stages."""
    tb = Tables(spark, tables_dir)
    return t.final_winners(tb.match_results, tb.teams)


FINAL_WINNERS_SQL = f"""WITH {SIDES_CTE}, w AS (
  SELECT DISTINCT team_id FROM sides WHERE stage_id = 4 AND goals_for > goals_against),
p AS (SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points GROUP BY team_id)
SELECT w.team_id, teams.team_name, p.points FROM w JOIN p USING (team_id) LEFT JOIN teams USING (team_id)"""


def semifinal_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team that played a semi-final, with its group-round points."""
    tb = Tables(spark, tables_dir)
    return t.semifinal_participants(tb.match_results, tb.teams)


SEMIFINAL_PARTICIPANTS_SQL = f"""WITH {SIDES_CTE}, s AS (SELECT DISTINCT team_id FROM sides WHERE stage_id = 2),
p AS (SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points WHERE stage_id = 1 GROUP BY team_id)
SELECT s.team_id, teams.team_name, p.points FROM s LEFT JOIN p USING (team_id) LEFT JOIN teams USING (team_id)"""


def clean_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sides per team and those in which it conceded no goal."""
    return t.clean_sheets(_feed(spark, tables_dir))


CLEAN_SHEETS_SQL = f"""WITH {SIDES_CTE}
SELECT team_id, count(*) AS sides, count(*) FILTER (WHERE goals_against = 0) AS clean_sheets FROM sides GROUP BY team_id"""


def top_scorer_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the team(s) with the most group-round goals."""
    tb = Tables(spark, tables_dir)
    return t.top_scorer_per_group(tb.match_results, tb.teams)


def bottom_scorer_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the team(s) with the fewest group-round goals."""
    tb = Tables(spark, tables_dir)
    return t.bottom_scorer_per_group(tb.match_results, tb.teams)


_GROUPED_GOALS = f"""WITH {SIDES_CTE}, g AS (
  SELECT team_id, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides WHERE stage_id = 1 GROUP BY team_id),
x AS (SELECT teams.group_id, g.team_id, teams.team_name, g.goals FROM g JOIN teams USING (team_id)
      WHERE teams.group_id IS NOT NULL AND g.goals IS NOT NULL)"""

TOP_SCORER_PER_GROUP_SQL = f"""{_GROUPED_GOALS}
SELECT * FROM x WHERE goals = (SELECT max(goals) FROM x AS y WHERE y.group_id = x.group_id)"""

BOTTOM_SCORER_PER_GROUP_SQL = f"""{_GROUPED_GOALS}
SELECT * FROM x WHERE goals = (SELECT min(goals) FROM x AS y WHERE y.group_id = x.group_id)"""


def semifinalists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best teams of each group by group-round points."""
    tb = Tables(spark, tables_dir)
    return t.semifinalists(tb.match_results, tb.teams, per_group=2)


SEMIFINALISTS_SQL = f"""WITH {SIDES_CTE}, p AS (
  SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points WHERE stage_id = 1 GROUP BY team_id),
x AS (SELECT teams.group_id, p.team_id, teams.team_name, p.points,
             row_number() OVER (PARTITION BY teams.group_id ORDER BY p.points DESC, p.team_id) AS place
      FROM p JOIN teams USING (team_id) WHERE teams.group_id IS NOT NULL AND p.points IS NOT NULL)
SELECT group_id, team_id, team_name, points, CAST(place AS BIGINT) AS place FROM x WHERE place <= 2"""


def top_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three teams with most points over all stages."""
    return t.top_teams(t.total_points(_feed(spark, tables_dir)), k=3)


TOP_TEAMS_SQL = f"""WITH {SIDES_CTE}, p AS (
  SELECT team_id, CAST(sum(points) AS BIGINT) AS points FROM side_points GROUP BY team_id)
SELECT team_id, points, CAST(row_number() OVER (ORDER BY points DESC, team_id) AS BIGINT) AS place
FROM p WHERE points IS NOT NULL ORDER BY points DESC, team_id LIMIT 3"""


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that met."""
    return t.head_to_head(_feed(spark, tables_dir))


HEAD_TO_HEAD_SQL = """WITH x AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
         CASE WHEN team1 <= team2 THEN team1_goals ELSE team2_goals END AS ga,
         CASE WHEN team1 <= team2 THEN team2_goals ELSE team1_goals END AS gb
  FROM match_results WHERE team1_goals IS NOT NULL AND team2_goals IS NOT NULL)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM x GROUP BY team_a, team_b"""


def matches_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match row with stage, team and group names."""
    tb = Tables(spark, tables_dir)
    return t.matches_with_labels(tb.match_results, tb.teams, tb.team_groups, tb.stages)


MATCHES_WITH_LABELS_SQL = """WITH lab AS (
  SELECT teams.team_id, teams.team_name, team_groups.group_name FROM teams LEFT JOIN team_groups USING (group_id))
SELECT m.match_id, m.ingested_at, m.stage_id, s.stage_name, m.team1, a.team_name AS team1_name,
       a.group_name AS team1_group_name, m.team2, b.team_name AS team2_name, b.group_name AS team2_group_name
FROM match_results m LEFT JOIN stages s ON m.stage_id = s.stage_id
LEFT JOIN lab a ON m.team1 = a.team_id LEFT JOIN lab b ON m.team2 = b.team_id"""


def scoreline_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each final score occurs, whichever side won."""
    return t.scoreline_frequencies(_feed(spark, tables_dir))


SCORELINE_FREQUENCIES_SQL = """WITH s AS (SELECT * FROM match_results WHERE team1_goals IS NOT NULL AND team2_goals IS NOT NULL)
SELECT greatest(team1_goals, team2_goals) AS high_goals, least(team1_goals, team2_goals) AS low_goals,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY 1, 2"""


def stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, scored rows, goals, mean goals and draw share per stage."""
    return t.stage_summary(_feed(spark, tables_dir))


STAGE_SUMMARY_SQL = """WITH x AS (
  SELECT stage_id, count(*) AS row_count,
         count(*) FILTER (WHERE team1_goals IS NOT NULL AND team2_goals IS NOT NULL) AS scored,
         CAST(sum(team1_goals + team2_goals) AS BIGINT) AS goals,
         count(*) FILTER (WHERE team1_goals = team2_goals) AS draws
  FROM match_results GROUP BY stage_id)
SELECT stage_id, row_count, scored, goals, CASE WHEN scored > 0 THEN goals / scored END AS mean_goals,
       draws, CASE WHEN scored > 0 THEN draws / scored END AS draw_share FROM x"""


def monthly_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals and result rows per month of play and stage."""
    return t.monthly_goals(_feed(spark, tables_dir))


MONTHLY_GOALS_SQL = """SELECT CAST(date_trunc('month', played_at) AS DATE) AS play_month, stage_id, count(*) AS row_count,
       CAST(sum(coalesce(team1_goals, 0) + coalesce(team2_goals, 0)) AS BIGINT) AS goals
FROM match_results GROUP BY 1, 2"""


def cumulative_points_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running points total of every team by day of play."""
    return t.cumulative_points_by_day(_feed(spark, tables_dir))


CUMULATIVE_POINTS_BY_DAY_SQL = f"""WITH {SIDES_CTE}, d AS (
  SELECT team_id, CAST(played_at AS DATE) AS play_day, CAST(coalesce(sum(points), 0) AS BIGINT) AS day_points
  FROM side_points GROUP BY 1, 2)
SELECT team_id, play_day, day_points,
       CAST(sum(day_points) OVER (PARTITION BY team_id ORDER BY play_day) AS BIGINT) AS cumulative_points FROM d"""
