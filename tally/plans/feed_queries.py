"""Named queries over the result feed: current versions, quality, estimates and point-in-time joins.

Every function takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same result in SQL
over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import estimates, quality, records, results, scd
from tally.operators.brackets import knockout_brackets
from tally.operators.strength import fit_team_strengths
from tally.sources.tables import Tables

# The current version of every match: its delivery with the greatest ingested_at.
CURRENT_CTE = """cur AS (
  SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1
)"""

CUR_SIDES_CTE = """cur_sides AS (
  SELECT match_id, played_at, team1 AS team_id, team1_goals AS gf, team2_goals AS ga FROM cur
  UNION ALL SELECT match_id, played_at, team2, team2_goals, team1_goals FROM cur
)"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).match_results


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results without the venue, which can be long and which no analysis needs."""
    return results.latest_results(_feed(spark, tables_dir).drop("venue"))


def match_results_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without exact redeliveries."""
    return results.dedup_results(_feed(spark, tables_dir))


MATCH_RESULTS_DEDUP_SQL = "SELECT DISTINCT * FROM match_results"


def match_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current results table: one row per match, its latest delivery."""
    return results.latest_results(_feed(spark, tables_dir))


MATCH_RESULTS_UPSERT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"


def late_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows that arrived more than a day after kick-off."""
    return results.late_results(_feed(spark, tables_dir))


LATE_MATCH_RESULTS_SQL = """SELECT DISTINCT match_id, ingested_at, team1, team2, stage_id, played_at,
       (epoch_us(ingested_at) - epoch_us(played_at)) / 3600000000.0 AS delay_hours
FROM match_results WHERE ingested_at > played_at + INTERVAL 24 HOUR"""


def biggest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest winning margins among current results."""
    return results.biggest_wins(_current(spark, tables_dir), k=10)


BIGGEST_WINS_SQL = f"""WITH {CURRENT_CTE}, s AS (
  SELECT match_id, team1, team2, team1_goals, team2_goals, stage_id, abs(team1_goals - team2_goals) AS margin,
         team1_goals + team2_goals AS total FROM cur WHERE team1_goals IS NOT NULL AND team2_goals IS NOT NULL)
SELECT match_id, team1, team2, team1_goals, team2_goals, stage_id, margin,
       CAST(row_number() OVER (ORDER BY margin DESC, total DESC, match_id) AS BIGINT) AS place
FROM s ORDER BY margin DESC, total DESC, match_id LIMIT 10"""


def team_recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's last five current results as W/D/L with their points."""
    return results.team_recent_form(_current(spark, tables_dir))


TEAM_RECENT_FORM_SQL = f"""WITH {CURRENT_CTE}, {CUR_SIDES_CTE}, r AS (
  SELECT team_id, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS l,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p,
         row_number() OVER (PARTITION BY team_id ORDER BY played_at DESC, match_id DESC) AS rn
  FROM cur_sides WHERE gf IS NOT NULL AND ga IS NOT NULL)
SELECT team_id, string_agg(l, '' ORDER BY rn) AS form, CAST(sum(p) AS BIGINT) AS points_last5
FROM r WHERE rn <= 5 GROUP BY team_id"""


def group_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-round league table over every delivered row."""
    tb = Tables(spark, tables_dir)
    return results.group_standings(tb.match_results, tb.teams)


def current_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-round league table over the current version of each match."""
    tb = Tables(spark, tables_dir)
    return results.current_standings(tb.match_results, tb.teams)


def _standings_sql(source: str) -> str:
    return f"""s AS (
  SELECT team1 AS team_id, team1_goals AS gf, team2_goals AS ga FROM {source}
  WHERE stage_id = 1 AND team1_goals IS NOT NULL AND team2_goals IS NOT NULL
  UNION ALL SELECT team2, team2_goals, team1_goals FROM {source}
  WHERE stage_id = 1 AND team1_goals IS NOT NULL AND team2_goals IS NOT NULL),
a AS (SELECT team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
             count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
             CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against FROM s GROUP BY team_id),
b AS (SELECT teams.group_id, a.*, a.goals_for - a.goals_against AS goal_diff, 3 * a.won + a.drawn AS points
      FROM a JOIN teams USING (team_id) WHERE teams.group_id IS NOT NULL)
SELECT group_id, team_id, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
       CAST(row_number() OVER (PARTITION BY group_id ORDER BY points DESC, goal_diff DESC, goals_for DESC, team_id) AS BIGINT) AS place
FROM b"""


GROUP_STANDINGS_SQL = f"WITH {_standings_sql('match_results')}"
CURRENT_STANDINGS_SQL = f"WITH {CURRENT_CTE}, {_standings_sql('cur')}"


def group_qualifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two teams at the top of each group table of current results, who go on to the semi-finals."""
    tb = Tables(spark, tables_dir)
    return results.group_qualifiers(_current(spark, tables_dir), tb.teams, per_group=2)


GROUP_QUALIFIERS_SQL = f"""SELECT group_id, place, team_id, points, goal_diff, goals_for
FROM ({CURRENT_STANDINGS_SQL}) WHERE place <= 2"""


def match_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the feed breaking each data rule."""
    tb = Tables(spark, tables_dir)
    return quality.match_quality_report(tb.match_results, tb.teams, tb.stages)


MATCH_QUALITY_REPORT_SQL = """WITH m AS (
  SELECT m.*, (s.stage_id IS NOT NULL) AS stage_known, (a.team_id IS NOT NULL) AS k1, (b.team_id IS NOT NULL) AS k2
  FROM match_results m LEFT JOIN stages s ON m.stage_id = s.stage_id
  LEFT JOIN teams a ON m.team1 = a.team_id LEFT JOIN teams b ON m.team2 = b.team_id),
d AS (SELECT match_id, count(*) AS versions FROM (SELECT DISTINCT * FROM match_results) GROUP BY match_id)
SELECT 'null_goals' AS rule, count(*) FILTER (WHERE team1_goals IS NULL OR team2_goals IS NULL) AS row_count FROM m
UNION ALL SELECT 'null_stage', count(*) FILTER (WHERE stage_id IS NULL) FROM m
UNION ALL SELECT 'unknown_stage', count(*) FILTER (WHERE stage_id IS NOT NULL AND NOT stage_known) FROM m
UNION ALL SELECT 'unknown_team', count(*) FILTER (WHERE NOT k1 OR NOT k2) FROM m
UNION ALL SELECT 'same_team', count(*) FILTER (WHERE team1 = team2) FROM m
UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE ingested_at > played_at + INTERVAL 24 HOUR) FROM m
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM match_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_results))
UNION ALL SELECT 'corrected_matches', (SELECT count(*) FROM d WHERE versions > 1)"""


def team_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team records breaking each data rule."""
    tb = Tables(spark, tables_dir)
    return quality.team_quality_report(tb.teams, tb.team_groups)


# Name key: trim white space, collapse inner runs to one space, lower-case.
NAME_KEY_SQL = r"lower(regexp_replace(regexp_replace(team_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

TEAM_QUALITY_REPORT_SQL = f"""WITH k AS (SELECT teams.*, {NAME_KEY_SQL} AS name_key FROM teams),
c AS (SELECT name_key, count(*) AS ids FROM k GROUP BY name_key),
t AS (SELECT k.*, g.group_id IS NOT NULL AS group_known, c.ids FROM k LEFT JOIN team_groups g USING (group_id)
      LEFT JOIN c USING (name_key))
SELECT 'null_group' AS rule, count(*) FILTER (WHERE group_id IS NULL) AS row_count FROM t
UNION ALL SELECT 'unknown_group', count(*) FILTER (WHERE group_id IS NOT NULL AND NOT group_known) FROM t
UNION ALL SELECT 'untrimmed_name', count(*) FILTER (WHERE regexp_matches(team_name, '^\\s|\\s$')) FROM t
UNION ALL SELECT 'long_name', count(*) FILTER (WHERE length(team_name) > 100) FROM t
UNION ALL SELECT 'shared_name_key', count(*) FILTER (WHERE ids > 1) FROM t"""


def unknown_team_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ids in results with no team record, with the rows naming them."""
    tb = Tables(spark, tables_dir)
    return quality.unknown_team_references(tb.match_results, tb.teams)


UNKNOWN_TEAM_REFERENCES_SQL = """WITH n AS (
  SELECT DISTINCT rid, team_id FROM (
    SELECT row_number() OVER () AS rid, team1, team2 FROM match_results) UNPIVOT (team_id FOR side IN (team1, team2)))
SELECT team_id, count(*) AS row_count FROM n WHERE team_id NOT IN (SELECT team_id FROM teams) GROUP BY team_id"""


def cross_group_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-round rows whose teams are not recorded in the same group."""
    tb = Tables(spark, tables_dir)
    return quality.cross_group_fixtures(tb.match_results, tb.teams)


CROSS_GROUP_FIXTURES_SQL = """WITH r AS (SELECT DISTINCT match_id, ingested_at, team1, team2 FROM match_results WHERE stage_id = 1)
SELECT r.match_id, r.ingested_at, r.team1, r.team2, a.group_id AS group1, b.group_id AS group2
FROM r LEFT JOIN teams a ON r.team1 = a.team_id LEFT JOIN teams b ON r.team2 = b.team_id
WHERE NOT (a.group_id IS NOT NULL AND b.group_id IS NOT NULL AND a.group_id = b.group_id)"""


def duplicate_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs under several ids whose names differ only in case or white space."""
    return quality.duplicate_team_names(Tables(spark, tables_dir).teams)


DUPLICATE_TEAM_NAMES_SQL = f"""SELECT name_key, list_sort(list(team_id)) AS team_ids, count(*) AS n
FROM (SELECT {NAME_KEY_SQL} AS name_key, team_id FROM teams) GROUP BY name_key HAVING count(*) >= 2"""


def approx_distinct_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct opponents per team (HyperLogLog++, 2% standard error)."""
    return estimates.approx_distinct_opponents(_feed(spark, tables_dir))


def approx_ingest_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per stage."""
    return estimates.approx_ingest_delay_quantiles(_feed(spark, tables_dir))


def stratified_match_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About one percent of the result rows of every stage, for spot checks."""
    feed = _feed(spark, tables_dir)
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return estimates.stratified_sample(feed, "stage_id", fraction, seed, place)


def match_coaches_at_kickoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current match with both teams' coaches on the day of kick-off."""
    tb = Tables(spark, tables_dir)
    return scd.match_attribute_at_kickoff(_current(spark, tables_dir), tb.scd_history, "coach")


MATCH_COACHES_AT_KICKOFF_SQL = f"""WITH {CURRENT_CTE}, c AS (SELECT k1, attr, start_date, end_date FROM scd_history WHERE k2 = 'coach')
SELECT cur.match_id, cur.team1, cur.team2, cur.played_at, a.attr AS team1_coach, b.attr AS team2_coach
FROM cur
LEFT JOIN c a ON a.k1 = CAST(cur.team1 AS VARCHAR) AND CAST(cur.played_at AS DATE) BETWEEN a.start_date AND a.end_date
LEFT JOIN c b ON b.k1 = CAST(cur.team2 AS VARCHAR) AND CAST(cur.played_at AS DATE) BETWEEN b.start_date AND b.end_date"""

def coach_spell_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coach's spell at a team with the team's record on the pitch during it."""
    return records.spell_records(_current(spark, tables_dir), Tables(spark, tables_dir).scd_history, "coach")


COACH_SPELL_RECORDS_SQL = f"""WITH {CURRENT_CTE}, {CUR_SIDES_CTE},
s AS (SELECT team_id, start_date, end_date, attr AS coach, gf, ga FROM cur_sides JOIN scd_history ON k2 = 'coach' AND attr IS NOT NULL
  AND k1 = CAST(team_id AS VARCHAR) AND CAST(played_at AS DATE) BETWEEN start_date AND end_date WHERE gf IS NOT NULL AND ga IS NOT NULL)
SELECT team_id, start_date, end_date, coach, count(*) AS matches, count_if(gf > ga) AS won, count_if(gf = ga) AS drawn, count_if(gf < ga) AS lost,
       sum(gf) AS goals_for, sum(ga) AS goals_against, (3 * count_if(gf > ga) + count_if(gf = ga)) / count(*) AS points_per_match
FROM s GROUP BY ALL"""


def team_unbeaten_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's longest run of matches without a defeat, and whether it still lasts."""
    return records.unbeaten_runs(_current(spark, tables_dir))


TEAM_UNBEATEN_RUNS_SQL = f"""WITH {CURRENT_CTE}, {CUR_SIDES_CTE},
d AS (SELECT *, sum(CAST(gf < ga AS INT)) OVER (PARTITION BY team_id ORDER BY played_at, match_id) AS run
      FROM cur_sides WHERE gf IS NOT NULL AND ga IS NOT NULL),
r AS (SELECT team_id, run, count_if(gf >= ga) AS run_length, count_if(gf > ga) AS wins,
             (list(match_id ORDER BY played_at, match_id) FILTER (gf >= ga))[1] AS first_match_id,
             (list(match_id ORDER BY played_at DESC, match_id DESC) FILTER (gf >= ga))[1] AS last_match_id,
             run = max(run) OVER (PARTITION BY team_id) AS newest
      FROM d GROUP BY team_id, run)
SELECT team_id, run_length, wins, first_match_id, last_match_id, newest AND run_length > 0 AS is_current
FROM r QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY run_length DESC, run) = 1"""


def points_restatement_report(spark: SparkSession, tables_dir: str, published_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Teams whose points before a table was published have changed since, through late results and corrections."""
    return records.points_restatement(_feed(spark, tables_dir), published_at)


POINTS_RESTATEMENT_REPORT_SQL = """WITH f AS (SELECT *, TIMESTAMP '2025-01-01' AS p FROM match_results WHERE played_at < TIMESTAMP '2025-01-01'),
v AS (SELECT *, 'then' AS known FROM f WHERE ingested_at < p QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1
      UNION ALL SELECT *, 'now' FROM f QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
s AS (SELECT known, team1 AS team_id, team1_goals AS gf, team2_goals AS ga FROM v UNION ALL SELECT known, team2, team2_goals, team1_goals FROM v),
t AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM s WHERE gf IS NOT NULL AND ga IS NOT NULL)
SELECT team_id, count_if(known = 'then') AS matches_then, coalesce(sum(points) FILTER (known = 'then'), 0) AS points_then,
       count_if(known = 'now') AS matches_now, coalesce(sum(points) FILTER (known = 'now'), 0) AS points_now
FROM t GROUP BY team_id HAVING matches_then <> matches_now OR points_then <> points_now"""


def team_strength_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack and defence strengths per team from current results (penalised Poisson goals model)."""
    played = _feed(spark, tables_dir).select("match_id", "ingested_at", "team1", "team2", "team1_goals", "team2_goals")
    return fit_team_strengths(results.latest_results(played), tol=1e-8)


def tournament_bracket_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tournament's semi-finals with winner, loser and the final and third-place match they fed."""
    tb = Tables(spark, tables_dir)
    return knockout_brackets(results.latest_results(tb.tournament_matches), tb.teams)


TOURNAMENT_BRACKET_RECONSTRUCTION_SQL = """WITH cur AS (SELECT * FROM tournament_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
s AS (SELECT * FROM cur WHERE stage_id = 2),
l AS (SELECT s.match_id AS semi, k.stage_id, k.match_id, k.team1, k.team2 FROM s JOIN cur k ON k.tournament_id = s.tournament_id
      AND k.stage_id IN (3, 4) AND (k.team1 IN (s.team1, s.team2) OR k.team2 IN (s.team1, s.team2))
      QUALIFY row_number() OVER (PARTITION BY s.match_id, k.stage_id ORDER BY k.played_at DESC, k.match_id DESC) = 1),
w AS (SELECT s.*, f.match_id AS final_id, t.match_id AS third_place_id,
        CASE WHEN team1_goals > team2_goals THEN 1 WHEN team1_goals < team2_goals THEN 2
             WHEN team1_goals = team2_goals AND team1_penalties > team2_penalties THEN 1
             WHEN team1_goals = team2_goals AND team1_penalties < team2_penalties THEN 2
             WHEN s.team1 IN (f.team1, f.team2) AND s.team2 NOT IN (f.team1, f.team2) THEN 1
             WHEN s.team2 IN (f.team1, f.team2) AND s.team1 NOT IN (f.team1, f.team2) THEN 2 END AS side
      FROM s LEFT JOIN l f ON f.semi = s.match_id AND f.stage_id = 4 LEFT JOIN l t ON t.semi = s.match_id AND t.stage_id = 3),
n AS (SELECT *, CASE side WHEN 1 THEN team1 WHEN 2 THEN team2 END AS winner, CASE side WHEN 1 THEN team2 WHEN 2 THEN team1 END AS loser FROM w)
SELECT match_id AS semi_final_id, tournament_id, winner, a.team_name AS winner_name, loser, b.team_name AS loser_name, final_id, third_place_id
FROM n LEFT JOIN teams a ON a.team_id = winner LEFT JOIN teams b ON b.team_id = loser"""
