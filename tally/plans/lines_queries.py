"""Named queries over raw delivered lines: profiles, keyed reading and validated ingest.

Every function takes ``(spark, tables_dir)``. The ingest queries write their typed table and
quarantine under a fresh folder of the session's checkpoint root and return the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import profile
from tally.session import job_dir
from tally.sources import matches as match_src
from tally.sources import scd_lines as scd_src
from tally.sources.keyed import read_keyed
from tally.sources.tables import Tables


def tokenize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty comma-separated field of every raw match line."""
    return profile.tokenize_fields(Tables(spark, tables_dir).match_lines)


TOKENIZE_FIELDS_SQL = """SELECT token FROM (SELECT unnest(string_split(value, ',')) AS token FROM match_lines) WHERE token <> ''"""


def blank_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw match lines that are empty once trimmed."""
    return profile.blank_line_count(Tables(spark, tables_dir).match_lines)


BLANK_LINE_COUNT_SQL = r"""SELECT count(*) FILTER (WHERE regexp_full_match(value, '[\x00-\x20]*')) AS blank_lines FROM match_lines"""


def line_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total, minimum, maximum and mean length of raw match lines."""
    return profile.line_length_stats(Tables(spark, tables_dir).match_lines)


LINE_LENGTH_STATS_SQL = """SELECT count(*) AS n, CAST(sum(length(value)) AS BIGINT) AS total, CAST(min(length(value)) AS BIGINT) AS min_length,
       CAST(max(length(value)) AS BIGINT) AS max_length, sum(length(value)) / count(*) AS mean_length FROM match_lines"""


def read_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw match lines keyed on their first field, the rest kept as a ragged payload."""
    return read_keyed(Tables(spark, tables_dir).match_lines)


READ_KEYED_LINES_SQL = r"""WITH s AS (SELECT source_file, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM match_lines)
SELECT source_file, line_no, f[1] AS key, f[2:] AS fields FROM s"""


def ingest_match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed match lines; malformed lines are written to a quarantine beside them."""
    good, _ = match_src.ingest_match_lines(Tables(spark, tables_dir).match_lines, job_dir(spark, "ingest-match-lines"))
    return good


# A line is cleaned of one leading byte order mark and one trailing carriage return; blank lines are skipped.
INGEST_MATCH_LINES_SQL = r"""WITH c AS (
  SELECT source_file, line_no, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS line FROM match_lines),
v AS (SELECT source_file, line_no, string_split(line, ',') AS f FROM c
      WHERE NOT regexp_full_match(line, '[ \t]*') AND regexp_full_match(line, '[0-9]{1,18}(,[0-9]{1,18}){5}'))
SELECT source_file, line_no, CAST(f[1] AS BIGINT) AS match_id, CAST(f[2] AS BIGINT) AS team1, CAST(f[3] AS BIGINT) AS team2,
       CAST(f[4] AS BIGINT) AS team1_goals, CAST(f[5] AS BIGINT) AS team2_goals, CAST(f[6] AS BIGINT) AS stage_id FROM v"""


def ingest_scd_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated history and update lines, tagged by file kind; malformed lines are quarantined."""
    good, _ = scd_src.ingest_scd_lines(Tables(spark, tables_dir).scd_lines, job_dir(spark, "ingest-scd-lines"))
    return good


INGEST_SCD_LINES_SQL = r"""WITH c AS (
  SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS line,
         CASE WHEN contains(source_file, '/history-') THEN 'h' WHEN contains(source_file, '/updates-') THEN 'u' END AS kind
  FROM scd_lines),
s AS (SELECT *, string_split(line, ',') AS f FROM c WHERE NOT regexp_full_match(line, '[ \t]*')),
t AS (SELECT *, len(f) AS n, array_to_string(f[3:], ',') AS tail, try_strptime(f[4], '%Y-%m-%d') AS sd,
             try_strptime(f[5], '%Y-%m-%d') AS ed FROM s)
SELECT source_file, line_no, f[1] AS k1, f[2] AS k2, CASE WHEN kind = 'h' THEN f[3] ELSE tail END AS attr,
       CASE WHEN kind = 'h' THEN CAST(sd AS DATE) END AS start_date, CASE WHEN kind = 'h' THEN CAST(ed AS DATE) END AS end_date,
       kind = 'h' AS is_history
FROM t WHERE kind IS NOT NULL AND n >= 2 AND f[1] <> '' AND f[2] <> '' AND (
  (kind = 'h' AND n = 5 AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   AND sd IS NOT NULL AND ed IS NOT NULL AND sd <= ed)
  OR (kind = 'u' AND n >= 3 AND tail <> ''))"""
