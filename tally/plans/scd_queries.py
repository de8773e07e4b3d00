"""Named queries over the team-attribute history and its daily update batches.

Every function takes ``(spark, tables_dir)`` plus date parameters; the ``*_SQL`` constants state
the same result in SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import scd
from tally.sources.tables import Tables

BATCH_DATE = dt.date(2025, 1, 1)


def _day(spark: SparkSession, tables_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    tb = Tables(spark, tables_dir)
    return tb.scd_history, tb.scd_updates.where(F.col("batch_date") == F.lit(as_of))


def scd_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every team attribute."""
    return scd.scd_current(Tables(spark, tables_dir).scd_history)


SCD_CURRENT_VERSIONS_SQL = "SELECT * FROM scd_history WHERE end_date = DATE '9999-12-31'"


def scd_key_row_counts(spark: SparkSession, tables_dir: str, as_of=BATCH_DATE) -> DataFrame:
    """History and one day's update rows, each with its key's row count over both."""
    return scd.scd_key_row_counts(*_day(spark, tables_dir, as_of))


UNION_CTE = """u AS (
  SELECT k1, k2, attr, start_date, end_date, false AS is_update FROM scd_history
  UNION ALL SELECT k1, k2, attr, NULL, NULL, true FROM scd_updates WHERE batch_date = DATE '2025-01-01'),
n AS (SELECT *, count(*) OVER (PARTITION BY k1, k2) AS n FROM u)"""

SCD_KEY_ROW_COUNTS_SQL = f"WITH {UNION_CTE} SELECT * FROM n"


def scd2_pairwise(spark: SparkSession, tables_dir: str, as_of=BATCH_DATE) -> DataFrame:
    """The pairwise merge, exactly as the legacy pairwise rule behaves."""
    return scd.scd2_pairwise(*_day(spark, tables_dir, as_of), as_of)


SCD2_PAIRWISE_SQL = f"""WITH {UNION_CTE}
SELECT k1, k2, attr,
       CASE WHEN n = 2 AND is_update THEN DATE '2025-01-01' ELSE start_date END AS start_date,
       CASE WHEN n = 2 AND is_update THEN DATE '9999-12-31' WHEN n = 2 THEN DATE '2024-12-31' ELSE end_date END AS end_date
FROM n WHERE n <= 2"""


def scd2_cumulative(spark: SparkSession, tables_dir: str, as_of=BATCH_DATE) -> DataFrame:
    """The cumulative merge, exactly as the legacy cumulative rule behaves."""
    return scd.scd2_cumulative(*_day(spark, tables_dir, as_of), as_of)


SCD2_CUMULATIVE_SQL = f"""WITH {UNION_CTE}
SELECT k1, k2, attr,
       CASE WHEN n >= 2 AND is_update THEN DATE '2025-01-01' ELSE start_date END AS start_date,
       CASE WHEN n >= 2 AND is_update THEN DATE '9999-12-31'
            WHEN n >= 2 AND end_date = DATE '9999-12-31' THEN DATE '2024-12-31' ELSE end_date END AS end_date
FROM n"""


def scd2_merge(spark: SparkSession, tables_dir: str, as_of=BATCH_DATE) -> DataFrame:
    """The sound merge of one day's updates into the history."""
    return scd.scd2_merge(*_day(spark, tables_dir, as_of), as_of)


SCD2_MERGE_SQL = """WITH w AS (
  SELECT k1, k2, (list(attr ORDER BY seq DESC))[1] AS new_attr FROM scd_updates WHERE batch_date = DATE '2025-01-01' GROUP BY k1, k2),
h AS (SELECT h.*, w.new_attr, w.k1 IS NOT NULL AS upd FROM scd_history h LEFT JOIN w USING (k1, k2)),
kept AS (SELECT k1, k2, attr, start_date, end_date FROM h
         WHERE NOT upd OR end_date <> DATE '9999-12-31' OR attr IS NOT DISTINCT FROM new_attr),
closed AS (SELECT k1, k2, attr, start_date, DATE '2024-12-31' AS end_date FROM h
           WHERE upd AND end_date = DATE '9999-12-31' AND attr IS DISTINCT FROM new_attr AND start_date < DATE '2025-01-01'),
opened AS (SELECT k1, k2, new_attr AS attr, DATE '2025-01-01' AS start_date, DATE '9999-12-31' AS end_date FROM w
           WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.k1 = w.k1 AND h.k2 = w.k2 AND h.end_date = DATE '9999-12-31'
                             AND h.attr IS NOT DISTINCT FROM w.new_attr))
SELECT * FROM kept UNION ALL SELECT * FROM closed UNION ALL SELECT * FROM opened"""


def scd_snapshot_as_of(spark: SparkSession, tables_dir: str, on_date=dt.date(2024, 6, 30)) -> DataFrame:
    """Every team attribute as it stood on ``on_date``."""
    return scd.scd_snapshot_as_of(Tables(spark, tables_dir).scd_history, on_date)


SCD_SNAPSHOT_AS_OF_SQL = """SELECT k1, k2, attr, start_date FROM scd_history
WHERE start_date <= DATE '2024-06-30' AND DATE '2024-06-30' <= end_date"""


def scd_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute: versions, first start, last end, still open."""
    return scd.scd_change_counts(Tables(spark, tables_dir).scd_history)


SCD_CHANGE_COUNTS_SQL = """SELECT k1, k2, count(*) AS versions, min(start_date) AS first_start, max(end_date) AS last_end,
       bool_or(end_date = DATE '9999-12-31') AS is_open FROM scd_history GROUP BY k1, k2"""


def scd_changes_between(spark: SparkSession, tables_dir: str, date_a=dt.date(2024, 1, 1), date_b=dt.date(2024, 12, 31)) -> DataFrame:
    """Attributes added, removed or changed between two dates."""
    return scd.scd_changes_between(Tables(spark, tables_dir).scd_history, date_a, date_b)


SCD_CHANGES_BETWEEN_SQL = """WITH a AS (SELECT k1, k2, attr FROM scd_history WHERE start_date <= DATE '2024-01-01' AND DATE '2024-01-01' <= end_date),
b AS (SELECT k1, k2, attr FROM scd_history WHERE start_date <= DATE '2024-12-31' AND DATE '2024-12-31' <= end_date),
j AS (SELECT coalesce(a.k1, b.k1) AS k1, coalesce(a.k2, b.k2) AS k2, a.attr AS attr_a, b.attr AS attr_b,
             a.k1 IS NOT NULL AS in_a, b.k1 IS NOT NULL AS in_b FROM a FULL OUTER JOIN b ON a.k1 = b.k1 AND a.k2 = b.k2)
SELECT k1, k2, attr_a, attr_b,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS status
FROM j WHERE NOT (in_a AND in_b AND attr_a IS NOT DISTINCT FROM attr_b)"""


def scd_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose versions overlap, run backwards or are open more than once."""
    return scd.scd_history_check(Tables(spark, tables_dir).scd_history)


SCD_HISTORY_CHECK_SQL = """SELECT DISTINCT k1, k2, 'start_after_end' AS problem FROM scd_history WHERE start_date > end_date
UNION SELECT DISTINCT a.k1, a.k2, 'overlap' FROM scd_history a JOIN scd_history b
  ON a.k1 = b.k1 AND a.k2 = b.k2 AND a.start_date < b.start_date AND b.start_date <= a.end_date
UNION SELECT k1, k2, 'several_open' FROM scd_history WHERE end_date = DATE '9999-12-31' GROUP BY k1, k2 HAVING count(*) > 1"""


def scd_update_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update keys that only match a history key after normalising case, spaces or zeros."""
    tb = Tables(spark, tables_dir)
    return scd.scd_update_key_anomalies(tb.scd_history, tb.scd_updates)


# Normalised keys: k1 trimmed with leading zeros dropped (one kept), k2 trimmed and lower-cased.
_NORM = r"""regexp_replace(regexp_replace(k1, '^\s+|\s+$', '', 'g'), '^0+(.)', '\1') AS norm_k1,
       lower(regexp_replace(k2, '^\s+|\s+$', '', 'g')) AS norm_k2"""

SCD_UPDATE_KEY_ANOMALIES_SQL = f"""WITH hk AS (SELECT DISTINCT k1, k2 FROM scd_history),
hn AS (SELECT DISTINCT {_NORM} FROM hk),
uk AS (SELECT k1, k2, count(*) AS row_count FROM scd_updates GROUP BY k1, k2),
un AS (SELECT k1, k2, {_NORM}, row_count FROM uk WHERE NOT EXISTS (SELECT 1 FROM hk WHERE hk.k1 = uk.k1 AND hk.k2 = uk.k2))
SELECT k1, k2, norm_k1, norm_k2, row_count FROM un WHERE (norm_k1, norm_k2) IN (SELECT (norm_k1, norm_k2) FROM hn)"""


def team_attributes_as_of(spark: SparkSession, tables_dir: str, on_date=dt.date(2024, 6, 30)) -> DataFrame:
    """Every team's attributes (coach, captain, ...) as they stood on ``on_date``, one column each."""
    return scd.attributes_as_of(Tables(spark, tables_dir).scd_history, on_date)


TEAM_ATTRIBUTES_AS_OF_SQL = """WITH s AS (SELECT k1, k2, attr FROM scd_history
  WHERE start_date <= DATE '2024-06-30' AND DATE '2024-06-30' <= end_date
    AND k2 IN ('coach', 'captain', 'home_ground', 'kit_sponsor', 'kit_colours', 'chairperson'))
SELECT k1, first(attr) FILTER (WHERE k2 = 'coach') AS coach, first(attr) FILTER (WHERE k2 = 'captain') AS captain,
       first(attr) FILTER (WHERE k2 = 'home_ground') AS home_ground, first(attr) FILTER (WHERE k2 = 'kit_sponsor') AS kit_sponsor,
       first(attr) FILTER (WHERE k2 = 'kit_colours') AS kit_colours, first(attr) FILTER (WHERE k2 = 'chairperson') AS chairperson
FROM s GROUP BY k1"""


def scd2_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after every daily update batch, applied in date order with the sound merge, in one pass."""
    tb = Tables(spark, tables_dir)
    return scd.scd2_apply_batches(tb.scd_history, tb.scd_updates)


# Applying the daily batches in date order with the sound merge: per key, the open version and each
# day's winning value that differs from the one before become versions, each ending the day before
# the next starts; a change on the open version's own start day replaces it.
SCD2_BACKFILL_SQL = """WITH w AS (
  SELECT k1, k2, batch_date AS d, (list(attr ORDER BY seq DESC))[1] AS attr FROM scd_updates GROUP BY k1, k2, batch_date),
f AS (SELECT k1, k2, min(d) AS first_day FROM w GROUP BY k1, k2),
h AS (SELECT h.*, f.first_day FROM scd_history h LEFT JOIN f USING (k1, k2)),
kept AS (SELECT k1, k2, attr, start_date, end_date FROM h WHERE first_day IS NULL OR end_date <> DATE '9999-12-31'),
e AS (SELECT k1, k2, attr, start_date, 0 AS o FROM h WHERE first_day IS NOT NULL AND end_date = DATE '9999-12-31'
      UNION ALL SELECT k1, k2, attr, d, 1 FROM w),
c AS (SELECT *, lag(attr) OVER (PARTITION BY k1, k2 ORDER BY start_date, o) AS prev,
             row_number() OVER (PARTITION BY k1, k2 ORDER BY start_date, o) AS rn FROM e),
k AS (SELECT * FROM c WHERE rn = 1 OR attr IS DISTINCT FROM prev),
v AS (SELECT *, lead(start_date) OVER (PARTITION BY k1, k2 ORDER BY start_date, o) AS nxt FROM k)
SELECT * FROM kept
UNION ALL SELECT k1, k2, attr, start_date, CASE WHEN nxt IS NULL THEN DATE '9999-12-31' ELSE CAST(nxt - 1 AS DATE) END
FROM v WHERE nxt IS NULL OR nxt <> start_date"""


def team_profile_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's six attributes side by side, one row per stretch of days without a change."""
    return scd.profile_timeline(Tables(spark, tables_dir).scd_history)


_VALUES = ", ".join(f"(list(h.attr ORDER BY h.start_date DESC) FILTER (h.k2 = '{a}'))[1] AS {a}" for a in scd.TEAM_ATTRIBUTES)
_NAMES = ", ".join(scd.TEAM_ATTRIBUTES)
# Every team's values on each day on which a version starts or has just ended, less the days that change nothing.
TEAM_PROFILE_TIMELINE_SQL = f"""WITH h AS (SELECT * FROM scd_history WHERE k2 IN {scd.TEAM_ATTRIBUTES}),
d AS (SELECT k1, start_date AS day FROM h UNION SELECT k1, end_date + 1 FROM h WHERE end_date < DATE '9999-12-31'),
v AS (SELECT d.k1, d.day, count(h.k1) > 0 AS valid, {_VALUES}
      FROM d LEFT JOIN h ON h.k1 = d.k1 AND d.day BETWEEN h.start_date AND h.end_date GROUP BY d.k1, d.day),
s AS (SELECT *, row(valid, {_NAMES}) AS state FROM v),
c AS (SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY k1 ORDER BY day)),
e AS (SELECT *, lead(day) OVER (PARTITION BY k1 ORDER BY day) AS next FROM c)
SELECT k1, day AS start_date, coalesce(next - 1, DATE '9999-12-31') AS end_date, {_NAMES} FROM e WHERE valid"""
