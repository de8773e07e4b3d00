"""Plan shapes: no Python evaluation, filters and columns reach the scan, one exchange for a team total."""

from tally.plans import feed_queries as fq
from tally.plans import scd_queries as sq
from tally.plans import tournament_queries as tq
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark):
    d = tables_dir("sf0.01")
    for q in (tq.total_goals, tq.points_table, fq.current_standings, fq.team_recent_form, sq.scd2_merge, fq.match_coaches_at_kickoff):
        text = plan(q(spark, d))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_stage_filter_and_columns_reach_the_scan(spark):
    text = plan(tq.group_stage_goals(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(stage_id), EqualTo(stage_id,1)]" in text
    assert "ReadSchema: struct<team1:bigint,team2:bigint,team1_goals:bigint,team2_goals:bigint,stage_id:bigint>" in text


def test_team_totals_shuffle_once_with_partial_aggregation(spark):
    df = tq.total_goals(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Exchange") <= 1
    physical = plan(df)
    assert "partial_sum" in physical


def test_latest_version_is_a_partial_aggregate(spark):
    physical = plan(fq.match_results_upsert(spark, tables_dir("sf0.01")))
    assert "partial_max" in physical and "Window" not in physical


def test_recent_form_limits_rows_before_the_shuffle(spark):
    physical = plan(fq.team_recent_form(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in physical


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    from tally.operators.results import late_results

    # Kick-off just before a daylight-saving change in New York; arrival 30 hours later.
    row = (1, 1, 2, 1, 0, 1, dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 10, 18, 0), None)
    feed = spark.createDataFrame([row], "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, "
                                        "stage_id BIGINT, played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert late_results(feed).first().delay_hours == 30.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scd_row_counts_shuffle_once_for_the_counts_and_once_for_the_rows(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(sq.scd_key_row_counts(spark, tables_dir("sf0.01"))).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_scorelines_and_quality_rules_scan_the_feed_no_more_than_needed(spark):
    d = tables_dir("sf0.01")
    assert plan(tq.scoreline_frequencies(spark, d)).count("FileScan") == 1
    assert plan(fq.match_quality_report(spark, d)).count("match_results.parquet") == 2
