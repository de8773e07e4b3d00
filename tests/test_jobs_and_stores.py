"""Whole jobs, versioned stores and incremental merges: round trips, stops and restarts."""

import datetime as dt
import os

import pytest

from tally.operators import scd
from tally.plans import jobs
from tally.sources.tables import Tables
from tests.conftest import tables_dir
from tests.sample import MATCHES


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_report_jobs_over_files(spark, scratch):
    files = f"{scratch}/incoming"
    body = "\n".join(",".join(map(str, m)) for m in MATCHES)
    write(f"{files}/2024/batch-1.csv", "\ufeffmatch_id,team1,team2,team1_goals,team2_goals,stage_id\n" + body + "\n\n")
    write(f"{files}/batch-2.csv", "1,1,2,3,2,1\r\nbad line\r\n")
    write(f"{files}/notes.txt", "1,1,2,3,2,1\n")
    totals, out = jobs.report_from_files(spark, jobs.points_report_job, files, f"{scratch}/points")
    got = {r.team_id: r.points for r in totals.collect()}
    assert got == {1: 19, 2: 7, 3: 9, 4: 6, 5: 2, 6: 1, 7: 2, 8: 1}
    assert sorted(open(out.text_file.replace("file:", ""), encoding="utf-8").read().split("\n"))[1:] == sorted(
        f"{k}: {v}" for k, v in got.items()
    )
    quarantined = spark.read.parquet(out.ingest_dir).where("outcome = 'quarantine'").select("source_file", "line_no").collect()
    assert sorted(tuple(r) for r in quarantined) == [("2024/batch-1.csv", 1), ("batch-2.csv", 2)]
    best, _ = jobs.top_teams_report_job(spark, out.text_file, f"{scratch}/top")
    assert [(r.team_id, r.points, r.place) for r in best.orderBy("place").collect()] == [(1, 19, 1), (3, 9, 2), (2, 7, 3)]


def test_top_teams_job_fails_without_writing(spark, scratch):
    write(f"{scratch}/totals/part-0", "1: 3\n2:4\n")
    with pytest.raises(Exception, match="malformed totals line"):
        jobs.top_teams_report_job(spark, f"{scratch}/totals", f"{scratch}/top")
    assert not [n for n in os.listdir(f"{scratch}/top") if n.startswith("part-")] if os.path.exists(f"{scratch}/top") else True


def test_team_goals_join_job_keeps_names(spark, scratch):
    write(f"{scratch}/goals/part-0", "1: 14\n2: 10\n9: 1\n")
    # Made-up team names with quotes and spaces.
    write(f"{scratch}/teams.csv", '1,"  Brazil ""A""",1\n2,England,\n3,Italy,1\n')
    rows, _ = jobs.team_goals_join_job(spark, f"{scratch}/goals", f"{scratch}/teams.csv", f"{scratch}/joined")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, '  Brazil "A"', 1, 14), (2, "England", None, 10)]


HISTORY_LINES = ["A,x,a,2024-01-01,9999-12-31", "B,x,b,2024-01-01,2024-01-31", "B,x,c,2024-02-01,9999-12-31", "bad"]


def test_pairwise_job_writes_one_separate_file(spark, scratch):
    hist = spark.createDataFrame([("dim/history-1.csv", i + 1, v) for i, v in enumerate(HISTORY_LINES)], "source_file STRING, line_no BIGINT, value STRING")
    upd = spark.createDataFrame([("dim/updates-1.csv", 1, "A,x,a2")], "source_file STRING, line_no BIGINT, value STRING")
    merged, text = jobs.scd2_pairwise_job(spark, hist, upd, dt.date(2024, 3, 1), f"{scratch}/pairwise")
    assert sorted(open(text.replace("file:", ""), encoding="utf-8").read().split()) == sorted(
        ["A,x,a,2024-01-01,2024-02-29", "A,x,a2,2024-03-01,9999-12-31", "B,x,b,2024-01-01,2024-02-29", "B,x,c,2024-02-01,2024-02-29"]
    )


def brute_force_replay(history_rows, update_rows):
    """Apply the sound merge day by day in plain Python."""
    open_end = dt.date(9999, 12, 31)
    versions = {}
    for k1, k2, attr, s, e in history_rows:
        versions.setdefault((k1, k2), []).append([attr, s, e])
    for day in sorted({u[4] for u in update_rows}):
        winners = {}
        for k1, k2, attr, seq, bd in update_rows:
            if bd == day and ((k1, k2) not in winners or seq > winners[(k1, k2)][0]):
                winners[(k1, k2)] = (seq, attr)
        for key, (_, new) in winners.items():
            vs = versions.setdefault(key, [])
            live = [v for v in vs if v[2] == open_end]
            if not live:
                vs.append([new, day, open_end])
            elif live[0][0] == new:
                pass
            elif live[0][1] == day:
                live[0][0] = new
            else:
                live[0][2] = day - dt.timedelta(days=1)
                vs.append([new, day, open_end])
    return sorted(((k[0], k[1], a, s, e) for k, vs in versions.items() for a, s, e in vs), key=repr)


def test_one_pass_batch_application_equals_the_daily_replay(spark, scratch):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(os.path.dirname(tables_dir("sf0.01")), scale)
        tb = Tables(spark, folder)
        want = brute_force_replay([tuple(r) for r in tb.scd_history.collect()], [tuple(r) for r in tb.scd_updates.collect()])
        got = scd.scd2_apply_batches(tb.scd_history, tb.scd_updates)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_one_pass_batch_application_handles_same_day_replacement_and_refusals(spark):
    open_end = dt.date(9999, 12, 31)
    h = spark.createDataFrame(
        [("a", "x", "v", dt.date(2025, 1, 1), open_end), ("b", "x", "v", dt.date(2024, 1, 1), dt.date(2024, 6, 30))],
        "k1 STRING, k2 STRING, attr STRING, start_date DATE, end_date DATE",
    )
    u = spark.createDataFrame(
        [("a", "x", "w", 1, dt.date(2025, 1, 1)), ("a", "x", "w", 2, dt.date(2025, 1, 2)), ("a", "x", None, 3, dt.date(2025, 1, 3)),
         ("b", "x", "n", 1, dt.date(2025, 1, 2)), ("c", "x", "z", 1, dt.date(2025, 1, 2)), ("c", "x", "y", 2, dt.date(2025, 1, 2))],
        "k1 STRING, k2 STRING, attr STRING, seq BIGINT, batch_date DATE",
    )
    got = sorted((tuple(r) for r in scd.scd2_apply_batches(h, u).collect()), key=repr)
    assert got == sorted([
        ("a", "x", "w", dt.date(2025, 1, 1), dt.date(2025, 1, 2)), ("a", "x", None, dt.date(2025, 1, 3), open_end),
        ("b", "x", "v", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), ("b", "x", "n", dt.date(2025, 1, 2), open_end),
        ("c", "x", "y", dt.date(2025, 1, 2), open_end),
    ], key=repr)
    late = spark.createDataFrame([("b", "x", "n", 1, dt.date(2024, 6, 1))], "k1 STRING, k2 STRING, attr STRING, seq BIGINT, batch_date DATE")
    with pytest.raises(Exception, match="cannot apply the update batches"):
        scd.scd2_apply_batches(h, late).collect()


class _StopBeforeMarking(Exception):
    pass


def test_points_of_a_day_that_was_not_over_are_completed_by_the_next_run(spark, scratch):
    schema = "match_id bigint, team1 bigint, team2 bigint, team1_goals bigint, team2_goals bigint, stage_id bigint, ingested_at timestamp_ntz"
    rows = [(10 * d + h, 1, 2, 1, 0, 1, dt.datetime(2024, 5, d, h)) for d, h in ((1, 9), (2, 9), (2, 18), (3, 9))]
    for k in (1, 2, 3, 3, 4):
        got = jobs.incremental_points_merge(spark, f"{scratch}/points", spark.createDataFrame(rows[:k], schema))
        assert sorted(tuple(r) for r in got.collect()) == [(1, 3 * k), (2, 0)]


def test_daily_replay_refuses_updates_for_applied_days(spark, scratch):
    day, schema = dt.date(2025, 1, 1), "k1 string, k2 string, attr string, seq bigint, batch_date date"
    history = spark.createDataFrame([], "k1 string, k2 string, attr string, start_date date, end_date date")
    rows = [("a", "x", "v", 1, day), ("b", "x", "w", 2, day)]
    jobs.scd2_daily_replay(spark, f"{scratch}/replay", history, spark.createDataFrame(rows[:1], schema))
    with pytest.raises(ValueError, match="1 updates arrived for days up to 2025-01-01"):
        jobs.scd2_daily_replay(spark, f"{scratch}/replay", history, spark.createDataFrame(rows, schema))


def test_cumulative_history_keeps_every_row_over_three_runs(spark, scratch):
    schema = "source_file STRING, line_no BIGINT, value STRING"

    def lines(*values):
        return spark.createDataFrame([("dim/part.csv", i + 1, v) for i, v in enumerate(values)], schema)

    root = f"{scratch}/history"
    jobs.seed_history(spark, root, lines("A,x,a,2024-01-01,9999-12-31"))
    runs = [("C,x,new", dt.date(2024, 3, 1)), ("A,x,b", dt.date(2024, 4, 1)), ("C,x,newer", dt.date(2024, 4, 1))]
    for i, (update, as_of) in enumerate(runs):
        got = jobs.scd2_cumulative_writeback_job(spark, root, lines(update), as_of, f"{scratch}/work-{i}")
        assert got.count() == 2 + i
    assert sorted((r.k1, r.attr) for r in got.collect()) == [("A", "a"), ("A", "b"), ("C", "new"), ("C", "newer")]
