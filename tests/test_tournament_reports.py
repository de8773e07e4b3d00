"""Tournament reports, format problems, Glicko ratings and forecasts on made-up matches."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.operators import forecast, tournament_report as reports
from tally.operators.results import latest_results
from tally.plans import jobs

FEED = ("match_id BIGINT, tournament_id BIGINT, stage_id BIGINT, group_no BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, "
        "team2_goals BIGINT, team1_penalties BIGINT, team2_penalties BIGINT, played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")


def match(i, stage, team1, team2, goals1, goals2, pens=(None, None), cup=1, group=None, month=1, year=2024, arrived=None):
    at = dt.datetime(year, month, 1, 12) + dt.timedelta(hours=i)
    return (i, cup, stage, group if stage == 1 else None, team1, team2, goals1, goals2, *pens, at, arrived or at + dt.timedelta(hours=2))


def frame(spark, rows):
    return spark.createDataFrame(rows, FEED)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


CUP = [
    match(1, 1, 1, 2, 2, 0, group=1), match(2, 1, 2, 3, 1, 1, group=1), match(3, 1, 3, 1, 0, 0, group=1),
    match(4, 1, 4, 5, 1, 0, group=2), match(5, 1, 5, 6, None, None, group=2), match(6, 1, 6, 4, 0, 3, group=2),
    match(7, 2, 1, 6, 1, 1, (4, 3)), match(8, 2, 4, 3, 2, 1), match(9, 3, 6, 3, 0, 2), match(10, 4, 1, 4, 1, 1, (None, 2)),
    match(11, 4, 4, 1, 0, 1), match(12, None, 1, 7, 5, 0),
    match(20, 2, 1, 2, 0, 0, cup=2), match(21, 4, 1, 9, 0, 0, (3, 3), cup=2), match(22, 3, 2, 1, None, 1, cup=2),
    match(30, 1, 1, 2, 0, 0, cup=3, group=1),
]


def test_report_and_list_without_champion(spark, scratch):
    teams = spark.createDataFrame([(1, "Ajax"), (4, "Bern")], "team_id BIGINT, team_name STRING")
    feed = frame(spark, CUP + CUP[:3] + [match(11, 4, 4, 1, 9, 1, arrived=dt.datetime(2024, 1, 1))])
    report, without = jobs.tournament_report_job(spark, scratch + "/reports", latest_results(feed), teams)
    assert rows(report) == sorted([
        (1, 1, "Ajax", 1, 4, 1, 10, "champion"), (1, 2, None, 1, 1, 3, 1, "group round"), (1, 3, None, 1, 2, 2, 4, "third"),
        (1, 4, "Bern", 2, 6, 1, 7, "runner-up"), (1, 5, None, 2, 0, 2, 0, "group round"), (1, 6, None, 2, 0, 3, 1, "fourth"),
        (1, 7, None, None, None, None, 0, "group round"),
        (2, 1, "Ajax", None, None, None, 1, "finalist"), (2, 2, None, None, None, None, 0, "semi-finalist"), (2, 9, None, None, None, None, 0, "finalist"),
        (3, 1, "Ajax", 1, 1, 1, 0, "group round"), (3, 2, None, 1, 1, 2, 0, "group round"),
    ], key=repr)
    assert rows(without) == [(2,), (3,)]
    assert [rows(t) for t in jobs.read_tournament_report(spark, scratch + "/reports")] == [rows(report), rows(without)]


def test_format_problems(spark):
    got = {(r.tournament_id, r.problem): r.team_ids for r in reports.format_problems(latest_results(frame(spark, CUP + CUP))).collect()}
    assert got == {
        (1, "missing_group_match"): [5, 6], (1, "unqualified_semi_finalist"): [6], (1, "repeated_final"): [1, 4],
        (2, "unqualified_semi_finalist"): [1, 2], (2, "finalist_without_semi_final"): [9], (2, "third_place_finalist"): [1], (3, "no_final"): [],
    }
    empty = frame(spark, [])
    assert reports.format_problems(empty).count() == 0
    assert reports.tournament_report(empty, spark.createDataFrame([], "team_id BIGINT, team_name STRING")).count() == 0


def plain_glicko(matches):
    """(month, team, other, score) rows rated month by month, straight from the formulas."""
    q, state = math.log(10) / 400, {}
    for month in sorted({m[0] for m in matches}):
        own = {}
        for _, a, b, s in (m for m in matches if m[0] == month):
            own.setdefault(a, []).append((b, s))
            own.setdefault(b, []).append((a, 1 - s))
        ready = {t: (state[t][0], min(350, math.hypot(state[t][1], 63.2 * math.sqrt(month - state[t][3])))) if t in state else (1500, 350) for t in own}
        for team, met in own.items():
            r, rd = ready[team]
            g = [1 / math.sqrt(1 + 3 * q**2 * ready[b][1] ** 2 / math.pi**2) for b, _ in met]
            e = [1 / (1 + 10 ** (-x * (r - ready[b][0]) / 400)) for x, (b, _) in zip(g, met)]
            v = 1 / rd**2 + q**2 * sum(x * x * y * (1 - y) for x, y in zip(g, e))
            new = r + q / v * sum(x * (s - y) for x, y, (_, s) in zip(g, e, met))
            state[team] = (new, 1 / math.sqrt(v), state.get(team, (0, 0, 0))[2] + len(met), month)
    return {t: s[:3] for t, s in state.items()}


def test_glicko_ratings_go_on_from_the_stored_month(spark, scratch):
    rng = np.random.default_rng(3)
    played = [(m, *map(int, rng.choice(6, 2, replace=False)), int(rng.integers(3))) for m in (1, 1, 1, 2, 2, 5, 5, 5, 12) for _ in range(4)]
    feed = frame(spark, [match(i, 1, a, b, s, 1, month=m) for i, (m, a, b, s) in enumerate(played)] + [match(99, 1, 1, 2, None, 1)])
    first = jobs.glicko_ratings_job(spark, scratch + "/a", feed, through=2024 * 12 + 1)
    assert sum(r.rated_matches for r in first.collect()) == 2 * 20
    got = {r.team_id: (r.rating, r.deviation, r.rated_matches) for r in jobs.glicko_ratings_job(spark, scratch + "/a", feed).collect()}
    want = plain_glicko([(m, a, b, s / 2) for m, a, b, s in played])
    assert got.keys() == want.keys() and all(got[t] == pytest.approx(want[t], rel=1e-12) for t in want)
    assert jobs.glicko_ratings_job(spark, scratch + "/b", feed.where("false")).count() == 0


def test_forecast_beats_the_shares_and_ignores_what_comes_later(spark):
    rng = np.random.default_rng(7)
    strength = rng.normal(0, 0.7, 40)
    made = []
    for i in range(3500):
        a, b = rng.choice(40, 2, replace=False)
        goals = rng.poisson(np.exp(0.3 + (strength[a] - strength[b]) / np.array([2, -2])))
        made.append(match(i % 700, 1, int(a), int(b), int(goals[0]), int(goals[1]), month=1 + i // 700 * 2)[1:])
    feed = frame(spark, [(i, *m) for i, m in enumerate(made)] + [(9999, *match(3, 4, 1, 777, None, None, month=9)[1:])])
    cutoff = dt.datetime(2024, 7, 1)
    got = {r.match_id: r[3:] for r in forecast.match_forecast(feed, cutoff).collect()}
    assert set(got) == {i for i, m in enumerate(made) if m[9] >= cutoff} | {9999}
    assert all(min(p) > 0 and abs(sum(p) - 1) < 1e-6 for p in got.values())

    def result(m):
        return 0 if m[5] > m[6] else 1 if m[5] == m[6] else 2

    shares = np.bincount([result(m) for m in made if m[9] < cutoff], minlength=3) / sum(m[9] < cutoff for m in made)
    later = [i for i in got if i != 9999]
    assert len(later) >= 1000
    gain = np.mean([math.log(got[i][result(made[i])]) - math.log(shares[result(made[i])]) for i in later])
    assert gain > 0.05
    # Later goals and corrections change nothing.
    changed = feed.withColumn("team1_goals", F.when(F.col("played_at") >= cutoff, 9).otherwise(F.col("team1_goals"))).union(
        feed.where("match_id < 50").withColumn("team2_goals", F.lit(8)).withColumn("ingested_at", F.lit(cutoff).cast("timestamp_ntz"))
    )
    again = {r.match_id: r[3:] for r in forecast.match_forecast(changed, cutoff).collect()}
    assert all(again[i] == pytest.approx(got[i], abs=1e-9) for i in got)


def test_forecast_without_anything_to_learn_from(spark):
    [row] = forecast.match_forecast(frame(spark, [match(1, 1, 1, 2, 3, 0)]), "2020-01-01").collect()
    assert tuple(row[3:]) == pytest.approx((1 / 3, 1 / 3, 1 / 3), abs=1e-6)
    assert forecast.match_forecast(frame(spark, []), "2020-01-01").count() == 0
