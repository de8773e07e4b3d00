"""The distributed strength fit reaches the optimum found by a full Newton method on the same rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tally.operators import strength
from tally.operators.strength import fit_team_strengths


def newton_fit(rows, teams):
    """Maximise the penalised Poisson log-likelihood with full Newton steps (small problems only)."""
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    theta = np.zeros(2 * n + 1)  # attack, defence, base
    obs = []
    for _, a, b, ga, gb in rows:
        obs.append((index[a], index[b], ga))
        obs.append((index[b], index[a], gb))
    for _ in range(100):
        grad = np.zeros_like(theta)
        hess = np.zeros((len(theta), len(theta)))
        grad[: 2 * n] -= theta[: 2 * n]
        hess[np.arange(2 * n), np.arange(2 * n)] -= 1.0
        for t, o, x in obs:
            idx = [t, n + o, 2 * n]
            sign = np.array([1.0, -1.0, 1.0])
            mu = np.exp(theta[2 * n] + theta[t] - theta[n + o])
            grad[idx] += sign * (x - mu)
            hess[np.ix_(idx, idx)] -= np.outer(sign, sign) * mu
        step = np.linalg.solve(hess, -grad)
        theta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return {t: (theta[i], theta[n + i], theta[2 * n]) for t, i in index.items()}


def test_fit_matches_full_newton(spark):
    rng = np.random.default_rng(3)
    teams = list(range(1, 9))
    rows = []
    for m in range(60):
        a, b = rng.choice(teams, 2, replace=False)
        rows.append((m, int(a), int(b), int(rng.poisson(1.6)), int(rng.poisson(1.1))))
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(m, a, b, ga, gb, 1, t0, t0, None) for m, a, b, ga, gb in rows]
        + [(999, 1, 2, None, 3, 1, t0, t0, None)],
        "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT, "
        "played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING",
    )
    got = {r.team_id: (r.attack, r.defence, r.base) for r in fit_team_strengths(df, tol=1e-10).collect()}
    want = newton_fit(rows, sorted({t for r in rows for t in r[1:3]}))
    assert set(got) == set(want)
    for t in want:
        assert np.allclose(got[t], want[t], atol=1e-7), (t, got[t], want[t])


def test_fit_fails_when_it_does_not_converge(spark):
    import pytest

    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, 2, 3, 0, 1, t0, t0, None), (2, 2, 3, 1, 1, 1, t0, t0, None), (3, 3, 1, 0, 2, 1, t0, t0, None)],
        "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT, "
        "played_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, venue STRING",
    )
    with pytest.raises(RuntimeError, match="did not converge in 2 sweeps"):
        fit_team_strengths(df, max_sweeps=2, tol=1e-12).collect()


def test_matches_stay_where_they_are_while_values_move(spark, scratch):
    met = [(1, 2), (2, 1), (2, 3), (5, 1), (6, 4), (3, 3), (7, 1), (4, 7)]
    goals = {t: t / 10 for t in range(1, 8)}
    totals = spark.createDataFrame([(t, g, 0.0) for t, g in goals.items()], "team_id BIGINT, goals DOUBLE, conceded DOUBLE")
    strength._packed_teams(totals, 3).write.parquet(f"{scratch}/teams")
    teams = spark.read.parquet(f"{scratch}/teams")
    packed = strength._packed_matches(spark.createDataFrame(met, "team1 BIGINT, team2 BIGINT"), teams, 3, 2)
    blocks = strength._stay(packed, f"{scratch}/blocks", 6)
    parts = strength._opponent_sums(blocks, teams.select("team_group", F.col("goals").alias("value")), 3, -1)
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # the values, not the matches
    ids = {r.team_group: np.frombuffer(r.ids, np.int64) for r in teams.collect()}
    assert len(ids) > 1
    got = dict.fromkeys(goals, 0.0)
    for r in parts.collect():
        for t, v in zip(ids[r.team_group], np.frombuffer(r.part), strict=True):
            got[int(t)] += v
    for t in goals:
        want = sum(np.exp(-goals[b]) for a, b in met if a == t) + sum(np.exp(-goals[a]) for a, b in met if b == t)
        assert np.isclose(got[t], want, atol=1e-12), t
