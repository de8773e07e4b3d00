"""Attack and defence strengths from a penalised Poisson goals model, fitted with matches that stay where they are.

Model: team A's goals against B are Poisson with mean ``exp(base + attack[A] - defence[B])``. The fit
maximises the log-likelihood minus ``0.5 * (sum attack^2 + sum defence^2)``; the objective is strictly
concave, so the optimum is unique.

Block coordinate ascent reaches it exactly. With defence and base fixed, each team's attack solves
``G - S e^a - a = 0`` on its own (``G`` its goals, ``S`` the sum of ``exp(base - defence[opponent])``
over its matches); defence solves the mirror equation; base has a closed form.

A sweep needs, for every team, a sum over its opponents' values. Teams are dealt into a few groups, and
the matches of each two groups are stored together once. From then on only the teams' values move: each group's
values go to the matches that it took part in, and one partial sum a team comes back from there.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tally.operators.results import scored
from tally.session import job_dir

GROUPS = 6  # of teams; the values sent in a sweep grow with it, and so does the number of tasks
FEW = 250_000  # matches that one group of all teams can do with
MATCHES_AT_MOST = 16_000_000  # of two groups; with more matches there are more groups
PIECE = 2_000_000  # matches stored in one row
STATE = "team_group int, goals binary, conceded binary, att binary, dfn binary"
CHANGES = "lowest double, highest double, total double, teams bigint, expected double"


def _solve(a: np.ndarray, b: np.ndarray, y: np.ndarray, steps: int) -> np.ndarray:
    """Newton steps for ``a - b e^y - y = 0`` (strictly decreasing and concave in ``y``)."""
    for _ in range(steps):
        e = b * np.exp(y)
        y = y + (a - e - y) / (e + 1)
    return y


def _values(table: pa.Table, column: str, dtype: type = np.float64) -> dict[int, np.ndarray]:
    """Each team group's values, in the order of its team ids."""
    return {g: np.frombuffer(v, dtype) for g, v in zip(table["team_group"].to_pylist(), table[column].to_pylist(), strict=True)}


def _sent(values: DataFrame, groups: int) -> DataFrame:
    """Every team group's row once for each group that it can have met, with the number of the two groups' block."""
    met = values.withColumn("_met", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return met.withColumn("block", F.least("team_group", "_met") * groups + F.greatest("team_group", "_met")).drop("_met")


def _packed_teams(totals: DataFrame, groups: int) -> DataFrame:
    """One row per team group: its team ids in ascending order and, in the same order, their goals and first values."""
    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("team_id")
        goals, conceded = (rows[c].to_numpy().astype(np.float64) for c in ("goals", "conceded"))
        columns = {"ids": rows["team_id"].to_numpy(), "goals": goals, "conceded": conceded, "att": np.zeros(len(rows)), "dfn": np.zeros(len(rows))}
        return pa.table({"team_group": pa.array([key[0].as_py()], pa.int32())} | {k: [v.tobytes()] for k, v in columns.items()})

    dealt = totals.withColumn("team_group", F.pmod(F.hash("team_id"), F.lit(groups)))
    return dealt.groupBy("team_group").applyInArrow(pack, f"{STATE}, ids binary")


def _packed_matches(matches: DataFrame, teams: DataFrame, groups: int, pieces: int) -> DataFrame:
    """The matches of each two team groups as positions in the groups' lists of ids, in ``pieces`` rows."""
    def place(key: tuple[pa.Scalar, ...], rows: pa.Table, ids: pa.Table) -> pa.Table:
        known = _values(ids, "ids", np.int64)
        block = key[0].as_py()
        found = [np.searchsorted(known[g], rows[c].to_numpy()).astype(np.int32).tobytes() for g, c in zip(divmod(block, groups), "ab")] if len(rows) else []
        return pa.table({"block": pa.array([block] * bool(found), pa.int32()), "a": pa.array(found[:1], pa.binary()), "b": pa.array(found[1:], pa.binary())})

    one, two = (F.struct(F.pmod(F.hash(t), F.lit(groups)).alias("g"), F.col(t).cast("bigint").alias("id")) for t in ("team1", "team2"))
    pairs = matches.where("team1 is not null and team2 is not null").select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y"))
    dealt = pairs.select((F.col("x.g") * groups + F.col("y.g")).alias("block"), F.pmod(F.hash("x.id", "y.id"), F.lit(pieces)).alias("piece"),
                         F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    ids = _sent(teams.select("team_group", "ids"), groups).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    return dealt.groupBy("block", "piece").cogroup(ids.groupBy("block", "piece")).applyInArrow(place, "block int, a binary, b binary")


def _stay(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store the blocks in buckets, which later steps read without a shuffle. Only tables can have them: the name is forgotten at once, the files stay."""
    name = f"strength_{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", path).bucketBy(buckets, "block").saveAsTable(name)
    stored = df.sparkSession.table(name)
    df.sparkSession.sql(f"DROP TABLE {name}")
    return stored


def _opponent_sums(blocks: DataFrame, values: DataFrame, groups: int, sign: int) -> DataFrame:
    """Parts of every team's sum of ``exp(sign * value)`` over the opponents in its matches, one from each block."""
    def add(key: tuple[pa.Scalar, ...], rows: pa.Table, sent: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"team_group": pa.array([], pa.int32()), "part": pa.array([], pa.binary())})
        known = {g: np.exp(sign * v) for g, v in _values(sent, "value").items()}
        one, two = divmod(key[0].as_py(), groups)
        sums = [np.zeros(len(known[one])), np.zeros(len(known[two]))]
        for a, b in zip(rows["a"], rows["b"], strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.int32), np.frombuffer(b.as_buffer(), np.int32)
            sums[0] += np.bincount(a, known[two][b], len(sums[0]))
            sums[1] += np.bincount(b, known[one][a], len(sums[1]))
        return pa.table({"team_group": pa.array([one, two], pa.int32()), "part": [s.tobytes() for s in sums]})

    return blocks.groupBy("block").cogroup(_sent(values, groups).groupBy("block")).applyInArrow(add, "team_group int, part binary")


def _moved(state: DataFrame, parts: DataFrame, what: str, scale: float, means: dict[str, float], omega: float, steps: int) -> DataFrame:
    """The state with every team's attack (or defence) moved towards its best value, and how far the values moved.

    The stored values are first centred on ``means``; ``scale`` is the factor that all sums share.
    """
    def move(key: tuple[pa.Scalar, ...], rows: pa.Table, sums: pa.Table) -> pa.Table:
        goals, conceded, att, dfn = (np.frombuffer(rows[c][0].as_buffer()) for c in ("goals", "conceded", "att", "dfn"))
        total = np.zeros(len(goals))
        for part in sums["part"]:
            total += np.frombuffer(part.as_buffer())
        total *= scale
        new = {"att": att - means["att"], "dfn": dfn - means["dfn"]}
        old = new[what]
        best = _solve(goals, total, old, steps) if what == "att" else -_solve(conceded, total, -old, steps)
        new[what] = old + omega * (best - old)
        change = new[what] - old
        seen = {"lowest": change.min(), "highest": change.max(), "total": new[what].sum(), "teams": len(old), "expected": (total * np.exp(-new["dfn"])).sum()}
        kept = {"team_group": pa.array([key[0].as_py()], pa.int32()), "goals": rows["goals"], "conceded": rows["conceded"]}
        return pa.table(kept | {k: [v.tobytes()] for k, v in new.items()} | {k: [v] for k, v in seen.items()})

    return state.groupBy("team_group").cogroup(parts.groupBy("team_group")).applyInArrow(move, f"{STATE}, {CHANGES}")


def _unpacked(teams: DataFrame, state: DataFrame, means: dict[str, float], base: float) -> DataFrame:
    def unpack(ids: pa.Table, rows: pa.Table) -> pa.Table:
        att, dfn = (np.frombuffer(rows[c][0].as_buffer()) - means[c] for c in ("att", "dfn"))
        return pa.table({"team_id": np.frombuffer(ids["ids"][0].as_buffer(), np.int64), "attack": att, "defence": dfn, "base": np.full(len(att), base)})

    return teams.select("team_group", "ids").groupBy("team_group").cogroup(state.select("team_group", "att", "dfn").groupBy("team_group")).applyInArrow(
        unpack, "team_id bigint, attack double, defence double, base double"
    )


def fit_team_strengths(current: DataFrame, max_sweeps: int = 300, tol: float = 1e-10, newton_steps: int = 8,
                       relax: float = 1.2, work_dir: str | None = None, groups: int | None = None) -> DataFrame:
    """Fit ``(team_id, attack, defence, base)`` on the scored rows of ``current`` (one row per match).

    Each block step moves ``relax`` times the way to its exact solution (over-relaxation, which
    about halves the sweeps); if a sweep ever changes the parameters more than the one before, the
    fit falls back to plain steps.
    """
    spark = current.sparkSession
    work = work_dir or job_dir(spark, "strength")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    matches = stored(scored(current).select("team1", "team2", "team1_goals", "team2_goals"), "matches")
    side = [F.struct(F.col(t).cast("bigint").alias("team_id"), F.col(f"{t}_goals").alias("x"), F.col(f"{o}_goals").alias("y")) for t, o in (("team1", "team2"), ("team2", "team1"))]
    totals = stored(matches.select(F.inline(F.array(*side))).groupBy("team_id").agg(
        F.sum("x").alias("goals"), F.sum("y").alias("conceded"), F.count(F.lit(1)).alias("n")
    ), "totals")
    stats = totals.agg(F.sum("goals").alias("goals"), F.sum("n").alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], "team_id BIGINT, attack DOUBLE, defence DOUBLE, base DOUBLE")
    if not stats["goals"]:
        raise ValueError("no goals were scored, so the base rate has no finite optimum")
    base = math.log(stats["goals"] / stats["n"])

    groups = groups or (1 if stats["n"] <= 2 * FEW else max(GROUPS, math.ceil(math.sqrt(stats["n"] / MATCHES_AT_MOST))))
    blocks = groups * (groups + 1) // 2
    teams = stored(_packed_teams(totals.where("team_id is not null"), groups), "teams")
    pieces = math.ceil(stats["n"] / 2 / blocks / PIECE)
    met = _stay(_packed_matches(matches, teams, groups, pieces), f"{work}/blocks", blocks)
    state, means, omega, last_change = teams.drop("ids"), {"att": 0.0, "dfn": 0.0}, relax, math.inf

    for sweep in range(max_sweeps):
        moves = {}
        # Attack given defence and base, then defence given attack and base.
        for what, other, sign in (("att", "dfn", -1), ("dfn", "att", 1)):
            parts = _opponent_sums(met, state.select("team_group", F.col(other).alias("value")), groups, sign)
            scale = math.exp(base - sign * means[other])
            path, seen = f"{work}/{what}-{sweep:04d}", Observation()
            # The means and the change bounds are observed while the parameters are written: no extra job.
            _moved(state, parts, what, scale, means, omega, newton_steps).observe(
                seen, F.min("lowest").alias("lo"), F.max("highest").alias("hi"), (F.sum("total") / F.sum("teams")).alias("mean"), F.sum("expected").alias("goals")
            ).write.parquet(path)
            state, moves[what], means = spark.read.schema(STATE).parquet(path), seen.get, {"att": 0.0, "dfn": 0.0}
        # A common shift of every attack (or defence) against base leaves the likelihood unchanged; the
        # penalty is least when both means are zero, which the optimum satisfies, so move there exactly.
        means = {k: m["mean"] for k, m in moves.items()}
        # Base given attack and defence: scale the goals expected with the old base and uncentred values to those scored.
        new_base = base + math.log(stats["goals"] / moves["dfn"]["goals"]) + means["att"] - means["dfn"]
        change = max(abs(new_base - base), *(x for k, m in moves.items() for x in (m["hi"] - m["mean"], m["mean"] - m["lo"])))
        base = new_base
        if change < tol:
            break
        if change > last_change:
            omega = 1.0
        last_change = change
    else:
        raise RuntimeError(f"the strength fit did not converge in {max_sweeps} sweeps: last change {change:.3g}, tolerance {tol:g}")
    return _unpacked(teams, state, means, base)
