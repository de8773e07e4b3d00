"""Near-duplicate vectors by cosine similarity, found with cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms and hashed to the nearest signed axis. Several
such hashes make a bucket; a vector goes to its own bucket and to the next best ones (multiprobe), in several
independent tables. Vectors that meet in a bucket are compared in double precision, so no link is below the
threshold. The number of tables follows from how often vectors just at the threshold meet, measured on random ones.

A task reports counts and a spanning set of links, never all pairs. It counts a pair only in the first
bucket that the two share. Equal vectors are merged before hashing, and a bucket that very many vectors
share is cut into chunks of which every two meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.groups import whole_groups
from tally.llm.spread import join_spread

TURNS = 3
BUCKET_ROWS = 1024
CHUNK_ROWS = 2048
STRIP_ROWS = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row (not scaled); the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        half *= 2
    return x.reshape(n, width)


@dataclass(frozen=True)
class CrossPolytopes:
    """Buckets of vectors of ``dim`` components: ``hashes`` axes each, ``probes`` buckets in each of the ``tables``."""

    dim: int
    hashes: int
    tables: int
    probes: int
    seed: int = 7

    @property
    def width(self) -> int:
        return 1 << max(0, math.ceil(math.log2(self.dim)))

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        """The ``probes`` buckets of each row, best first; -1 where there are fewer."""
        n, width = len(x), self.width
        padded = np.zeros((n, width))
        padded[:, : self.dim] = x
        codes, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
        for h in range(self.hashes):
            signs = np.random.default_rng([self.seed, table, h]).choice([-1.0, 1.0], (TURNS, width))
            turned = padded
            for s in signs:
                turned = hadamard(turned * s)
            size = np.abs(turned)
            best = np.argsort(-size, axis=1, kind="stable")[:, : self.probes]
            near = np.take_along_axis(size, best, 1)
            axes = 2 * best + (np.take_along_axis(turned, best, 1) < 0)
            gap = (near[:, :1] - near) / np.maximum(near[:, :1], 1e-300)
            codes = (codes[:, :, None] * (2 * width) + axes[:, None, :]).reshape(n, -1)
            costs = (costs[:, :, None] + (gap**2)[:, None, :]).reshape(n, -1)
            few = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = np.take_along_axis(codes, few, 1), np.take_along_axis(costs, few, 1)
        if codes.shape[1] < self.probes:
            codes = np.pad(codes, ((0, 0), (0, self.probes - codes.shape[1])), constant_values=-1)
        return codes


def plan_hashes(dim: int, rows: int, threshold: float, probes: int = 3, recall: float = 0.999) -> CrossPolytopes:
    """As many hashes as leave about ``BUCKET_ROWS`` rows a bucket, and as many tables as find ``recall`` of the
    pairs whose cosine is just ``threshold`` (of closer ones more)."""
    one = CrossPolytopes(dim, 1, 1, probes)
    hashes = max(1, math.ceil(math.log(max(rows, 1) / BUCKET_ROWS) / math.log(2 * one.width))) if rows > BUCKET_ROWS else 1
    hashes = min(hashes, int(62 // math.log2(2 * one.width)))
    if dim == 1:
        return one
    rng = np.random.default_rng(11)
    a, b = rng.standard_normal((2, 4000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    trial = CrossPolytopes(dim, hashes, 1, probes)
    x, y = trial.buckets(a, 0), trial.buckets(threshold * a + math.sqrt(max(0.0, 1 - threshold**2)) * b, 0)
    meet = ((x[:, :, None] == y[:, None, :]) & (x[:, :, None] >= 0)).any((1, 2)).mean()
    missed = 1 - min(max(meet, 1e-3), 1 - 1e-9)
    return CrossPolytopes(dim, hashes, max(1, math.ceil(math.log(1 - recall) / math.log(missed))), probes)


def _first_shared(a: list[np.ndarray], b: list[np.ndarray], bucket: np.ndarray) -> np.ndarray:
    """For all rows of ``a`` against all of ``b``: whether ``bucket`` (one per row of ``a``), in the last table
    given, is the first that they share. Both hold an array of buckets per table."""
    new = np.ones((len(a[0]), len(b[0])), bool)
    last = len(a) - 1
    for t, (x, y) in enumerate(zip(a, b)):
        for p in range(x.shape[1]):
            own = x[:, p, None]
            earlier = own >= 0 if t < last else (own >= 0) & (own < bucket[:, None])
            for q in range(y.shape[1]):
                new &= ~(earlier & (own == y[None, :, q]))
    return new


def _roots(near: np.ndarray) -> np.ndarray:
    """Smallest row that each row of a symmetric matrix of links can reach."""
    label = np.arange(len(near))
    while True:
        best = label.copy()
        for at in range(0, len(near), STRIP_ROWS):
            strip = near[at : at + STRIP_ROWS]
            best[at : at + STRIP_ROWS] = np.minimum(best[at : at + STRIP_ROWS], np.where(strip, label, len(near)).min(1))
        best = best[best]
        if np.array_equal(best, label):
            return label
        label = best


def compare_groups(x: np.ndarray, weight: np.ndarray, group: np.ndarray, side: np.ndarray, bucket: np.ndarray,
                   table: int, plan: CrossPolytopes, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among unit vectors that share a ``group``: for each row the weight of the rows linked to it, and its root.

    Rows with ``side`` 0 or 1 are compared with the other side only. Pairs that meet in an earlier bucket are left out.
    """
    n = len(x)
    near = np.zeros((n, n), bool)
    for at in range(0, n, STRIP_ROWS):
        rows = slice(at, min(at + STRIP_ROWS, n))
        near[rows] = (x[rows] @ x.T >= threshold) & (group[rows, None] == group) & ((side[rows, None] < 0) | (side[rows, None] != side))
    np.fill_diagonal(near, False)
    near |= near.T  # rounding may differ between the two halves
    some = np.flatnonzero(near.any(1))
    links = np.zeros(n, np.int64)
    root = np.arange(n)
    if len(some):
        codes = [plan.buckets(x[some], t) for t in range(table + 1)]
        part = near[np.ix_(some, some)]
        for at in range(0, len(some), STRIP_ROWS):
            strip = slice(at, at + STRIP_ROWS)
            part[strip] &= _first_shared([c[strip] for c in codes], codes, bucket[some][strip])
        links[some] = part @ weight[some]
        root[some] = some[_roots(part)]
    return links, root


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    x = x / np.abs(x).max(1, keepdims=True)  # very large or small components would overflow the norm
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_links(vectors: DataFrame, plan: CrossPolytopes, threshold: float, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``(id, root, links)`` from usable, distinct vectors ``(id bigint, vector, n)`` of ``plan.dim`` components.

    ``links`` adds up to the ``n`` of all vectors linked to ``id``; the pairs ``(id, root)`` join up what is linked.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), plan.dim)
            for t in range(plan.tables):
                codes = plan.buckets(x, t)
                row, probe = np.nonzero(codes >= 0)
                taken = batch.take(pa.array(row))
                names = [*batch.schema.names, "tab", "bucket"]
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(row), t, np.int32)), pa.array(codes[row, probe])], names)

    kind = vectors.schema["vector"].dataType.simpleString()
    spread = vectors.select("id", "vector", "n").mapInArrow(place, f"id bigint, vector {kind}, n bigint, tab int, bucket bigint")
    # Where a bucket is shared by more than chunk_rows vectors, these are dealt to chunks that meet two at a time.
    crowded = spread.groupBy("tab", "bucket").count().where(F.col("count") > chunk_rows).select(
        "tab", "bucket", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks")
    )
    spread = spread.join(crowded, ["tab", "bucket"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    met = spread.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "id", "vector", "n", "tab", "bucket", F.least("own", "other").alias("c1"), F.greatest("own", "other").alias("c2"),
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )
    keys = ["tab", "bucket", "c1", "c2"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, keys, BUCKET_ROWS):
            x = _matrix(groups["vector"], plan.dim)
            key = np.stack([groups[k].to_numpy() for k in keys])
            group = np.concatenate(([0], np.cumsum((key[:, 1:] != key[:, :-1]).any(0))))
            ids, n, side = (groups[c].to_numpy() for c in ("id", "n", "side"))
            for t in np.unique(key[0]):
                at = np.flatnonzero(key[0] == t)
                links, root = compare_groups(x[at], n[at], group[at], side[at], key[1][at], int(t), plan, threshold)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at][some]), pa.array(ids[at][root[some]]), pa.array(links[some])], ["id", "root", "links"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id bigint, root bigint, links bigint")


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                           probes: int = 3, recall: float = 0.999) -> DataFrame:
    """For every row ``(id, n_links, component_id, kept)``.

    ``n_links`` counts the other rows whose vector has a cosine of at least ``threshold`` with the row's own;
    ``component_id`` is the smallest id that links reach, the row's own included, and ``kept`` marks the rows with that id.
    No link is below the threshold; of those just at it a share of about ``recall`` is found, of closer ones more.

    Vectors that are null, empty or zero, or hold a null or a component that is not finite, link with nothing, and
    vectors of different lengths never link. A null id is never the smallest unless all are null. Rows that repeat an id
    count as rows of their own. Other columns are ignored, and no rows give none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    slim = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = (
        slim.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("id", F.monotonically_increasing_id()).checkpoint()
    )
    lengths = classes.groupBy(F.size("vector").alias("dim")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()
    links = rows.sparkSession.createDataFrame([], "id bigint, root bigint, links bigint")
    for dim, n in sorted(lengths):
        links = links.union(near_links(classes.where(F.size("vector") == dim), plan_hashes(dim, n, threshold, probes, recall), threshold))
    links = links.checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    labels = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    labelled = classes.select("id", "first").join(labels, F.col("id") == labels["node"]).select("id", "first", "component").checkpoint()
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"), F.count(F.lit(1)).alias("classes")).checkpoint()
    reached = join_spread(labelled, smallest, ["component"], "classes", by="id").select("id", "smallest")
    # Only vectors with a link or with copies need a look-up.
    several = (
        classes.join(counts, "id", "left").join(reached, "id", "left").where("n > 1 or links is not null")
        .select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"), F.lit(True).alias("hit"), "n")
    ).checkpoint()
    alone = [F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")]
    component = F.when(F.col("hit").isNull(), F.col("id")).otherwise(F.col("component_id"))
    out = join_spread(slim.where(usable), several, ["vector"], "n", by="id", how="left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id")
    ).unionByName(slim.where(~usable).select("id", *alone))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
