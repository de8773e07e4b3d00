"""A Merkle manifest of a table: a digest per row, one root for all, and for every row the proof that leads to it.

Every group of rows is a binary tree over its rows in order; the trees' roots, in order of the groups, are the
leaves of one more tree, whose root stands for the whole table. A node is the SHA-256 of its children's
digests as text; a node without a neighbour is hashed alone.

Trees are cut into parts of up to 2 ** ``LEVELS`` neighbouring leaves. Each part works out which nodes it lacks to prove all
of its leaves together (an octopus multiproof: what several proofs share is asked for once, and what the part can
compute is not asked for), fetches these in one join, and then writes the proof of every single leaf.
No task holds more than a part, however large a group is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 11
PROOF = "array<struct<left: boolean, digest: string>>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the number of UTF-8 bytes, a colon and the value as text."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a leaf's ``digest`` and its proof lead to; it differs from the stored one if the leaf was changed."""
    return F.aggregate(
        proof, digest,
        lambda own, other: F.sha2(
            F.when(other["digest"].isNull(), own).when(other["left"], F.concat(other["digest"], own)).otherwise(F.concat(own, other["digest"])), 256
        ),
    )


def missing_nodes(known: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(level, position)`` of the fewest nodes that, with the ``known`` leaves, give the root of a tree of ``size`` leaves."""
    known, missing, level = np.unique(known), [], 0
    while size > 1:
        others = known ^ 1
        missing += [(level, int(p)) for p in np.setdiff1d(others[others < size], known)]
        known, size, level = np.unique(known >> 1), (size + 1) >> 1, level + 1
    return missing


def _parents(digests: list[str]) -> list[str]:
    return [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _summary(part: pa.Table, levels: int) -> pa.Table:
    """The top node of a part, and the nodes that its leaves lack."""
    part = part.sort_by("position")
    size, positions, digests = part["size"][0].as_py(), part["position"].to_numpy(), part["digest"].to_pylist()
    for _ in range(min(levels, _height(size))):
        digests = _parents(digests)
    lacks = [{"level": level, "position": p} for level, p in missing_nodes(positions, size)]
    kind = pa.list_(pa.struct([("level", pa.int32()), ("position", pa.int64())]))
    columns = {"tree": part["tree"][:1], "part": part["part"][:1], "size": part["size"][:1], "digest": pa.array(digests), "lacks": pa.array([lacks], kind)}
    return pa.table(columns)


def _lifted(nodes: pa.Table, levels: int) -> pa.Table:
    """All nodes above neighbouring nodes of one level, up to ``levels`` higher; ``top`` marks the tree's root."""
    nodes = nodes.sort_by("position")
    level, size, first, digests = nodes["level"][0].as_py(), nodes["size"][0].as_py(), nodes["position"][0].as_py(), nodes["digest"].to_pylist()
    found = []
    for up in range(level + 1, min(level + levels, _height(size)) + 1):
        digests, first = _parents(digests), first >> 1
        found += [(up, first + i, d, up == _height(size)) for i, d in enumerate(digests)]
    same = nodes.select(["tree", "size"]).take(pa.array(np.zeros(len(found), np.int64)))
    for name, kind, values in zip(("level", "position", "digest", "top"), (pa.int32(), pa.int64(), pa.string(), pa.bool_()), zip(*found)):
        same = same.append_column(name, pa.array(values, kind))
    return same


def _expanded(part: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf of a part with its whole proof: the part's own inner nodes, the fetched ones, then those above the tree."""
    part = part.sort_by("position")
    size, position, digests = part["size"][0].as_py(), part["position"].to_numpy(), part["digest"].to_pylist()
    above = fetched.to_pylist()[0]
    given = {(n["level"], n["position"]): n["digest"] for n in above["nodes"]}
    pool, chosen, left, first = [None], [], [], int(position[0])  # 0 in the pool stands for no neighbour
    for level in range(_height(size)):
        other = (position >> level) ^ 1
        inside = (other >= first) & (other < first + len(digests))
        index = np.where(inside, len(pool) + other - first, 0)
        pool += digests
        for p in np.unique(other[~inside]):
            if (level, int(p)) in given:
                index[other == p] = len(pool)
                pool.append(given[level, int(p)])
        chosen.append(index)
        left.append(other & 1 == 0)
        # Above the part's top node nothing is inside any more, so that only the fetched digests are read.
        digests, first = _parents(digests), first >> 1
    for node in above["rest"]:
        chosen.append(np.full(len(position), len(pool) if node["digest"] else 0))
        left.append(np.full(len(position), node["left"]))
        pool.append(node["digest"])
    height = len(chosen)
    flat = pa.array(pool, pa.string()).take(pa.array(np.stack(chosen, 1).ravel() if height else np.zeros(0, np.int64)))
    sides = pa.array(np.stack(left, 1).ravel() if height else np.zeros(0, bool))
    nodes = pa.StructArray.from_arrays([sides, flat], ["left", "digest"])
    out = part.drop_columns(["part", "size", "position"])
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([above[name]] * len(position), pa.string()))
    return out.append_column("proof", pa.ListArray.from_arrays(pa.array(np.arange(len(position) + 1, dtype=np.int32) * height), nodes))


def _grown(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The leaves ``(tree, place, digest, ...)`` numbered within their trees, the trees' parts, upper nodes and roots."""
    slices = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "place", "digest"]
    ranged = (
        leaves.repartitionByRange(slices, *order).sortWithinPartitions(*order)
        .withColumns({"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    )
    # A leaf's position: its row in the slice, less the first of its tree there, plus the tree's rows in earlier slices.
    counts, tree = ranged.groupBy("slice", "tree").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")), Window.partitionBy("tree")
    offsets = counts.select(
        "slice", "tree", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift"),
    )
    numbered = ranged.join(offsets, ["slice", "tree"]).withColumn("position", F.col("row") + F.col("shift")).drop("slice", "row", "shift")
    numbered = numbered.withColumn("part", F.shiftright("position", levels))
    parts = numbered.select("tree", "part", "size", "position", "digest").groupBy("tree", "part").applyInArrow(
        lambda part: _summary(part, levels), "tree string, part bigint, size bigint, digest string, lacks array<struct<level: int, position: bigint>>"
    ).checkpoint()
    level = parts.select("tree", "size", F.lit(levels).alias("level"), F.col("part").alias("position"), "digest")
    nodes, roots = level, parts.where(F.col("size") <= F.lit(1 << levels)).select("tree", "digest")
    largest, at = parts.agg(F.max("size")).first()[0] or 0, levels
    while largest > 1 << at:
        groups = level.where(F.col("size") > F.lit(1 << at)).withColumn("above", F.shiftright("position", levels)).groupBy("tree", "above")
        lifted = groups.applyInArrow(lambda nodes: _lifted(nodes, levels), "tree string, size bigint, level int, position bigint, digest string, top boolean").checkpoint()
        roots = roots.union(lifted.where("top").select("tree", "digest"))
        at += levels
        lifted = lifted.drop("top")
        nodes, level = nodes.unionByName(lifted), lifted.where(F.col("level") == at)
    return numbered, parts, nodes, roots


def _proved(numbered: DataFrame, parts: DataFrame, nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves with their proofs. ``above`` has for each tree its ``subroot``, the ``root`` and the ``rest`` of the proof."""
    asked = parts.select("tree", "part", F.inline("lacks"))
    answers = asked.join(nodes, ["tree", "level", "position"]).groupBy("tree", "part").agg(
        F.collect_list(F.struct("level", "position", "digest")).alias("nodes")
    )
    none = F.array().cast("array<struct<level: int, position: bigint, digest: string>>")
    fetched = parts.select("tree", "part").join(answers, ["tree", "part"], "left").join(above, "tree").select(
        "tree", "part", F.coalesce("nodes", none).alias("nodes"), "subroot", "root", "rest"
    )
    kept = ", ".join(f"{c} {numbered.schema[c].dataType.simpleString()}" for c in numbered.columns if c not in ("part", "size", "position"))
    return numbered.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        _expanded, f"{kept}, subroot string, root string, proof {PROOF}"
    )


def manifest(rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = (),
             levels: int = LEVELS) -> DataFrame:
    """For every row ``(id, *keep, leaf, subroot, root, proof)``.

    ``leaf`` is the row's ``digest``, ``subroot`` the root of its group's tree, in which leaves ascend by id, and ``root``
    that of the whole table. ``proof`` lists the nodes to hash with from the leaf up (``left``: theirs comes first), one per
    level; where a node has no neighbour the digest is null. ``root_from`` checks a digest against it.

    Null ids and a null group come first; groups are ordered as text, by their bytes. Rows that share an id are leaves of their own, in order of their digests. A table
    of one row has that row's digest as its root and an empty proof; no rows give none. Columns not named in ``keep``
    are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # null comes first, even before ''
    leaves = rows.select(
        tree.alias("tree"), F.col(id_col).alias("place"), digest.alias("digest"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    )
    numbered, parts, nodes, roots = _grown(leaves, levels)
    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    *whole, top = _grown(groups, levels)
    last = top.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("rest"))
    above = _proved(*whole, last).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("rest"))
    return _proved(numbered, parts, nodes, above).select(
        F.col("place").alias(id_col), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
