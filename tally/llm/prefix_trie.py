"""The trie of all conversations: which beginnings they share, and how much text sharing them would save.

Equal conversations are merged first. The different ones are sorted by their turns and cut into shards of neighbours, so
that two shards share no more than the nodes above their border, however common a first turn is. Each shard numbers its
turns densely and packs its nodes into a double array: the child of node ``s`` by turn ``c`` is ``BASE[s] + c``
if ``CHECK`` there says ``s``. Conversations are then followed through the arrays and added up at every node they pass.

Every sum counts a thing once: a node where the first conversation in order opens it, a leaf where it ends. So the
sums of a node that several shards share only need to be added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.groups import whole_groups

SHARD_TURNS = 200_000
PIECE_BITS = 16
SUMS = ["n_convs", "n_children", "n_leaves", "saved"]
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, "
    "path binary, shard int, shared binary, shared_parent binary"
)


class Trie(NamedTuple):
    """``nodes``: one row each; ``ends``: for every conversation the ``path`` of the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


class DoubleArray:
    """A trie over dense codes from 0, built from its edges: node ``i + 1`` is the child of ``parent[i]`` by ``code[i]``."""

    def __init__(self, parent: np.ndarray, code: np.ndarray):
        order = np.lexsort((code, parent))
        parent, code = parent[order], code[order]
        first = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1]))) if len(parent) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(parent)))
        taken = np.zeros(len(parent) + 2 + (int(code.max()) + 1 if len(code) else 0), bool)
        taken[0] = True  # the root
        cell = np.zeros(len(parent), np.int64)
        at = 1
        for g in np.argsort(-count, kind="stable"):
            k = count[g]
            if k == 1:
                break
            edges = slice(first[g], first[g] + k)
            offsets = code[edges] - code[first[g]]
            at, taken = self._room(taken, offsets, at)
            cell[edges] = at + offsets
            taken[at + offsets] = True
        single = first[count == 1]  # only children fit into any gap
        free = np.flatnonzero(~taken)
        if len(free) < len(single):
            free = np.concatenate((free, np.arange(len(taken), len(taken) + len(single) - len(free))))
        cell[single] = free[: len(single)]
        of_node = np.zeros(len(parent) + 1, np.int64)
        of_node[order + 1] = cell
        size = int(cell.max()) + 1 if len(cell) else 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.base[of_node[parent[first]]] = cell[first] - code[first]
        self.check[cell] = of_node[parent]

    @staticmethod
    def _room(taken: np.ndarray, offsets: np.ndarray, at: int) -> tuple[int, np.ndarray]:
        """The first cell from ``at`` on where all offsets are free."""
        width, some = int(offsets[-1]) + 1, min(64, max(1, (1 << 20) // len(offsets)))
        while True:
            if len(taken) < at + some + width:
                taken = np.concatenate((taken, np.zeros(max(len(taken), some + width), bool)))
            fits = ~taken[at + np.arange(some)[:, None] + offsets].any(1)
            if fits.any():
                return at + int(np.argmax(fits)), taken
            at += some

    def child(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The child of each node by each code, or -1."""
        cell = self.base[node] + code
        inside = (cell >= 0) & (cell < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cell, 0)] == node), cell, -1)


def _shared_start(code: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many codes each sequence has in common with the one before it."""
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(code)) - start[row]
    before = np.maximum(row - 1, 0)
    compared = (row > 0) & (depth < length[before])
    differs = ~compared | (code != code[np.where(compared, start[before] + depth, 0)])
    common = length.copy()
    np.minimum.at(common, row[differs], depth[differs])
    return common


def _suffix_sums(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each entry the sum of its row from there on."""
    total = np.concatenate(([0], np.cumsum(values)))
    return np.repeat(total[start + length], length) - total[:-1]


def _digests(turns: list[bytes]) -> list[bytes]:
    """A digest of every beginning of a sequence of turns, the empty one first."""
    found = [b""]
    for turn in turns:
        found.append(hashlib.sha256(found[-1] + turn).digest())
    return found


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of a shard of sorted, distinct sequences with their sums.

    Rows without ``n`` are the neighbours before and after the shard. Nodes on the way to them are shared: these get a
    digest of their turns in ``shared``, and their children the parent's in ``shared_parent``.
    """
    turns = shard["turns"].combine_chunks()
    offsets = turns.offsets.to_numpy()
    start, length = (offsets[:-1] - offsets[0]).astype(np.int64), np.diff(offsets).astype(np.int64)
    flat = turns.flatten()
    encoded = flat.field("turn").dictionary_encode()
    code, weight = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), flat.field("weight").to_numpy(zero_copy_only=False).astype(np.int64)
    common = _shared_start(code, start, length)
    own = np.flatnonzero(shard["n"].is_valid().to_numpy())
    low, high = int(own[0]), int(own[-1])
    from_before = int(common[low]) if low else -1
    to_after = int(common[high + 1]) if high + 1 < len(length) else -1
    leaf = np.ones(len(length), np.int64)
    leaf[:-1][(common[1:] == length[:-1])] = 0  # the next one goes on from here

    # Only the shard's own rows from here on, one entry for each turn.
    rows = slice(low, high + 1)
    code, weight = (a[start[low] : start[high] + length[high]] for a in (code, weight))
    start, length, common, leaf = start[rows] - start[low], length[rows], common[rows], leaf[rows]
    first, n = (shard[c].to_numpy()[rows].astype(np.int64) for c in ("first", "n"))
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(code)) - start[row] + 1
    opened = depth > common[row]

    local = depth > np.concatenate(([0], common[1:]))[row]  # also what the shard before it has opened
    by_depth = np.lexsort((row, depth))
    number = np.zeros(len(code), np.int64)
    number[by_depth] = np.cumsum(local[by_depth])
    above = np.where(depth > 1, np.concatenate(([0], number[:-1])), 0)
    edges = np.flatnonzero(local)
    edges = edges[np.argsort(number[edges])]
    trie = DoubleArray(above[edges], code[edges])

    # Follow all sequences through the arrays, one turn further at a time.
    node = np.zeros(len(code), np.int64)
    longest = np.argsort(-length, kind="stable")
    at, ends = np.zeros(len(length), np.int64), np.searchsorted(-length[longest], -np.arange(1, int(length.max(initial=0)) + 1), "right")
    for d, many in enumerate(ends):
        going = longest[:many]
        at[going] = node[start[going] + d] = trie.child(at[going], code[start[going] + d])
    parent = np.where(depth > 1, np.concatenate(([0], node[:-1])), 0)

    size = len(trie.check)
    sums = {name: np.zeros(size, np.int64) for name in SUMS}
    smallest, level = np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    saved = n[row] * _suffix_sums(weight, start, length) - _suffix_sums(np.where(opened, weight, 0), start, length)
    whole = n * np.bincount(row, weight, len(length)).astype(np.int64) - np.bincount(row, np.where(opened, weight, 0), len(length)).astype(np.int64)
    for name, values, total in (("n_convs", n[row], n), ("n_leaves", leaf[row], leaf), ("saved", saved, whole)):
        np.add.at(sums[name], node, values)
        sums[name][0] = total.sum()
    np.add.at(sums["n_children"], parent[opened], 1)
    np.minimum.at(smallest, node, first[row])
    smallest[0], level[node] = first.min(), depth

    used = np.flatnonzero(np.append(True, trie.check[1:] >= 0))
    up = np.maximum(trie.check, 0)
    path, shared = np.full(size, None, object), np.full(size, None, object)
    path[at] = shard["path"].to_pylist()[rows]
    for r, common_depth in ((0, from_before), (len(length) - 1, to_after)):
        if common_depth >= 0:
            way = slice(start[r], start[r] + common_depth)
            shared[np.concatenate(([0], node[way]))] = _digests([encoded.dictionary[i].as_py() for i in code[way].tolist()])
    columns = {
        "conv_id": smallest[used], "depth": level[used], "parent_conv_id": pa.array(smallest[up[used]], mask=used == 0),
        **{name: sums[name][used] for name in SUMS}, "path": pa.array(path[used], pa.binary()),
        "shard": np.full(len(used), shard["shard"][0].as_py(), np.int32), "shared": pa.array(shared[used], pa.binary()),
        "shared_parent": pa.array(np.where(used == 0, None, shared[up[used]]), pa.binary()),
    }
    return pa.table(columns)


def build(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", turn_cols: tuple[str, ...] = ("role", "text"),
          weight: Column | None = None, members: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns``, which are ordered by ``order_col`` (null first).

    A node stands for all conversations that begin with the same turns. ``nodes`` has its smallest ``conv_id``, its
    ``depth``, the ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at it, and ``saved``: what
    storing each node's last turn once would save below and at it, in units of ``weight`` (by default the code points
    of the last of ``turn_cols``). ``path`` is null where no conversation ends.

    Turns are equal if all ``turn_cols`` are, null and empty text being the same. Turns with the same number are ordered by their
    content, and repeated ones count. Rows without an id are left out. ``members`` may name further
    conversations, which have no turns; all others' ids in it change nothing. No conversations give no nodes. The turns of
    one conversation are gathered in a row, at about 60 bytes each. Ids are whole numbers.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in turn_cols]
    content = F.unhex(F.sha2(F.concat(*[part for t in texts for part in (F.octet_length(t).cast("string"), F.lit(":"), t)]), 256))
    size = F.length(texts[-1]) if weight is None else weight
    slim = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv_id"), F.col(order_col).alias("place"), content.alias("turn"), size.cast("bigint").alias("weight")
    )
    gathered = slim.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "weight"))).alias("t")).select(
        "conv_id", F.transform("t", lambda x: F.struct(x["turn"].alias("turn"), x["weight"].alias("weight"))).alias("turns")
    )
    if members is not None:
        ids = members.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("conv_id")).distinct()
        empty = F.array().cast(gathered.schema["turns"].dataType)
        gathered = gathered.join(ids, "conv_id", "full").select("conv_id", F.coalesce("turns", empty).alias("turns"))
    path = F.unhex(F.sha2(F.array_join(F.transform("turns", lambda x: F.hex(x["turn"])), ""), 256))
    gathered = gathered.withColumn("path", path).checkpoint()

    distinct = gathered.groupBy("path", "turns").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"))
    total = gathered.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))
    ranged = distinct.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id()).checkpoint()
    borders = ranged.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("shard")
    both = borders.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("both"))
    neighbours = both.select("shard", F.explode("both").alias("turns")).where("turns is not null")
    ready = ranged.unionByName(neighbours, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, ["shard"], 1):
            yield from shard_nodes(shard).to_batches(max_chunksize=10_000)

    nodes = ready.select("shard", "turns", "first", "n", "path").mapInArrow(run, NODE).checkpoint()
    return Trie(_merged(nodes), gathered.select(F.col("conv_id").alias(id_col), "path"))


def _merged(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that several shards have, and tell the others which id a shared parent has."""
    parts = nodes.where("shared is not null")
    whole = parts.groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in SUMS],
        F.max("path").alias("path"), F.max("shared_parent").alias("shared_parent"),
    ).checkpoint()
    parents = whole.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("_parent"))
    upper = whole.join(parents, "shared_parent", "left").withColumn("parent_conv_id", F.col("_parent"))
    # A shard asks for each of its shared nodes once, so that a node with very many children is no hot key.
    known = parts.select("shard", F.col("shared").alias("shared_parent")).join(parents, "shared_parent")
    lower = nodes.where("shared is null")
    told = lower.where("shared_parent is not null").join(known, ["shard", "shared_parent"]).withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "path"]
    return upper.select(*columns).unionByName(told.select(*columns)).unionByName(lower.where("shared_parent is null").select(*columns))


def id_digests(ends: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(path, digest)``: SHA-256 over the ids that end at a node, ascending and joined by commas.

    The ids are joined in many tasks, up to 65,536 at a time; only these texts of a node pass through one hash in turn.
    """
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ends.select("path", F.col(id_col).alias("id")).repartitionByRange(n, "path", "id").sortWithinPartitions("path", "id")
    row = F.monotonically_increasing_id()
    pieces = ranged.withColumn("piece", F.shiftright(row, PIECE_BITS)).groupBy("path", "piece").agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state, done = None, None, []
        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == path:
                    state.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, state.hexdigest()))
                path, state = own, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), (pa.binary(), pa.string()))], ["path", "digest"])
                done = []
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([state.hexdigest()])], ["path", "digest"])

    return pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids").mapInArrow(run, "path binary, digest string")
