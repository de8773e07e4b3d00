"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints within ``k`` bits of each other agree fully in at least one of ``k + 1`` bit
blocks. So each fingerprint is rotated ``k + 1`` times to bring every block to the front, and rows
that share a rotation and its leading block meet in one task. There the sorted values are a binary
trie, and the trie is joined with itself: pairs of nodes are followed down together, the bits in which
they differ are added up, and a pair is dropped as soon as it exceeds the budget.

A task reports each fingerprint once, with the smallest fingerprint it is linked to, never all pairs;
``components`` joins these links over all tasks. A leading block that very many fingerprints share is cut
into chunks, and every two chunks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.spread import join_spread

BITS = 64
CHUNK_ROWS = 50_000
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 for a text without words.

    Words are separated by ASCII white space. A shingle is ``shingle_words`` words joined by a space (the
    whole sequence if there are fewer), hashed with XXH64 and seed 42. Repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1]
    slices = map(joined.__getitem__, map(slice, starts.tolist(), ends[shingle_words - 1 :].tolist()))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in slices), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(id, fp)`` for every row, ``fp`` the fingerprint as a signed 64-bit number."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    return slim.mapInArrow(run, f"id {slim.schema['id'].dataType.simpleString()}, fp bigint")


def block_bounds(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the ``max_bits + 1`` blocks, from the highest bit down."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


class _Links:
    """Smallest linked row of every row, kept while pairs arrive."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def trie_self_join(values: np.ndarray, groups: np.ndarray, side: np.ndarray | None, depth: int, max_bits: int) -> np.ndarray:
    """For each value the index of the smallest one it is linked to, through any chain of links.

    ``values`` are unsigned and sorted within each of the ``groups`` (consecutive equal numbers), whose members share
    their first ``depth`` bits. With ``side`` (0 or 1 per row), only pairs across the two sides are looked for.
    """
    n = len(values)
    links = _Links(n)
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if n else np.zeros(0, np.int64)
    last = np.concatenate((first[1:], [n])) if n else first
    # A node pair: two ranges of sorted rows, the bits compared so far, and the differing ones among them.
    stack = [(depth, first, last, first, last, np.zeros(len(first), np.int8))]
    while stack:
        at, lo1, hi1, lo2, hi2, differ = stack.pop()
        if len(lo1) > PAIRS_AT_ONCE:
            half = len(lo1) // 2
            stack += [(at, *(x[:half] for x in (lo1, hi1, lo2, hi2, differ))), (at, *(x[half:] for x in (lo1, hi1, lo2, hi2, differ)))]
            continue
        few = (hi1 - lo1) * (hi2 - lo2) <= 64
        if at == BITS:
            few[:] = True
        if few.any():
            _compare(values, side, lo1[few], hi1[few], lo2[few], hi2[few], max_bits, links)
        lo1, hi1, lo2, hi2, differ = (x[~few] for x in (lo1, hi1, lo2, hi2, differ))
        if not len(lo1):
            continue
        own = lo1 == lo2
        mid1, mid2 = _split(values, lo1, hi1, at), _split(values, lo2, hi2, at)
        parts = [  # the same child on both sides costs nothing; different children use up one bit of the budget
            (lo1, mid1, lo2, mid2, differ, None), (mid1, hi1, mid2, hi2, differ, None),
            (lo1, mid1, mid2, hi2, differ + 1, None), (mid1, hi1, lo2, mid2, differ + 1, own),
        ]
        kept = []
        for a, b, c, d, spent, twice in parts:
            ok = (b > a) & (d > c) & (spent <= max_bits)
            if twice is not None:
                ok &= ~twice
            kept.append([x[ok] for x in (a, b, c, d, spent)])
        stack.append((at + 1, *(np.concatenate(x) for x in zip(*kept))))
    return links.root


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where in each sorted range the rows with ``bit`` (0 is the highest) set begin: a binary search for all ranges at once."""
    lo, hi, shift = lo.copy(), hi.copy(), np.uint64(BITS - 1 - bit)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = ((values[np.minimum(mid, len(values) - 1)] >> shift) & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _compare(values, side, lo1, hi1, lo2, hi2, max_bits: int, links: _Links) -> None:
    """Compare all rows of the small (or, at full depth, equal) ranges bit by bit."""
    width = hi2 - lo2
    sizes = (hi1 - lo1) * width
    begin = 0
    while begin < len(sizes):  # so many ranges at a time that their pairs fit
        end = begin + max(1, int(np.searchsorted(np.cumsum(sizes[begin:]), 4 * PAIRS_AT_ONCE, "right")))
        size = sizes[begin:end]
        of = np.repeat(np.arange(begin, end), size)
        k = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        a, b = lo1[of] + k // width[of], lo2[of] + k % width[of]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        if side is not None:
            near &= side[a] != side[b]
        links.add(a[near], b[near])
        begin = end


def near_links(distinct: DataFrame, max_bits: int = 4, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links ``(a, b)`` whose chains join exactly the distinct fingerprints ``fp`` within ``max_bits`` bits of each other."""
    blocks = block_bounds(max_bits)
    turned = distinct.select("fp", F.explode(F.array(*[F.lit(i) for i in range(len(blocks))])).alias("block"))
    lead = F.coalesce(*[
        F.when(F.col("block") == i, F.shiftrightunsigned(F.shiftleft("fp", start), BITS - width)) for i, (start, width) in enumerate(blocks)
    ])
    turned = turned.withColumn("lead", lead)
    # Where a block value is shared by more than chunk_rows fingerprints, these are dealt to chunks that meet two at a time.
    crowded = turned.groupBy("block", "lead").count().where(F.col("count") > chunk_rows).select(
        "block", "lead", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks")
    )
    turned = turned.join(crowded, ["block", "lead"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), "chunks").cast("int")
    units = turned.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    units = units.select(
        "fp", "block", "lead", F.least("own", "other").alias("c1"), F.greatest("own", "other").alias("c2"),
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )
    order = F.coalesce(*[F.when(F.col("block") == i, F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s)) if s else F.col("fp")) for i, (s, _) in enumerate(blocks)])
    key = ["block", "lead", "c1", "c2"]
    ready = units.withColumn("turned", order).repartition(*key).sortWithinPartitions(*key, "turned")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fp, group, side, value, depth in _whole_groups(batches, key, blocks):
            # Signed order puts the values with the highest bit set first; sort each group as unsigned numbers.
            by = np.lexsort((value, group))
            fp, group, side, value = fp[by], group[by], side[by], value[by]
            for d in np.unique(depth):
                for two in (False, True):
                    part = (depth[by] == d) & ((side >= 0) == two)
                    if part.any():
                        root = trie_self_join(value[part], group[part], side[part] if two else None, int(d), max_bits)
                        linked = root != np.arange(len(root))
                        yield pa.RecordBatch.from_arrays([pa.array(fp[part][root[linked]]), pa.array(fp[part][linked])], ["a", "b"])

    return ready.select(*key, "side", "fp", "turned").mapInArrow(run, "a bigint, b bigint")


def _whole_groups(batches, key: list[str], blocks, rows: int = 4 * CHUNK_ROWS):
    """Gather sorted batches and hand on whole groups, about ``rows`` rows at a time."""
    depths = np.array([w for _, w in blocks])
    held: list[np.ndarray] = []

    def arrays(batch):
        return np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(len(key) + 3)])

    def out(a):
        new = np.concatenate(([0], np.cumsum((a[: len(key), 1:] != a[: len(key), :-1]).any(axis=0))))
        return a[-2], new, a[-3], a[-1].view(np.uint64), depths[a[0]]

    size = 0
    for batch in batches:
        if batch.num_rows:
            held.append(arrays(batch))
            size += batch.num_rows
        if size >= rows:
            a = np.concatenate(held, axis=1)
            same = (a[: len(key)] == a[: len(key), -1:]).all(axis=0)
            cut = int(np.argmax(same))  # the last group may go on in the next batch
            if cut:
                yield out(np.ascontiguousarray(a[:, :cut]))
            held, size = [a[:, cut:]], a.shape[1] - cut
    if size:
        yield out(np.ascontiguousarray(np.concatenate(held, axis=1)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """For every row ``(id, fingerprint, component_id)``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the smallest id that can be
    reached over fingerprints that differ in ``max_bits`` bits or fewer, the row's own id included; a null
    id is never the smallest unless all are null. Texts without words, null or empty ones too, share the
    fingerprint zero and are linked like any other. Repeated rows get equal results; no rows give none.
    """
    if not 0 <= max_bits < BITS:
        raise ValueError("max_bits must be from 0 to 63")
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")).checkpoint()
    labels = connected_components(near_links(distinct.drop("rows"), max_bits))
    named = distinct.join(labels.withColumnsRenamed({"node": "fp", "component": "root"}), "fp")
    smallest = named.groupBy("root").agg(F.min("id").alias("linked_id"))
    # Most fingerprints have no link; only those with one, or with several rows, need a lookup.
    found = distinct.join(named.join(smallest, "root").select("fp", "linked_id"), "fp", "left").select(
        "fp", "rows", F.when(F.col("linked_id").isNull(), F.col("id")).otherwise(F.col("linked_id")).alias("component_id")
    ).checkpoint()
    return join_spread(prints, found, ["fp"], "rows", by="id").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, all columns unchanged.

    Rows that share an id count as one document: they stay or go together. Rows without an id stay.
    """
    groups = near_duplicates(docs.select(id_col, text_col), id_col, text_col, shingle_words, max_bits)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
