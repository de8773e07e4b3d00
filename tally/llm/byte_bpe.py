"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A text is split by the vocabulary's pattern. Pre-tokens that are tokens themselves are resolved by one look-up in
a minimal perfect hash over the vocabulary. The others are merged pair by pair: a heap holds the candidate
merges by rank, and the bytes are linked so that a merge only touches its neighbours.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.vocabularies import read_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 450_000


class PerfectHash:
    """Maps each of ``keys`` to its own place in a table of exactly as many entries (hash and displace)."""

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n, self.buckets = n, max(1, n // 3)
        hashes = [xxhash.xxh3_128_intdigest(k) for k in keys]
        grouped: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            grouped[(h & 0xFFFFFFFF) % self.buckets].append(i)
        self.shift, self.keys = array("q", bytes(8 * self.buckets)), [b""] * n
        self.place_of = array("q", [-1]) * n
        free = bytearray(b"\1") * n
        for bucket in sorted(range(self.buckets), key=lambda b: -len(grouped[b])):
            members = grouped[bucket]
            if len(members) < 2:
                break
            shift = 0
            while True:
                places = [self._place(hashes[i], shift) for i in members]
                if len(set(places)) == len(places) and all(free[p] for p in places):
                    break
                shift += 1
            self._settle(bucket, shift, members, places, keys, free)
        left = (p for p in range(n) if free[p])
        for bucket in range(self.buckets):  # a single key takes any free place, written as a negative number
            if len(grouped[bucket]) == 1:
                place = next(left)
                self._settle(bucket, -place - 1, grouped[bucket], [place], keys, free)

    def _place(self, h: int, shift: int) -> int:
        mixed = ((h >> 32 & 0xFFFFFFFF) ^ (shift * 2654435761 & 0xFFFFFFFF)) * ((h >> 64 & 0xFFFFFFFF) | 1)
        return (mixed >> 13 & 0xFFFFFFFF) % self.n

    def _settle(self, bucket, shift, members, places, keys, free) -> None:
        self.shift[bucket] = shift
        for i, p in zip(members, places):
            free[p], self.keys[p], self.place_of[i] = 0, keys[i], p

    def find(self, key: bytes) -> int:
        """The key's place, or -1 if it is none of the keys."""
        if not self.n:
            return -1
        h = xxhash.xxh3_128_intdigest(key)
        shift = self.shift[(h & 0xFFFFFFFF) % self.buckets]
        place = -shift - 1 if shift < 0 else self._place(h, shift)
        return place if self.keys[place] == key else -1


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}


class ByteBpe(dict):
    """Encoder; as a dict it keeps the ids (uint32) of chunks seen before, keyed without their leading space."""

    _CUT = re.compile(r"(?<=\S)(?= )")
    _SPACES = re.compile(r"\s ")

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ranks = _ranks(rank_file)
        tokens = list(self.ranks)
        self.hash = PerfectHash(tokens)
        self.ids = array("I", bytes(4 * len(tokens)))
        for i, t in enumerate(tokens):
            self.ids[self.hash.place_of[i]] = self.ranks[t]
        self.split = regex.compile(pattern).findall

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            found = self._piece((" " + chunk).encode())
        elif chunk[-1:] in (".", ",") and chunk[:-1].isalpha():
            found = self[chunk[:-1]] + self._piece(chunk[-1:].encode())
        else:
            found = self._chunk(" " + chunk)
        self[chunk] = found
        return found

    def _piece(self, piece: bytes) -> bytes:
        place = self.hash.find(piece)
        return array("I", [self.ids[place]] if place >= 0 else self.merge(piece)).tobytes()

    def _chunk(self, text: str) -> bytes:
        return b"".join(self._piece(part.encode("utf-8", "replace")) for part in self.split(text))

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbouring pair of lowest rank, leftmost first, until none is in the vocabulary."""
        rank, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged into another
        start = list(range(-1, n))  # where the part that ends here starts
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle], start[stop] = stop, 0, i
            if stop < n and (r := rank(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[start[i] : stop])) is not None:
                heapq.heappush(heap, (r, start[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian uint32."""
        if len(self) > CACHED_CHUNKS:
            for _ in range(len(self) // 2):  # the latest first: frequent chunks came early
                self.popitem()
        if not text:
            return b""
        # A space after a non-space always starts a pre-token, so the text can be cut there.
        if self._SPACES.search(text):
            first, *rest = self._CUT.split(text)
            rest = [r[1:] for r in rest]
        else:
            first, *rest = text.split(" ")
        return self._chunk(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


@functools.lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {r: t for t, r in _ranks(rank_file).items()}


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``(id, ids)`` for every row: the whole text as an array of token ids, without special tokens.

    Null and empty texts give an empty array. Ids may be null or repeated; other columns are ignored.
    """
    ranks = read_bytes(rank_file)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = [codec.encode(t.as_py()) for t in batch.column(1)]
                ends = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return slim.mapInArrow(run, f"id {slim.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""
    ranks = read_bytes(rank_file)

    @F.arrow_udf("binary")
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _tokens(ranks).__getitem__
        for batch in arrays:
            flat, ends = batch.values.to_numpy(), batch.offsets.to_pylist()
            known = batch.is_valid().to_pylist()
            yield pa.array([b"".join(map(token, flat[a:b].tolist())) if ok else None for a, b, ok in zip(ends, ends[1:], known)], pa.binary())

    return run(ids)
