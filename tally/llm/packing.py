"""Packing of tokenised documents into sequences of equal length with little padding.

Every document becomes token ids plus an end id, cut into full sequences and one shorter rest. The rests are
dealt at random to tasks, which pack one bounded group after another: first-fit decreasing, with a tournament
tree over the free space of the group's sequences. Then the emptiest sequences are taken apart and
poured into the gaps of the others, so a group leaves one open sequence at most. That one is cut at
powers of two, since sequences of such lengths can form batches of their own without padding.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.vocabularies import read_bytes

GROUP_PIECES = 4096
LEAST_FRAGMENT = 16
CACHED_WORDS = 600_000


class WordIds(dict):
    """Token ids (little-endian uint32) of each run of non-space bytes, filled on first use.

    For tokenizers that drop white space, so a text's ids are those of its words in a row. Words of Latin letters
    are split and lower-cased here and given to the model alone, all others to the whole tokenizer.
    """

    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Bytes are written as printable characters: those that print stand for themselves, the rest follow from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.written = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            found = self._ids(word.decode())
        elif word[-1:] in (b".", b",") and word[:-1].isalpha():
            found = self[word[:-1]] + self._ids(word[-1:].decode())
        else:
            text = word.decode("utf-8", "replace")
            if max(text) < "\u0180" and "<" not in text and "\x85" not in text and "\xa0" not in text and "\u0130" not in text:
                found = b"".join(self._ids(part.encode().decode("latin-1").translate(self.written)) for part in self._PARTS.findall(text.lower()))
            else:
                found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def _ids(self, part: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = text or b""
        # Case is dropped anyway; only the names of special tokens are told apart by it.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@functools.lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


class Tournament:
    """Free space of ``n`` bins; finds the first bin with room by going down a tree of maxima."""

    def __init__(self, n: int, space: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [space] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it; the bin's number."""
        most, node = self.most, 1
        if most[1] < size:
            raise ValueError("no bin has room")
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        place = node - self.leaves
        most[node] -= size
        while node > 1:
            node >>= 1
            a, b = most[2 * node], most[2 * node + 1]
            best = a if a > b else b
            if most[node] == best:
                break
            most[node] = best
        return place


def pack(sizes: list[int], length: int, least: int = LEAST_FRAGMENT) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(piece, start in it, tokens)``; every token of every piece lies in exactly one.

    Pieces are placed whole, the longest first. Only those of the emptiest sequences are cut, to fill gaps of
    ``least`` tokens or more, and the last open sequence, at powers of two.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    tree, bins = Tournament(len(sizes), length), {}
    for i in order:
        if sizes[i]:
            bins.setdefault(tree.take(sizes[i]), []).append((i, 0, sizes[i]))
    packed = sorted(bins.values(), key=lambda b: -sum(p[2] for p in b))
    room = [length - sum(p[2] for p in b) for b in packed]
    into, loose = 0, []
    while into < len(packed):
        if room[into] < least:
            into += 1
            continue
        if not loose:
            if into == len(packed) - 1:
                break
            loose = packed.pop()
            room.pop()
            continue
        piece, start, size = loose.pop()
        part = min(size, room[into])
        packed[into].append((piece, start, part))
        room[into] -= part
        if part < size:
            loose.append((piece, start + part, size - part))
    if loose:  # every other sequence is full
        packed.append(loose)
        room.append(length - sum(p[2] for p in loose))
    done = []
    for b, free in zip(packed, room):
        done += _powers_of_two(b, length - free) if free >= least else [b]
    return done


def _powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    out, queue = [], pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        if left := total & (1 << bit):
            out.append([])
            while left:
                piece, start, size = queue.pop()
                part = min(size, left)
                out[-1].append((piece, start, part))
                left -= part
                if part < size:
                    queue.append((piece, start + part, size - part))
    return out


def pack_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
    length: int = 2048, end_id: int = 1, group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    Columns: the id, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens`` (the end id included), ``sequence_id`` and ``offset`` (place in the sequence, without gaps).
    ``tokenizer_json`` is the file of a tokenizer that drops white space. A null or empty text is a document of
    the end id alone. Repeated rows and null ids are packed like any other; other columns are ignored.
    """
    definition = read_bytes(tokenizer_json).decode()
    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    names = ["id", "start", "doc_tokens", "ids"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, start, total, ids, held = [], [], [], [], 0
            for i, text in enumerate(batch.column(1)):
                own = words.encode(text.as_py()) + end
                for at in range(0, len(own), 4 * length):
                    rows.append(i), start.append(at // 4), total.append(len(own) // 4), ids.append(own[at : at + 4 * length])
                held += len(own)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(start), pa.array(total), pa.array(ids, pa.binary())], names)
                    rows, start, total, ids, held = [], [], [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(start), pa.array(total), pa.array(ids, pa.binary())], names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def sequences(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal number
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table.column("ids").to_pylist()
            rows = []
            for b in pack([len(x) // 4 for x in ids], length):
                at = 0
                for piece, start, size in b:
                    rows.append((piece, start, size, number, at))
                    at += size
                number += 1
            piece, start, size, sequence, offset = map(np.array, zip(*rows))
            taken = table.take(pa.array(piece))
            parts = [ids[p][4 * s : 4 * (s + n)] for p, s, n in zip(piece, start, size)]
            return pa.RecordBatch.from_arrays([
                taken.column("id").combine_chunks(), pa.array(taken.column("start").to_numpy() + start), pa.array(size),
                pa.array(parts, pa.binary()), taken.column("doc_tokens").combine_chunks(), pa.array(sequence), pa.array(offset),
            ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, group_pieces - rows), batch.slice(group_pieces - rows)
                held.append(part)
                rows += part.num_rows
                if rows == group_pieces:
                    yield sequences(held)
                    held, rows = [], 0
        if held:
            yield sequences(held)

    pieces = slim.mapInArrow(tokenise, f"id {id_type}, start bigint, doc_tokens bigint, ids binary")
    dealt = pieces.withColumn("deal", F.xxhash64("id", "start", "ids"))  # by content, so a repeated task deals alike
    packed = dealt.repartition("deal").sortWithinPartitions("deal", "id", "start").drop("deal").mapInArrow(
        fill, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", id_col)
