"""Quality rules: repetition measures of a text and how a public tokenizer breaks it up.

Running text costs a subword tokenizer a typical number of characters per token, few fallbacks to single
bytes, and a varied set of tokens. Symbol soup, markup remains, shouted or repeated words leave these
bands. The bands are given per script, since vocabularies serve scripts differently. Token entropy is also held
against that of the other texts: one far below what is usual for its script and length is rejected.
"""

from __future__ import annotations

import functools
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tally.llm.vocabularies import read_bytes
from tally.session import job_dir

SYMBOLS = b"#*$%&|<>"
CACHED_WORDS = 500_000
#: Least share of the entropy that a text would have if all its tokens differed.
LEAST_SPREAD = 0.57
#: Token entropy may lie this many standard deviations below the median of texts of the same script and length.
DEVIATIONS = 3.5
#: That deviation is taken as this many bits at least, lest many copies of one text make others look unusual.
LEAST_DEVIATION = 0.12
#: Different texts of one script and length from which on their median counts.
LEAST_TEXTS = 50
#: Least share of Latin letters with Vietnamese marks in Vietnamese; its short syllables take more tokens.
MARKED = 0.05


@dataclass(frozen=True)
class Band:
    """What running text keeps to: characters per token, share of byte-fallback tokens, bits of token entropy.

    A short text can't reach the entropy of a long one: ``LEAST_SPREAD`` of what its number of tokens allows is enough.
    """

    least_chars: float
    most_chars: float
    most_fallback: float
    least_entropy: float


#: Script: first code points of its letters' ranges, each up to the next entry; other letters count as "other".
SCRIPTS = {0x41: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "other", 0x590: "hebrew", 0x600: "arabic", 0x780: "other",
           0x900: "indic", 0xE00: "other", 0x1E00: "latin", 0x1EA0: "vietnamese", 0x1F00: "greek", 0x2000: "none", 0x2E80: "cjk", 0xA000: "other",
           0xAC00: "cjk", 0xD7B0: "other", 0xF900: "cjk", 0xFB00: "other", 0x20000: "cjk"}
BANDS = {
    "latin": Band(1.25, 8.0, 0.20, 5.3),
    "vietnamese": Band(0.95, 8.0, 0.25, 5.3),
    "greek": Band(0.8, 6.0, 0.20, 4.0),
    "cyrillic": Band(1.1, 7.0, 0.10, 5.0),
    "hebrew": Band(0.6, 6.0, 0.30, 3.8),
    "arabic": Band(0.5, 6.0, 0.40, 3.8),
    "indic": Band(0.25, 6.0, 0.97, 3.1),
    "cjk": Band(0.3, 3.0, 0.80, 4.5),
    "none": Band(1.0, 8.0, 0.10, 5.0),
    "other": Band(0.2, 8.0, 0.97, 3.1),
}


class WordPieces(dict):
    """A running number for each word; by that number its pieces and, in ``facts``, what is summed over a text."""

    #: Characters, tokens, byte-fallback tokens, and letters of each script.
    FACTS = ("chars", "tokens", "fallback", *dict.fromkeys(SCRIPTS.values()))

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.fallback = {i for i in range(self.processor.vocab_size()) if self.processor.is_byte(i)}
        self.pieces: list[bytes] = []
        self.facts = np.zeros((1 << 16, len(self.FACTS)), np.int32)

    def __missing__(self, word: bytes) -> int:
        text, number = word.decode("utf-8", "replace"), len(self)
        ids = self.processor.encode(text)
        if number == len(self.facts):
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)])
        row = self.facts[number]
        if word.isalpha():
            row[:4] = len(text), len(ids), 0, len(text)
        else:
            row[:] = (len(text), len(ids), 0 if self.fallback.isdisjoint(ids) else sum(i in self.fallback for i in ids), *letters_by_script(text))
        self.pieces.append(array("i", ids).tobytes())
        self[word] = number
        return number

    def make_room(self) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
            self.facts[:] = 0


@functools.lru_cache(maxsize=1)
def _word_pieces(model: bytes) -> WordPieces:
    return WordPieces(model)


def repeated_window_words(words: np.ndarray, width: int = 3) -> int:
    """How many words (as numbers) lie in a window of ``width`` words that occurs twice or more, the first included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    window = words[:n].astype(np.int64)
    base = int(words.max()) + 1
    for i in range(1, width):
        if int(window.max()) + 1 > (1 << 62) // base:
            window = np.unique(window, return_inverse=True)[1].astype(np.int64)
        window = window * base + words[i : i + n]
    ordered = np.sort(window)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.unique(again)
    at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice[at] == window)
    edges[starts] += 1  # window starts are distinct
    edges[starts + width] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def letters_by_script(text: str) -> list[int]:
    """Letters of each script in the order of ``SCRIPTS``; from U+00C0 on, every character of a script's range counts."""
    count = dict.fromkeys(SCRIPTS.values(), 0)
    starts = list(SCRIPTS)
    for c in text:
        if c.isascii():
            count["latin"] += c.isalpha()
        elif c >= "\xc0":
            count[SCRIPTS[starts[bisect_right(starts, ord(c)) - 1]]] += 1
    return list(count.values())


def measure(text: bytes | None, vocabulary: WordPieces) -> tuple:
    """All measures of one text, in the order of ``MEASURES``."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    tokens = np.frombuffer(b"".join(map(vocabulary.pieces.__getitem__, numbers.tolist())), "<i4")
    counts = np.bincount(tokens)
    share = counts[counts > 0] / max(1, len(tokens))
    chars, _, fallback, *letters = vocabulary.facts[numbers].sum(axis=0, dtype=np.int64).tolist()
    by_script = {k: n for k, n in zip(WordPieces.FACTS[3:], letters) if n and k != "none"}
    marked = by_script.pop("vietnamese", 0)
    if marked:
        by_script["latin"] = by_script.get("latin", 0) + marked
    script = max(by_script, key=by_script.get, default="none")
    if script == "latin" and marked >= MARKED * by_script["latin"]:
        script = "vietnamese"
    return (
        len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(numbers),
        script, chars / max(1, len(tokens)), fallback / max(1, len(tokens)), float(-(share * np.log2(share)).sum()) + 0.0,
    )


MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint",
            "script": "string", "chars_per_token": "double", "byte_fallback": "double", "token_entropy": "double"}


def _base_failed() -> Column:
    return (F.col("_m.n_words") < 50) | (100 * F.col("_m.n_repeat_words") > 50 * F.col("_m.n_words"))


def _inside(bands: dict[str, Band]) -> Column:
    most_entropy = F.log2(F.try_divide("_m.word_chars", "_m.chars_per_token"))  # of that many tokens
    inside = F.lit(False)
    for script, b in bands.items():
        own = F.col("_m.script") == script
        if script == "other":
            own |= ~F.col("_m.script").isin(list(bands))
        inside |= (
            own & F.col("_m.chars_per_token").between(b.least_chars, b.most_chars)
            & (F.col("_m.byte_fallback") <= b.most_fallback) & (F.col("_m.token_entropy") >= F.least(F.lit(b.least_entropy), LEAST_SPREAD * most_entropy))
        )
    return inside


def usual_entropy(measured: DataFrame) -> DataFrame:
    """``(script, length, least)``: the least usual token entropy by script and length, from all texts whose base holds.

    ``length`` counts half powers of two of the number of tokens, so the result has few rows at any input size.
    The deviation is that of the upper half, where poor texts are not; equal texts count once.
    """
    texts = measured.where(~_base_failed()).select("_m.script", _length().alias("length"), "_m.word_chars", "_m.chars_per_token", "_m.token_entropy").distinct()
    found = texts.groupBy("script", "length").agg(F.percentile_approx("token_entropy", [0.5, 0.75]).alias("q"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    deviation = F.greatest((F.get("q", 1) - F.get("q", 0)) / 0.6745, F.lit(LEAST_DEVIATION))
    return found.select("script", "length", (F.get("q", 0) - DEVIATIONS * deviation).alias("least"))


def _length() -> Column:
    return F.floor(2 * F.log2(F.try_divide("_m.word_chars", "_m.chars_per_token")))


def _judged(measured: DataFrame, bands: dict[str, Band]) -> DataFrame:
    """``measured`` with ``_failed`` and ``_kept``; stored first, since all measures must be known before the first verdict."""
    spark = measured.sparkSession
    stored = job_dir(spark, "quality")
    measured.write.parquet(stored)
    measured = spark.read.schema(measured.schema).parquet(stored)
    usual = F.broadcast(usual_entropy(measured))
    judged = measured.join(usual, (usual["script"] == F.col("_m.script")) & (usual["length"] == _length()), "left")
    kept = ~_base_failed() & _inside(bands) & F.coalesce(F.col("_m.token_entropy") >= usual["least"], F.lit(True))
    return judged.select(*measured.columns, _base_failed().alias("_failed"), kept.alias("_kept"))


def with_measures(docs: DataFrame, piece_model: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, plus a struct ``_m`` of measures."""
    model = read_bytes(piece_model)
    kind = pa.struct([(k, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[v]) for k, v in MEASURES.items()])

    @F.arrow_udf(f"struct<{', '.join(f'{k}: {v}' for k, v in MEASURES.items())}>")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _word_pieces(model)
        for batch in texts:
            rows = []
            for text in batch:
                vocabulary.make_room()
                rows.append(measure(text.as_py(), vocabulary))
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)] if rows else [pa.array([], f.type) for f in kind], fields=list(kind))

    return docs.withColumn("_m", measured(F.col(text_col).cast("binary")))


def quality_report(docs: DataFrame, piece_model: str, id_col: str = "doc_id", text_col: str = "text", bands: dict[str, Band] = BANDS) -> DataFrame:
    """For every row its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in three-word windows that occur
    twice or more. ``kept``: the base holds and all token measures lie in the band of the text's main script,
    or in that of "other" if the script has none, and its token entropy isn't unusually low among all rows.
    Null and empty texts have no words and fail. Ids may be null or repeated; other columns are ignored.
    ``piece_model`` is a SentencePiece file with byte fallback.
    """
    measured = with_measures(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), piece_model, "_text")
    return _judged(measured, bands).select(F.col("_id").alias(id_col), "_m.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good(docs: DataFrame, piece_model: str, text_col: str = "text", bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows that ``quality_report`` would keep, all columns unchanged."""
    rows = docs.select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("_row"), F.col(text_col).alias("_text"))
    kept = _judged(with_measures(rows, piece_model, "_text").drop("_text"), bands).where("_kept")
    return kept.select(*[F.col(f"_row.c{i}").alias(c) for i, c in enumerate(docs.columns)])
