"""Language identification with interpolated Kneser-Ney character models.

A model per language is learnt from a bounded sample of labelled texts. The n-grams of all languages are kept
as sorted arrays of hashes, each with its probability in every language, so one binary search serves
all of them. A text gets the language with the lowest cross-entropy per character. How sure that is,
and when a text is unlike every language, is calibrated on labelled texts held out of the counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
ROWS_PER_LANGUAGE = 600
LANGUAGES = 200
UNKNOWN = "und"
_PRIME = np.uint64(1_000_003)


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() if not 0xD800 <= i < 0xE000 else False for i in range(0x110000)])


def characters(text: str) -> np.ndarray:
    """Lower-case letters of a text, each run of anything else as one space; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.zeros(0, np.uint64)
    codes = np.where(is_letter, codes, 32)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    return np.concatenate(([32], codes[keep], [32] if is_letter[-1] else [])).astype(np.uint64)


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` characters from each position on."""
    h = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n):
        h = h * _PRIME + codes[i : i + len(h)] + np.uint64(1)
    return h


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _kneser_ney(codes: np.ndarray, order: int) -> list[dict]:
    """Per order the n-gram hashes with discounted probability, and the contexts with the weight of the lower order."""
    tables, previous = [], None
    for n in range(1, order + 1):
        hashes = grams(codes, n)
        keys, first = np.unique(hashes, return_index=True)
        if n == order:
            count = np.unique(hashes, return_counts=True)[1].astype(np.float64)
        else:  # lower orders count in how many different contexts an n-gram ends
            longer = np.unique(grams(codes, n + 1), return_index=True)[1]
            at, _ = _find(keys, hashes[longer + 1])
            count = np.maximum(np.bincount(at, minlength=len(keys)), 1).astype(np.float64)
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
        context = grams(codes, n - 1)[first] if n > 1 else np.zeros(len(keys), np.uint64)
        suffix = grams(codes, n - 1)[first + 1] if n > 1 else context
        contexts, of = np.unique(context, return_inverse=True)
        total = np.bincount(of, count)
        weight = discount * np.bincount(of) / total
        tables.append({"keys": keys, "context": context, "suffix": suffix, "own": (count - discount) / total[of], "contexts": contexts, "weight": weight})
    return tables


@dataclass
class LanguageModel:
    """``levels``: per order sorted n-gram hashes and log probabilities (n-grams, languages), sorted context hashes and log weights."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    floor: float  # log probability of a character never seen
    limits: np.ndarray  # highest cross-entropy that still counts as the language
    sharpness: float = 1.0

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character in every language."""
        order, total, count = len(self.levels), np.zeros(len(self.languages)), 0
        for at in range(0, max(1, len(codes) - order + 1), 1 << 18):
            part = codes[at : at + (1 << 18) + order - 1]
            n = min(order, len(part))
            where = np.arange(len(part) - n + 1)
            count += len(where)
            while len(where):
                if n == 0:
                    total += len(where) * self.floor
                    break
                keys, logs, contexts, weights = self.levels[n - 1]
                # Shorter n-grams end at the same character.
                begin = where + min(order, len(part)) - n
                found, hit = _find(keys, grams(part, n)[begin])
                total += logs[found[hit]].sum(axis=0, dtype=np.float64)
                where = where[~hit]
                if len(where):
                    context = grams(part, n - 1)[where + min(order, len(part)) - n] if n > 1 else np.zeros(len(where), np.uint64)
                    k, known = _find(contexts, context)
                    total += weights[k[known]].sum(axis=0, dtype=np.float64)
                n -= 1
        return -total / max(1, count)

    def judge(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, probability, cross-entropy, and whether the text is like that language at all."""
        codes = characters(text or "")
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0, None, False
        entropy = self.cross_entropy(codes)
        best = int(entropy.argmin())
        sure = 1 / np.exp(-self.sharpness * np.sqrt(len(codes)) * (entropy - entropy[best])).sum()
        return self.languages[best], float(sure), float(entropy[best]), bool(entropy[best] <= self.limits[best])


def fit(texts: dict[str, list[str]], order: int = ORDER, rejected: float = 0.002) -> LanguageModel:
    """Learn from texts by language; every fifth is held out to calibrate. ``rejected``: share of true texts that may be refused."""
    names = sorted(k for k, v in texts.items() if any(len(characters(t)) > order for t in v))
    coded = {k: [c for t in texts[k] if len(c := characters(t)) > order] for k in names}
    parts = {k: [c for i, c in enumerate(v) if i % 5 or len(v) < 5] for k, v in coded.items()}
    models = [_kneser_ney(np.concatenate(parts[k]), order) for k in names]
    alphabet = len(np.unique(np.concatenate([m[0]["keys"] for m in models]))) + 1 if models else 1
    levels, lower = [], None
    for n in range(order if models else 0):
        of = [m[n] for m in models]
        keys, first = np.unique(np.concatenate([t["keys"] for t in of]), return_index=True)
        context, suffix = (np.concatenate([t[f] for t in of])[first] for f in ("context", "suffix"))
        contexts = np.unique(np.concatenate([t["contexts"] for t in of]))
        weights = np.ones((len(contexts), len(names)))
        p = np.zeros((len(keys), len(names)))
        for k, t in enumerate(of):
            weights[np.searchsorted(contexts, t["contexts"]), k] = t["weight"]
            p[np.searchsorted(keys, t["keys"]), k] = t["own"]
        below = np.exp(lower[1][np.searchsorted(lower[0], suffix)]) if lower else np.full((len(keys), 1), 1 / alphabet)
        p += weights[np.searchsorted(contexts, context)] * below
        lower = (keys, np.log(p))
        levels.append((keys, np.log(p).astype(np.float32), contexts, np.log(weights).astype(np.float32)))
    model = LanguageModel(names, levels, -float(np.log(alphabet)), np.full(len(names), np.inf))
    held = [(k, model.cross_entropy(c), len(c)) for k, name in enumerate(names) for c in coded[name][::5]]
    if held:
        for k in range(len(names)):
            own = [e[k] for j, e, _ in held if j == k]
            model.limits[k] = np.quantile(own, 1 - rejected) + 3 * np.std(own) if own else np.inf

        def loss(s: float) -> float:
            return sum(np.log(np.exp(-s * np.sqrt(n) * (e - e[k])).sum()) for k, e, n in held) + 0.01 * s

        model.sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    return model


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = ROWS_PER_LANGUAGE, languages: int = LANGUAGES) -> LanguageModel:
    """Fit on about ``rows`` whole texts of each of the ``languages`` that most texts have, chosen by a hash of the text.

    The bounds keep what reaches Spark's driver small at any input size. Rows without text or language are left out.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, rows / n))) for k, n in sizes.items()], F.lit(0.0))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")
    texts: dict[str, list[str]] = {}
    for r in picked.distinct().orderBy("lang", "text").collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    return fit(texts)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted`` for a text column.

    A null text or one without letters is ``und`` with score 0. ``accepted`` is false where even the best
    language fits worse than the texts it was calibrated on.
    """

    @F.arrow_udf("struct<language: string, score: double, cross_entropy: double, accepted: boolean>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, kinds = ["language", "score", "cross_entropy", "accepted"], [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
        for batch in texts:
            rows = [model.judge(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return run(text)
