"""Secrets in text: fixed patterns, and a small convolutional network for what the patterns don't know.

The patterns find assignments to credential names, cloud access keys and long hexadecimal runs; what they
find always counts. Every other key-like string is judged by a character network that sees the string
and the text around it. It is trained on labelled findings; its probabilities are calibrated on findings held out
of training, and the threshold is the highest one that still finds the wanted share of those.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "model")
BEFORE, WIDTH, AFTER, STEP = 32, 96, 16, 32
SPANS = "array<struct<kind: string, start: int, end: int, score: float>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind's number, end)`` of all pattern matches, leftmost and non-overlapping per kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Key-like strings that touch no pattern match."""
    out, k = [], 0
    taken = sorted((s, e) for s, _, e in taken)
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if not any(s < m.end() for s, _ in taken[k : k + 1]):
            out.append(m.span())
    return out


def _char_features() -> np.ndarray:
    """A row of features for each ASCII character, and one for all others."""
    marks = "_-=+/.:\"' "
    table = np.zeros((129, 26 + 4 + len(marks)), np.float32)
    for i in range(128):
        c = chr(i)
        if c.isalpha():
            table[i, ord(c.lower()) - 97] = 1
            table[i, 26] = c.isupper()
        elif c.isdigit():
            table[i, 27] = 1
        elif c in marks:
            table[i, 30 + marks.index(c)] = 1
        else:
            table[i, 28] = 1
    table[128, 29] = 1
    return table


CHARS = _char_features()


def begins(text: str, start: int, end: int) -> range:
    """Where the overlapping windows begin that cover the string and ``AFTER`` characters behind it.

    Any 64 characters of the string lie in one window.
    """
    last = min(len(text), end + AFTER)
    return range(start - BEFORE, max(start - BEFORE + 1, last - WIDTH + STEP), STEP)


def windows(text: str, spans: list[tuple[int, int]], at: list[int] | None = None) -> np.ndarray:
    """Features of a window for each string, from ``at`` on or else from shortly before the string: (strings, WIDTH, features)."""
    out = np.zeros((len(spans), WIDTH, CHARS.shape[1] + 1), np.float32)
    for i, (start, end) in enumerate(spans):
        begin = at[i] if at else start - BEFORE
        piece = text[max(0, begin) : begin + WIDTH]
        codes = np.minimum(np.frombuffer(piece.encode("utf-32-le", "replace"), "<u4"), 128)
        pad = max(0, -begin)
        out[i, pad : pad + len(codes), :-1] = CHARS[codes]
        out[i, max(0, start - begin) : min(WIDTH, end - begin), -1] = 1
    return out


def scores(text: str, spans: list[tuple[int, int]], net: CharNet) -> list[float]:
    """The highest probability among the windows of each string."""
    best = [0.0] * len(spans)
    parts = ((i, begin) for i, span in enumerate(spans) for begin in begins(text, *span))
    while some := list(islice(parts, 1024)):
        for (i, _), p in zip(some, net.probability(windows(text, [spans[i] for i, _ in some], [begin for _, begin in some])).tolist()):
            best[i] = max(best[i], p)
    return best


@dataclass
class CharNet:
    """Convolution over characters, largest response inside and outside of the string, one output."""

    kernel: np.ndarray  # (taps * features, filters)
    bias: np.ndarray
    out: np.ndarray  # (2 * filters,)
    out_bias: float
    scale: float = 1.0  # calibration of the output
    shift: float = 0.0
    threshold: float = 0.5
    taps: int = 5

    def _forward(self, x: np.ndarray):
        n = x.shape[1] - self.taps + 1
        cols = np.concatenate([x[:, i : i + n] for i in range(self.taps)], axis=2)
        act = np.maximum(cols @ self.kernel + self.bias, 0)
        inside = x[:, self.taps // 2 : self.taps // 2 + n, -1:] > 0
        both = np.stack([np.where(inside, act, -1), np.where(inside, -1, act)])
        best = both.argmax(axis=2)
        pooled = np.maximum(np.take_along_axis(both, best[:, :, None], axis=2)[:, :, 0], 0)
        hidden = np.concatenate(list(pooled), axis=1)
        return cols, best, hidden, hidden @ self.out + self.out_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        if not len(x):
            return np.zeros(0)
        z = np.concatenate([self._forward(x[i : i + 512])[3] for i in range(0, len(x), 512)])
        return 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, recall: float = 0.98, filters: int = 24, epochs: int = 12, seed: int = 7) -> CharNet:
    """Fit on three quarters of the labelled windows; calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(seed)
    held = rng.permutation(len(x)) % 4 == 0
    net = CharNet(
        rng.normal(0, 0.1, (5 * x.shape[2], filters)).astype(np.float32), np.zeros(filters, np.float32),
        rng.normal(0, 0.1, 2 * filters).astype(np.float32), 0.0,
    )
    state = {k: [0.0, 0.0] for k in ("kernel", "bias", "out", "out_bias")}
    fit_x, fit_y, step = x[~held], y[~held], 0
    for _ in range(epochs):
        order = rng.permutation(len(fit_x))
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            cols, best, hidden, z = net._forward(fit_x[rows])
            error = (1 / (1 + np.exp(-z)) - fit_y[rows]) / len(rows)
            back = np.outer(error, net.out) * (hidden > 0)
            kernel, bias = np.zeros_like(net.kernel), back[:, :filters].sum(0) + back[:, filters:].sum(0)
            for side in range(2):  # only the position with the largest response passes the error on
                picked = cols[np.arange(len(rows))[:, None], best[side]]
                kernel += np.einsum("nfd,nf->df", picked, back[:, side * filters : (side + 1) * filters])
            step += 1
            for name, g in (("kernel", kernel), ("bias", bias), ("out", hidden.T @ error), ("out_bias", error.sum())):
                m, v = state[name]
                m, v = state[name][:] = [0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g]
                setattr(net, name, getattr(net, name) - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
    net.kernel, net.bias, net.out = (a.astype(np.float32) for a in (net.kernel, net.bias, net.out))
    z, truth = np.concatenate([net._forward(x[held][i : i + 512])[3] for i in range(0, held.sum(), 512)]).astype(np.float64), y[held]
    for _ in range(25):  # two-parameter logistic fit with a small penalty
        p = 1 / (1 + np.exp(-np.clip(net.scale * z + net.shift, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([((p - truth) * z).sum() + 0.1 * (net.scale - 1), (p - truth).sum() + 0.1 * net.shift])
        hessian = np.array([[(w * z * z).sum() + 0.1, (w * z).sum()], [(w * z).sum(), w.sum() + 0.1]])
        net.scale, net.shift = (float(v) for v in np.array([net.scale, net.shift]) - np.linalg.solve(hessian, gradient))
    found = np.sort(net.probability(x[held])[truth > 0])
    net.threshold = float(found[int((1 - recall) * len(found))])
    return net


#: Ordinary words as long as a key.
LONG_WORDS = """internationalisation responsibilities incomprehensible misunderstandings telecommunications characteristically disproportionately
    counterproductive uncharacteristic electromagnetism interdisciplinary straightforwardness compartmentalize psychophysiological photosynthesizing
    arbeitsunfaehigkeitsbescheinigung geschwindigkeitsbegrenzung rechtsschutzversicherung wissenschaftlichen krankenversicherung bundesverfassungsgericht
    landwirtschaftliche verantwortungsbewusstsein wirtschaftswissenschaften selbstverstaendlichkeit aufmerksamkeitsdefizit anticonstitutionnellement
    particulierement professionnellement gouvernementales environnementales responsabilidades internacionalmente desafortunadamente extraordinariamente
    caracteristicas electrodomesticos precipitevolissimevolmente approssimativamente verantwoordelijkheid werkgelegenheidsbeleid thermodynamically
    acknowledgements crystallographic heterogeneousness institutionalized unconstitutionally transcontinental microarchitecture""".split()


def labelled_findings(n: int = 4000, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """``(text, start, end, label)``: key-like strings in made-up surroundings, half of them made-up secrets.

    No string here is a real credential: all are drawn at random.
    """
    rng = np.random.default_rng(seed)
    alphabets = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
                 "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                 "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "lower": "abcdefghijklmnopqrstuvwxyz"}
    syllables = "an be con der en fer gra hin in jo ka lo men no or per qua re st tion un ver wa ist ya zu".split()
    leads = ["Authorization: Bearer ", "pwd=", "client key ", "auth: ", "credentials ", "private_key = ", "access key is ", "login with ", "x-auth ", ""]

    def draw(chars: str, k: int) -> str:
        return "".join(chars[i] for i in rng.integers(0, len(chars), k))

    def word() -> str:
        return "".join(syllables[i] for i in rng.integers(0, len(syllables), rng.integers(1, 5)))

    def harmless() -> str:
        year, a, b = rng.integers(1990, 2030), rng.integers(1, 13), rng.integers(1, 29)
        return [
            lambda: f"{word()}-{word()}-{word()}-{year}", lambda: f"/{year}/{a:02}/{b:02}/{word()}-{word()}", lambda: f"{year}-{a:02}-{b:02}T{a:02}-{b:02}Z",
            lambda: f"{word()}_{word()}_v{a}_{b}_{word()}", lambda: f"{word()}{word()}{word()}{a}", lambda: f"{a}{word()}{word()}{word()}{word()}",
            lambda: f"ISBN-978-{a}-{b:05}-{year}-{a}", lambda: f"{word()}/{word()}/{word()}{b}/{word()}", lambda: f"DE{draw('0123456789', 20)}",
            lambda: f"{word().upper()}-{word().upper()}-{year}-{b:03}", lambda: LONG_WORDS[rng.integers(0, len(LONG_WORDS))],
            lambda: LONG_WORDS[rng.integers(0, len(LONG_WORDS))].capitalize(), lambda: f"{word()}{word()}{word()}{word()}{word()}",
            lambda: f"{word()}{word().capitalize()}{word().capitalize()}{word().capitalize()}", lambda: "-=_/+"[rng.integers(0, 5)] * int(rng.integers(16, 80)),
            lambda: draw("0123456789", int(rng.integers(16, 30))), lambda: f"{word()}-{word()}-{word()}-{word()}",
        ][rng.integers(0, 17)]()

    rows = []
    while len(rows) < n:
        label = len(rows) % 2
        before = " ".join(word() for _ in range(rng.integers(0, 8))) + " "
        if label:
            before += leads[rng.integers(0, len(leads))]
            string = draw(list(alphabets.values())[rng.integers(0, len(alphabets))], int(rng.integers(16, 65)))
        else:
            string = harmless()
        text = before + string + " " + " ".join(word() for _ in range(rng.integers(0, 8)))
        rows += [(text, len(before), len(before) + len(string), label)] if len(string) >= 16 else []
    return rows


def in_paths(rows: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """The findings, each at the end of a path of one to five harmless strings; positions are those of the finding."""
    harmless = [text[start:end] for text, start, end, label in rows if not label]
    out = []
    for i, (text, start, end, label) in enumerate(rows):
        path = "".join(harmless[(7 * i + k) % len(harmless)] + "/" for k in range(1 + i % 5))
        out.append((text[:start] + path + text[start:], start + len(path), end + len(path), label))
    return out


@functools.lru_cache(maxsize=4)
def default_network(recall: float = 0.98) -> CharNet:
    """The network trained on ``labelled_findings``, alone and in paths (some seconds, once per process).

    The threshold is set on further findings, searched for in their raw text: what is no candidate is not found.
    """
    x, y = [], []
    rows = labelled_findings()
    for text, start, end, label in rows + in_paths(rows[:2000]):
        for span in candidates(text, []):
            for begin in begins(text, *span):
                inside = min(end, begin + WIDTH) - max(start, begin)
                if not label or inside <= 0 or inside == end - start:  # no window with a part of a secret
                    x.append(windows(text, [span], [begin]))
                    y.append(label and inside > 0)
    net = train(np.concatenate(x), np.array(y, np.float32), recall)
    found = []
    fresh = labelled_findings(1600, seed=12)
    for text, start, end, label in fresh + in_paths(fresh[:800]):
        if label:
            spans = [(s, e) for s, e in candidates(text, []) if s < end and start < e]
            found.append(max(scores(text, spans, net), default=0.0))
    net.threshold = max(1e-6, float(np.sort(found)[int((1 - recall) * len(found))]))
    return net


def spans_of(text: str, net: CharNet) -> list[tuple[int, int, int, float]]:
    """``(start, kind's number, end, probability)`` in order; pattern matches have probability 1."""
    base = base_spans(text)
    rest = candidates(text, base)
    found = [(*b, 1.0) for b in base]
    found += [(s, 3, e, p) for (s, e), p in zip(rest, scores(text, rest, net)) if p >= net.threshold]
    return sorted(found)


def find_secrets(text: Column, net: CharNet | None = None) -> Column:
    """Spans of secrets in a text column, by start and kind: an array of (kind, start, end, score).

    Positions count code points, ``end`` excluded. A null or empty text has no spans.
    """
    net = net or default_network()

    @F.arrow_udf(SPANS)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float32())]))
        for batch in texts:
            yield pa.array([
                [{"kind": KINDS[k], "start": s, "end": e, "score": p} for s, k, e, p in spans_of(t.as_py() or "", net)] for t in batch
            ], kind)

    return run(text)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", net: CharNet | None = None) -> DataFrame:
    """``(id, spans)`` for every row; ids may be null or repeated, other columns are ignored."""
    return docs.select(F.col(id_col), find_secrets(F.col(text_col), net).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", net: CharNet | None = None) -> DataFrame:
    """All rows and columns, each secret in the text replaced by ``mark``; texts without one, nulls too, stay as they are."""
    net = net or default_network()

    @F.arrow_udf("string")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_without(t.as_py(), spans_of(t.as_py() or "", net), mark) for t in batch], pa.string())

    return docs.withColumn(text_col, run(F.col(text_col)))


def _without(text: str | None, spans: list[tuple[int, int, int, float]], mark: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]
