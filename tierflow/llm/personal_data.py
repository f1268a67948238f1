"""Find personal data in text: fixed patterns plus a character-level BiLSTM with CRF transitions."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tierflow.llm import crf
from tierflow.llm.spans import Span, overlaps, scan, training_excerpts
from tierflow.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile("[0-9@]+")
WINDOW, STRIDE, MARGIN = 64, 32, 24


def _emails(text: str) -> list[Span]:
    """Each address starts as far left as the last one allows; found from its ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start."""
    found = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def _symbols() -> np.ndarray:
    """Character classes by code point: digits, lower and upper letters, each other ASCII character."""
    table = np.full(65536, 1, np.int64)
    for code in range(128):
        c = chr(code)
        table[code] = 2 if c.isdigit() else 3 if c.islower() else 4 if c.isupper() else 5 + code
    return table


_SYMBOL_OF = _symbols()
_VOCABULARY = 5 + 128  # 0 pads


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches within ``MARGIN`` characters of a digit or ``@``; every kind holds one of these."""
    out: list[tuple[int, int]] = []
    for m in _SIGNS.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _encode(text: str, starts: list[int], limit: int) -> np.ndarray:
    """Windows of ``WINDOW`` symbols from ``starts``, padded past ``limit``."""
    out = np.zeros((len(starts), WINDOW), np.int64)
    for row, at in zip(out, starts, strict=True):
        codes = np.frombuffer(text[at : min(limit, at + WINDOW)].encode("utf-32-le", "surrogatepass"), np.uint32)
        row[: len(codes)] = _SYMBOL_OF[np.minimum(codes, 65535)]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class CharacterTagger:
    """A bidirectional LSTM scores the tags of each character; CRF transitions join them."""

    def __init__(self, hidden: int = 16, seed: int = 11):
        rng, tags = np.random.default_rng(seed), 1 + 2 * len(KINDS)
        self.hidden, self.rng, self.trained = hidden, rng, False
        self.weights = {"out": rng.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in "lr":
            self.weights[f"{side}_in"] = rng.normal(0, 0.2, (_VOCABULARY, 4 * hidden))
            self.weights[f"{side}_back"] = rng.normal(0, 0.2, (hidden, 4 * hidden))

    def _read(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over windows x (already in reading order)."""
        h = self.hidden
        state, cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        out, trace = np.zeros((len(x), WINDOW, h)), []
        for t in range(WINDOW):
            z = self.weights[f"{side}_in"][x[:, t]] + state @ self.weights[f"{side}_back"]
            gates = _sigmoid(z[:, : 3 * h])
            i, f, o, g = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :], np.tanh(z[:, 3 * h :])
            before, cell = cell, f * cell + i * g
            top = np.tanh(cell)
            trace.append((state, before, i, f, o, g, top))
            state = out[:, t] = o * top
        return out, trace

    def _learn(self, side: str, x: np.ndarray, trace: list, slope: np.ndarray, slopes: dict) -> None:
        """Back-propagate ``slope`` (of the hidden states) through time into ``slopes``."""
        h, back = self.hidden, self.weights[f"{side}_back"]
        into, recurrent = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(back)
        d_state, d_cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        for t in range(WINDOW - 1, -1, -1):
            state, before, i, f, o, g, top = trace[t]
            d_state = d_state + slope[:, t]
            d_cell = d_cell + d_state * o * (1 - top**2)
            dz = np.concatenate(
                [d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * top * o * (1 - o), d_cell * i * (1 - g**2)], 1
            )
            into += np.eye(_VOCABULARY)[x[:, t]].T @ dz
            recurrent += state.T @ dz
            d_state, d_cell = dz @ back.T, d_cell * f
        slopes[f"{side}_in"], slopes[f"{side}_back"] = into, recurrent

    def scores(self, x: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read("l", x)[0], self._read("r", x[:, ::-1])[0][:, ::-1]], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def fit(self, texts: list[str], windows: int = 1200, epochs: int = 8) -> CharacterTagger:
        """Learn from the spans that the fixed patterns mark in at most ``windows`` windows.

        Without any marked span the tagger marks nothing.
        """
        xs, ys = [], []
        for text in texts:
            tags = np.zeros(len(text) + WINDOW, np.int64)
            for kind, start, end in pattern_spans(text):
                tags[start:end] = 2 + 2 * KINDS.index(kind)
                tags[start] -= 1
            for start, end in _regions(text):
                starts = list(range(start, end, WINDOW))
                xs.append(_encode(text, starts, len(text)))
                ys += [tags[s : s + WINDOW] for s in starts]
        if not any(y.any() for y in ys):
            return self
        x, y = np.concatenate(xs), np.stack(ys)
        some = self.rng.permutation(len(x))[:windows]
        x, y, h = x[some], y[some], self.hidden
        adam = crf.Adam(self.weights, 0.02)
        for _ in range(max(epochs, -(-epochs * 400 // len(x)))):
            for part in np.array_split(self.rng.permutation(len(x)), -(-len(x) // 48)):
                xb = x[part]
                left, left_trace = self._read("l", xb)
                right, right_trace = self._read("r", xb[:, ::-1])
                both = np.concatenate([left, right[:, ::-1]], 2)
                scores = both @ self.weights["out"] + self.weights["bias"]
                _, slope, moves = crf.gradients(scores, self.weights["moves"], y[part], xb > 0)
                slopes = {"moves": moves, "out": np.einsum("nth,ntk->hk", both, slope), "bias": slope.sum((0, 1))}
                d = slope @ self.weights["out"].T
                self._learn("l", xb, left_trace, d[:, :, :h], slopes)
                self._learn("r", xb[:, ::-1], right_trace, d[:, ::-1, h:], slopes)
                adam.step(slopes)
        self.trained = True
        return self

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the network marks in each text.

        A region is read in overlapping windows. Where they overlap, their scores are averaged,
        nearer to a window's middle counting more, and one best path is found over the region.
        """
        out: list[list[Span]] = [[] for _ in texts]
        if not self.trained:
            return out
        jobs = [(n, start, end) for n, text in enumerate(texts) for start, end in _regions(text)]
        weight = 1.0 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None]
        for first in range(0, len(jobs), 256):
            some = jobs[first : first + 256]
            starts = [list(range(s, max(s + 1, e - STRIDE), STRIDE)) for _, s, e in some]
            x = np.concatenate([_encode(texts[n], at, e) for (n, _, e), at in zip(some, starts, strict=True)])
            scores = np.concatenate([self.scores(x[i : i + 2048]) for i in range(0, len(x), 2048)])
            row = 0
            for (n, start, end), at in zip(some, starts, strict=True):
                total, seen = np.zeros((end - start + WINDOW, scores.shape[2])), np.zeros((end - start + WINDOW, 1))
                for s in at:
                    total[s - start : s - start + WINDOW] += scores[row] * weight
                    seen[s - start : s - start + WINDOW] += weight
                    row += 1
                tags = crf.viterbi((total / np.maximum(seen, 1))[: end - start], self.weights["moves"])
                out[n] += _tagged(tags, start)
        return out


def _tagged(tags: np.ndarray, offset: int) -> list[Span]:
    found: list[Span] = []
    for i in np.flatnonzero(tags).tolist():
        kind, begins = KINDS[(tags[i] - 1) // 2], tags[i] % 2 == 1
        if found and not begins and found[-1][0] == kind and found[-1][2] == offset + i:
            found[-1] = (kind, found[-1][1], offset + i + 1)
        else:
            found.append((kind, offset + i, offset + i + 1))
    return found


def _checked(span: Span, text: str) -> Span | None:
    """What the network adds, without outer blanks, if it can be of its kind and cuts no word."""
    kind, start, end = span
    start += len(text[start:end]) - len(text[start:end].lstrip())
    end = start + len(text[start:end].rstrip())
    digits = "".join(c for c in text[start:end] if "0" <= c <= "9")
    possible = {
        "email": "@" in text[start + 1 : end - 1],
        "ip": bool(_IP.fullmatch(text, start, end)) and max(map(len, text[start:end].split("."))) <= 3,
        "card": 16 <= len(digits) <= 19 and _luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]
    cut = text[max(0, start - 1) : start + 1].isalnum() and start > 0 or text[end - 1 : end + 1].isalnum() and end < len(text)
    return (kind, start, end) if possible and not cut else None


def find_personal_data(texts: list[str], tagger: CharacterTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and these with the network's own added."""
    marked = [i for i, t in enumerate(texts) if _SIGNS.search(t)]
    more = dict(zip(marked, tagger.spans([texts[i] for i in marked]), strict=True))
    out = []
    for i, text in enumerate(texts):
        base = pattern_spans(text) if i in more else []
        checked = [_checked(s, text) for s in more.get(i, [])]
        added = [s for s in checked if s and not overlaps(s[1], s[2], base)]
        out.append((base, sorted([*base, *added], key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def fit_character_tagger(docs: DataFrame, rows: int = 1500) -> CharacterTagger:
    """A tagger learned from excerpts of about ``rows`` texts, around their first digit or ``@``."""
    return CharacterTagger().fit(training_excerpts(docs, "[0-9@]", rows))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document; see :func:`tierflow.llm.spans.scan` for the columns."""
    docs = read_documents(spark, tables_dir)
    shared = spark.sparkContext.broadcast(fit_character_tagger(docs))
    return scan(docs, lambda texts: find_personal_data(texts, shared.value), KINDS)
