"""Find credentials in text: fixed patterns plus a conditional random field over words."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import crf
from tierflow.llm.spans import Span, overlaps, scan, training_excerpts
from tierflow.llm.text import read_documents

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORD = re.compile(r"[\w+/.-]+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
SHORTEST = 6  # characters of the shortest secret that the field may add
KNOWN = 50_000  # words, and kinds of words, that a tagger remembers; most others are met only once
FEATURES = 1 << 15
_GAPS = (-3, -2, -1, 1, 2)  # neighbours that a word's tag depends on
_OWN = 6  # features of the word itself

# What the made-up training examples are put together from.
_CUES = ("password", "passwd", "pwd", "passphrase", "passcode", "secret", "token", "api key", "access key", "login")
_LINKS = ("is", "is now", "was", "->", "(", '"', "to", "")
_LABELS = ("version", "order", "id", "number", "model", "file", "commit", "ticket", "page", "user")
_LETTERS = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans that the fixed patterns find, by start, and the secret characters within them."""
    found, values = [], []
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                found.append(("assign", *m.span()))
                values.append(m.span(1))
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                found.append(("access", *m.span()))
                values.append(m.span())
    for m in _HEX.finditer(text):
        found.append(("hex", *m.span()))
        values.append(m.span())
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return found, values


class _Signs(dict):
    """Translates digits to 9, capitals to A and other letters to a; all other characters stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = sign = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return sign


_SIGNS = _Signs()
_REPEATS = re.compile(r"(.)\1+")


def _describe(word: str) -> tuple[tuple, str]:
    """The make-up of a word and its look.

    The make-up is its shape, length, distinct characters, share of digits, case, and whether all is
    hexadecimal. The look is how neighbours see it: in lower case, or by its shape if it holds a digit.
    """
    size, distinct = len(word), min(len(set(word)), 16)
    hexadecimal = not word.strip("0123456789abcdef")
    if word.isalpha() and word.islower():
        return ("a", min(size // 4, 12), distinct, 0, "lower", hexadecimal), word[:64].lower()
    signs = word.translate(_SIGNS)
    shape, digits = _REPEATS.sub(r"\1", signs[:64])[:8], signs.count("9")
    case = f"{0 < digits < size}{word.islower()}{word.isupper()}"
    make_up = (shape, min(size // 4, 12), distinct, 10 * digits // max(1, size), case, hexadecimal)
    return make_up, shape if digits else word[:64].lower()


def _numbers(names: list[str]) -> list[int]:
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names]


@lru_cache(maxsize=1 << 16)
def _make_up_features(make_up: tuple) -> tuple[list[int], list[int]]:
    """Features of the word's own tag, and of its case in texts without and with each of the two traits."""
    traits = [f"{trait}={on}&{make_up[4]}" for trait in ("settings", "markup") for on in (False, True)]
    return _numbers([f"{i}={value}" for i, value in enumerate(make_up)]), _numbers(traits)


@lru_cache(maxsize=1 << 16)
def _look_features(look: str | None) -> list[int]:
    """Features of the tag of the word at each gap from this one."""
    return _numbers([f"{gap}:{look}" for gap in _GAPS])


def _features(kind: tuple[tuple, str | None]) -> list[int]:
    """Numbers of all features that a word of this make-up and look gives rise to."""
    own, traits = _make_up_features(kind[0])
    return [*own, *_look_features(kind[1]), *traits]


def _traits(text: str) -> tuple[int, int]:
    """Whether a text looks like a settings file, and whether it holds markup."""
    return int(text.count("=") * 2 > text.count("\n") + 1), int("</" in text)


class _Rows(dict):
    """The row of each distinct word in a table of values. Words of one make-up and look share a row.

    Looks that are not among ``looks`` count as one.
    """

    def __init__(self, row: Callable[[tuple], np.ndarray | list[int]], looks: set[str]):
        super().__init__()
        self.row, self.looks, self.kinds = row, looks, {}
        self.values = np.array([row(_describe(""))] * 1024)
        self.kinds[_describe("")] = 0

    def __missing__(self, word: str) -> int:
        make_up, look = _describe(word)
        kind = (make_up, look if look in self.looks else None)
        at = self.kinds.get(kind)
        if at is None:
            at = self.kinds[kind] = len(self.kinds)
            if at == len(self.values):
                self.values = np.concatenate([self.values, self.values])
            self.values[at] = self.row(kind)
        self[word] = at
        return at

    def of(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rows of the words, and rows of their neighbours at each gap (an empty word past the ends)."""
        before, after = -_GAPS[0], _GAPS[-1]
        at = np.zeros(before + len(words) + after, np.int64)
        at[before : before + len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return at[before : before + len(words)], [at[before + g : before + g + len(words)] for g in _GAPS]


def _code(rng: np.random.Generator) -> str:
    """A made-up code: letters and digits, hexadecimal, or letters in changing case alone."""
    signs = (_LETTERS + "0123456789" * 2, "0123456789abcdef", _LETTERS)[rng.integers(3)]
    return "".join(rng.choice(list(signs), rng.integers(8, 28)))


def made_up_example(text: str, rng: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with a made-up remark put in, and where a secret lies in it.

    A third of the remarks give a secret in words that the fixed patterns miss. The others teach
    what is none: an ordinary word after the same words, or a code that is called something else.
    """
    words, kind = text.split(), rng.integers(3)
    at = int(rng.integers(len(words) + 1))
    name = str(rng.choice(_LABELS if kind == 2 else _CUES))
    value = str(rng.choice(words)) if kind == 1 and words else _code(rng)
    before = " ".join([*words[:at], name, str(rng.choice(_LINKS))]).rstrip() + " "
    marked = [(len(before), len(before) + len(value))] if kind == 0 or (kind == 1 and not words) else []
    return " ".join([before + value, *words[at:]]), marked


class SecretTagger:
    """Tags every word of a text as the beginning, the inside or the outside of a secret."""

    def __init__(self) -> None:
        self.weights = {"words": np.zeros((FEATURES, 3)), "moves": np.zeros((3, 3))}
        self.trained = False
        self.looks: set[str] = set()  # of neighbours met more than once in training
        self.known: _Rows | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": None}

    def fit(self, texts: list[str], epochs: int = 12, seed: int = 7) -> SecretTagger:
        """Learn from the spans that the fixed patterns mark, and from one made-up example per text.

        Neighbour features are dropped at random, so that a secret is also known by its looks.
        Without any text the tagger marks nothing.
        """
        rng = np.random.default_rng(seed)
        examples = [*((t, []) for t in texts), *(made_up_example(t, rng) for t in texts)]
        words = Counter(w for text, _ in examples for w in _WORD.findall(text))
        met: Counter[str] = Counter()
        for word, n in words.items():
            met[_describe(word)[1]] += n
        self.looks = {look for look, n in met.items() if n > 1}
        known = _Rows(_features, self.looks)
        rows, tags = [], []
        for text, marked in examples:
            values = [*marked, *pattern_spans(text)[1]]
            matches = list(_WORD.finditer(text))
            if not matches:
                continue
            own, beside = known.of([m.group() for m in matches])
            some = known.values
            columns = [some[own, :_OWN], *(some[b, _OWN + i, None] for i, b in enumerate(beside))]
            columns += [some[own, _OWN + len(_GAPS) + 2 * i + on, None] for i, on in enumerate(_traits(text))]
            inside = [next((v for v in values if v[0] < m.end() and m.start() < v[1]), None) for m in matches]
            tag = [OUTSIDE if v is None else INSIDE if i and inside[i - 1] == v else BEGIN for i, v in enumerate(inside)]
            features = np.concatenate(columns, 1)
            for at in range(0, len(tag), 24):
                rows.append(features[at : at + 24])
                tags.append(tag[at : at + 24])
        if not rows:
            return self
        x = np.zeros((len(rows), 24, rows[0].shape[1]), np.int64)
        y, mask = np.zeros(x.shape[:2], np.int64), np.zeros(x.shape[:2], bool)
        for i, (row, tag) in enumerate(zip(rows, tags, strict=True)):
            x[i, : len(row)], y[i, : len(tag)], mask[i, : len(tag)] = row, tag, True
        adam = crf.Adam(self.weights, 0.05)
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(x)), -(-len(x) // 256)):
                use = np.ones(x[part].shape)
                use[:, :, _OWN : _OWN + len(_GAPS)] = rng.random((len(part), 24, len(_GAPS))) < 0.8
                scores = np.einsum("ntfk,ntf->ntk", self.weights["words"][x[part]], use)
                _, slope, moves = crf.gradients(scores, self.weights["moves"], y[part], mask[part])
                at = x[part].ravel()
                words = np.stack([np.bincount(at, (slope[:, :, k, None] * use).ravel(), FEATURES) for k in range(3)], 1)
                adam.step({"words": words + 1e-5 * self.weights["words"], "moves": moves})
        self.trained, self.known = True, None
        return self

    def _parts(self, kind: tuple[tuple, str | None]) -> np.ndarray:
        """What a word adds to the scores: to its own, to its neighbours', and by the text's traits."""
        each = self.weights["words"][_features(kind)]
        return np.concatenate([each[:_OWN].sum(0, keepdims=True), each[_OWN:]])

    def scores(self, text: str, words: list[str]) -> np.ndarray:
        """Scores of the three tags for every word of the text."""
        if self.known is None or len(self.known.kinds) > KNOWN:
            self.known = _Rows(self._parts, self.looks)
        elif len(self.known) > KNOWN:
            self.known.clear()  # the words; the rows of their kinds stay
        own, beside = self.known.of(words)
        parts = self.known.values
        # One take per part of a flat table: part p of row r lies at r * parts.shape[1] + p.
        flat, step = parts.reshape(-1, 3), parts.shape[1]
        total = flat.take(own * step, 0)
        for i, b in enumerate(beside):
            total += flat.take(b * step + (1 + i), 0)
        for i, on in enumerate(_traits(text)):
            total += flat.take(own * step + (1 + len(_GAPS) + 2 * i + on), 0)
        return total

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of a whole text.

        A word whose score for OUTSIDE leads by more than any neighbours can make up for is outside
        on the best path. Only the stretches between such words are left to the Viterbi search.
        """
        moves = self.weights["moves"]
        gain = (moves - moves[:, :1]).max(0) + (moves - moves[:1]).max(1)
        unsure = np.flatnonzero((scores[:, 1:] + gain[1:] >= scores[:, :1]).any(1))
        tags = np.zeros(len(scores), np.int64)
        for stretch in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []:
            some = scores[stretch]
            if stretch[0] > 0:
                some[0] += moves[OUTSIDE]
            if stretch[-1] < len(scores) - 1:
                some[-1] += moves[:, OUTSIDE]
            tags[stretch] = crf.viterbi(some, moves)
        return tags

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Secrets of ``SHORTEST`` characters or more that the field marks anywhere in the text."""
        words = _WORD.findall(text) if self.trained else []
        if not words:
            return []
        tags = self.tags(self.scores(text, words))
        if not tags.any():
            return []
        out: list[tuple[int, int]] = []
        before = OUTSIDE
        for tag, m in zip(tags.tolist(), _WORD.finditer(text), strict=True):
            if tag == BEGIN or (tag == INSIDE and before == OUTSIDE):
                out.append(m.span())
            elif tag == INSIDE:
                out[-1] = (out[-1][0], m.end())
            before = tag
        return [(s, e) for s, e in out if e - s >= SHORTEST]


def find_secrets(text: str, tagger: SecretTagger) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and these with the tagger's own (kind ``secret``) added."""
    base, _ = pattern_spans(text)
    added = [("secret", s, e) for s, e in tagger.spans(text) if not overlaps(s, e, base)]
    return base, sorted([*base, *added], key=lambda s: (s[1], [*KINDS, "secret"].index(s[0])))


def fit_secret_tagger(docs: DataFrame, rows: int = 2000) -> SecretTagger:
    """A tagger learned from excerpts of about ``rows`` texts, around their first digit or sign of a setting."""
    return SecretTagger().fit(training_excerpts(docs, "[0-9=:]", rows))


def redact_secrets(docs: DataFrame, tagger: SecretTagger, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text: str | None) -> str | None:
            end, parts = 0, []
            for _, start, stop in find_secrets(text, shared.value)[1] if text else []:
                if start >= end:
                    parts += [text[end:start], mask]
                end = max(end, stop)
            return "".join([*parts, text[end:]]) if parts else text

        for batch in texts:
            yield batch.map(one, na_action="ignore")

    return docs.withColumn("text", clean(docs["text"]))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document; see :func:`tierflow.llm.spans.scan` for the columns."""
    docs = read_documents(spark, tables_dir)
    shared = spark.sparkContext.broadcast(fit_secret_tagger(docs))
    return scan(docs, lambda texts: [find_secrets(t, shared.value) for t in texts], KINDS)
