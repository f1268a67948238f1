"""Helpers shared by the corpus operators: reading, ASCII lower case and word hashes."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_POLY = 0x9E3779B97F4A7C15 | 1
_POLY_INVERSE = pow(_POLY, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; the quick ``lower`` serves texts that are pure ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def mix(x: np.ndarray) -> np.ndarray:
    """A strong 64-bit finaliser (the splitmix64 step), elementwise."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _POLY) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


@lru_cache(maxsize=1)
def _inverse_powers(bits: int) -> np.ndarray:
    return powers(1 << bits, _POLY_INVERSE)


def inverse_powers(n: int) -> np.ndarray:
    """At least ``n`` powers that undo the position factor of :func:`prefix_hashes`."""
    return _inverse_powers(max(21, n.bit_length()))


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``start:end``; equal bytes have equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * inverse_powers(len(prefix))[start])


def shingle_hashes(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as (text number, shingle hash), sorted by both.

    Texts are lower-cased (A-Z only) and split at ASCII white space. A text with fewer than
    ``words`` words has its whole sequence as its one shingle; one without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    gap = _SPACES[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends_of_texts = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(ends_of_texts, start, side="right")
    word = span_hashes(prefix_hashes(data), start, end)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    place = np.arange(len(word)) - first[owner]
    size = np.minimum(count, words)[owner]
    keep = np.flatnonzero(place + size <= count[owner])
    total = size[keep].astype(np.uint64)
    for i in range(words):
        inside = i < size[keep]
        at = np.minimum(keep + i, len(word) - 1)
        total = np.where(inside, mix(total * np.uint64(_POLY) + word[at]), total)
    owner = owner[keep]
    order = np.lexsort((total, owner))
    owner, total = owner[order], total[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (total[1:] != total[:-1])
    return owner[new], total[new]
