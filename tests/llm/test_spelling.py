from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import SCHEMA, frame
from tierflow.llm import spelling


def edits(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced letter, by trying them all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((v for v in n if edits(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 5 * n[w] else None for w, v in near.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def occurrences() -> list[str]:
    """Misspellings made up for the test: chains of edits, each far rarer than the one before."""
    rng = random.Random(3)
    alphabet = "abcdeéÿ"
    words = []
    for _ in range(12):
        word, n = "".join(rng.choices(alphabet, k=rng.randint(6, 9))), 700
        while n >= 5:
            words += [word] * n
            for _ in range(6):
                at, letter = rng.randrange(len(word)), rng.choice(alphabet)
                other = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
                words += [other] * rng.randint(3, 40)
            word, n = other, n // 6
    return words + ["q" * 3000] * 30 + ["q" * 2999] * 6 + ["short"] * 9


@pytest.mark.parametrize("cell_words", [20_000, 10])
def test_variants_equal_comparing_all_words(spark, monkeypatch, cell_words):
    whole = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: whole(words, cell_words))
    words = occurrences()
    runs = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None])], "word string, n long")
    got = spelling.spelling_variants(runs).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == variants_by_hand(words)


def test_runs_of_letters(spark):
    got = spelling.word_runs(frame(spark, [(1, "Ab1ÉtÉ-x_y ßÿ÷", None, None, None), (None, None, None, None, None)])).collect()
    assert [r["word"] for r in got] == ["ab", "ÉtÉ", "x", "y", "ßÿ÷"]
    assert not spelling.spelling_variants(spelling.word_runs(spark.createDataFrame([], SCHEMA))).count()
