"""Small corpora made up for the tests, with null, empty, repeated and very long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, syllables: str = "ka lo mi ter an sho vel dri pu es") -> list[str]:
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def rows() -> list[tuple]:
    texts = [" ".join(words(i, 60 + 9 * i)) for i in range(12)]
    passage = " ".join(words(99, 90))
    changed = texts[3].split()
    changed[5] = "other"
    texts += [texts[0], texts[0].upper(), " ".join(changed), texts[4] + "\n" + passage, passage + "\t" + texts[5]]
    texts += ["", None, " \n\t ", "one", "One", "two words", "Two  words", "!!! 42", "é ß İ \U0001f600 ▁ x", "ha " * 700, "z" * 3000]
    out = [(i * 3, t, "aa" if i % 2 else "bb", "s", len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[2], (None, texts[1], None, None, None), (None, None, None, None, None)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
