"""Spelling variants: words one edit apart, found with k-d trees over their letter counts.

A word is a point whose coordinates are the counts of its letters. One inserted, deleted or
replaced letter moves the point by an L1 distance of two at most, so the words near a given one lie
in a small box around it. For each pair of lengths (equal, or differing by one) a k-d tree over the
longer words answers these range searches and skips every subtree whose bounding box is too far
away. What remains is compared letter by letter.

Large lengths are dealt over tasks by the upper levels of such a tree. A word is a point of one
cell, and is searched for in every cell that its box touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.text import ascii_lower, mix, powers

RUNS = r"[A-Za-zÀ-ÿ]+"
REACH = 2  # L1 distance of letter counts that one edit can cause
_LETTERS = 32
_LEAF = 160
_AT_ONCE = 1 << 22

Box = tuple[np.ndarray, np.ndarray]


def word_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters in the texts of ``docs``, A-Z lower-cased: doc_id, word.

    One row per occurrence; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))
    return docs.select(docs["doc_id"], F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


# ---- letter counts and trees ---------------------------------------------------------------
def letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat.reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of the letters in each row; letters that share their last five bits count together."""
    cell = np.arange(len(codes))[:, None] * _LETTERS + (codes & (_LETTERS - 1))
    return np.bincount(cell.ravel(), minlength=len(codes) * _LETTERS).reshape(-1, _LETTERS).astype(np.int32)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve the points best; None if all points are equal."""
    best, choice = len(points), None
    middle = np.sort(points, axis=0)[len(points) // 2]
    for d in range(_LETTERS):
        for at in (middle[d] - 1, middle[d]):
            low = int((points[:, d] <= at).sum())
            if 0 < low < len(points) and abs(len(points) - 2 * low) < best:
                best, choice = abs(len(points) - 2 * low), (d, int(at))
    return choice


def distance(points: np.ndarray, box: Box) -> np.ndarray:
    """L1 distance of each point to a box."""
    return (np.maximum(box[0] - points, 0) + np.maximum(points - box[1], 0)).sum(axis=1)


def leaves_in_reach(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a k-d tree over ``points`` and search it for all ``queries`` on the way down.

    Gives, for each leaf, its points and the queries whose box touches the leaf's bounding box.
    Subtrees that no query touches are never built.
    """
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        inside, asked = todo.pop()
        own = points[inside]
        asked = asked[distance(queries[asked], (own.min(axis=0), own.max(axis=0))) <= REACH]
        if not len(asked):
            continue
        cut = best_cut(own) if len(inside) > _LEAF else None
        if cut is None:
            yield inside, asked
            continue
        low = own[:, cut[0]] <= cut[1]
        todo += [(inside[low], asked), (inside[~low], asked)]


# ---- letter order --------------------------------------------------------------------------
def _half_hashes(codes: np.ndarray, upto: int, since: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letters before ``upto`` and from ``since`` on."""
    values = mix(codes.astype(np.uint64))
    return tuple((part * powers(part.shape[1])).sum(axis=1, dtype=np.uint64) for part in (values[:, :upto], values[:, since:]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` turns into the row of ``long`` by exactly one edit."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    differs = short != long[:, :-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), short.shape[1])
    before = np.arange(short.shape[1]) < first[:, None]
    return (before | (short == long[:, 1:])).all(axis=1)


def near_pairs(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) that are one edit apart, in parts. Queries are as long or one shorter."""
    half = queries.shape[1] // 2
    longer = points.shape[1] - queries.shape[1]
    # One edit leaves the letters before or after the middle as they are.
    q1, q2 = _half_hashes(queries, half, half)
    p1, p2 = _half_hashes(points, half, half + longer)
    for inside, asked in leaves_in_reach(letter_counts(points), letter_counts(queries)):
        step = max(1, _AT_ONCE // len(inside))
        for i in range(0, len(asked), step):
            some = asked[i : i + step]
            a, b = np.nonzero((q1[some][:, None] == p1[inside]) | (q2[some][:, None] == p2[inside]))
            a, b = some[a], inside[b]
            right = one_edit(queries[a], points[b])
            yield a[right], b[right]


def _search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Per word of one cell: how many near words the cell shows for it, and the commonest."""
    length = int(key[0])
    points = group[group["is_point"]]
    found = []
    for size in (length - 1, length):
        queries = group[~group["is_point"] & (group["size"] == size)]
        if not len(queries) or not len(points):
            continue
        # Each side's words in the order in which a form is chosen: commonest first, then by letters.
        a, b = (side.sort_values(["n", "word"], ascending=[False, True], ignore_index=True) for side in (queries, points))
        count = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
        best = [np.full(len(a), len(b)), np.full(len(b), len(a))]
        for i, j in near_pairs(letters(a["word"].tolist(), size), letters(b["word"].tolist(), length)):
            for side, own, other in ((0, i, j), (1, j, i)):
                np.add.at(count[side], own, 1)
                np.minimum.at(best[side], own, other)
        # Words of equal length ask for each other, so the points' answers would come twice.
        for side, own, other in ((0, a, b), (1, b, a))[: 1 if size == length else 2]:
            some = np.flatnonzero(count[side])
            form = other.iloc[best[side][some]]
            found.append(
                pd.DataFrame(
                    {
                        "word": own["word"].to_numpy()[some],
                        "n_near": count[side][some],
                        "form": form["word"].to_numpy(),
                        "form_n": form["n"].to_numpy(),
                    }
                )
            )
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})


# ---- dealing words over tasks ----------------------------------------------------------------
def cells(words: DataFrame, cell_words: int, sample: int = 100_000) -> dict[int, list[Box]]:
    """Per word length, the boxes that deal its words evenly over tasks.

    Cuts are learned from about ``sample`` words with the lowest hashes. They only balance the tasks; every
    word lies in exactly one box of its length whatever was drawn.
    """
    sizes = {r["size"]: r["count"] for r in words.groupBy("size").count().collect()}
    split = [size for size, n in sizes.items() if n > cell_words]
    boxes = {size: [(np.full(_LETTERS, -1), np.full(_LETTERS, size + 1))] for size in sizes}
    if not split:
        return boxes
    share = min(1.0, sample / sum(sizes[size] for size in split))
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share
    known = words.where(F.col("size").isin(split) & (F.col("size") <= 1000) & drawn).select("size", "word").toPandas()
    for size, some in known.groupby("size"):
        todo, done = [(boxes[size][0], letter_counts(letters(some["word"].tolist(), size)))], []
        while todo:
            box, points = todo.pop()
            cut = best_cut(points) if len(points) > share * cell_words and len(points) > 8 else None
            if cut is None:
                done.append(box)
                continue
            low, high = (box[0], box[1].copy()), (box[0].copy(), box[1])
            low[1][cut[0]], high[0][cut[0]] = cut[1], cut[1] + 1
            inside = points[:, cut[0]] <= cut[1]
            todo += [(low, points[inside]), (high, points[~inside])]
        boxes[size] = done
    return boxes


def _deal(words: DataFrame, boxes: dict[int, list[Box]]) -> DataFrame:
    """Each word as a point of its cell and as a query of every cell in its reach."""
    shared = words.sparkSession.sparkContext.broadcast(boxes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby("size"):
                counts = letter_counts(letters(some["word"].tolist(), size))
                for length in (size, size + 1):
                    for cell, box in enumerate(shared.value.get(length, [])):
                        far = distance(counts, box)
                        yield some[far <= REACH].assign(length=length, cell=cell, is_point=False)
                        if length == size:
                            yield some[far == 0].assign(length=length, cell=cell, is_point=True)

    return words.mapInPandas(run, "word string, n long, size int, length int, cell int, is_point boolean")


def near_words(words: DataFrame, cell_words: int = 20_000) -> DataFrame:
    """For each word of ``words`` (distinct word, n) that has near words: n_near, form, form_n.

    Near words differ by exactly one inserted, deleted or replaced code point. ``form`` is the near
    word of largest n, the smallest in code-point order among equals.
    """
    sized = words.select("word", "n", F.char_length("word").alias("size"))
    dealt = _deal(sized, cells(sized, cell_words))
    found = dealt.groupBy("length", "cell").applyInPandas(_search, "word string, n_near long, form string, form_n long")
    choice = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), choice).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to: columns word, root.

    Every round doubles the steps taken. Forms must not lead in a circle; a form that is more
    frequent than its word by a fixed factor can't.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        moved = roots.where("next is not null").limit(1).count()
        roots = roots.drop("next")
        if not moved:
            return roots


def spelling_variants(runs: DataFrame, min_letters: int = 6, min_n: int = 5, factor: int = 5) -> DataFrame:
    """Group the words of ``runs`` (word; a row per occurrence) with their commoner spellings.

    Words have ``min_letters`` code points and ``min_n`` occurrences at least; null and shorter
    ones are left out. Returns one row per word: word, form (its near word of largest n, if that is
    ``factor`` times as frequent at least, else null), root (the word at the end of its forms;
    itself without a form), n, n_near (number of near words) and form_n. Other columns of ``runs`` are
    ignored; an empty table gives an empty result.
    """
    counted = runs.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = counted.where(F.col("n") >= min_n).checkpoint()
    near = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= factor * F.col("n")
    chosen = near.select(
        "word",
        F.when(common, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(chosen.where("form is not null"))
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
