"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow boosted trees are grown on labelled texts. Every path in them is a rule: a few conditions on
statistics that must hold together. A logistic regression with an L1 penalty keeps the few rules
that matter. They become one Spark column expression, so scoring needs neither Python workers nor a
model file, and the rules can be read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text import read_documents

STATISTICS = [
    "chars", "upper", "digits", "spaces", "stops", "symbols", "marks_in_a_row",
    "word_chars", "new_words", "echoes", "new_lines", "line_words",
]
Condition = tuple[int, bool, float]  # number of the statistic, whether it must exceed the value, value
Rule = tuple[Condition, ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text and other columns) with the struct ``_statistics``, computed from whole texts.

    Null counts as empty; an empty text has 0 everywhere.
    """
    text = F.coalesce(docs["text"], F.lit(""))

    def share(pattern: str) -> Column:
        others = F.char_length(F.regexp_replace(text, pattern, ""))
        return (F.char_length(text) - others) / F.greatest(F.char_length(text), F.lit(1))

    parts = docs.withColumns(
        {
            "_words": F.filter(F.split(text, r"\s+"), lambda w: w != ""),
            "_lines": F.filter(F.split(text, "\n"), lambda w: w != ""),
        }
    )
    words, lines = F.col("_words"), F.col("_lines")
    n_words, n_lines = (F.greatest(F.size(c), F.lit(1)) for c in (words, lines))
    values = {
        "chars": F.char_length(text),
        "upper": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "spaces": share(r"\s+"),
        "stops": share(r"[.,;?]+"),
        "symbols": share(r"[^\p{L}\p{Nd}\s.,;?]+"),
        "marks_in_a_row": share(r"[^\p{L}\p{Nd}\s]{2,}"),
        "word_chars": F.char_length(text) / n_words,
        "new_words": F.size(F.array_distinct(words)) / n_words,
        "echoes": F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))) / n_words,
        "new_lines": F.size(F.array_distinct(lines)) / n_lines,
        "line_words": F.size(words) / n_lines,
    }
    packed = F.struct(*[values[name].cast("double").alias(name) for name in STATISTICS])
    return parts.withColumn("_statistics", packed).drop("_words", "_lines")


# ---- fitting -------------------------------------------------------------------------------
def _grow(bins: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, rows: np.ndarray, rule: Rule, depth: int):
    """Split ``rows`` where their slopes differ most; gives (rule, rows) of every node below."""
    best, choice = 1e-9, None
    total, n = slope[rows].sum(), len(rows)
    for d, values in enumerate(cuts):
        if not len(values) or depth == 0:
            continue
        count = np.cumsum(np.bincount(bins[rows, d], minlength=len(values) + 1))[:-1]
        low = np.cumsum(np.bincount(bins[rows, d], slope[rows], len(values) + 1))[:-1]
        fits = (count >= 10) & (n - count >= 10)
        gain = np.where(fits, low**2 / np.maximum(count, 1) + (total - low) ** 2 / np.maximum(n - count, 1), 0) - total**2 / n
        if gain.max() > best:
            best, choice = gain.max(), (d, int(gain.argmax()))
    if choice is None:
        return
    d, at = choice
    above = bins[rows, d] > at
    for side in (False, True):
        path = (*rule, (d, side, float(cuts[d][at])))
        yield path, rows[above == side]
        yield from _grow(bins, cuts, slope, rows[above == side], path, depth - 1)


def _tightest(rule: Rule) -> Rule:
    """The same rule with one condition for each statistic and side."""
    bounds: dict[tuple[int, bool], float] = {}
    for d, above, value in rule:
        bounds[d, above] = (max if above else min)(value, bounds.get((d, above), value))
    return tuple(sorted((d, above, value) for (d, above), value in bounds.items()))


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3) -> list[Rule]:
    """The paths of ``trees`` boosted regression trees on the labels ``y`` (0 or 1)."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 65)[1:-1])) for column in x.T]
    cuts = [c[c < column.max()] for c, column in zip(cuts, x.T)]
    bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    odds, rules = np.zeros(len(y)), {}
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        step = np.zeros(len(y))
        for rule, rows in _grow(bins, cuts, y - chance, np.arange(len(y)), (), depth):
            rules.setdefault(_tightest(rule), None)
            # Deeper nodes come later and overwrite, so each row ends with its leaf's value.
            step[rows] = (y[rows] - chance[rows]).sum() / ((chance[rows] * (1 - chance[rows])).sum() + 1)
        odds += rate * step
    return list(rules)


def holds(rules: list[Rule], x: np.ndarray) -> np.ndarray:
    """Which rules hold for which rows, as 0 and 1."""
    out = np.ones((len(x), len(rules)))
    for i, rule in enumerate(rules):
        for d, above, value in rule:
            out[:, i] *= (x[:, d] > value) == above
    return out


def lasso_logistic(a: np.ndarray, y: np.ndarray, penalty: float, start: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of the columns of ``a`` and, last, the unpenalised intercept (accelerated proximal steps)."""
    rate = 4 / (1 + np.linalg.norm(a, ord=2) ** 2 / len(y))
    w, ahead, t = start, start, 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(a @ ahead[:-1] + ahead[-1]))) - y
        new = ahead - rate * np.append(a.T @ error, error.sum()) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w


def _loss(a: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    return float(np.logaddexp(0, (1 - 2 * y) * (a @ w[:-1] + w[-1])).mean())


@dataclass
class QualityRules:
    """Weighted rules; the chance of good quality is the logistic of their sum and the intercept."""

    intercept: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> QualityRules:
        """Grow and select rules; every fifth row only serves to choose the penalty.

        With fewer than ten labels of either kind there are no rules, only their share.
        """
        start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        if min(y.sum(), len(y) - y.sum()) < 10:
            return cls(start)
        test = np.arange(len(y)) % 5 == 4
        rules = grow_rules(x[~test], y[~test])
        a, b = holds(rules, x[~test]), holds(rules, x[test])
        w, tried = np.append(np.zeros(len(rules)), start), []
        for penalty in 0.1 * 0.5 ** np.arange(11):
            w = lasso_logistic(a, y[~test], penalty, w)
            tried.append((_loss(b, y[test], w), w))
        # The strongest penalty whose loss is about as good as the best.
        least = min(loss for loss, _ in tried)
        w = next(w for loss, w in tried if loss <= 1.05 * least + 1e-3)
        return cls(float(w[-1]), {rule: float(v) for rule, v in zip(rules, w) if v})

    def score(self) -> Column:
        """The chance of good quality, as an expression over ``_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            fits = F.lit(True)
            for d, above, value in rule:
                statistic = F.col(f"_statistics.{STATISTICS[d]}")
                fits = fits & ((statistic > value) if above else (statistic <= value))
            total = total + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f}"]
        for rule, weight in sorted(self.weights.items(), key=lambda r: -abs(r[1])):
            lines.append(f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[d]} {'>' if up else '<='} {v:.4g}" for d, up, v in rule))
        return "\n".join(lines)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityRules:
    """Fit on about ``rows`` labelled documents, those whose ids have the lowest hashes.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label). Of several labels or texts of one id, one is used.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share
    # The drawn labels are bounded by ``rows``, whatever the size of the tables.
    texts = docs.select("doc_id", "text").join(F.broadcast(known.where(drawn)), "doc_id")
    found = with_statistics(texts).groupBy("doc_id", "quality").agg(F.min("_statistics").alias("s"))
    data = found.orderBy(F.xxhash64("doc_id"), "doc_id").select("quality", "s.*").toPandas().to_numpy(float)
    return QualityRules.fit(data[:, 1:], data[:, 0])


def score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``docs`` with the columns score (0 to 1) and predicted (1 from 0.5 on), from whole texts alone.

    Columns that already have these names are replaced. Null and empty texts are scored like any other.
    """
    others = [docs[c] for c in docs.columns if c.lower() not in ("score", "predicted")]
    scored = with_statistics(docs.select(*others)).withColumn("score", rules.score())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("_statistics")


def held_out() -> Column:
    """A fixed third of the documents, by doc_id, whose labels are never learned from."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    return F.coalesce(part, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of those not held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    rules = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), rules).drop("text")
