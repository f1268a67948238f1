from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, frame, words
from tierflow.llm.quality_rules import STATISTICS, QualityRules, document_quality, fit_quality, holds, score_quality, with_statistics


def labelled(n: int = 400) -> tuple[list[tuple], list[tuple]]:
    """Good and bad texts made up for the test: bad ones repeat a word or shout."""
    docs, labels = [], []
    for i in range(n):
        text = words(i, 10 + i % 90)
        if i % 4 == 0:
            text = text[:1] * 30 if i % 8 else [w.upper() + "!!" for w in text]
        docs.append((i, " ".join(text), None, None, None))
        labels.append((i, int(i % 4 != 0)))
    return docs, labels


def test_unseen_texts_are_told_apart(spark):
    docs, labels = labelled()
    known = spark.createDataFrame([*labels[:300], (3, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    rules = fit_quality(frame(spark, docs), known)
    assert 0 < len(rules.weights) < 40 and "echoes" in str(rules) + "new_words"
    new = frame(spark, docs[300:]).withColumn("Score", F.lit("old"))
    got = {r["doc_id"]: r for r in score_quality(new, rules).collect()}
    assert sum(got[i]["predicted"] == q for i, q in labels[300:]) >= 98
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_expression_equals_the_weighted_rules(spark):
    docs, labels = labelled()
    rules = fit_quality(frame(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = score_quality(with_statistics(frame(spark)).withColumnRenamed("_statistics", "known"), rules).collect()
    x = np.array([[r["known"][s] for s in STATISTICS] for r in rows])
    odds = rules.intercept + holds(list(rules.weights), x) @ np.array(list(rules.weights.values()))
    assert len(rows) == frame(spark).count()
    assert np.allclose([r["score"] for r in rows], 1 / (1 + np.exp(-odds)))


def test_statistics_of_a_known_text(spark):
    row = with_statistics(frame(spark, [(1, "Aa aa aa 12!!\nAa aa aa 12!!", None, None, None)])).first()["_statistics"]
    want = {"chars": 27, "upper": 2 / 27, "digits": 4 / 27, "spaces": 7 / 27, "marks_in_a_row": 4 / 27, "new_words": 3 / 8, "echoes": 2 / 8, "new_lines": 0.5}
    assert {k: round(row[k], 9) for k in want} == {k: round(v, 9) for k, v in want.items()}


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rules = fit_quality(frame(spark), none)
    assert rules == QualityRules(0.0)
    assert {r["score"] for r in score_quality(frame(spark), rules).collect()} == {0.5}
    assert not score_quality(spark.createDataFrame([], SCHEMA), rules).count()


def test_held_out_documents_of_the_given_tables(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null")
    right, n = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95
