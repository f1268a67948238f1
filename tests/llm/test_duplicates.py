from __future__ import annotations

import collections
import hashlib
import uuid

import pyarrow as pa
import pytest

from tests.llm.corpus import SCHEMA, frame, rows, words
from tierflow.llm.digest_index import DigestIndex, drop_copies
from tierflow.llm.repeats import repeated_passages, slices


def _lower(text):
    return (text or "").encode().lower()


def test_each_text_keeps_its_last_document(spark):
    index = DigestIndex(spark, f"test_{uuid.uuid4().hex[:8]}", buckets=4)
    digests = index.digests(frame(spark))
    index.append_new(digests, "first")
    got = index.resolve(digests).collect()
    groups = collections.defaultdict(list)
    for doc, text, *_ in rows():
        groups[_lower(text)].append(doc)
    want = collections.Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((d, keep, len(ids), hashlib.sha256(text).hexdigest()) for d in ids)
    assert collections.Counter((r[0], r[1], r[2], r[4]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_a_batch_writes_no_more_files_than_spark_has_shuffle_partitions(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    index = DigestIndex(spark, name)
    docs = frame(spark, [(n, f"text {n}", None, None, None) for n in range(200)])
    index.append_new(index.digests(docs), "first")
    assert len(index.rows().inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert DigestIndex(spark, name, buckets=3).buckets == index.buckets  # an index keeps its buckets


def test_later_batches_add_only_new_texts(spark):
    index = DigestIndex(spark, f"test_{uuid.uuid4().hex[:8]}", buckets=4)
    docs = frame(spark)
    first = drop_copies(docs, index, "monday")
    assert first.columns == docs.columns and first.count() == len({_lower(r[1]) for r in rows()})
    assert drop_copies(docs, index, "monday").count() == first.count()  # a repeated run
    more = frame(spark, [(900, "ONE", None, None, None), (901, "brand new", None, None, None)])
    assert [r["doc_id"] for r in drop_copies(more, index, "tuesday").collect()] == [901]


def _without_repeats(data, length):
    raw = [(d, (t or "").encode()) for d, t, *_ in data]
    seen = collections.Counter(b[i : i + length] for _, b in raw for i in range(len(b) - length + 1))
    for doc, b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        yield doc, len(b), sum(gone), runs, hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, hot):
    got = repeated_passages(frame(spark), length=100, hot=hot).collect()
    want = collections.Counter(_without_repeats(rows(), 100))
    assert collections.Counter(map(tuple, got)) == want
    assert any(w[2] for w in want)


@pytest.mark.parametrize("hot", [20_000, 1])
def test_shared_passages_go_whatever_surrounds_them(spark, hot):
    data = []
    for i in range(40):
        passage = " ".join(words(500 + i, 60))[: 100 + 3 * i]
        for side in (0, 1):
            before, after = (" ".join(words(1000 + 4 * i + 2 * side + k, 30 + 5 * side)) for k in (0, 1))
            data.append((2 * i + side, f"{before}{passage}{after}", None, None, None))
    # With one row to a batch, windows of different keys never meet by chance.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 1)
    try:
        got = repeated_passages(frame(spark, data), length=100, hot=hot).collect()
    finally:
        spark.conf.set(size, before)
    assert collections.Counter(map(tuple, got)) == collections.Counter(_without_repeats(data, 100))


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_handled_a_few_at_a_time():
    batch = pa.record_batch({"id": range(7), "text": [b"a" * n for n in (5, 5, 5, 30, 0, 4, 7)]})
    parts = [p.column(0).to_pylist() for p in slices(batch, 1, most=10)]
    assert parts == [[0, 1], [2], [3], [4, 5], [6]]
    assert not list(slices(batch.slice(0, 0), 1))
