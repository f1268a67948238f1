"""The functions that read a ``documents`` table, each compared with a plain restatement."""

from __future__ import annotations

import collections
import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import frame, rows, words
from tierflow.llm.digest_index import exact_duplicates
from tierflow.llm.fingerprints import document_fingerprints
from tierflow.llm.language import document_languages


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Repeated and missing ids are covered elsewhere; these functions number whole tables.
    data = {r[0]: r for r in rows() if r[0] is not None}
    frame(spark, list(data.values())).write.parquet(f"{folder}/documents.parquet")
    return folder, sorted(data.values())


def test_edited_texts_take_over_the_start_of_the_next(spark, tables):
    folder, data = tables
    got = {r["doc_id"]: r for r in document_fingerprints(spark, folder).collect()}
    texts = [r[1] or "" for r in data]
    for i, (doc, *_) in enumerate(data):
        text, following = texts[i], texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        row = got.pop(doc)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (text != edited) or row["near_edited"] == 1
    assert not got


def test_batches_of_the_index_leave_the_largest_id(spark, tables):
    folder, data = tables
    groups = collections.defaultdict(list)
    for doc, text, *_ in data:
        groups[(text or "").encode().lower()].append(doc)
    want = {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for d in ids}
    for batches in (1, 5):
        got = exact_duplicates(spark, folder, batches).collect()
        assert len(got) == len(data) and {tuple(r) for r in got} == want


def test_a_fixed_fifth_is_held_out(spark, tables):
    folder, data = tables
    got = document_languages(spark, folder).collect()
    assert {(r["doc_id"], r["held_out"]) for r in got} == {(d, zlib.crc32(str(d).encode()) % 5 == 0) for d, *_ in data}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_the_pipeline_keeps_one_of_each_and_masks_secrets(spark, tmp_path):
    texts = [" ".join(words(i, 80)) for i in range(60)]
    near = texts[0].split()
    near[40] = "other"
    # The password is made up for the test.
    extra = [texts[1].upper(), " ".join(near), "12 34", None, texts[2] + ' password="ab12-cd34"']
    data = [(i, t, "aa" if t else None, "s", len(t or "")) for i, t in enumerate([*texts, *extra])]
    frame(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.collect()} - {None}
    # 60 is the later copy of 1; 61 resembles 0; 62 and 63 have no letter; 64 resembles 2.
    assert kept == set(range(65)) - {1, 61, 62, 63, 64}
    masked = corpus_pipeline.mask_secrets(spark, frame(spark, data[-1:]), "").first()
    assert masked["text"] == texts[2] + ' [SECRET]"' and masked["n_chars"] == len(masked["text"])
