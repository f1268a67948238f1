from __future__ import annotations

import collections
import contextlib
import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, frame, rows
from tierflow.llm.packing import digest_ids, pack_documents
from tierflow.llm.piece_codec import PieceCodec, decode_pieces, document_pieces, encode_pieces
from tierflow.llm.sharding import fill_table, place

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_every_token_is_packed_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    data = [*rows(), (5000, "end<|endoftext|> here \x1c x² ", None, None, None)]
    packed = pack_documents(frame(spark, data).coalesce(1), path, capacity=256)
    pieces = packed.collect()
    digests = {(p["sequence_id"], p["offset"]): p["ids_crc32"] for p in digest_ids(packed).collect()}
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter()
    for doc, text, *_ in data:
        want[(doc, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)] += 1
    sequences, texts = collections.defaultdict(list), {ids[0]: ids[1:] for ids in want}
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        if p["doc_id"] is not None:
            ids = np.array(texts[p["doc_id"]][p["start"] : p["start"] + p["length"]], "<u4")
            assert p["ids"] == ids.tolist() and p["doc_tokens"] == len(texts[p["doc_id"]])
            assert zlib.crc32(ids.tobytes()) == digests[p["sequence_id"], p["offset"]]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    total = sum((len(ids) - 1) * n for ids, n in want.items())
    assert sum(p["length"] for p in pieces) == total
    assert len(sequences) == -(-total // 256)


@needs_tokenizers
def test_pieces_decode_to_the_same_text(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = frame(spark).withColumn("ids", encode_pieces(F.col("text"), path))
    back = docs.select("text", decode_pieces(F.col("ids"), path).alias("back"), "ids").collect()
    assert all(r["text"] == r["back"] for r in back) and len(back) == len(rows())


@needs_tokenizers
def test_documents_are_encoded_and_restored_by_one_worker(spark, tmp_path):
    frame(spark).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_pieces(spark, str(tmp_path))
    codec = PieceCodec(os.path.join(FOLDER, "piece_bpe_32k.model"))
    texts = {doc: text for doc, text, *_ in rows() if doc is not None}
    for r in found.where("doc_id IS NOT NULL").collect():
        text = texts[r["doc_id"]]
        assert r["restored"] and r["ids"] == (None if text is None else codec.encode(text))
    with contextlib.redirect_stdout(out := io.StringIO()):
        found.explain()
    assert out.getvalue().count("ArrowEvalPython") == 1


@needs_tokenizers
def test_streaming_search_finds_the_best_path():
    codec = PieceCodec(os.path.join(FOLDER, "piece_bpe_32k.model"))
    score = {i: s for s, i in codec.pieces.values()}
    text = "▁" + "▁".join(r[1] for r in rows()[:3]).replace(" ", "▁")
    parts = list(codec.search(text))
    assert len(parts) > 10  # committed on the way, not at the end
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - codec.longest), end):
            found = codec.pieces.get(text[start:end])
            if found:
                best[end] = max(best[end], best[start] + found[0])
    assert sum(score[i] for part in parts for i in part) == pytest.approx(best[-1])


@needs_tokenizers
def test_words_are_searched_once_whatever_surrounds_them():
    codec = PieceCodec(os.path.join(FOLDER, "piece_bpe_32k.model"))
    searched, search_word = [], codec.search_word
    codec.search_word = lambda word: searched.append(word) or search_word(word)
    text = 'Trees, trees; (trees) "trees"\ntrees. 4711trees² \u4e16x\u754c'
    whole = [i for part in codec.search("▁" + text.replace(" ", "▁")) for i in part]
    assert codec.encode(text) == whole and codec.decode(whole) == text
    assert sorted(w for w in searched if "trees" in w) == ["trees", "▁trees"]


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(7)]
    table = fill_table(shards, 1009)
    sizes = collections.Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = fill_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 6)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError, match="prime"):
        fill_table(shards, 1000)
    placed = place(frame(spark).withColumn("_slot", F.lit(1)), F.col("doc_id"), shards)
    assert placed.count() == len(rows()) and placed.columns == [*frame(spark).columns, "_slot", "shard"]
    assert place(spark.createDataFrame([], SCHEMA), F.col("doc_id"), shards).count() == 0
