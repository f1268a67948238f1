"""Pack tokenised documents into training sequences of equal capacity and balanced cost."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.text import read_documents

SCHEMA = (
    "doc_id long, start long, length long, ids array<int>, doc_tokens long, "
    "sequence_id long, offset long"
)

# The byte-level pre-tokeniser's pattern for Latin text. Other text goes to the tokenizer whole.
_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    Byte-level BPE never merges across its pre-tokeniser's words, so the ids of up to
    ``cache_size`` words are remembered. The ids equal those of the tokenizer file for every text.
    """

    def __init__(self, path: str, cache_size: int = 250_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write unprintable bytes as the characters from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(byte[c] for c in token): i
            for token, i in self.whole.get_vocab(with_added_tokens=False).items()
            if token not in self.special
        }
        words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

        class Cache(dict):
            def __missing__(self, word: str) -> bytes:
                ids = np.array(words.encode_ordinary(word), "<u4").tobytes()
                if len(self) < cache_size:
                    self[word] = ids
                return ids

        self.ids_of = Cache().__getitem__

    def __call__(self, text: str) -> bytes:
        if _NOT_LATIN.search(text) or any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.ids_of, _WORDS.findall(text)))


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place pieces in as few sequences as can hold them; returns (piece, from, length, sequence).

    Longest first, each piece goes to the sequence with the lowest estimated cost (``linear * n +
    quadratic * n**2`` summed over its pieces) that still has room. A piece that fits nowhere
    whole is cut into the largest gaps, so that all sequences together waste less than one.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed, rest = [], []

    def put(piece: int, start: int, n: int, sequence: int) -> None:
        placed.append((piece, start, n, sequence))
        room[sequence] -= n
        cost[sequence] += linear * n + quadratic * n * n

    for piece in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[piece])
        best = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[best] >= n:
            put(piece, 0, n, best)
        else:
            rest.append(piece)
    for piece in rest:
        start, n = 0, int(lengths[piece])
        while start < n:
            gap = int(np.argmax(room))
            part = min(n - start, int(room[gap]))
            put(piece, start, part, gap)
            start += part
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1.0 / 2048,
    window_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of ``capacity``.

    Returns one row per piece: its document, where it starts there, its length, its token ids,
    the document's token count, and its place in a sequence. ``end_id`` closes each
    document. Each task packs its own rows, ``window_tokens`` at a time, so nothing is shuffled,
    memory is bounded, and each window wastes less than one sequence. A null text counts as
    empty; repeated rows are packed as often as they come; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        tails: list[tuple] = []
        waiting = 0

        def pack_tails() -> None:
            nonlocal next_sequence
            if not tails:
                return
            used: dict[int, int] = {}
            sizes = np.array([len(t[2]) // 4 for t in tails])
            for piece, start, n, sequence in balance(sizes, capacity, linear, quadratic):
                doc, at, ids, total = tails[piece]
                offset = used.get(sequence, 0)
                used[sequence] = offset + n
                part = ids[4 * start : 4 * (start + n)]
                rows.append((doc, at + start, n, part, total, next_sequence + sequence, offset))
            next_sequence += len(used)
            tails.clear()

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            rows.clear()
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            arrays = [pa.array(c, pa.int64()) for i, c in enumerate(columns) if i != 3]
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            arrays.insert(3, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns[3]), "<i4"))))
            return pa.RecordBatch.from_arrays(arrays, names)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                whole = total - total % capacity
                for at in range(0, whole, capacity):
                    rows.append((doc, at, capacity, ids[4 * at : 4 * (at + capacity)], total, next_sequence, 0))
                    next_sequence += 1
                    if len(rows) * capacity >= window_tokens:
                        yield out()
                if whole < total:
                    tails.append((doc, whole, ids[4 * whole :], total))
                    waiting += total - whole
                if waiting >= window_tokens:
                    pack_tails()
                    waiting = 0
            if rows:
                yield out()
        pack_tails()
        yield out()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, SCHEMA)


def digest_ids(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers, for ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            data = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            ends = 4 * np.cumsum([0, *ids.value_lengths().to_pylist()])
            digests = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.set_column(3, "ids_crc32", pa.array(digests, pa.int64()))

    return pieces.mapInArrow(run, SCHEMA.replace("ids array<int>", "ids_crc32 long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 2,048-token sequences with the 50k byte-level vocabulary.

    The ids of each piece are given by their digest.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digest_ids(pack_documents(read_documents(spark, tables_dir), path))
