"""SentencePiece encoding by a streaming Viterbi search, and exact decoding."""

from __future__ import annotations

import math
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text import read_documents

_SPACE = "▁"  # how pieces write a space


class PieceCodec:
    """Splits text into the pieces of a SentencePiece model with the highest total score.

    Spaces are written as U+2581, one is put before the text, and characters that no piece
    covers are spelled in byte pieces. So is a U+2581 of the text itself, which makes decoding
    exact for every text.
    """

    def __init__(self, model_path: str, cache_size: int = 100_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.bytes_of: list[bytes] = [b""] * size
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces: dict[str, tuple[float, int]] = {}
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        for i in range(size):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i)
                self.pieces[piece] = (model.get_score(i), i)
                self.bytes_of[i] = piece.replace(_SPACE, " ").encode()
        self.longest = max(map(len, self.pieces))
        # Below any sum of piece scores, so that bytes serve only where no piece does.
        self.byte_score = 2 * min(s for s, _ in self.pieces.values()) - 1
        # The finest words that no piece crosses: every path meets between them, so each is searched on its own.
        letters = re.escape("".join(sorted({*string.ascii_letters, *(c for p in self.pieces for c in p if c.isalpha())})))
        finest = (f"{_SPACE}*(?:[{letters}]+|[^{letters}{_SPACE}]+)|{_SPACE}+", f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        words = (re.compile(w).findall for w in finest)
        self.words = next((w for w in words if all(len(w(p)) == 1 for p in self.pieces)), None)

        codec = self

        class Cache(dict):
            def __missing__(self, word: str) -> list[int]:
                if len(word) >= 32:
                    return [i for part in codec.search(word) for i in part]
                ids = codec.search_word(word)
                if len(self) < cache_size:
                    self[word] = ids
                return ids

        self.ids_of = Cache().__getitem__

    @cached_property
    def endings(self) -> dict[str, tuple[float, int] | None]:
        """Every ending of a piece, so that the search backwards stops early; None: not itself a piece."""
        return {p[i:]: None for p in self.pieces for i in range(len(p))} | self.pieces

    @cached_property
    def tree(self) -> dict:
        """The pieces by their characters, one after another; a piece's score and id lie under None."""
        root: dict = {}
        for piece, found in self.pieces.items():
            node = root
            for char in piece:
                node = node.setdefault(char, {})
            node[None] = found
        return root

    def search_word(self, word: str) -> list[int]:
        """The ids that :meth:`search` finds, for a word short enough to be held whole; takes less time."""
        score, back = [-math.inf] * (len(word) + 1), [(0, ())] * (len(word) + 1)
        score[0] = 0.0
        for start, char in enumerate(word):
            base, node = score[start], self.tree
            if char not in self.pieces:
                codes = tuple(self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass"))
                total = base + self.byte_score * len(codes)
                if total > score[start + 1]:
                    score[start + 1], back[start + 1] = total, (start, codes)
            for end in range(start, len(word)):
                node = node.get(word[end])
                if node is None:
                    break
                found = node.get(None)
                if found and base + found[0] >= score[end + 1]:
                    score[end + 1], back[end + 1] = base + found[0], (start, found[1:])
        return self._path(back, len(word))

    def search(self, text: Iterator[str] | str) -> Iterator[list[int]]:
        """Ids of a stream of characters, committed as soon as they are certain.

        Only the last ``longest`` boundaries can still be extended. When the best paths to all of
        them run through one boundary, everything before it is final and is handed out, so memory
        does not grow with the text.
        """
        endings, longest = self.endings.get, self.longest
        held, base = "", 0  # characters since the last commit, and where they start
        score, back = [0.0], [(0, ())]
        at = 0
        for at, char in enumerate(text, 1):
            held += char
            end = at - base
            best, link = -math.inf, (0, ())
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                found = endings(held[start:end], False)
                if found:
                    total = score[start] + found[0]
                    if total > best:
                        best, link = total, (start, (found[1],))
                elif found is False:
                    break
            if char not in self.pieces:
                codes = tuple(self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass"))
                total = score[end - 1] + self.byte_score * len(codes)
                if total > best:
                    best, link = total, (end - 1, codes)
            score.append(best)
            back.append(link)
            if end >= 2 * longest and end % longest == 0:
                meet = self._meeting(back, end)
                if meet:
                    yield self._path(back, meet)
                    held, base = held[meet:], base + meet
                    score = score[meet:]
                    back = [(0, ())] + [(b - meet, ids) for b, ids in back[meet + 1 :]]
        yield self._path(back, at - base)

    def _meeting(self, back: list, end: int) -> int:
        """The last boundary that the best paths to all open boundaries share."""
        open_ends = set(range(end - self.longest + 1, end + 1))
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(back[last][0])
        return open_ends.pop()

    @staticmethod
    def _path(back: list, end: int) -> list[int]:
        parts = []
        while end > 0:
            end, ids = back[end]
            parts.append(ids)
        return [i for ids in reversed(parts) for i in ids]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; an empty text has none."""
        if not text:
            return []
        out: list[int] = []
        # A U+2581 of the text itself goes to byte pieces, apart from the spaces.
        for k, plain in enumerate((" " + text).split(_SPACE)):
            if k:
                out += [self.byte_ids[b] for b in _SPACE.encode()]
            written = plain.replace(" ", _SPACE)
            if self.words:
                for word in self.words(written):
                    out += self.ids_of(word)
            elif written:
                out += [i for part in self.search(written) for i in part]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that :meth:`encode` was given."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def shared_codec(model_path: str) -> PieceCodec:
    """One codec for all tasks of a worker process, which so know each other's words."""
    return PieceCodec(model_path)


def encode_pieces(text: Column, model_path: str) -> Column:
    """The piece ids of a text column; null stays null."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(model_path)
        for batch in batches:
            yield pd.Series([None if t is None else codec.encode(t) for t in batch], dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The texts of a column of piece ids; null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(model_path)
        for batch in batches:
            yield pd.Series([None if x is None else codec.decode(np.asarray(x, int).tolist()) for x in batch], dtype=object)

    return decode(ids)


def encode_and_restore(text: Column, model_path: str) -> Column:
    """The piece ids of a text column, and whether decoding them gives the text again.

    Both happen in one worker process, so each task holds one codec.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared_codec(model_path)
        for batch in batches:
            ids, restored = [np.zeros(0, np.int32)], []
            for value in batch:
                text = value.as_py()
                found = codec.encode(text or "")
                restored.append(codec.decode(found) == text if text else True)
                ids.append(np.array(found, np.int32))
            # One flat array: as Python lists, the ids of a batch would take ten times the memory.
            ends = pa.array(np.cumsum([len(x) for x in ids]), pa.int32())
            kind = pa.list_(pa.field("element", pa.int32()))
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)), type=kind, mask=batch.is_null())
            yield pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode(text)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32k-piece ids of every document, and whether decoding them gives its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    encoded = docs.select("doc_id", encode_and_restore(F.col("text"), path).alias("found")).select("doc_id", "found.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
