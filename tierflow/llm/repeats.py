"""Remove long passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text import inverse_powers, mix, prefix_hashes, read_documents
from tierflow.session import shared_dir

_GRAM = 32  # bytes hashed to choose a window's landmark
_CELL = 32  # landmark offsets that are compared together where a landmark is very common
_CHUNK = 1_000_000


class Hashes:
    """Hashes of all spans of one length in a byte string; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = prefix_hashes(data)

    def at(self, start: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * inverse_powers(len(self.sums))[start])

    def every(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * inverse_powers(n)[:n])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run starts: the last key must go on by one, the others stay equal."""
    new = np.ones(len(keys[-1]), bool)
    new[1:] = keys[-1][1:] != keys[-1][:-1] + 1
    for key in keys[:-1]:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def landmarks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Where the windows of ``length`` bytes of each text can have their like.

    A window's landmark is the least hash of the 32-byte strings in it (the leftmost, if equal), so
    equal windows have equal landmarks wherever they occur. Yields arrays (text number, landmark,
    first, last, own): all windows that start from ``first`` to ``last`` have that landmark.
    ``own`` marks windows that occur several times in their text; of these only the first
    occurrence is also listed for comparison with other texts.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size < _CHUNK and i < len(texts) - 1:
            continue
        some, base = texts[start : i + 1], start
        start, size = i + 1, 0
        data = np.frombuffer(b"".join(some), np.uint8)
        sizes = np.array([len(t) for t in some])
        ends = np.cumsum(sizes)
        if sizes.max() < length:
            continue
        hashes = Hashes(data)
        gram = hashes.every(_GRAM)
        low = np.uint64((1 << len(data).bit_length()) - 1)
        keys = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
        width = length - _GRAM + 1
        padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        count = len(data) - length + 1
        least = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)
        begin = np.concatenate([np.arange(e - n, e - length + 1) for n, e in zip(sizes, ends, strict=True) if n >= length])
        owner = np.repeat(np.arange(len(some)), np.maximum(0, sizes - length + 1))
        mark = least[begin]
        at = _runs(owner, mark, begin)
        lasts = np.append(at[1:], len(begin)) - 1
        # Landmarks that repeat within a text: compare the windows themselves.
        who, name = owner[at], gram[mark[at]]
        _, place, times = np.unique(mix(name + who.astype(np.uint64)), return_inverse=True, return_counts=True)
        again = times[place] > 1
        offset = ends - sizes
        yield base + who[~again], name[~again], begin[at][~again] - offset[who[~again]], begin[lasts][~again] - offset[who[~again]], np.zeros((~again).sum(), bool)
        if again.any():
            use = np.repeat(again, lasts - at + 1)
            own, b, m = owner[use], begin[use], mark[use]
            _, first, inverse, times = np.unique(
                mix(hashes.at(b, length) + own.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
            )
            for chosen, flag in ((times[inverse] > 1, True), (first[inverse] == np.arange(len(b)), False)):
                o, s, k = own[chosen], b[chosen], m[chosen]
                at = _runs(o, s) if flag else _runs(o, k, s)
                lasts = np.append(at[1:], len(s)) - 1
                if len(s):
                    yield base + o[at], gram[k[at]], s[at] - offset[o[at]], s[lasts] - offset[o[at]], np.full(len(at), flag)


def by_offset(text: bytes, mark: int, first: int, last: int, length: int) -> Iterator[tuple[int, int, int]]:
    """The windows from ``first`` to ``last``, split by how far into them their landmark lies.

    Yields (key, first, last). Equal windows hold their landmark at the same offset, and the key is
    the hash of the bytes that every window with an offset in the same 32 has in common. So equal
    windows get equal keys, whatever text surrounds them.
    """
    grams = Hashes(np.frombuffer(text[last : first + length], np.uint8)).every(_GRAM).view(np.int64)
    at = last + int(np.argmax(grams == mark))
    for cell in range((at - last) // _CELL, (at - first) // _CELL + 1):
        latest = at - cell * _CELL
        core = text[latest : latest - _CELL + 1 + length]
        key = int.from_bytes(hashlib.blake2b(core, digest_size=8).digest(), "big", signed=True)
        yield key, max(first, latest - _CELL + 1), min(last, latest)


class LevelIndex:
    """A family of sorted window arrays whose sizes grow geometrically.

    Each batch gets its own array, ordered by the hash of every window. It is merge-scanned
    against the levels already there; then levels of similar size are merged. A window seen
    before is reported together with its first occurrence, and is not stored again.
    """

    def __init__(self) -> None:
        self.levels: list[dict[str, np.ndarray]] = []

    def add(self, hashes: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Which of the new windows occur in another text, and the (text, start) of older ones
        that are now found to. ``text`` holds text numbers that never change."""
        order = np.lexsort((text, hashes))
        h, t = hashes[order], text[order]
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(h)) - 1
        found = t[first] != t[last]
        fresh = np.ones(len(first), bool)
        old_text, old_start = [], []
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["hash"], h[first]), len(level["hash"]) - 1)
            same = level["hash"][at] == h[first]
            fresh &= ~same
            other = same & ((level["text"][at] != t[first]) | found)
            found |= other | (same & level["told"][at])
            tell = at[other & ~level["told"][at]]
            old_text.append(level["text"][tell])
            old_start.append(level["start"][tell])
            level["told"][tell] = True
        keep = first[fresh]
        if len(keep):
            self.levels.append({"hash": h[keep], "text": t[keep], "start": start[order][keep], "told": found[fresh].copy()})
        while len(self.levels) > 1 and len(self.levels[-1]["hash"]) * 2 > len(self.levels[-2]["hash"]):
            a, b = self.levels.pop(), self.levels.pop()
            both = {k: np.concatenate([b[k], a[k]]) for k in a}
            sort = np.argsort(both["hash"], kind="stable")
            self.levels.append({k: v[sort] for k, v in both.items()})
        out = np.zeros(len(h), bool)
        out[order] = found[group]
        none = np.zeros(0, np.int64)
        return out, (np.concatenate([none, *old_text]), np.concatenate([none, *old_start]))


def _utf8(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, column: int, most: int = _CHUNK) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes in one of its binary columns; a longer value is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        reach = most + (ends[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
        yield batch.slice(start, end - start)
        start = end


def repeated_passages(docs: DataFrame, length: int = 400, hot: int = 20_000) -> DataFrame:
    """What is left of each text without the bytes that some repeated ``length``-byte string covers.

    A string counts as repeated if it also starts anywhere else, in the same text or another one.
    Returns, for each row of ``docs`` (doc_id, text), n_bytes, n_removed, n_spans (maximal removed
    runs) and kept_sha256 of the UTF-8 bytes left. A null text counts as empty.

    Equal texts are handled once. The windows of a landmark that is listed more than ``hot`` times
    are split by their offset to it and the bytes around it, so that they spread over many tasks.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex[:12]}"
    text = F.coalesce(docs["text"], F.lit(""))
    named = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
    key = ["t1", "t2"]

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for who, *columns in landmarks(_utf8(batch.column(2)), length):
                ids = [batch.column(i).take(pa.array(who)) for i in (0, 1)]
                columns[0] = columns[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["t1", "t2", "mark", "first", "last", "own"])

    marks = kept(named.select(*key, "text").mapInArrow(find, "t1 long, t2 long, mark long, first long, last long, own boolean"), "marks")
    texts = kept(named.groupBy(key).agg(F.min("doc_id").alias("one"), F.count("*").alias("copies")), "texts")
    whose = F.struct(*key)
    shared = (
        marks.where("not own").groupBy("mark").agg(F.min(whose).alias("a"), F.max(whose).alias("b"), F.count("*").alias("n"))
        .where("a != b").select("mark", (F.col("n") > hot).alias("hot"))
    )
    wanted = marks.where("not own").join(shared, "mark").groupBy(key).agg(F.collect_set(F.struct("mark", "first", "last", "hot")).alias("places"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows: list[tuple] = []
            for t1, text, places in zip(batch.column(0).to_pylist(), _utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                for p in places:
                    parts = by_offset(text, p["mark"], p["first"], p["last"], length) if p["hot"] else [(p["mark"], p["first"], p["last"])]
                    rows.extend((mark, t1, s, text[s : e + length]) for mark, s, e in parts)
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["mark", "t1", "first", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, before = LevelIndex(), None
        for batch in (part for whole in batches for part in slices(whole, 3)):
            mark = batch.column(0)
            if mark[0].as_py() != before:
                index = LevelIndex()
            before = mark[-1].as_py()
            parts = batch.column(3).to_pylist()
            sizes = np.array([len(p) for p in parts])
            row = np.repeat(np.arange(len(parts)), sizes - length + 1)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
            begin = (np.cumsum(sizes) - sizes)[row] + inside
            hashes = Hashes(np.frombuffer(b"".join(parts), np.uint8)).at(begin, length)
            owner = batch.column(1).to_numpy()[row]
            start = batch.column(2).to_numpy()[row] + inside
            again, (old_text, old_start) = index.add(hashes, owner, start)
            sort = np.lexsort((old_start, old_text))
            for t, s in ((owner[again], start[again]), (old_text[sort], old_start[sort])):
                if len(s):
                    at = _runs(t, s)
                    lasts = np.append(at[1:], len(s)) - 1
                    yield pa.RecordBatch.from_arrays([pa.array(t[at]), pa.array(s[at]), pa.array(s[lasts])], ["t1", "first", "last"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2)):
            out = []
            for text, copies, spans in zip(_utf8(batch.column(2)), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                covered = [(0, len(text))] if copies > 1 and len(text) >= length else [(s["first"], s["last"] + length) for s in spans or []]
                left, end, removed, runs = [], 0, 0, 0
                open_run = False
                for s, e in sorted(covered):
                    if s > end or not open_run:
                        left.append(text[end:s])
                        runs, open_run, end = runs + 1, True, s
                    removed += max(0, e - end)
                    end = max(end, e)
                left.append(text[end:])
                out.append((len(text), removed, runs, hashlib.sha256(b"".join(left)).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["t1", "t2", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    def with_text(facts: DataFrame) -> DataFrame:
        """One row per distinct text: ``facts`` by text, joined with the text itself."""
        same = [named[k] == facts[k] for k in key] + [named["doc_id"].eqNullSafe(facts["one"])]
        return named.join(facts, same).select(named["t1"], named["t2"], named["text"], *[facts[c] for c in facts.columns if c not in (*key, "one")])

    around = with_text(texts.join(wanted, key).drop("copies")).select("t1", "text", "places")
    windows = around.mapInArrow(surroundings, "mark long, t1 long, first long, bytes binary")
    found = windows.repartition("mark").sortWithinPartitions("mark").mapInArrow(compare, "t1 long, first long, last long")
    spans = found.union(marks.where("own").select("t1", "first", "last"))
    spans = kept(spans.groupBy("t1").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "spans")
    done = with_text(texts.join(spans, "t1", "left")).mapInArrow(cut, "t1 long, t2 long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return named.select("doc_id", *key).join(done.dropDuplicates(key).hint("rebalance"), key).drop(*key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur more than once."""
    return repeated_passages(read_documents(spark, tables_dir))
