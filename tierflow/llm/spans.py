"""Marked spans of text: their notation, and running a span finder over a table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, start, end (code points, end exclusive)


def notation(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < e and s < end for _, s, e in spans)


def training_excerpts(docs: DataFrame, pattern: str, rows: int, chars: int = 400) -> list[str]:
    """Excerpts of about ``rows`` distinct texts that match ``pattern``, those with the lowest hashes.

    An excerpt has at most ``chars`` characters and lies around the first match. At least one text
    is taken if any matches, however often one text repeats.
    """
    found = docs.where(F.col("text").rlike(pattern)).select("text")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # All copies of a text are drawn together, so texts are counted, not rows.
    texts, least = found.agg(F.approx_count_distinct("text"), F.min(drawn)).first()
    first = F.greatest(F.lit(1), F.regexp_instr("text", F.lit(pattern)) - chars // 2)
    some = found.where(drawn <= max(least or 0.0, rows / max(1, texts)))
    return sorted(r[0] for r in some.select(F.substring(F.col("text"), first, F.lit(chars))).distinct().collect())


def scan(
    docs: DataFrame,
    find: Callable[[list[str]], list[tuple[list[Span], list[Span]]]],
    kinds: tuple[str, ...],
) -> DataFrame:
    """Spans of every text of ``docs`` (doc_id, text), one row per row.

    ``find`` gives the rule-based spans and all spans of each text. The columns are doc_id, a
    count ``n_<kind>`` of the rule-based spans per kind, base_sha256 (digest of their notation)
    and spans (the notation of all). A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find([t or "" for t in batch.column(1).to_pylist()])
            out = {"doc_id": batch.column(0)}
            for kind in kinds:
                out[f"n_{kind}"] = pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64())
            digests = [hashlib.sha256(notation(base).encode()).hexdigest() for base, _ in found]
            out["base_sha256"] = pa.array(digests, pa.string())
            out["spans"] = pa.array([notation(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    counts = ", ".join(f"n_{kind} long" for kind in kinds)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(docs["doc_id"], docs["text"])
    return rows.mapInArrow(run, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
