"""Stable placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text import read_documents

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Which shard (by number in ``shards``) owns each slot.

    Each shard prefers the slots in an order of its own: start at an offset and go on by a fixed
    step, both from a hash of its name. ``slots`` must be prime, so the order visits every slot.
    The shards take turns, each claiming its next free slot. Their shares differ by at most one
    slot, and when a shard leaves, nearly all slots of the others stay where they are.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % slots
        step = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        order.append((offset, step))
    owner, turn, free = [-1] * slots, [0] * len(shards), slots
    while free:
        for shard, (offset, step) in enumerate(order):
            while owner[slot := (offset + turn[shard] * step) % slots] >= 0:
                turn[shard] += 1
            owner[slot] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; null keys share one slot."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def place(rows: DataFrame, key: Column, shards: list[str], column: str = "shard", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the name of the shard that holds ``key`` in ``column``.

    The table has a fixed number of small rows, whatever the size of ``rows``, and is broadcast:
    placement is one hash lookup and shuffles nothing. ``column`` must not be a column of ``rows``.
    """
    if column.lower() in (c.lower() for c in rows.columns):
        raise ValueError(f"rows already have a column {column}")
    listed = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = (
        rows.sparkSession.range(1)
        .select(F.posexplode(listed).alias("_slot", "_owner"))
        .select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard_name"))
    )
    held = rows.select(F.struct("*").alias("_row"), slot_of(key, slots).alias("_slot"))
    placed = held.join(F.broadcast(table), "_slot").select("_row.*", F.col("_shard_name").alias(column))
    return placed


def document_shards(spark: SparkSession, tables_dir: str, count: int = 64) -> DataFrame:
    """The shard of every document, and the one it would move to if the last shard were lost."""
    docs = read_documents(spark, tables_dir).select("doc_id", F.octet_length("text").alias("n_bytes"))
    shards = [f"shard-{i:03d}" for i in range(count)]
    now = place(docs, F.col("doc_id"), shards, "shard")
    return place(now, F.col("doc_id"), shards[:-1], "shard_without_last")
