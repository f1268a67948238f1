"""Prefix trie of conversations: what they share from their first turn on.

The turns of a conversation become columns, ``WIDTH`` to a block. One ROLLUP over the columns of a block
aggregates all its prefixes together, and ``grouping_id`` tells their lengths. Long
conversations go on in further blocks. Each is keyed by the node at which the block before it ended, so all blocks of
all conversations go through the same aggregate and no step waits for a shorter prefix.

A second ROLLUP carries sums up the trie. Each node belongs to its smallest conversation. A
conversation thus owns the end of its path and shares the start with smaller ones, and sums over
a node's members give sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 4
_STRETCH = 1024  # turn numbers that one task puts in order
_IDS_TOGETHER = 16  # bits: at most 65,536 conversation ids are joined in one row
_SLOTS = [f"t{i}" for i in range(WIDTH)]
_PATH = ["block", "key1", "key2", "before"]


def numbered_turns(talks: DataFrame) -> DataFrame:
    """The turns of ``talks`` (conv_id, turn, role, text) in order: conv_id, place, turn, chars.

    ``place`` counts from 0 in the order of turn (null first), role and text; repeated rows are turns
    of their own. ``turn`` is a digest of role and text, null counting as empty, and ``chars`` the length of the text.
    Rows without a conv_id belong to no conversation and are left out. A very long conversation is put in order
    by stretches of its turn numbers, in several tasks.
    """
    stretch = F.floor(F.col("turn") / _STRETCH)
    rows = talks.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(stretch, F.lit(-(1 << 62))).alias("stretch"),
        F.col("turn").alias("number"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("number"), "role", "text")
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    placed = rows.select(
        "conv_id",
        "stretch",
        (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.unhex(F.md5(content.cast("binary"))).alias("turn"),
        F.char_length("text").cast("long").alias("chars"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "stretch").count().select("conv_id", "stretch", F.sum("count").over(earlier).alias("start"))
    # Only conversations with several stretches have rows here; for all others the join is empty.
    starts = starts.where("start > 0")
    return placed.join(starts, ["conv_id", "stretch"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("start", F.lit(0))).alias("place"), "turn", "chars"
    )


def _digest(columns: list[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _node(level: int, seed: int) -> Column:
    """Half of the key of the node that ``level`` turns of a block lead to."""
    if level == 0:
        return F.col(f"key{seed}")
    path = [F.col(f"{slot}.turn") for slot in _SLOTS[:level]]
    return F.col(f"key{seed}").bitwiseXOR(_digest([F.col("block"), F.lit(level), *path], seed))


def _at_level(level: Column, value) -> Column:
    """``value(i)`` for the row's own level i."""
    out = value(WIDTH)
    for i in range(WIDTH):
        out = F.when(level == i, value(i)).otherwise(out)
    return out


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: the key of its start, characters before it and its turns."""
    content = F.struct("turn", "chars")
    slots = [
        F.max(F.when(F.pmod("place", F.lit(WIDTH)) == i, content)).alias(slot) for i, slot in enumerate(_SLOTS)
    ]
    blocks = turns.groupBy("conv_id", F.coalesce(F.floor(F.col("place") / WIDTH), F.lit(0)).alias("block")).agg(
        *slots, F.coalesce(F.sum("chars"), F.lit(0)).alias("chars")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv_id")
    path = [F.col(f"{slot}.turn") for slot in _SLOTS]
    steps = {f"key{seed}": _digest([F.col("block"), F.lit(WIDTH), *path], seed) for seed in (1, 2)}
    return blocks.select(
        "conv_id",
        "block",
        *[F.coalesce(F.bit_xor(step).over(earlier), F.lit(0)).alias(name) for name, step in steps.items()],
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"),
        F.sum("chars").over(every).alias("total"),
        (F.col("block") == F.max("block").over(every)).alias("last"),
        *_SLOTS,
    )


def _rollup(blocks: DataFrame, measures: list[Column]) -> DataFrame:
    """Aggregate every prefix: one row per node with its key, depth and the characters above it."""
    prefixes = F.grouping_id()
    # GROUP BY the path, ROLLUP of the slots: the path's columns are packed, so that they never roll up.
    packed = blocks.withColumn("path", F.struct(*_PATH))
    rolled = packed.rollup("path", *_SLOTS).agg(prefixes.alias("rolled"), *measures).where("path is not null")
    # grouping_id has a bit for each slot that a group leaves out: 0, 1, 3, 7 ...
    level = F.lit(WIDTH) - F.bit_count("rolled")
    nodes = rolled.select("path.*", *_SLOTS, level.alias("level"), *[c for c in rolled.columns if c not in ("path", "rolled", *_SLOTS)])
    present = _at_level(F.col("level"), lambda i: F.col(_SLOTS[i - 1]).isNotNull() if i else F.col("block") == 0)
    nodes = nodes.where(present)
    above = _at_level(F.col("level"), lambda i: sum((F.col(f"{s}.chars") for s in _SLOTS[: max(0, i - 1)]), F.col("before")))
    keys = [_at_level(F.col("level"), lambda i, seed=seed: _node(i, seed)).alias(f"node{seed}") for seed in (1, 2)]
    parents = [
        _at_level(F.col("level"), lambda i, seed=seed: _node(i - 1, seed) if i else F.lit(None).cast("long")).alias(f"parent{seed}")
        for seed in (1, 2)
    ]
    others = [c for c in nodes.columns if c not in (*_PATH, *_SLOTS, "level")]
    return nodes.select(*keys, *parents, (F.col("block") * WIDTH + F.col("level")).alias("depth"), above.alias("above"), *others)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts joined by commas; rows come ordered by node and part."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("node1", "node2", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _hashed(done)
    if node:
        yield _hashed([(*node, digest.hexdigest())])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    columns = [[r[i] for r in rows] for i in range(3)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["node1", "node2", "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """Per node at which conversations end: the digest of their ids, ascending.

    Ids are joined in groups of bounded size first, so a node where very many conversations end is
    sorted by many tasks and read as a stream by the one that hashes it.
    """
    size = sum((F.col(s).isNotNull().cast("int") for s in _SLOTS), F.lit(0))
    ends = blocks.where("last").select(
        "conv_id", *[_at_level(size, lambda i, seed=seed: _node(i, seed)).alias(f"node{seed}") for seed in (1, 2)]
    )
    part = F.shiftright("conv_id", _IDS_TOGETHER).alias("part")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy("node1", "node2", part).agg(joined.alias("ids"))
    ordered = parts.repartition("node1", "node2").sortWithinPartitions("node1", "node2", "part").drop("part")
    return ordered.mapInArrow(_hash_lists, "node1 long, node2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of ``turns`` (conv_id, place, turn, chars), one row per distinct prefix.

    Places count from 0 without gaps; a conversation without turns has one row with a null place. The
    root has depth 0 and every conversation as a member. Columns: conv_id (smallest member),
    depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (over the subtree: members but one, times characters of the node's turn) and ends_sha256
    (digest of the ids of the members that end there, ascending and joined by commas). An empty table has no nodes.
    """
    blocks = _blocks(turns).checkpoint()
    node, parent = ["node1", "node2"], ["parent1", "parent2"]
    first = _rollup(blocks, [F.min("conv_id").alias("conv_id")]).checkpoint()
    children = first.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed({"parent1": "node1", "parent2": "node2"})
    first = first.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    # What a conversation shares with smaller ones, and whether its end is a leaf that it owns.
    own = first.groupBy("conv_id").agg(
        F.min("above").alias("shared"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf")
    )
    measured = blocks.join(own, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", F.lit(0))}
    )
    sums = _rollup(
        measured, [F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("shared").alias("all_shared")]
    ).select(*node, "n_convs", "n_leaves", "all_shared")
    above = first.select(F.col("node1").alias("parent1"), F.col("node2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    owners = own.select("conv_id", F.col("shared").alias("own_shared"))
    whole = first.join(sums, node).join(above, parent, "left").join(owners, "conv_id").join(_ends(blocks), node, "left")
    saved = F.col("all_shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("above")
    return whole.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("n_leaves").cast("long").alias("n_leaves"),
        saved.cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
