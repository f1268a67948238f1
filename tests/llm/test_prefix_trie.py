from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tierflow.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, source string"


def trie_by_hand(rows: list[tuple]) -> list[tuple]:
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
        ends[tuple(path)].append(c)
    out = []
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(len(r) > len(q) and r[: len(q)] == q for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        parent = members[p[:-1]][0] if p else None
        digest = hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
        out.append((convs[0], len(p), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


def conversations() -> list[tuple]:
    """Turns made up for the test: few different ones, so that prefixes of all lengths are shared."""
    rng = random.Random(5)
    rows = []
    for c in range(120):
        for t in range(rng.choice([1, 2, 4, 5, 8, 9, 13])):
            rows.append((c * 7, t * 2, "user" if t % 2 else "assistant", rng.choice(["yes", "no é\U0001f600"]) * (1 + t % 3), None))
    rows += [(r[0] + 3, *r[1:]) for r in rows if r[0] % 5 == 0]
    odd = [(1000, None, "user", "late", None), (1000, None, None, None, "s"), (1000, 0, None, "", None), (1000, 0, None, "", None)]
    odd += [(1001, 5000 * i, "user", str(i // 9), None) for i in range(20)]
    odd += [(None, 1, "user", "nobody", None), (200_000, 0, "assistant", "yes", None), (-5, 0, "assistant", "yes", None)]
    return rows + odd


def test_trie_equals_one_built_by_hand(spark):
    rows = conversations()
    got = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(map(tuple, got), key=str) == trie_by_hand(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(3, None, None, None), (1, None, None, None)], "conv_id long, place long, turn binary, chars long")
    only = [tuple(r) for r in prefix_trie(turns).collect()]
    assert only == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]
    assert not prefix_trie(turns.where("false")).count()
