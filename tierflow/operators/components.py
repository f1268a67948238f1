"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """Each vertex of ``links`` (a, b) with the smallest vertex it can reach: columns id, root.

    Alternates two steps until nothing changes: a vertex links its larger neighbours, then its
    smaller ones, to the smallest it knows. Distances shrink geometrically, so the number of
    rounds grows with the logarithm of the longest chain, and the links never grow in number.
    Minima are computed before rows are shuffled; each round is checkpointed, so a lost executor
    repeats one round at most. Vertices without a link to another one are not returned.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("v").alias("id")).union(edges.select("u")).distinct().join(
                edges.withColumnsRenamed({"u": "id", "v": "root"}), "id", "left"
            ).select("id", F.coalesce("root", "id").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("u", "v", "m")
        edges = small.select("u", F.col("m").alias("v")).union(small.select("v", "m")).where("u > v").distinct().checkpoint()
