"""Approximate answers from mergeable sketches: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions import parse_day_first


def approx_active_customers_by_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per order year by HyperLogLog++ (relative std. error ``rsd``)."""
    year = F.year(parse_day_first("order_date")).cast("int")
    return (
        lines.select(year.alias("year"), "customer_id")
        .where(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
    )


def approx_frequent_customers(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer codes holding at least ``share`` of all lines, with their line counts.

    Pass one builds a frequent-items summary (mergeable across tasks) at half the threshold,
    which cannot miss a code above it and holds at most ``2 / share`` candidates. Pass two
    counts just those candidates, so the counts are exact and the candidate list shipped to
    the tasks has a proven size bound.
    """
    total = lines.count()
    found = lines.stat.freqItems(["customer_id"], support=share / 2).collect()[0][0]
    candidates = [c for c in found if c is not None]
    counted = (
        lines.where(F.col("customer_id").isin(candidates))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("double").alias("line_count"))
    )
    return counted.where(F.col("line_count") >= F.lit(share * total))


def approx_profit_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Line count and approximate median and 90th percentile profit per product category.

    ``percentile_approx`` merges per-task summaries, with rank error about 1 / ``accuracy``.
    """
    q = F.percentile_approx(F.col("profit").cast("double"), [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("profit").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select("product_category", "line_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
