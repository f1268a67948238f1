"""Reports over the silver fact and the dimensions beyond the four gold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions import parse_day_first
from tierflow.operators.common import changed_columns, keep_extreme
from tierflow.operators.landing import to_bronze_products
from tierflow.schemas import PRODUCT_ATTRIBUTES


def profit_by_country_year(fact: DataFrame) -> DataFrame:
    """Total profit (DECIMAL(30,2)) and line count per customer country and order year."""
    return fact.groupBy("customer_country", F.year("order_date").cast("int").alias("year")).agg(
        F.sum("profit").cast("decimal(30,2)").alias("total_profit"),
        F.count(F.lit(1)).alias("line_count"),
    )


def top_customers_by_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest total profit per order year.

    Ranked by total descending, then customer_id ascending. ``row_number() <= k`` is planned as
    a group limit, so each task keeps only its own top ``k`` per year before the shuffle. Lines are summed
    by name first: Spark would sort them all to find the largest name of each customer.
    """
    per_pair = (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("year"), "customer_id", "customer_name")
        .agg(F.sum("profit").alias("profit"))
        .groupBy("year", "customer_id")
        .agg(
            F.sum("profit").cast("decimal(30,2)").alias("total_profit"),
            F.max("customer_name").alias("customer_name"),
        )
        .where(F.col("total_profit").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.col("total_profit").desc(), F.col("customer_id")))
    return (
        per_pair.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int").alias("rank"), "customer_id", "customer_name", "total_profit")
    )


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode and order year, where both dates parse."""
    od, sd = parse_day_first("order_date"), parse_day_first("ship_date")
    days = F.datediff(sd, od)
    both = lines.select("ship_mode", od.alias("od"), days.alias("days")).where(F.col("days").isNotNull())
    return both.groupBy("ship_mode", F.year("od").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("days").cast("double").alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
        F.sum(F.when(F.col("days") < 0, 1).otherwise(0)).cast("bigint").alias("negative_count"),
    )


def customer_namesakes(history: DataFrame) -> DataFrame:
    """Cleansed names held by two or more current customer ids, with the sorted ids.

    Names are counted first, so the id lists are gathered only for shared names.
    """
    current = history.where((F.col("is_current") == 1) & F.col("customer_id").isNotNull()).select(
        "customer_name", "customer_id"
    ).distinct()
    return (
        current.groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customer_count") >= 2)
    )


def product_catalog_changes(feed: DataFrame) -> DataFrame:
    """Attribute changes of a product between consecutive batches that contained it."""
    typed = to_bronze_products(feed, keep=("landed_at", "line_id"))
    per_batch = keep_extreme(typed, ["landed_at", "product_id"], ["line_id"], last=True)
    by_product = Window.partitionBy("product_id").orderBy("landed_at")
    prev = F.lag(F.struct(*[F.col(c) for c in PRODUCT_ATTRIBUTES])).over(by_product)
    with_prev = per_batch.withColumn("_p", prev).where(F.col("_p").isNotNull())
    new = {c: F.col(c) for c in PRODUCT_ATTRIBUTES}
    old = {c: F.col(f"_p.{c}") for c in PRODUCT_ATTRIBUTES}
    out = with_prev.select(
        "product_id",
        "landed_at",
        changed_columns(new, old, PRODUCT_ATTRIBUTES).alias("changed_columns"),
        F.col("_p.category").alias("old_category"),
        F.col("category").alias("new_category"),
        F.col("_p.price_per_product").alias("old_price"),
        F.col("price_per_product").alias("new_price"),
    )
    return out.where(F.size("changed_columns") > 0)


def profit_reconciliation(
    fact: DataFrame,
    gold: DataFrame,
    by_year: DataFrame,
    by_year_category: DataFrame,
    by_customer_year: DataFrame,
) -> DataFrame:
    """Per order year in the fact, the profit total of each layer and whether all agree."""
    def totals(df: DataFrame, year: F.Column, value: str, name: str) -> DataFrame:
        return df.groupBy(year.alias("year")).agg(F.sum(value).cast("decimal(30,2)").alias(name))

    out = totals(fact, F.year("order_date").cast("int"), "profit", "silver_total")
    parts = [
        totals(gold, F.col("year"), "total_profit", "gold_total"),
        totals(by_year, F.col("year"), "total_profit", "by_year_total"),
        totals(by_year_category, F.col("year"), "total_profit", "by_year_category_total"),
        totals(by_customer_year, F.col("year"), "total_profit", "by_customer_year_total"),
    ]
    for p in parts:
        out = out.alias("a").join(p.alias("b"), F.col("a.year").eqNullSafe(F.col("b.year")), "left").select("a.*", *[
            F.col(f"b.{c}") for c in p.columns if c != "year"
        ])
    names = ["silver_total", "gold_total", "by_year_total", "by_year_category_total", "by_customer_year_total"]
    matches = None
    for n in names[1:]:
        m = F.col("silver_total").eqNullSafe(F.col(n))
        matches = m if matches is None else matches & m
    return out.select("year", *names, matches.alias("matches"))


def assert_reconciled(recon: DataFrame) -> DataFrame:
    """Fail the run when any year's totals disagree; otherwise return the report unchanged."""
    bad = recon.where(~F.col("matches")).select("year").limit(20).collect()
    if bad:
        raise ValueError(f"profit totals disagree for years {[r['year'] for r in bad]}")
    return recon
