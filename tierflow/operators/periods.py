"""Profit and customers over time: as things stood when ordering, at each close, and by cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions import parse_day_first, round_cents, utc_date
from tierflow.schemas import UNKNOWN


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def segment_profit_at_order_date(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly profit and line count per segment that the customer had on the order date.

    ``lines`` has customer_id, order_date and profit as in the fact, ``history`` is a Type 2 customer history. The version valid at
    00:00 UTC of the order date counts; an order before the first version takes that one. The
    segment is ``unknown`` where it is NULL or no version applies.

    Lines are summed per customer and day first. The versions of a customer travel as one array, so
    a line meets one row however many versions there are.
    """
    days = lines.groupBy("customer_id", "order_date").agg(F.sum("profit").alias("profit"), F.count("*").alias("lines"))
    versions = history.where("customer_id is not null").groupBy(F.col("customer_id").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "segment"))).alias("_versions")
    )
    at = F.timestamp_seconds(F.unix_date("order_date").cast("long") * 86_400)
    valid = F.get(F.filter("_versions", lambda v: (v.valid_from <= at) & (at < v.valid_to)), F.lit(0))
    first = F.get("_versions", F.lit(0))
    segment = F.when(at < first.valid_from, first.segment).otherwise(valid.segment)
    joined = days.join(versions, F.col("customer_id") == F.col("_key"), "left")
    return joined.groupBy(_month("order_date").alias("order_month"), F.coalesce(segment, F.lit(UNKNOWN)).alias("segment")).agg(
        F.sum("profit").cast("decimal(30,2)").alias("total_profit"), F.sum("lines").alias("line_count")
    )


def profit_restatements(lines: DataFrame) -> DataFrame:
    """Lines and profit of each order month as they stood at the end of every month in which lines landed.

    ``lines`` are landing rows. Everything after the first aggregation has a row per pair of months.
    """
    profit = round_cents("profit")
    added = lines.groupBy(
        _month(parse_day_first("order_date")).alias("order_month"), _month(utc_date("landed_at")).alias("close_month")
    ).agg(F.count("*").alias("lines"), F.sum(profit).alias("profit"))
    added = added.checkpoint()
    closes = [r[0] for r in added.select("close_month").distinct().orderBy("close_month").collect()]
    every = F.array(*[F.lit(c) for c in closes]).cast("array<date>")
    first = added.groupBy("order_month").agg(F.min("close_month").alias("first"))
    grid = first.select("order_month", F.explode(F.filter(every, lambda c: c >= F.col("first"))).alias("close_month"))
    so_far = Window.partitionBy("order_month").orderBy("close_month")
    same = F.col("g.order_month").eqNullSafe(F.col("a.order_month")) & (F.col("g.close_month") == F.col("a.close_month"))
    return grid.alias("g").join(added.alias("a"), same, "left").select("g.*", "lines", "profit").select(
        "order_month",
        "close_month",
        F.sum("lines").over(so_far).alias("line_count"),
        F.sum("profit").over(so_far).cast("decimal(30,2)").alias("total_profit"),
        F.coalesce("profit", F.lit(0)).cast("decimal(30,2)").alias("added_profit"),
    )


def customer_lifetime_value(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Profit, number of orders and first and last order month of every current customer id.

    Lines are combined per order first, so orders are counted without gathering their ids.
    """
    orders = fact.where("customer_id is not null").groupBy("customer_id", "order_id").agg(
        F.sum("profit").alias("profit"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    value = orders.groupBy("customer_id").agg(
        F.sum("profit").cast("decimal(30,2)").alias("total_profit"),
        F.count("order_id").alias("order_count"),
        _month(F.min("first")).alias("first_order_month"),
        _month(F.max("last")).alias("last_order_month"),
    )
    ids = current.where("customer_id is not null").select("customer_id").distinct()
    return ids.join(value, "customer_id", "left").fillna(0, ["order_count"])


def category_margin_by_month(fact: DataFrame) -> DataFrame:
    """Profit over price per order month and product category, from lines that have both."""
    both = F.col("profit").isNotNull() & F.col("price").isNotNull()
    sums = fact.groupBy(_month("order_date").alias("order_month"), "product_category").agg(
        F.sum(F.when(both, F.col("profit"))).cast("decimal(30,2)").alias("total_profit"),
        F.sum(F.when(both, F.col("price"))).alias("total_price"),
    )
    return sums.withColumn("margin", F.try_divide(F.col("total_profit").cast("double"), F.col("total_price")))


def customer_retention_cohorts(lines: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again, by months since then."""
    month = _month(parse_day_first("order_date"))
    active = lines.select("customer_id", month.alias("month")).where("customer_id is not null and month is not null").distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    # All customers of a cohort order in its first month.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
