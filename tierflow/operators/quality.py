"""Data-quality outputs: quarantines of landing records and unmatched fact keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.money import PLAIN_DECIMAL
from tierflow.operators.cleanse import cleanse_customer_fields
from tierflow.operators.enrich import current_versions
from tierflow.operators.landing import customer_rows
from tierflow.schemas import INVALID_PHONE, MISSING_NAME

EDGE_WHITESPACE = r"^\s+|\s+$"


def product_feed_rejects(feed: DataFrame) -> DataFrame:
    """Product records with a missing or padded key or an unusable price, first reason only."""
    pid = F.col("product_id")
    trimmed = F.regexp_replace(pid, EDGE_WHITESPACE, "")
    price = F.col("price_per_product")
    reason = (
        F.when(pid.isNull() | (trimmed == ""), F.lit("missing_id"))
        .when(pid != trimmed, F.lit("padded_id"))
        .when(price.isNull(), F.lit("missing_price"))
        .when(~price.rlike(PLAIN_DECIMAL), F.lit("bad_price"))
    )
    return feed.select(
        "line_id", "landing_file", "product_id", price.alias("price_text"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def customer_sheet_rejects(sheet: DataFrame) -> DataFrame:
    """Worksheet rows the customer dimension drops, cannot key, supersedes, or keeps with an
    invalid phone; the first reason that applies. Cleansing is applied before judging."""
    rows = cleanse_customer_fields(customer_rows(sheet))
    name = F.col("customer_name")
    survives = name.isNotNull() & (name != F.lit(MISSING_NAME))
    same_key = Window.partitionBy("snapshot_at", "customer_id")
    newest_survivor = F.max(F.when(survives, F.col("row_id"))).over(same_key)
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing_id"))
        .when(~survives, F.lit("missing_name"))
        .when(newest_survivor > F.col("row_id"), F.lit("repeated_id"))
        .when(F.col("phone") == F.lit(INVALID_PHONE), F.lit("invalid_phone"))
    )
    return rows.select("row_id", "snapshot_at", "customer_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unmatched_order_keys(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Product and customer codes of order lines that match no dimension row.

    Lines are first reduced to one row per code (partial aggregation), so the join sees distinct
    codes rather than every line. It is an outer join, because Spark would move an anti join ahead of
    the aggregation and sort all lines for it. A NULL code never matches and gives one row.
    """
    def side(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_code = lines.groupBy(F.col(key).alias("code")).agg(
            F.count(F.lit(1)).alias("line_count"), F.min("landed_at").alias("first_landed_at")
        )
        keys = dim.select(F.col(key).alias("_dim_key"))
        missing = per_code.join(keys, F.col("code") == F.col("_dim_key"), "left").where("_dim_key is null")
        return missing.select(F.lit(kind).alias("kind"), "code", "line_count", "first_landed_at")

    return side("product", "product_id", products).unionByName(
        side("customer", "customer_id", current_versions(customers))
    )
