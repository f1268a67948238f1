"""Star enrichment of order lines with product and customer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.schemas import ENRICHED_ATTRIBUTES, ORDER_COLUMNS, UNKNOWN


def current_versions(customers: DataFrame) -> DataFrame:
    """Current versions of a Type 2 dimension; a dimension without ``is_current`` is used whole."""
    if "is_current" in customers.columns:
        return customers.where(F.col("is_current") == 1)
    return customers


def enrich_orders(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join order lines to product and customer attributes, ``unknown`` for misses.

    Adds product_category, product_sub_category, customer_name and customer_country. A NULL or
    unmatched key, or a NULL attribute, gives ``unknown``. Keys are compared exactly. With one
    row per key in each dimension the row count is unchanged; a dimension holding several rows
    per key (such as every customer version) repeats the line once per row. Dimensions are
    pruned to key and attributes before the join. Spark broadcasts one only if its size allows;
    otherwise adaptive execution splits skewed keys. ``keep`` names further columns of ``orders`` to keep.
    """
    prod = products.select(
        F.col("product_id").alias("_p_key"),
        F.col("category").alias("product_category"),
        F.col("sub_category").alias("product_sub_category"),
    )
    cust = current_versions(customers).select(
        F.col("customer_id").alias("_c_key"),
        F.col("customer_name").alias("_c_name"),
        F.col("country").alias("customer_country"),
    )
    joined = (
        orders.select(*ORDER_COLUMNS, *keep)
        .join(prod, F.col("product_id") == F.col("_p_key"), "left")
        .join(cust, F.col("customer_id") == F.col("_c_key"), "left")
    )
    return joined.select(
        *ORDER_COLUMNS,
        *keep,
        "product_category",
        "product_sub_category",
        F.col("_c_name").alias("customer_name"),
        "customer_country",
    ).fillna(UNKNOWN, subset=ENRICHED_ATTRIBUTES)


def enrich_all_versions(orders: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Enrichment against every customer version, current or closed, as older reports did:
    a line repeats once per version of its customer, and so does its profit."""
    return enrich_orders(orders, products, history.drop("is_current"))
