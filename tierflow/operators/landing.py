"""Landing rows to bronze-shaped rows.

The landing tables are the flattened records of the three landing files: product CSV records
(``product_feed``), customer worksheet rows (``customer_sheet``) and order JSON objects
(``order_lines``). These functions select one batch and give it the bronze schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions import parse_plain_price
from tierflow.operators.common import as_timestamp
from tierflow.schemas import BRONZE_CUSTOMERS, BRONZE_ORDERS, BRONZE_PRODUCTS

CUSTOMER_SHEET_NAME = "Worksheet"


def product_batch(feed: DataFrame, batch_time) -> DataFrame:
    """The records of the product landing file that landed at ``batch_time``."""
    return feed.where(F.col("landed_at") == as_timestamp(batch_time))


def customer_rows(sheet: DataFrame) -> DataFrame:
    """Only rows of sheets named exactly ``Worksheet``; other sheets are junk."""
    return sheet.where(F.col("sheet") == F.lit(CUSTOMER_SHEET_NAME))


def customer_snapshot(sheet: DataFrame, snapshot_time) -> DataFrame:
    """The customer rows of one snapshot."""
    return customer_rows(sheet).where(F.col("snapshot_at") == as_timestamp(snapshot_time))


def to_bronze_products(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product records with the fixed six-column schema; an unusable price becomes NULL."""
    cols = [
        F.col(f.name) if f.name != "price_per_product" else parse_plain_price("price_per_product").alias(f.name)
        for f in BRONZE_PRODUCTS.fields
    ]
    return feed.select(*cols, *keep)


def to_bronze_customers(sheet: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Worksheet rows with the fixed eleven-column schema."""
    return sheet.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_CUSTOMERS.fields], *keep)


def to_bronze_orders(lines: DataFrame, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Order records as the eleven bronze columns (other landing metadata dropped), repeats kept."""
    return lines.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_ORDERS.fields], *keep)
