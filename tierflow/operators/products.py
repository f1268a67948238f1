"""Product dimension: per-batch deduplication and the Type 1 upsert.

Two forms compute the same table. :func:`scd1_upsert` applies one batch to a target state, as
a scheduled job does. :func:`scd1_replay` rebuilds the final state from any number of batches
in a single aggregation, which is how a backfill should run at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions import to_price_decimal
from tierflow.operators.common import as_timestamp, keep_extreme
from tierflow.operators.landing import to_bronze_products
from tierflow.schemas import PRODUCT_ATTRIBUTES, SILVER_PRODUCTS

KEY = "product_id"


def dedupe_products(batch: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One record per product_id (exact text; NULL is one key): the last of the file."""
    return keep_extreme(batch, [KEY], [order_col], last=True)


def prepare_product_batch(feed_rows: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Bronze typing (price text to FLOAT) and deduplication of one batch's records."""
    typed = to_bronze_products(feed_rows, keep=(order_col,))
    return dedupe_products(typed, order_col).select(KEY, *PRODUCT_ATTRIBUTES)


def _silver_columns(df: DataFrame, stamp) -> DataFrame:
    return df.select(
        KEY,
        *[c for c in PRODUCT_ATTRIBUTES if c != "price_per_product"],
        to_price_decimal("price_per_product").alias("price_per_product"),
        stamp.alias("last_updated_timestamp"),
    ).select(*SILVER_PRODUCTS.fieldNames())


def scd1_upsert(target: DataFrame, source: DataFrame, as_of) -> DataFrame:
    """Apply one deduplicated batch to the product dimension as a Type 1 upsert.

    Keys in both take all five source attributes (NULLs included) and ``as_of``; new keys are
    inserted with ``as_of``; keys only in the target are untouched. Keys match null-safely.
    The target keeps its rows through an anti join, so only the batch's keys are shuffled
    against it and nothing is deleted.
    """
    stamped = _silver_columns(source, as_timestamp(as_of))
    src_keys = source.select(F.col(KEY).alias("_src_key"))
    kept = (
        target.alias("t")
        .join(src_keys, F.col(f"t.{KEY}").eqNullSafe(F.col("_src_key")), "left_anti")
        .select(*SILVER_PRODUCTS.fieldNames())
    )
    return kept.unionByName(stamped)


def scd1_replay(
    feed: DataFrame, batch_col: str = "landed_at", order_col: str = "line_id"
) -> DataFrame:
    """The Type 1 dimension after applying every batch of ``feed`` in time order.

    Equal to folding :func:`scd1_upsert` over the batches: each key ends with the last record
    of the latest batch that contained it, stamped with that batch's time. One partial
    aggregation, however many batches there are.
    """
    return _latest(to_bronze_products(feed, keep=(batch_col, order_col)), batch_col, order_col)


def _latest(typed: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    return _silver_columns(keep_extreme(typed, [KEY], [batch_col, order_col], last=True), F.col(batch_col))


def scd1_merge_all(target: DataFrame, typed: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """The dimension after several batches of typed records, none older than what it holds of their keys.

    Equal to upserting them one by one in time order, with one aggregation and one anti join.
    """
    latest = _latest(typed, batch_col, order_col)
    keys = typed.select(F.col(KEY).alias("_src_key")).distinct()
    kept = target.join(keys, F.col(KEY).eqNullSafe(F.col("_src_key")), "left_anti")
    return kept.select(*SILVER_PRODUCTS.fieldNames()).unionByName(latest)
