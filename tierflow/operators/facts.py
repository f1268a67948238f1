"""The silver order fact: enriched lines with parsed dates, profits in cents and a stamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions import parse_day_first, round_cents
from tierflow.operators.common import as_timestamp
from tierflow.operators.enrich import enrich_orders
from tierflow.schemas import SILVER_ORDERS


def parse_order_dates(df: DataFrame) -> DataFrame:
    """order_date and ship_date from day-first text to DATE (NULL for anything else)."""
    return df.withColumns({"order_date": parse_day_first("order_date"), "ship_date": parse_day_first("ship_date")})


def round_profit(df: DataFrame) -> DataFrame:
    """profit to DECIMAL(20,2), half away from zero, NULL on overflow."""
    return df.withColumn("profit", round_cents("profit"))


def audit_stamp(df: DataFrame, run_time) -> DataFrame:
    """Append record_creation_timestamp holding one run time on every row.

    The time is a literal fixed by the caller, so every job of one run stamps the same value.
    """
    return df.withColumn("record_creation_timestamp", as_timestamp(run_time))


def build_order_fact(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    run_time,
    keep: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Bronze order lines to the silver fact: enrich, parse dates, round profit, stamp.

    Dates and profits are typed before the two lookups, because they are then shorter to move. The row count
    equals the input's.
    ``keep`` names further columns of ``orders`` to keep. ``by_day`` brings the lines of a day together first.
    """
    typed = round_profit(parse_order_dates(orders))
    if by_day:
        typed = typed.hint("rebalance", "order_date")
    enriched = enrich_orders(typed, products, customers, keep)
    return audit_stamp(enriched, run_time).select(*SILVER_ORDERS.fieldNames(), *keep)
