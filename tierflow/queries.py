"""Named queries over a folder of landing tables.

Each function takes a SparkSession and the folder holding ``product_feed``, ``customer_sheet``
and ``order_lines`` as Parquet, and returns a DataFrame. Functions that need a parameter (a
batch time, a run time, an instant) default it from the data: the latest batch, snapshot or
landing time. Queries over the silver or gold layer compute their inputs with the one-pass
replays of the dimensions; the ``*_refresh`` queries run the table jobs instead, writing
under a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import functions as fn
from tierflow.operators import baskets, customers, enrich, facts, identity, insights, landing
from tierflow.operators import periods, products, quality, sketches
from tierflow.operators.cleanse import cleanse_customer_fields, cleanse_customers as cleanse_rows, drop_missing_names as drop_names
from tierflow.operators.forecast import monthly_profit_forecast as forecast_monthly
from tierflow.plans import jobs
from tierflow.session import new_work_dir

log = logging.getLogger(__name__)


# ---- inputs -------------------------------------------------------------------------------
def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "product_feed")


def sheet(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "customer_sheet")


def lines(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def latest(df: DataFrame, col: str):
    """The largest value of ``col`` (one scalar to the driver)."""
    return df.agg(F.max(col)).first()[0]


def distinct_times(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def default_run_time(spark, tables_dir):
    """The run time used when none is given: the latest order landing time."""
    return latest(lines(spark, tables_dir), "landed_at")


def product_dimension(spark, tables_dir, before=None) -> DataFrame:
    """silver.products as the batch refresh leaves it (over batches before ``before``)."""
    f = feed(spark, tables_dir)
    if before is not None:
        f = f.where(F.col("landed_at") < F.lit(before).cast("timestamp"))
    return products.scd1_replay(f)


def customer_history(spark, tables_dir, before=None) -> DataFrame:
    """silver.customers as the batch refresh leaves it (over snapshots before ``before``)."""
    s = sheet(spark, tables_dir)
    if before is not None:
        s = s.where(F.col("snapshot_at") < F.lit(before).cast("timestamp"))
    return customers.scd2_replay(customers.prepare_snapshots(s))


def _lookup(dimension: DataFrame, columns: list[str], most: int = 3_000_000) -> DataFrame:
    """A dimension for joins with order lines, computed once.

    With up to ``most`` rows it is sent to every task. Else the lines would be shuffled and sorted by its key, and
    all lines of the busiest customer would be one task's.
    """
    rows = dimension.select(*columns).checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def order_fact(spark, tables_dir, run_time=None) -> DataFrame:
    """silver.orders_information as the batch refresh builds it."""
    run_time = run_time if run_time is not None else default_run_time(spark, tables_dir)
    return facts.build_order_fact(
        landing.to_bronze_orders(lines(spark, tables_dir)),
        _lookup(product_dimension(spark, tables_dir), ["product_id", "category", "sub_category"]),
        _lookup(enrich.current_versions(customer_history(spark, tables_dir)), ["customer_id", "customer_name", "country"]),
        run_time,
    )


# ---- cleansing of customer rows -------------------------------------------------------------
def clean_email(spark, tables_dir) -> DataFrame:
    return sheet(spark, tables_dir).select("row_id", fn.clean_email("email").alias("email"))


def clean_address(spark, tables_dir) -> DataFrame:
    return sheet(spark, tables_dir).select("row_id", fn.clean_address("address").alias("address"))


def clean_name(spark, tables_dir) -> DataFrame:
    return sheet(spark, tables_dir).select("row_id", fn.clean_name("customer_name").alias("customer_name"))


def clean_phone(spark, tables_dir) -> DataFrame:
    return sheet(spark, tables_dir).select("row_id", fn.clean_phone("phone").alias("phone"))


def drop_missing_names(spark, tables_dir) -> DataFrame:
    rows = landing.customer_rows(sheet(spark, tables_dir)).select(
        "row_id", fn.clean_name("customer_name").alias("customer_name")
    )
    return drop_names(rows)


def cleanse_customers(spark, tables_dir) -> DataFrame:
    rows = landing.customer_rows(sheet(spark, tables_dir))
    out = cleanse_rows(rows)
    return out.select("row_id", "snapshot_at", *landing.BRONZE_CUSTOMERS.fieldNames())


def customer_sheet_rejects(spark, tables_dir) -> DataFrame:
    return quality.customer_sheet_rejects(sheet(spark, tables_dir))


# ---- order lines ------------------------------------------------------------------------------
def parse_order_dates(spark, tables_dir) -> DataFrame:
    return facts.parse_order_dates(lines(spark, tables_dir)).select("row_id", "order_id", "order_date", "ship_date")


def round_profit(spark, tables_dir) -> DataFrame:
    return lines(spark, tables_dir).select("row_id", fn.round_cents("profit").alias("profit"))


def audit_stamp(spark, tables_dir, run_time=None) -> DataFrame:
    run_time = run_time if run_time is not None else default_run_time(spark, tables_dir)
    return facts.audit_stamp(lines(spark, tables_dir), run_time)


def products_bought_together(spark, tables_dir) -> DataFrame:
    return baskets.products_bought_together(lines(spark, tables_dir))


def profit_restatements(spark, tables_dir) -> DataFrame:
    return periods.profit_restatements(lines(spark, tables_dir))


def customer_retention_cohorts(spark, tables_dir) -> DataFrame:
    return periods.customer_retention_cohorts(lines(spark, tables_dir))


def ship_delay_by_mode(spark, tables_dir) -> DataFrame:
    return insights.ship_delay_by_mode(lines(spark, tables_dir))


# ---- products -----------------------------------------------------------------------------------
def product_feed_rejects(spark, tables_dir) -> DataFrame:
    return quality.product_feed_rejects(feed(spark, tables_dir))


def dedupe_products(spark, tables_dir, batch_time=None) -> DataFrame:
    f = feed(spark, tables_dir)
    t = batch_time if batch_time is not None else latest(f, "landed_at")
    batch = landing.product_batch(f, t).select(
        "line_id", "product_id", "category", "sub_category", "product_name", "state", "price_per_product"
    )
    return products.dedupe_products(batch)


def scd1_upsert(spark, tables_dir, batch_time=None) -> DataFrame:
    f = feed(spark, tables_dir)
    t = batch_time if batch_time is not None else latest(f, "landed_at")
    target = product_dimension(spark, tables_dir, before=t)
    source = products.prepare_product_batch(landing.product_batch(f, t))
    return products.scd1_upsert(target, source, t)


def product_catalog_changes(spark, tables_dir) -> DataFrame:
    return insights.product_catalog_changes(feed(spark, tables_dir))


# ---- customers ----------------------------------------------------------------------------------
def _snapshot_source(spark, tables_dir, t) -> DataFrame:
    prepared = customers.prepare_snapshots(sheet(spark, tables_dir))
    return prepared.where(F.col("snapshot_at") == F.lit(t).cast("timestamp"))


def detect_customer_changes(spark, tables_dir, snapshot_time=None) -> DataFrame:
    s = landing.customer_rows(sheet(spark, tables_dir))
    t = snapshot_time if snapshot_time is not None else latest(s, "snapshot_at")
    return customers.detect_changes(customer_history(spark, tables_dir, before=t), _snapshot_source(spark, tables_dir, t))


def scd2_merge(spark, tables_dir, snapshot_time=None) -> DataFrame:
    s = landing.customer_rows(sheet(spark, tables_dir))
    t = snapshot_time if snapshot_time is not None else latest(s, "snapshot_at")
    return customers.scd2_merge(customer_history(spark, tables_dir, before=t), _snapshot_source(spark, tables_dir, t), t)


def scd2_merge_compat(spark, tables_dir) -> DataFrame:
    """Fold the older merge over every snapshot; each state is checkpointed to cut lineage."""
    prepared = customers.prepare_snapshots(sheet(spark, tables_dir))
    history = spark.createDataFrame([], customers.SILVER_CUSTOMERS)
    for t in distinct_times(prepared, "snapshot_at"):
        source = prepared.where(F.col("snapshot_at") == F.lit(t).cast("timestamp"))
        history = customers.scd2_merge_compat(history, source, t).checkpoint()
    return history


def customer_as_of(spark, tables_dir, instant=None) -> DataFrame:
    """Default instant: the second-latest snapshot time, between two snapshots' states."""
    s = landing.customer_rows(sheet(spark, tables_dir))
    if instant is None:
        times = distinct_times(s, "snapshot_at")
        instant = times[-2] if len(times) > 1 else times[-1]
    return customers.versions_as_of(customer_history(spark, tables_dir), instant)


def customer_change_history(spark, tables_dir) -> DataFrame:
    return customers.change_history(customer_history(spark, tables_dir))


def scd2_integrity_check(spark, tables_dir) -> DataFrame:
    """Integrity defects of the history the older merge builds (a clean history gives none), with a warning."""
    defects = customers.integrity_report(scd2_merge_compat(spark, tables_dir)).checkpoint()
    if found := defects.count():
        log.warning("%d customers without a clean history", found)
    return defects


def customer_namesakes(spark, tables_dir) -> DataFrame:
    return insights.customer_namesakes(customer_history(spark, tables_dir))


def customer_identity_groups(spark, tables_dir) -> DataFrame:
    return identity.customer_identity_groups(customer_history(spark, tables_dir).checkpoint())


# ---- enrichment, fact, gold, reports -----------------------------------------------------------------
def enrich_orders(spark, tables_dir) -> DataFrame:
    return enrich.enrich_orders(
        landing.to_bronze_orders(lines(spark, tables_dir)),
        product_dimension(spark, tables_dir),
        customer_history(spark, tables_dir),
    )


def enrich_all_versions(spark, tables_dir) -> DataFrame:
    return enrich.enrich_all_versions(
        landing.to_bronze_orders(lines(spark, tables_dir)),
        product_dimension(spark, tables_dir),
        customer_history(spark, tables_dir),
    )


def unmatched_order_keys(spark, tables_dir) -> DataFrame:
    return quality.unmatched_order_keys(
        lines(spark, tables_dir), product_dimension(spark, tables_dir), customer_history(spark, tables_dir)
    )


def profit_by_country_year(spark, tables_dir) -> DataFrame:
    return insights.profit_by_country_year(order_fact(spark, tables_dir))


def segment_profit_at_order_date(spark, tables_dir) -> DataFrame:
    """Dates and profits of the lines are those of the fact, which needs no lookup for them."""
    typed = facts.round_profit(facts.parse_order_dates(lines(spark, tables_dir)))
    return periods.segment_profit_at_order_date(typed, customer_history(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir) -> DataFrame:
    typed = facts.round_profit(facts.parse_order_dates(lines(spark, tables_dir)))
    return periods.customer_lifetime_value(typed, customer_history(spark, tables_dir).where("is_current = 1"))


def category_margin_by_month(spark, tables_dir) -> DataFrame:
    return periods.category_margin_by_month(order_fact(spark, tables_dir))


def buyer_master_records(spark, tables_dir) -> DataFrame:
    typed = facts.round_profit(lines(spark, tables_dir))
    return identity.buyer_master_records(customer_history(spark, tables_dir).checkpoint(), typed)


def top_customers_by_year(spark, tables_dir) -> DataFrame:
    return insights.top_customers_by_year(order_fact(spark, tables_dir))


def approx_active_customers_by_year(spark, tables_dir) -> DataFrame:
    return sketches.approx_active_customers_by_year(lines(spark, tables_dir))


def approx_frequent_customers(spark, tables_dir) -> DataFrame:
    return sketches.approx_frequent_customers(lines(spark, tables_dir))


def approx_profit_quantiles_by_category(spark, tables_dir) -> DataFrame:
    return sketches.approx_profit_quantiles_by_category(order_fact(spark, tables_dir))


def monthly_profit_forecast(spark, tables_dir) -> DataFrame:
    return forecast_monthly(order_fact(spark, tables_dir))


# ---- table jobs ---------------------------------------------------------------------------------------------
def _lakehouse(spark):
    return jobs.open_lakehouse(spark, new_work_dir(spark))


def silver_products_refresh(spark, tables_dir) -> DataFrame:
    return jobs.silver_products_refresh(_lakehouse(spark), feed(spark, tables_dir))


def silver_customers_refresh(spark, tables_dir) -> DataFrame:
    return jobs.silver_customers_refresh(_lakehouse(spark), sheet(spark, tables_dir))


def silver_orders_refresh(spark, tables_dir, run_time=None) -> DataFrame:
    """The fact job over dimensions and bronze orders loaded from the landing tables."""
    run_time = run_time if run_time is not None else default_run_time(spark, tables_dir)
    lh = _lakehouse(spark)
    lh.overwrite("silver.products", product_dimension(spark, tables_dir))
    lh.overwrite("silver.customers", customer_history(spark, tables_dir))
    jobs.load_bronze_orders(lh, landing.to_bronze_orders(lines(spark, tables_dir)))
    return jobs.silver_orders_refresh(lh, run_time)


def silver_refresh(spark, tables_dir, run_time=None) -> DataFrame:
    run_time = run_time if run_time is not None else default_run_time(spark, tables_dir)
    return jobs.silver_refresh(
        _lakehouse(spark), feed(spark, tables_dir), sheet(spark, tables_dir), lines(spark, tables_dir), run_time
    )


def gold_profit_refresh(spark, tables_dir) -> DataFrame:
    """Write the fact, then aggregate it into gold.profit_agg."""
    lh = _lakehouse(spark)
    lh.overwrite("silver.orders_information", order_fact(spark, tables_dir))
    return jobs.gold_profit_refresh(lh)


def _filled_lakehouse(spark, tables_dir):
    """All tables as silver_refresh and gold_profit_refresh leave them."""
    lh = _lakehouse(spark)
    jobs.silver_refresh(
        lh, feed(spark, tables_dir), sheet(spark, tables_dir), lines(spark, tables_dir), default_run_time(spark, tables_dir)
    )
    jobs.gold_profit_refresh(lh)
    return lh


def erase_customers(spark, tables_dir) -> DataFrame:
    """Erase the contact data of customers that the latest snapshot no longer lists."""
    lh = _filled_lakehouse(spark, tables_dir)
    rows = landing.customer_rows(sheet(spark, tables_dir))
    listed = landing.customer_snapshot(rows, latest(rows, "snapshot_at")).select("customer_id")
    gone = lh.read("silver.customers").select("customer_id").distinct().join(listed, "customer_id", "left_anti")
    return jobs.erase_customers(lh, gone)


def withdraw_customer_snapshot(spark, tables_dir) -> DataFrame:
    """Undo the second-earliest snapshot; a single one stays."""
    lh = _filled_lakehouse(spark, tables_dir)
    times = distinct_times(landing.customer_rows(sheet(spark, tables_dir)), "snapshot_at")
    return jobs.withdraw_customer_snapshot(lh, times[1]) if len(times) > 1 else lh.read("silver.customers")


def sync_fact_attributes(spark, tables_dir, first_run="2024-06-01", second_run="2024-06-02") -> DataFrame:
    """A fact built after the first batch of each dimension, brought in line after the last."""
    lh, f, s = _lakehouse(spark), feed(spark, tables_dir), sheet(spark, tables_dir)
    jobs.silver_products_refresh(lh, f, upto=f.agg(F.min("landed_at")).first()[0])
    jobs.silver_customers_refresh(lh, s, upto=landing.customer_rows(s).agg(F.min("snapshot_at")).first()[0])
    jobs.load_bronze_orders(lh, landing.to_bronze_orders(lines(spark, tables_dir)))
    jobs.silver_orders_refresh(lh, first_run)
    jobs.silver_products_refresh(lh, f)
    jobs.silver_customers_refresh(lh, s)
    return jobs.sync_fact_attributes(lh, second_run)
