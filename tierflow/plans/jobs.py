"""Batch jobs of the pipeline: bronze loads, silver dimensions and fact, gold and reports.

Every job takes a :class:`~tierflow.plans.catalog.Lakehouse` and raises on the first error,
so no later step runs over a stale table. A job that was stopped can be started again with the
same arguments and ends with the tables of an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tierflow.functions import parse_day_first
from tierflow.operators import aggregates
from tierflow.operators.common import as_timestamp
from tierflow.operators.enrich import enrich_orders
from tierflow.operators.facts import build_order_fact
from tierflow.operators.landing import to_bronze_orders
from tierflow.plans import dimensions as dims
from tierflow.plans.catalog import ORIGIN, Lakehouse
from tierflow.schemas import ENRICHED_ATTRIBUTES, SILVER_ORDERS
from tierflow.sources import read_customer_workbooks, read_order_json, read_product_csv

CONTACT_COLUMNS = ("customer_name", "email", "phone", "address")
FACT, GOLD = "silver.orders_information", "gold.profit_agg"


# ---- bronze ------------------------------------------------------------------------------
def load_bronze_products(lh: Lakehouse, rows: DataFrame) -> None:
    """Replace bronze.products with the rows of a landing file (bronze columns, source_file and source_record)."""
    lh.overwrite("bronze.products", rows.withColumn("batch_time", F.lit(None)))


def load_bronze_customers(lh: Lakehouse, rows: DataFrame) -> None:
    lh.overwrite("bronze.customers", rows.withColumn("batch_time", F.lit(None)))


def load_bronze_orders(lh: Lakehouse, rows: DataFrame) -> None:
    """Replace bronze.orders. Lines aren't shuffled for it: each task writes a file for each landing file that it meets."""
    lh.overwrite("bronze.orders", rows, in_place=True)


def bronze_load(lh: Lakehouse, products_csv: str, customers_xlsx: str, orders_json: str) -> DataFrame:
    """Load one product file, one customer snapshot's workbooks and all order documents.

    Any failing load fails the run. Returns the row count each bronze table holds afterwards.
    """
    spark = lh.spark
    load_bronze_products(lh, read_product_csv(spark, products_csv))
    load_bronze_customers(lh, read_customer_workbooks(spark, customers_xlsx))
    load_bronze_orders(lh, read_order_json(spark, orders_json))
    counts = [(t, lh.read(t).count()) for t in ("bronze.products", "bronze.customers", "bronze.orders")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---- silver dimensions ---------------------------------------------------------------------
def silver_products_refresh(lh: Lakehouse, feed: DataFrame, upto=None) -> DataFrame:
    """Apply the product batches not applied yet (landed_at, up to ``upto``) as Type 1 upserts."""
    return dims.refresh(lh, dims.PRODUCTS, feed, upto)


def silver_customers_refresh(lh: Lakehouse, sheet: DataFrame, upto=None) -> DataFrame:
    """Cleanse the customer snapshots not applied yet and merge them into the Type 2 history."""
    return dims.refresh(lh, dims.CUSTOMERS, sheet, upto)


# ---- silver fact, gold and reports --------------------------------------------------------
def silver_orders_refresh(lh: Lakehouse, run_time) -> DataFrame:
    """Rebuild silver.orders_information from bronze.orders and the two silver dimensions."""
    # With small lookups the lines are shuffled once, before they get their attributes.
    by_day = _comes_by_day(lh)
    lh.overwrite(FACT, _fact_rows(lh, lh.read("bronze.orders", origin=True), run_time, by_day), in_place=by_day)
    return lh.read(FACT)


def _with_origin(lines: DataFrame) -> DataFrame:
    """Landing rows as bronze order lines with the landing file that each came in."""
    return to_bronze_orders(lines, keep=(F.col("landing_file").alias(ORIGIN),))


def _small_lookups(lh: Lakehouse) -> bool:
    """Whether order lines get their attributes without being shuffled for it."""
    return lh.is_small("silver.products") and lh.is_small("silver.customers")


def _comes_by_day(lh: Lakehouse) -> bool:
    """Whether lines that were brought together by day still are so when they have their attributes."""
    return lh.specs[FACT].partitioned_by == ("order_date",) and _small_lookups(lh)


def _fact_rows(lh: Lakehouse, orders: DataFrame, run_time, by_day: bool = False) -> DataFrame:
    """Bronze order lines with their origin, as the fact stores them."""
    products, customers = lh.lookup("silver.products"), lh.lookup("silver.customers")
    return build_order_fact(orders, products, customers, run_time, (ORIGIN,), by_day)


def take_order_files(lh: Lakehouse, lines: DataFrame, run_time) -> DataFrame:
    """Add the landing files among ``lines`` that no earlier run took to all layers.

    ``lines`` are landing rows (landing_file). Taken files are recorded, so a run that was stopped
    neither skips nor repeats a line when it is started again.
    """
    taken = [name for name, state in lh.marks("order_files").items() if state == "done"]
    new = lines.where(~among("landing_file", taken))
    files = [r[0] for r in new.select("landing_file").distinct().collect()]  # one name per delivery
    if files:
        _put_order_files(lh, files, new, run_time)
    return lh.read(FACT)


def replace_order_file(lh: Lakehouse, file: str, lines: DataFrame, run_time) -> DataFrame:
    """Swap a wrongly delivered landing file for its corrected ``lines`` in all layers.

    Lines of other files stay as they are, also where they equal a line of this one. A corrected file
    may be empty. Repeating the job changes nothing, and after a stop it ends with the same tables.
    """
    _put_order_files(lh, [file], lines, run_time)
    return lh.read(FACT)


def _put_order_files(lh: Lakehouse, files: list[str], lines: DataFrame, run_time) -> None:
    """Make ``lines`` all that the layers hold of ``files``. Only the days and years they touch are written again."""
    lh.repair()
    marks = lh.marks("order_files")
    stopped = any(marks.get(f) == "started" for f in files)
    lh.mark("order_files", {f: "started" for f in files})

    orders = _with_origin(lines).where(among(ORIGIN, files))
    by_file = lh.specs["bronze.orders"].partitioned_by == (ORIGIN,)
    bronze = lh.read("bronze.orders", origin=True)
    if bronze.isEmpty():  # no row can be lost, so no staged copy is needed
        load_bronze_orders(lh, orders)
    else:
        others = bronze.where(~among(ORIGIN, files))
        lh.replace("bronze.orders", orders if by_file else others.unionByName(orders), by_file, covering=files)

    in_place = _comes_by_day(lh)
    fact, new = lh.read(FACT, origin=True), _fact_rows(lh, orders, run_time, in_place)
    theirs = among(ORIGIN, files)
    dated = orders.select(parse_day_first("order_date").alias("order_date"))  # needs no lookup
    touched = fact.where(theirs).select("order_date").union(dated)
    days = [r[0] for r in touched.distinct().collect()]  # at most one per calendar day
    rows = fact.where(~theirs).unionByName(new)
    by_day = lh.specs[FACT].partitioned_by == ("order_date",)
    if fact.isEmpty():
        lh.overwrite(FACT, new, in_place=in_place)
    else:
        lh.replace(FACT, rows.where(among("order_date", days)) if by_day else rows, by_day, covering=days, in_place=in_place)

    if stopped:  # the days of the lines that were taken out may no longer be known
        lh.replace(GOLD, aggregates.profit_summary(lh.read(FACT)))
    elif days:
        refresh_gold_years(lh, lh.read(FACT), {d and d.year for d in days})
    _renew_reports(lh)
    lh.mark("order_files", {f: "done" for f in files})


def sync_fact_attributes(lh: Lakehouse, run_time=None) -> DataFrame:
    """Give the lines of the fact the attributes that their products and customers have now.

    Changed lines are stamped with ``run_time`` (or keep their stamp without one); all others stay as they are.
    Only days with a changed line are written again.
    """
    lh.repair()
    old = {c: f"_old_{c}" for c in ENRICHED_ATTRIBUTES}
    stamp = "record_creation_timestamp"
    fact = lh.read(FACT, origin=True).withColumnsRenamed(old)
    products, customers = lh.lookup("silver.products"), lh.lookup("silver.customers")
    now = enrich_orders(fact, products, customers, keep=(*old.values(), stamp, ORIGIN))
    changed = F.lit(False)
    for new, before in old.items():
        changed = changed | ~F.col(new).eqNullSafe(F.col(before))
    by_day = lh.specs[FACT].partitioned_by == ("order_date",)
    if by_day:
        # At most one value per calendar day.
        now = now.where(among("order_date", [r[0] for r in now.where(changed).select("order_date").distinct().collect()]))
    if run_time is not None:
        now = now.withColumn(stamp, F.when(changed, as_timestamp(run_time)).otherwise(F.col(stamp)))
    # With small lookups, the lines are still in the order in which they were read.
    in_place = _small_lookups(lh)
    lh.replace(FACT, now.select(*SILVER_ORDERS.fieldNames(), ORIGIN), partitions_only=by_day, in_place=in_place)
    return lh.read(FACT)


def among(column: str, values: Iterable) -> Column:
    """Whether ``column`` has one of ``values``, where None stands for NULL."""
    values = list(values)
    found = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(None in values))


def silver_refresh(lh: Lakehouse, feed: DataFrame, sheet: DataFrame, lines: DataFrame, run_time) -> DataFrame:
    """Products, then customers, then the fact over the dimensions this run wrote."""
    silver_products_refresh(lh, feed)
    silver_customers_refresh(lh, sheet)
    load_bronze_orders(lh, _with_origin(lines))
    return silver_orders_refresh(lh, run_time)


def gold_profit_refresh(lh: Lakehouse) -> DataFrame:
    """Replace gold.profit_agg with the profit summary of the silver fact."""
    lh.overwrite(GOLD, aggregates.profit_summary(lh.read(FACT)))
    return lh.read(GOLD)


def refresh_gold_years(lh: Lakehouse, fact: DataFrame, years: Iterable[int | None]) -> None:
    """Aggregate the given order years (None for lines without a date) of ``fact`` again.

    The years become date ranges, so only their partitions of the fact are read, and only their
    partitions of gold are written.
    """
    years = set(years)
    by_year = lh.specs[GOLD].partitioned_by == ("year",)
    wanted = F.lit(not by_year)
    for year in sorted(years, key=str):
        if year is None:
            wanted = wanted | F.col("order_date").isNull()
        else:
            first, last = (F.make_date(F.lit(year), F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
            wanted = wanted | F.col("order_date").between(first, last)
    lh.replace(GOLD, aggregates.profit_summary(fact.where(wanted)), partitions_only=by_year, covering=years)


def write_reports(lh: Lakehouse) -> dict[str, str]:
    """Write the four profit reports (sorted) as Parquet under ``<root>/reports``."""
    gold = lh.read("gold.profit_agg")
    out = {}
    for name, report in aggregates.REPORTS.items():
        path = f"{lh.root}/reports/{name}"
        report(gold).write.mode("overwrite").parquet(path)
        out[name] = path
    return out


# ---- corrections in all layers ---------------------------------------------------------------
def erase_customers(lh: Lakehouse, ids: DataFrame) -> DataFrame:
    """Erase name, email, phone and address of the customers in ``ids`` (customer_id) from every layer.

    Versions, intervals and all other columns stay, and so do order lines and profits, which then
    count under ``unknown``. Each table is replaced through its one staging folder, so no older
    copy with the erased data is left there. Ids that no table holds have no effect. Started again
    after a stop, it ends with the same tables.
    """
    lh.repair()
    erased = ids.where("customer_id is not null").select(F.col("customer_id").alias("_erased")).distinct().checkpoint()
    for table in ("bronze.customers", "bronze.customer_batches", "silver.customers"):
        rows = lh.read(table)
        found = rows.join(erased, F.col("customer_id") == F.col("_erased"), "left")
        blank = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in CONTACT_COLUMNS}
        lh.replace(table, found.withColumns(blank).select(*rows.columns))
    _bring_in_line(lh)
    return lh.read("silver.customers")


def withdraw_customer_snapshot(lh: Lakehouse, snapshot_time) -> DataFrame:
    """Undo one customer snapshot in every layer, as if it had never been loaded."""
    dims.withdraw(lh, dims.CUSTOMERS, snapshot_time)
    _bring_in_line(lh)
    return lh.read("silver.customers")


def _bring_in_line(lh: Lakehouse) -> None:
    """Fact, gold and any written reports after the dimensions changed."""
    sync_fact_attributes(lh)
    lh.replace(GOLD, aggregates.profit_summary(lh.read(FACT)))
    _renew_reports(lh)


def _renew_reports(lh: Lakehouse) -> None:
    try:
        lh.spark.read.parquet(f"{lh.root}/reports/{next(iter(aggregates.REPORTS))}")
    except AnalysisException:  # no reports have been written
        return
    write_reports(lh)


def full_refresh(
    lh: Lakehouse,
    feed: DataFrame,
    sheet: DataFrame,
    products_csv: str,
    customers_xlsx: str,
    orders_json: str,
    product_time,
    customer_time,
    run_time,
) -> DataFrame:
    """All layers from landing data to the four reports, restartable.

    Each step records completion under the run's parameters, and a restarted run skips finished
    steps. The dimensions end as of ``product_time`` and ``customer_time``, also if the tables held
    later batches. Every table write is repeated whole from unchanged inputs or from a staged copy.
    """
    run = f"P={product_time}|C={customer_time}|A={run_time}"
    lh.create_tables()
    steps = [
        ("bronze_load", lambda: bronze_load(lh, products_csv, customers_xlsx, orders_json)),
        ("silver_products", lambda: silver_products_refresh(lh, feed, upto=product_time)),
        ("silver_customers", lambda: silver_customers_refresh(lh, sheet, upto=customer_time)),
        ("silver_orders", lambda: silver_orders_refresh(lh, run_time)),
        ("gold", lambda: gold_profit_refresh(lh)),
        ("reports", lambda: write_reports(lh)),
    ]
    done = lh.marks("full_refresh")
    for name, step in steps:
        if f"{name} {run}" not in done:
            step()
            lh.mark("full_refresh", {f"{name} {run}": "done"})
    return lh.read(GOLD)


def open_lakehouse(spark: SparkSession, root: str, layout: dict | None = None) -> Lakehouse:
    """A Lakehouse at ``root`` with its layers and tables created if absent."""
    lh = Lakehouse(spark, root, layout)
    lh.create_tables()
    return lh
