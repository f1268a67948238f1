"""Table jobs: any partition value, restarts, mixed batch and stream runs, corrections."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tierflow import queries as q
from tierflow.operators.customers import prepare_snapshots, scd2_replay
from tierflow.operators.products import scd1_replay
from tierflow.plans import jobs
from tierflow.plans.catalog import Lakehouse


@pytest.fixture
def lh(spark):
    return jobs.open_lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def few_days(lines):
    """Lines of some weeks, in two years, and lines without a usable date."""
    return lines.where("order_date is null or order_date rlike '^[1-7]/(3/2022|11/2023)$' or order_date rlike '-'")


def history(sheet):
    return scd2_replay(prepare_snapshots(sheet))


def test_partition_columns_keep_every_text(lh, spark):
    regions = ["", " ", "~", "~a", "a/b=c%", "__HIVE_DEFAULT_PARTITION__", "Süd\n", None]
    rows = spark.createDataFrame([(str(i), r) for i, r in enumerate(regions)], "customer_id string, region string")
    columns = [c for c in lh.read("silver.customers").columns if c not in rows.columns]
    lh.replace("silver.customers", rows.withColumns({c: F.lit(None) for c in columns}))
    got = lh.read("silver.customers")
    assert {r["customer_id"]: r["region"] for r in got.collect()} == {str(i): r for i, r in enumerate(regions)}
    plan = got.where("region = ''")._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_empty_region_and_category_open_no_versions(lh, spark, sf0001):
    sheet = q.sheet(spark, sf0001).withColumn("region", F.lit(""))
    assert same(jobs.silver_customers_refresh(lh, sheet), history(sheet))
    feed = q.feed(spark, sf0001).withColumn("category", F.lit(""))
    assert same(jobs.silver_products_refresh(lh, feed), scd1_replay(feed))
    jobs.load_bronze_orders(lh, q.landing.to_bronze_orders(few_days(q.lines(spark, sf0001))))
    categories = jobs.silver_orders_refresh(lh, "2024-06-01").select("product_category").distinct()
    assert {r[0] for r in categories.collect()} - {"unknown"} == {""}


def test_waiting_batches_are_published_once(lh, spark, sf0001, monkeypatch):
    sheet, published = q.sheet(spark, sf0001), []
    publish = Lakehouse._publish
    monkeypatch.setattr(Lakehouse, "_publish", lambda self, table, *a: (published.append(table), publish(self, table, *a)))
    jobs.silver_customers_refresh(lh, sheet)
    jobs.silver_customers_refresh(lh, sheet)
    assert published == ["silver.customers"]


@pytest.mark.parametrize("stopped_in", ["append", "replace", "_publish", "overwrite", "mark"])
def test_a_stopped_refresh_ends_alike_when_started_again(lh, spark, sf0001, monkeypatch, stopped_in):
    sheet, feed = q.sheet(spark, sf0001), q.feed(spark, sf0001)
    times = q.distinct_times(sheet, "snapshot_at")
    jobs.silver_customers_refresh(lh, sheet, upto=times[1])
    for refresh, rows in ((jobs.silver_customers_refresh, sheet), (jobs.silver_products_refresh, feed)):
        whole = getattr(Lakehouse, stopped_in)

        def stop(self, table, *args, **kwargs):
            if table.startswith("silver") or stopped_in in ("append", "mark"):
                if stopped_in == "overwrite":  # half of the table is gone when the job stops
                    whole(self, table, self.read("bronze.customers").limit(0).select(*[F.lit(None).alias(c) for c in self.read(table).columns]))
                raise KeyboardInterrupt
            return whole(self, table, *args, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(Lakehouse, stopped_in, stop)
            with pytest.raises(KeyboardInterrupt):
                refresh(lh, rows)
        refresh(jobs.open_lakehouse(spark, lh.root), rows)
    assert same(lh.read("silver.customers"), history(sheet))
    assert same(lh.read("silver.products"), scd1_replay(feed))


def test_an_earlier_time_takes_later_batches_back(lh, spark, sf0001):
    sheet, feed = q.sheet(spark, sf0001), q.feed(spark, sf0001)
    s, p = q.distinct_times(sheet, "snapshot_at"), q.distinct_times(feed, "landed_at")
    for i in (2, 0, 1, 2):
        customers = jobs.silver_customers_refresh(lh, sheet, upto=s[i])
        products = jobs.silver_products_refresh(lh, feed, upto=p[i])
        assert same(customers, history(sheet.where(F.col("snapshot_at") <= F.lit(s[i]))))
        assert same(products, scd1_replay(feed.where(F.col("landed_at") <= F.lit(p[i]))))


def test_a_managed_table_is_never_dropped(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS silver")
    spark.sql("DROP TABLE IF EXISTS silver.products")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("CREATE TABLE silver.products (mine int) USING parquet")
    try:
        with pytest.raises(ValueError, match="managed"):
            jobs.open_lakehouse(spark, f"{folder}/lake")
        assert spark.table("silver.products").columns == ["mine"]
    finally:
        spark.sql("DROP TABLE silver.products")


def test_reading_an_unknown_table_is_an_error(lh):
    with pytest.raises(LookupError):
        lh.read("silver.nothing")


# ---- corrections -----------------------------------------------------------------------------
@pytest.fixture
def filled(lh, spark, sf0001):
    jobs.silver_refresh(lh, q.feed(spark, sf0001), q.sheet(spark, sf0001), few_days(q.lines(spark, sf0001)), "2024-06-01")
    jobs.gold_profit_refresh(lh)
    jobs.write_reports(lh)
    return lh


def files_with(spark, root: str, value: str) -> list[str]:
    """Parquet files below ``root`` with ``value`` in a customer_name column."""
    names = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").schema("customer_name string").parquet(root)
    return [r[0] for r in names.where(F.col("customer_name") == value).select(F.input_file_name()).distinct().collect()]


def test_erased_customers_are_gone_from_every_layer(filled, spark, monkeypatch):
    before = {t: filled.read(t).toPandas() for t in ("silver.customers", jobs.FACT, jobs.GOLD)}
    versions, fact = before["silver.customers"], before[jobs.FACT]
    bought = fact[fact["customer_name"] != "unknown"].groupby("customer_name")["customer_id"].nunique()
    name = next(n for n in bought.index if versions[versions["customer_name"] == n]["customer_id"].nunique() == 1)
    customer = versions[versions["customer_name"] == name]["customer_id"].iloc[0]
    ids = spark.createDataFrame([(customer,), ("nobody",), (None,)], "customer_id string")
    assert files_with(spark, filled.root, name)
    with monkeypatch.context() as m:  # stopped after the dimension was done, then started again
        m.setattr(jobs, "sync_fact_attributes", lambda lh: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.erase_customers(filled, ids)
    jobs.erase_customers(filled, ids)
    assert not files_with(spark, filled.root, name)
    after = {t: filled.read(t).toPandas() for t in before}
    gone = after["silver.customers"]["customer_id"] == customer
    assert after["silver.customers"].loc[gone, list(jobs.CONTACT_COLUMNS)].isna().all(axis=None)
    assert len(after["silver.customers"]) == len(versions) and len(after[jobs.FACT]) == len(fact)
    assert set(after[jobs.FACT].loc[after[jobs.FACT]["customer_id"] == customer, "customer_name"]) == {"unknown"}
    keys = ["year", "product_category", "product_sub_category"]
    totals = [t[jobs.GOLD].groupby(keys, dropna=False)["total_profit"].sum() for t in (before, after)]
    assert totals[0].equals(totals[1])


def test_only_changed_lines_are_stamped_again(lh, spark, sf0001):
    sheet, feed, lines = q.sheet(spark, sf0001), q.feed(spark, sf0001), few_days(q.lines(spark, sf0001))
    jobs.silver_products_refresh(lh, feed, upto=q.distinct_times(feed, "landed_at")[0])
    jobs.silver_customers_refresh(lh, sheet, upto=q.distinct_times(sheet, "snapshot_at")[0])
    jobs.load_bronze_orders(lh, q.landing.to_bronze_orders(lines))
    old = jobs.silver_orders_refresh(lh, "2024-06-01").drop("record_creation_timestamp").checkpoint()
    jobs.silver_products_refresh(lh, feed)
    jobs.silver_customers_refresh(lh, sheet)
    new = jobs.sync_fact_attributes(lh, "2024-06-02").checkpoint()
    dimensions = q.product_dimension(spark, sf0001), q.customer_history(spark, sf0001)
    want = q.facts.build_order_fact(q.landing.to_bronze_orders(lines), *dimensions, None).drop("record_creation_timestamp")
    assert same(new.drop("record_creation_timestamp"), want)
    kept = new.where("record_creation_timestamp = '2024-06-01'").drop("record_creation_timestamp")
    assert 0 < kept.count() < new.count() and kept.exceptAll(old).count() == 0
    assert new.where("record_creation_timestamp = '2024-06-02'").drop("record_creation_timestamp").intersect(old).count() == 0
    assert same(jobs.sync_fact_attributes(lh, "2024-06-03"), new)


def test_gold_years_read_only_their_days(filled, spark, monkeypatch):
    plans = []
    replace = Lakehouse.replace
    monkeypatch.setattr(
        Lakehouse, "replace", lambda self, t, df, **k: (plans.append(df._jdf.queryExecution().toString()), replace(self, t, df, **k))
    )
    before = filled.read(jobs.GOLD).checkpoint()
    jobs.refresh_gold_years(filled, filled.read(jobs.FACT), [2022, None])
    assert same(filled.read(jobs.GOLD), before)
    assert "PartitionFilters: [" in plans[0] and "PartitionFilters: []" not in plans[0]
