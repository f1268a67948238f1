"""How the lines move: they are the largest table, so no step may shuffle or sort them needlessly."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from tierflow import queries as q
from tierflow.operators import insights, quality
from tierflow.plans import jobs


def plan(df) -> str:
    with contextlib.redirect_stdout(out := io.StringIO()):
        df.explain()
    return out.getvalue()


@pytest.fixture
def no_automatic_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


def test_small_dimensions_come_to_the_lines(spark, sf0001, no_automatic_broadcast):
    lh = jobs.open_lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    lh.overwrite("silver.products", q.product_dimension(spark, sf0001))
    lh.overwrite("silver.customers", q.customer_history(spark, sf0001))
    fact = jobs._fact_rows(lh, jobs._with_origin(q.lines(spark, sf0001)), "2024-06-01")
    for rows in (fact, q.order_fact(spark, sf0001)):
        assert "Exchange hashpartitioning" not in plan(rows) and plan(rows).count("BroadcastHashJoin") == 2


def test_lines_are_counted_by_code_before_they_meet_the_dimensions(spark):
    lines = spark.sql(
        "SELECT * FROM VALUES ('a', 'x', 1), ('a', NULL, 2), ('b', 'y', 3), ('b', 'y', 4) AS t(product_id, customer_id, landed_at)"
    )
    products, customers = spark.sql("SELECT 'a' AS product_id"), spark.sql("SELECT 'x' AS customer_id UNION ALL SELECT NULL")
    found = quality.unmatched_order_keys(lines.repartition(2), products, customers)
    assert {tuple(r) for r in found.collect()} == {("product", "b", 2, 3), ("customer", None, 1, 2), ("customer", "y", 2, 3)}
    steps = plan(found)  # the last step comes first
    assert steps.index("Join") < steps.index("partial_count")


def test_customers_are_ranked_without_sorting_their_lines(spark):
    # Made up for the test: one customer comes under two names, of which the larger one counts.
    fact = spark.sql(
        "SELECT * FROM VALUES (date'2024-01-02', 'a', 'Ann', 1.5BD), (date'2024-05-02', 'a', 'Bea', 2.0BD), (date'2024-01-02', 'b', 'Cy', 3.0BD)"
        " AS t(order_date, customer_id, customer_name, profit)"
    )
    found = insights.top_customers_by_year(fact.repartition(2))
    assert sorted((r["rank"], r["customer_id"], r["customer_name"], float(r["total_profit"])) for r in found.collect()) == [
        (1, "a", "Bea", 3.5), (2, "b", "Cy", 3.0)
    ]
    first_steps = plan(insights.top_customers_by_year(fact.repartition(2))).split("Exchange")[-2]
    assert "HashAggregate" in first_steps and "Sort" not in first_steps


def test_order_lines_are_loaded_without_a_shuffle(spark, tmp_path):
    lh = jobs.open_lakehouse(spark, f"{tmp_path}/lake")
    lines = spark.range(40).repartition(2).select("id", F.when(F.rand(1) < 0.5, "may").otherwise("june").alias("source_file"))
    empty = {f.name: F.lit(None).cast(f.dataType) for f in lh.specs["bronze.orders"].schema if f.name != "row_id"}
    jobs.load_bronze_orders(lh, lines.withColumnRenamed("id", "row_id").withColumns(empty))
    read = lh.read("bronze.orders", origin=True)
    assert read.count() == 40
    assert len(read.inputFiles()) == 4  # both tasks have lines of both landing files
