"""Large orders and long chains of linked customers."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tierflow import queries as q
from tierflow.operators.baskets import products_bought_together
from tierflow.operators.identity import buyer_master_records, customer_identity_groups


def test_pairs_of_a_large_order_are_dealt_over_many_keys(spark):
    large = [("big", f"p{i}") for i in range(60)]
    lines = [*large, *large[:5], ("a", "p1"), ("a", "p2"), ("b", "p1"), (None, "p1"), ("c", None)]
    rows = spark.createDataFrame(lines, "order_id string, product_id string")
    whole, dealt = (sorted(products_bought_together(rows, part).collect()) for part in (500, 4))
    assert whole == dealt and len(whole) == 60 * 59 // 2
    first = next(r for r in whole if (r["product_a"], r["product_b"]) == ("p1", "p2"))
    assert tuple(first)[2:] == (2, 3, 2, 2 * 3 / (3 * 2))


def customers(spark, rows: list[tuple]):
    """Current customer versions made up for the test: (customer_id, email, phone)."""
    return spark.createDataFrame(rows, "customer_id string, email string, phone string").withColumns(
        {"is_current": F.lit(1), "customer_name": F.lit(None).cast("string"), "address": F.col("email")}
    )


def test_a_long_chain_of_customers_is_one_group(spark):
    # Each customer shares an email with the next or a phone with the one before.
    chain = [(f"CU-{i:04}", f"mail{(i + 1) // 2}@example.com", f"555-{i // 2:04}") for i in range(1000)]
    alone = [("X", None, "Invalid phone"), ("Y", " ", "Invalid phone"), (None, "mail1@example.com", None)]
    got = customer_identity_groups(customers(spark, chain + alone)).collect()
    assert Counter((r["group_id"], r["group_size"]) for r in got) == {("CU-0000", 1000): 1000, ("X", 1): 1, ("Y", 1): 1}


def test_registrations_of_a_buyer_become_one_record(spark):
    known = customers(spark, [("b", "m@example.com", "555-1"), ("a", "M@example.com ", "Invalid phone"), ("c", None, "Invalid phone")])
    lines = spark.createDataFrame([("a", "o1", 1.5), ("b", "o1", 2.0), ("b", None, None), ("z", "o2", 9.0)], "customer_id string, order_id string, profit double")
    got = {r["buyer_id"]: r for r in buyer_master_records(known, lines).collect()}
    assert got["a"]["customer_ids"] == ["a", "b"] and got["a"]["phone"] == "555-1"
    assert (float(got["a"]["total_profit"]), got["a"]["order_count"]) == (3.5, 1)
    assert (got["c"]["phone"], got["c"]["total_profit"], got["c"]["order_count"]) == ("Invalid phone", None, 0)


def test_every_current_customer_is_in_one_group_and_record(spark, sf0001):
    groups = defaultdict(list)
    for r in q.customer_identity_groups(spark, sf0001).collect():
        groups[r["group_id"]].append(r["customer_id"])
    records = q.buyer_master_records(spark, sf0001).collect()
    assert {r["buyer_id"]: r["customer_ids"] for r in records} == {g: sorted(ids) for g, ids in groups.items()}
    assert all(g == min(ids) for g, ids in groups.items())
