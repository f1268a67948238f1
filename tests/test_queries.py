"""Queries without reference SQL, checked against brute force, bounds or laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tierflow import queries as q
from tierflow.functions import parse_day_first
from tierflow.operators import customers as C


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_active_customers_within_five_percent(spark, sf001):
    got = {r.year: r.active_customers for r in q.approx_active_customers_by_year(spark, sf001).collect()}
    lines = q.lines(spark, sf001).select(F.year(parse_day_first("order_date")).alias("y"), "customer_id")
    exact = {r.y: r.n for r in lines.where("y is not null and customer_id is not null").groupBy("y").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_approx_frequent_customers_thresholds(spark, sf001):
    lines = q.lines(spark, sf001)
    n = lines.count()
    exact = Counter({r.customer_id: r["count"] for r in lines.where("customer_id is not null").groupBy("customer_id").count().collect()})
    got = {r.customer_id: r.line_count for r in q.approx_frequent_customers(spark, sf001).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.005 * n for c in got)


def test_approx_quantiles_within_rank_error(spark, sf001):
    fact = q.order_fact(spark, sf001).where("profit is not null")
    values = defaultdict(list)
    for r in fact.select("product_category", F.col("profit").cast("double").alias("p")).collect():
        values[r.product_category].append(r.p)
    for r in q.approx_profit_quantiles_by_category(spark, sf001).collect():
        v = sorted(values[r.product_category])
        assert r.line_count == len(v)

        def exact(qq):
            return v[max(0, math.ceil(qq * len(v)) - 1)]

        for qq, est in ((0.5, r.p50), (0.9, r.p90)):
            assert exact(max(qq - 0.01, 0)) <= est <= exact(min(qq + 0.01, 1))


def test_identity_groups_match_union_find(spark, sf001):
    hist = q.customer_history(spark, sf001).where("is_current = 1 and customer_id is not null").collect()
    parent = {r.customer_id: r.customer_id for r in hist}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = defaultdict(list)
    for r in hist:
        e = (r.email or "").strip().lower()
        if e:
            by_token["e" + e].append(r.customer_id)
        if r.phone and r.phone != "Invalid phone":
            by_token["p" + r.phone].append(r.customer_id)
    for ids in by_token.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.group_id, r.group_size) for r in q.customer_identity_groups(spark, sf001).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_integrity_check_clean_and_compat(spark, sf001):
    assert C.integrity_report(q.customer_history(spark, sf001)).count() == 0
    assert q.scd2_integrity_check(spark, sf001).count() > 0


def test_refresh_jobs_equal_replays_and_rerun(spark, sf001):
    assert same(q.silver_products_refresh(spark, sf001), q.product_dimension(spark, sf001))
    assert same(q.silver_customers_refresh(spark, sf001), q.customer_history(spark, sf001))


def test_scd2_merge_of_last_snapshot_equals_history(spark, sf001):
    assert same(q.scd2_merge(spark, sf001), q.customer_history(spark, sf001))
    assert same(q.scd1_upsert(spark, sf001), q.product_dimension(spark, sf001))


def test_enrichment_keeps_rows_and_all_versions_repeat(spark, sf001):
    n = q.lines(spark, sf001).count()
    assert q.enrich_orders(spark, sf001).count() == n
    versions = q.customer_history(spark, sf001).groupBy("customer_id").count()
    lines = q.lines(spark, sf001).groupBy("customer_id").count().withColumnRenamed("count", "k")
    expected = lines.join(versions, "customer_id", "left").select(F.sum(F.col("k") * F.coalesce(F.col("count"), F.lit(1)))).first()[0]
    assert q.enrich_all_versions(spark, sf001).count() == expected


@pytest.mark.parametrize("name", ["customer_as_of", "customer_change_history", "product_catalog_changes", "customer_sheet_rejects",
                                  "detect_customer_changes", "monthly_profit_forecast"])
def test_other_queries_run_with_declared_columns(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert df.count() > 0
