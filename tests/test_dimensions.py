"""Type 1 and Type 2 dimensions: hand-made batches with known histories, and the laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow.operators import customers as C
from tierflow.operators import products as P
from tierflow.schemas import SILVER_CUSTOMERS, SILVER_PRODUCTS

T1, T2, T3 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3))
OPEN = dt.datetime(2099, 12, 31, 23, 59, 59)


def customer_rows(spark, rows):
    """rows: (snapshot, key, city, email, row_id); other columns fixed. Names are made up."""
    data = [
        (r, t, k, f"Name {k}", e, "123-456-7890", "1 Main St", "Consumer", "US", c, "NY", 10001, "East")
        for (t, k, c, e, r) in rows
    ]
    return spark.createDataFrame(
        data,
        "row_id long, snapshot_at timestamp, customer_id string, customer_name string, email string, phone string, "
        "address string, segment string, country string, city string, state string, postal_code int, region string",
    )


def history_rows(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.customer_id, []).append((r.city, r.valid_from.replace(tzinfo=None), r.valid_to.replace(tzinfo=None), r.is_current))
    return {k: sorted(v, key=lambda x: x[1]) for k, v in out.items()}


def three_batches(spark):
    rows = [
        (T1, "1", "A", "e", 1), (T2, "1", "A", "e", 2), (T3, "1", "A", "e", 3),
        (T1, "2", "A", "e", 4), (T2, "2", "B", "e", 5), (T3, "2", "B", "e", 6),
        (T1, "3", "A", "e", 7), (T2, "3", "B", "e", 8), (T3, "3", "A", "e", 9),
        (T1, "4", None, "e", 10), (T2, "4", "B", "e", 11), (T3, "4", "B", "e", 12),
        (T1, "5", "A", "e", 13),
        (T2, "6", "A", "e", 14), (T3, "6", "A", "e", 15),
        (T1, None, "A", "e", 16), (T2, None, "A", "e", 17),
        (T2, "7", "X", "e", 18), (T2, "7", "Y", "e", 19),  # repeated key: highest row_id wins
    ]
    return customer_rows(spark, rows)


def fold(spark, snaps, merge):
    hist = spark.createDataFrame([], SILVER_CUSTOMERS)
    for t in (T1, T2, T3):
        src = C.dedupe_snapshot(snaps.where(F.col("snapshot_at") == F.lit(t)))
        hist = merge(hist, src, t).checkpoint()
    return hist


def test_scd2_default_history(spark):
    h = history_rows(fold(spark, three_batches(spark), C.scd2_merge))
    n = lambda t: t.replace(tzinfo=None)
    assert h["1"] == [("A", n(T1), OPEN, 1)]
    assert h["2"] == [("A", n(T1), n(T2), 0), ("B", n(T2), OPEN, 1)]
    assert h["3"] == [("A", n(T1), n(T2), 0), ("B", n(T2), n(T3), 0), ("A", n(T3), OPEN, 1)]
    assert h["4"] == [(None, n(T1), n(T2), 0), ("B", n(T2), OPEN, 1)]
    assert h["5"] == [("A", n(T1), OPEN, 1)]
    assert h["6"] == [("A", n(T2), OPEN, 1)]
    assert h[None] == [("A", n(T1), OPEN, 1)]
    assert h["7"] == [("Y", n(T2), OPEN, 1)]


def test_replay_equals_fold_and_reapply_is_noop(spark):
    snaps = three_batches(spark)
    folded = fold(spark, snaps, C.scd2_merge)
    replayed = C.scd2_replay(C.dedupe_snapshot(snaps))
    assert folded.exceptAll(replayed).count() == 0 and replayed.exceptAll(folded).count() == 0
    last = C.dedupe_snapshot(snaps.where(F.col("snapshot_at") == F.lit(T3)))
    again = C.scd2_merge(folded, last, T3)
    assert again.exceptAll(folded).count() == 0 and folded.exceptAll(again).count() == 0
    assert C.integrity_report(folded).count() == 0


def test_scd2_compat_reproduces_blind_spots(spark):
    h = history_rows(fold(spark, three_batches(spark), C.scd2_merge_compat))
    n = lambda t: t.replace(tzinfo=None)
    assert h["2"] == [("A", n(T1), n(T3), 0), ("B", n(T2), OPEN, 1)]  # closed row stamped again
    assert h["4"] == [(None, n(T1), OPEN, 1)]  # a change from NULL goes unseen
    assert len(h[None]) == 2  # a NULL key is inserted on every snapshot
    report = {r.customer_id: r for r in C.integrity_report(fold(spark, three_batches(spark), C.scd2_merge_compat)).collect()}
    assert report["2"].overlap_count == 1 and report[None].current_count == 2


def test_detect_changes_and_change_history(spark):
    snaps = three_batches(spark)
    before = C.scd2_replay(C.dedupe_snapshot(snaps.where(F.col("snapshot_at") < F.lit(T3))))
    src = C.dedupe_snapshot(snaps.where(F.col("snapshot_at") == F.lit(T3)))
    changes = {r.customer_id: r.changed_columns for r in C.detect_changes(before, src).collect()}
    assert changes == {"3": ["city"]}
    hist = C.scd2_replay(C.dedupe_snapshot(snaps))
    rows = sorted((r.customer_id, r.changed_columns) for r in C.change_history(hist).collect())
    assert rows == [("2", ["city"]), ("3", ["city"]), ("3", ["city"]), ("4", ["city"])]
    as_of = {r.customer_id: r.city for r in C.versions_as_of(hist, T2).collect()}
    assert as_of["3"] == "B" and as_of["5"] == "A" and "6" in as_of


def test_scd1_upsert_matches_rule(spark):
    target = spark.createDataFrame(
        [("1", "a", "s", "n", "CA", Decimal("1.00"), T1), ("2", "b", "s", "n", "CA", Decimal("2.00"), T1)], SILVER_PRODUCTS
    )
    source = spark.createDataFrame(
        [("2", "c", None, "n", "CA", 2.5), ("3", "d", "s", "n", "CA", 3.0)],
        "product_id string, category string, sub_category string, product_name string, state string, price_per_product float",
    )
    out = {r.product_id: (r.category, r.sub_category, r.last_updated_timestamp.replace(tzinfo=None)) for r in P.scd1_upsert(target, source, T2).collect()}
    n = lambda t: t.replace(tzinfo=None)
    assert out == {"1": ("a", "s", n(T1)), "2": ("c", None, n(T2)), "3": ("d", "s", n(T2))}


def test_scd1_replay_keeps_last_record_of_latest_batch(spark):
    feed = spark.createDataFrame(
        [
            (1, T1, "p1", "a", "x", "n", "S", "1.00"),
            (2, T1, "p1", "a", "x", "n", "S", "2.00"),  # repeated in one file: the later record wins
            (3, T2, "p2", "b", "x", "n", "S", "N/A"),
            (4, T2, None, "z", "x", "n", "S", "1.005"),
            (5, T3, "p2", "c", "x", "n", "S", "3.125"),
        ],
        "line_id long, landed_at timestamp, product_id string, category string, sub_category string, product_name string, state string, price_per_product string",
    )
    out = {r.product_id: (r.category, None if r.price_per_product is None else str(r.price_per_product)) for r in P.scd1_replay(feed).collect()}
    assert out == {"p1": ("a", "2.00"), "p2": ("c", "3.13"), None: ("z", "1.00")}
