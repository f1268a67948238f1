"""Customer dimension: snapshot preparation and the Type 2 history.

Two forms compute the default history. :func:`scd2_merge` applies one snapshot to a history,
as a scheduled job does. :func:`scd2_replay` rebuilds the final history from all snapshots with
one window over the key, which is how a backfill should run at scale. :func:`scd2_merge_compat`
reproduces an older merge with blind spots for NULLs, NULL keys and closed versions; it is kept
for reconciling with histories built that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.cleanse import cleanse_customers
from tierflow.operators.common import as_timestamp, changed_columns, keep_extreme
from tierflow.operators.landing import customer_rows, to_bronze_customers
from tierflow.schemas import CUSTOMER_TRACKED, OPEN_VALID_TO_EPOCH_SECONDS, SILVER_CUSTOMERS

KEY = "customer_id"
HISTORY_COLUMNS = SILVER_CUSTOMERS.fieldNames()


def open_valid_to() -> Column:
    """The end of an open interval: 2099-12-31 23:59:59 UTC."""
    return F.timestamp_seconds(F.lit(OPEN_VALID_TO_EPOCH_SECONDS))


def dedupe_snapshot(rows: DataFrame, snapshot_col: str = "snapshot_at", order_col: str = "row_id") -> DataFrame:
    """Per snapshot and customer_id (exact text; NULL is one key), keep the highest ``order_col``."""
    return keep_extreme(rows, [snapshot_col, KEY], [order_col], last=True)


def prepare_snapshots(sheet: DataFrame, snapshot_col: str = "snapshot_at", order_col: str = "row_id") -> DataFrame:
    """Worksheet rows, cleansed (missing names dropped) and deduplicated per snapshot."""
    typed = to_bronze_customers(customer_rows(sheet), keep=(snapshot_col, order_col))
    return dedupe_snapshot(cleanse_customers(typed), snapshot_col, order_col)


def _differs_null_safe(new: str, old: str, tracked: Sequence[str]) -> Column:
    cond = None
    for c in tracked:
        d = ~F.col(f"{new}.{c}").eqNullSafe(F.col(f"{old}.{c}"))
        cond = d if cond is None else cond | d
    return cond


def _differs_non_null(new: str, old: str, tracked: Sequence[str]) -> Column:
    """True only where some column is non-NULL on both sides and unequal (SQL ``<>``)."""
    cond = None
    for c in tracked:
        d = F.coalesce(F.col(f"{new}.{c}") != F.col(f"{old}.{c}"), F.lit(False))
        cond = d if cond is None else cond | d
    return cond


def _version(prefix: str, valid_from: Column, valid_to: Column, is_current: Column) -> Column:
    return F.struct(
        F.col(f"{prefix}.{KEY}").alias(KEY),
        *[F.col(f"{prefix}.{c}").alias(c) for c in CUSTOMER_TRACKED],
        valid_from.cast("timestamp").alias("valid_from"),
        valid_to.cast("timestamp").alias("valid_to"),
        is_current.cast("int").alias("is_current"),
    )


def scd2_merge(history: DataFrame, source: DataFrame, as_of, tracked: Sequence[str] = CUSTOMER_TRACKED) -> DataFrame:
    """Apply one cleansed, deduplicated snapshot to a Type 2 history.

    A new key opens a version at ``as_of``. A current version that differs null-safely in any
    tracked column is closed at ``as_of`` and the source opens the next one. Equal versions,
    keys missing from the source and closed versions are unchanged, so reapplying a snapshot
    is a no-op. Keys match null-safely. Current versions and the source meet in one full
    outer join; each joined row emits one or two versions, so the join runs once.
    """
    t = as_timestamp(as_of)
    is_cur = F.coalesce(F.col("is_current") == 1, F.lit(False))
    current = history.where(is_cur).withColumn("_in_c", F.lit(True))
    closed = history.where(~is_cur).select(*HISTORY_COLUMNS)
    src = source.select(KEY, *tracked).withColumn("_in_s", F.lit(True))
    joined = current.alias("c").join(src.alias("s"), F.col(f"c.{KEY}").eqNullSafe(F.col(f"s.{KEY}")), "full_outer")
    in_c = F.coalesce(F.col("c._in_c"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    changed = in_c & in_s & _differs_null_safe("s", "c", tracked)
    kept_or_closed = _version(
        "c",
        F.col("c.valid_from"),
        F.when(changed, t).otherwise(F.col("c.valid_to")),
        F.when(changed, F.lit(0)).otherwise(F.col("c.is_current")),
    )
    opened = _version("s", t, open_valid_to(), F.lit(1))
    versions = F.array(F.when(in_c, kept_or_closed), F.when(in_s & (~in_c | changed), opened))
    merged = joined.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.*")
    return closed.unionByName(merged)


def history_before(history: DataFrame, as_of) -> DataFrame:
    """The history as it was before any snapshot from ``as_of`` on was merged."""
    t = as_timestamp(as_of)
    reopened = F.col("valid_to") >= t
    return (
        history.where(F.col("valid_from") < t)
        .withColumn("is_current", F.when(reopened, F.lit(1)).otherwise(F.col("is_current")))
        .withColumn("valid_to", F.when(reopened, open_valid_to()).otherwise(F.col("valid_to")))
    )


def scd2_replay(
    snapshots: DataFrame, snapshot_col: str = "snapshot_at", tracked: Sequence[str] = CUSTOMER_TRACKED
) -> DataFrame:
    """The Type 2 history after applying every prepared snapshot in time order.

    Equal to folding :func:`scd2_merge` over the snapshots. A key's current values are always
    those of the last snapshot that listed it, so a version opens wherever a key's row differs
    null-safely from its previous appearance; its interval ends where the next one opens.
    Both windows share one partitioning by key, so the whole history costs one shuffle.
    """
    by_key = Window.partitionBy(KEY).orderBy(snapshot_col)
    values = F.struct(*[F.col(c) for c in tracked])
    starts = snapshots.withColumn("_prev", F.lag(values).over(by_key)).where(~values.eqNullSafe(F.col("_prev")))
    nxt = F.lead(F.col(snapshot_col)).over(by_key)
    return starts.select(
        KEY,
        *tracked,
        F.col(snapshot_col).cast("timestamp").alias("valid_from"),
        F.coalesce(nxt, open_valid_to()).alias("valid_to"),
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_current"),
    )


def scd2_merge_all(history: DataFrame, snapshots: DataFrame, snapshot_col: str = "snapshot_at") -> DataFrame:
    """A history after several prepared snapshots, all later than it, in one pass.

    Equal to merging them one by one in time order. A current version takes part as a snapshot of its
    own start, so that one window per key closes and opens all versions.
    """
    is_cur = F.coalesce(F.col("is_current") == 1, F.lit(False))
    current = history.where(is_cur).select(KEY, *CUSTOMER_TRACKED, F.col("valid_from").alias(snapshot_col))
    rows = current.unionByName(snapshots.select(KEY, *CUSTOMER_TRACKED, snapshot_col))
    return history.where(~is_cur).select(*HISTORY_COLUMNS).unionByName(scd2_replay(rows, snapshot_col))


def scd2_merge_compat(
    history: DataFrame, source: DataFrame, as_of, tracked: Sequence[str] = CUSTOMER_TRACKED
) -> DataFrame:
    """One snapshot merged with the older semantics, blind spots included.

    A column differs only when both values are non-NULL and unequal. Every history row,
    current or closed, whose key equals a source row's and differs from it is stamped closed
    at ``as_of``. A version is inserted for a source row whose key has no history (a NULL key
    never matches, so it is inserted every time) or whose current version differs.
    """
    t = as_timestamp(as_of)
    src = source.select(KEY, *tracked).withColumn("_in_s", F.lit(True))
    h = history.alias("h").join(src.alias("s"), F.col(f"h.{KEY}") == F.col(f"s.{KEY}"), "left")
    hit = F.coalesce(F.col("s._in_s"), F.lit(False)) & _differs_non_null("s", "h", tracked)
    updated = h.select(
        _version(
            "h",
            F.col("h.valid_from"),
            F.when(hit, t).otherwise(F.col("h.valid_to")),
            F.when(hit, F.lit(0)).otherwise(F.col("h.is_current")),
        ).alias("v")
    ).select("v.*")
    current = history.where(F.col("is_current") == 1).withColumn("_in_c", F.lit(True))
    s = src.alias("s").join(current.alias("c"), F.col(f"s.{KEY}") == F.col(f"c.{KEY}"), "left")
    insert = F.col("c._in_c").isNull() | _differs_non_null("s", "c", tracked)
    inserted = s.where(insert).select(_version("s", t, open_valid_to(), F.lit(1)).alias("v")).select("v.*")
    return updated.unionByName(inserted)


def detect_changes(history: DataFrame, source: DataFrame, tracked: Sequence[str] = CUSTOMER_TRACKED) -> DataFrame:
    """Source keys whose current version differs null-safely, with the changed column names."""
    current = history.where(F.col("is_current") == 1)
    j = source.alias("s").join(current.alias("c"), F.col(f"s.{KEY}").eqNullSafe(F.col(f"c.{KEY}")), "inner")
    new = {c: F.col(f"s.{c}") for c in tracked}
    old = {c: F.col(f"c.{c}") for c in tracked}
    out = j.select(
        F.col(f"s.{KEY}").alias(KEY),
        changed_columns(new, old, tracked).alias("changed_columns"),
        F.col("c.valid_from").alias("current_valid_from"),
    )
    return out.where(F.size("changed_columns") > 0)


def versions_as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key valid at ``instant``: valid_from <= instant < valid_to."""
    x = as_timestamp(instant)
    return history.where((F.col("valid_from") <= x) & (x < F.col("valid_to"))).select(
        KEY, *CUSTOMER_TRACKED, "valid_from"
    )


def change_history(history: DataFrame, tracked: Sequence[str] = CUSTOMER_TRACKED) -> DataFrame:
    """For each version with a predecessor (same key, valid_to equal to its valid_from), the
    tracked columns that changed. Found with one window over the key instead of a self join."""
    by_key = Window.partitionBy(KEY).orderBy("valid_from", "valid_to")
    prev = F.lag(F.struct(*[F.col(c) for c in [*tracked, "valid_to"]])).over(by_key)
    with_prev = history.withColumn("_p", prev)
    new = {c: F.col(c) for c in tracked}
    old = {c: F.col(f"_p.{c}") for c in tracked}
    return with_prev.where(F.col("_p.valid_to") == F.col("valid_from")).select(
        KEY, "valid_from", changed_columns(new, old, tracked).alias("changed_columns")
    )


def integrity_report(history: DataFrame) -> DataFrame:
    """Keys whose history is not a clean Type 2 chain, with counts of each defect.

    ``overlap_count`` counts unordered pairs of intersecting [valid_from, valid_to) intervals
    by a sweep over interval end points (ends sort before starts at the same instant), so no
    pairs are ever materialised; ``gap_count`` counts consecutive versions that do not abut;
    ``flag_errors`` counts rows whose is_current disagrees with an open valid_to.
    """
    rows = history.select(KEY, "valid_from", "valid_to", "is_current")
    is_open = F.coalesce(F.col("valid_to") == open_valid_to(), F.lit(False))
    is_cur = F.coalesce(F.col("is_current") == 1, F.lit(False))
    by_key = Window.partitionBy(KEY).orderBy("valid_from", "valid_to")
    per_row = rows.select(
        KEY,
        F.when(is_cur, 1).otherwise(0).alias("cur"),
        F.when(is_cur != is_open, 1).otherwise(0).alias("flag"),
        F.when(
            F.lag("valid_to").over(by_key).isNotNull()
            & ~F.lag("valid_to").over(by_key).eqNullSafe(F.col("valid_from")),
            1,
        ).otherwise(0).alias("gap"),
    )
    per_key = per_row.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("cur").alias("current_count"),
        F.sum("gap").alias("gap_count"),
        F.sum("flag").alias("flag_errors"),
    )
    proper = rows.where(F.col("valid_from") < F.col("valid_to"))
    events = proper.select(
        KEY,
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
                F.struct(F.col("valid_to").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(KEY, "e.*")
    sweep = Window.partitionBy(KEY).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum("delta").over(sweep), F.lit(0))
    overlaps = (
        events.withColumn("_active", active)
        .where(F.col("kind") == 1)
        .groupBy(KEY)
        .agg(F.sum("_active").alias("overlap_count"))
    )
    out = per_key.alias("k").join(overlaps.alias("o"), F.col(f"k.{KEY}").eqNullSafe(F.col(f"o.{KEY}")), "left")
    report = out.select(
        F.col(f"k.{KEY}").alias(KEY),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("current_count").cast("bigint").alias("current_count"),
        F.coalesce(F.col("overlap_count"), F.lit(0)).cast("bigint").alias("overlap_count"),
        F.col("gap_count").cast("bigint").alias("gap_count"),
        F.col("flag_errors").cast("bigint").alias("flag_errors"),
    )
    return report.where(
        (F.col("current_count") != 1) | (F.col("overlap_count") > 0) | (F.col("gap_count") > 0) | (F.col("flag_errors") > 0)
    )
