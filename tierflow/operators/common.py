"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_timestamp(value) -> Column:
    """A literal instant (datetime, ISO text or Column) as a TIMESTAMP column."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")


def keep_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: bool = True,
) -> DataFrame:
    """Keep one row per key: the one with the largest (``last``) or smallest ``order_by`` tuple.

    Ties on ``order_by`` are broken on the remaining columns in table order, NULLs first, so
    the survivor is deterministic. Implemented as one ``max``/``min`` aggregate over a struct,
    which Spark computes partially before the shuffle: a key holding a large share of the rows
    costs no more than any other key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
        F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("row"),
    )
    chosen = (F.max if last else F.min)(packed).alias("_chosen")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*keys, *[F.col(f"_chosen.row.{c}").alias(c) for c in list(order_by) + rest]).select(
        *df.columns
    )


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equi-join condition on ``keys`` where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def changed_columns(new: dict[str, Column], old: dict[str, Column], names: Sequence[str]) -> Column:
    """ARRAY of the names whose values differ null-safely, in the order of ``names``."""
    flags = [F.when(~new[n].eqNullSafe(old[n]), F.lit(n)) for n in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
