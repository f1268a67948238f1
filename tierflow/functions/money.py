"""Money values: rounding profits to cents and parsing landing prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits, optionally a point followed by digits; nothing else.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: Column | str, precision: int = 20) -> Column:
    """Round to DECIMAL(precision, 2), half away from zero; overflow or NULL gives NULL.

    Spark converts a double through its shortest decimal text, so 2.005 becomes 2.01. Numeric
    text is accepted as well.
    """
    return _col(c).try_cast(f"decimal({precision},2)")


def parse_plain_price(c: Column | str) -> Column:
    """Landing price text to the nearest FLOAT when it is a plain decimal number, else NULL."""
    return F.when(_col(c).rlike(PLAIN_DECIMAL), _col(c).try_cast("float"))


def to_price_decimal(c: Column | str) -> Column:
    """A FLOAT price as DECIMAL(10,2), rounded half away from zero, NULL on overflow."""
    return _col(c).try_cast("decimal(10,2)")
