"""Date parsing for order landing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits, '/', one or two digits, '/', four digits: day/month/year, nothing around it.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_shape_ok(c: Column | str) -> Column:
    """True when the text has the day-first shape, NULL for NULL text."""
    return _col(c).rlike(DAY_FIRST_SHAPE)


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text to DATE; any other shape, an impossible day or NULL gives NULL.

    ``try_to_date`` keeps an impossible day such as 31/2 from failing the job under ANSI mode.
    """
    return F.when(date_shape_ok(c), F.try_to_date(_col(c), DAY_FIRST_FORMAT))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
