"""Text values as names of partition folders, and back.

Spark writes an empty text in a partition column as it writes NULL, so it comes back as NULL. Such
values get a ``~`` in front in the stored table. Spark can still skip partitions by the decoded value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "~"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def encode_partition(value: Column | str) -> Column:
    """``value`` with ``~`` in front if it is empty, starts with ``~`` or is the name Spark gives to NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when((c == "") | c.startswith(_MARK) | (c == _NULL_FOLDER), F.concat(F.lit(_MARK), c)).otherwise(c)


def decode_partition(value: Column | str) -> Column:
    """The value that :func:`encode_partition` was given."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.startswith(_MARK), F.substring(c, F.lit(2), F.length(c))).otherwise(c)
