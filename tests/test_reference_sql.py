"""Every query that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.oracle import diff
from tierflow import queries
from tierflow.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} not present")
    df = getattr(queries, name)(spark, tables)
    missing, extra = diff(df, tables, REFERENCE_SQL[name])
    assert not missing and not extra, f"missing={missing} extra={extra}"
