"""Every named query against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from support import data_dir, diff_rows, duck_rows

from betapanel.plans import queries
from betapanel.plans.reference import available, reference_sql

NAMES = [n for n in available() if callable(getattr(queries, n, None))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    cols, want = duck_rows(path, reference_sql(name))
    assert list(df.columns) == cols
    assert diff_rows([tuple(r) for r in df.collect()], want, rel=1e-7, abs_=1e-9) == []
