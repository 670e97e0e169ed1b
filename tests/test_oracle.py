"""Jobs compared with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from pooltrace import jobs
from pooltrace.oracle import ORACLE_SQL
from tests.compare import duckdb_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_duckdb(spark, data_root, folder, name):
    path = str(data_root / folder)
    got = normalized(getattr(jobs, name)(spark, path).collect())
    want = normalized(duckdb_rows(ORACLE_SQL[name], path))
    assert got == want
