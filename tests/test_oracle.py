"""Every query with a DuckDB statement returns the statement's rows."""

from __future__ import annotations

import os

import pytest

from boardloom.plans import queries as Q
from boardloom.plans.oracle import oracle_queries
from tests.compare import diff, duck_connection, duck_rows, spark_rows

ORACLES = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cols, got = spark_rows(getattr(Q, name)(spark, path))
    want = duck_rows(duck_connection(path), ORACLES[name], cols)
    assert got == want, diff(got, want)
