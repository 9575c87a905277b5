"""Every analysis with reference SQL returns the same rows as that SQL.

Runs on the regular sf0.01 tables and on the odd tables (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from erario import jobs
from erario.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_tables, rows_of_spark, rows_of_sql, sql_columns

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_tables(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, tables, name):
    folder, con = tables
    sql = reference_sql()[name]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == sql_columns(con, sql)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), name)
