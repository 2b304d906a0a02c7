"""Jobs against their reference SQL over the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import duckdb
import pytest

from tests import test_coordinator, test_reference_sql
from tests.conftest import PROJECT_TABLES, assert_same_rows, data_dir

CASES = test_coordinator.CASES + test_reference_sql.CASES


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir("odd")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_duck, name, job, sql, key):
    actual = job(spark, data_dir("odd")).toPandas()
    expected = odd_duck.execute(sql).df()
    assert_same_rows(actual, expected, key)
