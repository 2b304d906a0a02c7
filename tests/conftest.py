"""Shared fixtures: one local Spark session, DuckDB views and frame comparison.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from fleetgrid.session import build_session

PROJECT_TABLES = ["freq_msgs", "request_msgs", "response_msgs", "action_msgs", "grid_runs",
                  "battery_fleet", "inertia_hours", "pmu_history", "run_exports", "trace_exports"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="fleetgrid-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir("sf0.01")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    yield con
    con.close()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    return isinstance(x, float) and math.isnan(x)


def _equal(a, b, tol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     tol: float = 1e-9) -> None:
    """Rows equal after sorting by ``key``; doubles within ``tol``."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key:
        actual = actual.sort_values(key, kind="stable").reset_index(drop=True)
        expected = expected.sort_values(key, kind="stable").reset_index(drop=True)
        assert not actual.duplicated(key).any(), "key is not unique in the result"
    bad = []
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(actual[c].tolist(), expected[c].tolist())):
            if not _equal(x, y, tol):
                bad.append((c, i, x, y))
                break
    assert not bad, f"mismatches (column, row, actual, expected): {bad[:5]}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
