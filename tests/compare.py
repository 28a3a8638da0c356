"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "meter_documents", "customer_metadata", "spot_feed", "price_csv_lines",
    "price_intervals", "cost_csv_lines", "stored_costs",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = s.astype("datetime64[us]")
    return out


def _is_null(value) -> bool:
    if isinstance(value, (list, dict, tuple)):
        return False
    try:
        return bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def _equal(a, b, rel: float, abs_: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns, same row count, and equal values row by row after sorting on ``keys``."""
    actual = _normalise(spark_df.toPandas())
    expected = _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    expected = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for col in actual.columns:
        for i, (a, b) in enumerate(zip(actual[col].tolist(), expected[col].tolist())):
            assert _equal(a, b, rel, abs_), f"column {col}, row {i}: {a!r} != {b!r}\n{actual.iloc[i]}\n{expected.iloc[i]}"
