"""Helpers shared by the tests: comparing Spark results with DuckDB results as multisets."""

import datetime as dt

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("customer_feed", "batch_tracker", "phone_plan"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        if v.is_integer():
            return str(int(v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo is not None else v
    elif isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, dt.date):
        v = pd.Timestamp(v)
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object).where(df[c].notna(), None)] for c in df.columns})
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(got.columns)]
    a, b = canonical(got), canonical(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        raise AssertionError(f"rows differ:\n{diff[diff['_merge'] != 'both'].head(10).to_string()}")
