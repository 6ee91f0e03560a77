"""Compare a Spark result with DuckDB's answer to the same question, as multisets of rows."""

from __future__ import annotations

import json
import os

import duckdb
import pandas as pd

TABLES = ("pv_messages", "pv_file_lines", "pv_outbox", "group_offsets", "kv_totals", "sink_options")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(value):
    """Nested values (lists, structs, arrays) as plain Python, for a canonical text form."""
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return [_plain(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def _text(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    if isinstance(value, str):
        return value
    if value is pd.NA:
        return None
    return json.dumps(_plain(value), sort_keys=True, ensure_ascii=False, default=str)


def _number(value):
    if value is None or pd.isna(value):
        return None
    if float(value).is_integer() and abs(float(value)) < 2**53:
        return str(int(value))
    return f"{float(value):.6f}"


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            series = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]").astype("string")
        elif pd.api.types.is_bool_dtype(series):
            out[col] = series.astype("string")
        elif pd.api.types.is_numeric_dtype(series):
            out[col] = series.map(_number).astype("string")
        else:
            out[col] = series.map(_text).astype("string")
    out = out.fillna("<null>")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _normal(got), _normal(expected)
    if len(a) != len(b) or not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} rows from Spark, {len(b)} expected; differing rows:\n{diff.head(20).to_string()}")
