"""Compare a Spark job's result with DuckDB SQL over the same tables."""

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("transaction_records", "account_records", "offset_commits", "events", "customer")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            s = pd.to_datetime(s).astype("datetime64[us]")
            s = s.astype("int64").where(s.notna(), None)
        if pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            s = s.astype("object")
        out[c] = s
    return out


def _null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v))


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    key = df.apply(lambda col: col.map(lambda v: "~" if _null(v)
                                       else (f"{v:.6g}" if isinstance(v, float) else str(v))))
    order = key.apply(lambda r: "|".join(r), axis=1).sort_values(kind="stable").index
    return df.loc[order].reset_index(drop=True)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _sort(_normalize(got)), _sort(_normalize(want))
    for c in g.columns:
        a, b = g[c].tolist(), w[c].tolist()
        for i, (x, y) in enumerate(zip(a, b)):
            xn = _null(x)
            yn = _null(y)
            if xn or yn:
                assert xn and yn, (c, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))) + 1e-9, (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
