"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("zones", "travel_times", "cell_traversals", "taxi_trips",
              "request_messages", "status_messages", "position_pings")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v)
                         for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_frame(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    got = spark_frame(spark_df)
    want = duckdb_frame(root, sql)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} reference rows; "
                             f"spark only: {only_a}; reference only: {only_b}")
