"""Compare a Spark result with DuckDB running SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9,
                       columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL result hold the same multiset of rows."""
    got = df.toPandas()
    want = con.execute(sql).fetchdf()
    columns = columns or list(got.columns)
    assert list(want.columns)[: len(columns)] == columns or set(columns) <= set(want.columns), (
        list(want.columns), columns)
    g = sorted(rows_of(got, columns), key=_sort_key)
    w = sorted(rows_of(want, columns), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
