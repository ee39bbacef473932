"""Compare a Spark DataFrame with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["rental_transactions", "rental_landing", "users", "vehicles", "locations", "fleet_snapshot"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(x) for x in rec) for rec in df.itertuples(index=False, name=None)]


def _sort_value(x):
    if isinstance(x, datetime.datetime):
        return ("d", x.isoformat())
    if isinstance(x, datetime.date):
        return ("d", datetime.datetime(x.year, x.month, x.day).isoformat())
    if isinstance(x, float):
        return ("n", round(x, 6))
    if isinstance(x, (int, bool)):
        return ("n", x)
    return ("s", str(x))


def _sort_key(row):
    return tuple((x is None, _sort_value(x) if x is not None else ("", "")) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        # DuckDB dates arrive as midnight timestamps, Spark's as dates.
        if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
            stamp, day = (a, b) if isinstance(a, datetime.datetime) else (b, a)
            return stamp.time() == datetime.time(0) and stamp.date() == day
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            assert _close(x, y, rel=rel), f"row {i} col {got.columns[j]}: {x!r} != {y!r}\n{ra}\n{rb}"
