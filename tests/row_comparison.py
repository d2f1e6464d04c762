"""Compare the rows of a DataFrame with those of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path


def duck(sql: str, table_dir: str):
    """Run ``sql`` in DuckDB with every table of ``table_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(table_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return v


def normalise_rows(records) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise_rows(tuple(r) for r in df.collect())


def duck_rows(pdf) -> list[tuple]:
    import pandas as pd

    out = []
    for rec in pdf.itertuples(index=False):
        vals = []
        for v in rec:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            elif v is pd.NaT or v is pd.NA:
                v = None
            elif hasattr(v, "item") and not isinstance(v, (list, str)):
                v = v.item()
            vals.append(v)
        out.append(tuple(vals))
    return normalise_rows(out)


def assert_same_rows(df, sql: str, table_dir: str):
    expected = duck(sql, table_dir)
    assert list(df.columns) == list(expected.columns)
    got = spark_rows(df)
    want = duck_rows(expected)
    assert len(got) == len(want)
    assert got == want
