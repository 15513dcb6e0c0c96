"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

TABLES = ("customer_monthly_features", "sms_campaign_send", "campaigns", "item_rules", "study_params")


def duck_connection(data_dir: str, tables: Iterable[str] = TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str], rel: float = 1e-9) -> None:
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra} / {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{c}: {x} vs {y}"
            else:
                assert _comparable(x) == _comparable(y), f"{c}: {x!r} vs {y!r} in {ra} / {rb}"


def _comparable(v):
    # DuckDB hands dates back through pandas as midnight timestamps.
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date().isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "is_integer") and not isinstance(v, float)):
        try:
            return int(v) if float(v).is_integer() else float(v)
        except (TypeError, ValueError):
            return v
    return v


def compare_with_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    pdf = spark_df.toPandas()
    ddf = con.execute(sql).fetchdf()
    assert list(ddf.columns) == list(pdf.columns), f"columns differ: {list(pdf.columns)} vs {list(ddf.columns)}"
    assert_same(rows_of(pdf), rows_of(ddf), list(pdf.columns))
    return len(pdf)
