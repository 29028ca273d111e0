"""Comparing a query's rows with the same result stated in SQL (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LOGS = ["sensor_readings", "sensor_lines", "behavior_log", "marketing_events", "ad_click_log",
        "order_events", "receipts", "login_log", "text_lines", "control_values"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
