"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "ticket_orders", "shows", "fx_rates", "app_sessions", "games", "venues", "venue_prices",
    "reader_hours", "company_rounds", "acquisitions", "people", "education",
    "orders", "game_purchases", "real_estate_listings", "conference_talks", "salon_ledger",
]


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def sql_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, base_dir: str, sql: str, rel: float = 1e-7):
    cols, expected = sql_rows(base_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    g, e = _rows(got_rows), _rows(expected)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
