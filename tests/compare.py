"""Run a statement in DuckDB over the input tables and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUTS = ["track_feed", "track_feed_update", "app_users", "playlists", "playlist_songs", "api_requests"]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_rows(spark_rows, duck: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    a = normalize([tuple(r) for r in spark_rows])
    b = normalize(duck)
    if not ordered:
        a = sorted(a, key=repr)
        b = sorted(b, key=repr)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only in spark {extra}; only in duckdb {missing}"
