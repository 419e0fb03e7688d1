"""Comparing a Spark job with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["renters", "renter_emails", "coupons", "movies", "rental_rates", "staff", "timesheets", "rentals",
          "payments", "till_events", "row_changes", "signups", "till_takings"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns {got_cols} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; extra {sorted(gs - es, key=str)[:5]}; "
                             f"missing {sorted(es - gs, key=str)[:5]}")
