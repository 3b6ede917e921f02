"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "settlement_lines", "merchants", "portal_sales", "acquirer_report", "terminal_batches",
    "stock_list", "portal_pages", "ledger_history", "volume_history", "audit_log",
    "landing_files", "credit_limits",
)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, folder)
    got_rows = [tuple(r) for r in spark_df.select(*cols).collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [tuple(_norm(v) for v in r) for r in expected]
        return
    got, want = normalized(got_rows), normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
