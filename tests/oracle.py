"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("wallet_transactions", "cdi_rates", "payout_ledger", "landing_files")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, Decimal):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, max_report: int = 5):
    """Assert that a Spark DataFrame and a DuckDB statement return the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != expected {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
