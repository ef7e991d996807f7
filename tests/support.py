"""Helpers shared by the tests: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FEED_TABLES = (
    "customer_feed",
    "account_feed",
    "transaction_feed",
    "landed_files",
    "loaded_batches",
    "customer",
    "orders",
    "events",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("n",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((x is None, repr(x) if not (isinstance(x, tuple) and x[:1] == ("n",))
                  else repr(round(x[1], 4))) for x in row)


def compare_rows(spark_rows, duck_rows, columns, ignore=()):
    """Assert two results are equal as multisets, ignoring ``ignore`` columns."""
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    a = sorted((tuple(_norm(r[i]) for i in keep) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in keep) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"row differs:\n{ra}\n{rb}"


def compare_with_sql(df, sql: str, folder: str, ignore=("ingestion_timestamp",)):
    """Run ``sql`` in DuckDB over ``folder`` and compare with the Spark DataFrame."""
    con = duck(folder)
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    assert duck_cols == df.columns, f"columns differ: {df.columns} vs {duck_cols}"
    compare_rows(df.collect(), rel.fetchall(), df.columns, ignore)
