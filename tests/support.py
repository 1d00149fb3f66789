"""Comparison helpers: Spark results against DuckDB reference queries, order-insensitively."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", f"{v:.9g}")
    if isinstance(v, Decimal):
        return ("num", f"{float(v):.9g}")
    if isinstance(v, bool):
        return ("bool", str(v))
    if isinstance(v, int):
        return ("num", f"{float(v):.9g}")
    if v is None:
        return ("null", "")
    return (type(v).__name__, str(v))


def bag(rows) -> Counter:
    """Multiset of normalised rows."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(data_dir: str, sql: str, extra_views: dict[str, str] | None = None):
    """Runs ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, ref_cols, ref_rows, show: int = 5):
    """Spark DataFrame equals the reference rows as a multiset, with the same column names."""
    assert spark_df.columns == list(ref_cols), (spark_df.columns, ref_cols)
    got = bag(spark_df.collect())
    want = bag(ref_rows)
    if got != want:
        missing = list((want - got).items())[:show]
        extra = list((got - want).items())[:show]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra\n"
                             f"missing: {missing}\nextra: {extra}")
