"""Comparing Spark results with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = ["allocation_rows", "cur_line_items", "bucket_objects", "report_manifests",
          "ingest_ledger", "query_files", "cluster_resources", "report_records",
          "savings_plan_usage", "savings_plan_fees"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows (as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    left = [tuple(_norm(v) for v in r) for r in s_rows]
    right = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        left = sorted(left, key=repr)
        right = sorted(right, key=repr)
    if left != right:
        only_l = [r for r in left if r not in right][:5]
        only_r = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} reference rows\n"
            f"spark only: {only_l}\nreference only: {only_r}")
    return len(left)
