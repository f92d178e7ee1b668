"""Comparing a Spark result with rows computed by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["shop_users", "shop_orders", "order_details", "products", "product_options",
          "product_collection", "collections", "dw_users", "dw_orders", "dw_order_details",
          "dw_collections", "shop_order_changes", "staged_files", "target_versions", "documents", "benchmark"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, "")
    if isinstance(v, dt.datetime):
        return (1, v.isoformat())
    return (1, v)


def _sort_key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} expected"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: width {len(x)} vs {len(y)}"
        ok = all(_close(p, q) for p, q in zip(x, y))
        assert ok, f"{label}: row {i} differs\n spark: {x}\n  duck: {y}"
