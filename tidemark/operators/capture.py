"""Change capture: which source rows a sync must read.

The mark arrives as literals, so the predicates are plain column comparisons
that Catalyst pushes into the scan (Parquet row-group skipping, or the WHERE
clause of a JDBC query).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.marks import Mark, ts_literal


def new_rows_predicate(key: str, last_id: int | None) -> Column:
    """Key strictly above the mark; everything when there is no mark."""
    return F.lit(True) if last_id is None else F.col(key) > F.lit(last_id)


def new_or_changed_predicate(key: str, change: str | None, mark: Mark,
                             lookback: dt.timedelta = dt.timedelta(0)) -> Column:
    """Key above the mark, or change time strictly after the mark minus ``lookback``.

    A NULL change time qualifies only through its key. An empty mark selects
    every row (a full load).
    """
    if mark.last_id is None:
        return F.lit(True)
    pred = F.col(key) > F.lit(mark.last_id)
    if change and mark.last_updated is not None:
        pred = pred | (F.col(change) > ts_literal(mark.last_updated - lookback))
    return pred


def filter_new_rows(source: DataFrame, key: str, last_id: int | None) -> DataFrame:
    """Insert-only capture: rows whose key is strictly above ``last_id``."""
    return source.where(new_rows_predicate(key, last_id))


def filter_new_or_changed(source: DataFrame, key: str, change: str | None, mark: Mark,
                          lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Rows new by key or changed after the mark; a row meeting both appears once."""
    return source.where(new_or_changed_predicate(key, change, mark, lookback))


def batch_page(delta: DataFrame, key: str, cursor: int | None, n: int = 1000) -> DataFrame:
    """The ``n`` rows with the smallest keys above ``cursor`` (all keys when ``cursor`` is None).

    Plans as a top-k (``TakeOrderedAndProject``): each task keeps at most ``n``
    rows, so memory stays bounded however large the delta is.
    """
    rows = delta if cursor is None else delta.where(F.col(key) > F.lit(cursor))
    return rows.orderBy(F.col(key).asc()).limit(n)


_BUCKET = "__tidemark_bucket"
_OFFSET = "__tidemark_offset"


def bucket_of(c: Column, bounds: list) -> Column:
    """Number of ``bounds`` (sorted, distinct) that are <= ``c``: a binary search as nested CASEs.

    Each row makes about log2(len(bounds)) comparisons.
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))
    return tree(0, len(bounds))


def assign_pages(df: DataFrame, key: str, page_size: int, *, rows: int | None = None,
                 rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Number every row's page: page k holds ranks ``(k-1)*page_size+1 .. k*page_size`` in key order.

    The global rank is computed without a single-partition window: rows are cut
    into key-range buckets of about ``rows_per_bucket`` rows at approximate
    quantiles of the key, each bucket is ranked by a window partitioned on the
    bucket, and the rank is offset by the exact row counts of the buckets
    before it (one small aggregate). Keys must be unique and non-NULL.
    """
    from pyspark.sql import Window

    n = rows if rows is not None else df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    if buckets == 1:
        bucketed = df.withColumn(_BUCKET, F.lit(0))
    else:
        qs = [i / buckets for i in range(1, buckets)]
        bounds = df.agg(F.percentile_approx(F.col(key), qs, max(10_000, 50 * buckets))).first()[0]
        bucketed = df.withColumn(_BUCKET, bucket_of(F.col(key), sorted(set(bounds))))
    sizes = sorted(tuple(r) for r in bucketed.groupBy(_BUCKET).count().collect())
    offsets, acc = [], 0
    for b, c in sizes:
        offsets.append((b, acc))
        acc += c
    spark = df.sparkSession
    off = F.broadcast(spark.createDataFrame(offsets, f"{_BUCKET} int, {_OFFSET} long"))
    w = Window.partitionBy(_BUCKET).orderBy(F.col(key).asc())
    rank = F.col(_OFFSET) + F.row_number().over(w)
    return (bucketed.join(off, _BUCKET)
            .withColumn("page", F.floor((rank - 1) / F.lit(page_size)).cast("long") + 1)
            .drop(_BUCKET, _OFFSET))


def split_delta_counts(source: DataFrame, key: str, change: str, mark: Mark) -> DataFrame:
    """One row ``(new_rows, changed_rows)`` for a source against a mark.

    New rows have a key above the mark; changed rows are existing keys whose
    change time is strictly after it (a NULL time never counts as changed).
    """
    if mark.last_id is None:
        is_new = F.lit(True)
        is_changed = F.lit(False)
    else:
        is_new = F.col(key) > F.lit(mark.last_id)
        is_changed = (F.col(key) <= F.lit(mark.last_id))
        if mark.last_updated is not None:
            is_changed = is_changed & (F.col(change) > ts_literal(mark.last_updated))
        else:
            is_changed = F.lit(False)
    return source.agg(
        F.count_if(is_new).cast("bigint").alias("new_rows"),
        F.count_if(F.coalesce(is_changed, F.lit(False))).cast("bigint").alias("changed_rows"),
    )
