"""Reading a source database over JDBC.

``partitioned_scan`` reads a whole table in key-range slices, one query and one
task per slice. The bounds only spread the work: the first slice also takes
keys below the lower bound and NULL keys, the last slice keys above the upper
bound, so every row is read exactly once. ``query_scan`` exposes a query that
the database evaluates (such as a mark aggregate) as a table.

``sliced_scan`` applies the same slicing to any DataFrame source, with each
slice a separately filtered read; the slice filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.planning import key_range_bounds


def _quote(column: str) -> str:
    return f'"{column}"'


def range_predicates(column: str, bounds: Sequence[int], quote: bool = False) -> list[str]:
    """SQL WHERE clauses for the slices cut at ``bounds`` (ascending).

    Slice 1 is ``column < b1 OR column IS NULL``, slice k is
    ``b(k-1) <= column < bk``, and the last is ``column >= b(last)``; together
    they cover every row exactly once.
    """
    c = _quote(column) if quote else column
    bs = sorted(set(int(b) for b in bounds))
    if not bs:
        return ["1 = 1"]
    preds = [f"{c} < {bs[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(bs, bs[1:])]
    preds.append(f"{c} >= {bs[-1]}")
    return preds


def stride_bounds(lower: int, upper: int, slices: int) -> list[int]:
    """Evenly spaced cut points between ``lower`` and ``upper`` for ``slices`` slices."""
    slices = max(1, min(slices, max(upper - lower, 1)))
    step = (upper - lower) / slices
    return sorted({int(lower + round(step * i)) for i in range(1, slices)})


def partitioned_scan(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, num_partitions: int = 10,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key-range queries."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def predicate_scan(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` with one query (and one task) per WHERE clause, e.g. from ``range_predicates``."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)


def query_scan(spark: SparkSession, query: str, url: str | None = None,
               properties: Mapping[str, str] | None = None,
               tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """A table whose rows are a query the database evaluates.

    With a JDBC ``url`` the query runs in that database (Spark wraps it as a
    subquery). Without one, Spark SQL itself is the database: the query runs
    over the session's tables, or over ``tables`` referenced as ``{name}``.
    """
    if url is None:
        return spark.sql(query, **dict(tables or {}))
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def slice_filters(column: str, bounds: Sequence[int]) -> list[Column]:
    """Column predicates equivalent to ``range_predicates``."""
    c = F.col(column)
    bs = sorted(set(int(b) for b in bounds))
    if not bs:
        return [F.lit(True)]
    out = [(c < bs[0]) | c.isNull()]
    out += [(c >= lo) & (c < hi) for lo, hi in zip(bs, bs[1:])]
    out.append(c >= bs[-1])
    return out


def sliced_scan(source: DataFrame, column: str, bounds: Sequence[int]) -> DataFrame:
    """Union of key-range slices of ``source``, each a separately filtered read."""
    return reduce(DataFrame.unionAll, [source.where(p) for p in slice_filters(column, bounds)])


def balanced_scan(source: DataFrame, column: str, slices: int = 10) -> DataFrame:
    """``sliced_scan`` with slices of about equal numbers of rows, found by a first pass over the column."""
    bounds = key_range_bounds(source, column, slices).where("lower_id is not null")
    return sliced_scan(source, column, [r["lower_id"] for r in bounds.collect()])


def append_rows(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Append ``df`` to an existing database table with batched inserts, one connection per task.

    Spark commits each task's inserts separately, so a failed job can leave
    part of the batch behind; stage first and make the load idempotent (for
    example by key) when that matters.
    """
    (df.write.format("jdbc").mode("append")
       .option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
       .options(**dict(properties or {})).save())


def create_table(df: DataFrame, url: str, table: str,
                 properties: Mapping[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Write ``df`` as a new database table; fails if the table exists.

    A keyed upsert into a database is written this way, as the merged result
    in a new table that then replaces the old one by a rename in the database.
    """
    (df.write.format("jdbc").mode("errorifexists")
       .option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
       .options(**dict(properties or {})).save())
