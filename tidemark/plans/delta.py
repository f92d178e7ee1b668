"""A captured delta, stored once in key order, of which bounded rounds read a page each."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.capture import batch_page, filter_new_or_changed, filter_new_rows
from tidemark.operators.marks import Mark
from tidemark.operators.planning import key_range_bounds
from tidemark.plans.spec import TableSpec
from tidemark.sources import fs

MOST_RANGES = 1000


def beyond(rows: DataFrame, spec: TableSpec, mark: Mark, lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """The rows that a sync of ``spec`` must load beyond ``mark``."""
    if spec.insert_only:
        return filter_new_rows(rows, spec.source_key, mark.last_id)
    return filter_new_or_changed(rows, spec.source_key, spec.source_change, mark, lookback)


@dataclass
class StoredDelta:
    """Source rows beyond ``mark`` as files in key order; ``bounds`` cut them into ranges of about a page."""

    spec: TableSpec
    mark: Mark
    rows: DataFrame
    bounds: list[int]
    cursor: int | None = None

    @classmethod
    def store(cls, delta: DataFrame, spec: TableSpec, mark: Mark, page_size: int) -> StoredDelta:
        """Read ``delta`` once from its source and keep it in the shared work folder."""
        spark, key = delta.sparkSession, spec.source_key
        frozen = fs.freeze(delta)
        path = fs.fresh_dir(spark, f"delta-{spec.name}")
        frozen.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(path)
        ranges = min(-(-frozen.count() // page_size), MOST_RANGES)
        bounds = key_range_bounds(frozen, key, max(ranges, 1)).where("upper_id is not null")
        return cls(spec, mark, spark.read.schema(delta.schema).parquet(path),
                   sorted({r.upper_id for r in bounds.collect()}))

    def covers(self, mark: Mark) -> bool:
        """Whether all rows beyond ``mark`` are stored: no part of it lies before the mark of the delta."""
        if self.mark.is_empty:
            return True
        before, now = self.mark.last_updated, mark.last_updated
        later = before == now or (before is not None and now is not None and before < now)
        return mark.last_id is not None and mark.last_id >= self.mark.last_id and later

    def next_page(self, mark: Mark, page_size: int) -> DataFrame | None:
        """The ``page_size`` rows beyond ``mark`` with the smallest keys after the last page, if there are any.

        Only the ranges that hold them are read: first one, then twice as many until they suffice.
        """
        name = self.spec.source_key
        key = F.col(name)
        rest = beyond(self.rows, self.spec, mark)
        if self.cursor is not None:
            rest = rest.where(key > self.cursor)
        ends = [b for b in self.bounds if self.cursor is None or b > self.cursor]
        reach = 1
        while True:
            part = rest if reach > len(ends) else rest.where(key.isNull() | (key <= ends[reach - 1]))
            found = batch_page(part.select(name), name, None, page_size).agg(
                F.count(F.lit(1)).alias("rows"), F.max(name).alias("last")).first()
            if found["rows"] >= page_size or reach > len(ends):
                break
            reach *= 2
        if not found["rows"]:
            return None
        if found["last"] is None:
            return part.where(key.isNull())
        self.cursor = found["last"]
        return part.where(key.isNull() | (key <= self.cursor))
