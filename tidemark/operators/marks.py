"""High-water marks: the only state an incremental sync keeps.

A mark is the target's highest key and latest change time, two independent
maxima over all target rows. Both are global aggregates, so Spark computes them
with a partial aggregate per task and a single-row final merge; only one row
ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import empty_time


@dataclass(frozen=True)
class Mark:
    """A target's high-water mark as plain Python values.

    ``last_id`` is ``None`` when the target is missing or holds no key, which
    makes the next sync a full load. ``from_clock`` tells that ``last_updated``
    is the supplied clock time because the target has no change time at all.
    """

    last_id: int | None
    last_updated: dt.datetime | None
    from_clock: bool = field(default=False, compare=False)

    @property
    def is_empty(self) -> bool:
        return self.last_id is None


EMPTY_MARK = Mark(None, None)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that keeps the wall-clock value exactly (no zone shift)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def session_now(spark: SparkSession) -> dt.datetime:
    """The session's local wall-clock time, without a zone, to microseconds."""
    try:
        from zoneinfo import ZoneInfo

        tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    except Exception:
        tz = dt.timezone.utc
    return dt.datetime.now(tz).replace(tzinfo=None)


def high_water_mark(target: DataFrame, key: str, change: str | None = None) -> DataFrame:
    """One row ``(last_id, last_updated)``: independent maxima of the key and change column.

    NULLs are ignored; an empty target gives NULL for both. Without a change
    column ``last_updated`` is NULL.
    """
    updated = F.max(change) if change else F.max(empty_time())
    return target.agg(
        F.max(F.col(key)).cast("bigint").alias("last_id"),
        updated.cast("timestamp_ntz").alias("last_updated"),
    )


def with_clock_fallback(mark: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Replace a NULL ``last_updated`` by the supplied clock time ``now``."""
    now_col = now if isinstance(now, Column) else ts_literal(now)
    return mark.withColumn("last_updated", F.coalesce(F.col("last_updated"), now_col))


def read_mark(target: DataFrame | None, key: str, change: str | None = None,
              now: dt.datetime | None = None) -> Mark:
    """Compute a target's mark and bring its single row to the driver.

    A missing target gives the empty mark. When ``now`` is given and the target
    has keys but no change time, ``now`` becomes the change mark.
    """
    if target is None:
        return EMPTY_MARK
    row = high_water_mark(target, key, change).first()
    return mark_from(row["last_id"], row["last_updated"], change, now)


def mark_from(last_id, last_updated, change: str | None, now: dt.datetime | None) -> Mark:
    """A mark from observed maxima, with the clock fallback applied when asked for."""
    if last_id is not None and last_updated is None and now is not None and change:
        return Mark(last_id, now, from_clock=True)
    return Mark(last_id, last_updated)


def mark_all(targets: Sequence[tuple[str, DataFrame, str, str | None]],
             now: dt.datetime | Column | None = None) -> DataFrame:
    """Marks of several targets in one job: one row ``(table_name, last_id, last_updated)`` each.

    ``targets`` holds ``(table_name, frame, key, change column)``. The per-target
    aggregates are unioned, so Spark runs every scan in the same job.
    """
    rows = [
        high_water_mark(df, key, change).select(F.lit(name).alias("table_name"), "*")
        for name, df, key, change in targets
    ]
    out = reduce(DataFrame.unionByName, rows)
    return out if now is None else with_clock_fallback(out, now)
