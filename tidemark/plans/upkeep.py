"""Upkeep of targets beyond the incremental sync: change logs, deletes and adoption.

Each function publishes a target all or nothing and changes nothing when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.audit import vanished_keys
from tidemark.operators.changes import latest_changes
from tidemark.operators.load import delete_matched, insert_all
from tidemark.plans import sync as sy
from tidemark.plans.spec import APPEND, TableSpec
from tidemark.sources import fs
from tidemark.sources.store import Version

_APPLIED = "applied_change"


def last_applied_change(ctx: sy.SyncContext, spec: TableSpec) -> int | None:
    """The number of the last change in the target, from the record kept with its versions."""
    for version in reversed(ctx.store.versions(spec.name)):
        found = (ctx.store.entry_stats(version) or {}).get("max", {}).get(_APPLIED)
        if found is not None:
            return found
    return None


def apply_changes(ctx: sy.SyncContext, spec: TableSpec, changes: DataFrame, run_id: str,
                  order: str = "change_id") -> Version | None:
    """Bring a target up to date from its source's change log, deletes included.

    Only changes after the last applied one are read, and of each key only the last
    counts. The new version records where it stopped. If a run ends before that record is
    written, the next one applies the same changes again, to the same effect.
    """
    done = last_applied_change(ctx, spec)
    new = changes if done is None else changes.where(F.col(order) > F.lit(done))
    latest = fs.freeze(latest_changes(new, spec.source_key, order))
    rows, last = latest.agg(F.count(F.lit(1)), F.max(order)).first()
    if not rows:
        return None
    batch = sy.build_batch(ctx, spec, latest.where(~F.col("deleted")))
    target = sy.current_target(ctx, spec)
    if target is not None:
        keys = latest.select(F.col(spec.source_key).alias(spec.target_key))
        batch = insert_all(delete_matched(target, keys, spec.target_key, rows, ctx.max_broadcast_rows), batch)
    return sy.publish_counted(ctx, spec.name, batch, run_id, spec, {_APPLIED: last})[0]


def remove_vanished(ctx: sy.SyncContext, spec: TableSpec, run_id: str) -> tuple[int, int, int]:
    """Remove target rows whose key the source no longer has; rows without a key stay.

    Returns the removed keys, the removed rows and the rows left.
    """
    target = sy.current_target(ctx, spec)
    if target is None:
        return 0, 0, 0
    gone = fs.freeze(vanished_keys(target, ctx.catalog(spec.source), spec.target_key, spec.source_key))
    keys, rows = gone.agg(F.count(F.lit(1)), F.coalesce(F.sum("target_rows"), F.lit(0))).first()
    if not keys:
        return 0, 0, sy.target_rows(ctx, spec)
    kept = delete_matched(target, gone, spec.target_key, keys, ctx.max_broadcast_rows)
    return keys, rows, sy.publish_counted(ctx, spec.name, kept, run_id, spec)[1]


def adopt(ctx: sy.SyncContext, spec: TableSpec, run_id: str) -> Version | None:
    """Fold a target and its appends into one snapshot with a recorded row count and mark.

    A target that is such a snapshot already stays as it is.
    """
    snapshot, appends = ctx.store.layers(spec.name)
    if snapshot is not None and not appends and ctx.store.entry_stats(snapshot):
        return None
    return ctx.store.compact(spec.name, run_id, spec.schema, sy.mark_columns(spec))


def recover_dropped(ctx: sy.SyncContext, spec: TableSpec, run_id: str) -> Version | None:
    """Append source rows up to the target's highest key that the target lacks.

    An earlier sync dropped them because a lookup row was missing. Those that still lack one
    stay out; if nothing is added, no version is published.
    """
    target = sy.current_target(ctx, spec)
    mark = sy.target_mark(ctx, spec, target)
    if mark.last_id is None:
        return None
    key = F.col(spec.source_key)
    held = target.select(F.col(spec.target_key).alias(spec.source_key)).where(key.isNotNull()).distinct()
    lost = ctx.catalog(spec.source).where(key <= mark.last_id).join(held, spec.source_key, "left_anti")
    staged = sy.stage_batch(ctx, spec, sy.build_batch(ctx, spec, lost), run_id, mark)
    return sy.load_staged(ctx, spec, target, mark, [staged], run_id, APPEND)[0]


def add_column(ctx: sy.SyncContext, spec: TableSpec, column: str, run_id: str) -> Version | None:
    """Fill ``column``, new in the spec's schema, from the source row of each target row's key.

    All other columns and all rows stay as they are; later syncs with ``spec`` load the column.
    """
    rows = ctx.store.read(spec.name, StructType([f for f in spec.schema.fields if f.name != column]))
    if rows is None:
        return None
    values = ctx.catalog(spec.source).select(F.col(spec.source_key).alias(spec.target_key), column)
    filled = rows.join(values, spec.target_key, "left").select(*spec.schema.names)
    return sy.publish_counted(ctx, spec.name, filled, run_id, spec)[0]
