"""Running a sync: mark, capture, transform, stage, load, publish.

One table's sync is:

1. read the target's high-water mark (one aggregate row to the driver);
2. capture the source rows beyond it (the mark is pushed into the scan);
3. transform them to the target schema and conform the batch;
4. stage the batch as CSV (row count and key range observed during the write);
5. load the staged rows by upsert or append and publish the new target version
   all or nothing.

An empty batch publishes nothing. A batch whose keys all lie above the
target's highest key cannot replace anything, so it is appended without the
anti join. A run is identified by a run id; a restarted run with the same id
skips tables it already published and reuses a batch it already staged in full.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tidemark.operators.capture import assign_pages
from tidemark.operators.conform import conform_schema
from tidemark.operators.load import DEFAULT_BROADCAST_ROWS, append, bounded_broadcast, upsert
from tidemark.operators.marks import (
    EMPTY_MARK,
    Mark,
    mark_from,
    read_mark,
    session_now,
    ts_literal,
)
from tidemark.plans.delta import StoredDelta, beyond
from tidemark.plans.spec import APPEND, TableSpec
from tidemark.sources import fs
from tidemark.sources.staging import (
    DEFAULT_NULL_TOKEN,
    StagedBatch,
    read_staged,
    stage_csv,
    stage_path,
)
from tidemark.sources.store import TableStore, Version

Lookup = Callable[[str], DataFrame]


@dataclass
class SyncContext:
    """Where a sync reads and writes, and how."""

    spark: SparkSession
    catalog: Lookup
    store: TableStore
    stage_root: str
    now: dt.datetime | None = None
    null_token: str = DEFAULT_NULL_TOKEN
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    cleanup_staging: bool = False
    max_appends: int = 64

    def clock(self) -> dt.datetime:
        return self.now if self.now is not None else session_now(self.spark)


@dataclass
class SyncResult:
    """What one table's sync did."""

    table: str
    mark: Mark
    batch_rows: int
    target_rows: int | None
    version: Version | None = None
    staged: list[StagedBatch] = field(default_factory=list)


def current_target(ctx: SyncContext, spec: TableSpec) -> DataFrame | None:
    """The target's current rows in the spec's schema, or ``None`` when it is missing."""
    t = ctx.store.read(spec.name, spec.schema)
    return None if t is None else conform_schema(t, spec.schema, by_position=False)


def mark_columns(spec: TableSpec) -> list[str]:
    return [spec.target_key] + ([spec.target_change] if spec.target_change else [])


def target_mark(ctx: SyncContext, spec: TableSpec, target: DataFrame | None) -> Mark:
    """The target's high-water mark.

    Store entries carry the maxima observed when they were written, so only
    entries without them (and a pre-existing warehouse table) are scanned.
    """
    if target is None:
        return EMPTY_MARK
    got = ctx.store.maxima(spec.name, mark_columns(spec), spec.schema)
    if got is None:
        return read_mark(target, spec.target_key, spec.target_change, now=ctx.clock())
    _, maxima = got
    return mark_from(maxima.get(spec.target_key),
                     maxima.get(spec.target_change) if spec.target_change else None,
                     spec.target_change, ctx.clock())


def target_rows(ctx: SyncContext, spec: TableSpec) -> int:
    """The target's row count, from recorded entry stats where possible."""
    got = ctx.store.maxima(spec.name, [spec.target_key], spec.schema)
    if got is None:
        return 0
    rows, _ = got
    if rows is not None:
        return rows
    return current_target(ctx, spec).count()


def capture(ctx: SyncContext, spec: TableSpec, mark: Mark,
            lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """The source rows the spec must load beyond ``mark``."""
    source = ctx.catalog(spec.source)
    spec.validate_source(source)
    return beyond(source, spec, mark, lookback)


def build_batch(ctx: SyncContext, spec: TableSpec, delta: DataFrame) -> DataFrame:
    """Transform captured rows and conform them to the target schema by position."""
    return conform_schema(spec.transform(delta, ctx.catalog), spec.schema)


def _mark_text(mark: Mark | None) -> str:
    return repr(mark and (mark.last_id, str(mark.last_updated)))


def _stage_folder(ctx: SyncContext, spec: TableSpec, run_id: str, mark: Mark | None) -> tuple[str, bool]:
    """The staging folder for this run: a complete earlier one to reuse, or a new one.

    A batch captured against another mark is not reused: another run has loaded
    the target since, perhaps with the same rows.
    """
    base = stage_path(ctx.stage_root, spec.source, run_id)
    attempt = 0
    while True:
        path = base if attempt == 0 else f"{base}-retry{attempt}"
        if not fs.exists(ctx.spark, path):
            return path, False
        if (fs.exists(ctx.spark, f"{path}/_SUCCESS")
                and fs.read_text(ctx.spark, f"{path}/{_MARK_FILE}") == _mark_text(mark)):
            return path, True
        attempt += 1


def _restage_metrics(ctx: SyncContext, spec: TableSpec, path: str) -> StagedBatch:
    df = read_staged(ctx.spark, path, spec.schema, ctx.null_token)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.min(spec.target_key).alias("lo"),
                 F.max(spec.target_key).alias("hi")).first()
    return StagedBatch(path, spec.schema, ctx.null_token, int(row["rows"]), row["lo"], row["hi"])


def stage_batch(ctx: SyncContext, spec: TableSpec, batch: DataFrame, run_id: str,
                mark: Mark | None = None) -> StagedBatch:
    """Stage ``batch`` for this run, or reuse what this run already staged in full for the same mark."""
    path, complete = _stage_folder(ctx, spec, run_id, mark)
    if complete:
        return _restage_metrics(ctx, spec, path)
    staged = stage_csv(batch, path, null_token=ctx.null_token, key=spec.target_key)
    fs.write_text(ctx.spark, f"{path}/{_MARK_FILE}", _mark_text(mark))
    return staged


_MARK_FILE = "_captured_from"  # readers of the staged files skip names with an underscore


def load_staged(ctx: SyncContext, spec: TableSpec, target: DataFrame | None, mark: Mark,
                staged: Sequence[StagedBatch], run_id: str, load: str | None = None
                ) -> tuple[Version | None, int | None]:
    """Upsert or append staged batches into the target, all or nothing.

    An upsert writes a new snapshot of the target. An append (plain append
    loads, and batches whose keys all lie above the target's highest key)
    commits only the batch's rows as one new entry, unless ``max_appends``
    entries already sit on the snapshot, in which case a compacting snapshot
    is written. Returns the new entry and the new target's row count when it
    was counted on the way (``None`` otherwise), or ``(None, None)`` when the
    batches are empty and the target already exists.
    """
    rows = sum(s.rows for s in staged)
    if target is not None and rows == 0:
        return None, None
    paths = [s.path for s in staged]
    multiline = any(s.multiline for s in staged)
    frozen = (read_staged(ctx.spark, paths, staged[0].schema, ctx.null_token, multiline).select(*spec.schema.names)
              if paths else None)
    if frozen is None:
        frozen = ctx.spark.createDataFrame([], spec.schema)
    mode = load or spec.load
    nonempty = [s for s in staged if s.rows]
    all_new = (mark.last_id is not None and bool(nonempty)
               and all(s.min_key is not None and s.min_key > mark.last_id for s in nonempty))
    record = {"from_id": mark.last_id, "from_time": mark.last_updated, "batch_rows": rows}
    if target is None:
        return publish_counted(ctx, spec.name, frozen, run_id, spec, record)
    if mode == APPEND or all_new:
        if ctx.store.appends_since_snapshot(spec.name) < ctx.max_appends:
            return _append_observed(ctx, spec, frozen, run_id, record), None
        return publish_counted(ctx, spec.name, append(target, frozen), run_id, spec, record)
    new = upsert(target, frozen, spec.target_key, batch_rows=rows,
                 max_broadcast_rows=ctx.max_broadcast_rows)
    return publish_counted(ctx, spec.name, new, run_id, spec, record)


def _append_observed(ctx: SyncContext, spec: TableSpec, batch: DataFrame, run_id: str,
                     record: dict) -> Version:
    """Append ``batch`` as one entry, recording its row count and maxima beside it."""
    obs = Observation(f"append_{uuid.uuid4().hex}")
    change = F.col(spec.target_change) if spec.target_change else F.lit(None)
    version = ctx.store.append(spec.name, batch.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.max(spec.target_key).alias("last_id"),
        F.max(change).alias("last_updated")), run_id)
    _record_stats(ctx, spec, version, obs.get, record)
    return version


def stage_and_load(ctx: SyncContext, df: DataFrame, table: str, run_id: str, *,
                   key: str | None = None, source_name: str | None = None,
                   cleanup: bool = False) -> tuple[StagedBatch, Version | None]:
    """Stage any batch as CSV, then upsert it by ``key`` into ``table``, or append it without one.

    The batch is staged under ``<stage root>/<source name>/<run id>`` and loaded
    from the staged files; the target becomes a new entry of the store, all or
    nothing. With ``cleanup`` the staged folder (made by this call) is removed
    after the load.
    """
    staged = stage_csv(df, stage_path(ctx.stage_root, source_name or table, run_id),
                       null_token=ctx.null_token, key=key)
    frozen = staged.read(ctx.spark)
    target = ctx.store.read(table, df.schema)
    if target is None:
        version = ctx.store.publish(table, frozen, run_id)
    elif key is None:
        version = ctx.store.append(table, frozen, run_id)
    elif staged.rows == 0:
        version = None
    else:
        version = ctx.store.publish(
            table, upsert(target, frozen, key, batch_rows=staged.rows,
                          max_broadcast_rows=ctx.max_broadcast_rows), run_id)
    if cleanup:
        fs.remove_created(ctx.spark, staged.path)
    return staged, version


def _earlier_result(ctx: SyncContext, spec: TableSpec, version: Version) -> SyncResult:
    """What this run reported when it loaded the table, from the record beside the version."""
    kept = (ctx.store.entry_stats(version) or {}).get("max", {})
    time = kept.get("from_time")
    mark = Mark(kept.get("from_id"), time and dt.datetime.fromisoformat(time))
    return SyncResult(spec.name, mark, kept.get("batch_rows", 0), None, version)


def sync_table(ctx: SyncContext, spec: TableSpec, run_id: str, *,
               lookback: dt.timedelta = dt.timedelta(0), load: str | None = None) -> SyncResult:
    """Bring one target up to date with its source."""
    done = ctx.store.committed_by(spec.name, run_id)
    target = current_target(ctx, spec)
    if done is not None:
        return _earlier_result(ctx, spec, done)
    mark = target_mark(ctx, spec, target)
    batch = build_batch(ctx, spec, capture(ctx, spec, mark, lookback))
    staged = stage_batch(ctx, spec, batch, run_id, mark)
    version, rows = load_staged(ctx, spec, target, mark, [staged], run_id, load)
    if ctx.cleanup_staging:
        fs.remove_created(ctx.spark, staged.path)
    return SyncResult(spec.name, mark, staged.rows, rows, version, [staged])


def sync_table_paged(ctx: SyncContext, spec: TableSpec, run_id: str, page_size: int = 1000,
                     lookback: dt.timedelta = dt.timedelta(0)) -> SyncResult:
    """Sync with the delta split into pages of ``page_size`` rows in key order.

    The mark is frozen once. Every delta row gets the number of its page from
    its exact rank in key order (``assign_pages``), and all pages are staged in
    one write and published together as one version. A file holds the pages of a
    key range, numbered in the last column, ``page``, so the number of files
    follows the size of the delta and not the number of pages.
    """
    target = current_target(ctx, spec)
    mark = target_mark(ctx, spec, target)
    # frozen once, so counting, ranking and writing all see the same rows
    batch = fs.freeze(build_batch(ctx, spec, capture(ctx, spec, mark, lookback)))
    paged = assign_pages(batch, spec.target_key, page_size)
    staged = stage_csv(paged, stage_path(ctx.stage_root, spec.source, run_id),
                       null_token=ctx.null_token, key=spec.target_key)
    version, rows = load_staged(ctx, spec, target, mark, [staged], run_id)
    return SyncResult(spec.name, mark, staged.rows, rows, version, [staged])


def catch_up(ctx: SyncContext, spec: TableSpec, run_id: str, page_size: int = 1000,
             max_rounds: int | None = None) -> list[SyncResult]:
    """Repeat bounded sync rounds until a round finds an empty delta.

    Each round re-reads the mark from the current target, takes at most
    ``page_size`` delta rows with the smallest keys, and upserts and publishes
    them before the next round starts. The first delta is stored in key order and
    later rounds read their page from it, as marks only rise. The source is read
    again only after a round whose mark was a clock time, which may be followed by
    an earlier mark.
    """
    results = []
    rnd = 0
    delta = None
    while max_rounds is None or rnd < max_rounds:
        rnd += 1
        rid = f"{run_id}-r{rnd:05d}"
        target = current_target(ctx, spec)
        mark = target_mark(ctx, spec, target)
        if delta is None or not delta.covers(mark):
            delta = StoredDelta.store(capture(ctx, spec, mark), spec, mark, page_size)
        page = delta.next_page(mark, page_size)
        if page is None:
            break
        staged = stage_batch(ctx, spec, build_batch(ctx, spec, page), rid)
        version, rows = load_staged(ctx, spec, target, mark, [staged], rid)
        results.append(SyncResult(spec.name, mark, staged.rows, rows, version, [staged]))
    return results


def publish_counted(ctx: SyncContext, name: str, df: DataFrame, run_id: str,
                    spec: TableSpec | None = None, record: dict | None = None) -> tuple[Version, int]:
    """Publish ``df`` as the next version, counting its rows during the write.

    With a ``spec``, the new version's key and change-column maxima are
    observed in the same pass and recorded beside it, so the next mark is
    read without scanning the target. ``record`` has further values to keep there.
    """
    obs = Observation(f"publish_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if spec is not None:
        change = F.col(spec.target_change) if spec.target_change else F.lit(None)
        metrics += [F.max(spec.target_key).alias("last_id"),
                    F.max(change).alias("last_updated")]
    version = ctx.store.publish(name, df.observe(obs, *metrics), run_id)
    got = obs.get
    if spec is not None:
        _record_stats(ctx, spec, version, got, record)
    return version, int(got["rows"])


def _record_stats(ctx: SyncContext, spec: TableSpec, version: Version, got: dict,
                  record: dict | None = None) -> None:
    """Keep an entry's observed row count and maxima beside its files."""
    maxima = {spec.target_key: got.get("last_id")}
    if spec.target_change:
        maxima[spec.target_change] = got.get("last_updated")
    ctx.store.write_stats(version, int(got["rows"]), maxima | (record or {}))


def backfill_range(ctx: SyncContext, spec: TableSpec, run_id: str, lo, hi) -> SyncResult:
    """Rebuild the target rows whose key lies in ``[lo, hi]`` from the source, all or nothing.

    Target rows outside the range (and NULL keys) are kept as they are, with
    their repeats; every target row inside it is replaced by the rebuilt batch.
    """
    target = current_target(ctx, spec)
    in_source = F.col(spec.source_key).between(F.lit(lo), F.lit(hi))
    batch = build_batch(ctx, spec, ctx.catalog(spec.source).where(in_source))
    staged = stage_batch(ctx, spec, batch, run_id)
    frozen = staged.read(ctx.spark)
    k = F.col(spec.target_key)
    kept = None if target is None else target.where(k.isNull() | ~k.between(F.lit(lo), F.lit(hi)))
    version, rows = publish_counted(ctx, spec.name, append(kept, frozen), run_id, spec)
    return SyncResult(spec.name, EMPTY_MARK, staged.rows, rows, version, [staged])


def refresh_lines_of_changed_orders(ctx: SyncContext, spec: TableSpec, run_id: str,
                                    orders_mark: Mark, orders_source: str = "shop_orders",
                                    order_key: str = "order_id",
                                    order_change: str = "updated_at") -> SyncResult:
    """Rebuild the line rows of every order changed after ``orders_mark``.

    Changed orders are those whose change time is strictly after the mark's
    time. Their target lines are removed and their lines rebuilt from the
    source, so line discounts and dates follow their order.
    """
    target = current_target(ctx, spec)
    orders = ctx.catalog(orders_source)
    if orders_mark.last_updated is None:
        changed = orders.select(order_key).limit(0)
    else:
        changed = orders.where(F.col(order_change) > ts_literal(orders_mark.last_updated)
                               ).select(order_key)
    # frozen once: the same orders are rebuilt and removed even if the source moves; broadcast
    # if they are few, so that neither the lines nor the target are shuffled
    changed = bounded_broadcast(fs.freeze(changed), ctx.max_broadcast_rows)
    lines = ctx.catalog(spec.source).join(changed, order_key, "left_semi")
    staged = stage_batch(ctx, spec, build_batch(ctx, spec, lines), run_id)
    frozen = staged.read(ctx.spark)
    kept = None if target is None else target.join(changed, order_key, "left_anti")
    version, rows = publish_counted(ctx, spec.name, append(kept, frozen), run_id, spec)
    return SyncResult(spec.name, orders_mark, staged.rows, rows, version, [staged])


SUMMARY_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("mark_id", LongType()),
    StructField("mark_time", TimestampNTZType()),
    StructField("batch_rows", LongType()),
    StructField("target_rows", LongType()),
])


def sync_all(ctx: SyncContext, specs: Sequence[TableSpec], run_id: str,
             tables: Sequence[str] | None = None) -> list[SyncResult]:
    """Sync the tables in the given order; the first failure stops the rest.

    Tables loaded before a failure keep their new versions. ``tables`` limits
    the run to the named targets (still in spec order).
    """
    results = []
    for spec in specs:
        if tables is not None and spec.name not in tables:
            continue
        res = sync_table(ctx, spec, run_id)
        if res.target_rows is None:
            res.target_rows = target_rows(ctx, spec)
        results.append(res)
    return results


def summary_frame(spark: SparkSession, results: Sequence[SyncResult]) -> DataFrame:
    """One row per synced table: its mark before the run and the row counts."""
    rows = [(r.table, r.mark.last_id, r.mark.last_updated, r.batch_rows, r.target_rows)
            for r in results]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


STATE_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("target_rows", LongType()),
    StructField("max_id", LongType()),
    StructField("max_time", TimestampNTZType()),
])


def target_state(ctx: SyncContext, specs: Sequence[TableSpec]) -> DataFrame:
    """Per target: row count with repeats, max key and max change time (NULLs ignored).

    Figures come from the entries' recorded stats; only entries without
    them, and a pre-existing table, are scanned.
    """
    rows = []
    for spec in specs:
        got = ctx.store.maxima(spec.name, mark_columns(spec), spec.schema)
        if got is None:
            rows.append((spec.name, 0, None, None))
            continue
        n, maxima = got
        rows.append((spec.name, n, maxima.get(spec.target_key),
                     maxima.get(spec.target_change) if spec.target_change else None))
    return ctx.spark.createDataFrame(rows, STATE_SCHEMA)
