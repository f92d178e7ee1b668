"""Ready-to-run jobs over a folder of shop tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the source tables
(``shop_users``, ``shop_orders``, ``order_details``, ``products``,
``product_options``, ``product_collection``, ``collections``) and the
warehouse tables a previous sync left behind (``dw_users``, ``dw_orders``,
``dw_order_details``, ``dw_collections``), each as ``<name>.parquet``. A job
returns a ``DataFrame``; jobs that load a target write it under a fresh folder
in the session's ``spark.checkpoint.dir`` and return the published version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions import columns as C
from tidemark.operators import audit as au
from tidemark.operators import capture as cap
from tidemark.operators import changes as ch
from tidemark.operators import lines as lns
from tidemark.operators import load as ld
from tidemark.operators import marks as mk
from tidemark.operators import planning as pl
from tidemark.operators import reports as rp
from tidemark.operators.conform import conform_schema
from tidemark.plans import retail
from tidemark.plans import sync as sy
from tidemark.plans import upkeep as up
from tidemark.plans.spec import APPEND, UPSERT, TableSpec
from tidemark.sources import fs, jdbc
from tidemark.sources.catalog import ParquetCatalog
from tidemark.sources.staging import stage_csv, stage_path
from tidemark.sources.store import TableStore
from tidemark.streaming import sinks as st


def shop_catalog(spark: SparkSession, data_dir: str) -> ParquetCatalog:
    return ParquetCatalog(spark, data_dir)


def warehouse_context(spark: SparkSession, data_dir: str, job: str, *,
                      existing: bool = True, now: dt.datetime | None = None,
                      cleanup_staging: bool = False) -> sy.SyncContext:
    """A sync context whose targets start as the warehouse tables in ``data_dir``.

    New target versions and staged batches go to a fresh folder under the
    session's checkpoint folder; the tables in ``data_dir`` are only read.
    """
    cat = shop_catalog(spark, data_dir)
    root = fs.fresh_dir(spark, job)

    def existing_table(name: str) -> DataFrame | None:
        dw = retail.WAREHOUSE_TABLES.get(name)
        return cat.table(dw) if dw else None

    store = TableStore(spark, f"{root}/warehouse", existing_table if existing else None)
    return sy.SyncContext(spark, cat, store, f"{root}/staging", now=now,
                          cleanup_staging=cleanup_staging)


def _published(ctx: sy.SyncContext, spec) -> DataFrame:
    t = sy.current_target(ctx, spec)
    return t if t is not None else ctx.spark.createDataFrame([], spec.schema)


# ---------------------------------------------------------------- column queries

def null_to_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing transaction code -> ''; the discount code is deliberately left NULL."""
    o = shop_catalog(spark, data_dir).table("shop_orders")
    return o.select("order_id", C.null_to_empty("VendorTxCode").alias("checkout_id"),
                    "discountcode")


def null_to_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers -> 0, as a positional row reader returns them."""
    o = shop_catalog(spark, data_dir).table("shop_orders")
    return o.select("order_id",
                    C.null_to_zero("user_id").cast("bigint").alias("user_id"),
                    C.null_to_zero("total_price").cast("double").alias("total_price"),
                    C.null_to_zero("delivery_price").cast("double").alias("delivery_price"),
                    C.null_to_zero("order_progress_id").cast("int").alias("order_progress_id"))


def code_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two characters of each payment transaction code."""
    o = shop_catalog(spark, data_dir).table("shop_orders")
    return o.select("order_id", C.code_prefix("VendorTxCode").alias("prefix"))


def decode_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender code -> male / female / unknown."""
    u = shop_catalog(spark, data_dir).table("shop_users")
    return u.select("user_id", C.decode_gender("gender").alias("gender"))


def decode_payment_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment provider named by the transaction code's prefix."""
    o = shop_catalog(spark, data_dir).table("shop_orders")
    return o.select("order_id", C.decode_payment_method("VendorTxCode").alias("payment_method"))


def timestamp_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account times in the target's text form."""
    u = shop_catalog(spark, data_dir).table("shop_users")
    return u.select("user_id", *[C.timestamp_to_text(c).alias(c)
                                 for c in ("last_login", "created", "last_updated")])


def constant_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order line's update time, which the source lacks: always NULL."""
    d = shop_catalog(spark, data_dir).table("order_details")
    return d.select("order_detail_id", C.empty_time().alias("updated"))


def project_rename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections renamed into the target's column names."""
    return retail.transform_collections(shop_catalog(spark, data_dir).table("collections"))


def allocate_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched line's share of its order's discount amount."""
    cat = shop_catalog(spark, data_dir)
    j = lns.lines_with_orders(cat.table("order_details"), cat.table("shop_orders"))
    return j.select("order_detail_id",
                    C.allocate_discount("price", "total_price", "discount").alias("discount"))


def extract_vat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax contained in each matched line's tax-inclusive price."""
    cat = shop_catalog(spark, data_dir)
    j = lns.lines_with_orders(cat.table("order_details"), cat.table("shop_orders"))
    return j.select("order_detail_id", C.extract_vat("price", "vat").alias("vat_value"))


def render_orders_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse orders table in positional text form."""
    t = shop_catalog(spark, data_dir).table("dw_orders")
    return retail.render_text(conform_schema(t, retail.ORDERS_SCHEMA, by_position=False),
                              retail.ORDERS_SCHEMA)


# ---------------------------------------------------------------- marks and capture

def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target's highest key and latest change time."""
    t = shop_catalog(spark, data_dir).table("dw_orders")
    return mk.high_water_mark(t, "order_id", "updated")


def high_water_mark_fallback_job(spark: SparkSession, data_dir: str,
                                 now: dt.datetime | None = None) -> DataFrame:
    """The line target's mark, with the clock standing in for its (never filled) change time."""
    t = shop_catalog(spark, data_dir).table("dw_order_details")
    now = now if now is not None else mk.session_now(spark)
    return mk.with_clock_fallback(mk.high_water_mark(t, "order_detail_id", "updated"), now)


def mark_all_targets_job(spark: SparkSession, data_dir: str,
                         now: dt.datetime | None = None) -> DataFrame:
    """Marks of all four warehouse targets in one job."""
    cat = shop_catalog(spark, data_dir)
    now = now if now is not None else mk.session_now(spark)
    targets = [(s.name, cat.table(retail.WAREHOUSE_TABLES[s.name]), s.target_key, s.target_change)
               for s in retail.RETAIL_SPECS]
    return mk.mark_all(targets, now)


def filter_new_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines above the line target's highest key."""
    cat = shop_catalog(spark, data_dir)
    mark = mk.read_mark(cat.table("dw_order_details"), "order_detail_id")
    return cap.filter_new_rows(cat.table("order_details"), "order_detail_id", mark.last_id)


def filter_new_or_changed_job(spark: SparkSession, data_dir: str,
                              now: dt.datetime | None = None) -> DataFrame:
    """Source orders new by key or changed after the orders target's mark."""
    cat = shop_catalog(spark, data_dir)
    now = now if now is not None else mk.session_now(spark)
    mark = mk.read_mark(cat.table("dw_orders"), "order_id", "updated", now=now)
    return cap.filter_new_or_changed(cat.table("shop_orders"), "order_id", "updated_at", mark)


def batch_page_job(spark: SparkSession, data_dir: str, cursor: int | None = None,
                   n: int = 1000) -> DataFrame:
    """The first page of source orders in key order after ``cursor``."""
    return cap.batch_page(shop_catalog(spark, data_dir).table("shop_orders"), "order_id", cursor, n)


def delta_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mutable table: how many delta rows are new and how many changed."""
    cat = shop_catalog(spark, data_dir)
    parts = []
    for spec in (retail.USERS, retail.ORDERS, retail.COLLECTIONS):
        target = conform_schema(cat.table(retail.WAREHOUSE_TABLES[spec.name]), spec.schema,
                                by_position=False)
        mark = mk.read_mark(target, spec.target_key, spec.target_change)
        parts.append(cap.split_delta_counts(cat.table(spec.source), spec.source_key,
                                            spec.source_change, mark)
                     .select(F.lit(spec.name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- syncs

def sync_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the orders target up to date by keyed upsert; returns the new target."""
    ctx = warehouse_context(spark, data_dir, "sync_orders")
    sy.sync_table(ctx, retail.ORDERS, fs.new_run_id())
    return _published(ctx, retail.ORDERS)


def sync_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the users target up to date by keyed upsert; returns the new target."""
    ctx = warehouse_context(spark, data_dir, "sync_users")
    sy.sync_table(ctx, retail.USERS, fs.new_run_id())
    return _published(ctx, retail.USERS)


def sync_order_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new enriched order lines to the line fact; returns the new target."""
    ctx = warehouse_context(spark, data_dir, "sync_order_details")
    sy.sync_table(ctx, retail.ORDER_DETAILS, fs.new_run_id())
    return _published(ctx, retail.ORDER_DETAILS)


def sync_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the collections target up to date, renaming the key; returns the new target."""
    ctx = warehouse_context(spark, data_dir, "sync_collections")
    sy.sync_table(ctx, retail.COLLECTIONS, fs.new_run_id())
    return _published(ctx, retail.COLLECTIONS)


def sync_orders_lookback_job(spark: SparkSession, data_dir: str,
                             lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Orders sync whose change mark is moved back by ``lookback`` (default zero)."""
    ctx = warehouse_context(spark, data_dir, "sync_orders_lookback")
    sy.sync_table(ctx, retail.ORDERS, fs.new_run_id(), lookback=lookback)
    return _published(ctx, retail.ORDERS)


def append_orders_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delta loaded by plain append: changed orders end up in both versions."""
    ctx = warehouse_context(spark, data_dir, "append_orders_delta")
    sy.sync_table(ctx, retail.ORDERS, fs.new_run_id(), load=APPEND)
    return _published(ctx, retail.ORDERS)


def sync_orders_paged_job(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Orders sync reading the delta in key-ordered pages under one frozen mark."""
    ctx = warehouse_context(spark, data_dir, "sync_orders_paged")
    sy.sync_table_paged(ctx, retail.ORDERS, fs.new_run_id(), page_size)
    return _published(ctx, retail.ORDERS)


def catch_up_paged_sync_job(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Bounded orders-sync rounds, each above a fresh mark, until a round finds nothing."""
    ctx = warehouse_context(spark, data_dir, "catch_up_paged_sync")
    sy.catch_up(ctx, retail.ORDERS, fs.new_run_id(), page_size)
    return _published(ctx, retail.ORDERS)


def _full_load(spark: SparkSession, data_dir: str, spec, job: str) -> DataFrame:
    ctx = warehouse_context(spark, data_dir, job, existing=False)
    sy.sync_table(ctx, spec, fs.new_run_id())
    return _published(ctx, spec)


def full_load_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the users target from the whole source."""
    return _full_load(spark, data_dir, retail.USERS, "full_load_users")


def full_load_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the orders target from the whole source."""
    return _full_load(spark, data_dir, retail.ORDERS, "full_load_orders")


def full_load_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the collections target from the whole source."""
    return _full_load(spark, data_dir, retail.COLLECTIONS, "full_load_collections")


def full_load_order_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the order line fact from every order line."""
    return _full_load(spark, data_dir, retail.ORDER_DETAILS, "full_load_order_details")


def sync_all_job(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Sync users, orders, order lines and collections in order; per-table marks and counts."""
    ctx = warehouse_context(spark, data_dir, "sync_all", now=now or mk.session_now(spark))
    results = sy.sync_all(ctx, retail.RETAIL_SPECS, fs.new_run_id())
    return sy.summary_frame(spark, results)


def resume_sync_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sync run that stopped part way, restarted under the same run id.

    The first attempt publishes users and orders and stops during the order
    lines' load: their batch is staged but never loaded. The restart re-reads
    every mark from the targets, skips the tables the run already published,
    loads the order lines from the batch staged before the stop, and syncs the
    collections; each target then equals one uninterrupted run. Returns
    per-target row counts and maxima.
    """
    ctx = warehouse_context(spark, data_dir, "resume_sync_all", now=mk.session_now(spark))
    run_id = fs.new_run_id()
    sy.sync_all(ctx, retail.RETAIL_SPECS, run_id, tables=("users", "orders"))
    lines = retail.ORDER_DETAILS
    target = sy.current_target(ctx, lines)
    mark = sy.target_mark(ctx, lines, target)
    sy.stage_batch(ctx, lines, sy.build_batch(ctx, lines, sy.capture(ctx, lines, mark)), run_id, mark)
    sy.sync_all(ctx, retail.RETAIL_SPECS, run_id)
    return sy.target_state(ctx, retail.RETAIL_SPECS)


# ---------------------------------------------------------------- staging and loads

def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source accounts bound by position to the declared users schema."""
    u = shop_catalog(spark, data_dir).table("shop_users")
    return conform_schema(u, retail.USERS_SCHEMA)


def csv_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole source orders table staged as CSV in a per-run folder and read back."""
    o = shop_catalog(spark, data_dir).table("shop_orders")
    root = fs.fresh_dir(spark, "csv_stage")
    staged = stage_csv(o, stage_path(root, "shop_orders", fs.new_run_id()), key="order_id")
    return staged.read(spark)


def _orders_batch(ctx: sy.SyncContext, delta: DataFrame, run_id: str):
    batch = sy.build_batch(ctx, retail.ORDERS, delta)
    return sy.stage_batch(ctx, retail.ORDERS, batch, run_id)


def bulk_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above the target's highest key, staged and appended with no key check."""
    ctx = warehouse_context(spark, data_dir, "bulk_append")
    run_id = fs.new_run_id()
    target = sy.current_target(ctx, retail.ORDERS)
    mark = mk.read_mark(target, "order_id")
    delta = cap.filter_new_rows(ctx.catalog("shop_orders"), "order_id", mark.last_id)
    staged = _orders_batch(ctx, delta, run_id)
    sy.load_staged(ctx, retail.ORDERS, target, mark, [staged], run_id, load=APPEND)
    return _published(ctx, retail.ORDERS)


def upsert_load_job(spark: SparkSession, data_dir: str,
                    since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Orders placed since ``since`` replace their keys in the orders target, all or nothing."""
    ctx = warehouse_context(spark, data_dir, "upsert_load")
    run_id = fs.new_run_id()
    target = sy.current_target(ctx, retail.ORDERS)
    delta = ctx.catalog("shop_orders").where(F.col("added") >= mk.ts_literal(since))
    staged = _orders_batch(ctx, delta, run_id)
    sy.load_staged(ctx, retail.ORDERS, target, mk.EMPTY_MARK, [staged], run_id)
    return _published(ctx, retail.ORDERS)


def delete_matched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders-target rows whose key is not in the new-or-changed batch."""
    cat = shop_catalog(spark, data_dir)
    target = conform_schema(cat.table("dw_orders"), retail.ORDERS_SCHEMA, by_position=False)
    mark = mk.read_mark(target, "order_id", "updated", now=mk.session_now(spark))
    delta = cap.filter_new_or_changed(cat.table("shop_orders"), "order_id", "updated_at", mark)
    return ld.delete_matched(target, delta, "order_id")


def insert_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the collections target and every transformed collection."""
    cat = shop_catalog(spark, data_dir)
    target = conform_schema(cat.table("dw_collections"), retail.COLLECTIONS_SCHEMA,
                            by_position=False)
    return ld.insert_all(target, retail.transform_collections(cat.table("collections")))


def stage_and_load_job(spark: SparkSession, data_dir: str, key: str | None = "collection_id",
                       cleanup: bool = True) -> DataFrame:
    """Every collection staged, then upserted by ``key`` (appended when ``key`` is None)."""
    ctx = warehouse_context(spark, data_dir, "stage_and_load")
    spec = retail.COLLECTIONS
    batch = sy.build_batch(ctx, spec, ctx.catalog("collections"))
    sy.stage_and_load(ctx, batch, spec.name, fs.new_run_id(), key=key, source_name=spec.source,
                      cleanup=cleanup)
    return _published(ctx, spec)


def custom_table_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table synced from a spec declared on the spot: products, insert-only, full load."""
    ctx = warehouse_context(spark, data_dir, "custom_table_sync", existing=False)
    sy.sync_table(ctx, PRODUCTS, fs.new_run_id())
    return _published(ctx, PRODUCTS)


def _transform_products(products: DataFrame, lookup=None) -> DataFrame:
    return products.select(F.col("id").alias("product_id"),
                           C.null_to_zero("collection_id").cast("bigint").alias("collection_id"))


PRODUCTS = TableSpec(
    name="products", source="products", source_key="id", target_key="product_id",
    schema=StructType([StructField("product_id", LongType()),
                       StructField("collection_id", LongType())]),
    transform=_transform_products, load=UPSERT)


# ---------------------------------------------------------------- order lines

def _line_inputs(spark: SparkSession, data_dir: str):
    cat = shop_catalog(spark, data_dir)
    return (cat.table("order_details"), cat.table("shop_orders"), cat.table("products"),
            cat.table("product_options"), cat.table("product_collection"))


def join_lines_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line whose order exists, with the order's total, discount, VAT rate and time."""
    lines, orders, *_ = _line_inputs(spark, data_dir)
    return lns.lines_with_orders(lines, orders)


def join_lines_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of existing orders with their product's collection."""
    lines, orders, products, *_ = _line_inputs(spark, data_dir)
    return lns.lines_with_products(lines, orders, products)


def join_lines_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines resolved to their SKU by product and option number."""
    lines, orders, products, options, _ = _line_inputs(spark, data_dir)
    return lns.lines_with_options(lines, orders, products, options)


def join_lines_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with their cost rows by collection and SKU."""
    return lns.lines_with_costs(*_line_inputs(spark, data_dir))


def order_lines_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the fact drops, with the first lookup that fails."""
    return lns.unmatched_lines(*_line_inputs(spark, data_dir))


def order_lines_multiplied_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the fact repeats because cost rows repeat."""
    return lns.multiplied_lines(*_line_inputs(spark, data_dir))


def discount_allocation_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discounted order: discount, allocated share sum over its fact lines, and the gap."""
    return lns.discount_allocation_gap(*_line_inputs(spark, data_dir))


def invalid_discount_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with an undefined discount share, written to a quarantine table."""
    ctx = warehouse_context(spark, data_dir, "invalid_discount_lines")
    bad = lns.invalid_discount_lines(*_line_inputs(spark, data_dir))
    ctx.store.publish("order_details_quarantine", bad, fs.new_run_id())
    return ctx.store.read("order_details_quarantine")


def backfill_order_details_job(spark: SparkSession, data_dir: str, lo: int | None = None,
                               hi: int | None = None) -> DataFrame:
    """Enriched lines of ``[lo, hi]`` replace what the line target holds in that range.

    Without bounds the range is the whole key range of the source lines.
    """
    ctx = warehouse_context(spark, data_dir, "backfill_order_details")
    lines = ctx.catalog("order_details")
    if lo is None or hi is None:
        row = lines.agg(F.min("order_detail_id").alias("lo"),
                        F.max("order_detail_id").alias("hi")).first()
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    sy.backfill_range(ctx, retail.ORDER_DETAILS, fs.new_run_id(), lo, hi)
    return _published(ctx, retail.ORDER_DETAILS)


def refresh_changed_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of orders changed since the orders mark are rebuilt in the line target."""
    ctx = warehouse_context(spark, data_dir, "refresh_changed_order_lines")
    orders_target = conform_schema(ctx.catalog("dw_orders"), retail.ORDERS_SCHEMA,
                                   by_position=False)
    mark = mk.read_mark(orders_target, "order_id", "updated", now=mk.session_now(spark))
    sy.refresh_lines_of_changed_orders(ctx, retail.ORDER_DETAILS, fs.new_run_id(), mark)
    return _published(ctx, retail.ORDER_DETAILS)


# ---------------------------------------------------------------- audits

def reconcile_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose warehouse rows are missing, extra or stale against the source."""
    cat = shop_catalog(spark, data_dir)
    src = retail.transform_orders(cat.table("shop_orders"))
    tgt = conform_schema(cat.table("dw_orders"), retail.ORDERS_SCHEMA, by_position=False)
    return au.reconcile(src, tgt, "order_id").select("order_id", "status", "target_rows")


def reconcile_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose warehouse rows are missing, extra or stale against the source."""
    cat = shop_catalog(spark, data_dir)
    src = retail.transform_users(cat.table("shop_users"))
    tgt = conform_schema(cat.table("dw_users"), retail.USERS_SCHEMA, by_position=False)
    return au.reconcile(src, tgt, "user_id").select("user_id", "status", "target_rows")


def reconcile_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections whose warehouse rows are missing, extra or stale against the source."""
    cat = shop_catalog(spark, data_dir)
    src = retail.transform_collections(cat.table("collections"))
    tgt = conform_schema(cat.table("dw_collections"), retail.COLLECTIONS_SCHEMA,
                         by_position=False)
    return au.reconcile(src, tgt, "collection_id").select("collection_id", "status",
                                                          "target_rows")


def reconcile_order_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose warehouse rows differ, as bags, from the rebuilt line fact."""
    lines, orders, products, options, costs = _line_inputs(spark, data_dir)
    fact = lns.enrich_lines(lines, orders, products, options, costs)
    tgt = conform_schema(shop_catalog(spark, data_dir).table("dw_order_details"),
                         retail.ORDER_DETAILS_SCHEMA, by_position=False)
    return (au.reconcile(fact, tgt, "order_detail_id", bags=True, tolerance=FACT_TOLERANCE)
            .select("order_detail_id", "status", F.col("source_rows").alias("fact_rows"),
                    "target_rows"))


# Relative difference up to which computed money values count as equal.
FACT_TOLERANCE = 1e-9


def target_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys stored more than once in the warehouse, with their distinct versions."""
    t = shop_catalog(spark, data_dir).table("dw_orders")
    return au.duplicate_keys(t, "order_id")


def repair_target_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target rewritten with one row per key, its latest version."""
    ctx = warehouse_context(spark, data_dir, "repair_target_orders")
    target = sy.current_target(ctx, retail.ORDERS)
    repaired = au.latest_versions(target, "order_id", ["updated", "order_progress_id"])
    ctx.store.publish(retail.ORDERS.name, repaired, fs.new_run_id())
    return _published(ctx, retail.ORDERS)


def deleted_source_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse orders whose key no longer exists in the source."""
    cat = shop_catalog(spark, data_dir)
    return au.vanished_keys(cat.table("dw_orders"), cat.table("shop_orders"), "order_id")


# ---------------------------------------------------------------- change log and upkeep

def apply_order_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target after its initial load and the source's change log, deletes included."""
    ctx = warehouse_context(spark, data_dir, "apply_order_changes", existing=False)
    sy.sync_table(ctx, retail.ORDERS, fs.new_run_id())
    up.apply_changes(ctx, retail.ORDERS, ctx.catalog("shop_order_changes"), fs.new_run_id())
    return _published(ctx, retail.ORDERS)


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the time span in which it was valid, as a table."""
    ctx = warehouse_context(spark, data_dir, "order_history")
    versions = ch.version_history(ctx.catalog("shop_orders"), ctx.catalog("shop_order_changes"), "order_id")
    values = [c for c in retail.transform_orders(versions).columns if c != "order_id"]
    history = retail.transform_orders(versions, carry=("change_id", "valid_from", "valid_to")).select(
        "order_id", "change_id", *values, "valid_from", "valid_to")
    ctx.store.publish("order_history", history, fs.new_run_id())
    return ctx.store.read("order_history")


def missed_order_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order changes that the next sync will not read, as its mark lies beyond them."""
    cat = shop_catalog(spark, data_dir)
    orders = cat.table("shop_orders")
    seen = cat.table("dw_orders").select("order_id", "updated").union(orders.select("order_id", "updated_at"))
    mark = mk.read_mark(seen, "order_id", "updated")
    return (ch.missed_changes(orders, cat.table("shop_order_changes"), "order_id", "updated_at", mark)
            .select("order_id", "reason", "updated_at", "committed_at"))


def propagate_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows from all four targets whose source row is gone; what was removed and what is left."""
    ctx = warehouse_context(spark, data_dir, "propagate_deletes")
    run_id = fs.new_run_id()
    rows = [(spec.name, *up.remove_vanished(ctx, spec, run_id)) for spec in retail.RETAIL_SPECS]
    return spark.createDataFrame(
        rows, "table_name string, removed_keys bigint, removed_rows bigint, target_rows bigint")


def adopt_warehouse_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each warehouse table into a snapshot with recorded figures, so syncs need not scan it."""
    ctx = warehouse_context(spark, data_dir, "adopt_warehouse_targets")
    run_id = fs.new_run_id()
    for spec in retail.RETAIL_SPECS:
        up.adopt(ctx, spec, run_id)
    return sy.target_state(ctx, retail.RETAIL_SPECS).toDF("table_name", "target_rows", "last_id", "last_updated")


def stage_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged run folders older than their table's last version, for an operator to remove."""
    cat = shop_catalog(spark, data_dir)
    return rp.outdated_run_folders(cat.table("staged_files"), cat.table("target_versions"))


def recover_dropped_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that earlier syncs dropped for a missing lookup row, added to the line fact."""
    ctx = warehouse_context(spark, data_dir, "recover_dropped_lines")
    up.recover_dropped(ctx, retail.ORDER_DETAILS, fs.new_run_id())
    return _published(ctx, retail.ORDER_DETAILS)


def add_delivery_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target with each order's delivery method, which later syncs keep up to date."""
    ctx = warehouse_context(spark, data_dir, "add_delivery_method")
    spec = retail.with_delivery_method(retail.ORDERS)
    up.add_column(ctx, spec, "delivery_method", fs.new_run_id())
    return _published(ctx, spec)


def dangling_target_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, orders and collections that warehouse rows refer to but the warehouse lacks."""
    table = shop_catalog(spark, data_dir).table
    checks = [("orders", "user_id", "dw_users", "shop_users", "user_id"),
              ("order_details", "order_id", "dw_orders", "shop_orders", "order_id"),
              ("order_details", "collection_id", "dw_collections", "collections", "id")]
    found = [au.dangling_references(table(f"dw_{name}"), column, table(keys).select(column), table(source).select(key))
             .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "target_rows",
                     "in_source") for name, column, keys, source, key in checks]
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- reports

def partner_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, customers and sales by partner programme; unclear orders are written beside it."""
    ctx = warehouse_context(spark, data_dir, "partner_sales")
    report, left_out = rp.partner_sales(ctx.catalog("dw_orders"), ctx.catalog("dw_users"))
    run_id = fs.new_run_id()
    ctx.store.publish("partner_sales_left_out", left_out, run_id)
    ctx.store.publish("partner_sales", report, run_id)
    return ctx.store.read("partner_sales")


def order_progress_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay at one progress step before they move to the next."""
    table = shop_catalog(spark, data_dir).table
    return ch.step_times(fs.freeze(ch.step_moves(table("shop_orders"), table("shop_order_changes"), "order_id",
                                                 "order_progress_id")))


def collections_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of collections in one order, and how much more often than by chance they meet."""
    return rp.bought_together(shop_catalog(spark, data_dir).table("dw_order_details"))


def collection_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by collection, each line counted once; unclear lines are written beside it."""
    ctx = warehouse_context(spark, data_dir, "collection_sales")
    lines, unclear = rp.split_by_agreement(ctx.catalog("dw_order_details"), "order_detail_id")
    run_id = fs.new_run_id()
    ctx.store.publish("collection_sales_left_out", unclear, run_id)
    ctx.store.publish("collection_sales", rp.monthly_sales(lines), run_id)
    return ctx.store.read("collection_sales")


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return rp.customer_cohorts(shop_catalog(spark, data_dir).table("dw_orders"))


# ---------------------------------------------------------------- planning and scans

def key_range_bounds_job(spark: SparkSession, data_dir: str, slices: int = 10) -> DataFrame:
    """Key-range split points giving slices of about equal size for a parallel extract."""
    return pl.key_range_bounds(shop_catalog(spark, data_dir).table("shop_orders"), "order_id",
                               slices)


def hot_keys_estimate_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines."""
    d = shop_catalog(spark, data_dir).table("order_details")
    return (pl.hot_keys(d, "product_id", share)
            .select("product_id", F.col("approx_rows").alias("approx_lines")))


def jdbc_partitioned_scan_job(spark: SparkSession, data_dir: str, lower: int | None = None,
                              upper: int | None = None, slices: int = 10) -> DataFrame:
    """The source orders read as key-range slices, each a separate filtered read.

    The slices are equal steps from ``lower`` to ``upper``; without these they are cut
    where each gets about the same number of rows, however uneven the keys are. Bounds
    only spread the work, and rows outside them are read, too.
    """
    o = shop_catalog(spark, data_dir).table("shop_orders")
    if lower is not None and upper is not None:
        return jdbc.sliced_scan(o, "order_id", jdbc.stride_bounds(lower, upper, slices))
    return jdbc.balanced_scan(o, "order_id", slices)


def jdbc_query_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A query the source evaluates, exposed as a table: the orders target's mark aggregate."""
    t = shop_catalog(spark, data_dir).table("dw_orders")
    return jdbc.query_scan(
        spark, "SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM {dw_orders}",
        tables={"dw_orders": t})


# ---------------------------------------------------------------- streams

def _checkpoint_dir(ctx: sy.SyncContext) -> str:
    """The stream checkpoint folder beside the job's staging and warehouse folders."""
    return ctx.stage_root.rsplit("/", 1)[0] + "/checkpoint"


def stream_orders_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source orders read as a stream, each micro-batch upserted into an empty orders target."""
    ctx = warehouse_context(spark, data_dir, "stream_orders_upsert", existing=False)
    stream = ctx.catalog.stream("shop_orders")
    q = st.upsert_stream(stream, ctx, retail.ORDERS, _checkpoint_dir(ctx), "orders")
    q.awaitTermination()
    return _published(ctx, retail.ORDERS)


def stream_users_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source accounts read as a stream, each micro-batch upserted into an empty users target."""
    ctx = warehouse_context(spark, data_dir, "stream_users_upsert", existing=False)
    stream = ctx.catalog.stream("shop_users")
    q = st.upsert_stream(stream, ctx, retail.USERS, _checkpoint_dir(ctx), "users")
    q.awaitTermination()
    return _published(ctx, retail.USERS)


def stream_order_details_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines read as a stream, enriched against static lookups, appended exactly once."""
    cat = shop_catalog(spark, data_dir)
    root = fs.fresh_dir(spark, "stream_order_details_append")
    target = f"{root}/order_details"

    def enrich(lines: DataFrame) -> DataFrame:
        return lns.enrich_lines(lines, cat.table("shop_orders"), cat.table("products"),
                                cat.table("product_options"), cat.table("product_collection"))

    q = st.append_stream(cat.stream("order_details"), enrich, target, f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(retail.ORDER_DETAILS_SCHEMA).parquet(target)
