"""Whole syncs on small hand-built tables: full loads, reruns, paging, catch-up, resume."""

import datetime as dt
import random

import pytest

from tidemark.operators.conform import SchemaMismatch
from tidemark.plans import retail
from tidemark.plans import sync as sy
from tidemark.plans.spec import TableSpec
from tidemark.sources import fs
from tidemark.sources.catalog import MappingCatalog
from tidemark.sources.store import TableStore

ORDERS_DDL = ("order_id long, user_id long, total_price double, discountcode string, "
              "delivery_method string, delivery_price double, VendorTxCode string, "
              "order_progress_id int, added timestamp_ntz, updated_at timestamp_ntz, "
              "discount double, vat double, vat_value double")
T0 = dt.datetime(2022, 1, 1)
NOW = dt.datetime(2030, 1, 1)


def make_orders(n, seed=1, late=0.2):
    rnd = random.Random(seed)
    rows = []
    key = 100
    for i in range(n):
        key += rnd.choice([1, 3, 50])
        added = T0 + dt.timedelta(hours=i)
        upd = None if rnd.random() < 0.1 else added + dt.timedelta(hours=rnd.randrange(1, 48))
        if upd is not None and rnd.random() < late:
            upd = upd + dt.timedelta(days=400)
        code = rnd.choice(["AM-1", "PP-2", "pp-3", None, "", "OO,\"4\""])
        rows.append((key, rnd.choice([None, 7, 8]), rnd.choice([None, 0.0, 99.5]), None,
                     "std", None, code, rnd.choice([None, 1, 2]), added, upd,
                     5.0, 20.0, -1.0))
    return rows


def context(spark, scratch, shop_orders, dw_orders=None, now=NOW):
    tables = {"shop_orders": spark.createDataFrame(shop_orders, ORDERS_DDL)}
    existing = {}
    if dw_orders is not None:
        existing["orders"] = retail.transform_orders(spark.createDataFrame(dw_orders, ORDERS_DDL))
    store = TableStore(spark, f"{scratch}/wh", existing)
    return sy.SyncContext(spark, MappingCatalog(tables), store, f"{scratch}/stage", now=now)


def target_rows(ctx, spec=retail.ORDERS):
    return sorted((tuple(r) for r in sy.current_target(ctx, spec).collect()),
                  key=lambda r: (r[0], repr(r)))


def prior_state(rows, cut):
    """The source as an earlier sync saw it: no ids after ``cut``, no changes after its time."""
    old = []
    for r in rows:
        if r[0] > cut:
            continue
        upd = r[9]
        if upd is not None and upd > T0 + dt.timedelta(days=30):
            upd = None
            r = r[:7] + (0,) + r[8:9] + (upd,) + r[10:]
        old.append(r)
    return old


def test_full_load_of_a_missing_target(spark, scratch):
    src = make_orders(60)
    ctx = context(spark, scratch, src)
    res = sy.sync_table(ctx, retail.ORDERS, "run1")
    assert res.mark.is_empty and res.batch_rows == 60 and res.target_rows == 60
    expected = sorted((tuple(r) for r in retail.transform_orders(
        spark.createDataFrame(src, ORDERS_DDL)).collect()), key=lambda r: (r[0], repr(r)))
    assert target_rows(ctx) == expected


def test_stale_target_catches_up_to_a_full_load(spark, scratch):
    src = make_orders(80, seed=2)
    old = prior_state(src, src[59][0])
    ctx = context(spark, scratch, src, old)
    sy.sync_table(ctx, retail.ORDERS, "run1")
    full = context(spark, scratch + "-full", src)
    sy.sync_table(full, retail.ORDERS, "run1")
    # rows changed no later than the mark stay behind by design; all others match
    mark_time = max(r[9] for r in old if r[9] is not None)
    behind = {r[0] for r in old if r[0] in {s[0] for s in src}} - {
        s[0] for s in src if s[0] > max(o[0] for o in old) or (s[9] is not None and s[9] > mark_time)}
    got = [r for r in target_rows(ctx) if r[0] not in behind]
    want = [r for r in target_rows(full) if r[0] not in behind]
    assert got == want


def test_rerun_on_unchanged_source_changes_nothing(spark, scratch):
    src = make_orders(50, seed=3)
    ctx = context(spark, scratch, src, prior_state(src, src[30][0]))
    sy.sync_table(ctx, retail.ORDERS, "run1")
    first = target_rows(ctx)
    versions = len(ctx.store.versions("orders"))
    res = sy.sync_table(ctx, retail.ORDERS, "run2")
    assert res.batch_rows == 0 and res.version is None
    assert len(ctx.store.versions("orders")) == versions
    assert target_rows(ctx) == first


def test_paged_sync_equals_plain_sync(spark, scratch):
    src = make_orders(90, seed=4)
    old = prior_state(src, src[40][0])
    plain = context(spark, scratch + "-a", src, old)
    sy.sync_table(plain, retail.ORDERS, "run1")
    paged = context(spark, scratch + "-b", src, old)
    res = sy.sync_table_paged(paged, retail.ORDERS, "run1", page_size=7)
    assert target_rows(paged) == target_rows(plain)
    pages = res.staged[0].read(spark).select("page").distinct()
    assert pages.count() == -(-res.batch_rows // 7)


def brute_force_catch_up(src, old, page_size):
    """The round rule written out in plain Python on transformed rows."""
    def transform(r):
        code = r[6]
        prefix = None if code is None else code[:2]
        pm = {"AM": "Amazon", "PP": "PayPal", "OO": "Ogone", "AY": "Adyen"}.get(prefix, "Other")
        return (r[0], r[1] if r[1] is not None else 0, code if code is not None else "",
                r[2] if r[2] is not None else 0.0, r[3], r[5] if r[5] is not None else 0.0,
                r[7] if r[7] is not None else 0, pm, r[8], r[9])
    target = [transform(r) for r in old]
    while True:
        last_id = max(t[0] for t in target)
        times = [t[9] for t in target if t[9] is not None]
        last_updated = max(times) if times else NOW
        delta = [r for r in src if r[0] > last_id or (r[9] is not None and r[9] > last_updated)]
        page = sorted(delta, key=lambda r: r[0])[:page_size]
        if not page:
            return sorted(target, key=lambda r: (r[0], repr(r)))
        keys = {r[0] for r in page}
        target = [t for t in target if t[0] not in keys] + [transform(r) for r in page]


def test_catch_up_matches_the_round_rule(spark, scratch):
    src = make_orders(70, seed=5, late=0.4)
    old = prior_state(src, src[35][0])
    ctx = context(spark, scratch, src, old)
    rounds = sy.catch_up(ctx, retail.ORDERS, "run1", page_size=6)
    assert len(rounds) >= 2
    assert target_rows(ctx) == brute_force_catch_up(src, old, 6)


@pytest.mark.parametrize(("page_size", "has_times", "reads"), [(6, True, 1), (1, True, 1), (500, True, 1), (6, False, 2)])
def test_catch_up_reads_the_source_once(spark, scratch, monkeypatch, page_size, has_times, reads):
    src = make_orders(30, seed=7, late=0.4)
    old = prior_state(src, src[22 if page_size == 1 else 12][0])
    if not has_times:  # the first mark is then the clock, and the second one may be earlier
        old = [r[:9] + (None,) + r[10:] for r in old]
    ctx = context(spark, scratch, src, old)
    seen = []
    monkeypatch.setattr(sy, "capture", lambda *a, f=sy.capture: seen.append(a) or f(*a))
    sy.catch_up(ctx, retail.ORDERS, "run1", page_size=page_size)
    assert len(seen) == reads
    assert target_rows(ctx) == brute_force_catch_up(src, old, page_size)


def test_refreshing_few_orders_does_not_shuffle_the_target(spark, data_root):
    from tidemark.operators.marks import Mark
    from tidemark.plans import jobs

    plans = []

    class WatchedStore(TableStore):
        def publish(self, name, df, run_id):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().publish(name, df, run_id)

    ctx = jobs.warehouse_context(spark, f"{data_root}/sf0.001", "refresh")
    ctx.store.__class__ = WatchedStore
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sy.refresh_lines_of_changed_orders(ctx, retail.ORDER_DETAILS, "run1", Mark(1, dt.datetime(2025, 6, 1)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


class FailingStore(TableStore):
    """A store whose next publish of one table dies half way."""

    def __init__(self, *a, fail_table=None, **kw):
        super().__init__(*a, **kw)
        self.fail_table = fail_table

    def publish(self, name, df, run_id):
        if name == self.fail_table:
            self.fail_table = None
            from pyspark.sql import functions as F
            broken = df.withColumn("order_id", F.when(
                F.col("order_id") > 0, F.raise_error(F.lit("executor lost"))).otherwise(
                F.col("order_id")))
            return super().publish(name, broken, run_id)
        return super().publish(name, df, run_id)


def test_resume_after_a_failed_load_matches_one_run(spark, scratch):
    users_ddl = "user_id long, gender string, partnership string, last_login timestamp_ntz, " \
                "created timestamp_ntz, last_updated timestamp_ntz"
    users = [(1, "m", None, None, T0, T0), (2, "f", "p", T0, T0, None), (3, None, None, None, None, NOW)]
    src = make_orders(40, seed=6)
    old = prior_state(src, src[20][0])

    def build(root, store_cls, **kw):
        tables = {"shop_orders": spark.createDataFrame(src, ORDERS_DDL),
                  "shop_users": spark.createDataFrame(users, users_ddl)}
        existing = {"orders": retail.transform_orders(spark.createDataFrame(old, ORDERS_DDL)),
                    "users": retail.transform_users(spark.createDataFrame(users[:1], users_ddl))}
        store = store_cls(spark, f"{root}/wh", existing, **kw)
        return sy.SyncContext(spark, MappingCatalog(tables), store, f"{root}/stage", now=NOW)

    specs = (retail.USERS, retail.ORDERS)
    once = build(scratch + "-once", TableStore)
    sy.sync_all(once, specs, "run1")

    ctx = build(scratch + "-resume", FailingStore, fail_table="orders")
    before = target_rows(ctx)
    with pytest.raises(Exception):
        sy.sync_all(ctx, specs, "run1")
    assert target_rows(ctx) == before
    assert ctx.store.committed_by("users", "run1") is not None
    sy.sync_all(ctx, specs, "run1")
    assert target_rows(ctx) == target_rows(once)
    assert target_rows(ctx, retail.USERS) == target_rows(once, retail.USERS)
    versions = len(ctx.store.versions("orders"))
    sy.sync_all(ctx, specs, "run2")
    assert len(ctx.store.versions("orders")) == versions
    assert target_rows(ctx) == target_rows(once)


def test_sync_all_reports_marks_and_counts(spark, scratch):
    src = make_orders(30, seed=8)
    old = prior_state(src, src[10][0])
    ctx = context(spark, scratch, src, old)
    res = sy.sync_all(ctx, (retail.ORDERS,), "run1")
    summary = sy.summary_frame(spark, res).collect()
    assert len(summary) == 1
    again = sy.summary_frame(spark, sy.sync_all(ctx, (retail.ORDERS,), "run1")).collect()
    assert again == summary  # a restarted run reports what it has loaded before
    row = summary[0]
    assert row.table_name == "orders" and row.mark_id == max(r[0] for r in old)
    assert row.target_rows == len(target_rows(ctx))
    assert row.batch_rows == res[0].batch_rows


def test_spec_is_checked_against_the_source(spark, scratch):
    from pyspark.sql.types import LongType, StructField, StructType
    spec = TableSpec(name="p", source="shop_orders", source_key="nope", target_key="id",
                     schema=StructType([StructField("id", LongType())]),
                     transform=lambda df, lookup: df.select("order_id"))
    ctx = context(spark, scratch, make_orders(3))
    with pytest.raises(SchemaMismatch):
        sy.sync_table(ctx, spec, "run1")
    with pytest.raises(ValueError):
        TableSpec(name="p", source="s", source_key="k", target_key="missing",
                  schema=StructType([StructField("id", LongType())]),
                  transform=lambda df, lookup: df)


def test_staging_cleanup_removes_only_the_runs_folder(spark, scratch):
    ctx = context(spark, scratch, make_orders(5))
    ctx.cleanup_staging = True
    res = sy.sync_table(ctx, retail.ORDERS, "run1")
    assert not fs.exists(spark, res.staged[0].path)
    assert fs.exists(spark, f"{scratch}/stage")
    assert len(target_rows(ctx)) == 5


def test_new_rows_only_are_appended_without_rewriting(spark, scratch):
    src = make_orders(40, seed=9, late=0.0)
    old = [r for r in src if r[0] <= src[25][0]]
    ctx = context(spark, scratch, src, old)
    res = sy.sync_table(ctx, retail.ORDERS, "run1")
    assert res.version.kind == "a" and res.batch_rows == 14
    assert len(target_rows(ctx)) == 40
    ctx.max_appends = 1
    more = context(spark, scratch + "-b", src, old)
    more.max_appends = 0
    res = sy.sync_table(more, retail.ORDERS, "run1")
    assert res.version.kind == "v" and res.target_rows == 40


def test_stage_and_load_upserts_with_a_key_and_appends_without(spark, scratch):
    ctx = context(spark, scratch, make_orders(3))
    a = spark.createDataFrame([(1, "a"), (2, "a")], "k long, v string")
    b = spark.createDataFrame([(2, "b"), (3, "b")], "k long, v string")
    sy.stage_and_load(ctx, a, "t", "r1", key="k")
    sy.stage_and_load(ctx, b, "t", "r2", key="k")
    assert sorted(tuple(r) for r in ctx.store.read("t").collect()) == [(1, "a"), (2, "b"), (3, "b")]
    staged, _ = sy.stage_and_load(ctx, b, "t", "r3", cleanup=True)
    assert not fs.exists(spark, staged.path)
    assert sorted(tuple(r) for r in ctx.store.read("t").collect()) == [
        (1, "a"), (2, "b"), (2, "b"), (3, "b"), (3, "b")]


def test_marks_from_recorded_stats_match_a_scan(spark, scratch):
    from tidemark.operators.marks import read_mark
    src = make_orders(60, seed=10, late=0.3)
    ctx = context(spark, scratch, src, prior_state(src, src[30][0]))
    sy.catch_up(ctx, retail.ORDERS, "run1", page_size=9)
    target = sy.current_target(ctx, retail.ORDERS)
    assert sy.target_mark(ctx, retail.ORDERS, target) == read_mark(
        target, "order_id", "updated", now=NOW)
    assert sy.target_rows(ctx, retail.ORDERS) == target.count()


def test_a_restarted_run_does_not_load_its_old_batch_again(spark, data_root):
    from tidemark.plans import jobs, retail
    from tidemark.plans import sync as sy

    ctx = jobs.warehouse_context(spark, f"{data_root}/sf0.001", "restart")
    spec = retail.ORDER_DETAILS
    mark = sy.target_mark(ctx, spec, sy.current_target(ctx, spec))
    sy.stage_batch(ctx, spec, sy.build_batch(ctx, spec, sy.capture(ctx, spec, mark)), "first", mark)
    sy.sync_table(ctx, spec, "second")
    rows = sy.current_target(ctx, spec).count()
    sy.sync_table(ctx, spec, "first")
    assert sy.current_target(ctx, spec).count() == rows
