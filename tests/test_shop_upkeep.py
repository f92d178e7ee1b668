"""Upkeep and reports on small tables written out by hand."""

import datetime as dt

from tidemark.operators import audit, changes, reports
from tidemark.plans import jobs, retail
from tidemark.plans import sync as sy
from tidemark.plans import upkeep as up

T = dt.datetime(2024, 1, 31, 23)


def at(seconds):
    return T + dt.timedelta(seconds=seconds)


def test_times_between_steps(spark):
    orders = spark.createDataFrame([(1, 2), (2, None), (9, 1)], "order_id long, step int")
    log = spark.createDataFrame([
        (1, at(0), False, 1, 2), (2, at(10), False, 1, 3), (3, at(15), False, 1, 3), (4, at(40), True, 1, None),
        (5, at(50), True, 1, None), (6, at(60), False, 1, 3), (7, at(60.5), False, 1, 4),
        (8, at(5), False, 2, 3), (9, at(2), False, 2, 4), (10, at(100), False, 3, 3), (11, at(200), False, 3, 4)],
        "change_id long, committed_at timestamp_ntz, deleted boolean, order_id long, step int")
    got = sorted(map(str, map(tuple, changes.step_times(changes.step_moves(orders, log, "order_id", "step")).collect())))
    # order 1 is at step 3 for 30 s and, restored, for 0.5 s; order 2's clock runs backwards
    assert got == ["(3, 4, 3, 0.5)", "(3, None, 1, 30.0)"]


def test_medians_are_exact_over_many_minutes(spark):
    rows = [(1, 2, x) for x in (5, 61_000_000, 61_000_001, 61_000_001, 10 ** 12)] + [(1, None, -5), (1, None, -4)]
    got = {(r.from_step, r.to_step): (r.moves, r.median_seconds) for r in changes.step_times(
        spark.createDataFrame(rows, "from_step int, to_step int, micros long")).collect()}
    assert got == {(1, 2): (5, 61.000001), (1, None): (2, -0.000005)}


def test_collections_in_one_order(spark):
    lines = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (2, 7), (2, 8), (2, 9), (3, 9), (4, 7), (None, 7), (4, None)],
                                  "order_id long, collection_id long")
    got = sorted(map(tuple, reports.bought_together(lines).collect()))
    assert got == [(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 4 / 6), (8, 9, 1, 2, 2, 1.0)]
    assert reports.bought_together(lines.limit(0)).count() == 0


def test_partner_sales_leave_contradictions_out(spark):
    orders = spark.createDataFrame([
        (1, 5, 10.0, T, at(1)), (1, 5, 99.0, T, None), (1, 5, 10.0, T, at(1)), (2, 5, None, T, T), (3, 0, 3.0, None, T),
        (4, 6, 4.0, T, T), (5, 5, 1.0, T, T), (5, 5, 2.0, T, T), (None, 5, 7.0, T, T), (6, 77, 6.0, T, T)],
        "order_id long, user_id long, total_price double, created timestamp_ntz, updated timestamp_ntz")
    users = spark.createDataFrame([(5, "a ", T), (5, "old", None), (6, "x", T), (6, None, T), (0, "zero", T)],
                                  "user_id long, partnership string, last_updated timestamp_ntz")
    report, left_out = reports.partner_sales(orders, users)
    month = dt.date(2024, 1, 1)
    assert sorted(map(str, map(tuple, report.collect()))) == sorted(map(str, [
        ("a ", month, 2, 1, 10.0), (None, None, 1, 0, 3.0), (None, month, 1, 1, 6.0)]))
    assert sorted(r.order_id for r in left_out.collect()) == [4, 5, 5]


def test_references_to_nothing(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (0,), (None,), (3,)], "user_id long")
    held, source = (spark.createDataFrame(x, "id long") for x in ([(1,), (None,)], [(2,), (2,), (None,)]))
    assert sorted(map(tuple, audit.dangling_references(rows, "user_id", held, source).collect())) == [
        (2, 2, True), (3, 1, False)]


def test_dropped_lines_are_recovered_once(spark, data_root):
    ctx = jobs.warehouse_context(spark, f"{data_root}/odd", "recover")
    spec = retail.ORDER_DETAILS
    before = sy.current_target(ctx, spec).count()
    assert up.recover_dropped(ctx, spec, "run1") is not None
    after = sy.current_target(ctx, spec).count()
    assert after > before and up.recover_dropped(ctx, spec, "run2") is None
    assert sy.current_target(ctx, spec).count() == after


def test_later_syncs_fill_the_new_column(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ctx = jobs.warehouse_context(spark, folder, "widen")
    spec = retail.with_delivery_method(retail.ORDERS)
    up.add_column(ctx, spec, "delivery_method", "run1")
    first = sorted(map(repr, sy.current_target(ctx, spec).collect()))
    up.add_column(ctx, spec, "delivery_method", "run2")
    assert sorted(map(repr, sy.current_target(ctx, spec).collect())) == first
    assert sy.sync_table(ctx, spec, "run3").batch_rows > 0
    wide = sy.current_target(ctx, spec)
    plain = jobs.sync_orders_job(spark, folder)
    assert sorted(map(repr, wide.drop("delivery_method").collect())) == sorted(map(repr, plain.collect()))
    known = {r.order_id: r.delivery_method for r in ctx.catalog("shop_orders").collect()}
    assert all(r.delivery_method == known.get(r.order_id) for r in wide.collect())
