"""Line-fact joins and audits on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import audit as au
from tidemark.operators import lines as ln

T = dt.datetime(2023, 5, 1, 10)
LINES = "order_detail_id long, order_id long, product_id long, option_id long, price double"
ORDERS = "order_id long, total_price double, discount double, vat double, added timestamp_ntz"
PRODUCTS = "id long, collection_id long"
OPTIONS = "id long, product_id long, sku string"
COSTS = "collection_id long, sku string, cost_price double"


def tables(spark):
    lines = spark.createDataFrame([
        (1, 10, 100, 1, 25.0),     # plain line
        (2, 10, 101, 1, None),     # product without a collection
        (3, 11, 100, 2, 30.0),     # two cost rows for its (collection, sku)
        (4, -1, 100, 1, 5.0),      # order that does not exist
        (5, 10, 999, 1, 5.0),      # product that does not exist
        (6, 10, 100, 9, 5.0),      # option that does not exist
        (7, 12, 102, 1, 40.0),     # sku with a trailing space: no cost row
        (8, 12, 100, 1, 60.0),     # order with zero total and a discount
    ], LINES)
    orders = spark.createDataFrame([
        (10, 100.0, 10.0, 20.0, T), (11, 60.0, 0.0, None, None), (12, 0.0, 4.0, -1.0, T),
    ], ORDERS)
    products = spark.createDataFrame([(100, 7), (101, None), (102, 7)], PRODUCTS)
    options = spark.createDataFrame([(1, 100, "S-1"), (2, 100, "S-2"), (1, 101, "S-1"),
                                     (1, 102, "S-1 ")], OPTIONS)
    costs = spark.createDataFrame([(7, "S-1", 3.0), (7, "S-2", 4.0), (7, "S-2", None),
                                   (8, "S-1", 1.0)], COSTS)
    return lines, orders, products, options, costs


def test_fact_rows(spark):
    fact = ln.enrich_lines(*tables(spark))
    got = sorted((tuple(r) for r in fact.collect()), key=lambda r: (r[0], repr(r)))
    assert got == sorted([
        (1, 10, "S-1", 7, 3.0, 25.0, 2.5, 25.0 / 120.0 * 20.0, T, None),
        (3, 11, "S-2", 7, 0.0, 30.0, 0.0, 0.0, None, None),
        (3, 11, "S-2", 7, 4.0, 30.0, 0.0, 0.0, None, None),
        (8, 12, "S-1", 7, 3.0, 60.0, None, 0.0, T, None),
    ], key=lambda r: (r[0], repr(r)))
    assert fact.columns == ln.LINE_FACT_COLUMNS


def test_unmatched_reasons_in_order(spark):
    got = dict(tuple(r) for r in ln.unmatched_lines(*tables(spark)).collect())
    assert got == {2: "no_collection", 4: "no_order", 5: "no_product", 6: "no_option",
                   7: "no_cost"}


def test_unmatched_reasons_with_repeated_options_and_nulls(spark):
    lines, orders, products, options, costs = tables(spark)
    options = options.unionByName(spark.createDataFrame(
        [(1, 102, "S-1"), (3, 100, None), (None, 100, "S-1"), (1, 101, "S-2")], OPTIONS))
    more = spark.createDataFrame([(20, 10, None, 1, 1.0), (21, 10, 100, None, 1.0), (22, 10, 100, 3, 1.0),
                                  (23, None, 100, 1, 1.0), (24, None, None, None, None)], LINES)
    got = dict(tuple(r) for r in ln.unmatched_lines(
        lines.unionByName(more), orders, products, options, costs.unionByName(costs)).collect())
    assert got == {2: "no_collection", 4: "no_order", 5: "no_product", 6: "no_option", 20: "no_product",
                   21: "no_option", 22: "no_cost", 23: "no_order", 24: "no_order"}


def test_multiplied_lines(spark):
    got = [tuple(r) for r in ln.multiplied_lines(*tables(spark)).collect()]
    assert got == [(3, 2)]


def test_invalid_discount_lines(spark):
    got = [tuple(r) for r in ln.invalid_discount_lines(*tables(spark)).collect()]
    assert got == [(8, 12, 60.0, 4.0)]


def test_discount_gap(spark):
    got = [tuple(r) for r in ln.discount_allocation_gap(*tables(spark)).collect()]
    assert got == [(10, 10.0, 2.5, 7.5)]


def test_line_joins_never_shuffle_on_the_product(spark, only_asked_broadcasts):
    plan = ln.enrich_lines(*tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan


KDDL = "k long, v string, n int"


def test_reconcile_statuses(spark):
    src = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3), (5, "e", 5)], KDDL)
    tgt = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "c", 3),
                                 (3, "old", 3), (4, "d", 4), (None, "x", 0)], KDDL)
    got = sorted(tuple(r) for r in au.reconcile(src, tgt, "k").collect())
    assert got == [(3, "stale", 1, 2), (4, "extra", 0, 1), (5, "missing", 1, 0)]


def test_reconcile_bags(spark):
    src = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2)], KDDL)
    tgt = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], KDDL)
    got = sorted(tuple(r) for r in au.reconcile(src, tgt, "k", bags=True).collect())
    assert got == [(1, "stale", 2, 1)]


def test_reconcile_tolerates_tiny_float_noise(spark):
    src = spark.createDataFrame([(1, 0.1 + 0.2), (2, 1.0)], "k long, d double")
    tgt = spark.createDataFrame([(1, 0.3), (2, 1.0 + 1e-6)], "k long, d double")
    got = [tuple(r) for r in au.reconcile(src, tgt, "k", bags=True, tolerance=1e-9).collect()]
    assert got == [(2, "stale", 1, 1)]


def test_duplicate_keys(spark):
    tgt = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", None), (1, "b", None),
                                 (2, "c", 2), (None, "x", 0), (None, "x", 0)], KDDL)
    assert [tuple(r) for r in au.duplicate_keys(tgt, "k").collect()] == [(1, 4, 2)]


def test_latest_versions_rank_null_lowest(spark):
    ddl = "k long, u timestamp_ntz, p int, v string"
    tgt = spark.createDataFrame([
        (1, None, 9, "null time"), (1, T, 1, "latest"), (2, T, 1, "low"), (2, T, 3, "high"),
        (2, T, 3, "high"), (3, None, None, "only"), (None, T, 1, "dropped")], ddl)
    got = sorted(tuple(r) for r in au.latest_versions(tgt, "k", ["u", "p"]).collect())
    assert got == [(1, T, 1, "latest"), (2, T, 3, "high"), (3, None, None, "only")]


def test_vanished_keys(spark):
    tgt = spark.createDataFrame([(1, "a", 1), (9, "z", 0), (9, "z", 0), (None, "n", 0)], KDDL)
    src = spark.createDataFrame([(1, "a", 1)], KDDL)
    assert [tuple(r) for r in au.vanished_keys(tgt, src, "k").collect()] == [(9, 2)]


def test_hot_key_split_gives_the_same_fact(spark, data_root):
    import os
    from tidemark.plans import jobs
    cat = jobs.shop_catalog(spark, os.path.join(data_root, "odd"))
    args = [cat.table(n) for n in ("order_details", "shop_orders", "products",
                                   "product_options", "product_collection")]
    plain = ln.enrich_lines(*args)
    split = ln.enrich_lines(*args, max_broadcast_rows=0)
    assert sorted(map(repr, (tuple(r) for r in split.collect()))) == sorted(
        map(repr, (tuple(r) for r in plain.collect())))


def test_split_hot_join_equals_a_plain_join(spark):
    from tidemark.operators.load import sampled_hot_keys, split_hot_join
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 60)]
                                + [(None, 0)], "k long, v long")
    small = spark.createDataFrame([(1, "one"), (1, "uno"), (5, "five"), (None, "x")],
                                  "k long, s string")
    hot = sampled_hot_keys(big, ["k"], share=0.2, fraction=1.0)
    assert [r.k for r in hot.collect()] == [1]
    got = sorted(tuple(r) for r in split_hot_join(big, small, ["k"], hot, 0).collect())
    want = sorted(tuple(r) for r in big.join(small, "k").collect())
    assert got == want and len(got) == 601


def test_reconcile_compares_copies_by_their_number(spark):
    near = 1.0 + 1e-12
    src = [(1, "a", 1.0)] * 5 + [(1, "b", 2.0)] + [(2, "a", 1.0)] * 3 + [(3, "a", 1.0)] * 2 + [(3, "a", 9.0)]
    tgt = ([(1, "a", near)] * 3 + [(1, "a", 1.0)] * 2 + [(1, "b", 2.0)] + [(2, "a", near)] * 2
           + [(3, "a", near)] + [(3, "a", 9.0)] * 2)
    schema = "k long, name string, price double"
    got = au.reconcile(spark.createDataFrame(src, schema), spark.createDataFrame(tgt, schema), "k",
                       bags=True, tolerance=1e-9)
    assert sorted(map(tuple, got.collect())) == [(2, "stale", 3, 2), (3, "stale", 3, 3)]


def test_reconcile_of_a_key_with_very_many_copies(spark):
    def copies(n, price):
        return spark.range(n).select(F.lit(1).alias("k"), F.lit(price).alias("price"))

    noisy = copies(3_000_000, 1.0 + 1e-12)
    assert au.reconcile(copies(3_000_000, 1.0), noisy, "k", bags=True, tolerance=1e-9).count() == 0
    got = au.reconcile(copies(2_999_999, 1.0).union(copies(1, 2.0)), noisy, "k", bags=True, tolerance=1e-9)
    assert [tuple(r) for r in got.collect()] == [(1, "stale", 3_000_000, 3_000_000)]


def test_reconcile_uses_a_relative_tolerance(spark):
    src = spark.createDataFrame([(1, 9.0), (2, 9.0), (3, 5.0), (3, 5.0)], "k long, v double")
    tgt = spark.createDataFrame([(1, 9.000000004), (2, 9.00000002), (3, 5.0)], "k long, v double")
    got = {r.k: r.status for r in au.reconcile(src, tgt, "k", bags=True, tolerance=1e-9).collect()}
    assert got == {2: "stale", 3: "stale"}


def test_lookups_too_large_to_broadcast_give_the_same_rows(spark, monkeypatch):
    lines, orders, *rest = tables(spark)
    plans = []
    monkeypatch.setattr(ln, "join_lookup", lambda *a, f=ln.join_lookup, **k: plans.append(f(*a, **k)) or plans[-1])
    hot = lines.unionByName(spark.range(400).selectExpr(
        "id + 100 as order_detail_id", "10L as order_id", "100L as product_id", "1L as option_id", "1.0D as price"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for args, job in [((rest[0],), ln.lines_with_products), (rest[:2], ln.lines_with_options),
                          (rest, ln.lines_with_costs), (rest, ln.multiplied_lines), (rest, ln.unmatched_lines)]:
            whole = job(hot, orders, *args).collect()
            split = job(hot, orders, *args, max_broadcast_rows=0)
            assert sorted(map(repr, split.collect())) == sorted(map(repr, whole)) and whole, job.__name__
            assert "BroadcastHashJoin" in plans[-1]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
