"""Jobs whose result no single SQL statement states, checked by brute force on real tables."""

import datetime as dt
import math
import os
from collections import Counter
from importlib import resources

import pytest

from tests.helpers import duck
from tidemark.plans import jobs

NOW = dt.datetime(2031, 3, 4, 5, 6, 7)
SQL = resources.files("tidemark.plans").joinpath("sql")
DATASETS = ["sf0.001", "odd"]


def sql_rows(data_dir, name):
    return duck(data_dir, SQL.joinpath(f"{name}.sql").read_text())[1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_fallback_and_all_marks_with_a_fixed_clock(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    row = jobs.high_water_mark_fallback_job(spark, d, now=NOW).first()
    last_id, last_upd = duck(d, "SELECT max(order_detail_id), max(updated) FROM dw_order_details")[1][0]
    assert (row.last_id, row.last_updated) == (last_id, last_upd or NOW)
    got = {r.table_name: (r.last_id, r.last_updated)
           for r in jobs.mark_all_targets_job(spark, d, now=NOW).collect()}
    expected = {}
    for name, table, key, change in [("users", "dw_users", "user_id", "last_updated"),
                                     ("orders", "dw_orders", "order_id", "updated"),
                                     ("order_details", "dw_order_details", "order_detail_id", "updated"),
                                     ("collections", "dw_collections", "collection_id", "updated")]:
        k, t = duck(d, f"SELECT max({key}), max({change}) FROM {table}")[1][0]
        expected[name] = (k, t or NOW)
    assert got == expected


def _orders_transform(r):
    code = r[6]
    pm = {"AM": "Amazon", "PP": "PayPal", "OO": "Ogone", "AY": "Adyen"}.get(
        None if code is None else code[:2], "Other")
    return (r[0], r[1] if r[1] is not None else 0, code if code is not None else "",
            r[2] if r[2] is not None else 0.0, r[3], r[5] if r[5] is not None else 0.0,
            r[7] if r[7] is not None else 0, pm, r[8], r[9])


def brute_force_catch_up(src, target, page_size, now):
    while True:
        keys = [t[0] for t in target if t[0] is not None]
        last_id = max(keys)
        times = [t[9] for t in target if t[9] is not None]
        last_updated = max(times) if times else now
        delta = [r for r in src if r[0] > last_id or (r[9] is not None and r[9] > last_updated)]
        page = sorted(delta, key=lambda r: r[0])[:page_size]
        if not page:
            return target
        ks = {r[0] for r in page}
        target = [t for t in target if t[0] not in ks] + [_orders_transform(r) for r in page]


def _key(r):
    return tuple((v is None, repr(v)) for v in r)


def test_catch_up_paged_sync_matches_the_round_rule(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    src = duck(d, "SELECT * FROM shop_orders")[1]
    target = duck(d, "SELECT * FROM dw_orders")[1]
    got = sorted((tuple(r) for r in jobs.catch_up_paged_sync_job(spark, d, page_size=100).collect()),
                 key=_key)
    expected = sorted(brute_force_catch_up(src, target, 100, None), key=_key)
    assert len(got) == len(expected)
    assert [repr(r) for r in got] == [repr(r) for r in expected]


def _bag(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_key_range_bounds_slices_are_balanced(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    bounds = sorted(tuple(r) for r in jobs.key_range_bounds_job(spark, d).collect())
    keys = [r[0] for r in duck(d, "SELECT order_id FROM shop_orders")[1]]
    assert [b[0] for b in bounds] == list(range(1, 11))
    for _, lo, hi in bounds:
        n = sum(1 for k in keys if (lo is None or k >= lo) and (hi is None or k < hi))
        assert 0.9 * len(keys) / 10 <= n <= 1.1 * len(keys) / 10


def test_jdbc_style_slices_read_every_row_once(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = jobs.jdbc_partitioned_scan_job(spark, d, lower=10**10, upper=10**10 + 10, slices=4)
    assert sorted(r.order_id for r in got.collect()) == sorted(
        r[0] for r in duck(d, "SELECT order_id FROM shop_orders")[1])


def test_paged_sync_pages_are_ordered_disjoint_and_full(spark, data_root):
    from tidemark.plans import retail
    from tidemark.plans import sync as sy
    from tidemark.sources import fs
    d = os.path.join(data_root, "odd")
    ctx = jobs.warehouse_context(spark, d, "pages")
    res = sy.sync_table_paged(ctx, retail.ORDERS, "run1", page_size=37)
    pages = {}
    for r in res.staged[0].read(spark).select("page", "order_id").collect():
        pages.setdefault(r.page, []).append(r.order_id)
    assert sorted(pages) == list(range(1, -(-res.batch_rows // 37) + 1))
    previous_max = None
    for page in sorted(pages):
        keys = sorted(pages[page])
        assert len(keys) == (37 if page < len(pages) else res.batch_rows - 37 * (page - 1))
        assert previous_max is None or keys[0] > previous_max
        previous_max = keys[-1]
    # the files follow the tasks that wrote them, not the pages
    assert not fs.list_dirs(spark, res.staged[0].path)
    assert len(res.staged[0].read(spark).inputFiles()) <= 8 < len(pages)


def test_slices_are_balanced_despite_an_extreme_key(spark):
    from tidemark.sources import jdbc
    rows = spark.range(0, 100_000, 7).unionByName(spark.createDataFrame([(10 ** 15,), (-5,), (None,)], "id long"))
    got = jdbc.balanced_scan(rows, "id", 10)
    bounds = [r.lower_id for r in jdbc.key_range_bounds(rows, "id", 10).collect()[1:]]
    sizes = [rows.where(f).count() for f in jdbc.slice_filters("id", bounds)]
    assert len(sizes) == 10 and max(sizes) < 1.1 * min(sizes)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))
    assert jdbc.balanced_scan(rows.limit(0), "id").count() == 0

