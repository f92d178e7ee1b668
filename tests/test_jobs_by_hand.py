"""Jobs over one small shop; what each must return is written out by hand."""

import datetime as dt

import pytest

from tidemark.plans import jobs
from tidemark.sources import fs

ORDER = ("user_id long, total_price double, discountcode string, delivery_method string, delivery_price double, "
         "VendorTxCode string, order_progress_id int, added timestamp_ntz, updated_at timestamp_ntz, discount double, "
         "vat double, vat_value double")
USER = "user_id long, gender string, partnership string, last_login timestamp_ntz, created timestamp_ntz, " \
       "last_updated timestamp_ntz"


def day(month, number):
    return dt.datetime(2024, month, number)


JAN1, JAN5, JAN6, JAN10, FEB5 = day(1, 1), day(1, 5), day(1, 6), day(1, 10), day(2, 5)
NOTHING = (None,) * 12

SHOP = {
    "shop_users": (USER, [(5, "m", None, None, None, None), (6, None, None, None, None, None)]),
    "shop_orders": (f"order_id long, {ORDER}", [
        (1, 5, 100.0, "X", "post", 3.0, "PP-1", 1, JAN10, JAN10, 10.0, 20.0, 1.0),
        (2, *NOTHING),
        (3, 6, 30.0, None, None, 0.0, "am-3", 2, FEB5, FEB5, 0.0, None, None)]),
    "shop_order_changes": (f"change_id long, committed_at timestamp_ntz, deleted boolean, order_id long, {ORDER}", [
        (1, day(3, 1), False, 1, 5, 90.0, "X", "post", 3.0, "PP-1", 2, JAN10, day(3, 1), 10.0, 20.0, 1.0),
        (2, day(3, 2), True, 1, *NOTHING),
        (3, day(3, 3), False, 2, *NOTHING),
        (4, day(3, 4), False, 3, 6, 31.0, None, None, 0.0, "AM-3", 3, FEB5, JAN1, 0.0, None, None),
        (5, day(3, 5), False, 9, *NOTHING),
        (6, day(3, 6), True, 8, *NOTHING)]),
    "order_details": ("order_detail_id long, order_id long, product_id long, option_id long, price double", [
        (11, 1, 100, 1, 25.0), (12, 3, 100, 1, None), (13, 77, 100, 1, 5.0), (14, None, None, None, 1.0)]),
    "products": ("id long, collection_id long", [(100, 7), (101, None)]),
    "product_options": ("id long, product_id long, sku string", [(1, 100, "S-1"), (2, 100, "S-2")]),
    "product_collection": ("collection_id long, sku string, cost_price double", [(7, "S-1", 4.0), (8, "S-1", 9.0)]),
    "collections": ("id long, name string, created_at timestamp_ntz, updated_at timestamp_ntz", [
        (7, " New ", JAN1, JAN6), (8, None, None, None), (3, "a", None, JAN5), (4, "b", JAN1, None)]),
    "dw_users": (USER, [(5, "male", None, None, None, None), *[(66, "male", None, None, None, None)] * 2]),
    "dw_orders": ("order_id long, user_id long, checkout_id string, total_price double, discountcode string, "
                  "delivery_price double, order_progress_id int, payment_method string, created timestamp_ntz, "
                  "updated timestamp_ntz", [
                      *[(1, 5, "PP-1", 90.0, "X", 3.0, 1, "PayPal", JAN10, JAN10)] * 2,
                      (-1, 5, "", 7.0, None, 0.0, 1, "Other", day(3, 31), None),
                      (None, 0, "", 7.0, None, 0.0, 1, "Other", JAN1, None)]),
    "dw_order_details": ("order_detail_id long, order_id long, sku string, collection_id long, cost_price double, "
                         "price double, discount double, vat_value double, created timestamp_ntz, "
                         "updated timestamp_ntz", [
                             *[(11, 1, "S", 7, 4.0, 25.0, 2.5, None, JAN10, None)] * 2,
                             (10, 1, "S", 7, 1.0, 10.0, None, 2.0, day(1, 31), None),
                             (9, 1, "S", None, 1.0, 2.0, 3.0, 4.0, None, None),
                             (8, 1, "S", 7, 1.0, 1.0, 0.0, 0.0, JAN10, None),
                             (8, 1, "S", 7, 1.0, 2.0, 0.0, 0.0, JAN10, None),
                             (None, 1, "S", 7, 1.0, 1.0, 0.0, 0.0, JAN10, None)]),
    "dw_collections": ("collection_id long, collection_name string, created timestamp_ntz, updated timestamp_ntz",
                       [(7, "old", JAN1, JAN5)]),
    "staged_files": ("file_id long, table_name string, run_id string, file_name string, size_bytes long, "
                     "written_at timestamp_ntz", [
                         (1, "orders", "r1", "a", 10, JAN1), (2, "orders", "r1", "b", 5, JAN5),
                         (3, "orders", "r2", "a", 1, JAN1), (4, "orders", "r2", "b", 1, JAN6),
                         (5, "users", "r1", "a", 1, JAN1), (6, "Orders", "r1", "a", 1, JAN1)]),
    "target_versions": ("version_id long, table_name string, run_id string, published_at timestamp_ntz",
                        [(1, "orders", "r2", JAN6), (2, "orders", "r0", JAN5)]),
}
UNKNOWN = (0, "", 0.0, None, 0.0, 0, "Other", None, None)  # an order of which only the key is known
ORDER_3 = (6, "AM-3", 31.0, None, 0.0, 3, "Amazon", FEB5, JAN1)

EXPECTED = {
    jobs.join_lines_orders_job: [
        (11, 1, 100, 1, 25.0, 100.0, 10.0, 20.0, JAN10), (12, 3, 100, 1, None, 30.0, 0.0, None, FEB5)],
    jobs.order_lines_unmatched_job: [(13, "no_order"), (14, "no_order")],
    jobs.sync_order_details_job: [
        *SHOP["dw_order_details"][1], (12, 3, "S-1", 7, 4.0, 0.0, 0.0, 0.0, FEB5, None)],
    jobs.project_rename_job: [
        (7, " New ", JAN1, JAN6), (8, None, None, None), (3, "a", None, JAN5), (4, "b", JAN1, None)],
    jobs.filter_new_rows_job: [(12, 3, 100, 1, None), (13, 77, 100, 1, 5.0), (14, None, None, None, 1.0)],
    jobs.bulk_append_job: [
        *SHOP["dw_orders"][1], (2, *UNKNOWN), (3, 6, "am-3", 30.0, None, 0.0, 2, "Other", FEB5, FEB5)],
    jobs.custom_table_sync_job: [(100, 7), (101, 0)],
    jobs.sync_collections_job: [(7, " New ", JAN1, JAN6), (8, None, None, None)],
    jobs.apply_order_changes_job: [(2, *UNKNOWN), (3, *ORDER_3), (9, *UNKNOWN)],
    jobs.order_history_job: [
        (1, None, 5, "PP-1", 100.0, "X", 3.0, 1, "PayPal", JAN10, JAN10, None, day(3, 1)),
        (1, 1, 5, "PP-1", 90.0, "X", 3.0, 2, "PayPal", JAN10, day(3, 1), day(3, 1), day(3, 2)),
        (2, None, *UNKNOWN, None, day(3, 3)), (2, 3, *UNKNOWN, day(3, 3), None),
        (3, None, 6, "am-3", 30.0, None, 0.0, 2, "Other", FEB5, FEB5, None, day(3, 4)),
        (3, 4, *ORDER_3, day(3, 4), None), (9, 5, *UNKNOWN, day(3, 5), None)],
    jobs.missed_order_changes_job: [
        (1, "deleted", None, day(3, 2)), (2, "no_time", None, day(3, 3)), (3, "old_time", JAN1, day(3, 4))],
    jobs.propagate_deletes_job: [
        ("users", 1, 2, 1), ("orders", 1, 1, 3), ("order_details", 3, 4, 3), ("collections", 0, 0, 1)],
    jobs.stage_retention_job: [("orders", "r1", 2, 15, JAN5)],
    jobs.collection_sales_job: [
        (7, dt.date(2024, 1, 1), 2, 35.0, 2.5, 2.0, 5.0), (None, None, 1, 2.0, 3.0, 4.0, 1.0)],
    jobs.customer_cohorts_job: [(dt.date(2024, 1, 1), 0, 1), (dt.date(2024, 1, 1), 2, 1)],
}


@pytest.fixture(scope="module")
def shop(spark):
    folder = fs.fresh_dir(spark, "shop")
    for name, (schema, rows) in SHOP.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, shop, job):
    assert sorted(map(repr, map(tuple, job(spark, shop).collect()))) == sorted(map(repr, EXPECTED[job]))
