"""Physical plans: pushed filters, pruned columns, no Python in the hot path."""

import os

from tidemark.operators import capture as cap
from tidemark.operators import marks as mk
from tidemark.plans import jobs, retail
from tidemark.plans import sync as sy


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_predicate_reaches_the_parquet_scan(spark, data_root):
    cat = jobs.shop_catalog(spark, os.path.join(data_root, "sf0.001"))
    mark = mk.Mark(123, __import__("datetime").datetime(2024, 1, 1))
    delta = cap.filter_new_or_changed(cat.table("shop_orders"), "order_id", "updated_at", mark)
    text = plan_text(retail.transform_orders(delta))
    assert "PushedFilters" in text and "order_id" in text.split("PushedFilters")[1][:400]
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_mark_reads_only_two_columns(spark, data_root):
    cat = jobs.shop_catalog(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(mk.high_water_mark(cat.table("dw_orders"), "order_id", "updated"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<order_id:bigint,updated:timestamp_ntz>")


def test_enriched_lines_broadcast_the_product_lookup(spark, data_root, only_asked_broadcasts):
    cat = jobs.shop_catalog(spark, os.path.join(data_root, "sf0.001"))
    fact = retail.transform_order_details(cat.table("order_details"), cat.table)
    text = plan_text(fact)
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_upsert_broadcasts_bounded_batch_keys(spark, data_root, scratch, only_asked_broadcasts):
    ctx = jobs.warehouse_context(spark, os.path.join(data_root, "sf0.001"), "plan")
    spec = retail.ORDERS
    target = sy.current_target(ctx, spec)
    mark = sy.target_mark(ctx, spec, target)
    staged = sy.stage_batch(ctx, spec, sy.build_batch(ctx, spec, sy.capture(ctx, spec, mark)), "p")
    from tidemark.operators.load import upsert
    new = upsert(target, staged.read(spark), "order_id", batch_rows=staged.rows)
    text = plan_text(new)
    assert "LeftAnti" in text and "Broadcast" in text
