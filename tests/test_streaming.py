"""Stream upserts and appends across restarts."""

import datetime as dt

from tidemark.operators import lines as ln
from tidemark.plans import retail
from tidemark.plans import sync as sy
from tidemark.sources.catalog import MappingCatalog
from tidemark.sources.store import TableStore
from tidemark.streaming import sinks

USERS = ("user_id long, gender string, partnership string, last_login timestamp_ntz, "
         "created timestamp_ntz, last_updated timestamp_ntz")
T = dt.datetime(2024, 1, 1)


def write_batch(spark, rows, ddl, folder):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)


def users_ctx(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    return sy.SyncContext(spark, MappingCatalog({}), store, f"{scratch}/stage", now=T)


def test_stream_upsert_applies_each_batch_once_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    ctx = users_ctx(spark, scratch)
    schema = spark.createDataFrame([], USERS).schema
    write_batch(spark, [(1, "m", None, None, T, T), (2, "f", None, None, T, T)], USERS, src)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        sinks.upsert_stream(stream, ctx, retail.USERS, f"{scratch}/cp", "users").awaitTermination()

    run()
    # a later version of user 2 and a new user arrive after a restart
    write_batch(spark, [(2, "x", "p", None, T, T + dt.timedelta(days=1)),
                        (3, None, None, None, None, None)], USERS, src)
    run()
    run()
    got = sorted(tuple(r) for r in sy.current_target(ctx, retail.USERS).collect())
    assert got == [(1, "male", None, None, T, T),
                   (2, "unknown", "p", None, T, T + dt.timedelta(days=1)),
                   (3, "unknown", None, None, None, None)]
    assert len(ctx.store.versions("users")) == 2


def test_replayed_micro_batch_is_skipped(spark, scratch):
    ctx = users_ctx(spark, scratch)
    batch = spark.createDataFrame([(1, "m", None, None, T, T)], USERS)
    sinks.upsert_micro_batch(ctx, retail.USERS, "s", batch, 0)
    sinks.upsert_micro_batch(ctx, retail.USERS, "s", batch, 0)
    assert sy.current_target(ctx, retail.USERS).count() == 1
    assert len(ctx.store.versions("users")) == 1


def test_stream_append_of_enriched_lines_is_exactly_once(spark, scratch):
    lines_ddl = "order_detail_id long, order_id long, product_id long, option_id long, price double"
    orders = spark.createDataFrame([(10, 100.0, 10.0, 20.0, T)],
                                   "order_id long, total_price double, discount double, "
                                   "vat double, added timestamp_ntz")
    products = spark.createDataFrame([(100, 7)], "id long, collection_id long")
    options = spark.createDataFrame([(1, 100, "S-1")], "id long, product_id long, sku string")
    costs = spark.createDataFrame([(7, "S-1", 3.0)], "collection_id long, sku string, cost_price double")
    src, target, cp = f"{scratch}/lines", f"{scratch}/fact", f"{scratch}/cp"
    schema = spark.createDataFrame([], lines_ddl).schema

    def enrich(df):
        return ln.enrich_lines(df, orders, products, options, costs)

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        sinks.append_stream(stream, enrich, target, cp).awaitTermination()

    write_batch(spark, [(1, 10, 100, 1, 25.0), (2, 99, 100, 1, 1.0)], lines_ddl, src)
    run()
    write_batch(spark, [(3, 10, 100, 1, None)], lines_ddl, src)
    run()
    run()
    got = sorted(r.order_detail_id for r in spark.read.parquet(target).collect())
    assert got == [1, 3]


def test_latest_version_of_a_key_in_one_micro_batch_wins(spark):
    batch = spark.createDataFrame(
        [(1, "2024-01-01", "old"), (1, "2024-02-01", "new"), (None, None, "a"), (None, None, "b")],
        "k long, changed string, v string")
    spec = type("Spec", (), {"source_key": "k", "source_change": "changed"})
    got = sinks.latest_of_batch(spec, batch).collect()
    assert sorted((r.k or 0, r.v) for r in got) == [(0, "a"), (0, "b"), (1, "new")]


def test_a_new_checkpoint_is_another_stream(spark, scratch):
    first = sinks.checkpoint_id(spark, f"{scratch}/one")
    assert first == sinks.checkpoint_id(spark, f"{scratch}/one")
    assert first != sinks.checkpoint_id(spark, f"{scratch}/two")
