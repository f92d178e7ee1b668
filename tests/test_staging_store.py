"""CSV staging round trips and the all-or-nothing target store."""

import datetime as dt
import os

import pytest

from tidemark.sources import fs
from tidemark.sources.staging import StagingError, read_staged, stage_csv, stage_path
from tidemark.sources.store import TableStore

DDL = "k long, s string, d double, t timestamp_ntz"

# Awkward values a staged file must carry unchanged; made up for the test.
AWKWARD = [
    (1, None, None, None),
    (2, "", 0.0, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (3, " a ", -0.5, dt.datetime(1999, 12, 31, 23, 59, 59, 999999)),
    (4, 'x,"y"\nsecond line', 1e300, dt.datetime(2020, 2, 29)),
    (5, "b\\", float("inf"), None),
    (6, "Grüße 東京 \t tab", 1.0 / 3.0, None),
    (7, "\\N", 123456789.123456789, None),
    (8, "\r\nwindows", -1e-300, None),
    (9, "lone\rreturn", float("nan"), None),
    (10, '"', -0.0, None),
]


def test_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, DDL)
    staged = stage_csv(df, stage_path(scratch, "t", "run1"), key="k")
    assert (staged.rows, staged.min_key, staged.max_key) == (10, 1, 10)
    back = sorted((tuple(r) for r in staged.read(spark).collect()), key=lambda r: r[0])
    assert [repr(r) for r in back] == [repr(r) for r in AWKWARD]


def test_existing_run_folder_is_an_error(spark, scratch):
    df = spark.createDataFrame(AWKWARD[:1], DDL)
    path = stage_path(scratch, "t", "run1")
    stage_csv(df, path)
    with pytest.raises(StagingError):
        stage_csv(df, path)


def test_null_token_collision_is_refused_and_cleaned(spark, scratch):
    df = spark.createDataFrame(AWKWARD, DDL)
    path = stage_path(scratch, "t", "run2")
    with pytest.raises(StagingError, match="null token"):
        stage_csv(df, path, null_token="\\N")
    assert not fs.exists(spark, path)


def test_custom_null_token_round_trip(spark, scratch):
    df = spark.createDataFrame([r for r in AWKWARD if r[1] != "\\N"], DDL)
    staged = stage_csv(df, stage_path(scratch, "t", "run3"), null_token="\\N")
    back = sorted((tuple(r) for r in staged.read(spark).collect()), key=lambda r: r[0])
    assert [repr(r) for r in back] == [repr(r) for r in AWKWARD if r[1] != "\\N"]


def test_malformed_staged_line_fails(spark, scratch):
    path = stage_path(scratch, "t", "bad")
    spark.createDataFrame([("1,x,notanumber,",)], "v string").write.text(path)
    with pytest.raises(Exception):
        read_staged(spark, path, spark.createDataFrame([], DDL).schema).collect()


def test_store_reads_newest_committed_version(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    store.publish("t", spark.createDataFrame([(1, "a")], "k long, v string"), "r1")
    store.publish("t", spark.createDataFrame([(2, "b")], "k long, v string"), "r2")
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]
    assert store.committed_by("t", "r1").number == 1


def test_failed_publish_leaves_previous_version_whole(spark, scratch):
    from pyspark.sql import functions as F
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1, "a")], "k long, v string"), "r1")
    bad = spark.range(100).select(
        F.col("id").alias("k"),
        F.when(F.col("id") == 77, F.raise_error(F.lit("boom"))).otherwise("x").alias("v"))
    with pytest.raises(Exception):
        store.publish("t", bad, "r2")
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    store.publish("t", spark.createDataFrame([(3, "c")], "k long, v string"), "r3")
    assert [tuple(r) for r in store.read("t").collect()] == [(3, "c")]


def test_existing_table_backs_a_missing_target(spark, scratch):
    base = spark.createDataFrame([(9, "z")], "k long, v string")
    store = TableStore(spark, scratch, {"t": base})
    assert [tuple(r) for r in store.read("t").collect()] == [(9, "z")]


def test_appends_stack_on_the_snapshot(spark, scratch):
    base = spark.createDataFrame([(9, "z")], "k long, v string")
    store = TableStore(spark, scratch, {"t": base})
    store.append("t", spark.createDataFrame([(1, "a")], "k long, v string"), "r1")
    store.append("t", spark.createDataFrame([(2, "b")], "k long, v string"), "r2")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b"), (9, "z")]
    assert store.appends_since_snapshot("t") == 2
    store.publish("t", spark.createDataFrame([(5, "s")], "k long, v string"), "r3")
    store.append("t", spark.createDataFrame([(6, "t")], "k long, v string"), "r4")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(5, "s"), (6, "t")]
    store.compact("t", "r5")
    assert store.appends_since_snapshot("t") == 0
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(5, "s"), (6, "t")]


def test_failed_append_is_invisible(spark, scratch):
    from pyspark.sql import functions as F
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1, "a")], "k long, v string"), "r1")
    bad = spark.range(50).select(
        F.col("id").alias("k"),
        F.when(F.col("id") == 33, F.raise_error(F.lit("boom"))).otherwise("x").alias("v"))
    with pytest.raises(Exception):
        store.append("t", bad, "r2")
    store.append("t", spark.createDataFrame([(2, "b")], "k long, v string"), "r3")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_batch_without_line_breaks_reads_back_splittable(spark, scratch):
    rows = [r for r in AWKWARD if r[1] is None or ("\n" not in r[1] and "\r" not in r[1])]
    staged = stage_csv(spark.createDataFrame(rows, DDL), stage_path(scratch, "t", "flat"))
    assert staged.multiline is False
    back = sorted((tuple(r) for r in staged.read(spark).collect()), key=lambda r: r[0])
    assert [repr(r) for r in back] == [repr(r) for r in rows]
    with_breaks = stage_csv(spark.createDataFrame(AWKWARD, DDL), stage_path(scratch, "t", "multi"))
    assert with_breaks.multiline is True


def test_superseded_entries_are_listed_not_removed(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1, "a")], "k long, v string"), "r1")
    store.append("t", spark.createDataFrame([(2, "b")], "k long, v string"), "r2")
    store.publish("t", spark.createDataFrame([(3, "c")], "k long, v string"), "r3")
    assert [v.run_id for v in store.superseded("t")] == ["r1", "r2"]
    assert len(store.versions("t")) == 3


def test_maxima_use_recorded_stats_and_scan_the_rest(spark, scratch):
    import datetime as dt
    from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType
    from tidemark.sources import fs as tfs
    schema = StructType([StructField("k", LongType()), StructField("u", TimestampNTZType())])
    t1, t2 = dt.datetime(2024, 1, 1, 0, 0, 0, 5), dt.datetime(2025, 1, 1)
    base = spark.createDataFrame([(4, t1), (None, None)], schema)
    store = TableStore(spark, scratch, {"t": base})
    assert store.maxima("x", ["k"], schema) is None
    assert store.maxima("t", ["k", "u"], schema) == (2, {"k": 4, "u": t1})
    a = store.append("t", spark.createDataFrame([(9, None)], schema), "r1")
    store.write_stats(a, 1, {"k": 9, "u": None})
    # an entry without stats is scanned; a broken stats file counts as missing
    store.append("t", spark.createDataFrame([(7, t2)], schema), "r2")
    b = store.append("t", spark.createDataFrame([(8, None)], schema), "r3")
    tfs.write_text(spark, f"{b.path}/_stats.json", "{not json")
    assert store.maxima("t", ["k", "u"], schema) == (5, {"k": 9, "u": t2})
    snap = store.publish("t", spark.createDataFrame([(1, t1)], schema), "r4")
    store.write_stats(snap, 1, {"k": 1, "u": t1})
    assert store.maxima("t", ["k", "u"], schema) == (1, {"k": 1, "u": t1})


def test_compact_adopts_an_existing_table_with_stats(spark, scratch):
    base = spark.createDataFrame([(4, "a"), (2, "b")], "k long, v string")
    store = TableStore(spark, scratch, {"t": base})
    store.append("t", spark.createDataFrame([(9, "c")], "k long, v string"), "r1")
    v = store.compact("t", "adopt", stats_columns=["k"])
    assert store.entry_stats(v) == {"rows": 3, "max": {"k": 9}}
    assert store.maxima("t", ["k"]) == (3, {"k": 9})


def test_listing_a_long_history_takes_no_more_calls(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    client = spark.sparkContext._gateway._gateway_client
    calls, counts = [], []
    monkeypatch.setattr(client, "send_command", lambda *a, f=client.send_command, **k: calls.append(a) or f(*a, **k))
    for name, entries in (("short", 3), ("long", 300)):
        for i in range(entries):
            os.makedirs(f"{scratch}/{name}/a{i + 1:08d}-run")
        calls.clear()
        assert [v.number for v in store._entries(name)] == list(range(1, entries + 1))
        counts.append(sum(not a[0].startswith("m\n") for a in calls))  # without the release of old objects
    assert counts[0] == counts[1]
