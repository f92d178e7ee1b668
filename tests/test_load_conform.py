"""Upsert, append, anti join and schema conformance on hand-written rows."""

import pytest

from tidemark.operators import load as ld
from tidemark.operators.conform import SchemaMismatch, conform_schema

DDL = "k long, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0] is None, t[0], t[1]))


def test_append_keeps_everything(spark):
    t = spark.createDataFrame([(1, "a"), (2, "a")], DDL)
    b = spark.createDataFrame([(2, "b"), (3, "b")], DDL)
    assert rows(ld.append(t, b)) == [(1, "a"), (2, "a"), (2, "b"), (3, "b")]


def test_upsert_replaces_by_key(spark):
    t = spark.createDataFrame([(1, "a"), (2, "a")], DDL)
    b = spark.createDataFrame([(2, "b"), (3, "b")], DDL)
    assert rows(ld.upsert(t, b, "k")) == [(1, "a"), (2, "b"), (3, "b")]


def test_upsert_does_not_deduplicate_the_batch(spark):
    t = spark.createDataFrame([(1, "a"), (1, "b")], DDL)
    b = spark.createDataFrame([(1, "c"), (1, "d")], DDL)
    assert rows(ld.upsert(t, b, "k")) == [(1, "c"), (1, "d")]


def test_null_keys_never_match(spark):
    t = spark.createDataFrame([(None, "a")], DDL)
    b = spark.createDataFrame([(None, "b")], DDL)
    assert rows(ld.upsert(t, b, "k")) == [(None, "a"), (None, "b")]


def test_upsert_twice_equals_once(spark):
    t = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a")], DDL)
    b = spark.createDataFrame([(2, "b"), (3, "b")], DDL)
    once = ld.upsert(t, b, "k")
    assert rows(ld.upsert(once, b, "k")) == rows(once)


def test_upsert_without_broadcast_gives_same_rows(spark):
    t = spark.createDataFrame([(i, "a") for i in range(50)], DDL)
    b = spark.createDataFrame([(i, "b") for i in range(40, 60)], DDL)
    small = ld.upsert(t, b, "k", max_broadcast_rows=0)
    assert rows(small) == rows(ld.upsert(t, b, "k"))


def test_bounded_broadcast_only_under_the_bound(spark):
    df = spark.range(10)
    hinted = ld.bounded_broadcast(df, 100)
    plain = ld.bounded_broadcast(df, 5)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()


def test_conform_binds_by_position_and_casts(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    df = spark.createDataFrame([(1, "x"), (None, None)], "a int, b string")
    out = conform_schema(df, schema)
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(1, "x"), (None, None)]


def test_conform_rejects_wrong_width(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("id", LongType())])
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    with pytest.raises(SchemaMismatch):
        conform_schema(df, schema)


def test_conform_rejects_uncastable_values(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("id", LongType())])
    df = spark.createDataFrame([("12",), ("twelve",)], "a string")
    with pytest.raises(Exception, match="cannot be cast"):
        conform_schema(df, schema).collect()
