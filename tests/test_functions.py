"""Column expressions on hand-written rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import columns as C


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_decode_gender_is_exact_and_case_sensitive(spark):
    df = one_col(spark, ["m", "f", "M", "F", "", " f", "male", None], "g string")
    got = [r[0] for r in df.select(C.decode_gender("g")).collect()]
    assert got == ["male", "female"] + ["unknown"] * 6


def test_payment_method_from_prefix(spark):
    codes = ["AM-1", "PP-1", "OO-1", "AY-1", "pp-1", "A", "", None, "ZZ-9", "AMX"]
    df = one_col(spark, codes, "c string")
    got = [r[0] for r in df.select(C.decode_payment_method("c")).collect()]
    assert got == ["Amazon", "PayPal", "Ogone", "Adyen", "Other", "Other", "Other", "Other",
                   "Other", "Amazon"]


def test_code_prefix_keeps_short_empty_and_null(spark):
    df = one_col(spark, ["AM-1", "A", "", None, "éü-x", " p"], "c string")
    got = [r[0] for r in df.select(C.code_prefix("c")).collect()]
    assert got == ["AM", "A", "", None, "éü", " p"]


def test_null_to_empty_and_zero(spark):
    df = spark.createDataFrame([(None, None, None), ("x", 5, -2.5)], "s string, i int, d double")
    rows = df.select(C.null_to_empty("s"), C.null_to_zero("i"), C.null_to_zero("d")).collect()
    assert [tuple(r) for r in rows] == [("", 0, 0.0), ("x", 5, -2.5)]


def test_allocate_discount_cases(spark):
    rows = [(25.0, 100.0, 10.0), (25.0, 100.0, 0.0), (25.0, 100.0, -5.0), (25.0, 100.0, None),
            (25.0, 0.0, 10.0), (25.0, None, 10.0), (None, 100.0, 10.0)]
    df = spark.createDataFrame(rows, "p double, t double, d double")
    got = [r[0] for r in df.select(C.allocate_discount("p", "t", "d")).collect()]
    assert got == [2.5, 0.0, 0.0, 0.0, None, None, 0.0]


def test_extract_vat_uses_tax_inclusive_price(spark):
    rows = [(120.0, 20.0), (120.0, 0.0), (120.0, -1.0), (120.0, None), (None, 20.0)]
    df = spark.createDataFrame(rows, "p double, v double")
    got = [r[0] for r in df.select(C.extract_vat("p", "v")).collect()]
    assert got == [20.0, 0.0, 0.0, 0.0, 0.0]


def test_timestamp_to_text_drops_fraction_without_rounding(spark):
    ts = [dt.datetime(2024, 2, 29, 23, 59, 59, 999999), dt.datetime(2020, 1, 1, 0, 0, 0), None]
    df = one_col(spark, ts, "t timestamp_ntz")
    got = [r[0] for r in df.select(C.timestamp_to_text("t")).collect()]
    assert got == ["2024-02-29 23:59:59", "2020-01-01 00:00:00", ""]


def test_empty_time_is_typed_null(spark):
    df = spark.range(2).select(C.empty_time().alias("u"))
    assert df.schema["u"].dataType.simpleString() == "timestamp_ntz"
    assert [r[0] for r in df.collect()] == [None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("AM-1", 1.0, 2.0, 3.0)], "c string, p double, t double, d double")
    out = df.select(C.decode_payment_method("c"), C.allocate_discount("p", "t", "d"),
                    C.extract_vat("p", "d"), F.col("c"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_text_form_ignores_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York local time; a zone-free value keeps it
    ts = [dt.datetime(2024, 3, 10, 2, 30, 15, 5), dt.datetime(2024, 11, 3, 1, 30)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ts, "t timestamp_ntz")
        got = [r[0] for r in df.select(C.timestamp_to_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:15", "2024-11-03 01:30:00"]
