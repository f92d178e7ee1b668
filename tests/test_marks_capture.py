"""Marks, change capture, paging and key-range planning."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import capture as cap
from tidemark.operators import marks as mk

T = dt.datetime


def test_mark_maxima_are_independent(spark):
    df = spark.createDataFrame([(1, T(2020, 1, 1, 13)), (9, T(2020, 1, 1, 12))],
                               "k long, u timestamp_ntz")
    assert mk.read_mark(df, "k", "u") == mk.Mark(9, T(2020, 1, 1, 13))


def test_mark_of_empty_or_missing_target(spark):
    empty = spark.createDataFrame([], "k long, u timestamp_ntz")
    assert mk.read_mark(empty, "k", "u").is_empty
    assert mk.read_mark(None, "k", "u") == mk.EMPTY_MARK


def test_clock_fallback_when_no_change_time(spark):
    df = spark.createDataFrame([(1, None), (9, None)], "k long, u timestamp_ntz")
    now = T(2030, 5, 6, 7, 8, 9)
    row = mk.with_clock_fallback(mk.high_water_mark(df, "k", "u"), now).first()
    assert (row.last_id, row.last_updated) == (9, now)
    assert mk.read_mark(df, "k", "u", now=now) == mk.Mark(9, now)


def test_new_or_changed_predicate_cases(spark):
    mark = mk.Mark(10, T(2020, 1, 1, 12))
    rows = [(11, None), (5, T(2020, 1, 1, 13)), (10, T(2020, 1, 1, 12)), (5, None),
            (5, T(2020, 1, 1, 11)), (12, T(2020, 1, 1, 13))]
    df = spark.createDataFrame(rows, "k long, u timestamp_ntz")
    got = sorted(tuple(r) for r in cap.filter_new_or_changed(df, "k", "u", mark).collect())
    assert got == [(5, T(2020, 1, 1, 13)), (11, None), (12, T(2020, 1, 1, 13))]


def test_lookback_rereads_changes_at_the_mark(spark):
    mark = mk.Mark(10, T(2020, 1, 1, 12))
    df = spark.createDataFrame([(10, T(2020, 1, 1, 12)), (3, T(2020, 1, 1, 11, 30))],
                               "k long, u timestamp_ntz")
    assert cap.filter_new_or_changed(df, "k", "u", mark).count() == 0
    got = cap.filter_new_or_changed(df, "k", "u", mark, dt.timedelta(hours=1)).count()
    assert got == 2


def test_empty_mark_selects_everything(spark):
    df = spark.createDataFrame([(-5, None), (0, None)], "k long, u timestamp_ntz")
    assert cap.filter_new_or_changed(df, "k", "u", mk.EMPTY_MARK).count() == 2
    assert cap.filter_new_rows(df, "k", None).count() == 2


def test_pages_are_disjoint_and_cover_a_large_delta(spark):
    keys = random.Random(7).sample(range(10**9), 2500)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    seen, cursor = [], None
    while True:
        page = [r.k for r in cap.batch_page(df, "k", cursor, 1000).collect()]
        if not page:
            break
        assert page == sorted(page)
        seen += page
        cursor = page[-1]
    assert seen == sorted(keys)


def test_assign_pages_matches_sorted_ranks(spark):
    keys = random.Random(3).sample(range(-10**6, 10**6), 3001)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.page for r in cap.assign_pages(df, "k", 250, rows_per_bucket=400).collect()}
    expected = {k: i // 250 + 1 for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_split_delta_counts(spark):
    mark = mk.Mark(10, T(2020, 1, 1))
    rows = [(11, None), (12, T(2021, 1, 1)), (3, T(2021, 1, 1)), (3, None), (4, T(2019, 1, 1))]
    df = spark.createDataFrame(rows, "k long, u timestamp_ntz")
    r = cap.split_delta_counts(df, "k", "u", mark).first()
    assert (r.new_rows, r.changed_rows) == (2, 1)


def test_bucket_of_is_a_binary_search(spark):
    bounds = [-7, 0, 3, 10, 11, 500]
    keys = [-100, -7, -6, 0, 2, 3, 9, 10, 11, 12, 499, 500, 10**9]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(cap.bucket_of(F.col("k"), bounds)).collect()]
    assert got == [sum(1 for b in bounds if b <= k) for k in keys]
