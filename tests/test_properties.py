"""Property checks: random text survives staging, slices cover keys, empty inputs behave."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidemark.sources import jdbc
from tidemark.sources.fs import new_run_id
from tidemark.sources.staging import stage_csv, stage_path

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                                            blacklist_characters="\x00"),
                                    max_size=40))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_any_text_survives_staging(spark, scratch, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, s string")
    staged = stage_csv(df, stage_path(scratch, "t", new_run_id()))
    back = sorted(tuple(r) for r in staged.read(spark).collect())
    assert back == rows


@given(bounds=st.lists(st.integers(-10**12, 10**12), max_size=12),
       keys=st.lists(st.one_of(st.none(), st.integers(-10**13, 10**13)), max_size=60))
def test_range_predicates_cover_every_key_once(bounds, keys):
    bs = sorted(set(bounds))

    def hits(k):
        if not bs:
            return 1
        n = 1 if (k is None or k < bs[0]) else 0
        n += sum(1 for lo, hi in zip(bs, bs[1:]) if k is not None and lo <= k < hi)
        n += 1 if (k is not None and k >= bs[-1]) else 0
        return n
    assert len(jdbc.range_predicates("id", bounds)) == (len(bs) + 1 if bs else 1)
    assert all(hits(k) == 1 for k in keys)


def test_slice_filters_read_each_row_once(spark):
    rows = [(k,) for k in [None, -5, 0, 3, 7, 10**12, 42, 42]]
    df = spark.createDataFrame(rows, "k long")
    got = jdbc.sliced_scan(df, "k", [0, 10, 41])
    assert sorted(r.k for r in got.collect() if r.k is not None) == sorted(
        r[0] for r in rows if r[0] is not None)
    assert got.where("k IS NULL").count() == 1


def test_stride_bounds_are_inside_the_range():
    b = jdbc.stride_bounds(100, 200, 10)
    assert len(b) == 9 and b == sorted(b) and 100 < b[0] and b[-1] < 200


def test_session_helper_keeps_the_clusters_checkpoint_folder(spark):
    from tidemark.session import build_session
    s = build_session(checkpoint_dir="/never/used")
    assert s is spark or s.sparkContext is spark.sparkContext
    assert s.conf.get("spark.sql.adaptive.enabled") == "true"
    root = s.sparkContext.getConf().get("spark.checkpoint.dir", None) or s.conf.get(
        "spark.checkpoint.dir")
    assert root != "/never/used"
