"""Equal texts against a plain grouping in Python and against SQL."""

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact
from tidemark.llm.queries import equal_documents

# odd rows made up for the tests: repeated rows and keys, null keys and texts, kinds of white space
ROWS = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (2, "a b "), (5, "a\r\n b"), (4, None), (6, ""), (7, " "), (8, "\n"),
        (None, "a b"), (None, "x"), (None, "x"), (9, "a b"), (9, "a b"), (1, "a b"), (10, "é" * 70_000),
        (11, "é" * 70_000), *((i, "many\v\fcopies") for i in range(20, 400))]


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.lit(b"same")])  # the second tells no texts apart
def test_same_texts_are_grouped_by_content(spark, digest):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in ROWS], "doc_id long, text string, digest int, key string")
    groups = {}
    for k, t in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(k)
    want = []
    for keys in groups.values():
        least = min((k for k in keys if k is not None), default=None)
        keys.sort(key=lambda k: (k is None, k or 0))
        want += [(k, least, len(keys), i == 0) for i, k in enumerate(keys)]
    got = exact.same_texts(docs.repartition(7), digest=digest).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert exact.same_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_equal_documents_match_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        want = con.execute(exact.SAME_TEXTS_SQL).fetchall()
    assert sorted(map(tuple, equal_documents(spark, folder).collect())) == sorted(want)
