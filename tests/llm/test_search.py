"""Ranked search against scoring all documents, and against SQL."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidemark.llm import search
from tidemark.llm.queries import documents_for_items
from tidemark.llm.repeats import saved

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def all_scores(docs, items, k=10):
    docs = [(key, Counter(terms(t))) for key, t in docs]
    sizes = [sum(c.values()) for _, c in docs]
    n, total, df = sum(map(bool, sizes)), sum(sizes), Counter(x for _, c in docs for x in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, words in asked.items():
        found = []
        for (key, tf), size in zip(docs, sizes, strict=True):
            m = 10 + 90 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1)))
                        * (10 ** 9 * tf[x] // (1000 * tf[x] + 8 * m)) for x in words if x in tf)
            if score:
                found.append((-score, key is None, key or 0))
        for rank, (score, no_key, key) in enumerate(sorted(found)[:k]):
            yield item, rank + 1, None if no_key else key, -score


@pytest.mark.parametrize("range_bytes", [search.RANGE_BYTES, 500])
def test_search_finds_the_best_of_all_documents(spark, range_bytes):
    r = random.Random(8)
    words = ["".join(r.choices("abÉé1", k=r.randint(1, 4))) for _ in range(300)]
    # invented texts with repeats, ties, odd and very long ones
    docs = [(i, " ".join(r.choices(words[:r.choice([5, 300])], k=r.randint(1, 40)))) for i in range(300)]
    docs += [*docs[:15], *((500 + i, docs[3][1]) for i in range(30)), (None, docs[3][1]), (900, None), (901, " _ "),
             (902, " ".join(words) * 400)]
    items = [(i, " ".join(r.choices(words, k=r.randint(1, 30)))) for i in range(25)]
    items += [(3, docs[3][1]), (30, docs[3][1]), (31, None), (32, ""), (33, "unknown"), (None, "a b")]
    df = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int")
    index, n = search.build_index(df, range_bytes=range_bytes)
    got = search.search(index, n, asked, block_terms=100)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, all_scores(docs, items)))
    empty, n = search.build_index(df.limit(0))
    assert search.search(empty, n, asked).count() == search.search(index, 300, asked.limit(0)).count() == 0


def test_tasks_hold_one_range_of_the_index_at_a_time(spark, monkeypatch):
    texts = [" ".join(map(str, range(i * 200_000, (i + 1) * 200_000))) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index, n = search.build_index(docs, range_bytes=1 << 20)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    assert [(m.num_rows, m.num_row_groups) for m in files] == [(4, 4)]

    def rows_at_once(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    seen = []
    monkeypatch.setattr(search, "saved", lambda df, *a, **k: seen.append(k) or saved(df, *a, **k))
    asked = spark.createDataFrame([(1, "7 700000")], "item_id int, text string")
    assert {r.doc_id for r in search.search(index, n, asked).collect()} == {0, 3}
    sizes = saved(spark.range(4).coalesce(1).mapInArrow(rows_at_once, "n long"), "sizes", **seen[-1])
    assert [r.n for r in sizes.collect()] == [1] * 4


def test_a_tree_keeps_all_entries():
    rng = np.random.default_rng(4)
    for rows, columns, n in ((1, 1, 1), (9, 3, 20), (5000, 40, 900), (20, 7000, 900)):
        cell = np.unique(rng.integers(0, rows * columns, n))
        value = rng.integers(1, 1 << 20, len(cell))
        grid = search.Grid(search.plant(*np.divmod(cell, columns), value))
        assert grid.most[0] == value.max()
        for row in np.unique(cell // columns)[:20]:
            found, sums = grid.best(np.array([row]), np.ones(1), columns)
            own = cell // columns == row
            assert dict(zip(found, sums, strict=True)) == dict(zip(cell[own] % columns, value[own], strict=True))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_documents_for_items_match_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    with duckdb.connect() as con:
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        want = con.execute(search.RANKED_SEARCH_SQL).fetchall()
    assert sorted(map(tuple, documents_for_items(spark, folder).collect())) == sorted(want)
