"""Each stage of the corpus pipeline on rows made up for the tests, odd ones included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

r = random.Random(2)
WORDS = "river stone cloud bread house light garden window silver morning".split()


def prose(n):
    return " ".join(r.choice(WORDS) + r.choice(WORDS)[:r.randint(1, 5)] for _ in range(n)) + "."


PLAIN = [prose(60) for _ in range(30)]
ITEM = prose(20)
RUDE = [" ".join(["you nastyword", *t.split()[:40], "nastyword fool"]) for t in PLAIN[:20]]  # a made-up insult
SHARED = prose(40)
TEXTS = [*PLAIN, PLAIN[3], PLAIN[4] + " End.", None, "", ITEM, f"{prose(8)} {ITEM}", f"{SHARED} {prose(70)}",
         f"{prose(70)} {SHARED}"]


@pytest.fixture(scope="module")
def folder(spark):
    from tidemark.sources import fs
    path = fs.fresh_dir(spark, "pipeline-test")
    n = len(TEXTS)
    rows = [(i, t, "en", "web", None if t is None else len(t), "clash") for i, t in enumerate(TEXTS + RUDE)]
    rows += [(2, PLAIN[2], "en", "web", None, "clash"), (None, PLAIN[5], None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, doc string") \
        .write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(n)] + [(n + i, 0, 1) for i in range(len(RUDE))] + [(None, 1, 1), (0, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_all_others_stay(spark, folder, docs):
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(str(x.doc_id) for x in kept.collect()) == sorted([*map(str, range(len(TEXTS))), "2", "None"])


def test_one_of_each_group_of_copies_stays(spark, folder, docs):
    kept = pipeline.drop_near_duplicates(spark, docs.where(f"doc_id < {len(TEXTS)} or doc_id is null"), folder)
    assert kept.columns == docs.columns
    ids = [x.doc_id for x in kept.collect()]
    assert None not in ids and sorted(ids) == [i for i in range(len(TEXTS)) if i not in (30, 31)]


def test_later_copies_of_strings_are_cut(spark, folder, docs):
    cut = pipeline.cut_repeated_strings(spark, docs.where(F.col("doc_id").between(32, len(TEXTS) - 1)), folder)
    got = {x.doc_id: x.text for x in cut.collect()}
    assert cut.columns == docs.columns and got[32] == got[33] == ""
    assert got[34] == ITEM and ITEM not in got[35] and TEXTS[35].startswith(got[35][:20])
    assert got[36] == TEXTS[36] and SHARED[1:-1] not in got[37]


def test_documents_with_benchmark_passages_go(spark, folder, docs):
    kept = pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {*range(len(TEXTS + RUDE)), None} - {34, 35}


def test_all_stages_in_turn_and_on_no_documents(spark, folder, docs):
    sequences = pipeline.run(spark, folder).collect()
    kept = {x.doc_id for x in sequences}
    assert kept >= set(range(30)) | {32, 33, 36, 37} and not kept & {30, 31, 34, *range(len(TEXTS), 99)}
    for s in {x.sequence_id for x in sequences}:
        assert sum(x.length for x in sequences if x.sequence_id == s) <= 1024
    ids = {x.doc_id: np.frombuffer(x.ids, "<u4") for x in sequences}
    assert ids[32].tolist() == [0]
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
