"""Groups of linked items, with groups that hold many of all rows."""

import random

import pytest

from tidemark.llm import linking
from tidemark.llm.repeats import settings


@pytest.fixture(params=[1, 1000])
def large_group(request, monkeypatch):
    monkeypatch.setattr(linking, "LARGE_GROUP", request.param)
    monkeypatch.setattr(linking, "MOST_LARGE_GROUPS", 3)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joining_groups_equals_a_plain_join(spark, large_group, how):
    keys = [1] * 50 + [2] * 20 + [3] * 20 + [4] * 9 + [5, None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, node long")
    known = spark.createDataFrame([(k, keys.count(k), f"group {k}") for k in (1, 2, 3, 4, 6)],
                                  "node long, size long, name string")
    got = linking.join_groups(rows, known, "node", how).select("row", "node", "name").collect()
    names = {k: f"group {k}" for k in (1, 2, 3, 4)}
    expected = [(i, k, names.get(k)) for i, k in enumerate(keys) if how == "left" or k in names]
    assert sorted(map(tuple, got)) == expected


def test_components_of_stars_chains_and_cycles(spark, large_group):
    r = random.Random(4)
    edges = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1060)]
    edges += [(2000 + i, 2000 + (i + 1) % 7) for i in range(7)] + [(5, 5), (3001, 3000), (3001, 3000)]
    edges += [(r.randrange(4000, 4200), r.randrange(4000, 4200)) for _ in range(150)]
    name = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    r.shuffle(edges)
    got = linking.components(spark.createDataFrame(edges, "node long, neighbour long")).collect()
    assert len(got) == len(name) and dict(map(tuple, got)) == name


def test_no_edges_make_no_components(spark):
    assert linking.components(spark.createDataFrame([], "node long, neighbour long")).count() == 0


def test_rounds_on_a_small_graph_store_few_files(spark, monkeypatch):
    files = []

    def counted(df, freeze=linking.freeze):
        out = freeze(df)
        files.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(linking, "freeze", counted)
    cores = spark.sparkContext.defaultParallelism
    wanted = {"spark.sql.shuffle.partitions": 5 * cores, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, wanted):
        chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "node long, neighbour long")
        found = linking.components(chain).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)]
    assert len(files) > 3 and max(files[1:]) <= cores
