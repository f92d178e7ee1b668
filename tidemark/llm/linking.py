"""Link similar items that share a hash bucket, and find the groups they form.

Buckets can be of any size. One that a task could not hold is cut into blocks, and each
pair of blocks is a group of its own. No pairs leave a group: for each member it gives
the number of its links and one neighbour to which chains of links lead, so the output
grows with the members and not with their pairs, and no link is lost. Where a bucket, a
component or a set of copies holds many of all rows, its rows are not joined in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.fs import freeze

BLOCK_ITEMS = 1024
LARGE_GROUP = 1000
MOST_LARGE_GROUPS = 1000
PART_EDGES = 100_000  # edges that a file of a stored graph holds at least, if there are more files than cores


def join_groups(rows: DataFrame, known: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join rows with what is known of their group, without gathering a large group in one task.

    ``known`` has one row for each group, with its number of rows in ``size``. The largest
    of them, ``MOST_LARGE_GROUPS`` at most, are sent to every task, and their rows stay where
    they are; the others are shuffled. ``how`` is ``inner`` or ``left``; null keys match nothing.
    """
    on = [on] if isinstance(on, str) else on
    large = F.broadcast(known.where(F.col("size") > LARGE_GROUP)
                        .orderBy(F.desc("size"), *on).limit(MOST_LARGE_GROUPS))
    keyed = rows.dropna(subset=on)
    joined = keyed.join(large, on).unionByName(keyed.join(large, on, "left_anti").join(known, on, how))
    if how == "left":
        without = reduce(Column.__or__, [F.col(c).isNull() for c in on])
        joined = joined.unionByName(rows.where(without), allowMissingColumns=True)
    return joined.drop("size")


def shared_buckets(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Where items have to be compared, from their ``node`` and ``keys`` (a bucket for each table).

    Gives ``node``, ``group``, ``table``, and ``side``: 0 for members that are compared with
    each other, 1 and 2 for those compared across. Buckets of one item are left out, and of
    buckets with the same members in several tables only the first is used.
    """
    members = items.select("node", F.posexplode("keys").alias("table", "key"))
    buckets = (members.groupBy("table", "key")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"),
                    F.min("node").alias("least"))
               .where("n > 1")
               .groupBy("n", "mix", "least")
               .agg(F.min(F.struct("table", "key")).alias("first"))
               .select("first.*", "n", F.col("n").alias("size")))
    blocks = F.ceil(F.col("n") / block_items).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (join_groups(members, buckets, ["table", "key"])
            .withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", other)
            .select("node", "table",
                    F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other"))
                    .alias("group"),
                    F.when(F.expr("own = other"), 0).when(F.expr("own < other"), 1).otherwise(2)
                    .alias("side")))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by their ``group`` column into one table for each group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and start == 0 and waiting[-1]["group"][-1].as_py() != group[0]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            elif start > 0:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _least_neighbours(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that chains of links lead to."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def links(candidates: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the members of each group; returns ``node``, ``links`` and ``neighbour``.

    ``candidates`` has the columns of ``shared_buckets``, the items' ``keys`` and ``copies``,
    and what ``alike`` needs to tell for a group which members are similar. ``links`` counts
    the copies behind the similar items. A pair is counted only in the first table where
    it shares a bucket. A node has a row for each group where it has links.
    """
    def run(batches):
        for members in groups(batches):
            if members.num_rows < 2:
                continue
            keys = np.stack(members["keys"].to_numpy())
            side, node = members["side"].to_numpy(), members["node"].to_numpy()
            table = members["table"][0].as_py()
            linked = alike(members) & (node[:, None] != node)
            if side.any():
                linked &= side[:, None] != side
            first, second = np.nonzero(np.triu(linked))
            for at in range(0, len(first), 1 << 16):
                i, j = first[at:at + (1 << 16)], second[at:at + (1 << 16)]
                elsewhere = (keys[i] == keys[j]).argmax(axis=1) != table
                linked[i[elsewhere], j[elsewhere]] = linked[j[elsewhere], i[elsewhere]] = False
            count = linked @ members["copies"].to_numpy()
            some = count > 0
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(count[some].astype(np.int64)),
                     pa.array(node[_least_neighbours(linked)][some])], ["node", "links", "neighbour"])

    return (candidates.repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, "node long, links long, neighbour long"))


def components(edges: DataFrame) -> DataFrame:
    """The connected components of a graph given by ``node`` and ``neighbour``: ``node``, ``component``.

    A component is named by its smallest node; nodes without edges are not in the result.
    Each round points every node's neighbours at the smallest of them, first the larger
    ones and then the smaller ones, until all edges of a component meet in one node. The
    number of rounds grows with the logarithm of the graph's size. What a round stores has
    as many files as its edges need, as each file costs more than a few edges.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism

    def half(found: DataFrame, larger: bool, files: int) -> DataFrame:
        both = found.union(found.select("neighbour", "node")) if larger else found
        least = both.groupBy("node").agg(F.min("neighbour").alias("least"), F.count("*").alias("size")) \
            .withColumn("least", F.least("node", "least"))
        moved = join_groups(both, least, "node")
        if larger:
            moved = moved.where("neighbour > node").select(F.col("neighbour").alias("node"), "least")
        else:
            moved = moved.select(F.col("neighbour").alias("node"), "least").union(least.select("node", "least"))
        moved = moved.where("node != least").select("node", F.col("least").alias("neighbour")).distinct()
        return freeze(moved.coalesce(files))

    def state(found: DataFrame):
        return found.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "neighbour"))).first()

    found = freeze(edges.where("node != neighbour").select(F.greatest("node", "neighbour").alias("node"),
                                                           F.least("node", "neighbour").alias("neighbour")).distinct())
    before, now = None, state(found)
    while now != before:
        files = max(now[0] // PART_EDGES, cores)
        found = half(half(found, larger=True, files=files), larger=False, files=files)
        before, now = now, state(found)
    roots = found.select(F.col("neighbour").alias("node")).distinct().withColumn("neighbour", F.col("node"))
    return found.union(roots).withColumnRenamed("neighbour", "component")
