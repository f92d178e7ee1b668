"""Find near-duplicate vectors with Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length one, where a cosine is a Euclidean distance. A table hashes
them by random projections cut into steps of ``WIDTH``; near vectors fall into the same
bucket of some table with a known probability, from which the number of tables follows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.linking import components, join_groups, links, shared_buckets
from tidemark.sources.fs import freeze

WIDTH = 2.0
RECALL = 0.98


def same_step(distance: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two points at this distance into the same step."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_plan(vectors: int, cosine: float, recall: float = RECALL, bucket: int = 32) -> tuple[int, int]:
    """Projections in a table and number of tables.

    Unrelated vectors are about the square root of two apart; the projections keep their
    number in a bucket near ``bucket`` however many vectors there are. The tables make up
    for what a single one misses at the threshold.
    """
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(vectors / bucket, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                 cosine: float = 0.9, recall: float = RECALL, seed: int = 7) -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of a cosine of at least ``cosine`` are linked; no pair below it is, and a pair
    right at it is found with the probability ``recall``, closer ones more surely.
    ``component_id`` is the smallest key that links lead to. Null or zero vectors, and
    those that hold null or non-finite numbers, have no links, nor do vectors of different
    lengths with each other. Equal vectors are always linked; they are compared with others
    only once, as one with its number of copies. Rows may repeat; a null key names no
    component unless there is no other. Other columns are left out.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(usable, F.xxhash64(F.transform("vector", lambda x: x + 0.0))))
    distinct = freeze(rows.where("node is not null").groupBy("node")
                      .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().collect()  # one row for each length
    projections, tables = table_plan(max((r["count"] for r in sizes), default=1), cosine, recall)

    def hashed(batches):
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                rng = np.random.default_rng([seed, size])
                steps = _matrix(part["vector"]) @ rng.normal(size=(size, tables * projections))
                steps = np.floor((steps + rng.uniform(0, WIDTH, tables * projections)) / WIDTH)
                steps = steps.astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
                keys = np.full(steps.shape[:2], size, np.uint64)
                for i in range(projections):
                    keys = tx.mixed(keys * np.uint64(31) + steps[..., i])
                keys = pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), tables)
                yield pa.RecordBatch.from_arrays([part["node"], keys.cast(pa.list_(pa.int64()))],
                                                 ["node", "keys"])

    keys = freeze(distinct.select("node", "vector").mapInArrow(hashed, "node long, keys array<long>"))

    def alike(members: pa.Table) -> np.ndarray:
        unit = _matrix(members["vector"])
        return unit @ unit.T >= cosine

    candidates = shared_buckets(keys).join(keys.join(distinct, "node"), "node")
    found = freeze(links(candidates, alike))
    return linked_rows(rows, distinct, found).withColumnRenamed("key", key)


def linked_rows(rows: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """Each row's number of links and component, from the links between distinct items.

    ``rows`` has ``key`` and ``node``, the item that the row is a copy of, if it can be
    linked at all; ``distinct`` the items' ``copies``, and ``found`` the result of ``links``.
    """
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = components(found.select("node", "neighbour"))
    items = (distinct.select("node", "copies").join(counted, "node", "left").join(member, "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    items = freeze(items.where("links > 0"))
    least = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("key"))
    names = (least.join(items.select("node", "component"), "node")
             .groupBy("component").agg(F.min("key").alias("name"), F.count("*").alias("size")))
    items = join_groups(items, names, "component").select("node", "links", "name", F.col("copies").alias("size"))
    return join_groups(rows, items, "node", "left").select(
        "key", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("name", "key").alias("component_id")) \
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("key")))
