"""Join texts whose sets of word n-grams are similar, by MinHash banding.

The smallest hashes of a text's n-grams form bands; texts that agree in a whole band
are candidates. Their full sets of n-grams are then compared, so bands only cost recall,
and their number follows from the recall wanted at the similarity threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.linking import links, shared_buckets
from tidemark.llm.vectors import linked_rows
from tidemark.sources.fs import freeze

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 64
_SLICE = 4096


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL,
              most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows in a band: the longest bands that reach the recall with so many hashes."""
    plan = None
    for rows in range(1, most_hashes + 1):
        agree = similarity ** rows
        bands = 1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > most_hashes:
            break
        plan = bands, rows
    if plan is None:
        raise ValueError("too few hashes for this recall")
    return plan


def _shingles(w: tx.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes of all rows and where each row's begin; a shorter text is one n-gram."""
    count = np.diff(w.first)
    codes = tx.sequence_codes(w.code, n)[tx.run_starts(w.first, n)] if len(w.code) else w.code
    size = np.maximum(count - n + 1, 0)
    short = np.flatnonzero((count > 0) & (count < n))
    at = np.concatenate([[0], np.cumsum(size)])
    whole = [int(tx.sequence_codes(w.code[w.first[r]:w.first[r + 1]], int(count[r]))[0]) for r in short]
    codes = np.insert(codes, at[short], np.array(whole, np.uint64))
    size[short] = 1
    return codes, np.concatenate([[0], np.cumsum(size)])


def _signatures(column: pa.Array, n: int, bands: int, rows: int) -> list[pa.Array]:
    """A code of each text's word sequence, and its band keys; null for texts without words."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    nodes, keys, empty = [], [], []
    for chunk in tx.chunks(column):
        w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
        codes, first = _shingles(w, n)
        full = np.flatnonzero(np.diff(first))
        node = np.zeros(len(first) - 1, np.uint64)
        key = np.zeros((len(first) - 1, bands), np.uint64)
        if len(full):
            place = np.arange(len(w.code)) - np.repeat(w.first[:-1], np.diff(w.first))
            node[full] = tx.mixed(np.add.reduceat(
                tx.mixed(w.code + tx.mixed(place.astype(np.uint64))), w.first[full]))
            for band in range(bands):
                for factor in factors[band * rows:(band + 1) * rows]:
                    least = np.minimum.reduceat(codes * factor, first[full])
                    key[full, band] = tx.mixed(key[full, band] * np.uint64(31) + least)
        nodes.append(node)
        keys.append(key)
        empty.append(np.diff(first) == 0)
    if not nodes:
        return [pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))]
    lists = pa.FixedSizeListArray.from_arrays(np.concatenate(keys).view(np.int64).ravel(), bands)
    return [pa.array(np.concatenate(nodes).view(np.int64), mask=np.concatenate(empty)),
            lists.cast(pa.list_(pa.int64()))]


def _similar(members: pa.Table, similarity: float) -> np.ndarray:
    """Which members' sets of n-grams have at least this Jaccard similarity."""
    sets = [np.frombuffer(x, np.uint64) for x in members["shingles"].to_pylist()]
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # other n-grams only count for the sizes
    place = (np.cumsum(shared) - 1)[column]
    owner, place = owner[shared[column]], place[shared[column]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), _SLICE):
        part = slice(*np.searchsorted(place, [start, start + _SLICE]))
        has = np.zeros((len(sets), _SLICE), np.float32)
        has[owner[part], place[part] - start] = 1
        both += has @ has.T
    both = both.astype(np.float64)
    return both >= similarity * (size[:, None] + size - both) * (1 - 1e-12)


def similar_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = WORDS,
                  similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each text: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Texts are linked if the Jaccard similarity of their sets of ``n`` consecutive words is
    at least ``similarity``; a pair right at it is found with the probability ``recall``.
    Words are runs of letters and digits, without case. ``component_id`` is the smallest
    key that links lead to, and ``kept`` marks the text that has it. Texts of the same words
    in the same order are compared with others as one. A text of fewer than ``n`` words is
    one n-gram; null texts and texts without words have no links. Rows may repeat; a null
    key names no component unless there is no other. Other columns are left out.
    """
    bands, rows = band_plan(similarity, recall)
    body = F.col(f"`{text}`").cast("string")
    source = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"))

    def sign(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["hash"], *_signatures(batch["text"], n, bands, rows)],
                ["key", "hash", "node", "keys"])

    kind = docs.select(F.col(f"`{key}`").alias("key")).schema["key"].dataType.simpleString()
    signed = freeze(source.select("key", F.xxhash64("text").alias("hash"), "text").mapInArrow(
        sign, f"key {kind}, hash long, node long, keys array<long>"))
    distinct = freeze(signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("keys").alias("keys"),
        F.min(F.struct("key", "hash")).alias("example")))
    places = freeze(shared_buckets(distinct))

    def collect_shingles(batches):
        for batch in batches:
            sets = []
            for chunk in tx.chunks(batch["text"]):
                codes, first = _shingles(tx.words(chunk, tx.ALPHANUMERIC, fold_case=True), n)
                sets += [np.unique(codes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["copies"], batch["keys"], pa.array(sets, pa.binary())],
                ["node", "copies", "keys", "shingles"])

    compared = distinct.join(places.select("node").distinct(), "node", "left_semi")
    texts = (source.withColumn("hash", F.xxhash64("text")).alias("t")
             .join(compared.alias("c"), F.expr("t.key <=> c.example.key and t.hash = c.example.hash"))
             .select("node", "copies", "keys", "text")
             .mapInArrow(collect_shingles, "node long, copies long, keys array<long>, shingles binary")
             .dropDuplicates(["node"]))
    found = freeze(links(places.join(texts, "node"), lambda members: _similar(members, similarity)))
    return linked_rows(signed.select("key", "node"), distinct, found).withColumnRenamed("key", key)
