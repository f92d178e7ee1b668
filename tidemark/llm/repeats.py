"""What finding repeated passages shares, whether they are counted in words or in bytes.

A window is a run of ``length`` symbols. Of the seeds in it, runs of ``seed`` symbols, the
one with the smallest hash is its anchor (winnowing), so equal windows have equal anchors
at the same place. Neighbouring windows mostly share their anchor and make up a stretch.
Only stretches whose anchor occurs twice can hold repeated windows; the others are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.sources.fs import fresh_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BROADCAST_ROWS = 2_000_000
_SMALL_CHUNK = 1 << 18  # keeps the arrays of a chunk in the processor's cache


class Stretches(NamedTuple):
    """Neighbouring windows of one row that share their anchor: windows ``low`` to ``high``."""

    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    code: np.ndarray


def stretches(prefix: np.ndarray, first: np.ndarray, length: int, seed: int) -> Stretches:
    """Cut all windows inside rows into stretches; ``prefix`` has the running sums of the symbols."""
    n = len(prefix) - 1
    size = np.diff(first)
    if not (size >= length).any():
        none = np.empty(0, np.int64)
        return Stretches(none, none, none, none, np.empty(0, np.uint64))
    at = np.arange(n - seed + 1)
    codes = tx.span_codes(prefix, at, at + seed)
    bits = np.uint64(int(n).bit_length())
    # the place in the low bits tells where the smallest is, and lets the first of equals win
    least = (codes >> bits << bits) | at.astype(np.uint64)
    reach, wanted = 1, length - seed + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    count = np.maximum(size - length + 1, 0)
    row = np.repeat(np.arange(len(size)), count)
    start = np.arange(len(row)) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    anchor = anchor[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    last = np.append(new[1:], len(row)) - 1
    return Stretches(row[new], start[new], start[last], anchor[new], codes[anchor[new]])


@contextmanager
def settings(spark: SparkSession, wanted: Mapping[str, str | int]) -> Iterator[None]:
    """Hold some of the session's settings for a while."""
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def saved(df: DataFrame, name: str, *, options: Mapping[str, int] | None = None,
          batch_rows: int | None = None) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder, and read from there.

    The shuffle files of the write are removed when it ends, as nothing reads them again.
    ``options`` are for the Parquet writer. Python functions on the way get at most
    ``batch_rows`` rows at once, which bounds the memory that very large rows take.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, name)}/{uuid.uuid4().hex[:8]}"
    with settings(spark, {_CLEAN_UP: "true"} | ({BATCH_ROWS: batch_rows} if batch_rows else {})):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, key: str, text: str, carry: Sequence[str] = ()) -> DataFrame:
    """Each row's ``key``, ``text`` and a fingerprint ``doc`` of both; rows with the same are alike.

    Columns to carry along are renamed to ``carry_0`` and so on.
    """
    out = docs.select(F.col(f"`{key}`").alias("key"),
                      F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
                      *(F.col(f"`{c}`").alias(f"carry_{i}") for i, c in enumerate(carry)))
    return out.withColumn("doc", F.xxhash64("key", "text"))


def packed(s: Stretches, first: np.ndarray) -> np.ndarray:
    """A number for each stretch: its first window in the row, and the anchor and last window from there."""
    return (s.low - first[s.row]) << 24 | (s.anchor - s.low) << 12 | (s.high - s.low)


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, anchor and last window of each stretch in its row."""
    low = places >> 24
    return low, low + (places >> 12 & 4095), low + (places & 4095)


def repeated_stretches(rows: DataFrame, cut: Callable[[tx.Chunk], tuple[Stretches, np.ndarray]]) -> DataFrame:
    """The stretches whose anchors occur twice in all texts: ``doc``, its ``places`` and their ``anchors``.

    ``cut`` gives a chunk's stretches and where its rows start. Within a batch of rows
    equal anchors are settled at once and only one of them is compared with other
    batches, so an anchor of very many texts does not gather in one task.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = batch["doc"].to_numpy(), []
            for chunk in tx.chunks(batch["text"], _SMALL_CHUNK):
                s, first = cut(chunk)
                parts.append((s.code, docs[chunk.first_row + s.row], packed(s, first)))
            code, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else ([],) * 3
            if not len(code):
                continue
            order = np.argsort(code)
            code, doc, place = code[order], doc[order], place[order]
            same = code[1:] == code[:-1]
            twice, other = np.r_[same, False] | np.r_[False, same], np.r_[False, same]
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(doc), pa.array(place),
                                              pa.array(twice), pa.array(other)],
                                             ["code", "doc", "place", "twice", "settled"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # an anchor may go on in the next batch
        for batch in batches:
            columns = [batch[x].to_numpy(zero_copy_only=False) for x in ("code", "doc", "place", "twice")]
            if last is not None:
                columns = [np.r_[x, y] for x, y in zip(last, columns, strict=True)]
            if not len(columns[0]):
                continue
            code, doc, place, twice = columns
            same = code[1:] == code[:-1]
            found = twice | np.r_[same, False] | np.r_[False, same]
            # the last row waits for the next batch, as it may be the first of its kind
            last = [x[-1:] for x in (code, doc, place, found)]
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][found[:-1]]) for x in (code, doc, place)],
                                             ["code", "doc", "place"])
        if last is not None and last[3][0]:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in last[:3]], ["code", "doc", "place"])

    # settled ones need not meet others, so they are spread evenly
    meet = F.when(F.col("settled"), F.xxhash64("doc", "place")).otherwise(F.col("code"))
    return (rows.select("doc", "text")
            .mapInArrow(find, "code long, doc long, place long, twice boolean, settled boolean")
            .repartition(meet).sortWithinPartitions("code").mapInArrow(join, "code long, doc long, place long")
            .groupBy("doc").agg(F.collect_list("place").alias("places"), F.collect_list("code").alias("anchors")))


def with_finds(rows: DataFrame, finds: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows of text with what was found in some of them.

    Finds grow with the texts, so both sides are exchanged at every size.
    """
    return rows.join(finds.hint("merge"), "doc", how)


def without(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows whose ``doc`` is not in ``docs``, which is broadcast if it is small."""
    return rows.join(F.broadcast(docs) if docs.count() <= BROADCAST_ROWS else docs, "doc", "left_anti")


def spans(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's runs start in the arrays of all runs' first and last windows; null rows have none."""
    first = np.concatenate([[0], np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    flat = runs.flatten()
    return first, flat.field("low").to_numpy(), flat.field("high").to_numpy()


def covered(n: int, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` symbols lie in one of the windows ``low`` to ``high``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, high + length, -1)
    return np.cumsum(edges[:-1]) > 0
