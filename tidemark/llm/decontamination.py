"""Find benchmark passages in documents with a multi-pattern search over words.

A pattern is a run of ``window`` consecutive words of a benchmark item, or the whole
item if it is shorter. The search is Wu-Manber's with words as symbols: a table over
blocks of two words tells how far the search may jump, a block that ends a pattern
selects the patterns of its bucket, and those are compared word by word. Many
stretches of text are searched side by side, one numpy step moving all of them.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tidemark.llm import text as tx

WINDOW_WORDS = 13
BLOCK_BYTES = 16 << 20
_TABLE_BITS = 18
_STRETCH = 128
_COMPARED_AT_ONCE = 1 << 16


class PatternTable:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, patterns: np.ndarray, items: list[list[str]]):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        ends = self._blocks(patterns)
        order = np.argsort(ends[:, -1], kind="stable")
        self.patterns, ends = patterns[order], ends[order]
        self.items = [items[i] for i in order]
        reach = self.length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, reach, np.int64)
        for back in range(reach - 1, -1, -1):
            self.shift[ends[:, -1 - back]] = back
        keys = np.arange((1 << _TABLE_BITS) + 1)
        self.bucket = np.searchsorted(ends[:, -1], keys)

    def _blocks(self, codes: np.ndarray) -> np.ndarray:
        """Table slots of the word blocks, by their last word."""
        slots = codes[..., self.block - 1:]
        if self.block == 2:
            slots = slots + codes[..., :-1] * np.uint64(0x9E3779B97F4A7C15)
        return (tx.mixed(slots) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences inside rows, and which pattern each is."""
        low, high = first[:-1] + self.length - 1, first[1:]
        pieces = np.maximum(high - low + _STRETCH - 1, 0) // _STRETCH
        if not pieces.sum():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(low, pieces) + number * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(high, pieces))
        slots = np.zeros(len(code), np.int64)
        slots[self.block - 1:] = self._blocks(code)
        shift = self.shift[slots]
        ends = []
        while len(at):
            step = shift[at]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return self._compare(code, slots, np.concatenate(ends))

    def _compare(self, code, slots, ends):
        begins, patterns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        low, high = self.bucket[slots[ends]], self.bucket[slots[ends] + 1]
        rank = 0
        while len(ends):  # the next pattern of every place's bucket
            for i in range(0, len(ends), _COMPARED_AT_ONCE):
                part = slice(i, i + _COMPARED_AT_ONCE)
                start, pattern = ends[part] - self.length + 1, low[part] + rank
                same = code[start] == self.patterns[pattern, 0]
                start, pattern = start[same], pattern[same]
                places = start[:, None] + np.arange(self.length)
                same = (code[places] == self.patterns[pattern]).all(axis=1)
                begins.append(start[same])
                patterns.append(pattern[same])
            rank += 1
            more = low + rank < high
            ends, low, high = ends[more], low[more], high[more]
        return np.concatenate(begins), np.concatenate(patterns)


def pattern_tables(items: list[tuple[str | None, str | None]], window: int) -> list[PatternTable]:
    """One table for each pattern length; equal patterns are stored once with all their items."""
    found: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
    for chunk in tx.chunks(pa.array([t for _, t in items], pa.large_string())):
        w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
        for i in range(len(chunk.offsets) - 1):
            code = w.code[w.first[i]:w.first[i + 1]]
            length = min(window, len(code))
            name = items[chunk.first_row + i][0] or ""
            for j in range(len(code) - length + 1 if length else 0):
                found[length].setdefault(code[j:j + length].tobytes(), []).append(name)
    return [PatternTable(np.frombuffer(b"".join(by), np.uint64).reshape(-1, length), list(by.values()))
            for length, by in sorted(found.items())]


def _merged(known: list[int], begin: np.ndarray, end: np.ndarray) -> list[int]:
    """Spans as a flat list of starts and ends, overlapping and touching ones joined."""
    begin, end = np.r_[known[::2], begin], np.r_[known[1::2], end]
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    opens = np.r_[True, begin[1:] > reach[:-1]]
    closes = np.r_[opens[1:], True]
    return np.stack([begin[opens], reach[closes]], axis=1).astype(int).ravel().tolist()


def _scan(tables: list[PatternTable], column: pa.Array, spans: pa.Array,
          names: pa.Array) -> list[pa.Array]:
    """Word counts, and the hits of these patterns joined with those found before."""
    n_words = []
    spans, names = spans.to_pylist(), names.to_pylist()
    for chunk in tx.chunks(column):
        w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
        n_words.append(np.diff(w.first))
        for t in tables:
            start, pattern = t.search(w.code, w.first)
            order = np.argsort(start, kind="stable")
            start, pattern = start[order], pattern[order]
            row = np.searchsorted(w.first, start, "right") - 1
            for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1):
                if len(part):
                    r = row[part[0]]
                    begin = start[part] - w.first[r]
                    r += chunk.first_row
                    spans[r] = _merged(spans[r], begin, begin + t.length)
                    found = {x for i in np.unique(pattern[part]) for x in t.items[i]}
                    names[r] = sorted(found.union(names[r]))
    return [pa.array(np.concatenate([np.empty(0, np.int64), *n_words]), pa.int64()),
            pa.array(spans, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``hit_spans`` (start and end word of each stretch covered by
    patterns, one after the other), ``n_hit`` (words in them) and ``items`` (the ids of
    the items found, sorted as strings). Words are runs of letters and digits, without
    case. Null or empty texts have no words; null or empty items no patterns; a null
    item id counts as the empty string, and rows that repeat an id as one item. Added
    columns replace input columns of the same name; other columns and all rows stay.

    The benchmark is broadcast in blocks whose text is at most about ``block_bytes``,
    each searched in one pass without a shuffle, so its size is not limited.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    fields = [StructField("n_words", LongType()),
              StructField("hit_spans", ArrayType(IntegerType())),
              StructField("items", ArrayType(StringType()))]
    spans, names = F.array().cast("array<int>"), F.array().cast("array<string>")
    body = F.col(f"`{text}`").cast("string")
    out = docs.withColumn("__body", body)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(pattern_tables([tuple(r) for r in part.collect()], window))
        out = tx.add_columns(out, [F.col("__body"), spans, names], fields,
                             lambda sent=sent: partial(_scan, sent.value))
        spans, names = F.col("hit_spans"), F.col("items")
    # ends minus starts, as each step subtracts the sum so far
    hit = F.aggregate("hit_spans", F.lit(0), lambda total, x: x - total)
    return out.withColumn("n_hit", hit.cast("long")).drop("__body")


def is_contaminated(share: int = 20) -> Column:
    """Whether hits cover at least one ``share``-th of a text's words, in the result of ``benchmark_hits``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
