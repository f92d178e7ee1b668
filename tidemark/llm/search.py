"""Ranked search for the words of many queries, with an index of quadtrees.

The index is a grid of terms and documents, cut into ranges of documents. Each range is a
quadtree without its empty parts: a cell knows the greatest impact of a term in it, stored
as the difference from the cell around it, and the smallest cells list their entries. A
query goes down the tree along the rows of all its terms at once. The sum of their cells
is the most that a document of a range can score, so the best ranges are opened first, and
the search ends when no other range can reach the results found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.repeats import BATCH_ROWS, saved, settings

RANKED_SEARCH_SQL = r"""
WITH asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM sizes),
lengths AS (SELECT doc_id, 10 + (90 * n * documents) // terms AS m FROM sizes, total),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, total GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER best AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""

RANGE_BYTES = 16 << 20
BLOCK_TERMS = 100_000
_TEXTS = 1000  # texts that a task gets at once
_SIDE = 3  # the smallest cells have 2 ** 3 rows and columns
_OPENED = 64  # ranges that a search opens at once
# a row group may end after any row, not only after the 100 that Parquet's writer waits for
_ROW_GROUPS = {"parquet.block.size": 1 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
_BITS = np.array([bin(x).count("1") for x in range(16)], np.uint8)


def _terms(chunk: tx.Chunk) -> tx.Words:
    return tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(_terms(c).first) for c in tx.chunks(batch["text"])]
        if sizes:
            n = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["n", "terms"])


def impact(tf: np.ndarray, n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``tf`` occurrences in a text of ``n`` terms are worth: up to a million, less in long texts."""
    length = 10 + (90 * n * documents) // max(terms, 1)
    tf = tf.astype(np.int64)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * length)


def _spaced(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers, each followed by a zero on its left."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Tree(NamedTuple):
    """A quadtree over the entries (row, column, value) of a grid, cells in order of their levels.

    ``children`` marks with four bits the parts of a cell that are not empty; ``less`` is by how
    much its maximum is below that of the cell around it. The smallest cells have ``sizes``
    entries; an entry is its row and column in the cell, and its value.
    """

    levels: int
    children: np.ndarray
    less: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    values: np.ndarray


def plant(row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Tree:
    """Build the tree of all entries; there is at least one, and none twice."""
    levels = max(int(max(row.max(), column.max())).bit_length() - _SIDE, 0)
    cell = _spaced(row >> _SIDE) << np.uint64(1) | _spaced(column >> _SIDE)
    order = np.lexsort((row, cell))
    cell, value = cell[order], value[order]
    places = (row[order] & 7) << _SIDE | column[order] & 7
    begin = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.append(begin, len(cell)))
    cell, most = cell[begin], np.maximum.reduceat(value, begin)
    children, less = [], []
    for _ in range(levels):
        outer = cell >> np.uint64(2)
        begin = np.flatnonzero(np.r_[True, outer[1:] != outer[:-1]])
        children.append(np.bitwise_or.reduceat(1 << (cell & np.uint64(3)).astype(np.int64), begin))
        around = np.maximum.reduceat(most, begin)
        less.append(np.repeat(around, np.diff(np.append(begin, len(cell)))) - most)
        cell, most = outer[begin], around
    less.append(-most)  # the outermost cell
    empty = np.empty(0, np.int64)
    return Tree(levels, np.concatenate([empty, *children[::-1]]).astype(np.uint8),
                np.concatenate(less[::-1]).astype(np.int32), sizes.astype(np.uint8), places.astype(np.uint8),
                value.astype(np.int32))


class Grid:
    """A tree ready for searches; the cell after the last stands for all empty ones."""

    def __init__(self, tree: Tree):
        self.levels, self.places, self.values = tree.levels, tree.places, tree.values
        count = _BITS[tree.children]
        inner, cells = len(tree.children), len(tree.less)
        self.empty = cells
        self.children = np.append(tree.children, np.zeros(cells + 1 - inner, np.uint8))
        self.first = np.full(cells + 1, cells, np.int32)
        self.first[:inner] = 1 + np.cumsum(count, dtype=np.int32) - count
        self.most = np.append(-tree.less, np.int32(0))
        start, stop = 0, 1
        for _ in range(tree.levels):
            after = stop + int(count[start:stop].sum())
            self.most[stop:after] += np.repeat(self.most[start:stop], count[start:stop])
            start, stop = stop, after
        self.leaves = start
        self.begin = np.zeros(len(tree.sizes) + 2, np.int32)
        np.cumsum(tree.sizes, out=self.begin[1:-1])
        self.begin[-1] = self.begin[-2]  # the empty cell has no entries

    def _open(self, cells: np.ndarray, row: np.ndarray, right: int) -> np.ndarray:
        """The left or right part of each cell in the half where its row is."""
        part = 2 * row + right
        children = self.children[cells]
        before = _BITS[children & ((1 << part) - 1)]
        return np.where(children >> part & 1, self.first[cells] + before, self.empty)

    def _scores(self, cells: np.ndarray, column: np.ndarray, rows: np.ndarray,
                weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns with entries in the rows of some smallest cells, and their sums."""
        at = np.minimum(cells - self.leaves, len(self.begin) - 2)
        begin, size = self.begin[at].ravel(), (self.begin[at + 1] - self.begin[at]).ravel()
        entry = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        which = np.repeat(np.arange(cells.size), size)
        place, term = self.places[entry].astype(np.int64), which % len(rows)
        own = place >> _SIDE == rows[term] & 7
        place, which, term, entry = place[own], which[own], term[own], entry[own]
        score = np.bincount((which // len(rows)) * 8 + (place & 7), weights[term] * self.values[entry],
                            8 * len(cells))
        found = np.flatnonzero(score)
        return column[found >> _SIDE] * 8 + (found & 7), score[found]

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, above: float = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns of the greatest weighted sums over ``rows``, and these; the first of equals.

        Sums below ``above`` may be left out.
        """
        cells = np.zeros((1, len(rows)), np.int64)
        column, level = np.zeros(1, np.int64), np.full(1, self.levels)
        bound = self.most[cells] @ weights
        columns, scores = np.empty(0, np.int64), np.empty(0)
        while len(bound):
            if len(bound) > _OPENED:
                take = np.argpartition(-bound, _OPENED)
                now, later = take[:_OPENED], take[_OPENED:]
            else:
                now, later = np.arange(len(bound)), np.empty(0, np.int64)
            small = now[level[now] == 0]
            if len(small):
                more = self._scores(cells[small], column[small], rows, weights)
                columns, scores = np.append(columns, more[0]), np.append(scores, more[1])
                order = np.lexsort((columns, -scores))[:k]
                columns, scores = columns[order], scores[order]
                if len(scores) == k:
                    above = max(above, scores[-1])
            large = now[level[now] > 0]
            deeper = level[large] - 1
            row = rows >> (deeper[:, None] + _SIDE) & 1
            halves = [self._open(cells[large], row, right) for right in (0, 1)]
            cells = np.concatenate([cells[later], *halves])
            column = np.concatenate([column[later], 2 * column[large], 2 * column[large] + 1])
            level = np.concatenate([level[later], deeper, deeper])
            bound = np.concatenate([bound[later], *(self.most[x] @ weights for x in halves)])
            keep = (bound > 0) & (bound >= above)
            if not keep.all():
                cells, column, level, bound = cells[keep], column[keep], level[keep], bound[keep]
        return columns, scores


class Counts(NamedTuple):
    """How often terms occur in some texts of ``n`` terms: term ``codes[term]`` is ``tf`` times in text ``text``."""

    n: np.ndarray
    codes: np.ndarray
    term: np.ndarray
    text: np.ndarray
    tf: np.ndarray


def _counted(w: tx.Words) -> Counts:
    n = np.diff(w.first)
    codes, term = np.unique(w.code, return_inverse=True)
    cell, tf = np.unique(np.repeat(np.arange(len(n)), n) * len(codes) + term, return_counts=True)
    text, term = np.divmod(cell, len(codes))
    return Counts(n, codes, term.astype(np.int32), text.astype(np.int32), tf.astype(np.int32))


def build_index(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """The index of all texts, a row for each range of documents, and the number of texts with terms.

    Terms are runs of letters and digits, without case; null texts have none. A range is
    about ``range_bytes`` of neighbouring rows. The index is written to the shared folder,
    a large range as a row group of its own, as readers hold a whole group in memory.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    with settings(docs.sparkSession, {BATCH_ROWS: _TEXTS}):
        total = rows.select("text").mapInArrow(_sizes, "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    documents, terms = total[0] or 0, total[1] or 0
    key_type = rows.schema["key"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, size = [], [], 0

        def ready() -> pa.RecordBatch:
            names = pa.concat_arrays(keys)
            n = np.concatenate([x.n for x in parts])
            codes = np.unique(np.concatenate([x.codes for x in parts]))
            row = np.concatenate([np.searchsorted(codes, x.codes).astype(np.int32)[x.term] for x in parts])
            first = np.cumsum([0, *(len(x.n) for x in parts)])
            # columns in the order of keys, so that the first of equal documents has the smallest key
            order = pa.compute.sort_indices(names).to_numpy()
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            column = np.concatenate([place[i + x.text] for i, x in zip(first, parts, strict=False)])
            tf = np.concatenate([x.tf for x in parts])
            parts.clear()
            df = np.bincount(row, minlength=len(codes))
            common = np.argsort(df, kind="stable")  # rare terms share cells with rare ones
            rank = np.empty(len(df), np.int32)
            rank[common] = np.arange(len(df))
            tree = plant(rank[row], column, impact(tf, n[order][column], documents, terms).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array([names.take(pa.array(order)).to_pylist()], pa.list_(names.type)),
                 pa.array([codes[common].view(np.int64)], pa.list_(pa.int64())),
                 pa.array([df[common]], pa.list_(pa.int64())), pa.array([tree.levels]),
                 *(pa.array([x.tobytes()], pa.binary()) for x in tree[1:])],
                ["keys", "codes", "df", "levels", *Tree._fields[1:]])

        for batch in batches:
            for chunk in tx.chunks(batch["text"], min(range_bytes, tx.CHUNK_BYTES)):
                w = _terms(chunk)
                if len(w.code):
                    # copied, as a slice keeps the texts of its batch in memory
                    keys.append(batch["key"].take(pa.array(np.arange(len(chunk.offsets) - 1) + chunk.first_row)))
                    parts.append(_counted(w))
                    size += len(chunk.data)
                if size >= range_bytes:
                    yield ready()
                    keys, parts, size = [], [], 0
                    pa.default_memory_pool().release_unused()
        if size:
            yield ready()

    index = rows.mapInArrow(build, f"keys array<{key_type}>, codes array<long>, df array<long>, levels long, "
                            + ", ".join(f"{x} binary" for x in Tree._fields[1:]))
    return saved(index, "search-index", options=_ROW_GROUPS, batch_rows=_TEXTS), documents


def _weighted(index: DataFrame, documents: int, queries: DataFrame, block_terms: int) -> DataFrame:
    """Blocks of queries with their terms' codes and weights; rare terms weigh more."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch["text"]):
                w = _terms(chunk)
                owner = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(w.first)) + chunk.first_row
                yield pa.RecordBatch.from_arrays([batch["query"].take(pa.array(owner)), pa.array(w.code.view(np.int64))],
                                                 ["query", "code"])

    kind = queries.schema["query"].dataType.simpleString()
    terms = saved(queries.mapInArrow(cut, f"query {kind}, code long").distinct(), "query-terms")
    found = index.select(F.explode(F.arrays_zip("codes", "df")).alias("x")).select("x.codes", "x.df")
    weights = (found.join(terms.select(F.col("code").alias("codes")).distinct(), "codes", "left_semi")
               .groupBy("codes").agg(F.sum("df").alias("df"))
               .select(F.col("codes").alias("code"), F.floor(
                   1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("double").alias("weight")))
    blocks = terms.count() // block_terms + 1
    return (terms.join(weights, "code").groupBy("query")
            .agg(F.sort_array(F.collect_list(F.struct("code", "weight"))).alias("terms"))
            .groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct("query", F.col("terms.code").alias("codes"),
                                         F.col("terms.weight").alias("weights"))).alias("queries")))


def search(index: DataFrame, documents: int, queries: DataFrame, *, key: str = "item_id", text: str = "text",
           doc_key: str = "doc_id", k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents of an index for each query: ``key``, ``rank`` (from 1), ``doc_key``, ``score``.

    ``index`` and ``documents`` come from ``build_index``. A query asks for its text's terms,
    once each. Documents are ranked by the sum of their terms' weights times impacts, and
    equal ones by key, null keys last; documents without any of the terms are left out. Rows
    of one key are one query. Queries without known terms have no results.
    Terms are compared by 64-bit codes.
    """
    asked = queries.select(F.col(f"`{key}`").alias("query"), F.col(f"`{text}`").cast("string").alias("text"))
    blocks = _weighted(index, documents, asked, block_terms)
    kinds = [asked.schema["query"].dataType.simpleString(), index.schema["keys"].dataType.elementType.simpleString()]

    def look(part: pa.RecordBatch, best: dict) -> list[pa.DataType]:
        """Take the results of one range into the ``best`` so far; in a function, so that its arrays go at the end."""
        codes = part["codes"].flatten().to_numpy()
        kind = (np.uint8, np.int32, np.uint8, np.uint8, np.int32)
        grid = Grid(Tree(part["levels"][0].as_py(), *(np.frombuffer(part[x][0].as_buffer(), t) for x, t in zip(
            Tree._fields[1:], kind, strict=True))))
        by_code = np.argsort(codes)
        keys, asked = part["keys"].flatten(), part["queries"].flatten()
        for query, terms, weights in zip(asked.field("query").to_pylist(), asked.field("codes"),
                                         asked.field("weights"), strict=True):
            terms, weights = terms.values.to_numpy(), weights.values.to_numpy()
            at = np.minimum(np.searchsorted(codes, terms, sorter=by_code), len(codes) - 1)
            known = codes[by_code[at]] == terms
            if not known.any():
                continue
            so_far = best.setdefault(query, [])
            columns, scores = grid.best(by_code[at][known], weights[known], k,
                                        -so_far[-1][0] if len(so_far) == k else 0)
            names = keys.take(pa.array(columns)).to_pylist()
            so_far += [(-int(s), name is None, name) for s, name in zip(scores.tolist(), names, strict=True)]
            so_far.sort(key=lambda x: x if not x[1] else x[:2])
            del so_far[k:]
        return [asked.field("query").type, keys.type, pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        types: list[pa.DataType] = []
        for batch in batches:
            for i in range(batch.num_rows):
                types = look(batch.slice(i, 1), best)
            del batch  # before the next one is read
            pa.default_memory_pool().release_unused()
        rows = [(query, x[2], -x[0]) for query, found in best.items() for x in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), types, strict=True)], ["query", "doc", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    found = (index.drop("df").crossJoin(blocks.select("queries"))  # every range, for each block of queries
             .mapInArrow(run, f"query {kinds[0]}, doc {kinds[1]}, score long"))
    return (saved(found, "ranked", batch_rows=1)  # a range is large enough to be a batch
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(key), "rank", F.col("doc").alias(doc_key), "score"))
