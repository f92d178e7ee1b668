"""Pack documents into fixed-length token sequences by differencing.

Each document fills whole sequences first. What is left of it is cut into pieces
that are shared out over the windows of a block by the Karmarkar-Karp method: partial
partitions are merged, the fullest window of one with the emptiest of the other, which
makes all windows nearly equal. A window count is enough once the fullest fits.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidemark.llm import text as tx
from tidemark.llm import tokens as tk

SEQUENCE_TOKENS = 1024
BLOCK_WINDOWS = 128
LONGEST_PIECE = 128


def balanced_groups(sizes: list[int], groups: int) -> list[list[int]]:
    """Share out ``sizes`` over ``groups`` groups of nearly equal sums; returns the places in each.

    Multiway differencing: the two partial partitions with the widest spread are merged,
    their groups matched in opposite order of size, until one is left.
    """
    # a partial partition: its spread, group sums in falling order, and each group's tree of places
    heap = []
    for i, size in enumerate(sizes):
        sums, trees = np.zeros(groups, np.int64), np.full(groups, -1)
        sums[0], trees[0] = size, i
        heap.append((-size, i, sums, trees))
    heapq.heapify(heap)
    joins: list[tuple[int, int]] = []
    n = len(sizes)
    while len(heap) > 1:
        _, age, sums, trees = heapq.heappop(heap)
        _, _, more, grafts = heap[0]
        sums, more_trees = sums + more[::-1], grafts[::-1]
        both = np.flatnonzero((trees >= 0) & (more_trees >= 0))
        merged = np.maximum(trees, more_trees)
        merged[both] = n + len(joins) + np.arange(len(both))
        joins.extend(zip(trees[both].tolist(), more_trees[both].tolist(), strict=True))
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), age, sums, merged[order]))
    out = []
    for tree in heap[0][3].tolist() if heap else []:
        members, stack = [], [tree] if tree >= 0 else []
        while stack:
            x = stack.pop()
            if x < n:
                members.append(x)
            else:
                stack.extend(joins[x - n])
        out.append(sorted(members))
    return out


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of places whose sizes sum up to ``capacity`` at most, as few as balancing allows."""
    count = -(-sum(sizes) // capacity)
    while True:
        groups = balanced_groups(sizes, count)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        count += 1


_FIELDS = [*(StructField(name, LongType())
             for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
           StructField("ids", BinaryType())]


class _Packer:
    """Collects one task's pieces; rows of the result refer to rows of the current batch."""

    def __init__(self, sequence: int, block: int, piece: int):
        self.sequence, self.block, self.piece = sequence, block * sequence, piece
        self.next_id = TaskContext.get().partitionId() << 40
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, key, ids: np.ndarray):
        """Rows for the full sequences of a document; the rest waits for its block."""
        whole = len(ids) - len(ids) % self.sequence
        for at in range(0, whole, self.sequence):
            yield key, at, self.sequence, len(ids), self.next_id, 0, ids[at:at + self.sequence].tobytes()
            self.next_id += 1
        rest = len(ids) - whole
        cuts = np.linspace(whole, len(ids), -(-rest // self.piece) + 1).astype(int).tolist()
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            self.waiting.append((key, start, stop - start, len(ids), ids[start:stop].tobytes()))
        self.tokens += rest
        if self.tokens >= self.block:
            yield from self.flush()

    def flush(self):
        for window in windows([w[2] for w in self.waiting], self.sequence):
            offset = 0
            for i in window:
                key, start, length, total, ids = self.waiting[i]
                yield key, start, length, total, self.next_id, offset, ids
                offset += length
            self.next_id += 1
        self.waiting, self.tokens = [], 0


def packed_sequences(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                     end_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS,
                     block_windows: int = BLOCK_WINDOWS, longest_piece: int = LONGEST_PIECE) -> DataFrame:
    """One row for each piece of a document: where it lies in which sequence, and its token ids.

    ``tokenizer`` is the path of a tokenizer file. ``end_id`` follows each text; a null or
    empty text is that id alone. Columns: ``key``, ``start`` and ``length`` (in the
    document's ids), ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian
    unsigned 32-bit numbers). Each id lies in one piece, and sequences have no gaps. Other
    columns are left out; rows with equal or null keys are packed each on its own.

    Nothing is shuffled: every task packs its own documents in blocks of
    ``block_windows`` sequences, so only the last block of a task can end short.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tk.read_tokenizer(tokenizer))
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType([StructField(key, source.schema["key"].dataType), *_FIELDS])
    types = [pa.int64()] * 5 + [pa.binary()]

    def rows_to_batch(rows, key_type):
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [key_type, *types], strict=True)], schema.names)

    def run(batches):
        encoder = tk.Encoder(spec.value)
        packer = _Packer(sequence_tokens, block_windows, longest_piece)
        key_type = None
        for batch in batches:
            keys, key_type = batch.column(0).to_pylist(), batch.column(0).type
            for chunk in tx.chunks(batch.column(1)):
                ids, at = encoder.encode(chunk, end_id)
                rows = [r for i in range(len(at) - 1)
                        for r in packer.add(keys[chunk.first_row + i], ids[at[i]:at[i + 1]])]
                if rows:
                    yield rows_to_batch(rows, key_type)
        if rows := list(packer.flush()):
            yield rows_to_batch(rows, key_type)

    return source.mapInArrow(run, schema)
