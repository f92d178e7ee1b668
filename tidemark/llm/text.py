"""Vectorised access to text columns inside Arrow tasks.

Texts stay UTF-8 bytes: a column is seen as one byte array with row offsets, and
words are stretches of bytes with a 64-bit code each. Nothing here loops over
characters or words in Python. Memory is about 40 times the bytes of a chunk, and
a chunk holds whole rows, so it is bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table telling for each byte value whether it lies in one of the ranges (ends included)."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


# letters and digits; every byte of a non-ASCII character counts as a letter
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# everything but blanks, tabs and line breaks
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that any of their bits can be used on its own."""
    codes = codes ^ (codes >> np.uint64(31))
    codes *= np.uint64(_ODD)
    codes ^= codes >> np.uint64(29)
    return codes


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + (1 << 18))
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * CHUNK_BYTES:
            _powers[int(base)] = table
    return table[:n]


class Chunk(NamedTuple):
    """Whole rows of a text column: row ``first_row + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The rows of a string or binary column as byte arrays; null rows are empty."""
    n = len(column)
    if n == 0:
        return
    if column.null_count:
        binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
        column = pc.fill_null(column, b"" if binary else "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) \
        else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield Chunk(row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]])
        row = stop


class Words(NamedTuple):
    """Words of a chunk: row ``i`` has words ``first[i]:first[i + 1]``; word ``j`` is ``data[start[j]:end[j]]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def prefix_codes(data: np.ndarray, table: np.ndarray | None = _BYTE_CODES) -> np.ndarray:
    """Running polynomial sums over bytes, or over codes if there is no table of codes.

    ``span_codes`` takes the code of any span from them.
    """
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data if table is None else table[data]) * _power_table(_BASE, len(data)), out=out[1:])
    return out


def span_codes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit codes of the spans; equal spans have equal codes wherever they lie."""
    return mixed((prefix[end] - prefix[start]) * _power_table(_INVERSE, len(prefix))[start])


def words(chunk: Chunk, is_word: np.ndarray, fold_case: bool = False) -> Words:
    """Cut every row into maximal runs of word bytes; with ``fold_case`` A-Z count as a-z in the codes."""
    offsets, data = chunk.offsets, chunk.data
    inside = is_word[data]
    first_byte = offsets[:-1][offsets[:-1] < offsets[1:]]
    last_byte = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[first_byte] = inside[first_byte]
    ends[last_byte] = inside[last_byte]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    table = _BYTE_CODES[LOWER] if fold_case else _BYTE_CODES
    code = span_codes(prefix_codes(data, table), start, end)
    return Words(np.searchsorted(start, offsets), start, end, code)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of every run of ``length`` consecutive codes, by the place where it starts."""
    n = max(len(codes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(_ODD)
        out += codes[i:i + n]
    return mixed(out)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Places where a run of ``length`` words starts that stays in its row."""
    lengths = np.diff(first)
    row_end = np.repeat(first[1:], lengths)
    return np.flatnonzero(np.arange(first[-1]) + length <= row_end)


def add_columns(df: DataFrame, reads: list[Column], fields: list[StructField],
                compute: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """``df`` with columns computed from the columns ``reads`` in Arrow batches, without a shuffle.

    ``compute`` is called once in each task and gives the function from the arrays of
    a batch to the new columns. A new column replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = StructType(kept + fields)
    names = [f.name for f in schema.fields]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept],
                       *[c.alias(f"__read_{i}") for i, c in enumerate(reads)])

    def run(batches):
        per_batch = compute()
        for batch in batches:
            columns = batch.columns
            yield pa.RecordBatch.from_arrays(
                columns[:len(kept)] + per_batch(*columns[len(kept):]), names)

    return source.mapInArrow(run, schema)
