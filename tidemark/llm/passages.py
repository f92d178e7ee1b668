"""Remove passages that occur more than once, found by seeds that texts share.

Texts are joined on the anchors of their windows, which tells the stretches around shared
seeds. Every window of these is then compared by its own codes, 128 bits of them, with the
windows of all other stretches, so texts that share an anchor but not what surrounds it do
not meet. Neighbouring windows that occur twice make up maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.repeats import (
    Stretches,
    covered,
    keyed,
    repeated_stretches,
    saved,
    spans,
    stretches,
    unpacked,
    with_finds,
)

LENGTH = 35
SEED = 8
_CHECK_CODES = np.random.default_rng(20250211).integers(1, 1 << 63, 256, dtype=np.uint64)


def _split(chunk: tx.Chunk) -> tuple[tx.Words, np.ndarray]:
    w = tx.words(chunk, tx.NOT_BLANK)
    return w, tx.prefix_codes(w.code, None)


def _check_sums(chunk: tx.Chunk, w: tx.Words) -> np.ndarray:
    """Running sums as those of ``_split``, from other codes for the words."""
    return tx.prefix_codes(tx.span_codes(tx.prefix_codes(chunk.data, _CHECK_CODES), w.start, w.end), None)


def _settled(codes: np.ndarray, checks: np.ndarray, docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows of some texts for the comparison with others: each different one, and runs of those found.

    Windows that are equal here are repeats. They are given as runs, and one of them goes on
    as a witness (``twice``) for the windows of other texts.
    """
    order = np.lexsort((checks, codes))
    same = (codes[order][1:] == codes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    sent = order[np.r_[True, ~same][:len(order)]]
    twice = np.zeros(len(order), bool)
    twice[order] = (np.r_[same, False] | np.r_[False, same])[:len(order)]
    hit = np.flatnonzero(twice)
    new = np.r_[True, (np.diff(docs[hit]) != 0) | (np.diff(at[hit]) != 1)][:len(hit)]
    begin, end = hit[new], hit[np.r_[new[1:], True][:len(hit)]]
    # the place holds the first window and both marks; a run has its last window instead of a code
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[codes[sent].view(np.int64), at[end]]),
         pa.array(np.r_[checks[sent].view(np.int64), np.zeros(len(end), np.int64)]),
         pa.array(np.r_[docs[sent], docs[begin]]),
         pa.array(np.r_[at[sent] << 2 | twice[sent], at[begin] << 2 | _RUN])], _WINDOW)


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that were found before, and windows that are equal to a neighbour in the order of codes.

    Only the last window is kept from one batch to the next, however many are equal.
    """
    last = None
    for batch in batches:
        code, check, doc, place = (x.to_numpy() for x in batch.columns)
        run = place & _RUN > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[run]) for x in (doc, place >> 2, code)], _SPAN)
        columns = [x[~run] for x in (code, check, doc, place, np.zeros(len(code), bool))]
        if last is not None:
            columns = [np.r_[x, y] for x, y in zip(last, columns, strict=True)]
        if not len(columns[0]):
            continue
        code, check, doc, place, again = columns
        same = (code[1:] == code[:-1]) & (check[1:] == check[:-1])
        again = again | np.r_[same, False] | np.r_[False, same]
        last = [x[-1:] for x in (code, check, doc, place, again)]
        some = np.flatnonzero((again & (place & 1 == 0))[:-1])  # witnesses are in the runs already
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (doc, place >> 2, place >> 2)], _SPAN)
    if last is not None and last[4][0] and not last[3][0] & 1:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (last[2], last[3] >> 2, last[3] >> 2)], _SPAN)


_WINDOW = ["code", "check", "doc", "place"]
_RUN = 2
_SPAN = ["doc", "low", "high"]


def _repeated(rows: DataFrame, length: int) -> DataFrame:
    """Windows that occur twice, as ``doc`` with runs of windows ``low`` to ``high``."""
    def extend(batches):
        for batch in batches:
            docs, places = batch["doc"].to_numpy(), batch["places"]
            for chunk in tx.chunks(batch["text"]):
                w, prefix = _split(chunk)
                checks = _check_sums(chunk, w)
                own = places.slice(chunk.first_row, len(chunk.offsets) - 1)
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                low, _, high = unpacked(own.flatten().to_numpy())
                order = np.lexsort((low, row))  # neighbouring stretches make one run
                row, low, size = row[order], low[order], (high - low + 1)[order]
                at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
                row = np.repeat(row, size)
                start = at + w.first[row]
                yield _settled(*(tx.span_codes(x, start, start + length) for x in (prefix, checks)),
                               docs[chunk.first_row + row], at)

    # runs need not meet others, so they are spread evenly
    meet = F.when(F.col("place").bitwiseAND(_RUN) > 0, F.xxhash64("doc", "place")).otherwise(F.col("code"))
    return (rows.select("doc", "text", "places")
            .mapInArrow(extend, ", ".join(f"{x} long" for x in _WINDOW))
            .repartition(meet).sortWithinPartitions("code", "check").mapInArrow(_met_again, "doc long, low long, high long"))


def without_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                              length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Each text without the words of passages that occur more than once.

    Words are what stands between white space. A word is removed if any ``length``
    consecutive words around it also start at another place, in the same text or another;
    all copies go, judged on the texts as they come in. Columns: ``key``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by blanks. Null texts have no words,
    and rows that are repeated are copies of each other. Other columns are left out.
    """
    rows = keyed(docs, key, text)

    def cut_stretches(chunk: tx.Chunk) -> tuple[Stretches, np.ndarray]:
        w, prefix = _split(chunk)
        return stretches(prefix, w.first, length, seed), w.first

    repeated = saved(repeated_stretches(rows, cut_stretches).select("doc", "places"), "repeats")
    some = with_finds(rows, repeated)
    found = saved(_repeated(some, length).groupBy("doc").agg(
        F.collect_list(F.struct("low", "high")).alias("runs")), "runs")

    def cut(batches):
        for batch in batches:
            first, lows, highs = spans(batch["runs"])
            total, removed, kept = [], [], []
            for chunk in tx.chunks(batch["text"]):
                w, body = tx.words(chunk, tx.NOT_BLANK), chunk.data.tobytes()
                for i in range(len(chunk.offsets) - 1):
                    a, b = w.first[i:i + 2]
                    own = slice(*first[chunk.first_row + i:chunk.first_row + i + 2])
                    gone = covered(b - a, lows[own], highs[own], length)
                    left = a + np.flatnonzero(~gone)
                    total.append(int(b - a))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([body[s:e] for s, e in zip(
                        w.start[left].tolist(), w.end[left].tolist(), strict=True)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["key", "n_words", "n_removed", "kept"])

    kind = rows.schema["key"].dataType.simpleString()
    return (with_finds(rows, found, "left").select("key", "text", "runs")
            .mapInArrow(cut, f"key {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
