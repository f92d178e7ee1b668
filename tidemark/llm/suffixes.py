"""Remove byte strings that occurred before, with a distributed merge sort of suffixes.

Only suffixes that start at the anchor of a stretch of windows are sorted, and only in
texts that share an anchor with another place. A task sorts the suffixes of its texts
into runs and sends them front-coded: each one as the length of the prefix it shares
with the one before, and the rest. A loser tree merges the runs and uses those lengths,
so no known prefix is compared again. In the merged order equal strings are neighbours,
and the lengths of common prefixes on both sides of the anchors tell the windows that
two places share.

An anchor of very many suffixes, such as one near the end of a notice that many texts
hold, is dealt to several merges. Each of them passes on the earliest place of every
different window, and these are compared by the windows' codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidemark.llm import text as tx
from tidemark.llm.linking import groups
from tidemark.llm.repeats import covered, keyed, repeated_stretches, saved, stretches, unpacked, with_finds

LENGTH = 100
SEED = 32
PART_SUFFIXES = 100_000
RUN_BYTES = 4 << 20  # texts whose suffixes are sorted into one set of runs
_LAST = np.iinfo(np.int64).max
_SPREAD = 0x9E3779B97F4A7C15
_CHECK_CODES = np.random.default_rng(20250117).integers(1, 1 << 63, 256, dtype=np.uint64)


class Run(NamedTuple):
    """Sorted strings: each is ``shared`` bytes of the one before and then its part of ``rest``."""

    shared: list[int]
    rest: list[bytes]


def common_prefixes(strings: list[bytes]) -> np.ndarray:
    """For each string the length of the prefix that it shares with the one before."""
    width = max(map(len, strings), default=0)
    out = np.zeros(len(strings), np.int64)
    if width and len(strings) > 1:
        size = np.fromiter(map(len, strings), np.int64, len(strings))
        rows = np.frombuffer(np.array(strings, f"S{width}").tobytes(), np.uint8).reshape(-1, width)
        other = rows[1:] != rows[:-1]
        equal = np.where(other.any(axis=1), other.argmax(axis=1), width)
        out[1:] = np.minimum(equal, np.minimum(size[1:], size[:-1]))
    return out


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs; yields the run, the shared prefix with the string before, and the string.

    A player of the loser tree is a run with its next string and the prefix which that
    shares with the last winner. Of two players the one that shares more is smaller;
    only if both share the same are bytes compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads, at = [b""] * size, [0] * size

    def first_player(run: int) -> tuple[int, int]:
        if run >= len(runs) or not runs[run].rest:
            return -1, run
        heads[run] = runs[run].rest[0]
        return 0, run

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser; -1 marks a run that has ended."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        known, x, y = a[0], heads[a[1]], heads[b[1]]
        stop = min(len(x), len(y))
        differs = int.from_bytes(x[known:stop], "big") ^ int.from_bytes(y[known:stop], "big")
        equal = stop - (differs.bit_length() + 7) // 8
        if equal < stop:
            smaller = x[equal] < y[equal]
        else:
            smaller = len(x) <= len(y)
        return (a, (equal, b[1])) if smaller else (b, (equal, a[1]))

    losers: list[tuple[int, int]] = [(-1, 0)] * size
    level = [first_player(run) for run in range(size)]
    node = size
    while len(level) > 1:
        node //= 2
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node:node + len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while winner[0] >= 0:
        shared, run = winner
        yield run, shared, heads[run]
        at[run] += 1
        if at[run] < len(runs[run].rest):
            same = runs[run].shared[at[run]]
            heads[run] = heads[run][:same] + runs[run].rest[at[run]]
            winner = (same, run)
        else:
            winner = (-1, run)
        node = (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


# what is known of a suffix: the text's key and fingerprint, the anchor's place in the text, how many bytes
# before it the first and the last window of its stretch start, and the length without the bytes before
_PLACE = ("key", "doc", "anchor", "most", "fewest", "size")


def _earliest(group: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks the places of each group that are as early as any; groups are numbered in order."""
    order = np.lexsort((places[:, 2], places[:, 1], places[:, 0], group))
    new = np.r_[True, np.diff(group[order]) > 0][:len(order)]
    least = places[order][new][:, :3]
    return (places[:, :3] == least[group - group[0] if len(group) else group]).all(axis=1)


def _spans(places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(places[:, 1]), pa.array(places[:, 2] - places[:, 3]), pa.array(places[:, 2] - places[:, 4])],
        ["doc", "low", "high"])


def _window_codes(strings: list[bytes], size: np.ndarray, length: int) -> Callable[..., list[np.ndarray]]:
    """Gives two codes for the windows that start ``n`` bytes before the anchors of some of the strings."""
    data = np.frombuffer(b"".join([s[k:] + s[:k] for s, k in zip(strings, size.tolist(), strict=True)]), np.uint8)
    anchor = np.cumsum([len(s) for s in strings]) - size
    prefixes = [tx.prefix_codes(data), tx.prefix_codes(data, _CHECK_CODES)]

    def codes(some: np.ndarray, n: int) -> list[np.ndarray]:
        start = anchor[some] - n
        return [tx.span_codes(x, start, start + length).view(np.int64) for x in prefixes]
    return codes


def _shared_windows(strings: list[bytes], shared: np.ndarray, places: np.ndarray, length: int,
                    seed: int, dealt: bool) -> Iterator[pa.RecordBatch]:
    """Windows that occur earlier, among different sorted suffixes with what stands before them.

    If suffixes of the same anchors are ``dealt`` to other merges too, the earliest place of
    each different window is given as well, with the window's codes.
    """
    again = np.r_[shared[1:] >= seed, False]
    again |= np.r_[False, again[:-1]] | dealt
    if not again.any():
        return
    shared = np.where(again, shared, 0)
    index = np.flatnonzero(again)
    strings, shared, places = [strings[i] for i in index], shared[index], places[index]
    before = [s[size:][::-1] for s, size in zip(strings, places[:, 5].tolist(), strict=True)]
    order = sorted(range(len(before)), key=before.__getitem__)
    back = common_prefixes([before[i] for i in order])
    rank = np.lexsort((places[:, 2], places[:, 1], places[:, 0]))
    earliness = np.empty(len(rank), np.int64)
    earliness[rank] = np.cumsum(np.r_[0, (np.diff(places[rank][:, :3], axis=0) != 0).any(axis=1)])
    codes = _window_codes(strings, places[:, 5], length) if dealt else None
    found_at, found_back = [], []
    left = np.empty(len(order), np.int64)
    for n in range(length - seed + 1):  # windows that start n bytes before their anchors
        has = np.flatnonzero((places[:, 3] >= n) & (places[:, 4] <= n))
        if len(has) < 2 - dealt:
            continue
        left[order] = np.cumsum(back < n)
        same = left[has] * (len(order) + 1) + np.cumsum(shared < length - n)[has]
        by = np.lexsort((earliness[has], same))
        new = np.r_[True, np.diff(same[by]) > 0]
        first = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
        later = has[by[earliness[has[by]] > earliness[has[by[first]]]]]
        found_at.append(later)
        found_back.append(np.full(len(later), n))
        if codes:
            earliest = has[by[new]]
            start = places[earliest, 2] - n
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                places[earliest, 1], start, start, places[earliest, 0], *codes(earliest, n))], _FOUND.names)
    at, n = np.concatenate([index[:0], *found_at]), np.concatenate([index[:0], *found_back])
    order = np.lexsort((n, at))
    at, n = at[order], n[order]
    new = np.r_[True, (np.diff(at) > 0) | (np.diff(n) > 1)][:len(at)]
    out = places[at[new]].copy()
    out[:, 4], out[:, 3] = n[new], n[np.r_[new[1:], True][:len(at)]]
    yield _spans(out)


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by codes and place all but the earliest of each kind; runs without codes pass."""
    first = None  # the earliest window of the last kind, which may go on in the next batch
    for batch in batches:
        passing = batch["code"].is_null()
        yield batch.filter(passing).select(_SPAN.names)
        rest = batch.filter(passing.to_numpy(zero_copy_only=False) ^ True)
        rows = np.stack([rest[x].to_numpy() for x in ("code", "check", "key", "doc", "low")], axis=1)
        if first is not None:
            rows = np.concatenate([first, rows])
        if not len(rows):
            continue
        new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        least = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        later = rows[(rows != rows[least]).any(axis=1)]
        first = rows[least[-1:]]
        yield pa.RecordBatch.from_arrays([pa.array(later[:, i]) for i in (3, 4, 4)], _SPAN.names)


class Deal:
    """Deals suffixes to merges by their anchors, and those of a crowded anchor to several merges.

    ``total`` is the number of suffixes, and ``crowded`` that of suffixes at anchors of very many.
    Merges from number ``whole`` on take crowded anchors only.
    """

    def __init__(self, total: int, crowded: int, part_suffixes: int):
        self.share = _crowd(part_suffixes)
        self.whole = total // part_suffixes + 1
        self.merges = self.whole + (crowded // self.share + 1 if crowded else 0)

    def merge_of(self, code: np.ndarray, chunk: int, anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The merge for each anchor's code; a chunk of texts uses one of those of a crowded anchor.

        ``anchors`` are the crowded ones among the codes, with the number of their suffixes.
        """
        out = (code % np.uint64(self.whole)).astype(np.int64)
        if len(anchors):
            anchors, first = np.unique(anchors, return_index=True)
            shares = (counts[first] // self.share + 1).astype(np.uint64)
            code = code.view(np.int64)
            at = np.minimum(np.searchsorted(anchors, code), len(anchors) - 1)
            dealt = anchors[at] == code
            own = np.uint64(chunk % (1 << 32)) % shares[at[dealt]]
            own = tx.mixed(code[dealt].view(np.uint64) + own * np.uint64(_SPREAD))
            out[dealt] = self.whole + (own % np.uint64(self.merges - self.whole)).astype(np.int64)
        return out


def _repeated(rows: DataFrame, total: int, crowded: int, part_suffixes: int, length: int, seed: int) -> DataFrame:
    """Windows that occurred before, as ``doc`` with runs of windows ``low`` to ``high``."""
    deal = Deal(total, crowded, part_suffixes)

    def sort(batches):
        for batch in batches:
            keys, docs, places = batch["order"].to_numpy(), batch["doc"].to_numpy(), batch["places"]
            for chunk in tx.chunks(batch["text"], RUN_BYTES):
                own = places.slice(chunk.first_row, len(chunk.offsets) - 1)
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                if not len(row):
                    continue
                low, anchor, high = unpacked(own.flatten().to_numpy())
                first = chunk.offsets[row]
                body = chunk.data.tobytes()
                strings = [body[a:h] + body[b:a] for a, h, b in zip(
                    (first + anchor).tolist(), (first + high + length).tolist(), (first + low).tolist(),
                    strict=True)]
                row += chunk.first_row
                places_of = np.stack([keys[row], docs[row], anchor, anchor - low, anchor - high,
                                      high + length - anchor], axis=1)
                begin = first + anchor
                many = batch["crowded"].slice(chunk.first_row, len(own)).flatten()
                part = deal.merge_of(tx.span_codes(tx.prefix_codes(chunk.data), begin, begin + seed),
                                     int(docs[chunk.first_row]), many.field("anchor").to_numpy(),
                                     many.field("count").to_numpy())
                tagged = [(p, x, n) for p, x, n in zip(part.tolist(), strings, places_of[:, 5].tolist(), strict=True)]
                order = sorted(range(len(tagged)), key=tagged.__getitem__)
                group = np.cumsum([0, *(tagged[i] != tagged[j] for i, j in zip(order[1:], order, strict=False))])
                places_of, part = places_of[order], part[order]
                early = _earliest(group, places_of)
                settled = _spans(places_of[~early])
                keep = np.flatnonzero(early)
                keep = keep[np.r_[True, np.diff(group[keep]) > 0]]
                places_of, part = places_of[keep], part[keep]
                strings = [strings[order[i]] for i in keep]
                shared = common_prefixes(strings)
                cuts = np.flatnonzero(np.r_[True, np.diff(part) > 0, True])
                shared[cuts[:-1]] = 0
                rest = [x[n:] for x, n in zip(strings, shared.tolist(), strict=True)]
                runs = [{"group": int(part[a]), "shared": shared[a:b].astype(np.uint8).tobytes(),
                         "rest": b"".join(rest[a:b]),
                         "lengths": np.array([len(x) for x in rest[a:b]], np.uint8).tobytes(),
                         "places": places_of[a:b, :2].tobytes() + places_of[a:b, 2:].astype(np.int32).tobytes()}
                        for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                if len(settled):  # these pass the merge, in a group of their own
                    runs.append({"group": -1 - abs(int(docs[chunk.first_row]) >> 1), "spans": settled.to_pylist()})
                yield pa.RecordBatch.from_pylist(runs, _RUN)

    def merge(batches):
        for found in merged(batches):
            none = [pa.nulls(len(found), pa.int64())] * (len(_FOUND) - found.num_columns)
            yield pa.RecordBatch.from_arrays([*found.columns, *none], _FOUND.names)

    def merged(batches):
        for part in groups(batches):
            for spans in part["spans"].to_pylist():
                if spans:
                    yield pa.RecordBatch.from_pylist(spans, _SPAN)
            if part["group"][0].as_py() < 0:
                continue
            runs, places = [], []
            for shared, rest, lengths, place in zip(*(part[x].to_pylist() for x in (
                    "shared", "rest", "lengths", "places")), strict=True):
                ends = np.cumsum(np.frombuffer(lengths, np.uint8), dtype=np.int64).tolist()
                runs.append(Run(list(shared), [rest[a:b] for a, b in zip([0, *ends], ends, strict=False)]))
                n = len(shared)
                places.append(np.concatenate([np.frombuffer(place, np.int64, 2 * n).reshape(n, 2),
                                              np.frombuffer(place, np.int32, 4 * n, 16 * n).reshape(n, 4)], axis=1))
            first = np.cumsum([0, *map(len, places)]).tolist()
            places = np.concatenate(places)
            at = first[:-1]
            strings, shared, order = [], [], []
            for run, same, string in merge_runs(runs):
                strings.append(string)
                shared.append(same)
                order.append(at[run])
                at[run] += 1
            places, shared = places[order], np.array(shared)
            size = np.fromiter(map(len, strings), np.int64, len(strings))
            equal = (shared[1:] == size[1:]) & (size[1:] == size[:-1]) & (places[1:, 5] == places[:-1, 5])
            group = np.cumsum(np.r_[0, ~equal])
            early = _earliest(group, places)
            yield _spans(places[~early])
            keep = np.flatnonzero(early)
            keep = keep[np.r_[True, np.diff(group[keep]) > 0]]
            # the prefix shared with the last one kept is the shortest since then
            shared = np.minimum.reduceat(shared, np.r_[0, keep[:-1] + 1])
            yield from _shared_windows([strings[i] for i in keep], shared, places[keep], length, seed,
                                       part["group"][0].as_py() >= deal.whole)

    found = (rows.select(F.coalesce(F.col("key").cast("long"), F.lit(_LAST)).alias("order"), "doc", "text",
                         "places", "crowded")
             .mapInArrow(sort, "group long, shared binary, rest binary, lengths binary, places binary, "
                         "spans array<struct<doc: long, low: long, high: long>>")
             .repartition(deal.merges, "group").sortWithinPartitions("group")
             .mapInArrow(merge, ", ".join(f"{x} long" for x in _FOUND.names)))
    if not crowded:
        return found.select(_SPAN.names)
    return (found.repartition(F.coalesce("code", F.xxhash64("doc", "low")))
            .sortWithinPartitions("code", "check", "key", "doc", "low")
            .mapInArrow(_later_windows, "doc long, low long, high long"))


def _crowd(part_suffixes: int) -> int:
    """How many suffixes of one anchor a merge takes at most, about."""
    return max(part_suffixes // 4, 1)


_SPAN = pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])
_FOUND = pa.schema([*_SPAN, *((n, pa.int64()) for n in ("key", "code", "check"))])
_RUN = pa.schema([("group", pa.int64()), *((n, pa.binary()) for n in ("shared", "rest", "lengths", "places")),
                  ("spans", pa.list_(pa.struct(list(_SPAN))))])


def without_earlier_strings(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                            length: int = LENGTH, seed: int = SEED, carry: Sequence[str] = (),
                            whole_characters: bool = False, part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that occurred before.

    Texts are UTF-8 bytes. A byte is removed if a string of ``length`` bytes around it also
    starts earlier: in a text of a smaller integer ``key``, or before it in the same text;
    this is judged on the texts as they come in. Columns: ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other bytes. Null
    texts are empty, null keys come last, and different texts of one key are ordered by a
    fingerprint; rows that are repeated whole do not count as earlier than each other.
    The columns ``carry`` are passed on, others are left out. With ``whole_characters`` a
    character stays unless all its bytes are removed, so ``kept`` is a valid text.
    ``length`` is 127 at most. A merge takes about ``part_suffixes`` suffixes.
    """
    rows = keyed(docs, key, text, carry)
    repeated = saved(repeated_stretches(rows, lambda chunk: (
        stretches(tx.prefix_codes(chunk.data), chunk.offsets, length, seed), chunk.offsets)), "repeats")
    total = repeated.agg(F.sum(F.size("places"))).first()[0] or 0
    many = saved(repeated.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
                 .where(F.col("count") > _crowd(part_suffixes)), "crowded")
    crowded = many.agg(F.sum("count")).first()[0] or 0
    some = with_finds(rows, repeated.select("doc", "places"))
    if crowded:  # each text comes with those of its anchors that are crowded
        own = (repeated.select("doc", F.explode(F.array_distinct("anchors")).alias("anchor")).join(many, "anchor")
               .groupBy("doc").agg(F.collect_list(F.struct("anchor", "count")).alias("crowded")))
        some = with_finds(some, own, "left")
    else:
        some = some.withColumn("crowded", F.lit(None).cast("array<struct<anchor: long, count: long>>"))
    found = saved(_repeated(some, total, crowded, part_suffixes, length, seed).groupBy("doc").agg(
        F.collect_list(F.struct("low", "high")).alias("runs")), "runs")

    def cut(batches):
        for batch in batches:
            runs = batch["runs"].to_pylist()
            out = []
            for chunk in tx.chunks(batch["text"]):
                for i in range(len(chunk.offsets) - 1):
                    body, own = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]], runs[chunk.first_row + i]
                    if not own:
                        out.append((len(body), 0, 0, body.tobytes()))
                        continue
                    gone = covered(len(body), np.array([r["low"] for r in own]),
                                   np.array([r["high"] for r in own]), length)
                    if whole_characters:
                        first = np.flatnonzero((body & 0xC0) != 0x80)
                        gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(body))))
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((len(body), int(gone.sum()), spans, body[~gone].tobytes()))
            columns = zip(*out, strict=True) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *(pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.binary()],
                                                               strict=True))],
                [f.name for f in schema.fields])

    source = with_finds(rows, found, "left").select("key", *(f"carry_{i}" for i in range(len(carry))), "text", "runs")
    schema = StructType([*source.schema.fields[:-2], *(StructField(n, LongType()) for n in (
        "n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])
    return source.mapInArrow(cut, schema).toDF(key, *carry, "n_bytes", "n_removed", "n_spans", "kept")
