"""Encode whole texts with a tokenizer file, each distinct piece of text only once.

Texts are cut where every tokenizer that splits letters, punctuation and white space
apart has a boundary anyway: between a letter and punctuation, before a single blank,
around a single line break. A special token that stands in a text is a piece of its own.
The tokens of a text are then the tokens of its pieces, one after the other, and repeated
pieces are looked up instead of encoded again.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import text as tx

KNOWN_BYTES = 32 << 20  # token ids of known pieces that a worker keeps from one task to the next
_RECENT_BITS = 18

_LETTER = tx.byte_class((0x41, 0x5A), (0x61, 0x7A))
_APOSTROPHE = tx.byte_class((0x27, 0x27))
_PUNCTUATION = tx.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)) & ~_APOSTROPHE
_PRINTED = tx.byte_class((0x21, 0x7E))


def read_tokenizer(path: str) -> str:
    """The tokenizer's description, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _special_spans(chunk: tx.Chunk, special: re.Pattern[bytes]) -> list[tuple[int, int]]:
    """Where special tokens stand, each inside one row."""
    body, found, at = chunk.data.tobytes(), [], 0
    while match := special.search(body, at):
        start, end = match.span()
        inside = end <= chunk.offsets[np.searchsorted(chunk.offsets, start, "right")]
        if inside:
            found.append((start, end))
        at = end if inside else start + 1
    return found


def _cuts(chunk: tx.Chunk, special: re.Pattern[bytes] | None) -> np.ndarray:
    """Positions where a piece starts; every non-empty row starts one."""
    data = np.append(chunk.data, np.zeros(2, np.uint8))
    cut = np.zeros(len(data), bool)
    letter = _LETTER[data]
    # accented Latin letters take two bytes; the signs for times and division lie among them
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[:-1] |= accented
    letter[1:] |= accented
    mark = _PUNCTUATION[data]
    cut[1:] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    printed = letter | _PRINTED[data]
    alone = printed[:-2] & printed[2:]
    cut[1:-1] |= alone & ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A))
    cut[2:] |= alone & (data[1:-1] == 0x0A)
    for start, end in _special_spans(chunk, special) if special else ():
        cut[start + 1:end] = False
        cut[[start, end]] = True
    cut[chunk.offsets] = True
    return np.flatnonzero(cut[:len(chunk.data)])


class _Pieces:
    """Pieces of text by their 64-bit codes, with their token ids."""

    def __init__(self):
        self.codes = np.empty(0, np.uint64)  # sorted
        self.slots = np.empty(0, np.int32)
        self.recent_codes = np.zeros(1 << _RECENT_BITS, np.uint64)
        self.recent_slots = np.zeros(1 << _RECENT_BITS, np.int32)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def add(self, codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Add pieces that are not known yet, in ascending order of their codes."""
        slots = np.arange(len(codes), dtype=np.int32) + np.int32(len(self.codes))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.codes, codes)
        self.codes, self.slots = np.insert(self.codes, at, codes), np.insert(self.slots, at, slots)

    def size(self) -> int:
        return self.codes.nbytes + self.slots.nbytes + self.begin.nbytes + self.ids.nbytes


_known: dict[bytes, _Pieces] = {}  # of the tokenizer that this process used last


class Encoder:
    """A tokenizer that encodes each piece once and looks it up from then on.

    The tokenizer lives as long as its task. Known pieces stay for the worker's next tasks; above
    ``KNOWN_BYTES`` they are dropped after the chunk and learnt anew.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(spec)
        special = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len)
        self.special = re.compile(b"|".join(map(re.escape, special[::-1]))) if special else None
        self.name = hashlib.sha256(spec.encode()).digest()

    def _forget(self) -> None:
        _known.clear()
        _known[self.name] = _Pieces()

    def _slots(self, known: _Pieces, chunk: tx.Chunk, start, end, codes: np.ndarray) -> np.ndarray:
        """The slot of every piece: from the table of recent ones, from all known ones, or learnt now."""
        recent = (codes >> np.uint64(64 - _RECENT_BITS)).astype(np.int64)
        out = known.recent_slots[recent]
        missed = np.flatnonzero(known.recent_codes[recent] != codes)
        distinct, example, which = np.unique(codes[missed], return_index=True, return_inverse=True)
        example = missed[example]
        at = np.searchsorted(known.codes, distinct)
        new = np.append(known.codes, np.uint64(0))[at] != distinct
        if new.any():
            body = chunk.data.tobytes()
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)
            pieces = [body[s:e].decode() for s, e in spans]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            known.add(distinct[new], lengths, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        found = known.slots[np.searchsorted(known.codes, distinct)]
        known.recent_codes[recent[example]], known.recent_slots[recent[example]] = distinct, found
        out[missed] = found[which]
        return out

    def encode(self, chunk: tx.Chunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, ``end_id`` after each, and the place where each row starts."""
        rows = len(chunk.offsets) - 1
        start = _cuts(chunk, self.special)
        end = np.append(start[1:], len(chunk.data))
        codes = tx.span_codes(tx.prefix_codes(chunk.data), start, end)
        if self.name not in _known:  # none yet, or those of another tokenizer
            self._forget()
        known = _known[self.name]
        slot = self._slots(known, chunk, start, end, codes)
        first = np.searchsorted(start, chunk.offsets)
        begin, length = known.begin[slot], known.begin[slot + 1] - known.begin[slot]
        before = np.concatenate([[0], np.cumsum(length)])
        # every row also has its end id, which shifts all rows behind it
        shift = np.repeat(np.arange(rows), np.diff(first))
        out = np.full(before[-1] + rows, end_id, np.uint32)
        source = np.repeat(begin - before[:-1], length) + np.arange(before[-1])
        out[np.arange(before[-1]) + np.repeat(shift, length)] = known.ids[source]
        if known.size() > KNOWN_BYTES:
            self._forget()
        return out, before[first] + np.arange(rows + 1)
