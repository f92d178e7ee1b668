"""Find licence notices in texts with a positional index of their rarest words.

Notices are templates of words. In every text the rarest licence words are looked up,
their templates' postings are intersected by relative position, and only there the
whole template is compared. A notice counts if enough of its words stand in place and
its key phrase is complete. How rare a word is, is counted over all texts first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm import text as tx


class Notice(NamedTuple):
    """Words of a licence notice; ``key`` is the part of it that must be complete."""

    label: str
    words: str
    key: str


# phrases that count wherever they stand
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
# opening words of common licence notices
NOTICES = [
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software "
           "foundation", "gnu affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification "
           "are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial 4 0"),
    Notice("cc-by-nc-sa-4.0", "licensed under a creative commons attribution noncommercial sharealike 4 0 "
           "international license", "creative commons attribution noncommercial sharealike 4 0"),
    Notice("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license",
           "creative commons attribution sharealike 4 0"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to",
           "waived all copyright and related or neighboring rights"),
    Notice("epl", "this program and the accompanying materials are made available under the terms of the "
           "eclipse public license", "eclipse public license"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("isc", "permission to use copy modify and distribute this software for any purpose with or without fee "
           "is hereby granted", "for any purpose with or without fee"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
           "fee is hereby granted", "and or distribute this software for any purpose with or without fee"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software "
           "foundation", "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the "
           "authors be held liable for any damages arising from the use of this software",
           "provided as is without any express or implied warranty"),
]
WORDS_IN_PLACE = 0.8
PROBES = 3


def _codes(words: str) -> np.ndarray:
    chunk = next(tx.chunks(pa.array([words])))
    return tx.words(chunk, tx.ALPHANUMERIC, fold_case=True).code


class _WordSet:
    """Finds the few words of a text that are in a small set."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.codes >> np.uint64(48)] = True

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the set's words in ``code``, and the number of each in the set."""
        at = np.flatnonzero(self.maybe[code >> np.uint64(48)])
        number = np.minimum(np.searchsorted(self.codes, code[at]), len(self.codes) - 1)
        same = self.codes[number] == code[at]
        return at[same], number[same]


class LicenceIndex:
    """Templates with, for each of their rarest words, the places where it stands in them."""

    def __init__(self, notices: list[Notice], rarity: dict[int, float]):
        self.notices = notices
        self.codes = [_codes(n.words) for n in notices]
        self.rarity = [np.array([rarity[int(c)] for c in codes]) for codes in self.codes]
        self.key = []
        postings: dict[int, list[tuple[int, int]]] = {}
        self.needed = np.empty(len(notices), np.int64)
        for t, (notice, codes) in enumerate(zip(notices, self.codes, strict=True)):
            key = _codes(notice.key)
            start = next(i for i in range(len(codes)) if (codes[i:i + len(key)] == key).all())
            self.key.append(slice(start, start + len(key)))
            # a notice is always probed within its key phrase, where no word may be missing
            inside = np.arange(start, start + len(key))
            probes = inside[np.argsort(-self.rarity[t][inside], kind="stable")][:PROBES]
            self.needed[t] = len(probes)
            for p in probes.tolist():
                postings.setdefault(int(codes[p]), []).append((t, p))
        self.words = _WordSet(np.array(list(postings), np.uint64))
        lists = [postings[int(c)] for c in self.words.codes]
        self.first = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
        self.template, self.position = np.array([x for y in lists for x in y]).T

    def matches(self, code: np.ndarray, first: np.ndarray):
        """Yields template, starts, and the share and summed rarity of the words in place."""
        at, number = self.words.find(code)
        count = self.first[number + 1] - self.first[number]
        posting = np.repeat(self.first[number] - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.repeat(at, count) - self.position[posting]
        row = np.searchsorted(first, np.repeat(at, count), "right") - 1
        template = self.template[posting]
        for t, words in enumerate(self.codes):
            mine = template == t
            places, example, votes = np.unique(start[mine], return_index=True, return_counts=True)
            agreed = votes == self.needed[t]
            places, rows = places[agreed], row[mine][example[agreed]]
            if not len(places):
                continue
            there = places[:, None] + np.arange(len(words))
            inside = (there >= first[rows][:, None]) & (there < first[rows + 1][:, None])
            same = inside & (code[np.clip(there, 0, len(code) - 1)] == words)
            share = same.mean(axis=1)
            good = (share >= WORDS_IN_PLACE) & same[:, self.key[t]].all(axis=1)
            yield t, rows[good], np.maximum(places, first[rows])[good], (same @ self.rarity[t])[good]


def word_rarity(docs: DataFrame, text: str, notices: list[Notice]) -> dict[int, float]:
    """For each word of the notices the logarithm of how few of all texts have it."""
    words = _WordSet(np.concatenate([_codes(n.words) for n in notices]))

    def count(batches):
        texts, found = 0, np.zeros(len(words.codes), np.int64)
        for batch in batches:
            for chunk in tx.chunks(batch.column(0)):
                w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
                at, number = words.find(w.code)
                row = np.searchsorted(w.first, at, "right") - 1
                pairs = np.unique(row * len(found) + number)
                found += np.bincount(pairs % len(found), minlength=len(found))
            texts += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, len(found)), pa.int32()), pa.array([texts, *found.tolist()])], ["word", "texts"])

    counts = (docs.select(F.col(f"`{text}`").cast("string"))
              .mapInArrow(count, "word int, texts long").groupBy("word").agg(F.sum("texts")))
    by_word = dict(counts.collect())  # one row for each word of the notices
    total = by_word.pop(-1, 0)
    return {int(c): float(np.log((total + 1) / (by_word.get(i, 0) + 1)) + 0.1)
            for i, c in enumerate(words.codes)}


_FOUND = ArrayType(StructType([StructField("label", StringType()), StructField("start", IntegerType())]))


def find_licences(docs: DataFrame, *, text: str = "text", phrases: list[Notice] | None = None,
                  notices: list[Notice] | None = None) -> DataFrame:
    """``docs`` with the licence phrases and notices of each whole text.

    Adds ``n_words``, ``phrases`` and ``notices`` (label and first word of each place
    found, in text order) and ``score``, from 0 without any to nearly 1 for a long notice
    of rare words. Words are runs of letters and digits, without case. Null and empty
    texts have none. Rows may repeat, and each keeps its other columns; added columns
    replace input columns of the same name.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    every = phrases + notices
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(every, word_rarity(docs, text, every)))

    def scan(column):
        n_words = []
        found = [[], []]
        for kind in found:
            kind.extend([] for _ in range(len(column)))
        rarest = np.zeros(len(column))
        for chunk in tx.chunks(column):
            w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
            n_words.append(np.diff(w.first))
            for t, rows, starts, rarity in index.value.matches(w.code, w.first):
                kind = found[t >= len(phrases)]
                np.maximum.at(rarest, rows + chunk.first_row, rarity)
                for row, start in zip(rows.tolist(), (starts - w.first[rows]).tolist(), strict=True):
                    kind[row + chunk.first_row].append((start, every[t].label))
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32())]))
        lists = [pa.array([[{"label": x, "start": s} for s, x in sorted(r)] for r in rows], kind)
                 for rows in found]
        return [pa.array(np.concatenate([np.empty(0, np.int64), *n_words])), *lists,
                pa.array(1 - np.exp(-rarest / 10))]

    fields = [StructField("n_words", LongType()), StructField("phrases", _FOUND),
              StructField("notices", _FOUND), StructField("score", DoubleType())]
    return tx.add_columns(docs, [F.col(f"`{text}`").cast("string")], fields, lambda: scan)
