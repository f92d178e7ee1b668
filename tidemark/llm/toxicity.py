"""Score texts for toxicity with subword embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams and of the word itself,
so unseen spellings share vectors with known ones. A passage is the average of its
words, and a linear softmax over the two classes scores it. Vectors and softmax are
trained together with numpy on a bounded sample of labelled texts. A text is as toxic as
its few most toxic passages: insults count the same in a long text as in a short one,
while a single odd word does not condemn a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tidemark.llm import text as tx

# lengths in bytes of the n-grams taken anywhere in a word, and of those taken at its start
INNER_GRAMS, LEADING_GRAMS = (3, 5), (3, 5, 7)
BUCKET_BITS = 17
PASSAGE_WORDS = 2
TOP_PASSAGES = 3
SAMPLE_PER_CLASS = 2000
TOXIC = 0.3  # texts from this score on count as toxic
_CHUNK_BYTES = 1 << 20


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + count[i] - 1`` for each ``i``, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' n-grams and of the words themselves, and where each word's begin."""
    prefix = tx.prefix_codes(tx.LOWER[data])
    length = end - start
    one = np.ones(len(length), np.int64)
    kinds = [(0, one), *((n, np.maximum(length - n + 1, 0)) for n in INNER_GRAMS),
             *((n, one * (length >= n)) for n in LEADING_GRAMS)]
    first = np.concatenate([[0], np.cumsum(sum(count for _, count in kinds))])
    buckets = np.empty(first[-1], np.int64)
    at = first[:-1].copy()
    for kind, (n, count) in enumerate(kinds):
        begin = _spread(start, count)
        codes = tx.span_codes(prefix, begin, begin + n if n else end)
        if kind not in range(1, 1 + len(INNER_GRAMS)):  # whole words and leading n-grams stand apart
            codes = tx.mixed(codes + np.uint64(1 + (n > 0)))
        buckets[_spread(at, count)] = codes >> np.uint64(64 - BUCKET_BITS)
        at += count
    return buckets, first


def _passages(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into passages: each passage's first word, and each text's first passage."""
    count = -(-np.diff(first_word) // PASSAGE_WORDS)
    first = np.concatenate([[0], np.cumsum(count)])
    number = _spread(np.zeros(len(count), np.int64), count)
    return np.append(np.repeat(first_word[:-1], count) + number * PASSAGE_WORDS, first_word[-1]), first


def _means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Averages of neighbouring values; no group is empty."""
    if len(first) < 2:
        return np.empty(0)
    return np.add.reduceat(values, first[:-1]) / np.diff(first)


def _top_passages(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``TOP_PASSAGES`` highest scores of each text: their places, and the text of each."""
    size = np.diff(first)
    full = np.flatnonzero(size)
    left, places = scores.copy(), [np.empty(0, np.int64)]
    for taken in range(TOP_PASSAGES if len(full) else 0):
        best = np.maximum.reduceat(left, first[full])
        at = np.flatnonzero(left == np.repeat(best, size[full]))
        # the first of equal ones, in texts that have any left
        at = at[np.searchsorted(at, first[full[size[full] > taken]])]
        left[at] = -np.inf
        places.append(at)
    top = np.concatenate(places)
    return top, np.searchsorted(first, top, "right") - 1


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class ToxicityModel(NamedTuple):
    """For each subword bucket its vector's part in the difference of the two class scores."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic class for each text; 0 for a text without words."""
        out = np.zeros(len(column))
        for chunk in tx.chunks(column, _CHUNK_BYTES):
            w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
            buckets, first = _subwords(chunk.data, w.start, w.end)
            first_word, first_passage = _passages(w.first)
            passages = _means(_means(self.weights[buckets], first), first_word)
            top, text = _top_passages(passages, first_passage)
            n, total = np.bincount(text), np.bincount(text, passages[top])
            full = np.flatnonzero(n)
            out[chunk.first_row + full] = _probability(total[full] / n[full] + self.bias)
        return out


def _vocabulary(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts as numbers, words in each text, and the subwords of each different word.

    Texts are read in small chunks, and only their different words are kept.
    """
    spelling: dict[int, bytes] = {}
    codes, counts = [], []
    for chunk in tx.chunks(pa.array(texts, pa.large_string()), _CHUNK_BYTES):
        w = tx.words(chunk, tx.ALPHANUMERIC, fold_case=True)
        body = chunk.data.tobytes()
        distinct, example = np.unique(w.code, return_index=True)
        for code, start, end in zip(distinct.tolist(), w.start[example].tolist(), w.end[example].tolist(),
                                    strict=True):
            if code not in spelling:
                spelling[code] = body[start:end]
        codes.append(w.code)
        counts.append(np.diff(w.first))
    known = np.array(sorted(spelling), np.uint64)
    buckets, sizes = [np.empty(0, np.int32)], []
    for at in range(0, len(known), 1 << 15):
        words = [spelling[c] for c in known[at:at + (1 << 15)].tolist()]
        length = np.array([len(x) for x in words])
        end = np.cumsum(length)
        found, first = _subwords(np.frombuffer(b"".join(words), np.uint8), end - length, end)
        buckets.append(found.astype(np.int32))
        sizes.append(np.diff(first))
    word = np.searchsorted(known, np.concatenate(codes)).astype(np.int32)
    return word, np.concatenate(counts), np.concatenate(buckets), np.cumsum(
        np.concatenate([[0], *sizes])).astype(np.int64)


def _distinct_passages(word: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each passage's sequence of words, and a passage that has it for each number."""
    words = np.diff(first_word)
    number, example, base = np.zeros(len(words), np.int64), np.arange(len(words)), int(word.max()) + 2
    for n in range(PASSAGE_WORDS):
        longer = words > n
        following = np.zeros(len(words), np.int64)
        following[longer] = word[first_word[:-1][longer] + n] + 1
        _, example, number = np.unique(number * base + following, return_index=True, return_inverse=True)
    return number, example


def train(texts: list[str | None], labels: list[int], shares: tuple[float, float] = (0.5, 0.5), *,
          dimensions: int = 8, first_steps: int = 80, last_steps: int = 40, rate: float = 0.05,
          decay: float = 1e-6, fewest_texts: int = 5, seed: int = 1) -> ToxicityModel:
    """Fit vectors and softmax by Adam; ``shares`` are the classes' shares among all labelled texts.

    The first steps give every passage its text's label, the last ones score whole texts
    by their most toxic passages as they are then. Subwords of fewer than about
    ``fewest_texts`` texts keep no vector, as they would only tell single texts apart.
    Without texts of both classes every text with words scores 0 or 1.
    """
    if not texts:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -30.0)
    word, count, buckets, first = _vocabulary(texts)
    full = np.flatnonzero(count)
    y = np.array(labels, float)[full]
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 30.0 if 1 in y else -30.0)
    first_of_text = np.concatenate([[0], np.cumsum(count[full])])
    grams = np.diff(first)
    first_word, first_passage = _passages(first_of_text)
    words, passages = np.diff(first_word), np.diff(first_passage)
    weight = np.where(y == 1, shares[1] / max(y.sum(), 1), shares[0] / max((1 - y).sum(), 1))
    of_text = np.repeat(np.arange(len(y)), count[full])
    texts_with = np.bincount(np.unique(of_text * np.int64(len(grams)) + word) % len(grams), minlength=len(grams))
    common = np.bincount(buckets, np.repeat(texts_with, grams), 1 << BUCKET_BITS) >= fewest_texts
    # passages of the same words share their score, so each is computed once
    number, example = _distinct_passages(word, first_word)
    size = words[example]
    own = word[_spread(first_word[example], size)]
    first_own = np.concatenate([[0], np.cumsum(size)])
    share = np.repeat(weight / passages, passages)
    reach, toxic = np.bincount(number, share), np.bincount(number, share * np.repeat(y, passages))
    # the other subwords only count for the averages
    used = common[buckets]
    bucket, owner = (np.cumsum(common) - 1)[buckets[used]], np.repeat(np.arange(len(grams)), grams)[used]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))[common]
    classes = rng.normal(0, dimensions ** -0.5, (2, dimensions))
    bias = np.zeros(1)
    for phase, steps in enumerate((first_steps, last_steps)):
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, classes, bias)]
        for step in range(1, steps + 1):
            difference = classes[1] - classes[0]
            by_word = np.bincount(owner, (vectors @ difference)[bucket], len(grams)) / grams
            z = _means(by_word[own], first_own)
            if phase == 0:
                error = _probability(z + bias) * reach - toxic
            else:
                scores = z[number]
                top, text = _top_passages(scores, first_passage)
                n = np.bincount(text)
                part = (_probability(np.bincount(text, scores[top]) / n + bias) - y) * weight / n
                error = np.bincount(number[top], part[text], len(z))
            push = np.bincount(own, np.repeat(error / size, size), len(grams)) / grams
            pull = np.bincount(bucket, push[owner], len(vectors))
            slope = vectors.T @ pull
            gradients = (np.outer(pull, difference) + decay * vectors, np.stack([-slope, slope]),
                         np.array([error.sum()]))
            for p, g, (m, v) in zip((vectors, classes, bias), gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-12)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[common] = vectors @ (classes[1] - classes[0])
    return ToxicityModel(weights, float(bias[0]))


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
        label: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``sample_per_class`` labelled texts of each class, chosen by a hash of the key.

    Only ``labels`` rows with a key and label 0 or 1 count. The sample is the only thing
    that comes to the driver; its size does not grow with the tables.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")) \
        .where("key is not null and label in (0, 1)")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(sample_per_class)
              for value in (0, 1)]
    rows = (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
            .join(F.broadcast(chosen[0].union(chosen[1])), "key").select("key", "text", "label").collect())
    rows.sort(key=lambda r: (r.key, r.text or ""))
    total = max(sum(sizes.values()), 1)
    return train([r.text for r in rows], [r.label for r in rows],
                 (sizes.get(0, 0) / total, sizes.get(1, 0) / total))


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text",
          column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1.

    A null or empty text, or one without letters and digits, scores 0. An input column
    named like the new one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel(model.weights.astype(np.float32), model.bias))
    return tx.add_columns(docs, [F.col(f"`{text}`").cast("string")], [StructField(column, DoubleType())],
                          lambda: lambda texts: [pa.array(sent.value.scores(texts))])
