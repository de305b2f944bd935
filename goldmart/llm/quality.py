"""Quality classifier over learned vectors of words and of the character n-grams inside them.

A text is the average of its words' hashed vectors and a softmax layer over
that average gives the score; both are trained together by stochastic gradient
descent. Training takes a bounded sample of labelled texts. Scoring takes every
whole text: as average and output layer are linear, the trained vectors fold
into one number for each hash bucket, so a word costs one look-up after it has
been seen once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features of a text besides its words: its end, and a word that repeats the one before it.
END, AGAIN = "</s>", "</again>"
NGRAMS = (3, 4)
#: Words whose features are remembered at a time; training, which shares its process with Spark's driver, remembers a tenth.
REMEMBERED = 1_000_000


class Model(NamedTuple):
    """``vectors`` (buckets x size) and ``output`` (size x 2 classes)."""

    vectors: np.ndarray
    output: np.ndarray


def word_features(word: str, buckets: int) -> list[int]:
    """Hash buckets of a word and of the character n-grams in it."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [crc32(g.encode()) % buckets for g in (word, *grams)]


def _words(text: str) -> list[str]:
    words = text.split()
    return [*words, *(AGAIN for a, b in zip(words, words[1:]) if a == b), END]


def _text_features(text: str, word: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and the share of each; ``word`` gives the features of a word."""
    counts = Counter(_words(text))
    each = [word(w) for w in counts]
    features, where = np.unique(np.concatenate(each), return_inverse=True)
    shares = np.bincount(where, np.repeat(list(counts.values()), [len(f) for f in each])).astype("f4")
    return features, shares / shares.sum()


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(texts: list[str], labels: list[int], size: int = 8, buckets: int = 1 << 18, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit a model to texts labelled 0 or 1. Without texts, every score is one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype("f4")
    output = np.zeros((size, 2), "f4")
    word = lru_cache(REMEMBERED // 10)(lambda w: np.array(word_features(w, buckets), "i4"))
    known = [_text_features(t, word) for t in texts]
    steps = epochs * len(known)
    for step in range(steps):
        if step % len(known) == 0:
            order = rng.permutation(len(known))
        i = order[step % len(known)]
        features, shares = known[i]
        hidden = shares @ vectors[features]
        error = np.eye(2, dtype="f4")[labels[i]] - _softmax(hidden @ output)
        now = rate * (1 - step / steps)
        # Scaled by the features' weight, so that long and short texts move their average alike.
        vectors[features] += np.outer(shares / (shares @ shares), now * (output @ error))
        output += now * np.outer(hidden, error)
    return Model(vectors, output)


class _Scorer(dict):
    """Numbers words in order of appearance and keeps each one's summed score and count of features."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights, self.sums, self.sizes = weights, [], []

    def __missing__(self, word: str) -> int:
        features = word_features(word, len(self.weights))
        self.sums.append(float(self.weights[features].sum()))
        self.sizes.append(len(features))
        self[word] = len(self.sums) - 1
        return self[word]

    def score(self, texts: pd.Series) -> np.ndarray:
        words = [_words(text) for text in texts]
        starts = np.cumsum([0, *map(len, words)])[:-1]
        numbers = np.fromiter((self[w] for each in words for w in each), np.int64)
        sums, sizes = (np.add.reduceat(np.array(x, "f8")[numbers], starts) for x in (self.sums, self.sizes))
        return 1 / (1 + np.exp(-np.clip(sums / sizes, -500, 500)))


def quality_score(text: Column, model: Model) -> Column:
    """Probability of label 1 for each text, 0 to 1. A null text counts as empty."""
    weights = model.vectors @ (model.output[:, 1] - model.output[:, 0])

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(weights)
        for texts in batches:
            parts = [texts[i : i + 500] for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([scorer.score(part) for part in parts] or [np.empty(0)]))
            if len(scorer) > REMEMBERED:
                scorer = _Scorer(weights)

    return scores(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, drawn by hash, from whose labels nothing is learned. A null id is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, max_chars: int = 100_000) -> Model:
    """Train on at most ``max_rows`` labelled texts of up to ``max_chars`` characters, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left out).
    The two limits bound what the training process holds in memory.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.char_length("text") <= max_chars)
    rows = texts.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return train([r["text"] for r in rows], [int(r["label"]) for r in rows])
