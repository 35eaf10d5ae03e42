"""Text quality classifier: supervised subword embeddings.

A document is the average of its learned word vectors; the vector of a word is
the average of the hashed vectors of the word and of its character n-grams. A
softmax over that average gives the probability of good text. Vectors and
weights are learned together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import text_slices

FIT_DOCUMENTS = 4000
BUCKETS = 1 << 17
WIDTH = 8
EPOCHS = 12
CACHED_WORDS = 300_000
BYTES_AT_ONCE = 1 << 19


def _grams(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, key of the n bytes from each byte on) for n from 2 to 4; the last n - 1 keys are of fewer bytes."""
    gram = points + np.uint64(1)
    for n in (2, 3, 4):
        gram[: 1 - n] = gram[: 1 - n] * np.uint64(257) + points[n - 1 :] + np.uint64(1)
        yield n, gram


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def word_features(words: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character n-grams of 2 to 4 bytes, with
    marks for its begin and end, word after word; and where each word's begin."""
    marked = [b"<" + word + b">" for word in words]
    points = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(points))
    keys = np.zeros((len(points), 4), np.uint64)
    used = np.zeros((len(points), 4), bool)
    for n, gram in _grams(points):
        keys[:, n - 2] = gram
        used[:, n - 2] = left >= n
    keys[ends - sizes, 3] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    used[ends - sizes, 3] = True
    counts = np.add.reduceat(used.sum(axis=1), ends - sizes)
    return _buckets(keys[used], buckets), np.cumsum(counts) - counts


def long_word_features(word: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket is among the features of one word, taken slice by slice."""
    marked = b"<" + word + b">"
    total = np.bincount(_buckets(np.array([xxhash.xxh3_64_intdigest(word)], np.uint64), buckets), minlength=buckets)
    for begin in range(0, len(marked), BYTES_AT_ONCE):
        # Three more bytes complete the n-grams that begin at the end of the slice.
        points = np.frombuffer(marked[begin : begin + BYTES_AT_ONCE + 3], np.uint8).astype(np.uint64)
        for n, gram in _grams(points):
            own = gram[: max(0, min(BYTES_AT_ONCE, len(points) - n + 1))]
            total += np.bincount(_buckets(own, buckets), minlength=buckets)
    return total


def _by_length(words: list[bytes]) -> tuple[list[list[bytes]], list[bytes]]:
    """Words in lists of about BYTES_AT_ONCE, and those that are longer by themselves."""
    short = [word for word in words if len(word) <= BYTES_AT_ONCE]
    part = np.cumsum(np.fromiter(map(len, short), np.int64, len(short))) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(short)]
    return [short[i:j] for i, j in zip(edges, edges[1:]) if j > i], [w for w in words if len(w) > BYTES_AT_ONCE]


class QualityModel:
    """Hashed vectors and softmax weights; scores are the second class's probability."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray):
        self.vectors, self.weights = vectors, weights
        # Each bucket's share in the difference of the two classes.
        self.margins = vectors @ (weights[:-1, 1] - weights[:-1, 0])
        self.words: dict[bytes, float] = {}

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probabilities from 0 to 1. A text without words gets that of a zero average."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [(text or b"").split() for text in texts]
        self._learn_margins(list(set().union(*split).difference(self.words)))
        means = [sum(map(self.words.__getitem__, words)) / max(1, len(words)) for words in split]
        bias = self.weights[-1, 1] - self.weights[-1, 0]
        return 1 / (1 + np.exp(-np.clip(np.array(means) + bias, -50, 50)))

    def _learn_margins(self, words: list[bytes]) -> None:
        parts, long = _by_length(words)
        for word in long:
            counts = long_word_features(word, len(self.margins))
            self.words[word] = float(counts @ self.margins.astype(float) / counts.sum())
        for part in parts:
            features, begins = word_features(part, len(self.margins))
            sums = np.add.reduceat(self.margins[features].astype(float), begins)
            self.words.update(zip(part, (sums / np.diff(begins, append=len(features))).tolist()))


def fit(texts: Iterable[str | None], labels: list[int], buckets: int = BUCKETS, epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Learn from labelled texts; labels are 0 and 1.

    Of each text only its averaged buckets are kept, at most `buckets` of them, so
    `texts` may be a stream of texts of any length. `labels` is read after it.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (buckets, WIDTH))
    weights = np.zeros((WIDTH + 1, 2))
    features: dict[bytes, tuple[np.ndarray, int | np.ndarray]] = {}  # buckets, and what a word's weight is divided by
    documents = []
    for text in texts:
        if len(features) > CACHED_WORDS:
            features.clear()
        words, counts = np.unique(np.array((text or "").encode().split(), object), return_counts=True)
        parts, long = _by_length([word for word in words.tolist() if word not in features])
        for part in parts:
            found, begins = word_features(part, buckets)
            features.update((w, (own, len(own))) for w, own in zip(part, np.split(found.astype(np.int32), begins[1:])))
        for word in long:
            total = long_word_features(word, buckets)
            own = np.flatnonzero(total).astype(np.int32)
            features[word] = own, total.sum() / total[own]
        ids, shares = [], []
        for word, n in zip(words.tolist(), counts.tolist()):
            own, divisor = features[word]
            ids.append(own)
            shares.append(np.full(len(own), n / divisor))
        if ids:
            bucket, at = np.unique(np.concatenate(ids), return_inverse=True)
            documents.append((bucket, np.bincount(at, np.concatenate(shares)) / counts.sum()))
        else:
            documents.append((np.zeros(0, np.int32), np.zeros(0)))
    steps, step = epochs * len(documents), 0
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            bucket, share = documents[i]
            rate = 1 - step / steps
            step += 1
            hidden = np.append(share @ vectors[bucket], 1.0)
            logits = hidden @ weights
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            back = weights[:-1] @ chance
            weights -= 0.5 * rate * np.outer(hidden, chance)
            # Averages spread a document's gradient thinly over its buckets.
            vectors[bucket] -= 20 * rate * np.outer(share, back)
    return QualityModel(vectors, weights)


def fit_from_tables(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    most: int = FIT_DOCUMENTS,
) -> QualityModel:
    """Fit on at most `most` labelled documents, picked by a hash of their key.

    Texts are whole and pass through one at a time. Rows with a null or other
    label are not used.
    """
    usable = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    picked = usable.orderBy(F.xxhash64(key), key).limit(most)
    sample = documents.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)
    marks = []

    def texts() -> Iterator[str | None]:
        for row in sample.orderBy(F.xxhash64(key), key).toLocalIterator():
            marks.append(row.label)
            yield row.text

    return fit(texts(), marks)


def score_documents(df: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) for each row's whole text; null counts as empty."""
    margins, weights = model.vectors.astype(np.float32), model.weights
    shared = df.sparkSession.sparkContext.broadcast((margins, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityModel(*shared.value)
        for batch in batches:
            for part in text_slices(batch, "text", 1_000_000):
                scores = own.score(part.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], ["key", "score"])

    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    return narrow.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
