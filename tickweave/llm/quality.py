"""Supervised subword embeddings for document quality.

Every document is the average of learned vectors of its hashed words, word pairs and
character n-grams; a softmax layer turns the average into class probabilities. Training
is stochastic gradient descent in numpy on a bounded sample of labelled documents.
Scoring folds the output layer into one number per hashed feature, so a whole text costs
a few vector operations per byte in each worker.

Null or empty texts have no features and score by the output layer's bias, close to the
class balance. Equal texts score alike. Without any labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .textarrays import SpanHasher, mixed, runs, sums_by_document, text_bytes, text_slices

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Labelled documents used for training at most.
MAX_TRAINING_DOCS = 4000
EPOCHS = 8
RATE = 20.0
CHARACTER_GRAMS = (3, 4)


def features(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """(byte positions, bucket numbers) of each kind of feature, and the documents' offsets.

    A word pair's bucket comes from the exclusive or of its words' hashes, so that all
    pairs of one word repeated share a bucket.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return [], offsets
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = runs(~blank, offsets)
    found = []
    if len(starts):
        words = SpanHasher(data)(starts, ends)
        same = np.searchsorted(offsets, starts[1:], "right") == np.searchsorted(offsets, starts[:-1], "right")
        pairs = mixed((words[1:] ^ words[:-1])[same] + np.uint64(1))
        found += [(starts, (words % BUCKETS).astype(np.int32)),
                  (starts[1:][same], (pairs % BUCKETS).astype(np.int32))]
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    for n in CHARACTER_GRAMS:
        if len(data) < n:
            continue
        code = np.full(len(data) - n + 1, n, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) + folded[k: len(data) - n + 1 + k]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)
        inside = np.ones(len(code), bool)       # grams that reach into the next document go
        for k in range(1, n):
            cut = offsets[1:-1] - k
            inside[cut[(cut >= 0) & (cut < len(code))]] = False
        found.append((np.flatnonzero(inside), code[inside].astype(np.int32)))
    return found, offsets


@dataclass
class QualityModel:
    """One number per hashed feature, and the bias, on the scale of log odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        found, offsets = features(texts)
        total = np.zeros(len(offsets) - 1)
        count = np.zeros(len(offsets) - 1)
        for positions, buckets in found:
            total += sums_by_document(self.weights[buckets], positions, offsets)
            cuts = np.searchsorted(positions, offsets)
            count += np.diff(cuts)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the embeddings and the softmax layer on whole labelled texts."""
    if not len(labels):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rng = np.random.default_rng(seed)
    documents = []
    for i in range(0, len(labels), 500):
        found, offsets = features(texts.slice(i, 500))
        cuts = [np.searchsorted(p, offsets) for p, _ in found]
        for d in range(len(offsets) - 1):
            own = [b[c[d]: c[d + 1]] for (_, b), c in zip(found, cuts)]
            ids, counts = np.unique(np.concatenate(own) if own else np.zeros(0, np.int32), return_counts=True)
            documents.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.uniform(-1, 1, (2, DIMENSIONS)).astype(np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias = np.log(np.array([1 - share, share], np.float32))
    steps, done = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for d in rng.permutation(len(labels)):
            rate = 1 - done / steps
            done += 1
            ids, part = documents[d]
            if not len(ids):
                continue
            hidden = part @ vectors[ids]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = -chance / chance.sum()
            error[labels[d]] += 1
            back = error @ output
            output += 0.2 * rate * np.outer(error, hidden)
            bias += 0.02 * rate * error
            vectors[ids] += RATE * rate * part[:, None] * back
    weights = vectors @ (output[1] - output[0])
    return QualityModel(weights.astype(np.float32), float(bias[1] - bias[0]))


def score_documents(docs, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"):
    """Add ``score``, the probability that a document's label is 1, to (id, score) rows."""
    from pyspark.sql import functions as F

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shared.value.score(part.column("text")))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
