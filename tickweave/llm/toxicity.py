"""Toxic spans and document scores from a linear-chain conditional random field.

A token is a run of letters; its features are the word and its leading characters, all
hashed. The field has two states, clean and toxic. Training tokens get their labels
from labelled documents: a token of a toxic document is toxic if one of its features
occurs almost only in toxic documents. Forward and backward messages give each token's
marginal probability of being toxic; a document's score follows from the expected number
of its toxic tokens, and its offending spans are the tokens above one half.

Null or empty texts have no tokens: no spans, and the score of a text without toxic
tokens. Equal texts score alike. Without toxic examples all scores are near zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .textarrays import SpanHasher, mixed, runs, sums_by_document, text_bytes, text_slices

BUCKETS = 1 << 19
#: Leading bytes of a word that count as features, next to the whole word.
PREFIXES = (4, 5, 6, 7)
#: Labelled documents used for training at most.
MAX_TRAINING_DOCS = 4000
#: A toxic feature occurs in so many toxic documents at least, and in clean ones at most
#: in this share of them. Of a document's toxic features those count that explain most
#: toxic documents: this share of its best one's count at least.
LEAST_DOCUMENTS, CLEAN_SHARE, BEST_SHARE = 3, 0.02, 0.3
EPOCHS, BATCH_DOCS, RATE = 4, 250, 0.5


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, document offsets, token starts and ends, and hashed features (tokens x kinds)."""
    data, offsets = text_bytes(texts)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = runs(((lower >= 97) & (lower <= 122)) | (lower >= 128), offsets)
    if not len(starts):
        return data, offsets, starts, ends, np.zeros((0, 1 + len(PREFIXES)), np.int32)
    span = SpanHasher(lower)
    hashed = [span(starts, ends)]
    hashed += [mixed(span(starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in PREFIXES]
    return data, offsets, starts, ends, np.stack([(h % BUCKETS).astype(np.int32) for h in hashed], 1)


def messages(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ steps[t] from a uniform start, each scaled to sum 1.

    ``steps`` is (n, 2, 2). The chain is cut into rows that advance together, keeping the
    product of each row's steps; the rows are then linked one after the other.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    height = -(-n // width)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (width * height - n, 2, 2))])
    grid = padded.reshape(height, width, 2, 2)
    product = np.empty((width, height, 2, 2))
    state = np.broadcast_to(np.eye(2), (height, 2, 2))
    for t in range(width):
        step = grid[:, t]
        state = state[:, :, :1] * step[:, :1, :] + state[:, :, 1:] * step[:, 1:, :]
        state = state / state.sum((1, 2), keepdims=True)
        product[t] = state
    entry = np.empty((height, 2))
    a = b = 0.5
    for row, ((p, q), (r, s)) in enumerate(product[-1].tolist()):
        entry[row] = a, b
        a, b = a * p + b * r, a * q + b * s
        a, b = a / (a + b), b / (a + b)
    out = entry[:, :1] * product[:, :, 0] + entry[:, 1:] * product[:, :, 1]
    out = np.swapaxes(out, 0, 1).reshape(-1, 2)[:n]
    return out / (out[:, :1] + out[:, 1:])


@dataclass
class ToxicityModel:
    """Emission weights by hashed feature, transition weights, and the score's two numbers."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, hashed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(toxic) of each token, and expected transitions (2 x 2) within documents."""
        if not len(hashed):
            return np.zeros(0), np.zeros((2, 2))
        emit = np.ones((len(hashed), 2))
        emit[:, 1] = np.exp(np.clip(self.weights[hashed].sum(1), -30, 30))
        move = np.exp(self.transitions)
        steps = np.where(first[:, None, None], 1.0, move[None]) * emit[:, None, :]
        ahead = messages(steps)
        behind = np.ones((len(hashed), 2))
        if len(hashed) > 1:
            behind[:-1] = messages(np.swapaxes(steps[:0:-1], 1, 2))[::-1]
            behind[np.append(first[1:], False)] = 1.0
        both = ahead * behind
        both /= both.sum(1, keepdims=True)
        inner = np.flatnonzero(~first)
        joint = ahead[inner - 1][:, :, None] * steps[inner] * behind[inner][:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        return both[:, 1], joint.sum(0)

    def read(self, texts: pa.Array):
        """Scores, and per text the code-point spans of tokens more likely toxic than not."""
        data, offsets, starts, ends, hashed = tokens(texts)
        toxic, _ = self.marginals(hashed, first_tokens(np.searchsorted(starts, offsets)))
        expected = sums_by_document(toxic, starts, offsets)
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        hit = np.flatnonzero(toxic > 0.5)
        base = points[offsets[np.searchsorted(offsets, starts[hit], "right") - 1]]
        where = np.searchsorted(starts[hit], offsets)
        return self.score(expected), points[starts[hit]] - base, points[ends[hit]] - base, where

    def score(self, expected: np.ndarray) -> np.ndarray:
        odds = self.slope * np.log(expected + 0.01) + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def token_labels(hashed: np.ndarray, document: np.ndarray, toxic_document: np.ndarray) -> np.ndarray:
    """Label tokens of toxic documents by features that occur almost only in such documents."""
    within, clean = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    ends = np.searchsorted(document, np.arange(len(toxic_document) + 1))
    for bad, a, b in zip(toxic_document, ends[:-1], ends[1:]):
        (within if bad else clean)[np.unique(hashed[a:b])] += 1
    explains = np.where((within >= LEAST_DOCUMENTS) & (clean <= CLEAN_SHARE * within), within, 0)
    own = explains[hashed].max(1)
    best = np.zeros(len(toxic_document), own.dtype)
    np.maximum.at(best, document, own)
    return toxic_document[document] & (own > 0) & (own >= BEST_SHARE * best[document])


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all tokens, and where each document's tokens end, a few texts at a time."""
    hashed, cuts = [np.zeros((0, 1 + len(PREFIXES)), np.int32)], [np.zeros(1, np.int64)]
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        _, offsets, starts, _, found = tokens(part.column("text"))
        hashed.append(found)
        cuts.append(cuts[-1][-1] + np.searchsorted(starts, offsets[1:]))
    return np.concatenate(hashed), np.concatenate(cuts)


def first_tokens(cuts: np.ndarray) -> np.ndarray:
    """Mark each document's first token, given where documents begin and end among all tokens."""
    first = np.zeros(cuts[-1], bool)
    first[cuts[:-1][cuts[:-1] < cuts[1:]]] = True
    return first


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the field on three quarters of the labelled texts and the document score on the rest."""
    hashed, cuts = document_features(texts)
    split = len(labels) * 3 // 4
    model = train_field(hashed[: cuts[split]], cuts[: split + 1], labels[:split])
    if not labels[split:].any():
        split = 0
    if model.weights.any():
        expected = np.zeros(len(labels))
        for d in range(split, len(labels), BATCH_DOCS):
            own = cuts[d: d + BATCH_DOCS + 1]
            chance, _ = model.marginals(hashed[own[0]: own[-1]], first_tokens(own - own[0]))
            total = np.concatenate(([0.0], np.cumsum(chance)))
            expected[d: d + len(own) - 1] = np.diff(total[own - own[0]])
        model.slope, model.shift = logistic_line(np.log(expected[split:] + 0.01), labels[split:])
    return model


def train_field(hashed: np.ndarray, cuts: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit emission and transition weights by gradient steps on batches of documents."""
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), 1.0, -3.0)
    if not len(hashed) or not labels.any():
        return model
    document = np.repeat(np.arange(len(labels)), np.diff(cuts))
    toxic = token_labels(hashed, document, labels.astype(bool))
    model.weights[:] = np.log(max(toxic.mean(), 1e-6)) / hashed.shape[1]
    first = first_tokens(cuts)
    seen, seen_moves = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(EPOCHS):
        for d in range(0, len(labels), BATCH_DOCS):
            part = slice(cuts[d], cuts[min(d + BATCH_DOCS, len(labels))])
            own, start, state = hashed[part], first[part], toxic[part].astype(int)
            if not len(own):
                continue
            chance, moves = model.marginals(own, start)
            slopes = np.bincount(own.ravel(), np.repeat(state - chance, own.shape[1]), BUCKETS)
            seen += slopes ** 2
            model.weights += RATE * slopes / np.sqrt(seen)
            inner = np.flatnonzero(~start)
            counted = np.bincount(2 * state[inner - 1] + state[inner], minlength=4).reshape(2, 2)
            seen_moves += (counted - moves) ** 2
            model.transitions += 0.1 * (counted - moves) / np.sqrt(seen_moves)
    return model


def logistic_line(x: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, by Newton's method."""
    rows = np.stack([x, np.ones(len(x))], 1)
    at = np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slopes = rows.T @ (labels - chance) - ridge * at
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(2)
        at += np.clip(np.linalg.solve(curve, slopes), -3, 3)
    return float(at[0]), float(at[1])


def score_documents(docs, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"):
    """Each document's toxicity score and offending spans (start, end in code points)."""
    from pyspark.sql import functions as F

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                score, start, end, where = shared.value.read(part.column("text"))
                spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                                   ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(where, pa.int32()), spans)], ["id", "score", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, score double, spans array<struct<start: bigint, end: bigint>>"
    return rows.mapInArrow(scored, schema).withColumnRenamed("id", id_col)
