"""A text quality classifier: a factorisation machine over words, structure and size.

Besides a weight, every feature has a short vector; the interaction of two
features is the product of their vectors. The sum over all pairs is half of the
squared sum less the sum of squares, so a text is scored in time linear in its
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .training import Adam, SparseRows, labelled_sample, sigmoid, trained
from .words import RollingHash, Words, flat, mix, pieces, split_words

BITS = 16
SIZE = 4
EPOCHS = 15
BATCH = 128
STATISTICS = 14
COLUMNS = STATISTICS + (1 << BITS)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000, text: str = "text", key: str = "doc_id", label: str = "quality") -> dict[str, np.ndarray]:
    """Fit on about `rows` labelled texts (0 or 1), none of them held out."""
    return trained(labelled_sample(docs, labels, label, rows, text, key), _fit)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Each row's columns in `row`, and `score`: the chance that its whole text is of good quality.

    Null counts as an empty text; all empty texts get the same score.
    """
    out = docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = _features(piece.column("text"), model["centre"], model["spread"])
            value, _ = _machine(rows, model["bias"], model["weights"], model["vectors"])
            yield pa.record_batch([piece.column("row"), pa.array(sigmoid(value))], ["row", "score"])

    return docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text")).mapInArrow(score, out)


def _machine(rows: SparseRows, bias: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score before the sigmoid, and the summed vectors of each row."""
    summed = rows.times(vectors)
    squares = SparseRows(rows.row, rows.column, rows.value**2, rows.n).times((vectors**2).sum(axis=1, keepdims=True))
    return bias[0] + rows.times(weights)[:, 0] + 0.5 * ((summed**2).sum(axis=1) - squares[:, 0]), summed


def _statistics(texts: pa.Array, found: Words) -> np.ndarray:
    """Structure and size of each text, one row a text."""
    data, offsets = flat(texts)
    n, size = len(found.counts), np.maximum(np.diff(offsets), 1)
    words = np.maximum(found.counts, 1)

    def share(hit: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(hit)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    symbols = np.zeros(256, bool)
    symbols[[ord(c) for c in "*#$%&@^~|<>{}[]\\_=+/"]] = True
    marks = np.zeros(256, bool)
    marks[[ord(c) for c in "!?"]] = True
    stops = np.zeros(256, bool)
    stops[[ord(c) for c in ".,;:"]] = True
    distinct = np.bincount(_distinct(found.doc, found.hashes), minlength=n)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1][np.diff(offsets) > 0])
    breaks = breaks[breaks < len(data)]
    ends = np.append(breaks[1:], len(data))
    line_doc = np.searchsorted(offsets, breaks, "right") - 1
    lines = np.maximum(np.bincount(line_doc, minlength=n), 1)
    own = mix(RollingHash(data).of(breaks, ends)) if len(breaks) else np.zeros(0, np.uint64)
    different = np.bincount(_distinct(line_doc, own), minlength=n)
    length = found.end - found.start
    return np.stack([
        np.log1p(np.diff(offsets)), np.log1p(found.counts), np.bincount(found.doc, length, n) / words,
        share((data >= 65) & (data <= 90)), share((data >= 48) & (data <= 57)), share(data >= 128), share(data == 32), share(symbols[data]),
        share(marks[data]), share(stops[data]), distinct / words, np.log1p(lines), different / lines,
        np.bincount(found.doc, length > 20, n) / words,
    ], axis=1)


def _distinct(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The text of each distinct (text, hash) pair; a few bits of chance collisions do no harm."""
    keys = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return (keys >> np.uint64(40)).astype(np.int64)


def _raw(texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
    found = split_words(texts)
    rows = SparseRows.counted(found.doc, STATISTICS + (found.hashes >> np.uint64(64 - BITS)).astype(np.int64), len(texts), COLUMNS)
    rows.value = np.sqrt(rows.value)
    rows.value /= np.sqrt(np.maximum(np.bincount(rows.row, rows.value**2, rows.n), 1))[rows.row].astype(np.float32)
    return _statistics(texts, found), rows


def _joined(statistics: np.ndarray, words: SparseRows, centre: np.ndarray, spread: np.ndarray) -> SparseRows:
    scaled = np.clip((statistics - centre) / spread, -5, 5)
    n = len(scaled)
    row = np.concatenate([np.repeat(np.arange(n), STATISTICS), words.row])
    order = np.argsort(row, kind="stable")
    column = np.concatenate([np.tile(np.arange(STATISTICS), n), words.column])
    return SparseRows(row[order], column[order], np.concatenate([scaled.ravel(), words.value])[order], n)


def _features(texts: pa.Array, centre: np.ndarray, spread: np.ndarray) -> SparseRows:
    return _joined(*_raw(texts), centre, spread)


def _fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    random = np.random.default_rng(5)
    n = len(labels)
    order = random.permutation(n)
    labels = labels[order]
    parts = [_raw(texts.take(pa.array(order[k : k + BATCH]))) for k in range(0, n, BATCH)]
    all_rows = np.concatenate([s for s, _ in parts]) if n else np.zeros((1, STATISTICS))
    centre, spread = all_rows.mean(axis=0), all_rows.std(axis=0) + 1e-3
    parts = [_joined(s, words, centre, spread) for s, words in parts]
    bias, weights = np.zeros(1), np.zeros((COLUMNS, 1))
    vectors = random.normal(0, 0.02, (COLUMNS, SIZE))
    adam = Adam(0.02, bias=bias, weights=weights, vectors=vectors)
    for _ in range(EPOCHS if n else 0):
        for k in random.permutation(len(parts)):
            rows, wanted = parts[k], labels[k * BATCH : k * BATCH + parts[k].n]
            value, summed = _machine(rows, bias, weights, vectors)
            error = ((sigmoid(value) - wanted) / rows.n)[:, None]
            squares = SparseRows(rows.row, rows.column, rows.value**2, rows.n).turned_times(error, COLUMNS)
            adam.update(bias=error.sum(axis=0), weights=rows.turned_times(error, COLUMNS) + 1e-5 * weights, vectors=rows.turned_times(error * summed, COLUMNS) - squares * vectors + 1e-5 * vectors)
    return {"bias": bias, "weights": weights, "vectors": vectors, "centre": centre, "spread": spread}
