"""A toxicity classifier over bags of subword embeddings.

Every character n-gram of a word, its borders included, has an embedding (hashed
into a fixed table; zero if no training text had it). Their average over the text,
in which frequent n-grams weigh less, goes through a linear softmax; both are
trained jointly. The softmax's constants are fixed at the share of toxic training
texts, which is what a text of unknown n-grams alone scores. A misspelt or
inflected form never seen in training shares most n-grams, and so its score, with
the forms that were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .training import Adam, SparseRows, labelled_sample, sigmoid, trained
from .words import IS_WORD, LOWER, RollingHash, flat, pieces

BITS = 18
WIDTHS = (3, 5)
SIZE = 4
EPOCHS = 20
LEAST_STEPS = 500
BATCH = 128
FREQUENT = 1e-4
DECAY = 3e-5
ASSUMED_TOXIC, ASSUMED_CLEAN = 1, 9


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 5000, text: str = "text", key: str = "doc_id", label: str = "toxic") -> dict[str, np.ndarray]:
    """Fit on about `rows` labelled texts (0 or 1), none of them held out. Without any label of 1 or 0 every score is 0.1, the share assumed before labels are seen."""
    return trained(labelled_sample(docs, labels, label, rows, text, key), _fit)


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Each row's columns in `row`, and `score`: the chance that its whole text is toxic.

    Null, empty and wordless texts all get the same score, the share of toxic texts in training.
    """
    out = docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("score")).schema
    weights = (model["embeddings"] @ (model["softmax"][:, 1] - model["softmax"][:, 0])).astype(np.float64)
    weights *= model["rarity"]
    rarity, bias = model["rarity"].astype(np.float64), float(model["bias"][1] - model["bias"][0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n = piece.num_rows
            total, weight = np.zeros(n), np.zeros(n)
            for doc, slot in _subwords(piece.column("text")):
                total += np.bincount(doc, weights[slot], n)
                weight += np.bincount(doc, rarity[slot], n)
            yield pa.record_batch([piece.column("row"), pa.array(sigmoid(total / np.maximum(weight, 1e-9) + bias))], ["row", "score"])

    return docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text")).mapInArrow(score, out)


def _subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width: the text and the table slot of every n-gram. Any run of other characters is one word border."""
    data, offsets = flat(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " "))
    data = LOWER[np.concatenate([[32], data]).astype(np.uint8)]
    inside = IS_WORD[data]
    data[~inside] = 32
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    borders = np.concatenate([[0], np.cumsum(~inside)])
    hashes = RollingHash(data)
    for width in WIDTHS:
        n = max(0, len(data) - width + 1)
        at = np.flatnonzero(borders[width - 1 : width - 1 + n] == borders[1 : 1 + n])
        yield doc[at], (hashes.windows(0, len(data), width)[at] >> np.uint64(64 - BITS)).astype(np.int32)


def _fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    random = np.random.default_rng(3)
    n, slots = len(labels), 1 << BITS
    order = random.permutation(n)
    labels, parts = labels[order], []
    for start in range(0, n, BATCH):
        own = texts.take(pa.array(order[start : start + BATCH]))
        pairs = list(_subwords(own))
        rows = SparseRows.counted(np.concatenate([d for d, _ in pairs]), np.concatenate([s for _, s in pairs]), len(own), slots)
        parts.append(rows)
    seen = sum((np.bincount(rows.column, rows.value, slots) for rows in parts), np.zeros(slots))
    rarity = (FREQUENT / (FREQUENT + seen / max(seen.sum(), 1))).astype(np.float32)
    used = np.flatnonzero(seen)
    place = np.cumsum(seen > 0) - 1
    for rows in parts:
        rows.value *= rarity[rows.column]
        rows.value /= np.maximum(np.bincount(rows.row, rows.value, rows.n), 1e-9)[rows.row].astype(np.float32)
        rows.column = place[rows.column]
    embeddings = random.normal(0, 0.1, (len(used), SIZE)).astype(np.float32)
    softmax = random.normal(0, 0.5, (SIZE, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + [ASSUMED_CLEAN, ASSUMED_TOXIC]).astype(np.float32)
    adam = Adam(0.03, embeddings=embeddings, softmax=softmax)
    for _ in range(max(EPOCHS, LEAST_STEPS // len(parts)) if n else 0):
        for k in random.permutation(len(parts)):
            rows, wanted = parts[k], labels[k * BATCH : k * BATCH + parts[k].n]
            mean = rows.times(embeddings)
            scores = mean @ softmax + bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True)
            error[np.arange(rows.n), wanted] -= 1
            error /= rows.n
            adam.update(embeddings=rows.turned_times(error @ softmax.T, len(used)) + DECAY * embeddings, softmax=mean.T @ error)
    table = np.zeros((slots, SIZE), np.float32)
    table[used] = embeddings
    return {"rarity": rarity, "embeddings": table, "softmax": softmax, "bias": bias}
