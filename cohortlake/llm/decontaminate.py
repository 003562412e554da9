"""Passages of evaluation items in training documents, found by winnowing.

Of every `WINDOW` consecutive hashes of `GRAM`-word runs the smallest is kept as
a fingerprint, so any shared passage of GRAM + WINDOW - 1 = 13 words has one on
both sides. Fingerprints of documents and items are joined; the items that a
document meets are then compared with it word by word, which extends each hit to
all it covers. Items of fewer than 13 words are found by their whole wording.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import checkpointed
from .words import mix, pieces, shingles, split_words

GRAM, WINDOW = 5, 9
PASSAGE = GRAM + WINDOW - 1
BROADCAST_BYTES = 32 << 20


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each document: its other columns in `row`, `text`, `n_words`, `n_hit` and `items`.

    A window is 13 consecutive words of an item, or all words of a shorter one.
    n_hit counts the document's words inside any window that occurs in it;
    `items` lists the distinct ids (as text, sorted) of the items with such
    windows. Null and wordless texts have no words and no hits; items without
    words or without an id match nothing; repeated items count once.
    """
    items = items.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text")).where("id is not null")
    items = items.mapInArrow(_item_words, "id string, n int, words binary")
    short = sorted(r[0] for r in items.where(F.col("n") < PASSAGE).select("n").distinct().collect())
    item_prints = items.mapInArrow(_item_prints, "id string, words binary, print long")

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("empty"))
    texts = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`"), F.length(F.col(f"`{text}`"))).alias("key"))
    doc_prints = texts.select("key", "text").mapInArrow(lambda batches: _doc_prints(batches, short), "key long, prints array<long>")
    doc_prints = doc_prints.select("key", F.explode("prints").alias("print"))
    met = doc_prints.join(_small(item_prints, "length(words)"), "print").groupBy("key").agg(F.collect_set(F.struct("id", "words")).alias("items"))
    met = _small(checkpointed(met), "aggregate(items, 0L, (n, x) -> n + length(x.words))")
    out = texts.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array(F.lit("")).alias("items")).schema
    return texts.join(met, "key", "left").select("row", "text", "items").mapInArrow(_extend, out)


def _small(df: DataFrame, size: str) -> DataFrame:
    """df, marked for broadcasting if it is small; larger ones are left to a shuffled join."""
    total = df.selectExpr(f"coalesce(sum({size} + 64), 0)").first()[0]
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def _winnow(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash of each window within one text, and its text."""
    grams, at = shingles(hashes, doc, GRAM)
    if len(grams) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = doc[at]
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1)
    inside = owner[: len(least)] == owner[WINDOW - 1 :]
    least, owner = least[inside], owner[: len(inside)][inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    return least[new], owner[new]


def _whole(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words, apart from those of other lengths."""
    grams, at = shingles(hashes, doc, n)
    return mix(grams + np.uint64(n)), doc[at]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = split_words(piece.column("text"))
        first = found.first()
        words = [found.hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        out = pa.record_batch([piece.column("id"), pa.array(found.counts.astype(np.int32)), pa.array(words, pa.binary())], ["id", "n", "words"])
        yield out.filter(pa.array(found.counts > 0))


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, n, words in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = np.frombuffer(words, np.uint64)
            doc = np.zeros(n, np.int64)
            prints = np.unique(_winnow(hashes, doc)[0] if n >= PASSAGE else _whole(hashes, doc, n)[0]).view(np.int64)
            yield pa.record_batch([pa.array([item] * len(prints), pa.string()), pa.array([words] * len(prints), pa.binary()), pa.array(prints)], ["id", "words", "print"])


def _doc_prints(batches: Iterator[pa.RecordBatch], short: list[int]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = split_words(piece.column("text"))
        parts = [_winnow(found.hashes, found.doc), *(_whole(found.hashes, found.doc, n) for n in short)]
        prints, doc = np.concatenate([p for p, _ in parts]), np.concatenate([d for _, d in parts])
        if short:
            order = np.argsort(doc, kind="stable")
            prints, doc = prints[order], doc[order]
        ends = np.searchsorted(doc, np.arange(piece.num_rows + 1)).astype(np.int32)
        yield pa.record_batch([piece.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(prints.view(np.int64)))], ["key", "prints"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = split_words(piece.column("text"))
        first, hits, names = found.first(), np.zeros(piece.num_rows, np.int64), []
        for k, items in enumerate(piece.column("items").to_pylist()):
            words, covered, met = found.hashes[first[k] : first[k + 1]], np.zeros(found.counts[k] + 1, np.int64), set()
            grams: dict[int, np.ndarray] = {}
            for item in items or ():
                own = np.frombuffer(item["words"], np.uint64)
                n = min(len(own), PASSAGE)
                if n not in grams:
                    grams[n] = shingles(words, np.zeros(len(words), np.int8), n)[0]
                at = np.flatnonzero(np.isin(grams[n], shingles(own, np.zeros(len(own), np.int8), n)[0]))
                if len(at):
                    met.add(item["id"])
                    covered[at] += 1
                    covered[at + n] -= 1
            hits[k] = np.count_nonzero(np.cumsum(covered)[:-1])
            names.append(sorted(met))
        yield pa.record_batch([piece.column("row"), piece.column("text"), pa.array(found.counts.astype(np.int64)), pa.array(hits), pa.array(names, pa.list_(pa.string()))], ["row", "text", "n_words", "n_hit", "items"])
