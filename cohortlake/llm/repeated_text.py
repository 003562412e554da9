"""Removal of long byte strings that occur more than once anywhere in a corpus.

Prefix-free parsing: wherever a rolling hash of a few bytes falls below a
threshold, a new phrase begins. Phrase borders depend on those bytes alone, so
equal stretches are parsed into equal phrases, and a repetitive corpus has few
distinct ones. Two exchanges settle every position:

1. Each phrase, and each phrase with the text that follows it, is looked up in
   the dictionary of the whole corpus. A string holding a phrase that occurs
   once occurs once; a phrase repeated together with its continuation makes all
   strings that begin in it repeated. Nearly all positions are settled here.
2. The strings that begin in the remaining phrases (next to the ends of
   repeated passages) are compared one by one with each other and with one copy
   of every repeated phrase.

Only hashes are exchanged, dealt into buckets by their value and packed; every
task sends a repeated string once, so no passage is too common. Texts are
compressed and dealt into cells by one shuffle, which all steps read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import text_bytes
from .words import OTHER_BASE, RollingHash, flat

CELL_BYTES = 1 << 20
BUCKET_BYTES = 4 << 20
TRIGGER_WIDTH = 12
PHRASE_BYTES = 32
CODEC = "zstd"
MESSAGE = "cell long, step int, bucket long, keys binary"
ANSWER = "cell long, step int, bucket long, repeated binary, earliest binary"


def cut_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte of `text` covered by a `length`-byte string that also starts anywhere else.

    Returns the other columns in a struct `row`, with `kept` (the remaining
    bytes, joined), `n_bytes`, `n_removed` and `n_spans` (maximal removed runs).
    Strings never cross texts and are judged on the input. A null text counts as
    empty; texts shorter than `length` stay whole; repeated rows remove each
    other's text like any copies.
    """
    if length < 4 * TRIGGER_WIDTH:
        raise ValueError(f"length must be at least {4 * TRIGGER_WIDTH} bytes")
    total = text_bytes(docs, text)
    cells, buckets = 1 + total // CELL_BYTES, 1 + total // BUCKET_BYTES
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("empty"))
    texts = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    texts = texts.withColumn("cell", F.pmod(F.xxhash64(F.to_json("row"), "text"), F.lit(cells)))
    packed = texts.mapInArrow(_compress, texts.withColumn("text", F.col("text").cast("binary")).withColumn("size", F.lit(0)).schema)

    def phrases(table: pa.Table) -> pa.Table:
        cell = _Cell(table, length)
        return _messages(table, 1, *cell.phrase_keys()[:2], buckets)

    def strings(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        cell = _Cell(table, length)
        cell.learn_phrases(answers, buckets)
        return _messages(table, 2, *cell.string_keys()[:2], buckets)

    def cut(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        cell = _Cell(table, length)
        cell.learn_phrases(answers, buckets)
        return cell.cut(answers, buckets)

    first = _answers(packed.groupBy("cell").applyInArrow(phrases, MESSAGE))
    unsettled = packed.groupBy("cell").cogroup(first.groupBy("cell")).applyInArrow(strings, MESSAGE)
    answers = first.unionByName(_answers(unsettled))
    schema = packed.select("row", F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans"))).schema
    return packed.groupBy("cell").cogroup(answers.groupBy("cell")).applyInArrow(cut, schema)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(CODEC, compression_level=1)
    for batch in batches:
        texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
        packed = pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary())
        yield pa.record_batch([batch.column("row"), packed, batch.column("cell"), pa.array([len(x) for x in texts], pa.int32())], ["row", "text", "cell", "size"])


def _messages(table: pa.Table, step: int, keys: np.ndarray, spread: np.ndarray, buckets: int) -> pa.Table:
    """The keys as one packed row for each bucket."""
    order, bucket = _dealt(spread, buckets)
    keys, (ids, at) = keys[order], np.unique(bucket[order], return_index=True)
    ends = [*at[1:], len(keys)]
    cell = table.column("cell")[0].as_py()
    return pa.table({"cell": pa.array([cell] * len(ids), pa.int64()), "step": pa.array([step] * len(ids), pa.int32()), "bucket": pa.array(ids.astype(np.int64)), "keys": pa.array([keys[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())})


def _dealt(spread: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (spread >> np.uint64(20)) % np.uint64(buckets)
    return np.argsort(bucket, kind="stable"), bucket


def _answers(messages: DataFrame) -> DataFrame:
    """Tell each sender which of its keys occur more than once, and which is the earliest copy."""
    return messages.groupBy("bucket").applyInArrow(_compare, ANSWER)


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by("cell")
    parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    repeated, earliest = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order] = same[1:] | same[:-1]
    earliest[order] = ~same[:-1]
    ends = np.cumsum([len(x) for x in parts])
    bits = lambda flags: pa.array([np.packbits(flags[b - len(x) : b]).tobytes() for x, b in zip(parts, ends)], pa.binary())
    return table.select(["cell", "step", "bucket"]).append_column("repeated", bits(repeated)).append_column("earliest", bits(earliest))


def _read(answers: pa.Table, step: int, spread: np.ndarray, buckets: int, name: str) -> np.ndarray:
    """One flag for each key that was sent, in the order of the keys."""
    flags = np.zeros(len(spread), bool)
    order, bucket = _dealt(spread, buckets)
    sizes = dict(zip(*np.unique(bucket, return_counts=True)))
    rows = sorted((r["bucket"], r[name]) for r in answers.select(["step", "bucket", name]).to_pylist() if r["step"] == step)
    if rows:
        flags[order] = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=int(sizes[np.uint64(b)])) for b, x in rows]).astype(bool)
    return flags


class _Cell:
    """The texts of one cell, laid end to end and parsed into phrases."""

    def __init__(self, table: pa.Table, length: int):
        codec = pa.Codec(CODEC)
        texts = [codec.decompress(x, n, asbytes=True) for x, n in zip(table.column("text").to_pylist(), table.column("size").to_pylist())]
        order = sorted(range(len(texts)), key=texts.__getitem__)
        self.rows = table.column("row").take(pa.array(order, pa.int64()))
        self.length = length
        self.data, self.offsets = flat(pa.array([texts[k] for k in order], pa.large_binary()))
        self.hash, self.other = RollingHash(self.data), RollingHash(self.data, OTHER_BASE)
        n, limits = len(self.data), self.offsets[1:]
        marks = np.flatnonzero(self.hash.windows(0, n, TRIGGER_WIDTH) < np.uint64(2**64 // PHRASE_BYTES))
        limit = limits[np.searchsorted(limits, marks, "right")]
        marks = marks[marks + TRIGGER_WIDTH <= limit]
        starts = self.offsets[:-1][np.diff(self.offsets) > 0]
        self.start = np.union1d(starts, marks)
        self.stop = limits[np.searchsorted(limits, self.start, "right")]
        self.next = np.minimum(np.append(self.start[1:], n), self.stop)
        whole = np.isin(self.start, marks) & (self.next < self.stop)
        self.whole = np.flatnonzero(whole)
        self.reach = np.minimum(self.next + length - 1, self.stop)
        self.long = np.flatnonzero(self.reach - self.start >= length)

    def phrase_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys of all whole phrases and of all phrases with what follows them.

        With them: which key each of these phrases has (whole ones first), where
        each key is first, and how often it occurs here.
        """
        start = np.concatenate([self.start[self.whole], self.start[self.long]])
        end = np.concatenate([self.next[self.whole] + TRIGGER_WIDTH, self.reach[self.long]])
        keys, first, which, counts = np.unique(self.hash.of(start, end), return_index=True, return_inverse=True, return_counts=True)
        return keys, self.other.of(start[first], end[first]), which, first, counts

    def learn_phrases(self, answers: pa.Table, buckets: int) -> None:
        """Find the starts known to be repeated, and those that are still to be compared."""
        _, spread, which, first, counts = self.phrase_keys()
        repeated, earliest = (_read(answers, 1, spread, buckets, x) for x in ("repeated", "earliest"))
        is_first = np.zeros(len(which), bool)
        is_first[first] = True
        repeated, earliest = (repeated | (counts > 1))[which], earliest[which] & is_first
        cut = len(self.whole)
        n = len(self.data)
        once = self.whole[~repeated[:cut]]
        first, last = self.next[once] + TRIGGER_WIDTH - self.length, self.start[once]
        first = np.maximum(first, self.offsets[np.searchsorted(self.offsets, last, "right") - 1])
        fits = first <= last
        single = _covered(n, first[fits], last[fits] + 1)
        may_start = _covered(n, self.offsets[:-1], np.maximum(self.offsets[:-1], self.offsets[1:] - self.length + 1))
        known = self.long[repeated[cut:]]
        self.known = _covered(n, self.start[known], self.next[known]) & may_start
        sent = self.long[repeated[cut:] & earliest[cut:]]
        model = _covered(n, self.start[sent], self.next[sent])
        self.open = np.flatnonzero(may_start & np.where(self.known, model, ~single))

    def string_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the distinct strings to compare, which of them each open start has, and their counts here."""
        keys, at, which, counts = np.unique(self.hash.of(self.open, self.open + self.length), return_index=True, return_inverse=True, return_counts=True)
        return keys, self.other.of(self.open[at], self.open[at] + self.length), which, counts

    def cut(self, answers: pa.Table, buckets: int) -> pa.Table:
        _, spread, which, counts = self.string_keys()
        repeated = _read(answers, 2, spread, buckets, "repeated") | (counts > 1)
        starts = np.union1d(np.flatnonzero(self.known), self.open[repeated[which]])
        gone = _covered(len(self.data), starts, starts + self.length)
        sums = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = self.offsets[:-1][self.offsets[:-1] < len(gone)]
        begins[edge] = gone[edge]
        runs = np.concatenate([[0], np.cumsum(begins)])
        a, b = self.offsets[:-1], self.offsets[1:]
        kept, kept_at = self.data[~gone], self.offsets - sums[self.offsets]
        blobs = pa.array([kept[x:y].tobytes() for x, y in zip(kept_at[:-1], kept_at[1:])], pa.binary())
        return pa.table({"row": self.rows, "kept": blobs, "n_bytes": b - a, "n_removed": sums[b] - sums[a], "n_spans": runs[b] - runs[a]})


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
