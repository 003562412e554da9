"""What the text classifiers share: labelled samples, sparse rows and the optimiser, all in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: Column, remainder: int = 2, parts: int = 4) -> Column:
    """Rows kept from training: a fixed quarter by the checksum of their key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """About `rows` labelled training texts, (text, label), chosen by a hash of their key.

    Held-out rows, null labels and null keys never take part.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).where("label in (0, 1)")
    known = known.where(~is_held_out(F.col("key"))).groupBy("key").agg(F.max("label").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("key", "text", "label")


def trained(sample: DataFrame, fit) -> dict[str, np.ndarray]:
    """Fit a model on the (bounded) sample in one task; fit takes texts and labels and returns named float arrays."""

    def run(batches):
        table = pa.Table.from_batches(list(batches), pa.schema([("key", pa.int64()), ("text", pa.string()), ("label", pa.int32())])).sort_by("key")
        model = fit(table.column("text").combine_chunks(), table.column("label").to_numpy())
        values = [np.asarray(x, np.float32) for x in model.values()]
        yield pa.record_batch([pa.array(list(model)), pa.array([x.tobytes() for x in values], pa.binary()), pa.array([list(x.shape) for x in values], pa.list_(pa.int32()))], ["name", "body", "shape"])

    sample = sample.select(F.col("key").cast("long").alias("key"), "text", "label")
    found = sample.repartition(1).mapInArrow(run, "name string, body binary, shape array<int>").collect()
    if not found:  # an empty sample may run no task at all
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return {r["name"]: np.frombuffer(bytes(r["body"]), np.float32).reshape(r["shape"]) for r in found}


@dataclass
class SparseRows:
    """Rows of a sparse matrix: (row, column, value) triples sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n: int

    @staticmethod
    def counted(row: np.ndarray, column: np.ndarray, n: int, columns: int) -> SparseRows:
        """Count equal (row, column) pairs."""
        keys, counts = np.unique(row.astype(np.int64) * columns + column, return_counts=True)
        return SparseRows((keys // columns).astype(np.int32), (keys % columns).astype(np.int32), counts.astype(np.float32), n)

    def part(self, start: int, end: int) -> SparseRows:
        a, b = np.searchsorted(self.row, [start, end])
        return SparseRows(self.row[a:b] - start, self.column[a:b], self.value[a:b], end - start)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """This matrix times a dense one with few columns."""
        return np.stack([np.bincount(self.row, self.value * dense[self.column, k], self.n) for k in range(dense.shape[1])], axis=1)

    def turned_times(self, dense: np.ndarray, columns: int) -> np.ndarray:
        """The transposed matrix times a dense one with few columns."""
        return np.stack([np.bincount(self.column, self.value * dense[self.row, k], columns) for k in range(dense.shape[1])], axis=1)


class Adam:
    def __init__(self, rate: float, **values: np.ndarray):
        self.rate, self.values, self.step = rate, values, 0
        self._mean = {k: np.zeros_like(v) for k, v in values.items()}
        self._square = {k: np.zeros_like(v) for k, v in values.items()}

    def update(self, **gradients: np.ndarray) -> None:
        self.step += 1
        for k, g in gradients.items():
            m, s = self._mean[k], self._square[k]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            self.values[k] -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
