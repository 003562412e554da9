"""Connected components of a large edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of long ids, each id that has an edge with its component's smallest id: (id, component).

    Every round hangs each vertex's larger neighbours, then its smaller ones,
    on its smallest neighbour, until only stars are left: a number of rounds
    that grows with the logarithm of the input. A vertex's neighbours are never
    gathered: its minimum is aggregated and joined back. Loops (a = b) and
    repeated edges do no harm.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        least = both.groupBy("v").agg(F.least(F.min("m"), F.col("v")).alias("low"))
        large = both.join(least, "v").where("m > v").select(F.col("m").alias("v"), F.col("low").alias("m")).distinct()
        low = large.groupBy("v").agg(F.min("m").alias("low"))
        small = large.join(low, "v").select(F.explode(F.array(F.struct("v", F.col("low").alias("m")), F.struct(F.col("m").alias("v"), F.col("low").alias("m")))).alias("e")).select("e.*")
        edges = checkpointed(small.where("v <> m").distinct())
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("m").alias("id"), F.col("m").alias("component")).distinct()
            return edges.select(F.col("v").alias("id"), F.col("m").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m"))).first())
