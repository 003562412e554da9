"""Mixing sources to target weights by Poisson replication.

A document is repeated a Poisson-distributed number of times whose mean is its
source's target rate. The number comes from a hash of the document and a seed by
inverting the distribution, so a rerun draws the same corpus, and no document's
draw depends on another's. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import checkpointed

BROADCAST_SOURCES = 20_000


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, power: float = 0.5, seed: int = 7, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares of all characters, in random order.

    `weights` gives each source's target weight, relative to the others; sources
    it lacks get none and go. Without it a source weighs its own characters to
    the given power, which lifts small sources. The expected size is `epochs`
    times the input. Returns `row` (the document's columns) and `copy` (1, 2,
    ...), shuffled globally. A null source is a source of its own (in weights:
    None); empty texts follow their source's rate; equal rows draw equal numbers.
    """
    size = F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)) + 1
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("mixed_source"), F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")).alias("draw"))
    sizes = checkpointed(docs.groupBy(F.col(f"`{source}`").alias("mixed_source")).agg(F.sum(size).alias("size")))
    steps = cumulative_poisson(repetition_rates(sizes, weights, epochs, power))
    if sizes.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    drawn = rows.join(steps, rows["mixed_source"].eqNullSafe(steps["rated_source"]))
    drawn = drawn.withColumn("uniform", uniform).withColumn("times", F.expr("least_times + size(filter(steps, x -> x <= uniform))")).where("times > 0")
    copies = drawn.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy"), "draw")
    copies = copies.withColumn("place", F.xxhash64(F.lit(seed), "draw", "copy"))
    return copies.repartition("place").sortWithinPartitions("place").select("row", "copy")


def repetition_rates(sizes: DataFrame, weights: dict[str, float] | None, epochs: float, power: float) -> DataFrame:
    """Mean number of repetitions by source: (rated_source, rate)."""
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        table = sizes.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "named string, weight double")
        weighed = sizes.join(table, F.col("mixed_source").cast("string").eqNullSafe(F.col("named"))).where("weight > 0")
    all_size, all_weight = sizes.agg(F.sum("size")).first()[0] or 0, weighed.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.col("weight") / F.lit(all_weight) * F.lit(float(all_size)) * F.lit(epochs) / F.col("size")
    return weighed.select(F.col("mixed_source").alias("rated_source"), rate.alias("rate"))


def cumulative_poisson(rates: DataFrame) -> DataFrame:
    """Add `least_times`, n, and `steps`: P(count <= k) for k = n, n + 1, ...

    Only counts around the mean are listed, 12 standard deviations and 30 to either
    side: none outside them is ever drawn in double precision. So a list grows
    with the square root of the rate.
    """
    mean, reach = F.floor("rate"), F.ceil(12 * F.sqrt("rate") + 30)
    terms = rates.withColumn("least_times", F.greatest(mean - reach, F.lit(0)).cast("int"))
    terms = terms.withColumn("k", F.explode(F.sequence("least_times", (mean + reach).cast("int"))))
    source = Window.partitionBy("rated_source")
    upto = source.orderBy("k")
    # Each count's chance relative to the one before is rate / k.
    ratio = F.when(F.col("k") > F.col("least_times"), F.log("rate") - F.log("k")).otherwise(0.0)
    terms = terms.withColumn("logarithm", F.sum(ratio).over(upto))
    terms = terms.withColumn("chance", F.exp(F.col("logarithm") - F.max("logarithm").over(source)))
    terms = terms.withColumn("below", F.sum("chance").over(upto) / F.sum("chance").over(source))
    return terms.groupBy("rated_source", "rate", "least_times").agg(F.array_sort(F.collect_list("below")).alias("steps"))
