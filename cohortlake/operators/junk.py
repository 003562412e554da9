"""Seeded dimensions: code dimensions with surrogate keys and junk dimensions.

Option sets are code lists, small and bounded by the code tables they come
from. A junk dimension is their full product, generated by exploding the
collected option arrays (a generator, not a join), then reduced to the
combinations the existing dimension lacks so reruns add nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import MISSING, norm

UNKNOWN_KEY = -1


def code_dimension(options: DataFrame, code_col: str, key_col: str, existing: DataFrame | None = None) -> DataFrame:
    """Number new codes after the existing maximum key, in upper-cased code order.

    Codes compare upper-cased without trailing blanks; codes already in the
    dimension keep their keys, and the MISSING member always has key -1.
    """
    opts = options.select(code_col).where(F.col(code_col).isNotNull() & (norm(code_col) != F.lit(MISSING)))
    spark = options.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], f"{key_col} int, {code_col} string")
    existing = existing.select(F.col(key_col).cast("int").alias(key_col), code_col)
    fresh = (opts.withColumn("_k", norm(code_col))
             .join(existing.select(norm(code_col).alias("_k")), "_k", "left_anti")
             .groupBy("_k").agg(F.min(code_col).alias(code_col)))
    top = existing.where(F.col(key_col) > 0).agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top")).first()["_top"]
    numbered = fresh.select(
        (F.row_number().over(Window.orderBy("_k")) + F.lit(int(top))).cast("int").alias(key_col), code_col)
    out = existing.unionByName(numbered)
    has_missing = existing.where(F.col(key_col) == UNKNOWN_KEY).limit(1).count() > 0
    if not has_missing:
        out = out.unionByName(spark.range(1).select(F.lit(UNKNOWN_KEY).cast("int").alias(key_col),
                                                    F.lit(MISSING).alias(code_col)))
    return out


def junk_dimension(option_sets: dict[str, DataFrame], existing: DataFrame | None = None,
                   with_missing: bool = True) -> DataFrame:
    """Every combination of the option sets (each completed with MISSING), new ones only.

    ``option_sets`` maps an attribute name to a DataFrame whose single column
    holds that attribute's codes.
    """
    names = list(option_sets)
    tagged = []
    for i, (name, df) in enumerate(option_sets.items()):
        c = df.columns[0]
        vals = df.select(F.lit(i).alias("_set"), F.col(c).cast("string").alias("_v")).where(F.col("_v").isNotNull())
        tagged.append(vals)
    allopts = reduce(DataFrame.unionByName, tagged)
    arrays = allopts.agg(*[F.array_sort(F.collect_set(F.when(F.col("_set") == i, F.col("_v")))).alias(n)
                           for i, n in enumerate(names)])
    if with_missing:
        arrays = arrays.select(*[F.array_union(F.col(n), F.array(F.lit(MISSING))).alias(n) for n in names])
    out = arrays
    for i, n in enumerate(names):
        rest = names[i + 1:]
        out = out.select(*names[:i], F.explode(n).alias(n), *rest)
    if existing is not None:
        out = out.join(existing.select(*names), on=[out[n].eqNullSafe(existing[n]) for n in names], how="left_anti")
    return out
