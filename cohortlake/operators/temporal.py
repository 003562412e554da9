"""Point-in-time and interval lookups keyed by the student key.

Student records link on (student id, accountability LEA or '', school or '').
A lookup joins the right-hand rows of the same key to each left row, then
reduces them per left row with aggregate expressions (existence tests, or the
lowest-id match picked with ``min(struct(id, ...))``). The grouping keys extend
the join keys, so the reduction reuses the join's hash partitioning instead of
shuffling again, and the key always carries the student id, so no sentinel
value gathers a whole table on one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import KEY, key_match, with_student_key


def right_side(df: DataFrame, columns: list[str], prefix: str = "r_", keyed: bool = False) -> DataFrame:
    """Project the right-hand table to its key plus the needed columns, prefixed."""
    if not keyed:
        df = with_student_key(df)
    return df.select(*[F.col(k).alias(prefix + k) for k in KEY],
                     *[F.col(c).alias(prefix + c) for c in columns])


def attach(left: DataFrame, right: DataFrame, aggs: list[Column], condition: Column | None = None,
           id_col: str = "record_id", prefix: str = "r_") -> DataFrame:
    """Left-join right rows of the same student key and reduce them per left row.

    ``right`` comes from :func:`right_side`; ``condition`` may relate left and
    right columns (it becomes the join's residual predicate). Left rows without
    a match keep one row with null right columns, so aggregates see nulls.
    """
    cond = key_match(prefix)
    if condition is not None:
        cond = cond & condition
    joined = left.join(right, cond, "left")
    keep = [c for c in left.columns if c not in KEY and c != id_col]
    return joined.groupBy(*KEY, id_col).agg(*[F.any_value(c).alias(c) for c in keep], *aggs)


def exists(condition: Column) -> Column:
    """True when some joined right row satisfies the condition."""
    return F.coalesce(F.max(F.when(condition, F.lit(True))), F.lit(False))


def lowest(fields: dict[str, str], condition: Column | None = None, id_col: str = "r_record_id") -> Column:
    """The matching right row with the lowest id, as a struct of the named fields."""
    s = F.struct(F.col(id_col).alias("_id"), *[F.col(src).alias(name) for name, src in fields.items()])
    if condition is not None:
        s = F.when(condition & F.col(id_col).isNotNull(), s)
    else:
        s = F.when(F.col(id_col).isNotNull(), s)
    return F.min(s)


def reduced_side(df: DataFrame, group: list[str], fields: list[str], where: Column | None = None,
                 order: str = "record_id", prefix: str = "r_", keyed: bool = False) -> DataFrame:
    """Pre-aggregate a right-hand table before it is joined: one row per (student key, ``group``).

    Each group keeps its lowest-``order`` row's ``fields`` (a partial, map-side
    aggregate), so repeated copies and hot keys collapse before any shuffle and
    the later join emits at most one row per distinct date rather than one per
    staged copy. Columns come out prefixed like :func:`right_side`, with the
    group's lowest id as ``<prefix><order>``.
    """
    if not keyed:
        df = with_student_key(df)
    if where is not None:
        df = df.where(where)
    g = df.groupBy(*KEY, *group).agg(
        F.min(F.struct(F.col(order).alias("_o"), *[F.col(f).alias(f) for f in fields])).alias("_m"))
    return g.select(*[F.col(k).alias(prefix + k) for k in KEY], *[F.col(c).alias(prefix + c) for c in group],
                    F.col("_m._o").alias(prefix + order), *[F.col(f"_m.{f}").alias(prefix + f) for f in fields])


def join_one(left: DataFrame, reduced: DataFrame, how: str = "left", prefix: str = "r_") -> DataFrame:
    """Join a right side reduced to one row per student key: many-to-one, no fan-out,
    so a skewed key can be split across tasks by adaptive execution."""
    joined = left.join(reduced, key_match(prefix), how)
    return joined.drop(*[prefix + k for k in KEY])


def starts_within(df: DataFrame, events: DataFrame, flags: list[str], as_of, entry: str = "entry",
                  exit_: str = "exit", id_col: str = "record_id") -> DataFrame:
    """Per left row and flag: whether an event of that flag starts inside [entry, exit].

    ``events`` has the student key, ``flag`` and ``start``. Instead of pairing
    every row with every event of its key, left rows and events are sorted
    together per key by date (newest first, an event before a row on the same
    day) and a running minimum per flag gives, for each row, the first event on
    or after its entry; the row qualifies when that event is on or before its
    exit (open exits read as ``as_of``). One shuffle and sort per key, linear
    in its rows, with no pairs and spillable buffers for very large keys.
    Adds one boolean column per flag (named after the flag).
    """
    ev = (events.where(F.col("k_sid").isNotNull() & F.col("start").isNotNull())
          .select(*KEY, F.col("start").alias("_d"), F.lit(0).alias("_kind"), F.col("flag").alias("_flag")))
    rows = df.withColumns({"_d": F.col(entry), "_kind": F.lit(1), "_flag": F.lit(None).cast("string")})
    both = rows.unionByName(ev, allowMissingColumns=True)
    w = (Window.partitionBy(*KEY).orderBy(F.col("_d").desc_nulls_last(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = {f"_next_{f}": F.min(F.when(F.col("_flag") == F.lit(f), F.col("_d"))).over(w) for f in flags}
    out = both.withColumns(nxt).where(F.col("_kind") == 1)
    end = F.coalesce(F.col(exit_), F.lit(as_of))
    res = {f: F.coalesce(F.col(entry).isNotNull() & F.col("k_sid").isNotNull() & (F.col(f"_next_{f}") <= end),
                         F.lit(False)) for f in flags}
    return out.withColumns(res).drop("_d", "_kind", "_flag", *nxt.keys())


def active_at_point(df: DataFrame, intervals: DataFrame, at: str, name: str, as_of) -> DataFrame:
    """Whether some interval of the row's student key is active on the row's date ``at``.

    ``intervals`` has the student key, ``start`` and ``end`` (open ends read as
    ``as_of``, both ends inclusive). Rows and intervals are sorted together per
    key by date (an interval before a row on the same day); the running
    maximum of interval ends reached so far covers the row's date exactly when
    some interval is active then. Linear per key, no pairs. Adds boolean ``name``.
    """
    iv = (intervals.where(F.col("k_sid").isNotNull() & F.col("start").isNotNull())
          .select(*KEY, F.col("start").alias("_d"), F.lit(0).alias("_kind"),
                  F.coalesce(F.col("end"), F.lit(as_of)).alias("_end")))
    rows = df.withColumns({"_d": F.col(at), "_kind": F.lit(1), "_end": F.lit(None).cast("date")})
    both = rows.unionByName(iv, allowMissingColumns=True)
    w = (Window.partitionBy(*KEY).orderBy(F.col("_d").asc_nulls_last(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = both.withColumn("_reach", F.max("_end").over(w)).where(F.col("_kind") == 1)
    hit = F.coalesce(F.col(at).isNotNull() & F.col("k_sid").isNotNull() & (F.col("_reach") >= F.col(at)),
                     F.lit(False))
    return out.withColumn(name, hit).drop("_d", "_kind", "_end", "_reach")
