"""Effective-dated (type 2) dimension operators.

A version is valid from its start date through its end date, both inclusive;
a NULL end is open. Closing versions ends each one the day before the next
strictly later start of the same key: a running minimum from the newest start
back, one shuffle and sort per key, in place of a self-join that grows with the
square of the versions per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import active_on


MAX_BROADCAST_VERSIONS = 5_000_000
ROWS_PER_BUCKET = 100_000


def broadcast_if_at_most(df: DataFrame, max_rows: int = MAX_BROADCAST_VERSIONS) -> DataFrame:
    """Hint a broadcast when a bounded count shows ``df`` has at most ``max_rows`` rows.

    Used for directory-sized sides joined to student-sized tables on a school
    or district id, where a shuffled join would gather a large school's rows in
    one partition; beyond the bound the planner's own choice applies.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def next_start(df: DataFrame, key: list[str], start: str = "record_start_date") -> DataFrame:
    """Add ``_next_start``: the earliest strictly later start among rows of the same key."""
    later = Window.partitionBy(*key).orderBy(F.unix_date(start).desc()).rangeBetween(Window.unboundedPreceding, -1)
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in (*key, start)])
    return df.withColumn("_next_start", F.when(known, F.min(start).over(later)))


def close_versions(df: DataFrame, key: list[str], start: str = "record_start_date",
                   end: str = "record_end_date", mode: str = "overwrite") -> DataFrame:
    """End each version the day before the next later start of its key.

    Modes: ``overwrite`` replaces every end that has a later start (keeping the
    current end when there is none); ``fill`` sets only NULL ends; ``reset``
    recomputes every end, leaving the latest version open.
    """
    j = next_start(df, key, start)
    closed = F.date_sub(F.col("_next_start"), 1)
    if mode == "overwrite":
        value = F.coalesce(closed, F.col(end))
    elif mode == "fill":
        value = F.when(F.col(end).isNull(), closed).otherwise(F.col(end))
    elif mode == "reset":
        value = closed
    else:
        raise ValueError(f"unknown close mode {mode!r}")
    cols = [c for c in df.columns if c != end]
    return j.select(*cols, value.cast("date").alias(end))


def pick_latest(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The row per key that sorts last by ``order`` (newest version), as a hash aggregate.

    ``max(struct(order..., row))`` keeps the aggregation partial on the map
    side, so a key holding a large share of the rows never gathers in one task.
    """
    payload = [c for c in df.columns if c not in key]
    agg = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                         F.struct(*payload).alias("_row"))).alias("_pick")
    return df.groupBy(*key).agg(agg).select(*key, "_pick._row.*")


def scd2_merge(existing: DataFrame, incoming: DataFrame, key: list[str], start: str = "record_start_date",
               surrogate: str | None = None) -> DataFrame:
    """Merge versions on (key, start): matched rows take the incoming attributes, new rows are
    inserted, nothing is deleted. Matched versions keep their surrogate key; new versions get
    keys after the current maximum, in (key, start) order."""
    mkey = [*key, start]
    kept = existing.join(incoming.select(*mkey), mkey, "left_anti")
    if surrogate is None:
        return kept.unionByName(incoming, allowMissingColumns=True)
    matched = incoming.join(existing.select(*mkey, surrogate), mkey, "inner")
    fresh = incoming.join(existing.select(*mkey), mkey, "left_anti")
    fresh = assign_surrogate_keys(fresh, existing, surrogate, mkey)
    return kept.unionByName(matched).unionByName(fresh)


def assign_surrogate_keys(new: DataFrame, existing: DataFrame | None, surrogate: str, order: list[str], bucket: str | None = None) -> DataFrame:
    """Number new rows after the existing maximum key: distinct and without gaps.

    A row's bucket is a fixed hash of its order columns, so counting the buckets
    and numbering inside them always agree, however the rows are partitioned.
    Up to ROWS_PER_BUCKET rows share one bucket and are numbered in order; more
    rows are numbered in order within each bucket. ``bucket`` names a column of ``new``
    to use instead, one that its rows are partitioned by already; it is dropped.
    """
    top = 0
    if existing is not None:
        top = existing.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("m")).first()["m"]
        top = max(int(top), 0)
    if bucket:
        dealt = new.withColumnRenamed(bucket, "_bucket")
    else:
        dealt = new.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(1 + new.count() // ROWS_PER_BUCKET)))
    sizes = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_bucket", F.coalesce(before, F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (dealt.withColumn("_n", number).join(F.broadcast(offsets), "_bucket")
            .withColumn(surrogate, (F.col("_offset") + F.col("_n") + F.lit(top)).cast("bigint"))
            .drop("_bucket", "_n", "_offset"))


def identity_versions(versions: DataFrame, identity: list[Column], key: str, partitions: int | None = None) -> DataFrame:
    """The versions of each identity in order, as ``_versions`` beside the columns _i0, _i1, ...

    There are at most as many as an identity has distinct validities. ``partitions``
    sets how many partitions the rows have, for results that are kept for many joins.
    """
    names = [f"_i{k}" for k in range(len(identity))]
    entry = F.struct(F.col("record_start_date").alias("start"), F.col(key).alias("key"), F.col("record_end_date").alias("end"))
    rows = versions.select(*[c.alias(n) for c, n in zip(identity, names)], entry.alias("v")).where(F.col(names[0]).isNotNull())
    rows = rows.repartition(partitions, *names) if partitions else rows
    return rows.groupBy(*names).agg(F.array_sort(F.collect_list("v")).alias("_versions"))


def with_versions(df: DataFrame, gathered: DataFrame, identity: list[Column]) -> DataFrame:
    """Add ``_versions``, those of each row's identity: one join that never multiplies rows."""
    names = [f"_i{k}" for k in range(len(identity))]
    keyed = df.withColumns({f"{n}_": c for n, c in zip(names, identity)})
    return keyed.join(gathered, [F.col(f"{n}_") == F.col(n) for n in names], "left").drop(*names, *[f"{n}_" for n in names])


def fallback_key(at: Column, lo: Column, hi: Column, as_of: dt.date, any_time: bool = True, unknown: int = -1) -> Column:
    """Of a row's ``_versions``, the key of the one it means, by the first of three tiers that finds one.

    The version valid at ``at``, else one that overlaps [lo, hi], else (``any_time``)
    any; always the earliest start, then the lowest key.
    """
    at, lo, hi = F.coalesce(at, lo), F.coalesce(lo, at), F.coalesce(hi, F.lit(as_of))

    def first(test: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("_versions", test), F.lit(0))["key"]

    return F.coalesce(first(lambda v: active_on(v["start"], v["end"], at, as_of)),
                      first(lambda v: (v["start"] <= hi) & (F.coalesce(v["end"], F.lit(as_of)) >= lo)),
                      *([F.get("_versions", F.lit(0))["key"]] if any_time else []), F.lit(unknown).cast("long"))


def version_at_first(df: DataFrame, versions: DataFrame, id_col: str, vid: str, at_cols: list, as_of: dt.date,
                name: str, surrogate: str | None = None) -> DataFrame:
    """Start (and intermediate unit) of the version of ``id_col`` active at the first of
    ``at_cols`` that finds one, and its ``surrogate`` key where one is named.

    Closed versions of one id never overlap, so each date matches at most one
    version: every tier is a plain left join on the natural key with a range
    residual (no fan-out, no reduction), and the tiers are coalesced in order.
    Directory dimensions are small: after a bounded count shows at most
    MAX_BROADCAST_VERSIONS versions they are broadcast, so a school holding a
    large share of the rows never concentrates in one shuffle partition; beyond
    the bound the planner's shuffled join (with adaptive skew splitting) applies.
    """
    has_ieu = "ieu_identifier_sea" in versions.columns
    small = versions.limit(MAX_BROADCAST_VERSIONS + 1).count() <= MAX_BROADCAST_VERSIONS
    out = df
    picks = []
    for i, at in enumerate(at_cols):
        p = f"_{name}{i}"
        v = versions.select(F.col(vid).alias(p + "id"), F.col("record_start_date").alias(p + "s"),
                            F.col("record_end_date").alias(p + "e"),
                            *([F.col("ieu_identifier_sea").alias(p + "ieu")] if has_ieu else []),
                            *([F.col(surrogate).alias(p + "key")] if surrogate else []))
        v = F.broadcast(v) if small else v
        out = out.join(v, (F.col(id_col) == F.col(p + "id")) & active_on(p + "s", p + "e", at, as_of), "left")
        picks.append(p)
    start = F.coalesce(*[F.col(p + "s") for p in picks])
    fields = [start.alias("start")]
    if surrogate:
        fields.append(F.coalesce(*[F.col(p + "key") for p in picks]).alias("key"))
    if has_ieu:
        ieu = None
        for p in reversed(picks):
            ieu = F.when(F.col(p + "s").isNotNull(), F.col(p + "ieu")) if ieu is None else \
                F.when(F.col(p + "s").isNotNull(), F.col(p + "ieu")).otherwise(ieu)
        fields.append(ieu.alias("ieu"))
    drop = [c for c in out.columns if any(c.startswith(p) for p in picks)]
    return out.withColumn(name, F.struct(*fields)).drop(*drop)
