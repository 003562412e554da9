"""Code conformance through the per-year crosswalk.

The crosswalk maps a source code to a standard code for one school year and
one code table (optionally narrowed by a filter that tells uses of one table
apart). It is small and fixed-size compared with the student tables, so every
lookup built from it is a narrow DataFrame that the planner broadcasts into the
hash join on its own size estimate; nothing here forces a broadcast.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import MISSING, norm

XWALK_COLUMNS = ["crosswalk_id", "school_year", "table_name", "table_filter", "input_code", "output_code"]


MAX_BROADCAST_ROWS = 2_000_000
_checked: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def is_broadcastable(xwalk: DataFrame) -> bool:
    """Whether lookups built from this crosswalk are small enough to broadcast.

    Counts at most MAX_BROADCAST_ROWS + 1 crosswalk rows, once per crosswalk
    DataFrame. Every lookup built from the crosswalk has at most that many
    entries (and the per-year maps one row per school year).
    """
    try:
        return _checked[xwalk]
    except KeyError:
        pass
    ok = xwalk.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    _checked[xwalk] = ok
    return ok


def bounded(lookup: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Hint a broadcast for a crosswalk-derived lookup when the crosswalk passed the size check.

    A code lookup joined by shuffle would hash on the year or the code, a few
    values holding most rows; broadcasting avoids that, and beyond the bound
    the planner's own join choice applies.
    """
    return F.broadcast(lookup) if is_broadcastable(xwalk) else lookup


def _years(df: DataFrame) -> list[int]:
    """Distinct non-null school years of a table; the column's type bounds how many there can be."""
    years = df.select(F.col("school_year").cast("smallint").cast("int").alias("y")).where(F.col("y").isNotNull())
    return sorted(r["y"] for r in years.distinct().collect())


def crosswalk_rollover(xwalk: DataFrame, staged_years: DataFrame) -> DataFrame:
    """Give each staged year without mappings a copy of the greatest mapped year.

    ``staged_years`` has a ``school_year`` column (duplicates allowed). Rows of
    mapped years are returned unchanged; copies keep the id of the row they
    were copied from. An empty crosswalk raises instead of mapping nothing.

    Both year lists are calendar-sized, so they are resolved first and the
    copies are generated with ``explode`` over literal years: the result stays
    a plan over the crosswalk alone, small enough for the planner to broadcast
    into every code lookup.
    """
    mapped = _years(xwalk)
    if not mapped:
        raise ValueError("the code crosswalk is empty; nothing to roll over")
    latest = max(mapped)
    missing = [y for y in _years(staged_years) if y not in set(mapped)]
    base = xwalk.select(*XWALK_COLUMNS)
    if not missing:
        return base
    copies = (xwalk.where(F.col("school_year") == F.lit(latest))
              .withColumn("school_year", F.explode(F.array(*[F.lit(y).cast("smallint") for y in missing]))))
    return base.unionByName(copies.select(*XWALK_COLUMNS))


def code_lookup(xwalk: DataFrame, table: str, table_filter: str | None = None) -> DataFrame:
    """One standard code per (school_year, normalized source code) of one code table.

    Table names, filters and codes compare upper-cased without trailing
    blanks. Rows with a null source or standard code map nothing; when one
    source code has several standard codes in a year the lowest wins.
    """
    x = xwalk.where(norm("table_name") == norm(F.lit(table)))
    if table_filter is not None:
        x = x.where(norm("table_filter") == norm(F.lit(table_filter)))
    return (x.where(F.col("input_code").isNotNull() & F.col("output_code").isNotNull())
            .groupBy(F.col("school_year").alias("x_year"), norm("input_code").alias("x_code"))
            .agg(F.min("output_code").alias("x_out")))


@dataclass(frozen=True)
class CodeSpec:
    """Map column ``source`` through code table ``table`` into column ``target``."""

    target: str
    source: str
    table: str
    table_filter: str | None = None


def map_codes(df: DataFrame, xwalk: DataFrame, specs: list[CodeSpec], year_col: str | Column = "school_year",
              missing: str | None = MISSING) -> DataFrame:
    """Translate source code columns to standard codes for each row's year.

    Every spec is a hash join on the year and the code with its table's lookup
    (broadcast when the crosswalk is small); unmapped or null codes become
    ``missing`` (None keeps them null).
    """
    year = F.col(year_col) if isinstance(year_col, str) else year_col
    out, values = df.withColumn("_x_year", year), {}
    for i, spec in enumerate(specs):
        lookup = code_lookup(xwalk, spec.table, spec.table_filter).toDF(f"_x_year{i}", f"_x_code{i}", f"_x_out{i}")
        match = (F.col("_x_year") == F.col(f"_x_year{i}")) & (norm(spec.source) == F.col(f"_x_code{i}"))
        out = out.join(bounded(lookup, xwalk), match, "left")
        found = F.col(f"_x_out{i}")
        values[spec.target] = found if missing is None else F.coalesce(found, F.lit(missing))
    return out.withColumns(values).drop("_x_year", *[f"_x_{c}{i}" for i in range(len(specs)) for c in ("year", "code", "out")])


def crosswalk_ambiguity(xwalk: DataFrame) -> DataFrame:
    """Source codes with more than one distinct standard code in one year, table and filter."""
    x = xwalk.where(F.col("input_code").isNotNull()).select(
        "school_year",
        norm("table_name").alias("table_name"),
        F.coalesce(norm("table_filter"), F.lit("")).alias("table_filter"),
        norm("input_code").alias("input_code"),
        norm("output_code").alias("output_code"))
    return (x.groupBy("school_year", "table_name", "table_filter", "input_code")
            .agg(F.countDistinct("output_code").cast("int").alias("output_codes"))
            .where(F.col("output_codes") > 1))


def mapped_codes(*crosswalks: DataFrame) -> DataFrame:
    """Every standard code of every code table in every crosswalk year, with the source codes mapped to it.

    The crosswalks are read as one, the first ones' spellings counting first.
    Each code table also has the member MISSING. A member that nothing maps to
    in a year keeps one row with a null filter and source code, so each year's
    slice is a complete dimension. Columns: table_name, member_code,
    school_year, table_filter, source_code (in comparison form).
    """
    parts = [x.select(F.lit(i).alias("_part"), *XWALK_COLUMNS) for i, x in enumerate(crosswalks)]
    rows = reduce(DataFrame.unionByName, parts).select(
        F.struct("_part", "crosswalk_id").alias("_place"), "school_year", "table_name", "output_code",
        norm("table_name").alias("_table"), norm("output_code").alias("_member"),
        norm("table_filter").alias("table_filter"), norm("input_code").alias("source_code"))
    years = _years(rows)
    names = rows.groupBy("_table").agg(F.min_by("table_name", "_place").alias("table_name"))
    coded = rows.where(F.col("_member").isNotNull() & (F.col("_member") != MISSING))
    members = (coded.groupBy("_table", "_member").agg(F.min_by("output_code", "_place").alias("member_code"))
               .unionByName(names.select("_table", F.lit(MISSING).alias("_member"), F.lit(MISSING).alias("member_code"))))
    grid = members.withColumn("school_year", F.explode(F.array(*[F.lit(y).cast("smallint") for y in years])
                                                       if years else F.array().cast("array<smallint>")))
    sources = rows.where(F.col("source_code").isNotNull()).select(
        "_table", "_member", "school_year", "table_filter", "source_code").distinct()
    return (grid.join(sources, ["_table", "_member", "school_year"], "left").join(names, "_table")
            .select("table_name", "member_code", "school_year", "table_filter", "source_code"))


def code_option_set(xwalk: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct standard codes of one code table, any year, as one column.

    Codes compare upper-cased without trailing blanks; each keeps the spelling
    of its lowest crosswalk_id.
    """
    return (xwalk.where((norm("table_name") == norm(F.lit(table))) & F.col("output_code").isNotNull())
            .groupBy(norm("output_code").alias("_k"))
            .agg(F.min_by("output_code", "crosswalk_id").alias(column))
            .select(column, "_k"))


def missing_member(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` plus one row with 'MISSING' in every listed column."""
    spark = df.sparkSession
    row = spark.range(1).select(*[F.lit(MISSING).alias(c) for c in columns])
    return df.select(*columns).unionByName(row)
