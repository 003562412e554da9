"""Surrogate keys that join loaded facts to their dimensions.

A code dimension has one member per combination of its attributes' standard
codes. A fact's combination is looked up as a whole: an attribute the fact
doesn't source counts as MISSING, and one source code that maps to nothing makes
the key -1, the unknown member. Persons and organizations are looked up by
identity and date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import MISSING, NO, YES, name_key
from ..operators.crosswalk import code_option_set
from ..operators.junk import UNKNOWN_KEY, junk_dimension
from ..operators.versions import broadcast_if_at_most, fallback_key, identity_versions, with_versions
from .people import birth_key

YES_NO = None
# Dimension: its key, and the code table of each attribute (YES_NO for flags). Attributes are named as in the facts.
CODE_DIMENSIONS: dict[str, tuple[str, dict[str, str | None]]] = {
    "dim_races": ("race_id", {"race_code": "RefRace"}),
    "dim_k12_demographics": ("k12_demographic_id", {"sex_code": "RefSex"}),
    "dim_grade_levels": ("grade_level_id", {"grade_code": "RefGradeLevel"}),
    "dim_disability_types": ("disability_type_id", {"disability_code": "RefIDEADisabilityType"}),
    "dim_idea_statuses": ("idea_status_id", {
        "idea_indicator": YES_NO, "exit_reason_code": "RefSpecialEducationExitReason",
        "early_childhood_code": "RefIDEAEducationalEnvironmentEC",
        "school_age_code": "RefIDEAEducationalEnvironmentSchoolAge"}),
    "dim_economic_statuses": ("economic_status_id", {"economic": YES_NO, "lunch_code": "RefFoodServiceEligibility"}),
    "dim_english_learner_statuses": ("english_learner_status_id", {"english_learner": YES_NO}),
    "dim_homelessness_statuses": ("homelessness_status_id", {
        "homeless": YES_NO, "residence_code": "RefHomelessNighttimeResidence", "unaccompanied": YES_NO}),
    "dim_program_statuses": ("program_status_id", {
        "migrant": YES_NO, "foster_care": YES_NO, "section504": YES_NO, "immigrant": YES_NO}),
    "dim_k12_academic_award_statuses": ("k12_academic_award_status_id", {"diploma_code": "RefHighSchoolDiplomaType"}),
}
# Attributes that some facts have under another name.
OTHER_NAMES = {"economic_disadvantage": "economic", "exit_grade_code": "grade_code"}


def code_dimension_rows(xwalk: DataFrame, name: str, existing: DataFrame | None = None) -> DataFrame:
    """A code dimension with its keys: members in ``existing`` keep theirs, new combinations get the next ones.

    Its size is bounded by the code tables, whatever the facts' size, so it is numbered as one list.
    """
    key, attributes = CODE_DIMENSIONS[name]
    spark = xwalk.sparkSession
    if existing is None:
        existing = spark.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias(key), *[F.lit(MISSING).alias(a) for a in attributes])
    flags = spark.createDataFrame([(YES,), (NO,)], "code string")
    options = {a: code_option_set(xwalk, t, a).select(a) if t else flags for a, t in attributes.items()}
    top = F.broadcast(existing.agg(F.greatest(F.max(key), F.lit(0)).alias("_top")))  # one row
    number = F.row_number().over(Window.orderBy(*attributes)) + F.col("_top")
    fresh = junk_dimension(options, existing).join(top).withColumn(key, number.cast("long"))
    return existing.unionByName(fresh.drop("_top"))


def junk_key_lookup(df: DataFrame, dimension: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """Add the key of the member that has all of a row's codes; -1 when any of them has no member.

    ``attributes`` gives the standard code of each attribute that ``df`` sources,
    MISSING for none and null for an unmapped one; the others are MISSING.
    """
    known = [c for c in dimension.columns if c != key]
    wanted = F.struct(*[attributes.get(c, F.lit(MISSING)).alias(c) for c in known])
    keyed = df.withColumn("_wanted", wanted)
    members = dimension.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_m_{c}") for c in known])
    match = [F.col(f"_wanted.{c}") == F.col(f"_m_{c}") for c in known]
    found = keyed.join(members, match, "left")
    return found.withColumn(key, F.coalesce("_key", F.lit(UNKNOWN_KEY).cast("long"))).drop("_wanted", "_key", *[f"_m_{c}" for c in known])


@dataclass(frozen=True)
class Dimensions:
    """The written dimensions that facts of a load are keyed to."""

    schools: DataFrame
    leas: DataFrame
    codes: dict[str, DataFrame]

    @cached_property
    def organizations(self) -> list[tuple[str, str, DataFrame]]:
        """Key, the facts' id column and the versions by id of schools and districts."""
        found = (("k12_school_id", "school_identifier_sea", self.schools, "school_identifier_sea"),
                 ("k12_lea_id", "lea_identifier_sea_accountability", self.leas, "lea_identifier_sea"))
        return [(key, column, broadcast_if_at_most(identity_versions(d, [F.col(own)], key))) for key, column, d, own in found]

    def key_columns(self) -> list[str]:
        return ["k12_student_id", "k12_school_id", "k12_lea_id", *[CODE_DIMENSIONS[n][0] for n in self.codes]]

    def add_keys(self, df: DataFrame, sources: dict[str, str], at: Column, as_of: dt.date) -> DataFrame:
        """Add all keys to student rows that have ``entry``, ``exit`` and ``person_versions``.

        ``sources`` names the source column of each mapped code column, which tells
        a code that maps to nothing from one that was never sent.
        """
        spell = at, F.col("entry"), F.col("exit"), as_of
        out = df.withColumnRenamed("person_versions", "_versions").withColumn("k12_student_id", fallback_key(*spell)).drop("_versions")
        for key, column, versions in self.organizations:
            out = with_versions(out, versions, [F.col(column)]).withColumn(key, fallback_key(*spell, any_time=False)).drop("_versions")
        codes = {}
        for c in df.columns:
            unmapped = F.col(sources[c]).isNotNull() & (F.col(c) == MISSING) if c in sources else F.lit(False)
            codes[OTHER_NAMES.get(c, c)] = F.when(~unmapped, F.col(c))
        for name, dimension in self.codes.items():
            key, attributes = CODE_DIMENSIONS[name]
            own = {a: codes[a] for a in attributes if a in codes}
            out = junk_key_lookup(out, dimension, key, own) if own else out.withColumn(key, F.lit(UNKNOWN_KEY).cast("long"))
        return out


def person_identity(id_col: str = "student_identifier_state", birth: str = "birthdate") -> list[Column]:
    return [F.col(id_col), *[name_key(c) for c in ("first_name", "middle_name", "last_or_surname")], birth_key(birth)]


def person_key(df: DataFrame, people: DataFrame, at: Column, lo: Column, hi: Column, as_of: dt.date,
               key: str = "k12_student_id", id_col: str = "student_identifier_state", birth: str = "birthdate") -> DataFrame:
    """Add the key of the person version of each row's identity: valid at a date, else the earliest
    that overlaps [lo, hi], else the earliest; -1 for unknown persons."""
    identity = person_identity(id_col, birth)
    found = with_versions(df, identity_versions(people, identity, key), identity)
    return found.withColumn(key, fallback_key(at, lo, hi, as_of)).drop("_versions")


def orphan_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per key column of a fact: rows, rows with the unknown member, and rows whose key no dimension row has.

    ``dimensions`` maps a key column to its dimension.
    """
    spark, parts = fact.sparkSession, []
    for key, dimension in dimensions.items():
        used = fact.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = dimension.select(F.col(key).alias("key"), F.lit(True).alias("known"))
        parts.append(used.join(known, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("key") == UNKNOWN_KEY, F.col("n"))), F.lit(0)).alias("unknown_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows")).select(F.lit(key).alias("key_column"), "*"))
    out = spark.createDataFrame([], "key_column string, rows long, unknown_rows long, orphan_rows long")
    for p in parts:
        out = out.unionByName(p)
    return out
