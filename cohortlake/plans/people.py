"""Person dimensions: students, staff, and one person across K-12 and college.

A person version is a distinct identity (id, names, birth date) with its
validity. Names compare upper-cased without trailing blanks with NULL equal to
'', and a missing birth date equals 1900-01-01, so resent rows that differ only
in case or blanks add nothing. Versions insert only when absent and open ends
are filled from the next later start of the same id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import MISSING, col, name_key
from ..operators.versions import assign_surrogate_keys, close_versions
from .context import LoadContext

NO_BIRTH = dt.date(1900, 1, 1)
ID_BUCKETS = 16_384


def birth_key(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(NO_BIRTH))


def _versions(df: DataFrame, idcol: str, names: list[str], birth: str, extra_keys: list[Column],
              text: list[str]) -> DataFrame:
    """Distinct identities; text written as in the lowest staging id row of each.

    Rows are shuffled by ``_bucket`` only, a hash of the id, so closing and numbering the versions needs no further shuffle.
    """
    bucket = F.pmod(F.xxhash64(idcol), F.lit(ID_BUCKETS)).alias("_bucket")
    rows = df.where(F.col(idcol).isNotNull()).select(bucket, idcol, "record_id", *text, *extra_keys).repartition("_bucket")
    group = [c for c in rows.columns if c not in ("record_id", *text)]
    rows = rows.select("*", *[name_key(n).alias(f"_{n}") for n in names], birth_key(birth).alias("_birth"))
    return rows.groupBy(*group, *[f"_{n}" for n in names], "_birth").agg(F.min_by(F.struct(*text), F.col("record_id")).alias("_t"))


def student_versions(ctx: LoadContext) -> DataFrame:
    """One version per distinct student identity and enrollment spell, with its end as staged."""
    e = ctx.table("k12_enrollment")
    v = _versions(e, "student_identifier_state", ["first_name", "middle_name", "last_or_surname"], "birthdate",
                  [F.col("enrollment_entry_date").alias("record_start_date"),
                   F.col("enrollment_exit_date").alias("record_end_date")],
                  ["first_name", "middle_name", "last_or_surname", "birthdate"])
    return v.select("_bucket", "student_identifier_state", "_t.*", "record_start_date", "record_end_date")


def dim_people_students(ctx: LoadContext) -> DataFrame:
    """One version per distinct student identity and enrollment spell; open ends filled."""
    v = close_versions(student_versions(ctx), ["_bucket", "student_identifier_state"], mode="fill")
    return v.select("student_identifier_state", "first_name", "middle_name", "last_or_surname", "birthdate",
                    "record_start_date", "record_end_date")


def staff_versions(ctx: LoadContext) -> DataFrame:
    """One version per distinct staff identity, position title and assignment record dates, with its end as staged."""
    s = ctx.table("staff_assignment")
    v = _versions(s, "staff_member_identifier_state", ["first_name", "middle_name", "last_or_surname"], "birth_date",
                  [name_key("position_title").alias("_title"),
                   F.to_date("record_start_date_time").alias("record_start_date"),
                   F.to_date("record_end_date_time").alias("record_end_date")],
                  ["first_name", "middle_name", "last_or_surname", "birth_date", "position_title"])
    return v.select("_bucket", "staff_member_identifier_state", "_t.*", "record_start_date", "record_end_date")


def dim_people_staff(ctx: LoadContext) -> DataFrame:
    """Staff person versions; open ends filled."""
    v = close_versions(staff_versions(ctx), ["_bucket", "staff_member_identifier_state"], mode="fill")
    return v.select("staff_member_identifier_state", "first_name", "middle_name", "last_or_surname", "birth_date",
                    "position_title", "record_start_date", "record_end_date")


def merge_people(stored: DataFrame | None, fresh: DataFrame, key: str, id_col: str, birth: str, others: tuple[str, ...] = ()) -> DataFrame:
    """Insert-only load of person versions with surrogate keys: those not yet present are added, open ends filled anew.

    A version is told by identity, ``others``, start and staged end. The staged end
    is kept beside the filled one, so a new exit date makes a new version and a
    repeated load none.
    """
    fresh = fresh.withColumnRenamed("record_end_date", "staged_end_date")

    def version(df: DataFrame) -> list[Column]:
        names = [name_key(df[c]) for c in ("first_name", "middle_name", "last_or_surname", *others)]
        return [df[id_col], *names, birth_key(df[birth]), df["record_start_date"], df["staged_end_date"]]

    bucket = "_bucket" if "_bucket" in fresh.columns else None

    def closed(df: DataFrame, *by: str) -> DataFrame:
        return close_versions(df.withColumn("record_end_date", F.col("staged_end_date")), [*by, id_col], mode="fill")

    if stored is None:  # closed first, while the rows are still together by id
        order = [c for c in fresh.columns if c != bucket]
        return assign_surrogate_keys(closed(fresh, *([bucket] if bucket else [])), None, key, order, bucket)
    fresh = fresh.drop("_bucket")
    stored = stored.where(F.col(key) != -1).drop("record_end_date")
    fresh = fresh.join(stored, [a.eqNullSafe(b) for a, b in zip(version(fresh), version(stored))], "left_anti")
    return closed(stored.unionByName(assign_surrogate_keys(fresh, stored, key, fresh.columns)))


def _identity(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        "record_id", F.col("student_identifier_state").alias(f"{prefix}sid"),
        name_key("first_name").alias(f"{prefix}first"), name_key("middle_name").alias(f"{prefix}middle"),
        name_key("last_or_surname").alias(f"{prefix}last"), birth_key("birthdate").alias(f"{prefix}birth"),
        F.col("record_start_date_time").alias(f"{prefix}start"), F.col("record_end_date_time").alias(f"{prefix}end"))


def k12_ps_person_linkage(ctx: LoadContext) -> DataFrame:
    """Pairs of K-12 and college enrollment rows of one person (id, surname, birth date),
    flagged as a full match when first and middle names agree and the validities overlap."""
    as_of = F.lit(dt.datetime.combine(ctx.as_of, dt.time())).cast("timestamp_ntz")
    k = _identity(ctx.table("k12_enrollment"), "k_").withColumnRenamed("record_id", "k12_record_id")
    p = _identity(ctx.table("ps_enrollment"), "p_").withColumnRenamed("record_id", "ps_record_id")
    pairs = k.join(p, (F.col("k_sid") == F.col("p_sid")) & (F.col("k_last") == F.col("p_last"))
                   & (F.col("k_birth") == F.col("p_birth")), "inner")
    full = ((F.col("k_first") == F.col("p_first")) & (F.col("k_middle") == F.col("p_middle"))
            & (F.col("k_start") < F.coalesce(F.col("p_end"), as_of))
            & (F.coalesce(F.col("k_end"), as_of) >= F.col("p_start")))
    return pairs.select("k12_record_id", "ps_record_id", F.coalesce(full, F.lit(False)).alias("full_match"))


def dim_people_unified(ctx: LoadContext) -> DataFrame:
    """One person dimension across K-12 and college records.

    K-12 versions (collections named like DSCP skipped) are linked to college
    rows of the same id, names and birth date with overlapping validity;
    college-only people are added; an unlinked K-12 row is dropped when a linked
    row has the same id, birth date and start; all end dates are recomputed.
    Rows without a student id belong to no person and are left out. Links are
    those of a record: a college record linked to no K-12 row has a row of its own,
    also when another record of the same person is linked.
    """
    k12 = ctx.table("k12_enrollment").where(~F.upper(F.coalesce("data_collection_name", F.lit(""))).contains("DSCP"))
    ps = ctx.table("ps_enrollment")
    text = ["first_name", "middle_name", "last_or_surname", "birthdate"]

    def staged(df: DataFrame, is_k12: bool) -> DataFrame:
        return df.where(F.col("student_identifier_state").isNotNull()).select(
            F.col("student_identifier_state").alias("_sid"), "record_id", F.lit(is_k12).alias("_k12"), *text,
            F.to_date("record_start_date_time").alias("record_start_date"),
            F.coalesce(F.to_date("record_end_date_time"), F.lit(ctx.as_of)).alias("_end"))

    # Every step below works within one student id, so the rows are shuffled here only.
    rows = staged(k12, True).unionByName(staged(ps, False)).repartition("_sid")
    rows = rows.select("*", *[name_key(n).alias(f"_{n}") for n in text[:3]], birth_key("birthdate").alias("_birth"))
    identity = ["_sid", *[f"_{n}" for n in text[:3]], "_birth"]
    is_k12, start, end = F.col("_k12"), F.col("record_start_date"), F.col("_end")

    def latest_end(of: Column, date: Column) -> Column:
        """The latest end among a person's rows ``of`` one side up to this row's ``date``, college rows first on a day."""
        w = Window.partitionBy(*identity).orderBy(date, "_k12").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.max(F.when(of & start.isNotNull(), end)).over(w)

    # Linked: the K-12 row starts before the college row's end and ends on or after its start.
    ps_end = latest_end(~is_k12, F.when(is_k12, end).otherwise(start))
    k12_end = latest_end(is_k12, F.when(is_k12, start).otherwise(end))
    linked = F.coalesce(F.when(is_k12, ps_end > start).otherwise(k12_end >= start), F.lit(False))
    rows = rows.withColumn("_linked", linked).where(is_k12 | ~F.col("_linked"))
    people = rows.groupBy("_k12", *identity, "record_start_date").agg(
        F.max("_linked").alias("_linked"), F.min_by(F.struct(*text), "record_id").alias("_t"))
    same_start = Window.partitionBy("_sid", "_birth", "record_start_date")
    people = people.withColumn("_any_linked", F.max("_linked").over(same_start))
    people = people.where(~is_k12 | F.col("_linked") | ~F.col("_any_linked"))
    people = close_versions(people.withColumn("record_end_date", F.lit(None).cast("date")), ["_sid"], mode="reset")
    return people.select(
        F.when(is_k12, F.col("_sid")).alias("k12_student_identifier_state"),
        F.when(~is_k12 | F.col("_linked"), F.col("_sid")).alias("ps_student_identifier_state"),
        "_t.first_name", "_t.middle_name", F.coalesce("_t.last_or_surname", F.lit(MISSING)).alias("last_or_surname"),
        "_t.birthdate", is_k12.alias("is_active_k12_student"), (~is_k12 | F.col("_linked")).alias("is_active_ps_student"),
        "record_start_date", "record_end_date")
