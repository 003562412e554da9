"""Student-level conformance: reporting race, age on a date, standard codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.codes import HISPANIC, KEY, MISSING, TWO_OR_MORE, norm, with_student_key
from ..functions.dates import age_on
from ..operators.crosswalk import CodeSpec, bounded, code_lookup, map_codes
from .context import LoadContext


def reporting_race_by_key(enrollment: DataFrame, person_race: DataFrame, xwalk: DataFrame,
                          school_year: int | None = None) -> DataFrame:
    """One reporting race per student key (and school year).

    Hispanic ethnicity on any enrollment row of the key and year wins; else a
    key with more than one mapped race row (repeats included) is two or more
    races; else the one mapped race; else MISSING. Race rows whose code the
    year's crosswalk does not map drop out; enrollments without a year are a
    group of their own. With ``school_year`` given, the
    result is grouped by the key alone, so it joins to facts of that year
    without another shuffle.
    """
    grp = list(KEY) if school_year is not None else [*KEY, "school_year"]
    if school_year is not None:
        enrollment, person_race = [d.where(F.col("school_year") == F.lit(school_year)) for d in (enrollment, person_race)]
    rows = _with_race_rows(with_student_key(enrollment).select(*KEY, "school_year", "hispanic_latino_ethnicity"), person_race, xwalk)
    found = rows.groupBy(*grp).agg(F.bool_or("_enrolled").alias("_enrolled"), _reporting_race().alias("race_code"))
    return found.where("_enrolled").drop("_enrolled")


def with_yearly_race(enrollment: DataFrame, person_race: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Enrollments with the reporting race of their student key and year, as :func:`reporting_race_by_key` tells it."""
    group = Window.partitionBy(*KEY, "school_year")
    rows = _with_race_rows(with_student_key(enrollment), person_race, xwalk)
    return rows.withColumn("race_code", _reporting_race(group)).where("_enrolled").drop("_enrolled", "_race")


def _with_race_rows(enrollment: DataFrame, person_race: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Enrollments (``_enrolled``) and mapped race rows (``_race``) as one table: grouped together, they need no join."""
    lk = bounded(code_lookup(xwalk, "RefRace"), xwalk)
    races = (with_student_key(person_race).where(F.col("k_sid").isNotNull())
             .join(lk, (F.col("school_year") == F.col("x_year")) & (norm("race_type") == F.col("x_code")), "inner")
             .select(*KEY, "school_year", F.lit(False).alias("_enrolled"), F.col("x_out").alias("_race")))
    rows = enrollment.withColumns({"_enrolled": F.lit(True), "_race": F.lit(None).cast("string")})
    return rows.unionByName(races, allowMissingColumns=True)


def _reporting_race(group: WindowSpec | None = None) -> Column:
    """The reporting race of a group of enrollments and race rows: an aggregate, or a value of each row over ``group``."""
    def over(c: Column) -> Column:
        return c if group is None else c.over(group)

    races = over(F.count("_race"))
    return (F.when(over(F.bool_or("hispanic_latino_ethnicity")), F.lit(HISPANIC)).when(races > 1, F.lit(TWO_OR_MORE))
            .when(races == 1, over(F.min("_race"))).otherwise(F.lit(MISSING)))


def student_reporting_race(ctx: LoadContext) -> DataFrame:
    """Reporting race per distinct student key and school year of the enrollments."""
    enr = ctx.table("k12_enrollment")
    race = reporting_race_by_key(enr, ctx.table("k12_person_race"), ctx.crosswalk)
    ids = (with_student_key(enr)
           .select("student_identifier_state", "lea_identifier_sea_accountability", "school_identifier_sea",
                   "school_year", *KEY).distinct())
    cond = (ids["k_sid"].eqNullSafe(race["k_sid"]) & (ids["k_lea"] == race["k_lea"])
            & (ids["k_sch"] == race["k_sch"]) & ids["school_year"].eqNullSafe(race["school_year"]))
    return (ids.join(race, cond, "left")
            .select("student_identifier_state", "lea_identifier_sea_accountability", "school_identifier_sea",
                    ids["school_year"], F.coalesce(race["race_code"], F.lit(MISSING)).alias("race_code")))


def student_age_on_date(ctx: LoadContext) -> DataFrame:
    """Age of each enrollment row's student on the membership date of the row's year."""
    s = ctx.settings
    y = F.col("school_year").cast("int")
    if s.membership:
        ref = F.make_date(y - 1, F.lit(s.membership[0]), F.lit(s.membership[1]))
    else:
        ref = F.make_date(y - 1, F.lit(10), F.lit(1))
    return ctx.table("k12_enrollment").select("record_id", age_on("birthdate", ref).alias("age"))


ENROLLMENT_CODES = [
    CodeSpec("sex_code", "sex", "RefSex"),
    CodeSpec("grade_code", "grade_level", "RefGradeLevel", "000100"),
    CodeSpec("exit_code", "exit_or_withdrawal_type", "RefExitOrWithdrawalType"),
    CodeSpec("status_code", "enrollment_status", "RefEnrollmentStatus"),
    CodeSpec("entry_code", "entry_type", "RefEntryType"),
    CodeSpec("diploma_code", "high_school_diploma_type", "RefHighSchoolDiplomaType"),
    CodeSpec("food_code", "food_service_eligibility", "RefFoodServiceEligibility"),
    CodeSpec("language_code", "language_native", "RefLanguage"),
]


def enrollment_code_conformance(ctx: LoadContext) -> DataFrame:
    """Standard codes of each enrollment row through its year's crosswalk; null when unmapped."""
    enr = ctx.table("k12_enrollment").select(
        "record_id", "school_year", *[s.source for s in ENROLLMENT_CODES])
    out = map_codes(enr, ctx.crosswalk, ENROLLMENT_CODES, missing=None)
    return out.select("record_id", *[s.target for s in ENROLLMENT_CODES])
