"""What becomes of students: their path through schools, graduation, college."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import KEY, MISSING, norm, with_student_key
from ..operators.crosswalk import CodeSpec, map_codes
from .context import LoadContext
from .students import reporting_race_by_key

SUMMER_DAYS = 120
FIRST_YEAR_CREDITS = 24
DIED = "01923"
REGULAR_DIPLOMA = "RegularDiploma"


def student_school_paths(ctx: LoadContext, longest_gap: int = SUMMER_DAYS) -> DataFrame:
    """Continuous stays of each student at each school, numbered in order.

    Spells of one student at one school belong to one stay as long as each begins
    at most ``longest_gap`` days after the latest end so far. Open spells end at the
    run date; spells without student, school or entry date, and those that end before
    they begin, are left out. Repeated spells collapse before the only sort by
    student and school, and stays, not spells, are sorted by student.
    """
    exit_date = F.coalesce("enrollment_exit_date", F.lit(ctx.as_of))
    key = ["student_identifier_state", "school_identifier_sea"]
    spells = (ctx.table("k12_enrollment").where(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()
                                                & (F.col("enrollment_entry_date") <= exit_date))
              .groupBy(*key, F.col("enrollment_entry_date").alias("entry"), "school_year")
              .agg(F.max(exit_date).alias("end")))
    ordered = Window.partitionBy(*key).orderBy("entry")
    reached = F.max("end").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    spells = spells.withColumn("reached", reached)
    begins = F.col("entry") > F.date_add(F.lag("reached").over(ordered), longest_gap)
    stay = F.sum(F.coalesce(begins, F.lit(False)).cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stays = (spells.withColumn("stay", stay).groupBy(*key, "stay")
             .agg(F.min("entry").alias("start_date"), F.max("end").alias("end_date"),
                  F.countDistinct("school_year").alias("school_years")))
    path = Window.partitionBy(key[0]).orderBy("start_date", "end_date", key[1])
    return stays.select(key[0], F.row_number().over(path).alias("stay_number"), key[1], "start_date", "end_date",
                        "school_years", F.lag(key[1]).over(path).alias("previous_school_identifier_sea"))


def high_school_college_outcomes(ctx: LoadContext) -> DataFrame:
    """Per school year and school: graduates, and how many of them enrolled in college,
    came back for a second fall, earned ``FIRST_YEAR_CREDITS`` within a year, got an award.

    Each student counts once, where they first graduated. College records are
    reduced to one row per graduate, so the four outcomes cost one join each.
    """
    sid = "student_identifier_state"
    k12 = ctx.table("k12_enrollment").where(F.col(sid).isNotNull() & F.col("enrollment_exit_date").isNotNull()
                                            & F.col("high_school_diploma_type").isNotNull())
    first = F.min(F.struct(F.col("enrollment_exit_date").alias("left"), "record_id", "school_year",
                           "school_identifier_sea"))
    graduates = k12.groupBy(sid).agg(first.alias("g")).select(sid, "g.*")
    terms = ctx.table("ps_enrollment").select(
        sid, F.to_date("entry_date").alias("entered"),
        (norm("academic_term_designator") == "FA").alias("is_fall")).distinct()
    college = (graduates.select(sid, "left").join(terms, sid).where(F.col("entered") >= F.col("left"))
               .groupBy(sid).agg(F.min("entered").alias("started"),
                                 F.collect_set(F.when(F.col("is_fall"), F.year("entered"))).alias("falls")))
    people = graduates.join(college, sid, "left")
    records = ctx.staging.extract("student_extract", "ps_academic_record").drop("record_id").distinct()
    hours = F.coalesce("instructional_activity_hours_completed_credit", F.lit(0))
    credits = (college.select(sid, "started").join(records.select(sid, F.to_date("entry_date").alias("entered"), hours.alias("hours")), sid)
               .where((F.col("entered") >= F.col("started")) & (F.col("entered") < F.add_months("started", 12)))
               .groupBy(sid).agg(F.sum("hours").alias("hours")))
    awards = (ctx.table("ps_academic_award").groupBy(sid)
              .agg(F.max(F.to_date("academic_award_date")).alias("last_award")))
    people = people.join(credits, sid, "left").join(awards, sid, "left")
    return people.groupBy("school_year", "school_identifier_sea").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count("started").alias("enrolled"),
        F.count_if(F.array_contains("falls", F.array_min("falls") + 1)).alias("second_fall"),
        F.count_if(F.col("hours") >= FIRST_YEAR_CREDITS).alias("credits_24"),
        F.count_if(F.col("last_award") >= F.col("started")).alias("awarded"))


def report_levels(lea: str | Column, school: str | Column | None = None) -> Column:
    """The levels a row counts at, as an array to explode: the state, its district, its school.

    A row without a district or school is left out at that level only.
    """
    def level(name: str, organization: Column) -> Column:
        return F.struct(F.lit(name).alias("report_level"), organization.alias("organization_identifier_sea"))

    levels = [level("SEA", F.lit(""))]
    levels += [level(n, F.col(c)) for n, c in (("LEA", lea), ("SCH", school)) if c is not None]
    return F.filter(F.array(*levels), lambda x: x["organization_identifier_sea"].isNotNull())


def cohort_graduation_rates(ctx: LoadContext, graduation_year: int = 2023) -> DataFrame:
    """The share of each entering cohort that left with a regular diploma, by level, organization and subgroup.

    A student belongs to the cohort named in their last enrollment up to the
    year, unless that says they died. A regular diploma on any enrollment counts.
    """
    sid = "student_identifier_state"
    rows = ctx.table("k12_enrollment").where(F.col(sid).isNotNull() & (F.col("school_year") <= graduation_year)).select(
        sid, "lea_identifier_sea_accountability", "school_identifier_sea", "school_year", "cohort_graduation_year",
        "exit_or_withdrawal_type", "high_school_diploma_type", "enrollment_entry_date", "run_date_time", "record_id")
    rows = map_codes(rows, ctx.crosswalk, [CodeSpec("_exit", "exit_or_withdrawal_type", "RefExitOrWithdrawalType"),
                                           CodeSpec("_diploma", "high_school_diploma_type", "RefHighSchoolDiplomaType")])
    last = F.max(F.struct("enrollment_entry_date", "run_date_time", "record_id", "lea_identifier_sea_accountability",
                          "school_identifier_sea", "school_year", "cohort_graduation_year", "_exit")).alias("last")
    students = rows.groupBy(sid).agg(last, F.max(norm("_diploma") == REGULAR_DIPLOMA.upper()).alias("graduated"))
    cohort = F.expr("try_cast(trim(last.cohort_graduation_year) as int)")
    members = with_student_key(students.where((cohort == graduation_year) & (norm("last._exit") != DIED))
                               .select(sid, "last.*", "graduated"))
    race = reporting_race_by_key(ctx.table("k12_enrollment"), ctx.table("k12_person_race"), ctx.crosswalk)
    members = members.join(race, [*KEY, "school_year"], "left")
    flags = {"EL": "english_learner_status", "ECO": "economic_disadvantage_status", "HOM": "homelessness_status"}
    status = ctx.table("person_status").groupBy(sid).agg(*[F.bool_or(c).alias(n) for n, c in flags.items()])
    idea = ctx.table("special_education").groupBy(sid).agg(F.bool_or("idea_indicator").alias("IDEA"))
    members = members.join(status, sid, "left").join(idea, sid, "left")
    groups = F.array_compact(F.array(F.lit("ALL"), F.coalesce("race_code", F.lit(MISSING)),
                                     *[F.when(F.col(n), F.lit(n)) for n in (*flags, "IDEA")]))
    levels = report_levels("lea_identifier_sea_accountability", "school_identifier_sea")
    counted = members.select(F.explode(levels).alias("l"), groups.alias("g"), "graduated").select("l.*", F.explode("g").alias("subgroup_code"), "graduated")
    rates = counted.groupBy("report_level", "organization_identifier_sea", "subgroup_code").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("graduated").alias("graduates"))
    return rates.withColumn("graduation_rate", F.col("graduates") / F.col("members"))
