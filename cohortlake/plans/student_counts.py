"""Student count facts: one spec-driven load for every federal count file.

Each count takes the year-Y enrollments, keeps the population its file
describes, resolves the attributes the file reports from the status, program
and disability records of the same student key, and emits one row with
student_count 1 per qualifying enrollment record (so a student enrolled twice
appears twice, as the count files expect).

Shape of every plan: the enrollment slice of year Y (pushed down to the scan),
one keyed left join per related staged table with the per-row reduction fused
onto the join's partitioning, a per-key reporting race, and broadcast code
lookups. Constant report dates are literals and filter the related tables
before they are shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import KEY, MISSING, NO, YES, flag_text, name_key, norm, with_student_key
from ..functions.dates import active_on, age_on, overlaps, within
from ..operators.crosswalk import CodeSpec, map_codes
from ..operators.temporal import active_at_point, attach, join_one, lowest, reduced_side, starts_within
from ..operators.versions import broadcast_if_at_most
from .context import LoadContext
from .people import birth_key
from .settings import membership_grades
from .students import reporting_race_by_key

ID_COLUMNS = ["record_id", "student_identifier_state", "lea_identifier_sea_accountability", "school_identifier_sea"]

IDENTITY = ["first_name", "middle_name", "last_or_surname", "birthdate"]

# What the counts read of a year's enrollments, beside the persons' versions.
COUNTED_COLUMNS = [*ID_COLUMNS, "school_year", "enrollment_entry_date", "enrollment_exit_date", "last_or_surname", "birthdate", "sex", "grade_level",
                   "cohort_year", "cohort_graduation_year", "high_school_diploma_type", "exit_or_withdrawal_type",
                   "number_of_days_absent", "number_of_school_days"]

FACT_TYPES = {
    "child_count": "childcount",
    "membership_count": "membership",
    "special_ed_exit": "specedexit",
    "el_october_count": "titleIIIELOct",
    "el_school_year_count": "titleIIIELSY",
    "homeless_count": "homeless",
    "graduates_completers": "grad",
    "graduation_cohort": "gradrate",
    "dropout_count": "dropout",
    "chronic_absence_count": "chronic",
    "hs_grad_ps_enrollment": "hsgradenroll",
    "immigrant_count": "immigrant",
    "migrant_count": "mep",
}

# Person status flags whose "Yes" needs the status to start inside the enrollment:
# output column -> (flag column, start date column).
STATUS_STARTS = {
    "economic": ("economic_disadvantage_status", "economic_disadvantage_status_start_date"),
    "english_learner": ("english_learner_status", "english_learner_status_start_date"),
    "homeless": ("homelessness_status", "homelessness_status_start_date"),
    "migrant": ("migrant_status", "migrant_status_start_date"),
    "foster_care": ("program_type_foster_care", "foster_care_program_participation_start_date"),
    "section504": ("program_type_section504", "section504_program_participation_start_date"),
    "immigrant": ("program_type_immigrant", "immigrant_program_participation_start_date"),
}


def _yes_missing(c: Column) -> Column:
    return F.when(c, F.lit(YES)).otherwise(F.lit(MISSING))


def _yes_no(c: Column) -> Column:
    return F.when(c, F.lit(YES)).otherwise(F.lit(NO))


def year_enrollments(ctx: LoadContext, school_year: int, columns: list[str]) -> DataFrame:
    """Year-Y enrollment rows with the student key, entry and exit columns."""
    base = ["record_id", "student_identifier_state", "lea_identifier_sea_accountability",
            "school_identifier_sea", "school_year", "enrollment_entry_date", "enrollment_exit_date"]
    columns = [*columns, "person_versions"] if ctx.dimensions else columns
    cols = list(dict.fromkeys([*base, *columns]))
    return with_student_key(ctx.enrollments(school_year)).select(*cols, *KEY).withColumnsRenamed(
        {"enrollment_entry_date": "entry", "enrollment_exit_date": "exit"})


def _in_enrollment(d: str, as_of: dt.date) -> Column:
    return within(d, "entry", "exit", as_of)


def with_reporting_race(ctx: LoadContext, df: DataFrame, school_year: int) -> DataFrame:
    """Attach the reporting race of each row's student key for the year.

    Rows with a student id join on the plain key, reusing the partitioning of
    the earlier student-key joins; rows without an id take the race of their
    id-less (LEA, school) group, at most one row per district and school pair,
    broadcast after a bounded count.
    """
    race = ctx.reporting_race(school_year)
    if race is None:
        race = reporting_race_by_key(ctx.table("k12_enrollment"), ctx.table("k12_person_race"), ctx.crosswalk,
                                     school_year)
    known = race.where(F.col("k_sid").isNotNull()).withColumnsRenamed({k: "_race_" + k for k in KEY})
    cond = ((F.col("k_sid") == F.col("_race_k_sid")) & (F.col("k_lea") == F.col("_race_k_lea"))
            & (F.col("k_sch") == F.col("_race_k_sch")))
    out = df.join(known, cond, "left").drop(*["_race_" + k for k in KEY])
    no_id = race.where(F.col("k_sid").isNull()).select(
        F.col("k_lea").alias("_n_lea"), F.col("k_sch").alias("_n_sch"), F.col("race_code").alias("_n_race"))
    out = out.join(broadcast_if_at_most(no_id), F.col("k_sid").isNull() & (F.col("k_lea") == F.col("_n_lea"))
                   & (F.col("k_sch") == F.col("_n_sch")), "left")
    return (out.withColumn("race_code", F.coalesce("race_code", "_n_race", F.lit(MISSING)))
            .drop("_n_lea", "_n_sch", "_n_race"))


def _status_flags(ctx: LoadContext, df: DataFrame, flags: list[str]) -> DataFrame:
    """'Yes' when a status row of the key has the flag true and starting inside the enrollment.

    Status rows become distinct (key, flag, start date) events of true flags;
    a per-key date sweep then tests each enrollment without pairing rows.
    """
    ps = with_student_key(ctx.table("person_status"))
    parts = [ps.where(F.col(STATUS_STARTS[f][0]) & F.col(STATUS_STARTS[f][1]).isNotNull())
             .select(*KEY, F.lit(f).alias("flag"), F.col(STATUS_STARTS[f][1]).alias("start")) for f in flags]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    out = starts_within(df, events.distinct(), flags, ctx.as_of)
    return out.withColumns({f: _yes_missing(F.col(f)) for f in flags})


def _idea_begins(ctx: LoadContext, df: DataFrame, require_indicator: bool) -> DataFrame:
    """'Yes' when a special-education spell of the key begins inside the enrollment."""
    sp = with_student_key(ctx.table("special_education"))
    if require_indicator:
        sp = sp.where(F.col("idea_indicator"))
    events = sp.select(*KEY, F.lit("idea_indicator").alias("flag"),
                       F.col("program_participation_begin_date").alias("start")).distinct()
    out = starts_within(df, events, ["idea_indicator"], ctx.as_of)
    return out.withColumn("idea_indicator", _yes_missing(F.col("idea_indicator")))


def _finish(ctx: LoadContext, df: DataFrame, codes: list[CodeSpec], columns: list[str],
            at: Column | dt.date | None = None) -> DataFrame:
    """The fact's columns; in a load also its dimension keys, with versions valid at ``at`` (the entry date when not given)."""
    out = map_codes(df, ctx.crosswalk, codes) if codes else df
    if ctx.dimensions:
        at = F.col("entry") if at is None else F.lit(at) if isinstance(at, dt.date) else at
        out = ctx.dimensions.add_keys(out, {c.target: c.source for c in codes}, at, ctx.as_of)
        columns = [*columns, *ctx.dimensions.key_columns()]
    return out.withColumn("student_count", F.lit(1)).select(*ID_COLUMNS, *columns, "student_count")


SEX = CodeSpec("sex_code", "sex", "RefSex")
GRADE = CodeSpec("grade_code", "grade_level", "RefGradeLevel", "000100")


@dataclass(frozen=True)
class TaggedSpec:
    """A count over year-Y enrollments tagged with status flags."""

    flags: list[str]
    idea: str | None = "begins"          # "begins", "indicator" (begins and flagged) or None
    extra: list[str] = field(default_factory=list)
    codes: list[CodeSpec] = field(default_factory=list)
    columns: list[str] = field(default_factory=list)


TAGGED = {
    "graduation_cohort": TaggedSpec(
        flags=["economic", "english_learner", "homeless", "foster_care"], idea="indicator",
        extra=["cohort_year", "cohort_graduation_year"],
        columns=["cohort_year", "cohort_graduation_year", "race_code", "economic", "english_learner", "homeless",
                 "foster_care", "idea_indicator"]),
    "dropout_count": TaggedSpec(
        flags=["economic", "english_learner", "homeless", "migrant"],
        extra=["grade_level", "exit_or_withdrawal_type"],
        codes=[CodeSpec("exit_grade_code", "grade_level", "RefGradeLevel", "001210"),
               CodeSpec("exit_code", "exit_or_withdrawal_type", "RefExitOrWithdrawalType")],
        columns=["exit_grade_code", "exit_code", "race_code", "economic", "english_learner", "homeless", "migrant",
                 "idea_indicator"]),
    "chronic_absence_count": TaggedSpec(
        flags=["homeless", "section504", "economic", "english_learner"],
        extra=["number_of_days_absent", "number_of_school_days"],
        columns=["days_absent", "school_days", "race_code", "homeless", "section504", "economic",
                 "english_learner", "idea_indicator"]),
    "immigrant_count": TaggedSpec(
        flags=["immigrant", "english_learner"], idea=None, extra=["grade_level"], codes=[GRADE],
        columns=["immigrant", "english_learner", "race_code", "grade_code"]),
    "migrant_count": TaggedSpec(
        flags=["migrant", "english_learner"], extra=["grade_level"], codes=[GRADE],
        columns=["migrant", "english_learner", "idea_indicator", "race_code", "grade_code"]),
}


def tagged_count(ctx: LoadContext, name: str, school_year: int, population=None) -> DataFrame:
    """Enrollments of year Y tagged with status flags, IDEA status and race.

    ``population`` is an optional predicate over the enrollment columns; the
    default keeps every enrollment of the year, as the count files are loaded.
    """
    spec = TAGGED[name]
    e = year_enrollments(ctx, school_year, spec.extra)
    if population is not None:
        e = e.where(population)
    e = _status_flags(ctx, e, spec.flags)
    if spec.idea:
        e = _idea_begins(ctx, e, spec.idea == "indicator")
    e = with_reporting_race(ctx, e, school_year)
    e = e.withColumnsRenamed({"number_of_days_absent": "days_absent", "number_of_school_days": "school_days"})
    return _finish(ctx, e, spec.codes, spec.columns)


def graduation_cohort(ctx, school_year: int = 2023) -> DataFrame:
    """Cohort members with subgroup statuses including foster care (no rate is computed)."""
    return tagged_count(ctx, "graduation_cohort", school_year)


def dropout_count(ctx, school_year: int = 2023, population=None) -> DataFrame:
    """Enrollments by exit grade and subgroup for the dropout file (no exit-type filter by default)."""
    return tagged_count(ctx, "dropout_count", school_year, population)


def chronic_absence_count(ctx, school_year: int = 2023, population=None) -> DataFrame:
    """Enrollments with homeless, 504, economic, EL and IDEA status (no absence filter by default)."""
    return tagged_count(ctx, "chronic_absence_count", school_year, population)


CHRONIC_ABSENCE_SHARE = 0.10  # absent at least this share of the school days counts as chronically absent


def chronically_absent_count(ctx, school_year: int = 2023, share: float = CHRONIC_ABSENCE_SHARE) -> DataFrame:
    """The chronic absence fact restricted to enrollments absent at least ``share`` of their school days."""
    rate = F.col("number_of_days_absent") / F.col("number_of_school_days")
    return chronic_absence_count(ctx, school_year,
                                 population=(F.col("number_of_school_days") > 0) & (rate >= F.lit(share)))


def immigrant_count(ctx, school_year: int = 2023) -> DataFrame:
    """Enrollments tagged with immigrant and EL status; non-immigrants stay in, tagged."""
    return tagged_count(ctx, "immigrant_count", school_year)


def migrant_count(ctx, school_year: int = 2023) -> DataFrame:
    """Enrollments tagged with migrant, IDEA and EL status; non-migrants stay in, tagged."""
    return tagged_count(ctx, "migrant_count", school_year)


def graduates_completers(ctx, school_year: int = 2023) -> DataFrame:
    """Graduates and completers of the October-to-September period, by diploma type and subgroup.

    An enrollment counts when it starts within the period, or starts earlier
    and ends after the period's first day, and carries a diploma type.
    """
    d = ctx.dates(school_year)
    lo, hi = F.lit(d.grad_start), F.lit(d.grad_end)
    e = year_enrollments(ctx, school_year, ["high_school_diploma_type"])
    starts_in = (F.col("entry") >= lo) & (F.col("entry") <= hi)
    spans = (F.col("entry") < lo) & (F.coalesce(F.col("exit"), F.lit(ctx.as_of)) > lo)
    e = e.where((starts_in | spans) & F.col("high_school_diploma_type").isNotNull())
    e = _status_flags(ctx, e, ["economic", "english_learner", "homeless", "migrant"])
    e = _idea_begins(ctx, e, True)
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [CodeSpec("diploma_code", "high_school_diploma_type", "RefHighSchoolDiplomaType")],
                   ["diploma_code", "race_code", "economic", "english_learner", "homeless", "migrant",
                    "idea_indicator"])


def hs_grad_ps_enrollment(ctx, school_year: int = 2023) -> DataFrame:
    """High school graduates of year Y linked to a later college enrollment.

    A college row links on student id, surname (normalized) and birth date
    (null read as 1900-01-01) and must start on or after the exit date.
    """
    e = year_enrollments(ctx, school_year, ["high_school_diploma_type", "last_or_surname", "birthdate"])
    e = e.where(F.col("high_school_diploma_type").isNotNull())
    person = [F.col("student_identifier_state"), name_key("last_or_surname"), birth_key("birthdate")]
    # A later college entry exists exactly when the person's last one is late enough.
    last = (ctx.table("ps_enrollment").where(F.col("student_identifier_state").isNotNull())
            .groupBy(*[c.alias(f"_p{k}") for k, c in enumerate(person)]).agg(F.max(F.to_date("entry_date")).alias("_last_entry")))
    e = e.join(last, [c == F.col(f"_p{k}") for k, c in enumerate(person)], "left")
    later = F.col("_last_entry") >= F.coalesce("exit", F.lit(ctx.as_of))
    e = e.withColumn("ps_enrolled", _yes_no(F.coalesce(later, F.lit(False)))).drop("_p0", "_p1", "_p2", "_last_entry")
    e = _status_flags(ctx, e, ["economic", "english_learner"])
    e = _idea_begins(ctx, e, False)
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [], ["ps_enrolled", "race_code", "economic", "english_learner", "idea_indicator"])


def membership_count(ctx, school_year: int = 2023) -> DataFrame:
    """October membership: enrollments active on the membership date in a reported grade."""
    d = ctx.dates(school_year)
    m = d.membership_date
    e = year_enrollments(ctx, school_year, ["birthdate", "sex", "grade_level"])
    e = e.where(active_on("entry", "exit", m, ctx.as_of) & norm("grade_level").isin(membership_grades(ctx.settings)))
    ps = reduced_side(ctx.table("person_status"), [], ["economic_disadvantage_status",
                                                       "eligibility_status_for_school_food_service_programs"])
    e = join_one(e, ps)
    e = e.select("*", flag_text(F.when(F.col("r_record_id").isNotNull(), F.col("r_economic_disadvantage_status")))
                 .alias("economic_disadvantage"),
                 F.col("r_eligibility_status_for_school_food_service_programs").alias("_lunch"),
                 age_on("birthdate", F.lit(m)).alias("age")).drop(
        "r_record_id", "r_economic_disadvantage_status", "r_eligibility_status_for_school_food_service_programs")
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [SEX, GRADE, CodeSpec("lunch_code", "_lunch", "RefFoodServiceEligibility")],
                   ["age", "sex_code", "race_code", "grade_code", "economic_disadvantage", "lunch_code"], at=m)


def _lowest_el(ctx: LoadContext, df: DataFrame, at: Column | dt.date, name: str,
               require_true: bool = False) -> DataFrame:
    """The lowest-id status row of the key whose EL dates are active at a date, as struct ``name``
    (fields ``el`` and ``lang``; null when none)."""
    fields = ["english_learner_status", "iso_639_2_native_language"]
    ps = ctx.table("person_status")
    start, end = "english_learner_status_start_date", "english_learner_status_end_date"
    if isinstance(at, dt.date):
        where = active_on(start, end, at, ctx.as_of)
        if require_true:
            where = where & F.col("english_learner_status")
        r = reduced_side(ps, [], fields, where)
        out = join_one(df, r)
        pick = F.when(F.col("r_record_id").isNotNull(), F.struct(
            F.col("r_record_id").alias("_id"), F.col("r_english_learner_status").alias("el"),
            F.col("r_iso_639_2_native_language").alias("lang")))
        return out.withColumn(name, pick).drop("r_record_id", *["r_" + f for f in fields])
    where = F.col(start).isNotNull()
    if require_true:
        where = where & F.col("english_learner_status")
    r = reduced_side(ps, [start, end], fields, where)
    cond = active_on("r_" + start, "r_" + end, at, ctx.as_of)
    return attach(df, r, [lowest({"el": "r_english_learner_status", "lang": "r_iso_639_2_native_language"},
                                 cond).alias(name)])


def _pick(name: str, fields: dict[str, str]) -> Column:
    """The joined reduced row as a struct of ``{field: source column}`` (null when no row matched)."""
    return F.when(F.col("r_record_id").isNotNull(), F.struct(
        F.col("r_record_id").alias("_id"), *[F.col("r_" + src).alias(a) for a, src in fields.items()])).alias(name)


def child_count(ctx, school_year: int = 2023) -> DataFrame:
    """Special-education child count on the child count date.

    Enrollments active on the date with a special-education spell and a
    primary disability of the year active on the date.
    """
    d = ctx.dates(school_year).child_count_date
    e = year_enrollments(ctx, school_year, ["birthdate", "sex", "grade_level"])
    e = e.where(active_on("entry", "exit", d, ctx.as_of))
    sped = reduced_side(ctx.table("special_education"), [],
                        ["idea_educational_environment_for_school_age",
                         "idea_educational_environment_for_early_childhood"],
                        active_on("program_participation_begin_date", "program_participation_end_date", d, ctx.as_of))
    e = join_one(e, sped, "inner")
    e = e.select("*", _pick("_sp", {"sa": "idea_educational_environment_for_school_age",
                                    "ec": "idea_educational_environment_for_early_childhood"})).drop(
        "r_record_id", "r_idea_educational_environment_for_school_age",
        "r_idea_educational_environment_for_early_childhood")
    dis = reduced_side(ctx.table("idea_disability"), [], ["idea_disability_type_code"],
                       (F.col("school_year") == F.lit(school_year)) & F.col("is_primary_disability")
                       & active_on(F.to_date("record_start_date_time"), F.to_date("record_end_date_time"), d,
                                   ctx.as_of))
    e = join_one(e, dis, "inner")
    e = e.select("*", _pick("_dis", {"code": "idea_disability_type_code"})).drop("r_record_id",
                                                                              "r_idea_disability_type_code")
    e = _lowest_el(ctx, e, d, "_el")
    e = e.select("*", age_on("birthdate", F.lit(d)).alias("age"),
                 flag_text(F.col("_el.el")).alias("english_learner"),
                 F.col("_sp.sa").alias("_env_sa"), F.col("_sp.ec").alias("_env_ec"),
                 F.col("_dis.code").alias("_dis_code"))
    e = with_reporting_race(ctx, e, school_year)
    e = map_codes(e, ctx.crosswalk, [
        CodeSpec("_sa_code", "_env_sa", "RefIDEAEducationalEnvironmentSchoolAge"),
        CodeSpec("_ec_code", "_env_ec", "RefIDEAEducationalEnvironmentEC")], missing=None)
    e = e.withColumn("environment_code", F.when(F.col("_env_sa").isNotNull(), F.col("_sa_code"))
                     .otherwise(F.col("_ec_code")))
    e = e.withColumns({
        "environment_code": F.coalesce("environment_code", F.lit(MISSING)),
        "school_age_code": F.when(F.col("_env_sa").isNull(), F.lit(MISSING)).otherwise(F.col("_sa_code")),
        "early_childhood_code": F.when(F.col("_env_ec").isNull(), F.lit(MISSING)).otherwise(F.col("_ec_code"))})
    return _finish(ctx, e, [SEX, GRADE, CodeSpec("disability_code", "_dis_code", "RefIDEADisabilityType")],
                   ["age", "sex_code", "race_code", "grade_code", "english_learner", "environment_code",
                    "disability_code"], at=d)


def special_ed_exit(ctx, school_year: int = 2023) -> DataFrame:
    """Students leaving special education within the exit reference period.

    A spell ending on E inside the period, matched to a year-Y enrollment
    active on E; the grain is that enrollment, with the lowest-id spell.
    """
    dts = ctx.dates(school_year)
    prev = ctx.dates(school_year - 1).child_count_date
    sped = reduced_side(ctx.table("special_education"), ["program_participation_end_date"],
                        ["special_education_exit_reason"],
                        (F.col("program_participation_end_date") >= F.lit(dts.exit_start))
                        & (F.col("program_participation_end_date") <= F.lit(dts.exit_end)))
    e = year_enrollments(ctx, school_year, ["birthdate", "sex"])
    e = attach(e, sped, [lowest({"end": "r_program_participation_end_date",
                                 "reason": "r_special_education_exit_reason"},
                                F.col("r_record_id").isNotNull()).alias("_sp")],
               condition=active_on("entry", "exit", F.col("r_program_participation_end_date"), ctx.as_of))
    e = e.where(F.col("_sp").isNotNull())
    e = e.select("*", F.col("_sp._id").alias("special_education_record_id"), F.col("_sp.end").alias("_exit_date"),
                 F.col("_sp.reason").alias("_reason"))
    ref = F.when(F.col("_exit_date") < F.lit(dts.child_count_date), F.lit(prev)).otherwise(F.lit(dts.child_count_date))
    e = e.withColumn("age", age_on("birthdate", ref))
    dis = reduced_side(ctx.table("idea_disability").withColumns({
        "_ds": F.to_date("record_start_date_time"), "_de": F.to_date("record_end_date_time")}),
        ["_ds", "_de"], ["idea_disability_type_code"], F.col("is_primary_disability"))
    e = attach(e, dis, [lowest({"code": "r_idea_disability_type_code"},
                               active_on("r__ds", "r__de", F.col("_exit_date"), ctx.as_of)).alias("_dis")])
    e = _lowest_el(ctx, e, F.col("_exit_date"), "_el")
    e = e.select("*", F.col("_dis.code").alias("_dis_code"), flag_text(F.col("_el.el")).alias("english_learner"))
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [SEX, CodeSpec("exit_reason_code", "_reason", "RefSpecialEducationExitReason"),
                            CodeSpec("disability_code", "_dis_code", "RefIDEADisabilityType")],
                   ["special_education_record_id", "age", "sex_code", "race_code", "exit_reason_code",
                    "disability_code", "english_learner"], at=F.col("_exit_date"))


def el_october_count(ctx, school_year: int = 2023) -> DataFrame:
    """English learners enrolled on October 1 in grades KG to 13 or ungraded."""
    o = dt.date(school_year - 1, 10, 1)
    grades = ["KG"] + [f"{g:02d}" for g in range(1, 14)] + ["UG"]
    e = year_enrollments(ctx, school_year, ["grade_level"])
    e = e.where(active_on("entry", "exit", o, ctx.as_of) & norm("grade_level").isin(grades))
    e = _lowest_el(ctx, e, o, "_el", require_true=True)
    e = e.where(F.col("_el").isNotNull()).withColumn("_lang", F.col("_el.lang"))
    sped = reduced_side(ctx.table("special_education"), [], [],
                        active_on("program_participation_begin_date", "program_participation_end_date", o, ctx.as_of)
                        & F.col("idea_indicator"))
    e = join_one(e, sped).withColumn("idea_indicator", _yes_no(F.col("r_record_id").isNotNull())).drop("r_record_id")
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [CodeSpec("language_code", "_lang", "RefLanguage"), GRADE],
                   ["language_code", "race_code", "idea_indicator", "grade_code"], at=o)


def el_school_year_count(ctx, school_year: int = 2023) -> DataFrame:
    """English learners served during the school year (the October snapshot day before 2023)."""
    dts = ctx.dates(school_year)
    lo, hi = (dts.year_start, dts.year_end) if school_year >= 2023 else (dts.october_date, dts.october_date)
    e = year_enrollments(ctx, school_year, ["sex", "grade_level"])
    e = e.where(overlaps("entry", "exit", lo, hi, ctx.as_of))
    ps = ctx.table("person_status").where(
        F.col("english_learner_status")
        & overlaps("english_learner_status_start_date", "english_learner_status_end_date", lo, hi, ctx.as_of))
    e = join_one(e, reduced_side(ps, [], []), "inner").drop("r_record_id")
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [GRADE, SEX], ["race_code", "grade_code", "sex_code"])


def homeless_count(ctx, school_year: int = 2023) -> DataFrame:
    """Homeless students enrolled during the year; statuses at the start of homelessness."""
    dts = ctx.dates(school_year)
    e = year_enrollments(ctx, school_year, ["birthdate", "grade_level"])
    ps = reduced_side(ctx.table("person_status"), ["homelessness_status_start_date"],
                      ["homeless_night_time_residence", "homeless_unaccompanied_youth", "english_learner_status",
                       "english_learner_status_start_date", "english_learner_status_end_date"],
                      F.col("homelessness_status") & F.col("homelessness_status_start_date").isNotNull())
    e = attach(e, ps, [lowest({"h": "r_homelessness_status_start_date",
                               "res": "r_homeless_night_time_residence",
                               "unacc": "r_homeless_unaccompanied_youth",
                               "el": "r_english_learner_status",
                               "el_start": "r_english_learner_status_start_date",
                               "el_end": "r_english_learner_status_end_date"},
                              _in_enrollment("r_homelessness_status_start_date", ctx.as_of)).alias("_h")])
    e = e.where(F.col("_h").isNotNull())
    el_active = active_on(F.col("_h.el_start"), F.col("_h.el_end"), F.col("_h.h"), ctx.as_of)
    e = e.select("*", F.col("_h.h").alias("_hdate"), F.col("_h.res").alias("_res"),
                 flag_text(F.col("_h.unacc")).alias("unaccompanied"),
                 F.when(el_active, flag_text(F.col("_h.el"))).otherwise(F.lit(MISSING)).alias("english_learner"),
                 age_on("birthdate", F.lit(dts.year_start)).alias("age"))
    sped = with_student_key(ctx.table("special_education")).select(
        *KEY, F.col("program_participation_begin_date").alias("start"),
        F.col("program_participation_end_date").alias("end")).distinct()
    e = active_at_point(e, sped, "_hdate", "_idea", ctx.as_of).withColumn("idea_indicator", _yes_no(F.col("_idea")))
    e = with_reporting_race(ctx, e, school_year)
    return _finish(ctx, e, [CodeSpec("residence_code", "_res", "RefHomelessNighttimeResidence"), GRADE],
                   ["age", "residence_code", "unaccompanied", "english_learner", "idea_indicator", "race_code",
                    "grade_code"], at=F.col("_hdate"))


def membership_by_school_grade_race(ctx, school_year: int = 2023) -> DataFrame:
    """Distinct students enrolled on the membership date, by school, grade and race."""
    m = membership_count(ctx, school_year)
    return (m.groupBy("school_identifier_sea", "grade_code", "race_code")
            .agg(F.countDistinct("student_identifier_state").alias("students")))
