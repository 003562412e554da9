"""Runnable jobs: each takes a Spark session and a staging folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default
to the reporting year and run date used for the standard loads; pass others
as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.crosswalk import XWALK_COLUMNS, mapped_codes
from .plans import directory, extracts, facts, federal, organizations, outcomes, people, quality, reports, seeded, student_counts, students
from .plans.load import warehouse_year_load as _year_load
from .plans.context import LoadContext
from .plans.settings import reporting_calendar as _calendar
from .session import new_run_folder
from .sources import bulk_copy
from .sources.sinks import replace_slice, upsert_by_key as _upsert
from .sources.staging import CROSSWALK_TABLES, STAGING_TABLES
from .streaming.collection_feed import current_submissions, start_submission_feed

SCHOOL_YEAR = 2023
AS_OF = dt.date(2025, 6, 30)


def _ctx(spark: SparkSession, staging_dir: str, as_of=AS_OF) -> LoadContext:
    return LoadContext.open(spark, staging_dir, as_of)


# Conformance and calendar
def crosswalk_rollover(spark, staging_dir) -> DataFrame:
    """The crosswalk with every staged year that lacks mappings given the latest mapped year's."""
    c = _ctx(spark, staging_dir)
    return c.crosswalk.select(*[x for x in XWALK_COLUMNS if x != "crosswalk_id"])


def crosswalk_ambiguity_check(spark, staging_dir) -> DataFrame:
    return quality.crosswalk_ambiguity_check(_ctx(spark, staging_dir))


def reporting_calendar(spark, staging_dir) -> DataFrame:
    c = _ctx(spark, staging_dir)
    return _calendar(c.table("k12_enrollment"), c.table("toggle_responses"))


def student_reporting_race(spark, staging_dir) -> DataFrame:
    return students.student_reporting_race(_ctx(spark, staging_dir))


def student_age_on_date(spark, staging_dir) -> DataFrame:
    return students.student_age_on_date(_ctx(spark, staging_dir))


def enrollment_code_conformance(spark, staging_dir) -> DataFrame:
    return students.enrollment_code_conformance(_ctx(spark, staging_dir))


# Seeded dimensions
def race_dimension(spark, staging_dir) -> DataFrame:
    return seeded.race_dimension(_ctx(spark, staging_dir))


def idea_status_dimension(spark, staging_dir) -> DataFrame:
    return seeded.idea_status_dimension(_ctx(spark, staging_dir))


# Versioned dimensions
def dim_leas(spark, staging_dir) -> DataFrame:
    return organizations.dim_leas(_ctx(spark, staging_dir))


def dim_k12_schools(spark, staging_dir) -> DataFrame:
    return organizations.dim_k12_schools(_ctx(spark, staging_dir))


def latest_school_version(spark, staging_dir) -> DataFrame:
    return organizations.latest_school_version(_ctx(spark, staging_dir))


def dim_people_students(spark, staging_dir) -> DataFrame:
    return people.dim_people_students(_ctx(spark, staging_dir))


def dim_people_staff(spark, staging_dir) -> DataFrame:
    return people.dim_people_staff(_ctx(spark, staging_dir))


def dim_people_unified(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return people.dim_people_unified(_ctx(spark, staging_dir, as_of))


def k12_ps_person_linkage(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return people.k12_ps_person_linkage(_ctx(spark, staging_dir, as_of))


def version_overlap_check(spark, staging_dir) -> DataFrame:
    """Pairs of person versions of one student that are valid on the same day."""
    v = people.dim_people_students(_ctx(spark, staging_dir))
    return quality.version_overlaps(v, "student_identifier_state")


# Student counts
def _count(name):
    def job(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
        return getattr(student_counts, name)(_ctx(spark, staging_dir, as_of), school_year)
    job.__name__ = name
    job.__doc__ = getattr(student_counts, name).__doc__
    return job


membership_count = _count("membership_count")
child_count = _count("child_count")
special_ed_exit = _count("special_ed_exit")
el_october_count = _count("el_october_count")
el_school_year_count = _count("el_school_year_count")
homeless_count = _count("homeless_count")
graduates_completers = _count("graduates_completers")
graduation_cohort = _count("graduation_cohort")
dropout_count = _count("dropout_count")
chronic_absence_count = _count("chronic_absence_count")
hs_grad_ps_enrollment = _count("hs_grad_ps_enrollment")
immigrant_count = _count("immigrant_count")
chronically_absent_count = _count("chronically_absent_count")
migrant_count = _count("migrant_count")
membership_by_school_grade_race = _count("membership_by_school_grade_race")


# Other facts and bridges
def k12_enrollment_fact(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return facts.k12_enrollment_fact(_ctx(spark, staging_dir, as_of))


def discipline_fact(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
    return facts.discipline_fact(_ctx(spark, staging_dir, as_of), school_year)


def staff_count_fact(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
    return facts.staff_count_fact(_ctx(spark, staging_dir, as_of), school_year)


def special_education_fact(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return facts.special_education_fact(_ctx(spark, staging_dir, as_of))


def ps_enrollment_fact(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return facts.ps_enrollment_fact(_ctx(spark, staging_dir, as_of))


def ps_award_fact(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return facts.ps_award_fact(_ctx(spark, staging_dir, as_of))


def program_participation_fact(spark, staging_dir, as_of=AS_OF) -> DataFrame:
    return facts.program_participation_fact(_ctx(spark, staging_dir, as_of))


def race_bridge(spark, staging_dir) -> DataFrame:
    return facts.race_bridge(_ctx(spark, staging_dir))


def disability_bridge(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
    return facts.disability_bridge(_ctx(spark, staging_dir, as_of), school_year)


# Reports
def enrollment_summary_by_school(spark, staging_dir) -> DataFrame:
    return reports.enrollment_summary_by_school(_ctx(spark, staging_dir))


def demographics_summary(spark, staging_dir) -> DataFrame:
    return reports.demographics_summary(_ctx(spark, staging_dir))


def demographics_report(spark, staging_dir, school_year=SCHOOL_YEAR) -> DataFrame:
    return reports.demographics_report(_ctx(spark, staging_dir), school_year)


def enrollment_trend(spark, staging_dir, lo=2020, hi=2024) -> DataFrame:
    return reports.enrollment_trend(_ctx(spark, staging_dir), lo, hi)


def year_totals(spark, staging_dir) -> DataFrame:
    return reports.year_totals(_ctx(spark, staging_dir))


def unique_students_by_district(spark, staging_dir, school_year=SCHOOL_YEAR) -> DataFrame:
    return reports.unique_students_by_district(_ctx(spark, staging_dir), school_year)


def lea_grade_report(spark, staging_dir, lo=2020, hi=2024, min_n=100) -> DataFrame:
    return reports.lea_grade_report(_ctx(spark, staging_dir), lo, hi, min_n)


def top_schools(spark, staging_dir, k=10) -> DataFrame:
    return reports.top_schools(_ctx(spark, staging_dir), k)


def ordered_sample(spark, staging_dir, n=100) -> DataFrame:
    return reports.ordered_sample(_ctx(spark, staging_dir), n)


def table_row_counts(spark, staging_dir) -> DataFrame:
    return reports.table_row_counts(_ctx(spark, staging_dir), list(STAGING_TABLES))


# Quality
def required_value_check(spark, staging_dir) -> DataFrame:
    return quality.required_value_check(_ctx(spark, staging_dir))


def orphan_check(spark, staging_dir) -> DataFrame:
    return quality.orphan_check(_ctx(spark, staging_dir))


def duplicate_key_check(spark, staging_dir) -> DataFrame:
    return quality.duplicate_key_check(_ctx(spark, staging_dir))


def schema_conformance(spark, staging_dir) -> DataFrame:
    return quality.schema_conformance(_ctx(spark, staging_dir))


def mapping_coverage(spark, staging_dir) -> DataFrame:
    return quality.mapping_coverage(_ctx(spark, staging_dir))


def run_checks(spark, staging_dir) -> DataFrame:
    return quality.run_checks(_ctx(spark, staging_dir))


def validation_summary(spark, staging_dir) -> DataFrame:
    return quality.validation_summary(quality.check_results(_ctx(spark, staging_dir)))


# Sources and sinks
def upsert_by_key(spark, staging_dir, year: int = 2025) -> DataFrame:
    """Directory rows before ``year`` upserted with that year's rows, keyed by school id."""
    org = _ctx(spark, staging_dir).table("k12_organization")
    target = org.where(F.col("school_year") < F.lit(year))
    source = org.where(F.col("school_year") == F.lit(year))
    path = new_run_folder(spark, "k12_organization")
    _upsert(target, source, ["school_identifier_sea"]).write.parquet(path)
    return spark.read.schema(org.schema).parquet(path)


def _staged(spark, staging_dir) -> dict:
    c = _ctx(spark, staging_dir)
    return {t: c.table(t) for t in STAGING_TABLES}


def bulk_table_copy(spark, staging_dir, target_root: str | None = None) -> DataFrame:
    """Copy every staged table to a fresh target folder; returns the manifest."""
    target_root = target_root or new_run_folder(spark, "bulk-copy")
    return bulk_copy.bulk_table_copy(spark, _staged(spark, staging_dir), target_root).drop("error")


def reconcile_counts(spark, staging_dir, target_root: str | None = None) -> DataFrame:
    """Copy every staged table, then compare source and target row counts."""
    tables = _staged(spark, staging_dir)
    if target_root is None:
        target_root = new_run_folder(spark, "bulk-copy")
        bulk_copy.bulk_table_copy(spark, tables, target_root)
    return bulk_copy.reconcile_counts(spark, tables, target_root)


def organization_count_fact(spark, staging_dir, school_year=SCHOOL_YEAR) -> DataFrame:
    return directory.organization_count_fact(_ctx(spark, staging_dir), school_year)


def grades_offered_bridge(spark, staging_dir) -> DataFrame:
    return directory.grades_offered_bridge(_ctx(spark, staging_dir))


def data_dictionary(spark, staging_dir) -> DataFrame:
    return directory.data_dictionary(_ctx(spark, staging_dir), list(STAGING_TABLES))


def warehouse_year_load(spark, staging_dir, warehouse_dir: str | None = None, school_year=SCHOOL_YEAR,
                        as_of=AS_OF, restart: bool = True) -> DataFrame:
    """Load one school year end to end into ``warehouse_dir`` (a fresh folder when not given)."""
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    return _year_load(_ctx(spark, staging_dir, as_of), warehouse_dir, school_year, restart)


def unmapped_source_codes(spark, staging_dir) -> DataFrame:
    return quality.unmapped_source_codes(_ctx(spark, staging_dir))


# Further extracts
def _extract(name):
    def job(spark, staging_dir, as_of=AS_OF) -> DataFrame:
        return getattr(extracts, name)(_ctx(spark, staging_dir, as_of))
    job.__name__, job.__doc__ = name, getattr(extracts, name).__doc__
    return job


def _extract_year(name):
    def job(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
        return getattr(extracts, name)(_ctx(spark, staging_dir, as_of), school_year)
    job.__name__, job.__doc__ = name, getattr(extracts, name).__doc__
    return job


dim_seas = _extract("dim_seas")
dim_charter_authorizers = _extract("dim_charter_authorizers")
dim_charter_management_orgs = _extract("dim_charter_management_orgs")
dim_education_networks = _extract("dim_education_networks")
dim_ps_institutions = _extract("dim_ps_institutions")
language_dimension = _extract("language_dimension")
reference_lookup = _extract("staged_reference_lookup")
course_section_fact = _extract("course_section_fact")
ps_academic_record_fact = _extract("ps_academic_record_fact")
title_i_count = _extract_year("title_i_count")
neglected_delinquent_count = _extract_year("neglected_delinquent_count")
seclusion_restraint_fact = _extract_year("seclusion_restraint_fact")
address_bridge = _extract_year("address_bridge")


# Reports that are stored
def _stored(spark, df: DataFrame, name: str, target: str | None, partition: dict | None = None) -> DataFrame:
    """Write a report below ``target`` (a fresh folder when not given), replacing only ``partition``, and read it back."""
    target = target or new_run_folder(spark, name)
    if partition:
        replace_slice(df, target, partition)
    else:
        df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(df.columns)


def mapped_code_dimensions(spark, staging_dir, target: str | None = None) -> DataFrame:
    """Every standard code per code table and year, with the source codes that map to it."""
    c = _ctx(spark, staging_dir)
    return _stored(spark, mapped_codes(*[c.table(t) for t in CROSSWALK_TABLES]), "mapped-codes", target)


def student_school_paths(spark, staging_dir, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Each student's continuous stays at schools, in order."""
    return _stored(spark, outcomes.student_school_paths(_ctx(spark, staging_dir, as_of)), "school-paths", target)


def high_school_college_outcomes(spark, staging_dir) -> DataFrame:
    """What became of each school's graduates in college."""
    return outcomes.high_school_college_outcomes(_ctx(spark, staging_dir))


def cohort_graduation_rates(spark, staging_dir, graduation_year=SCHOOL_YEAR, target: str | None = None) -> DataFrame:
    """Graduation rates of one cohort; earlier cohorts stored below ``target`` stay."""
    rates = outcomes.cohort_graduation_rates(_ctx(spark, staging_dir), graduation_year)
    target = target or new_run_folder(spark, "graduation-rates")
    replace_slice(rates, target, {"graduation_year": graduation_year})
    return spark.read.schema(rates.schema).parquet(f"{target}/graduation_year={graduation_year}")


def federal_child_count_report(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """The child count file of one year; other reports and years stored below ``target`` stay."""
    report = federal.federal_child_count_report(_ctx(spark, staging_dir, as_of), school_year)
    slice_ = {"report_code": federal.CHILD_COUNT_FILE, "school_year": school_year}
    return _stored(spark, report, "federal-reports", target, slice_).where(
        (F.col("report_code") == slice_["report_code"]) & (F.col("school_year") == school_year))


def discipline_risk_ratios(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
    """How much likelier children with disabilities of one race are to be disciplined, by district."""
    return federal.discipline_risk_ratios(_ctx(spark, staging_dir, as_of), school_year)


def teacher_equity_report(spark, staging_dir, school_year=SCHOOL_YEAR, as_of=AS_OF) -> DataFrame:
    """Teacher FTE by experience and field in schools of high and low poverty."""
    return federal.teacher_equity_report(_ctx(spark, staging_dir, as_of), school_year)


def enrollment_submission_feed(spark, staging_dir, target: str | None = None) -> DataFrame:
    """The newest submission of every enrollment spell, taken in as a stream.

    With ``target``, a later call goes on where the last one stopped.
    """
    target = target or new_run_folder(spark, "submissions")
    source = f"{staging_dir.rstrip('/')}/{{k12_enrollment.parquet}}"  # a pattern, as a file stream can't read a single file by its path
    start_submission_feed(spark, source, "k12_enrollment", f"{target}/spells", f"{target}/progress").awaitTermination()
    return current_submissions(spark, "k12_enrollment", f"{target}/spells").select(
        "record_id", "data_collection_name", "student_identifier_state", "lea_identifier_sea_accountability",
        "school_identifier_sea", "enrollment_entry_date", "enrollment_exit_date", "grade_level", "run_date_time")
