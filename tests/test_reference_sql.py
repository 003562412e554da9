"""Each job against its independently written DuckDB reference, row for row."""

import os
from collections import Counter

import pytest

from cohortlake import jobs
from cohortlake.plans import reference_sql as R

from .compare import diff, duck, duck_rows, spark_rows

CASES = {
    "membership_by_school_grade_race": R.MEMBERSHIP_BY_SCHOOL_GRADE_RACE_SQL,
    "membership_count": R.MEMBERSHIP_COUNT_SQL,
    "child_count": R.CHILD_COUNT_SQL,
    "special_ed_exit": R.SPECIAL_ED_EXIT_SQL,
    "el_october_count": R.EL_OCTOBER_COUNT_SQL,
    "el_school_year_count": R.EL_SCHOOL_YEAR_COUNT_SQL,
    "homeless_count": R.HOMELESS_COUNT_SQL,
    "graduates_completers": R.GRADUATES_COMPLETERS_SQL,
    "graduation_cohort": R.GRADUATION_COHORT_SQL,
    "dropout_count": R.DROPOUT_COUNT_SQL,
    "chronic_absence_count": R.CHRONIC_ABSENCE_COUNT_SQL,
    "hs_grad_ps_enrollment": R.HS_GRAD_PS_ENROLLMENT_SQL,
    "immigrant_count": R.IMMIGRANT_COUNT_SQL,
    "migrant_count": R.MIGRANT_COUNT_SQL,
    "race_dimension": R.RACE_DIMENSION_SQL,
    "idea_status_dimension": R.IDEA_STATUS_DIMENSION_SQL,
    "latest_school_version": R.LATEST_SCHOOL_VERSION_SQL,
    "crosswalk_rollover": R.CROSSWALK_ROLLOVER_SQL,
    "crosswalk_ambiguity_check": R.CROSSWALK_AMBIGUITY_CHECK_SQL,
    "reporting_calendar": R.REPORTING_CALENDAR_SQL,
    "student_reporting_race": R.STUDENT_REPORTING_RACE_SQL,
    "student_age_on_date": R.STUDENT_AGE_ON_DATE_SQL,
    "enrollment_code_conformance": R.ENROLLMENT_CODE_CONFORMANCE_SQL,
    "enrollment_summary_by_school": R.ENROLLMENT_SUMMARY_BY_SCHOOL_SQL,
    "demographics_summary": R.DEMOGRAPHICS_SUMMARY_SQL,
    "demographics_report": R.DEMOGRAPHICS_REPORT_SQL,
    "enrollment_trend": R.ENROLLMENT_TREND_SQL,
    "year_totals": R.YEAR_TOTALS_SQL,
    "unique_students_by_district": R.UNIQUE_STUDENTS_BY_DISTRICT_SQL,
    "lea_grade_report": R.LEA_GRADE_REPORT_SQL,
    "top_schools": R.TOP_SCHOOLS_SQL,
    "ordered_sample": R.ORDERED_SAMPLE_SQL,
    "table_row_counts": R.TABLE_ROW_COUNTS_SQL,
    "required_value_check": R.REQUIRED_VALUE_CHECK_SQL,
    "orphan_check": R.ORPHAN_CHECK_SQL,
    "duplicate_key_check": R.DUPLICATE_KEY_CHECK_SQL,
    "mapping_coverage": R.MAPPING_COVERAGE_SQL,
    "upsert_by_key": R.UPSERT_BY_KEY_SQL,
    "dim_leas": R.DIM_LEAS_SQL,
    "dim_k12_schools": R.DIM_K12_SCHOOLS_SQL,
    "dim_people_students": R.DIM_PEOPLE_STUDENTS_SQL,
    "dim_people_staff": R.DIM_PEOPLE_STAFF_SQL,
    "k12_ps_person_linkage": R.K12_PS_PERSON_LINKAGE_SQL,
    "staff_count_fact": R.STAFF_COUNT_FACT_SQL,
    "ps_enrollment_fact": R.PS_ENROLLMENT_FACT_SQL,
    "ps_award_fact": R.PS_AWARD_FACT_SQL,
    "special_education_fact": R.SPECIAL_EDUCATION_FACT_SQL,
    "discipline_fact": R.DISCIPLINE_FACT_SQL,
    "race_bridge": R.RACE_BRIDGE_SQL,
    "disability_bridge": R.DISABILITY_BRIDGE_SQL,
    "k12_enrollment_fact": R.K12_ENROLLMENT_FACT_SQL,
    "dim_people_unified": R.DIM_PEOPLE_UNIFIED_SQL,
    "unmapped_source_codes": R.UNMAPPED_SOURCE_CODES_SQL,
    "chronically_absent_count": R.CHRONICALLY_ABSENT_COUNT_SQL,
}

ORDERED = {"enrollment_trend", "unique_students_by_district", "top_schools", "ordered_sample"}


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, got = spark_rows(df)
    _, want = duck_rows(duck(folder), CASES[name], cols)
    if name in ORDERED:
        assert got == want
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, staging_dir, name):
    _check(spark, staging_dir, name)


ODD_CASES = ["membership_count", "child_count", "special_ed_exit", "homeless_count", "dropout_count",
             "student_reporting_race", "student_age_on_date", "latest_school_version", "required_value_check",
             "orphan_check", "demographics_summary", "upsert_by_key", "ps_award_fact", "k12_enrollment_fact",
             "dim_leas", "dim_k12_schools", "dim_people_students", "discipline_fact", "special_education_fact",
             "graduates_completers", "el_october_count", "dim_people_unified", "k12_ps_person_linkage",
             "race_bridge", "disability_bridge", "unmapped_source_codes", "chronically_absent_count",
             "hs_grad_ps_enrollment", "graduation_cohort"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables next to the scale folders")
    _check(spark, odd_dir, name)
