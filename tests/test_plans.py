"""Physical plan checks: built-in expressions only, no all-pairs joins, filters reach the scan."""

import pytest

from cohortlake import jobs

JOBS = ["membership_count", "child_count", "special_ed_exit", "homeless_count", "graduation_cohort",
        "k12_enrollment_fact", "discipline_fact", "dim_leas", "dim_people_students", "race_bridge",
        "demographics_summary", "unique_students_by_district", "version_overlap_check"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_pairwise_join(spark, staging_dir, name):
    plan = _plan(getattr(jobs, name)(spark, staging_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_year_filter_reaches_the_scan(spark, staging_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.membership_count(spark, staging_dir))
    assert "PushedFilters: [IsNotNull(school_year), EqualTo(school_year,2023)" in plan
    assert "LessThanOrEqual(enrollment_entry_date,2022-10-01)" in plan


def test_people_are_shuffled_once(spark, staging_dir):
    plan = _plan(jobs.dim_people_unified(spark, staging_dir))
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2
