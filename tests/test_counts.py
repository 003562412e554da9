"""Student counts on small rows made up for the tests, with the expected rows written by hand."""

import datetime as dt

import pytest

from cohortlake.plans import student_counts
from cohortlake.plans.context import LoadContext
from cohortlake.sources.staging import SCHEMAS, Staging

D = dt.date
KEY = {"student_identifier_state": "S1", "lea_identifier_sea_accountability": "L1", "school_identifier_sea": "C1"}
CODES = [("RefGradeLevel", "000100", "05", "05"), ("RefSex", None, "M", "Male"), ("RefRace", None, "W", "White"), ("RefRace", None, "A", "Asian"),
         ("RefIDEADisabilityType", None, "AUT", "Autism"), ("RefIDEADisabilityType", None, "DB", "Deafblindness"),
         ("RefIDEAEducationalEnvironmentSchoolAge", None, "80", "RC80"), ("RefIDEAEducationalEnvironmentEC", None, "H", "Home"),
         ("RefFoodServiceEligibility", None, "F", "Free"), ("RefHighSchoolDiplomaType", None, "R", "Regular"),
         ("RefSpecialEducationExitReason", None, "G", "Graduated"), ("RefHomelessNighttimeResidence", None, "SH", "Shelters"),
         ("RefLanguage", None, "spa", "spa")]


@pytest.fixture()
def load(spark):
    """A load context over the given rows, numbered from 1; each has the student key KEY unless it names another."""
    def build(**tables):
        tables["code_crosswalk"] = [dict(zip(("school_year", "table_name", "table_filter", "input_code", "output_code"), (2023, *c))) for c in CODES]
        tables["toggle_responses"] = [{"emaps_question_abbrv": "CHDCTDTE", "response_value": "11/01/2022"}]
        frames = {}
        for name, schema in SCHEMAS.items():
            empty = {f.name: None for f in schema}
            rows = [empty | {k: v for k, v in ({schema[0].name: n} | KEY).items() if k in empty} | r for n, r in enumerate(tables.get(name, []), 1)]
            frames[name] = spark.createDataFrame(rows, schema)
        return LoadContext(Staging.from_frames(spark, frames), D(2025, 6, 30))
    return build


def spell(entry, exit_=None, **other):
    return {"school_year": 2023, "enrollment_entry_date": entry, "enrollment_exit_date": exit_, "grade_level": "05"} | other


def rows(df, *columns):
    return sorted(tuple(r[c] for c in ("record_id", *columns)) for r in df.collect())


def test_membership_counts_the_date_itself_and_reported_grades(load):
    day = D(2022, 10, 1)
    ctx = load(
        k12_enrollment=[
            spell(day, birthdate=D(2012, 10, 1), sex="m "), spell(D(2022, 8, 1), day, birthdate=D(2012, 10, 2), sex="?"),
            spell(D(2022, 10, 2)), spell(D(2022, 8, 1), D(2022, 9, 30)), spell(day, grade_level="UG"), spell(day, grade_level="pk "),
            spell(day, school_year=2022), spell(day, student_identifier_state=None)],
        person_status=[{"economic_disadvantage_status": None, "eligibility_status_for_school_food_service_programs": "f"}, {"economic_disadvantage_status": True}])
    got = rows(student_counts.membership_count(ctx, 2023), "age", "sex_code", "grade_code", "economic_disadvantage", "lunch_code")
    assert got == [(1, 10, "Male", "05", "MISSING", "Free"), (2, 9, "MISSING", "05", "MISSING", "Free"),
                   (6, -1, "MISSING", "MISSING", "MISSING", "Free"), (8, -1, "MISSING", "05", "MISSING", "MISSING")]


def test_child_count_takes_the_first_record_active_on_the_date(load):
    day, before = D(2022, 11, 1), D(2022, 10, 31)
    disability = {"school_year": 2023, "is_primary_disability": True, "record_start_date_time": dt.datetime(2022, 7, 1)}
    ctx = load(
        k12_enrollment=[spell(day, birthdate=D(2012, 11, 1)), spell(D(2022, 8, 1), before), spell(day, student_identifier_state="S2"),
                        spell(day, student_identifier_state="S3"), spell(day, school_identifier_sea=None)],
        special_education=[{"program_participation_begin_date": D(2022, 8, 1), "program_participation_end_date": before, "idea_educational_environment_for_school_age": "?"},
                           {"program_participation_begin_date": day, "idea_educational_environment_for_early_childhood": "h"},
                           {"program_participation_begin_date": day, "idea_educational_environment_for_school_age": "80"},
                           {"program_participation_begin_date": day, "student_identifier_state": "S2"}],
        idea_disability=[disability | {"is_primary_disability": False, "idea_disability_type_code": "AUT"}, disability | {"idea_disability_type_code": "db"},
                         disability | {"idea_disability_type_code": "AUT"}, disability | {"student_identifier_state": "S2", "school_year": 2022},
                         disability | {"student_identifier_state": "S3"}],
        person_status=[{"english_learner_status": True, "english_learner_status_start_date": D(2022, 11, 2)},
                       {"english_learner_status": False, "english_learner_status_start_date": D(2022, 1, 1), "english_learner_status_end_date": day}])
    got = rows(student_counts.child_count(ctx, 2023), "age", "english_learner", "environment_code", "disability_code")
    assert got == [(1, 10, "No", "Home", "Deafblindness")]


def test_special_education_exits_on_the_last_day_of_the_year_count(load):
    end, late = D(2023, 6, 30), D(2023, 7, 1)
    ctx = load(k12_enrollment=[spell(D(2022, 8, 1), end, birthdate=D(2012, 11, 1)), spell(D(2022, 8, 1), D(2023, 6, 29)), spell(D(2022, 8, 1), student_identifier_state="S2")],
               special_education=[{"program_participation_end_date": end, "special_education_exit_reason": "g"},
                                  {"program_participation_end_date": late, "student_identifier_state": "S2"}])
    assert rows(student_counts.special_ed_exit(ctx, 2023), "special_education_record_id", "age", "exit_reason_code", "disability_code") == [(1, 1, 10, "Graduated", "MISSING")]


def test_homelessness_must_start_inside_the_enrollment(load):
    start = D(2022, 9, 1)
    ctx = load(k12_enrollment=[spell(start), spell(D(2022, 8, 1), start), spell(D(2022, 9, 2)), spell(D(2022, 8, 1), D(2022, 8, 31))],
               person_status=[{"homelessness_status": False, "homelessness_status_start_date": start},
                              {"homelessness_status": True, "homelessness_status_start_date": start, "homeless_night_time_residence": "sh", "homeless_unaccompanied_youth": False},
                              {"homelessness_status": True, "homelessness_status_start_date": start}],
               special_education=[{"program_participation_begin_date": D(2022, 1, 1), "program_participation_end_date": start}])
    got = rows(student_counts.homeless_count(ctx, 2023), "residence_code", "unaccompanied", "english_learner", "idea_indicator")
    assert got == [(1, "Shelters", "No", "MISSING", "Yes"), (2, "Shelters", "No", "MISSING", "Yes")]


def test_october_learners_need_a_graded_enrollment_and_a_status_of_the_day(load):
    day = D(2022, 10, 1)
    status = {"english_learner_status": True, "english_learner_status_start_date": D(2022, 1, 1), "english_learner_status_end_date": day, "iso_639_2_native_language": "SPA"}
    ctx = load(k12_enrollment=[spell(day), spell(day, grade_level="PK"), spell(day, student_identifier_state="S2"), spell(day, student_identifier_state=None)],
               person_status=[status, status | {"student_identifier_state": "S2", "english_learner_status_end_date": D(2022, 9, 30)}, status | {"student_identifier_state": None}])
    assert rows(student_counts.el_october_count(ctx, 2023), "language_code", "idea_indicator", "grade_code") == [(1, "spa", "No", "05")]


def test_graduates_of_the_period(load):
    first, last, diploma = D(2022, 10, 1), D(2023, 9, 30), {"high_school_diploma_type": "r"}
    ctx = load(k12_enrollment=[spell(last, **diploma), spell(D(2022, 8, 1), D(2022, 10, 2), **diploma), spell(D(2022, 8, 1), first, **diploma),
                               spell(D(2023, 10, 1), **diploma), spell(first)],
               person_status=[{"migrant_status": True, "migrant_status_start_date": D(2022, 8, 1)}])
    got = rows(student_counts.graduates_completers(ctx, 2023), "diploma_code", "migrant", "economic")
    assert got == [(1, "Regular", "MISSING", "MISSING"), (2, "Regular", "Yes", "MISSING")]


def test_graduates_in_college_entered_on_or_after_their_exit(load):
    left = D(2023, 6, 1)
    person = {"high_school_diploma_type": "R", "last_or_surname": "Berg", "birthdate": D(2005, 1, 1)}
    ctx = load(
        k12_enrollment=[spell(D(2022, 8, 1), left, **person), spell(D(2022, 8, 1), D(2023, 6, 2), **person), spell(D(2022, 8, 1), **person),
                        spell(D(2022, 8, 1), left, **person | {"last_or_surname": "Stein"}), spell(D(2022, 8, 1), left, **person, student_identifier_state=None)],
        ps_enrollment=[{"last_or_surname": "BERG ", "birthdate": D(2005, 1, 1), "entry_date": d} for d in (dt.datetime(2020, 1, 1), dt.datetime(2023, 6, 1), None)]
        + [{"last_or_surname": "Berg", "birthdate": D(2005, 1, 1), "entry_date": dt.datetime(2023, 6, 1), "student_identifier_state": None}])
    assert rows(student_counts.hs_grad_ps_enrollment(ctx, 2023), "ps_enrolled") == [(1, "Yes"), (2, "No"), (3, "No"), (4, "No"), (5, "No")]
