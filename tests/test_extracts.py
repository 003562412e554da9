"""Loads of the further extracts, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlake.plans import extracts
from cohortlake.plans.context import LoadContext
from cohortlake.plans.directory import data_dictionary, describe_columns
from cohortlake.sources.staging import SCHEMAS, Staging

T, D = dt.datetime, dt.date
STUDENT = {"student_identifier_state": "S1", "lea_identifier_sea_accountability": "L1", "school_identifier_sea": "C1", "school_year": 2023}
SPELL = STUDENT | {"record_id": 1, "enrollment_entry_date": D(2022, 8, 20), "enrollment_exit_date": D(2023, 6, 10), "grade_level": "05"}
CODES = [("RefGradeLevel", "000100", "05", "05"), ("RefSex", None, "M", "Male"), ("RefTitleIProgramType", None, "SWP", "Schoolwide"),
         ("RefNeglectedProgramType", None, "JUV", "JuvenileCorrection"), ("RefCharterSchoolAuthorizerType", None, "UNI", "University"),
         ("RefCharterSchoolManagementOrganizationType", None, "C", "CMO"), ("RefOrganizationType", "001156", "AUTH", "CharterSchoolAuthorizingOrganization"),
         ("RefOrganizationType", "001156", "NETW", "EducationOrganizationNetwork"), ("RefOrganizationLocationType", None, "MAIL", "Mailing"),
         ("RefOrganizationLocationType", None, "PHYS", "Physical"), ("RefOperationalStatus", "001418", "ACT", "Active"),
         ("RefOperationalStatus", "000533", "ACT", "Open"), ("RefCourseLevelCharacteristic", None, "HON", "Honors")]


@pytest.fixture()
def load(spark, odd_dir):
    """A load context over the given rows; other tables are empty."""
    def build(**tables):
        frames = {}
        shared = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet").schema for t in ("organization_extract", "student_extract", "reference_entry")}
        tables = {"k12_enrollment": [SPELL], "code_crosswalk": [{"crosswalk_id": 1, "school_year": 2023, "table_name": "RefX"}]} | tables
        tables["code_crosswalk_extension"] = [dict(zip(("crosswalk_id", "school_year", "table_name", "table_filter", "input_code", "output_code"), (k, 2023, *c))) for k, c in enumerate(CODES)]
        for name, schema in {**SCHEMAS, **shared, "code_crosswalk_extension": SCHEMAS["code_crosswalk"]}.items():
            frames[name] = spark.createDataFrame([{f.name: None for f in schema} | r for r in tables.get(name, [])], schema)
        return LoadContext(Staging.from_frames(spark, frames))
    return build


def organizations(kind, *rows):
    return [{"record_id": k, "extract_name": kind, "school_year": 2023} | r for k, r in enumerate(rows)]


def test_authorizers_close_versions_drop_unmapped_types_and_have_contacts(load):
    key, name, kind = "authorizing_organization_identifier_sea", "authorizing_organization_name", "charter_school_authorizer_type"
    rows = organizations(
        "authorizer", {key: "A1", name: "Old", kind: "uni ", "record_start_date_time": T(2021, 7, 1), "run_date_time": T(2022, 1, 1)},
        {key: "A1", name: "Sent again", kind: "UNI", "record_start_date_time": T(2021, 7, 1), "run_date_time": T(2022, 1, 2)},
        {key: "A1", name: "New", kind: "UNI", "record_start_date_time": T(2022, 7, 1)},
        {key: "A2", name: "Unmapped", kind: "ZZ", "record_start_date_time": T(2022, 7, 1)}, {key: None, name: "No id", kind: "UNI"})
    place = {"organization_identifier": "A1", "organization_type": "AUTH"}
    rows += organizations("address", *[place | {"address_type_for_organization": a, "address_city": c, "record_start_date_time": T(y, 1, 1)}
                                       for a, c, y in (("mail", "Early", 2020), ("MAIL", "Late", 2021), ("PHYS", "Site", 2020))],
                          place | {"organization_type": "SCH", "address_type_for_organization": "PHYS", "address_city": "A school's", "record_start_date_time": T(2023, 1, 1)})
    rows += organizations("phone", place | {"telephone_number": "1"}, place | {"telephone_number": "2", "primary_telephone_number_indicator": True})
    got = sorted((r[name], r.record_end_date, r.mailing.address_city, r.physical.address_city, r.telephone_number) for r in extracts.dim_charter_authorizers(load(organization_extract=rows)).collect())
    assert got == [("New", None, "Late", "Site", "2"), ("Sent again", D(2022, 6, 30), "Late", "Site", "2")]


def test_management_drops_and_networks_keep_unmapped_types(load):
    rows = organizations("management", {"management_organization_identifier_ein": "E1", "management_organization_type": "c"},
                         {"management_organization_identifier_ein": "E2", "management_organization_type": None})
    rows += organizations("network", {"network_identifier_sea": "N1", "network_type_code": "netw"}, {"network_identifier_sea": "N2", "network_type_code": "GUILD"},
                          {"network_identifier_sea": None, "network_type_code": "NETW"})
    ctx = load(organization_extract=rows)
    assert [(r[0], r.management_type_code) for r in extracts.dim_charter_management_orgs(ctx).collect()] == [("E1", "CMO")]
    assert sorted((r[0], r.network_type) for r in extracts.dim_education_networks(ctx).collect()) == [("N1", "EducationOrganizationNetwork"), ("N2", "MISSING")]


def test_colleges_collapse_equal_rows_to_their_earliest_start(load):
    base = {"institution_ipeds_unit_id": "100001", "organization_name": "College", "organization_operational_status": "act"}
    rows = organizations("college", *[base | {"record_start_date_time": T(y, 7, 1)} for y in (2021, 2020)],
                         base | {"organization_name": "University", "record_start_date_time": T(2022, 7, 1)})
    got = sorted((r.organization_name, r.operational_status_code, r.record_start_date, r.record_end_date) for r in extracts.dim_ps_institutions(load(organization_extract=rows)).collect())
    assert got == [("College", "Active", D(2020, 7, 1), D(2022, 6, 30)), ("University", "Active", D(2022, 7, 1), None)]


def test_state_agency_and_its_officers(load):
    rows = organizations("state", *[{"sea_organization_identifier_sea": "S", "sea_contact_identifier": c, "record_start_date_time": T(y, 7, 1)} for c, y in (("C1", 2020), ("C2", 2022))])
    seas = extracts.dim_seas(load(organization_extract=rows))
    assert sorted((r.staff_member_identifier_state, r.record_end_date) for r in extracts.chief_officers(seas).collect()) == [("C1", D(2022, 6, 30)), ("C2", None)]


def test_participation_counts_when_it_starts_inside_the_enrollment(load):
    begin = "program_participation_begin_date"
    rows = [STUDENT | {"record_id": k, "extract_name": e, begin: b, c: v} for k, (e, b, c, v) in enumerate([
        ("title_i", D(2022, 8, 19), "title_i_indicator", "SWP"), ("title_i", D(2023, 6, 10), "title_i_indicator", "swp"), ("title_i", None, "title_i_indicator", "SWP"),
        ("neglected_delinquent", D(2022, 8, 20), "neglected_or_delinquent_program_type", "JUV")])]
    other = SPELL | {"record_id": 2, "student_identifier_state": "S2"}
    ctx = load(student_extract=rows, k12_enrollment=[SPELL, other])
    assert [(r.record_id, r.title_i_program_code, r.grade_code) for r in extracts.title_i_count(ctx).collect()] == [(1, "Schoolwide", "05")]
    assert sorted((r.record_id, r.neglected_program_code) for r in extracts.neglected_delinquent_count(ctx).collect()) == [(1, "JuvenileCorrection"), (2, "MISSING")]


def test_restraints_are_typed_rows_with_statuses_of_the_day(load):
    day = D(2022, 9, 1)
    rows = [STUDENT | {"record_id": k, "extract_name": "seclusion_restraint", "date_occurred": d, "number_secluded": s, "number_restrained": r}
            for k, d, s, r in ((1, day, 2, 1), (2, day, 0, None), (3, D(2023, 7, 1), None, 3))]
    special = STUDENT | {"record_id": 1, "program_participation_begin_date": day, "program_participation_end_date": day}
    special.pop("school_year")
    got = sorted(map(tuple, extracts.seclusion_restraint_fact(load(student_extract=rows, special_education=[special])).select(
        "record_id", "enrollment_record_id", "restraint_type", "incident_count", "idea_indicator").collect()))
    assert got == [(1, 1, "Restraint", 1, "Yes"), (1, 1, "Seclusion", 2, "Yes"), (3, None, "Restraint", 3, "No")]


def test_course_sections_take_the_enrollments_grade(load):
    rows = [STUDENT | {"record_id": k, "extract_name": "course_section", "entry_date": T(y, 9, 1), "course_level_characteristic": c} for k, y, c in ((1, 2022, "hon"), (2, 2019, None))]
    got = sorted(map(tuple, extracts.course_section_fact(load(student_extract=rows)).select("record_id", "enrollment_record_id", "grade_code", "course_level_code").collect()))
    assert got == [(1, 1, "05", "Honors"), (2, None, "MISSING", "MISSING")]


def test_term_records_match_exact_dates(load):
    own = {"student_identifier_state": "S1", "institution_ipeds_unit_id": "1"}
    terms = [own | {"record_id": k, "entry_date": T(2022, 9, 1), "exit_date": e} for k, e in ((5, T(2022, 12, 20)), (6, None))]
    rows = [own | {"record_id": k, "extract_name": "ps_academic_record", "entry_date": T(2022, 9, d), "exit_date": e} for k, d, e in ((1, 1, T(2022, 12, 20)), (2, 2, T(2022, 12, 20)), (3, 1, None))]
    got = extracts.ps_academic_record_fact(load(student_extract=rows, ps_enrollment=terms)).collect()
    assert sorted((r.record_id, r.enrollment_record_id) for r in got) == [(1, 5), (2, None), (3, 6)]


def test_equal_addresses_share_one_row(load):
    rows = [STUDENT | {"record_id": k, "extract_name": "address", "address_city": c, "address_apartment_room_or_suite": a, "record_start_date_time": T(2020, 1, 1), "record_end_date_time": e}
            for k, c, a, e in ((1, "Town", None, None), (2, "TOWN ", "", None), (3, "Other", None, T(2021, 1, 1)))]
    settings = [{"toggle_response_id": 1, "emaps_question_abbrv": "CHDCTDTE", "response_value": "11/01/2022"}]
    ctx = load(student_extract=rows, toggle_responses=settings)
    known = extracts.address_dimension(ctx)
    assert sorted(r.address_city for r in known.collect()) == ["Other", "Town"]
    assert sorted(map(str, extracts.address_dimension(ctx, known).collect())) == sorted(map(str, known.collect()))
    bridge = extracts.address_bridge(ctx)
    assert [r.address_city for r in bridge.join(known, "address_key").collect()] == ["Town"]


def test_languages_pair_by_code(load):
    rows = [{"reference_entry_id": k, "entry_type": "language", "option_set_id": s, "code": c, "description": d}
            for k, (s, c, d) in enumerate([("000317", "eng", "English"), ("000317", "Eng ", "Repeated"), ("001637", "ENG", "English language"), ("001637", "cmn", "Mandarin"), ("9", "eng", "x")])]
    assert [tuple(r) for r in extracts.language_dimension(load(reference_entry=rows)).collect()] == [("eng", "ENG", "English", "English language")]


def test_element_metadata_outlives_a_write(spark, load, scratch):
    described = describe_columns(spark.createDataFrame([("M",)], "sex string"), {"sex": {"element_id": "1", "definition": "As reported.", "url": "https://elements.example.org/1"}})
    described.write.parquet(f"{scratch}/t")
    ctx = load()
    ctx.staging._frames["t"] = spark.read.parquet(f"{scratch}/t").withColumn("age", F.lit(1))
    assert [tuple(r)[1:] for r in data_dictionary(ctx, ["t"]).collect()] == [("sex", 1, "string", "1", "Sex", "As reported.", "https://elements.example.org/1"), ("age", 2, "int", None, "Age", None, None)]
