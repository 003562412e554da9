"""Loads of the extracts beside the school directory and the student records.

Organizations other than districts and schools, with their addresses and phones;
student addresses, course sections, Title I and neglected-or-delinquent spells,
seclusion and restraint, and college term records. Several extracts share one
staged table each. Their codes map through both crosswalk tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import KEY, MISSING, NO, YES, norm, with_student_key
from ..functions.dates import active_on, within
from ..operators.crosswalk import CodeSpec, map_codes
from ..operators.lookups import reference_lookup
from ..operators.temporal import active_at_point, attach, lowest, reduced_side
from ..operators.versions import close_versions, pick_latest
from ..sources.sinks import insert_if_absent
from .context import LoadContext
from .student_counts import GRADE, ID_COLUMNS, _idea_begins, _status_flags, with_reporting_race, year_enrollments

ORGANIZATIONS, STUDENTS = "organization_extract", "student_extract"
ORGANIZATION_TYPE = "001156"
ADDRESS = ["address_street_number_and_name", "address_city", "state_abbreviation", "address_postal_code"]
STUDENT_ADDRESS = [*ADDRESS[:1], "address_apartment_room_or_suite", *ADDRESS[1:]]


def versioned_organizations(ctx: LoadContext, src: DataFrame, key: str, attributes: list[str], codes: list[CodeSpec],
                            required: list[str] | None = None) -> DataFrame:
    """Versions of an organization extract, one per id and start date.

    Rows with a null id are dropped. A version takes its attributes from the row with
    the latest run time, then the greatest id. One whose ``required`` codes don't map
    is dropped; other unmapped codes are MISSING. Each version ends the day before the next.
    """
    run = F.col("run_date_time") if "run_date_time" in src.columns else F.lit(None).cast("timestamp_ntz")
    rows = src.where(F.col(key).isNotNull()).select(
        key, F.to_date("record_start_date_time").alias("record_start_date"),
        F.to_date("record_end_date_time").alias("record_end_date"), "record_id", "school_year", run.alias("_run"), *attributes)
    v = map_codes(pick_latest(rows, [key, "record_start_date"], [F.col("_run"), F.col("record_id")]),
                  ctx.extract_crosswalk, codes, missing=None)
    v = reduce(DataFrame.where, [F.col(c).isNotNull() for c in required or []], v)
    v = v.withColumns({s.target: F.coalesce(s.target, F.lit(MISSING)) for s in codes}) if codes else v
    return close_versions(v, [key]).drop("_run", "record_id", "school_year", *[s.source for s in codes])


def organization_contacts(ctx: LoadContext, organization_type: str, home_state: str | None = None) -> DataFrame:
    """Mailing and physical address and the phone of each organization of a standard type.

    Of several addresses of a kind the newest counts, then the lowest id; of several
    phones a primary one. ``out_of_state`` tells whether the physical address lies
    outside ``home_state``.
    """
    kind = CodeSpec("_type", "organization_type", "RefOrganizationType", ORGANIZATION_TYPE)
    place = CodeSpec("_place", "address_type_for_organization", "RefOrganizationLocationType")

    def rows(extract: str, codes: list[CodeSpec]) -> DataFrame:
        mapped = map_codes(ctx.staging.extract(ORGANIZATIONS, extract), ctx.extract_crosswalk, codes, missing=None)
        return mapped.where((F.col("_type") == organization_type) & F.col("organization_identifier").isNotNull())

    fields = [*ADDRESS[:1], "address_apartment_room_or_suite_number", *ADDRESS[1:]]

    def newest(of: str) -> Column:
        order = F.struct("record_start_date_time", -F.col("record_id"))
        return F.max_by(F.struct(*fields), F.when(F.col("_place") == of, order)).alias(of.lower())

    addresses = rows("address", [kind, place]).groupBy("organization_identifier").agg(newest("Mailing"), newest("Physical"))
    order = F.struct(~F.coalesce("primary_telephone_number_indicator", F.lit(False)), -F.col("school_year"), "record_id")
    phones = rows("phone", [kind]).groupBy("organization_identifier").agg(F.min_by("telephone_number", order).alias("telephone_number"))
    out = addresses.join(phones, "organization_identifier", "full")
    return out.withColumn("out_of_state", norm("physical.state_abbreviation") != home_state.upper()) if home_state else out


def _with_contacts(ctx: LoadContext, versions: DataFrame, key: str, organization_type: str) -> DataFrame:
    contacts = organization_contacts(ctx, organization_type).withColumnRenamed("organization_identifier", key)
    return versions.join(contacts, key, "left")


def dim_charter_authorizers(ctx: LoadContext) -> DataFrame:
    """Charter authorizer versions with mapped type and contacts; an unmapped type drops the row."""
    key = "authorizing_organization_identifier_sea"
    v = versioned_organizations(
        ctx, ctx.staging.extract(ORGANIZATIONS, "authorizer"), key, ["authorizing_organization_name", "charter_school_authorizer_type"],
        [CodeSpec("authorizer_type_code", "charter_school_authorizer_type", "RefCharterSchoolAuthorizerType")], ["authorizer_type_code"])
    return _with_contacts(ctx, v, key, "CharterSchoolAuthorizingOrganization")


def dim_charter_management_orgs(ctx: LoadContext) -> DataFrame:
    """Charter management organization versions by employer id, with mapped type and contacts; an unmapped type drops the row."""
    key = "management_organization_identifier_ein"
    v = versioned_organizations(
        ctx, ctx.staging.extract(ORGANIZATIONS, "management"), key, ["management_organization_name", "management_organization_type"],
        [CodeSpec("management_type_code", "management_organization_type", "RefCharterSchoolManagementOrganizationType")], ["management_type_code"])
    return _with_contacts(ctx, v, key, "CharterSchoolManagementOrganization")


def dim_education_networks(ctx: LoadContext) -> DataFrame:
    """Education organization network versions with mapped type; rows with null ids are dropped."""
    return versioned_organizations(
        ctx, ctx.staging.extract(ORGANIZATIONS, "network"), "network_identifier_sea", ["network_organization_name", "network_type_code"],
        [CodeSpec("network_type", "network_type_code", "RefOrganizationType", ORGANIZATION_TYPE)])


def dim_ps_institutions(ctx: LoadContext) -> DataFrame:
    """College versions by IPEDS id: rows alike in all attributes collapse to their earliest start."""
    key = "institution_ipeds_unit_id"
    codes = [CodeSpec("operational_status_code", "organization_operational_status", "RefOperationalStatus", "001418"),
             CodeSpec("level_code", "most_prevalent_level_of_institution_code", "RefMostPrevalentLevelOfInstitution")]
    rows = map_codes(ctx.staging.extract(ORGANIZATIONS, "college").where(F.col(key).isNotNull()), ctx.extract_crosswalk, codes)
    attributes = ["organization_name", "website", *[c.target for c in codes]]
    v = rows.groupBy(key, *attributes).agg(F.min(F.to_date("record_start_date_time")).alias("record_start_date"))
    v = close_versions(v.withColumn("record_end_date", F.lit(None).cast("date")), [key], mode="reset")
    return _with_contacts(ctx, v, key, "PostsecondaryInstitution")


def dim_seas(ctx: LoadContext) -> DataFrame:
    """State agency versions with contacts, the state's name and the chief officer."""
    key = "sea_organization_identifier_sea"
    officer = ["sea_contact_identifier", "sea_contact_first_name", "sea_contact_last_or_surname", "sea_contact_position_title"]
    v = versioned_organizations(ctx, ctx.staging.extract(ORGANIZATIONS, "state"), key,
                                ["sea_organization_name", "state_abbreviation_code", "sea_web_site_address", *officer], [])
    return _with_contacts(ctx, v, key, "SEA")


def chief_officers(seas: DataFrame) -> DataFrame:
    """The chief officers of state agency versions, as versions of staff persons."""
    return seas.where(F.col("sea_contact_identifier").isNotNull()).select(
        F.col("sea_contact_identifier").alias("staff_member_identifier_state"), F.col("sea_contact_first_name").alias("first_name"),
        F.lit(None).cast("string").alias("middle_name"), F.col("sea_contact_last_or_surname").alias("last_or_surname"),
        F.lit(None).cast("date").alias("birth_date"), F.col("sea_contact_position_title").alias("position_title"),
        "record_start_date", "record_end_date").distinct()


def _participation_count(ctx: LoadContext, school_year: int, extract: str, code: CodeSpec, required: bool) -> DataFrame:
    """Enrollments of a year with the first staged participation that starts inside them, and their subgroups."""
    begin = "program_participation_begin_date"
    spells = reduced_side(ctx.staging.extract(STUDENTS, extract), [begin], [code.source], F.col(begin).isNotNull())
    e = attach(year_enrollments(ctx, school_year, ["grade_level"]), spells,
               [lowest({"type": f"r_{code.source}"}).alias("_spell")], within(f"r_{begin}", "entry", "exit", ctx.as_of))
    e = e.where(F.col("_spell").isNotNull()) if required else e
    e = _status_flags(ctx, e.withColumn(code.source, F.col("_spell.type")), ["economic", "english_learner", "homeless", "migrant"])
    e = with_reporting_race(ctx, _idea_begins(ctx, e, True), school_year)
    e = map_codes(e, ctx.extract_crosswalk, [code, GRADE])
    return e.select(*ID_COLUMNS, code.target, "grade_code", "race_code", "economic", "english_learner", "homeless", "migrant",
                    "idea_indicator", F.lit(1).alias("student_count"))


def title_i_count(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """Students whose Title I participation starts inside an enrollment of the year, by program type and subgroup."""
    return _participation_count(ctx, school_year, "title_i", CodeSpec("title_i_program_code", "title_i_indicator", "RefTitleIProgramType"), True)


def neglected_delinquent_count(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """All enrollments of the year, tagged with the neglected or delinquent program that starts inside them."""
    code = CodeSpec("neglected_program_code", "neglected_or_delinquent_program_type", "RefNeglectedProgramType")
    return _participation_count(ctx, school_year, "neglected_delinquent", code, False)


def seclusion_restraint_fact(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """Seclusions and restraints of a year as typed rows with the student's statuses on the day; zero and null numbers drop out."""
    events = ctx.staging.extract(STUDENTS, "seclusion_restraint").where(F.col("school_year") == school_year)
    kinds = {"Seclusion": "number_secluded", "Restraint": "number_restrained"}
    day = with_student_key(events.where(reduce(Column.__or__, [F.col(c) > 0 for c in kinds.values()])))
    enrolled = reduced_side(ctx.table("k12_enrollment"), ["enrollment_entry_date", "enrollment_exit_date"], [])
    day = attach(day, enrolled, [lowest({}).alias("_enrollment")],
                 within("date_occurred", "r_enrollment_entry_date", "r_enrollment_exit_date", ctx.as_of))
    learner = with_student_key(ctx.table("person_status").where("english_learner_status")).select(
        *KEY, F.col("english_learner_status_start_date").alias("start"), F.col("english_learner_status_end_date").alias("end"))
    special = with_student_key(ctx.table("special_education")).select(
        *KEY, F.col("program_participation_begin_date").alias("start"), F.col("program_participation_end_date").alias("end"))
    for name, spells in (("english_learner", learner), ("idea_indicator", special)):
        day = active_at_point(day, spells.distinct(), "date_occurred", name, ctx.as_of).withColumn(name, F.when(F.col(name), YES).otherwise(NO))
    day = with_reporting_race(ctx, day, school_year)
    typed = F.explode(F.array(*[F.struct(F.lit(k).alias("restraint_type"), F.col(c).alias("incident_count")) for k, c in kinds.items()]))
    return (day.select("record_id", F.col("_enrollment._id").alias("enrollment_record_id"), *ID_COLUMNS[1:], "date_occurred",
                       "english_learner", "idea_indicator", "race_code", typed.alias("t"))
            .select("*", "t.*").drop("t").where(F.col("incident_count") > 0))


def course_section_fact(ctx: LoadContext) -> DataFrame:
    """Student by course section with course code and level, and the grade of the enrollment it starts in."""
    enrolled = reduced_side(ctx.table("k12_enrollment"), ["enrollment_entry_date", "enrollment_exit_date"], ["grade_level"])
    s = with_student_key(ctx.staging.extract(STUDENTS, "course_section").withColumn("_start", F.to_date("entry_date")))
    s = attach(s, enrolled, [lowest({"grade": "r_grade_level"}).alias("_enrollment")],
               within("_start", "r_enrollment_entry_date", "r_enrollment_exit_date", ctx.as_of))
    s = map_codes(s.withColumn("grade_level", F.col("_enrollment.grade")), ctx.extract_crosswalk, [
        GRADE, CodeSpec("course_level_code", "course_level_characteristic", "RefCourseLevelCharacteristic")])
    return s.select("record_id", F.col("_enrollment._id").alias("enrollment_record_id"), *ID_COLUMNS[1:], "school_year",
                    "sced_course_code", "course_level_code", "grade_code", F.lit(1).alias("course_section_count"))


def ps_academic_record_fact(ctx: LoadContext) -> DataFrame:
    """College term records with the enrollment of the same student, institution and exact dates, if any.

    Credit hours are carried; grade-point measures are not staged and stay -1.
    """
    key = ["student_identifier_state", "institution_ipeds_unit_id"]
    dates = [F.to_date(c).alias(f"_{c}") for c in ("entry_date", "exit_date")]
    enrolled = ctx.table("ps_enrollment").select("record_id", *key, *dates).groupBy(*key, "_entry_date", "_exit_date").agg(
        F.min("record_id").alias("enrollment_record_id")).withColumnsRenamed({c: f"_{c}" for c in key})
    r = ctx.staging.extract(STUDENTS, "ps_academic_record").select("*", *[d.alias(f"_own{i}") for i, d in enumerate(dates)])
    r = r.join(enrolled, (F.col(key[0]) == F.col(f"_{key[0]}")) & (F.col(key[1]) == F.col(f"_{key[1]}"))
               & (F.col("_own0") == F.col("_entry_date")) & F.col("_own1").eqNullSafe(F.col("_exit_date")), "left")
    r = map_codes(r, ctx.extract_crosswalk, [CodeSpec("term_code", "academic_term_designator", "RefAcademicTermDesignator")])
    return r.select("record_id", "enrollment_record_id", *key, "school_year", "term_code",
                    F.col("instructional_activity_hours_completed_credit").alias("credit_hours"),
                    F.lit(-1).alias("gpa_term"), F.lit(-1).alias("gpa_cumulative"), F.lit(1).alias("record_count"))


def address_key(columns: list[str] = STUDENT_ADDRESS) -> Column:
    """A digest of an address in comparison form, so that equal addresses share one key wherever they are computed."""
    return F.sha2(F.concat_ws("\x1f", *[F.coalesce(F.upper(F.trim(c)), F.lit("")) for c in columns]), 256)


def address_dimension(ctx: LoadContext, existing: DataFrame | None = None) -> DataFrame:
    """Every distinct student address under its key, written as first staged; ``existing`` rows stay."""
    rows = ctx.staging.extract(STUDENTS, "address").select("record_id", address_key().alias("address_key"), *STUDENT_ADDRESS)
    found = rows.groupBy("address_key").agg(F.min_by(F.struct(*STUDENT_ADDRESS), "record_id").alias("a")).select("address_key", "a.*")
    return found if existing is None else insert_if_absent(existing, found, ["address_key"])


def address_bridge(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """The addresses of each enrollment's student that are valid on the child count date."""
    day = ctx.dates(school_year).child_count_date
    valid = with_student_key(ctx.staging.extract(STUDENTS, "address").where(
        active_on(F.to_date("record_start_date_time"), F.to_date("record_end_date_time"), day, ctx.as_of)))
    valid = valid.select(*KEY, address_key().alias("address_key")).distinct()
    return year_enrollments(ctx, school_year, []).join(valid, KEY).select("record_id", "address_key")


def language_dimension(ctx: LoadContext, existing: DataFrame | None = None) -> DataFrame:
    """Languages that both ISO 639-2 (option set 000317) and ISO 639-3 (001637) have a code for, matched by code."""
    options = ctx.staging.extract("reference_entry", "language", "entry_type").where(F.col("code").isNotNull())
    sets = [options.where(F.col("option_set_id") == s).groupBy(F.upper(F.trim("code")).alias("_code")).agg(
        F.min_by(F.struct(F.trim("code").alias("code"), "description"), "reference_entry_id").alias(n))
        for s, n in (("000317", "two"), ("001637", "three"))]
    pairs = sets[0].join(sets[1], "_code").select(
        F.col("two.code").alias("iso_639_2_code"), F.col("three.code").alias("iso_639_3_code"),
        F.col("two.description").alias("iso_639_2_description"), F.col("three.description").alias("iso_639_3_description"))
    return pairs if existing is None else insert_if_absent(existing, pairs, ["iso_639_2_code", "iso_639_3_code"])


def staged_reference_lookup(ctx: LoadContext) -> DataFrame:
    """The home languages staged for students, each with its name in the ISO 639-2 and 639-3 lists; null where a list has none."""
    languages = ctx.table("person_status").groupBy(F.col("iso_639_2_native_language").alias("language")).agg(F.count(F.lit(1)).alias("status_rows"))
    options = ctx.staging.extract("reference_entry", "language", "entry_type")
    for option_set, name in (("000317", "iso_639_2_name"), ("001637", "iso_639_3_name")):
        languages = reference_lookup(languages, options.where(F.col("option_set_id") == option_set), {"language": "code"}, "description", name)
    return languages
