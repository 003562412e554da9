"""Declared schemas of the staged extracts and a lazy reader for them.

Every staged table is one Parquet dataset named after the table under a
staging folder. The declared schemas are what the loads rely on; they
drive CSV ingest (no type inference) and the schema conformance check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, D, TS = T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()
I64, I16 = T.LongType(), T.ShortType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENT_KEY = ("student_identifier_state", "lea_identifier_sea_accountability", "school_identifier_sea")

SCHEMAS: dict[str, T.StructType] = {
    "code_crosswalk": _schema(
        ("crosswalk_id", I64), ("school_year", I16), ("table_name", S), ("table_filter", S),
        ("input_code", S), ("output_code", S)),
    "toggle_responses": _schema(
        ("toggle_response_id", I64), ("toggle_question_id", I64), ("emaps_question_abbrv", S),
        ("question_text", S), ("response_value", S)),
    "k12_organization": _schema(
        ("record_id", I64), ("ieu_identifier_sea", S), ("ieu_organization_name", S),
        ("lea_identifier_sea", S), ("lea_identifier_nces", S), ("lea_organization_name", S),
        ("lea_operational_status", S), ("lea_type", S), ("lea_charter_lea_status", S),
        ("lea_charter_school_indicator", B), ("lea_is_reported_federally", B),
        ("lea_record_start_date_time", TS), ("school_identifier_sea", S), ("school_identifier_nces", S),
        ("school_organization_name", S), ("school_website_address", S), ("school_operational_status", S),
        ("school_type", S), ("school_charter_school_indicator", B), ("school_is_reported_federally", B),
        ("school_improvement_allocation", T.DecimalType(19, 4)), ("school_record_start_date_time", TS),
        ("school_record_end_date_time", TS), ("school_year", I16), ("data_collection_name", S),
        ("run_date_time", TS)),
    "k12_enrollment": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("lea_identifier_sea_accountability", S),
        ("lea_identifier_sea_attendance", S), ("lea_identifier_sea_funding", S),
        ("lea_identifier_sea_graduation", S), ("lea_identifier_sea_individualized_education_program", S),
        ("lea_identifier_sea_membership_resident", S), ("school_identifier_sea", S), ("first_name", S),
        ("last_or_surname", S), ("middle_name", S), ("birthdate", D), ("sex", S),
        ("hispanic_latino_ethnicity", B), ("enrollment_entry_date", D), ("enrollment_exit_date", D),
        ("full_time_equivalency", T.DecimalType(5, 2)), ("enrollment_status", S),
        ("exit_or_withdrawal_type", S), ("entry_type", S), ("grade_level", S), ("cohort_year", S),
        ("cohort_graduation_year", S), ("high_school_diploma_type", S),
        ("diploma_or_credential_award_date", D), ("language_native", S), ("food_service_eligibility", S),
        ("number_of_school_days", T.DecimalType(9, 2)), ("number_of_days_absent", T.DecimalType(9, 2)),
        ("school_year", I16), ("record_start_date_time", TS), ("record_end_date_time", TS),
        ("data_collection_name", S), ("run_date_time", TS)),
    "k12_person_race": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("lea_identifier_sea_accountability", S),
        ("school_identifier_sea", S), ("race_type", S), ("school_year", I16), ("enrollment_entry_date", D),
        ("data_collection_name", S), ("record_start_date_time", TS), ("run_date_time", TS)),
    "person_status": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("lea_identifier_sea_accountability", S),
        ("school_identifier_sea", S), ("enrollment_entry_date", D), ("enrollment_exit_date", D),
        ("homelessness_status", B), ("homelessness_status_start_date", D), ("homelessness_status_end_date", D),
        ("homeless_night_time_residence", S), ("homeless_unaccompanied_youth", B),
        ("economic_disadvantage_status", B), ("economic_disadvantage_status_start_date", D),
        ("economic_disadvantage_status_end_date", D), ("eligibility_status_for_school_food_service_programs", S),
        ("migrant_status", B), ("migrant_status_start_date", D), ("migrant_status_end_date", D),
        ("program_type_foster_care", B), ("foster_care_program_participation_start_date", D),
        ("foster_care_program_participation_end_date", D), ("program_type_section504", B),
        ("section504_program_participation_start_date", D), ("section504_program_participation_end_date", D),
        ("program_type_immigrant", B), ("immigrant_program_participation_start_date", D),
        ("immigrant_program_participation_end_date", D), ("english_learner_status", B),
        ("english_learner_status_start_date", D), ("english_learner_status_end_date", D),
        ("iso_639_2_native_language", S), ("record_start_date_time", TS), ("record_end_date_time", TS),
        ("data_collection_name", S)),
    "special_education": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("lea_identifier_sea_accountability", S),
        ("school_identifier_sea", S), ("program_participation_begin_date", D),
        ("program_participation_end_date", D), ("idea_indicator", B), ("special_education_exit_reason", S),
        ("idea_educational_environment_for_early_childhood", S),
        ("idea_educational_environment_for_school_age", S), ("special_education_fte", T.DecimalType(5, 2)),
        ("data_collection_name", S), ("run_date_time", TS)),
    "idea_disability": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("lea_identifier_sea_accountability", S),
        ("school_identifier_sea", S), ("idea_disability_type_code", S), ("is_primary_disability", B),
        ("is_secondary_disability", B), ("school_year", I16), ("record_start_date_time", TS),
        ("record_end_date_time", TS), ("data_collection_name", S)),
    "discipline": _schema(
        ("record_id", I64), ("school_year", I16), ("student_identifier_state", S),
        ("lea_identifier_sea_accountability", S), ("school_identifier_sea", S),
        ("lea_identifier_sea_attendance", S), ("discipline_action_identifier", S), ("incident_identifier", S),
        ("incident_date", D), ("incident_time", S), ("disciplinary_action_taken", S), ("discipline_reason", S),
        ("disciplinary_action_start_date", D), ("disciplinary_action_end_date", D), ("incident_behavior", S),
        ("duration_of_disciplinary_action", S), ("idea_interim_removal", S), ("idea_interim_removal_reason", S),
        ("educational_services_after_removal", B), ("discipline_method_firearm", S),
        ("idea_discipline_method_firearm", S), ("firearm_type", S), ("data_collection_name", S),
        ("run_date_time", TS)),
    "staff_assignment": _schema(
        ("record_id", I64), ("staff_member_identifier_state", S), ("lea_identifier_sea", S),
        ("school_identifier_sea", S), ("first_name", S), ("last_or_surname", S), ("middle_name", S),
        ("birth_date", D), ("sex", S), ("position_title", S), ("full_time_equivalency", T.DecimalType(5, 4)),
        ("special_education_staff_category", S), ("k12_staff_classification", S),
        ("teaching_credential_type", S), ("credential_issuance_date", D), ("credential_expiration_date", D),
        ("highly_qualified_teacher_indicator", B), ("assignment_start_date", D), ("assignment_end_date", D),
        ("ed_facts_teacher_inexperienced_status", S), ("ed_facts_teacher_out_of_field_status", S),
        ("school_year", I16), ("data_collection_name", S), ("record_start_date_time", TS),
        ("record_end_date_time", TS)),
    "ps_enrollment": _schema(
        ("record_id", I64), ("student_identifier_state", S), ("institution_ipeds_unit_id", S),
        ("first_name", S), ("last_or_surname", S), ("middle_name", S), ("birthdate", D), ("sex", S),
        ("hispanic_latino_ethnicity", B), ("postsecondary_exit_or_withdrawal_type", S),
        ("entry_date_into_postsecondary", TS), ("entry_date", TS), ("exit_date", TS),
        ("academic_term_designator", S), ("school_year", I16), ("record_start_date_time", TS),
        ("record_end_date_time", TS), ("data_collection_name", S)),
    "ps_academic_award": _schema(
        ("record_id", I64), ("institution_ipeds_unit_id", S), ("student_identifier_state", S),
        ("professional_or_technical_credential_conferred", S), ("academic_award_date", TS),
        ("pesc_award_level_type", S), ("academic_award_title", S), ("entry_date", TS), ("exit_date", TS),
        ("school_year", I16), ("data_collection_name", S)),
}

STAGING_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def read_table(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    """Read one staged table (a Parquet dataset named after the table)."""
    return spark.read.parquet(f"{staging_dir.rstrip('/')}/{name}.parquet")


class Staging:
    """Lazy accessor for the staged tables of one staging folder.

    ``staging.k12_enrollment`` reads that table on first use; the DataFrame is
    reused afterwards so one job plans each scan once.
    """

    def __init__(self, spark: SparkSession, staging_dir: str):
        self.spark = spark
        self.staging_dir = staging_dir
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.staging_dir, name)
        return self._frames[name]

    def replaced(self, frames: dict[str, DataFrame]) -> "Staging":
        """The same tables, but for ``frames``."""
        st = Staging(self.spark, self.staging_dir)
        st._frames.update(self._frames | frames)
        return st

    def extract(self, table: str, name: str, kind: str = "extract_name") -> DataFrame:
        """The rows of one extract from a table that holds several."""
        return self.table(table).where(F.col(kind) == F.lit(name)).drop(kind)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Staging":
        """Build an accessor over DataFrames already in hand (tests, pipelines)."""
        st = cls(spark, "")
        st._frames.update(frames)
        return st


# Tables that hold several extracts each; `extract_name` or `entry_type` tells whose row it is.
CROSSWALK_TABLES = ("code_crosswalk", "code_crosswalk_extension")
