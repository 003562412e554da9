"""Directory dimensions: districts and schools, versioned by start date.

The directory extract repeats each version across years and collections; a
version is the pair (id, start date). Its attributes come from the row with the
latest run time (then the greatest staging id), picked by a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import MISSING
from ..operators.crosswalk import CodeSpec, map_codes
from ..operators.versions import close_versions, pick_latest
from .context import LoadContext

CHARTER_LEA_TYPES = ["RegularNotInSupervisoryUnion", "IndependentCharterDistrict"]


def lea_versions(ctx: LoadContext) -> DataFrame:
    org = ctx.table("k12_organization").where(F.col("lea_identifier_sea").isNotNull())
    rows = org.select("lea_identifier_sea", F.to_date("lea_record_start_date_time").alias("record_start_date"),
                      "record_id", "run_date_time", "school_year", "lea_organization_name", "lea_identifier_nces",
                      "lea_type", "lea_operational_status", "lea_charter_lea_status", "lea_charter_school_indicator",
                      "lea_is_reported_federally")
    return pick_latest(rows, ["lea_identifier_sea", "record_start_date"],
                       [F.col("run_date_time"), F.col("record_id")])


def dim_leas(ctx: LoadContext) -> DataFrame:
    """District versions with conformed type, status and charter status, closed in start order."""
    v = lea_versions(ctx)
    v = map_codes(v, ctx.crosswalk, [
        CodeSpec("lea_type_code", "lea_type", "RefLeaType"),
        CodeSpec("operational_status_code", "lea_operational_status", "RefOperationalStatus", "000174"),
        CodeSpec("_charter_code", "lea_charter_lea_status", "RefCharterLeaStatus"),
    ])
    any_charter = (ctx.table("k12_organization").where(F.col("lea_charter_school_indicator"))
                   .limit(1).count() > 0)
    charter = (F.when(F.col("lea_charter_school_indicator") & F.col("lea_type_code").isin(CHARTER_LEA_TYPES),
                      F.col("_charter_code"))
               .otherwise(F.lit("NOTCHR" if any_charter else "NA")))
    v = v.select("lea_identifier_sea", "record_start_date", F.lit(None).cast("date").alias("record_end_date"),
                 "lea_organization_name", "lea_identifier_nces", "lea_type_code", "operational_status_code",
                 charter.alias("charter_lea_status"), F.col("lea_is_reported_federally").alias("reported_federally"))
    return close_versions(v, ["lea_identifier_sea"]).select(
        "lea_identifier_sea", "record_start_date", "record_end_date", "lea_organization_name", "lea_identifier_nces",
        "lea_type_code", "operational_status_code", "charter_lea_status", "reported_federally")


def school_versions(ctx: LoadContext) -> DataFrame:
    org = ctx.table("k12_organization").where(F.col("school_identifier_sea").isNotNull())
    rows = org.select("school_identifier_sea", F.to_date("school_record_start_date_time").alias("record_start_date"),
                      "record_id", "run_date_time", "school_year", "school_organization_name",
                      "school_identifier_nces", "lea_identifier_sea", "ieu_identifier_sea", "school_type",
                      "school_operational_status", "school_charter_school_indicator", "school_is_reported_federally",
                      F.to_date("school_record_end_date_time").alias("_staged_end"))
    return pick_latest(rows, ["school_identifier_sea", "record_start_date"],
                       [F.col("run_date_time"), F.col("record_id")])


def dim_k12_schools(ctx: LoadContext) -> DataFrame:
    """School versions with parent district, conformed type and status, closed in start order."""
    v = school_versions(ctx)
    v = map_codes(v, ctx.crosswalk, [
        CodeSpec("school_type_code", "school_type", "RefSchoolType"),
        CodeSpec("operational_status_code", "school_operational_status", "RefOperationalStatus", "000533"),
    ])
    v = v.select("school_identifier_sea", "record_start_date", F.col("_staged_end").alias("record_end_date"),
                 "school_organization_name", "school_identifier_nces", "lea_identifier_sea", "ieu_identifier_sea",
                 "school_type_code", "operational_status_code",
                 F.col("school_charter_school_indicator").alias("charter_school_indicator"),
                 F.col("school_is_reported_federally").alias("reported_federally"))
    return close_versions(v, ["school_identifier_sea"]).select(
        "school_identifier_sea", "record_start_date", "record_end_date", "school_organization_name",
        "school_identifier_nces", "lea_identifier_sea", "ieu_identifier_sea", "school_type_code",
        "operational_status_code", "charter_school_indicator", "reported_federally")


def latest_school_version(ctx: LoadContext) -> DataFrame:
    """The newest directory row of each school (latest start, then run time, then staging id)."""
    org = ctx.table("k12_organization").where(F.col("school_identifier_sea").isNotNull())
    rows = org.select("school_identifier_sea", "school_record_start_date_time", "run_date_time", "record_id",
                      "school_organization_name")
    return (pick_latest(rows, ["school_identifier_sea"],
                        [F.col("school_record_start_date_time"), F.col("run_date_time"), F.col("record_id")])
            .select("school_identifier_sea", F.to_date("school_record_start_date_time").alias("record_start_date"),
                    "school_organization_name", "record_id"))


def unknown_school(spark) -> DataFrame:
    """The -1 member every school dimension carries for unresolved references."""
    return spark.createDataFrame([(-1, "-1", MISSING)], "k12_school_id bigint, school_identifier_sea string, "
                                                        "school_organization_name string")
