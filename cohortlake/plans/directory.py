"""Directory facts and bridges built from the school directory extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.crosswalk import CodeSpec, map_codes
from ..operators.versions import broadcast_if_at_most, pick_latest
from ..sources.sinks import insert_if_absent
from .context import LoadContext
from .organizations import dim_k12_schools


def organization_count_fact(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """Directory counts at state, district and school level for one school year.

    Districts and schools use their latest directory version of the year and
    must be reported federally; the state row counts the districts and schools
    kept. The school improvement allocation is rounded to whole dollars.
    Charter authorizers are not staged, so their key is -1.
    """
    org = ctx.table("k12_organization").where(F.col("school_year") == F.lit(school_year))
    leas = pick_latest(
        org.where(F.col("lea_identifier_sea").isNotNull()).select(
            "lea_identifier_sea", "lea_record_start_date_time", "run_date_time", "record_id", "school_year",
            "lea_organization_name", "lea_type", "lea_operational_status", "lea_is_reported_federally"),
        ["lea_identifier_sea"], [F.col("lea_record_start_date_time"), F.col("run_date_time"), F.col("record_id")])
    leas = leas.where(F.col("lea_is_reported_federally"))
    leas = map_codes(leas, ctx.crosswalk, [
        CodeSpec("type_code", "lea_type", "RefLeaType"),
        CodeSpec("operational_status_code", "lea_operational_status", "RefOperationalStatus", "000174")])
    schools = pick_latest(
        org.where(F.col("school_identifier_sea").isNotNull()).select(
            "school_identifier_sea", "school_record_start_date_time", "run_date_time", "record_id", "school_year",
            "lea_identifier_sea", "school_organization_name", "school_type", "school_operational_status",
            "school_is_reported_federally", "school_improvement_allocation"),
        ["school_identifier_sea"], [F.col("school_record_start_date_time"), F.col("run_date_time"), F.col("record_id")])
    schools = schools.where(F.col("school_is_reported_federally"))
    schools = map_codes(schools, ctx.crosswalk, [
        CodeSpec("type_code", "school_type", "RefSchoolType"),
        CodeSpec("operational_status_code", "school_operational_status", "RefOperationalStatus", "000533")])
    cols = ["organization_level", "organization_identifier_sea", "parent_identifier_sea", "organization_name",
            "type_code", "operational_status_code", "improvement_allocation", "charter_authorizer_id",
            "district_count", "school_count", "organization_count"]
    none = F.lit(None).cast("bigint")
    lea_rows = leas.select(
        F.lit("LEA").alias("organization_level"), F.col("lea_identifier_sea").alias("organization_identifier_sea"),
        F.lit(None).cast("string").alias("parent_identifier_sea"), F.col("lea_organization_name").alias("organization_name"),
        "type_code", "operational_status_code", F.lit(None).cast("bigint").alias("improvement_allocation"),
        F.lit(-1).alias("charter_authorizer_id"), F.lit(1).alias("organization_count"))
    school_rows = schools.select(
        F.lit("K12School").alias("organization_level"), F.col("school_identifier_sea").alias("organization_identifier_sea"),
        F.col("lea_identifier_sea").alias("parent_identifier_sea"),
        F.col("school_organization_name").alias("organization_name"), "type_code", "operational_status_code",
        F.round("school_improvement_allocation").cast("bigint").alias("improvement_allocation"),
        F.lit(-1).alias("charter_authorizer_id"), F.lit(1).alias("organization_count"))
    body = lea_rows.unionByName(school_rows).withColumns({"district_count": none, "school_count": none})
    sea = body.agg(F.count_if(F.col("organization_level") == "LEA").alias("district_count"),
                   F.count_if(F.col("organization_level") == "K12School").alias("school_count"),
                   F.sum("improvement_allocation").alias("alloc")).select("district_count", "school_count",
        F.lit("SEA").alias("organization_level"), F.lit(None).cast("string").alias("organization_identifier_sea"),
        F.lit(None).cast("string").alias("parent_identifier_sea"), F.lit(None).cast("string").alias("organization_name"),
        F.lit("SEA").alias("type_code"), F.lit("Open").alias("operational_status_code"),
        F.col("alloc").cast("bigint").alias("improvement_allocation"), F.lit(-1).alias("charter_authorizer_id"),
        F.lit(1).alias("organization_count"))
    return body.unionByName(sea).select(*cols).withColumn("school_year", F.lit(school_year).cast("smallint"))


def grades_offered_bridge(ctx: LoadContext, existing: DataFrame | None = None) -> DataFrame:
    """Grades per school version, rolled up to the district; rows in ``existing`` stay, only new ones are added.

    Without a grades-offered extract, a school version offers the standard
    grades (entry-grade crosswalk) of the enrollments that started while the
    version was valid. Rows: level, organization id, version start (schools),
    grade code.
    """
    schools = dim_k12_schools(ctx).select("school_identifier_sea", "record_start_date", "record_end_date",
                                          "lea_identifier_sea")
    enr = ctx.table("k12_enrollment").select(
        F.col("school_identifier_sea").alias("_sch"), "school_year", "grade_level", "enrollment_entry_date")
    enr = map_codes(enr, ctx.crosswalk, [CodeSpec("grade_code", "grade_level", "RefGradeLevel", "000100")],
                    missing=None).where(F.col("grade_code").isNotNull())
    enr = enr.select("_sch", "grade_code", "enrollment_entry_date").distinct()
    j = enr.join(broadcast_if_at_most(schools), (F.col("_sch") == F.col("school_identifier_sea"))
                 & (F.col("enrollment_entry_date") >= F.col("record_start_date"))
                 & (F.col("record_end_date").isNull() | (F.col("enrollment_entry_date") <= F.col("record_end_date"))),
                 "inner")
    school_rows = j.select(F.lit("K12School").alias("organization_level"),
                           F.col("school_identifier_sea").alias("organization_identifier_sea"),
                           "record_start_date", "grade_code").distinct()
    lea_rows = j.where(F.col("lea_identifier_sea").isNotNull()).select(
        F.lit("LEA").alias("organization_level"), F.col("lea_identifier_sea").alias("organization_identifier_sea"),
        F.lit(None).cast("date").alias("record_start_date"), "grade_code").distinct()
    found = school_rows.unionByName(lea_rows)
    return found if existing is None else insert_if_absent(existing, found, found.columns)


ELEMENT = ["element_id", "element_name", "definition", "url"]


def describe_columns(df: DataFrame, elements: dict[str, dict[str, str]]) -> DataFrame:
    """Attach the standard element of each column (id, name, definition, URL) to the schema, which Parquet files keep."""
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={k: v for k, v in elements[c].items() if k in ELEMENT}) if c in elements else F.col(f"`{c}`")
                       for c in df.columns])


def data_dictionary(ctx: LoadContext, tables: list[str]) -> DataFrame:
    """Table and column rows: position, type, and the standard element that ``describe_columns`` attached.

    A column without one is named after itself. Only schemas are read, no rows.
    """
    rows = []
    for table in tables:
        for i, f in enumerate(ctx.table(table).schema.fields, 1):
            element = {"element_name": f.name.replace("_", " ").title()} | f.metadata
            rows.append((table, f.name, i, f.dataType.simpleString(), *[element.get(k) for k in ELEMENT]))
    return ctx.spark.createDataFrame(rows, "table_name string, column_name string, ordinal_position int, data_type string, "
                                           + ", ".join(f"{k} string" for k in ELEMENT))
