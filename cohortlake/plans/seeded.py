"""Seeded dimensions built from the crosswalk's standard code sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.crosswalk import code_option_set
from ..operators.junk import code_dimension, junk_dimension
from .context import LoadContext


def race_dimension(ctx: LoadContext, existing: DataFrame | None = None) -> DataFrame:
    """One member per standard race code (numbered in code order) plus MISSING with key -1."""
    opts = code_option_set(ctx.table("code_crosswalk"), "RefRace", "race_code")
    return code_dimension(opts, "race_code", "race_id", existing).select("race_id", "race_code")


IDEA_STATUS_SETS = {
    "exit_reason_code": "RefSpecialEducationExitReason",
    "early_childhood_code": "RefIDEAEducationalEnvironmentEC",
    "school_age_code": "RefIDEAEducationalEnvironmentSchoolAge",
}


def idea_status_dimension(ctx: LoadContext, existing: DataFrame | None = None) -> DataFrame:
    """Every combination of IDEA indicator, exit reason and the two environment codes, with MISSING."""
    spark = ctx.spark
    xw = ctx.table("code_crosswalk")
    sets = {"idea_indicator_code": spark.createDataFrame([("Yes",), ("No",)], "c string")}
    for name, table in IDEA_STATUS_SETS.items():
        sets[name] = code_option_set(xw, table, name).select(name)
    return junk_dimension(sets, existing)


def date_dimension(spark, lo: str = "2000-01-01", hi: str = "2050-12-31") -> DataFrame:
    """Calendar days with weekday, month, year and submission year (year + 1 from July)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("d"))
    return days.select(
        F.col("d").alias("date_value"), F.dayofmonth("d").alias("day_of_month"),
        F.date_format("d", "EEEE").alias("day_of_week"), F.dayofyear("d").alias("day_of_year"),
        F.month("d").alias("month"), F.date_format("d", "MMMM").alias("month_name"),
        F.year("d").alias("year"),
        F.when(F.month("d") >= 7, F.year("d") + 1).otherwise(F.year("d")).alias("submission_year"))


def school_year_dimension(spark, lo: int = 1900, hi: int = 2100) -> DataFrame:
    """School years with their session begin (Y-1-07-01) and end (Y-06-30) dates."""
    y = F.col("id").cast("int")
    return spark.range(lo, hi + 1).select(
        y.alias("school_year"), F.make_date(y - 1, F.lit(7), F.lit(1)).alias("session_begin_date"),
        F.make_date(y, F.lit(6), F.lit(30)).alias("session_end_date"))


AGE_BANDS = [(0, 2, "0-2"), (3, 5, "3-5"), (6, 11, "6-11"), (12, 13, "12-13"), (14, 17, "14-17"), (18, 21, "18-21")]


def age_dimension(spark, lo: int = 0, hi: int = 130) -> DataFrame:
    """Ages with their reporting band; MISSING age -1."""
    a = F.col("id").cast("int")
    band = F.lit("Adult")
    for low, high, label in reversed(AGE_BANDS):
        band = F.when(a.between(low, high), F.lit(label)).otherwise(band)
    ages = spark.range(lo, hi + 1).select(a.alias("age_value"), band.alias("age_band"))
    return ages.unionByName(spark.range(1).select(F.lit(-1).alias("age_value"), F.lit("MISSING").alias("age_band")))
