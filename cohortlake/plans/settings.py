"""State settings (toggles) and the reporting calendar derived from them.

Settings are a handful of question/answer rows, fixed in number however large
the student tables grow, so they are read once into a frozen configuration on
the driver. Their dates then enter the plans as literals, which lets Catalyst
fold them and push date predicates down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_day, nearest_weekday, on_year

QUESTIONS = ["CHDCTDTE", "MEMBERDTE", "CCDGRADE13", "CCDUNGRADED", "ADULTEDU", "DEFEXREFPER", "DEFEXREFDTESTART", "DEFEXREFDTEEND"]


@dataclass(frozen=True)
class Settings:
    child_count: tuple[int, int] | None
    membership: tuple[int, int] | None
    grade_13: bool
    ungraded: bool
    adult_education: bool
    default_exit_period: bool
    exit_start: tuple[int, int] | None
    exit_end: tuple[int, int] | None


def _is_true(v) -> bool:
    return v is not None and str(v).strip().lower() == "true"


def read_settings(toggles: DataFrame) -> Settings:
    """Resolve the toggle responses into a frozen configuration."""
    asked = toggles.withColumn("q", F.upper(F.trim("emaps_question_abbrv"))).where(F.col("q").isin(QUESTIONS))
    order = F.struct(F.col("toggle_response_id").isNull(), "toggle_response_id")
    rows = asked.groupBy("q").agg(F.min(F.struct(order.alias("place"), "response_value")).alias("first")).collect()
    answers = {r["q"]: r["first"]["response_value"] for r in rows}
    return Settings(
        child_count=month_day(answers.get("CHDCTDTE")),
        membership=month_day(answers.get("MEMBERDTE")),
        grade_13=_is_true(answers.get("CCDGRADE13")),
        ungraded=_is_true(answers.get("CCDUNGRADED")),
        adult_education=_is_true(answers.get("ADULTEDU")),
        default_exit_period=not (answers.get("DEFEXREFPER") is not None
                                 and str(answers["DEFEXREFPER"]).strip().lower() == "false"),
        exit_start=month_day(answers.get("DEFEXREFDTESTART")),
        exit_end=month_day(answers.get("DEFEXREFDTEEND")),
    )


@dataclass(frozen=True)
class ReportingDates:
    school_year: int
    year_start: dt.date
    year_end: dt.date
    child_count_date: dt.date | None
    membership_date: dt.date
    exit_start: dt.date | None
    exit_end: dt.date | None
    grad_start: dt.date
    grad_end: dt.date
    october_date: dt.date


def reporting_dates(settings: Settings, school_year: int) -> ReportingDates:
    """The dates the counts of school year Y use (Y runs Y-1-07-01 to Y-06-30)."""
    y = int(school_year)
    start, end = dt.date(y - 1, 7, 1), dt.date(y, 6, 30)
    if settings.default_exit_period:
        ex_start, ex_end = start, end
    else:
        ex_start, ex_end = on_year(settings.exit_start, y - 1), on_year(settings.exit_end, y)
    return ReportingDates(
        school_year=y, year_start=start, year_end=end,
        child_count_date=on_year(settings.child_count, y - 1),
        membership_date=on_year(settings.membership, y - 1) or dt.date(y - 1, 10, 1),
        exit_start=ex_start, exit_end=ex_end,
        grad_start=dt.date(y - 1, 10, 1), grad_end=dt.date(y, 9, 30),
        october_date=nearest_weekday(dt.date(y - 1, 10, 1)),
    )


def _md_date(md, year_col, offset: int):
    if md is None:
        return F.lit(None).cast("date")
    return F.make_date(year_col + F.lit(offset), F.lit(md[0]), F.lit(md[1]))


def reporting_calendar(enrollment: DataFrame, toggles: DataFrame) -> DataFrame:
    """One row of reporting dates per staged school year of the enrollments."""
    s = read_settings(toggles)
    y = F.col("school_year").cast("int")
    years = enrollment.select("school_year").where(F.col("school_year").isNotNull()).distinct()
    oct1 = F.make_date(y - 1, F.lit(10), F.lit(1))
    if s.default_exit_period:
        ex_start, ex_end = F.make_date(y - 1, F.lit(7), F.lit(1)), F.make_date(y, F.lit(6), F.lit(30))
    else:
        ex_start, ex_end = _md_date(s.exit_start, y, -1), _md_date(s.exit_end, y, 0)
    membership = _md_date(s.membership, y, -1) if s.membership else oct1
    return years.select(
        F.col("school_year").cast("smallint").alias("school_year"),
        F.make_date(y - 1, F.lit(7), F.lit(1)).alias("year_start"),
        F.make_date(y, F.lit(6), F.lit(30)).alias("year_end"),
        _md_date(s.child_count, y, -1).alias("child_count_date"),
        membership.alias("membership_date"),
        ex_start.alias("exit_start"),
        ex_end.alias("exit_end"),
        oct1.alias("grad_start"),
        F.make_date(y, F.lit(9), F.lit(30)).alias("grad_end"),
        (F.when(F.dayofweek(oct1) == 7, F.date_sub(oct1, 1))
         .when(F.dayofweek(oct1) == 1, F.date_add(oct1, 1))
         .otherwise(oct1)).alias("october_date"),
    )


def membership_grades(settings: Settings) -> list[str]:
    """Grades reported in membership: PK, KG, 01-12, plus 13, UG, ABE by setting."""
    grades = ["PK", "KG"] + [f"{g:02d}" for g in range(1, 13)]
    if settings.grade_13:
        grades.append("13")
    if settings.ungraded:
        grades.append("UG")
    if settings.adult_education:
        grades.append("ABE")
    return grades
