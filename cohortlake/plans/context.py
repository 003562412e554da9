"""What every load needs: the staged tables, the run date and the conformed crosswalk."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import KEY, with_student_key
from ..operators.crosswalk import crosswalk_rollover
from ..sources.staging import Staging
from .settings import ReportingDates, Settings, read_settings, reporting_dates


if TYPE_CHECKING:
    from .keys import Dimensions

# Student tables that a load joins by student key many times, and the columns it needs for that (all when none are named).
STUDENT_TABLES = {"k12_person_race": ["school_year", "race_type"], "person_status": [], "special_education": [], "idea_disability": []}
SPELL_COLUMNS = ["record_id", "school_year", "enrollment_entry_date", "enrollment_exit_date", "hispanic_latino_ethnicity", "sex"]
ROWS_PER_PARTITION = 200_000


def as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


class LoadContext:
    """Staged inputs plus the run parameters shared by one load.

    ``as_of`` stands in for every open end date: a load never reads the clock,
    so rerunning it with the same inputs gives the same rows.
    """

    def __init__(self, staging: Staging, as_of=dt.date(2025, 6, 30)):
        self.staging = staging
        self.spark: SparkSession = staging.spark
        self.as_of = as_date(as_of)
        self.dimensions: Dimensions | None = None
        self._kept: list[DataFrame] = []
        self._spells: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, staging_dir: str, as_of=dt.date(2025, 6, 30)) -> "LoadContext":
        return cls(Staging(spark, staging_dir), as_of)

    def table(self, name: str) -> DataFrame:
        return self.staging.table(name)

    @cached_property
    def partitions(self) -> int:
        """How many partitions kept rows have: the session's number, more where there are many enrollments."""
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.table("k12_enrollment").count() // ROWS_PER_PARTITION)

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep rows on the executors' disks, partitioned as they are, until :meth:`students_kept` ends."""
        self._kept.append(df.persist(StorageLevel.DISK_ONLY))
        return df

    def keep_by_student(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Shuffle rows by student key once and keep them: joins and groups by that key need no further shuffle."""
        rows = with_student_key(df)
        return self.keep((rows.select(*KEY, *columns) if columns else rows).repartition(self.partitions, *KEY))

    @contextmanager
    def students_kept(self) -> Iterator[None]:
        """Meanwhile read the staged student tables from kept copies, each made when it is first read."""
        staged = self.staging
        self._spells = self.keep_by_student(self.table("k12_enrollment"), SPELL_COLUMNS)
        self.staging = staged.replaced({t: self.keep_by_student(self.table(t), c) for t, c in STUDENT_TABLES.items()})
        try:
            yield
        finally:
            self.staging, self._spells = staged, None
            while self._kept:
                self._kept.pop().unpersist()

    @cached_property
    def settings(self) -> Settings:
        return read_settings(self.table("toggle_responses"))

    def dates(self, school_year: int) -> ReportingDates:
        return reporting_dates(self.settings, school_year)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The crosswalk after rollover to every staged enrollment year."""
        return crosswalk_rollover(self.table("code_crosswalk"), self.table("k12_enrollment"))

    @cached_property
    def extract_crosswalk(self) -> DataFrame:
        """Both crosswalk tables as one, rolled over, for the codes of the further extracts."""
        return self.crosswalk.unionByName(crosswalk_rollover(self.table("code_crosswalk_extension"), self.table("k12_enrollment")))

    def reporting_race(self, school_year: int) -> DataFrame | None:
        """A stored per-key reporting race for the year, when a load has written one."""
        return self.__dict__.get("_race", {}).get(int(school_year))

    def use_reporting_race(self, school_year: int, race: DataFrame) -> None:
        """Reuse a written per-key reporting race for every fact of the year."""
        self.__dict__.setdefault("_race", {})[int(school_year)] = race

    @property
    def spells(self) -> DataFrame:
        """The enrollments of all years with their student key, for joins by it: at least SPELL_COLUMNS of them."""
        return with_student_key(self.table("k12_enrollment")) if self._spells is None else self._spells

    def enrollments(self, school_year: int) -> DataFrame:
        """The staged enrollments of a year; in a load with what it has added to them."""
        stored = self.__dict__.get("_enrollments", {}).get(int(school_year))
        return self.table("k12_enrollment").where(F.col("school_year") == F.lit(school_year)) if stored is None else stored

    def use_enrollments(self, school_year: int, rows: DataFrame) -> None:
        """Reuse the year's enrollments, with their persons' versions, for every fact of the year."""
        self.__dict__.setdefault("_enrollments", {})[int(school_year)] = rows

    def use_dimensions(self, dimensions: "Dimensions") -> None:
        """Key all facts built from now on to these written dimensions."""
        self.dimensions = dimensions

    def use_crosswalk(self, rolled: DataFrame) -> None:
        """Use an already rolled-over (for instance written and re-read) crosswalk."""
        self.__dict__["crosswalk"] = rolled
