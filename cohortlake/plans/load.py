"""Load one school year into the warehouse, end to end, with audit and restart.

Steps run in dependency order: crosswalk rollover, seeded dimensions,
versioned directory dimensions, people, the student count facts, the other
facts, bridges and summaries. Every step writes its table and records its
outcome in the load audit; later steps read earlier outputs back from storage,
so each step's lineage starts at written tables and a lost executor only
recomputes that step. A rerun with ``restart=True`` skips the steps the audit
already shows as successful for the same school year.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.junk import UNKNOWN_KEY
from ..operators.versions import assign_surrogate_keys, close_versions, fallback_key, identity_versions, scd2_merge, with_versions
from ..sources.sinks import append_audit, load_fact_slice, publish, published, replace_collections
from . import directory, extracts, facts, organizations, people, reports, student_counts
from .context import LoadContext
from .keys import CODE_DIMENSIONS, Dimensions, code_dimension_rows, orphan_keys, person_identity, person_key
from .students import reporting_race_by_key

COUNT_FACTS = ["child_count", "membership_count", "special_ed_exit", "el_october_count", "el_school_year_count",
               "homeless_count", "graduates_completers", "graduation_cohort", "dropout_count",
               "chronic_absence_count", "hs_grad_ps_enrollment", "immigrant_count", "migrant_count"]

KEYED_FACTS = ["fact_k12_student_counts", "fact_k12_student_enrollments", "fact_special_education",
               "fact_k12_student_disciplines", "fact_k12_program_participations"]
NO_COLLECTION = "UNSPECIFIED"


class YearLoad:
    def __init__(self, ctx: LoadContext, warehouse_dir: str, school_year: int, restart: bool = True):
        self.ctx, self.spark = ctx, ctx.spark
        self.root = warehouse_dir.rstrip("/")
        self.year = int(school_year)
        self.audit = f"{self.root}/load_audit"
        self.done = self._done_steps() if restart else set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _done_steps(self) -> set[str]:
        try:
            a = self.spark.read.parquet(self.audit)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return set()
            raise
        rows = a.where((F.col("status") == "SUCCESS") & F.col("step").endswith(f"@{self.year}")).select("step")
        return {r.step for r in rows.distinct().collect()}

    def table(self, name: str) -> DataFrame | None:
        """The current snapshot of a whole table, None before its first load."""
        return published(self.spark, self.path(name))

    def step(self, name: str, run: Callable[[], int | None]) -> None:
        key = f"{name}@{self.year}"
        if key in self.done:
            return
        try:
            n = run()
        except Exception as exc:
            append_audit(self.spark, self.audit, key, self.path(name), "FAILED", None, str(exc))
            raise
        append_audit(self.spark, self.audit, key, self.path(name), "SUCCESS", n)

    def whole(self, name: str, build: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Load a whole table from its current snapshot as a step of its own, and return the new one."""
        self.step(name, lambda: publish(build(self.table(name)), self.path(name)).count())
        return self.table(name)

    def slice(self, name: str, table: str, build: Callable[[], DataFrame], fact_type: str) -> None:
        """Replace the year's slice of a fact table."""
        self.step(name, lambda: load_fact_slice(build(), self.path(table), self.year, fact_type))

    def collections(self, name: str, build: Callable[[], DataFrame], staged: str) -> None:
        """Replace the partitions of all staged collections, and of the rows that name none."""
        column = "data_collection_name"

        def load() -> int:
            source, rows = self.ctx.table(staged), build()
            if column not in rows.columns:
                rows = rows.join(source.select("record_id", column), "record_id", "left")
            names = [r[0] for r in source.select(column).distinct().collect() if r[0]]
            rows = rows.withColumn(column, F.coalesce(F.nullif(column, F.lit("")), F.lit(NO_COLLECTION)))
            replace_collections(rows, self.path(name), loaded=[*names, NO_COLLECTION])
            return self.spark.read.parquet(self.path(name)).count()

        self.step(name, load)


def warehouse_year_load(ctx: LoadContext, warehouse_dir: str, school_year: int, restart: bool = True) -> DataFrame:
    """Run the whole load for one school year and return its audit rows.

    Facts carry the surrogate keys of their dimensions, -1 where there is no
    member; the last step checks that no key is an orphan.
    """
    L = YearLoad(ctx, warehouse_dir, school_year, restart)
    with ctx.students_kept():
        _run_steps(L)
    return ctx.spark.read.parquet(L.audit).where(F.col("step").endswith(f"@{L.year}"))


def _run_steps(L: YearLoad) -> None:
    ctx, spark = L.ctx, L.spark
    ctx.use_crosswalk(L.whole("code_crosswalk", lambda old: ctx.crosswalk))

    def code_dimensions() -> int:
        """All code dimensions at once: each is a few small jobs, which wait for each other otherwise."""
        def load(name: str) -> int:
            return publish(code_dimension_rows(ctx.crosswalk, name, L.table(name)), L.path(name)).count()
        with ThreadPoolExecutor(8) as pool:
            return sum(pool.map(load, CODE_DIMENSIONS))

    L.step("code_dimensions", code_dimensions)
    codes = {name: L.table(name) for name in CODE_DIMENSIONS}

    def versioned(build, key, sk):
        def merged(old: DataFrame | None) -> DataFrame:
            fresh = build(ctx)
            if old is None:
                keyed = assign_surrogate_keys(fresh, None, sk, [key, "record_start_date"])
            else:
                known = old.where(F.col(sk) != F.lit(UNKNOWN_KEY))
                keyed = close_versions(scd2_merge(known, fresh, [key], surrogate=sk), [key])
            return keyed.unionByName(unknown_member(keyed, sk, key))
        return merged

    leas = L.whole("dim_leas", versioned(organizations.dim_leas, "lea_identifier_sea", "k12_lea_id"))
    schools = L.whole("dim_k12_schools", versioned(organizations.dim_k12_schools, "school_identifier_sea", "k12_school_id"))

    def persons(versions, sk, id_col, birth, others=()):
        def merged(old: DataFrame | None) -> DataFrame:
            known = people.merge_people(old, ctx.keep(versions(ctx)), sk, id_col, birth, others)
            return known.unionByName(unknown_member(known, sk, id_col))
        return merged

    students = L.whole("dim_people_students", persons(people.student_versions, "k12_student_id", "student_identifier_state", "birthdate"))
    staff = L.whole("dim_people_staff", persons(people.staff_versions, "k12_staff_id", "staff_member_identifier_state", "birth_date", ("position_title",)))
    L.whole("dim_people", lambda old: people.dim_people_unified(ctx))
    race = L.whole(f"student_reporting_race_{L.year}", lambda old: reporting_race_by_key(
        ctx.spells, ctx.table("k12_person_race"), ctx.crosswalk, L.year))
    ctx.use_reporting_race(L.year, ctx.keep_by_student(race))
    ctx.use_dimensions(Dimensions(schools, leas, codes))
    # Persons are looked up once a year: every count chooses among the versions that its enrollments carry.
    versions = ctx.keep(identity_versions(students, person_identity(), "k12_student_id", ctx.partitions))
    enrolled = ctx.enrollments(L.year).select(*student_counts.COUNTED_COLUMNS, "first_name", "middle_name")
    enrolled = with_versions(enrolled, versions, person_identity()).withColumnRenamed("_versions", "person_versions")
    ctx.use_enrollments(L.year, ctx.keep_by_student(enrolled.drop("first_name", "middle_name")))

    for name in COUNT_FACTS:
        L.slice(f"fact_{name}", "fact_k12_student_counts", lambda n=name: getattr(student_counts, n)(ctx, L.year),
                student_counts.FACT_TYPES[name])

    def enrollments() -> DataFrame:
        identity = ["student_identifier_state", *student_counts.IDENTITY]
        rows = facts.k12_enrollment_fact(ctx, schools, leas, keep=[*identity, "data_collection_name"])
        key = fallback_key(F.col("entry_date"), F.col("entry_date"), F.col("exit_date"), ctx.as_of)
        return with_versions(rows, versions, person_identity()).withColumn("k12_student_id", key).drop("_versions", *identity)

    L.collections("fact_k12_student_enrollments", enrollments, "k12_enrollment")
    keyed = spark.read.parquet(L.path("fact_k12_student_enrollments")).select(
        F.col("record_id").alias("enrollment_record_id"), "k12_student_id", "k12_school_id")

    def with_enrollment_keys(fact: DataFrame) -> DataFrame:
        """The person and school of the enrollment that a fact row belongs to."""
        unknown = {k: F.coalesce(k, F.lit(UNKNOWN_KEY).cast("long")) for k in ("k12_student_id", "k12_school_id")}
        return fact.join(keyed, "enrollment_record_id", "left").withColumns(unknown)

    L.collections("fact_special_education", lambda: with_enrollment_keys(facts.special_education_fact(ctx, keep=["data_collection_name"])), "special_education")
    L.collections("fact_ps_student_enrollments", lambda: facts.ps_enrollment_fact(ctx, keep=["data_collection_name"]), "ps_enrollment")
    L.collections("fact_ps_student_academic_awards", lambda: facts.ps_award_fact(ctx), "ps_academic_award")
    L.slice("fact_k12_student_disciplines", "fact_k12_student_disciplines", lambda: with_enrollment_keys(facts.discipline_fact(ctx, L.year)), "discipline")
    L.slice("fact_organization_counts", "fact_organization_counts", lambda: directory.organization_count_fact(ctx, L.year), "directory")
    L.whole("fact_k12_program_participations", lambda old: with_enrollment_keys(facts.program_participation_fact(ctx)))

    def staff_counts() -> DataFrame:
        identity = ["first_name", "middle_name", "last_or_surname", "birth_date", "assignment_start_date", "assignment_end_date"]
        rows = facts.staff_count_fact(ctx, L.year, keep=identity)
        at = F.lit(ctx.dates(L.year).child_count_date)
        return person_key(rows, staff, at, F.col("assignment_start_date"), F.col("assignment_end_date"), ctx.as_of,
                          "k12_staff_id", "staff_member_identifier_state", "birth_date").drop(*identity)

    L.slice("fact_k12_staff_counts", "fact_k12_staff_counts", staff_counts, "staffcount")
    L.whole("bridge_k12_student_enrollment_races", lambda old: facts.race_bridge(ctx))
    L.slice("bridge_k12_student_enrollment_disabilities", "bridge_k12_student_enrollment_disabilities",
            lambda: facts.disability_bridge(ctx, L.year), "childcount")
    L.whole("bridge_grades_offered", lambda old: directory.grades_offered_bridge(ctx, old))
    L.whole("dim_addresses", lambda old: extracts.address_dimension(ctx, old))
    L.slice("bridge_k12_student_addresses", "bridge_k12_student_addresses", lambda: extracts.address_bridge(ctx, L.year), "childcount")
    for name, fact_type in (("title_i_count", "titleI"), ("neglected_delinquent_count", "nord")):
        L.slice(f"fact_{name}", "fact_k12_program_counts", lambda n=name: getattr(extracts, n)(ctx, L.year), fact_type)
    L.whole("enrollment_summary_by_school", lambda old: reports.enrollment_summary_by_school(ctx))
    L.whole("demographics_summary", lambda old: reports.demographics_summary(ctx))

    def no_orphans() -> int:
        by_key = {"k12_student_id": students, "k12_school_id": schools, "k12_lea_id": leas,
                  **{CODE_DIMENSIONS[n][0]: d for n, d in codes.items()}}
        checks = []
        for table in KEYED_FACTS:
            fact = published(spark, L.path(table)) or spark.read.option("mergeSchema", True).parquet(L.path(table))
            own = {k: d for k, d in by_key.items() if k in fact.columns}
            checks.append(orphan_keys(fact, own).select(F.lit(table).alias("table_name"), "*"))
        found = publish(reduce(DataFrame.unionByName, checks), L.path("key_check"))
        orphans = found.agg(F.sum("orphan_rows")).first()[0]
        if orphans:
            raise ValueError(f"{orphans} fact keys have no dimension row; see {L.path('key_check')}")
        return found.count()

    L.step("key_check", no_orphans)


def unknown_member(df: DataFrame, sk: str, key: str) -> DataFrame:
    """The -1 member of a dimension: key -1, natural key '-1', text MISSING, other values null."""
    cols = []
    for f in df.schema.fields:
        if f.name == sk:
            cols.append(F.lit(UNKNOWN_KEY).cast(f.dataType).alias(f.name))
        elif f.name == key:
            cols.append(F.lit("-1").alias(f.name))
        elif f.dataType.simpleString() == "string":
            cols.append(F.lit("MISSING").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.sparkSession.range(1).select(*cols)
