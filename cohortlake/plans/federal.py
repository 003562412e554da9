"""Reports that federal law asks of every state, built from the count facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import YES, norm
from .context import LoadContext
from .facts import discipline_fact, staff_count_fact
from .outcomes import report_levels
from .student_counts import child_count, membership_count

CHILD_COUNT_FILE = "002"
CATEGORIES = ["disability_code", "race_code", "sex_code", "age", "environment_code", "english_learner"]
CATEGORY_SETS = {
    "CSA": ["disability_code", "race_code", "sex_code"],
    "CSB": ["disability_code", "age", "environment_code"],
    "CSC": ["disability_code", "english_learner"],
    "TOT": [],
}


def federal_child_count_report(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """Distinct students of the special-education child count, by category set, at state, district and school level.

    Every child is dealt to each level and set it counts in; categories outside
    a set are null there. Repeated enrollments collapse first.
    """
    sid = "student_identifier_state"
    children = child_count(ctx, school_year).where(F.col(sid).isNotNull()).select(
        sid, "lea_identifier_sea_accountability", "school_identifier_sea", *CATEGORIES).distinct()
    types = {f.name: f.dataType for f in children.schema}
    sets = F.array(*[F.struct(F.lit(code).alias("category_set_code"),
                              *[(F.col(c) if c in own else F.lit(None).cast(types[c])).alias(c) for c in CATEGORIES])
                     for code, own in CATEGORY_SETS.items()])
    levels = report_levels("lea_identifier_sea_accountability", "school_identifier_sea")
    dealt = children.select(sid, F.explode(levels).alias("l"), sets.alias("sets")).select(sid, "l.*", F.explode("sets").alias("s"))
    group = ["report_level", "organization_identifier_sea", "category_set_code", *CATEGORIES]
    counts = dealt.select(sid, "report_level", "organization_identifier_sea", "s.*").groupBy(*group).agg(
        F.countDistinct(sid).alias("student_count"))
    return counts.select(F.lit(CHILD_COUNT_FILE).alias("report_code"), F.lit(school_year).cast("smallint").alias("school_year"), *group, "student_count")


def discipline_risk_ratios(ctx: LoadContext, school_year: int = 2023, least: int = 10) -> DataFrame:
    """How much likelier children with disabilities of one race are to be disciplined than the others of their district.

    A district whose other children are fewer than ``least``, or of whom none was
    disciplined, is held against the whole state's. A child can be reported under
    several races; the others of a race are all children but those reported under
    it alone, which takes sums over (district, race) and no pairs.
    """
    sid, lea = "student_identifier_state", "lea_identifier_sea_accountability"
    punished = discipline_fact(ctx, school_year).select(sid).distinct().withColumn("punished", F.lit(True))
    children = (child_count(ctx, school_year).where(F.col(sid).isNotNull()).select(sid, lea, "race_code").distinct()
                .join(punished, sid, "left").withColumn("punished", F.coalesce("punished", F.lit(False))))

    def others(scope: list[str], prefix: str) -> tuple[DataFrame, DataFrame]:
        """Totals of a scope, and by race those reported under that race alone."""
        each = children.groupBy(sid, *scope).agg(F.collect_set("race_code").alias("races"), F.max("punished").alias("punished"))
        def sums(kind: str) -> list:
            return [F.count(F.lit(1)).alias(f"{prefix}{kind}"), F.count_if("punished").alias(f"{prefix}{kind}_punished")]
        single = each.where(F.size("races") == 1).groupBy(*scope, F.col("races")[0].alias("race_code")).agg(*sums("only"))
        return each.groupBy(*scope).agg(*sums("all")), single

    groups = children.where(F.col(lea).isNotNull()).groupBy(lea, "race_code").agg(
        F.countDistinct(sid).alias("children"), F.countDistinct(F.when(F.col("punished"), F.col(sid))).alias("disciplined"))
    district, district_only = others([lea], "d_")
    state, state_only = others([], "s_")
    joined = (groups.join(district, lea).join(district_only, [lea, "race_code"], "left")
              .join(F.broadcast(state)).join(state_only, "race_code", "left"))  # the state is one row

    def left(prefix: str, what: str = "") -> Column:
        return F.col(f"{prefix}all{what}") - F.coalesce(F.col(f"{prefix}only{what}"), F.lit(0))

    few = (left("d_") < least) | (left("d_", "_punished") == 0)
    risk = F.col("disciplined") / F.col("children")
    total = F.when(few, left("s_")).otherwise(left("d_"))
    comparison = F.when(total > 0, F.when(few, left("s_", "_punished")).otherwise(left("d_", "_punished")) / total)
    out = joined.select(lea, "race_code", "children", "disciplined", risk.alias("risk"), few.alias("state_comparison"),
                        comparison.alias("comparison_risk"))
    ratio = F.when((F.col("children") >= least) & (F.col("comparison_risk") > 0), F.col("risk") / F.col("comparison_risk"))
    return out.withColumn("risk_ratio", ratio)


def teacher_equity_report(ctx: LoadContext, school_year: int = 2023) -> DataFrame:
    """Teacher FTE, and that of inexperienced and out-of-field teachers, in schools of high, middle and low poverty.

    Schools are ranked by their share of economically disadvantaged students; the
    ranking sorts one row per school.
    """
    school, sid = "school_identifier_sea", "student_identifier_state"
    students = (membership_count(ctx, school_year).where(F.col(school).isNotNull() & F.col(sid).isNotNull())
                .groupBy(school, sid).agg(F.max(F.col("economic_disadvantage") == YES).alias("poor")))
    schools = students.groupBy(school).agg((F.count_if("poor") / F.count(F.lit(1))).alias("share"))
    ranked = schools.select(school, F.row_number().over(Window.orderBy(F.col("share").desc(), school)).alias("rank"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    code = (F.when(4 * F.col("rank") <= F.col("n"), "HighQuartile")
            .when(4 * (F.col("rank") - 1) >= 3 * F.col("n"), "LowQuartile").otherwise("MiddleQuartiles"))
    flags = {"inexperienced_fte": ("ed_facts_teacher_inexperienced_status", "TCHINEXP"),
             "out_of_field_fte": ("ed_facts_teacher_out_of_field_status", "TCHWOFLD")}
    staff = staff_count_fact(ctx, school_year, keep=[c for c, _ in flags.values()])
    teachers = staff.where(F.col("classification_code") == "Teachers").join(ranked.select(school, code.alias("poverty_code")), school)
    counted = teachers.select(F.explode(report_levels("lea_identifier_sea")).alias("l"), "poverty_code",
                              F.coalesce("fte", F.lit(0)).alias("fte"), *[c for c, _ in flags.values()])

    def fte(condition=None):
        value = F.col("fte") if condition is None else F.when(condition, F.col("fte")).otherwise(0)
        return F.sum(value).cast("decimal(15,4)")

    return counted.groupBy("l.report_level", "l.organization_identifier_sea", "poverty_code").agg(
        fte().alias("teacher_fte"), *[fte(norm(c) == v).alias(n) for n, (c, v) in flags.items()])
