"""Code, key and flag expressions.

Source systems send codes in mixed case with trailing blanks, and send a
missing identifier either as NULL or as ''. These helpers give every job the
same comparison rules, as plain Spark expressions that stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "MISSING"
YES, NO = "Yes", "No"
HISPANIC = "HispanicorLatinoEthnicity"
TWO_OR_MORE = "TwoOrMoreRaces"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Comparison form of a code or name: upper-cased, trailing blanks removed.

    Leading blanks are kept, so ' 05' and '05' stay different codes.
    """
    return F.upper(F.rtrim(col(c)))


def blank(c) -> Column:
    """NULL and '' compare equal: map NULL to ''."""
    return F.coalesce(col(c), F.lit(""))


def name_key(c) -> Column:
    """Comparison form of a person name: normalized, NULL equal to ''."""
    return F.coalesce(norm(c), F.lit(""))


def flag_text(c) -> Column:
    """true/false/unknown as 'Yes'/'No'/'MISSING'."""
    c = col(c)
    return F.when(c, F.lit(YES)).when(~c, F.lit(NO)).otherwise(F.lit(MISSING))


def flag_from_text(c) -> Column:
    """'Yes'/'No'/'MISSING' back to 1/0/-1."""
    c = col(c)
    return F.when(c == YES, F.lit(1)).when(c == NO, F.lit(0)).otherwise(F.lit(-1))


def missing_if_null(c) -> Column:
    return F.coalesce(col(c), F.lit(MISSING))


def student_key_columns(prefix: str = "") -> list[Column]:
    """The student key with the sentinel rule applied: id, LEA or '', school or ''."""
    return [
        F.col("student_identifier_state").alias(f"{prefix}k_sid"),
        blank("lea_identifier_sea_accountability").alias(f"{prefix}k_lea"),
        blank("school_identifier_sea").alias(f"{prefix}k_sch"),
    ]


KEY = ["k_sid", "k_lea", "k_sch"]


def with_student_key(df, prefix: str = ""):
    """Add the normalized student key columns k_sid, k_lea, k_sch (optionally prefixed), unless ``df`` has them."""
    if {prefix + k for k in KEY} <= set(df.columns):
        return df
    return df.select("*", *student_key_columns(prefix))


def key_match(prefix: str = "r_") -> Column:
    """Equality of the left key columns with the prefixed right key columns."""
    cond = None
    for k in KEY:
        c = F.col(k) == F.col(prefix + k)
        cond = c if cond is None else cond & c
    return cond
