"""Reference lookups as joins.

Per-row lookup functions (identifier system, role, state name, program type,
...) become one left join each against a reference table reduced to one row
per key, so a miss is a null and no row is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import norm


def reference_lookup(df: DataFrame, ref: DataFrame, keys: dict[str, str], value: str, target: str,
                     case_insensitive: bool = True) -> DataFrame:
    """Attach ``ref[value]`` as ``target`` where ``df[k] = ref[keys[k]]`` for every key pair.

    The reference side keeps the lowest value per key, so duplicates in it
    cannot fan out the rows; keys compare upper-cased without trailing blanks
    unless ``case_insensitive`` is false. No match gives null.
    """
    conv = norm if case_insensitive else (lambda c: F.col(c) if isinstance(c, str) else c)
    r = ref.select(*[conv(rk).alias(f"_rk{i}") for i, rk in enumerate(keys.values())], F.col(value).alias("_rv"))
    r = r.groupBy(*[f"_rk{i}" for i in range(len(keys))]).agg(F.min("_rv").alias(target + "__v"))
    cond = None
    for i, lk in enumerate(keys):
        c = conv(lk) == F.col(f"_rk{i}")
        cond = c if cond is None else cond & c
    out = df.join(r, cond, "left")
    return out.drop(*[f"_rk{i}" for i in range(len(keys))]).withColumnRenamed(target + "__v", target)


def decode(column: str | Column, pairs: dict[str, str], default: str | None = None) -> Column:
    """Standard code to description (or federal code) from a small literal table, as a map lookup."""
    c = F.col(column) if isinstance(column, str) else column
    m = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    v = F.try_element_at(m, c)
    return v if default is None else F.coalesce(v, F.lit(default))
