"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["code_crosswalk", "toggle_responses", "k12_organization", "k12_enrollment", "k12_person_race",
          "person_status", "special_education", "idea_disability", "discipline", "staff_assignment", "ps_enrollment",
          "ps_academic_award"]


def duck(staging_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{staging_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm_value(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, [tuple(norm_value(r[i]) for i in idx) for r in rows]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nreference-only {sum((cb - ca).values())}: {only_b}"
