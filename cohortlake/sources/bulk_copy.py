"""Copying staged tables to a target store, with a manifest and reconciliation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXTS = ["nan", "None"]
MANIFEST_SCHEMA = "table_name string, source_rows bigint, copied_rows bigint, status string, error string"


def snake_case(name: str) -> str:
    """Table name in snake case: 'K12PersonRace' -> 'k12_person_race'."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    s = re.sub(r"(?<=[A-Z])(?=[A-Z][a-z])", "_", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def null_texts(df: DataFrame) -> DataFrame:
    """String values that spell a missing value ('nan', 'None') become null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name).isin(NULL_TEXTS), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def bulk_table_copy(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Copy each table whole to ``target_root/<snake_case name>``; one manifest row per table.

    Empty tables are SKIPPED, failures are ERROR with 0 copied rows, the rest
    SUCCESS. Rows are counted while the copy streams through, so the source is
    read once; ``reconcile_counts`` re-reads the targets to verify them.
    """
    rows = []
    for name, df in tables.items():
        target = snake_case(name)
        path = f"{target_root.rstrip('/')}/{target}"
        try:
            if df.isEmpty():
                rows.append((target, 0, 0, "SKIPPED", None))
                continue
            obs = Observation()
            null_texts(df).observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
            n = int(obs.get["n"])
            rows.append((target, n, n, "SUCCESS", None))
        except Exception as exc:
            rows.append((target, None, 0, "ERROR", str(exc)))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def reconcile_counts(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Source and target row counts per copied table, PASS when equal else FAIL."""
    parts = []
    for name, df in tables.items():
        target = snake_case(name)
        path = f"{target_root.rstrip('/')}/{target}"
        src = df.agg(F.count(F.lit(1)).alias("source_count"))
        try:
            tgt = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("target_count"))
        except Exception:
            tgt = spark.range(1).select(F.lit(0).cast("bigint").alias("target_count"))
        both = src.select(F.lit(name).alias("table_name"), "source_count").join(
            tgt.select(F.lit(name).alias("table_name"), "target_count"), "table_name")
        parts.append(both)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("source_count") == F.col("target_count"), "PASS").otherwise("FAIL"))
