"""Writing warehouse tables: fact slices, collection partitions, upserts, audit.

Plain Parquet has no MERGE, so every load builds the rows it wants with joins
and writes them to the one location it replaces. Slices are directories
(``school_year=Y/fact_type=T``), so replacing one never touches the others,
and an empty reload leaves that slice empty.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
SNAPSHOTS = "number long, name string"
AUDIT_SCHEMA = ("step string, target string, status string, row_count bigint, error string, "
                "finished_at timestamp_ntz")


def _slice_path(root: str, partition: dict) -> str:
    """The folder Spark keeps a partition in: special characters are escaped, null and '' have a name of their own."""
    def escaped(v) -> str:
        return re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(v)) if v not in (None, "") else NO_VALUE
    return root.rstrip("/") + "/" + "/".join(f"{k}={escaped(v)}" for k, v in partition.items())


def replace_slice(df: DataFrame, root: str, partition: dict) -> int:
    """Replace exactly one partition directory by ``df``, once all of it is written.

    Returns the number of rows, counted while writing. Spark writes the new files
    apart and exchanges the partition when the job commits, so a load that fails
    leaves the old rows. No rows leave the partition empty.
    """
    obs = Observation()
    body = df.drop(*[c for c in partition if c in df.columns])
    rows = body.observe(obs, F.count(F.lit(1)).alias("rows")).withColumns({k: F.lit(v) for k, v in partition.items()})
    _replace_partitions(rows, root, list(partition))
    n = int(obs.get.get("rows", 0) or 0)
    if not n:
        _clear_partition(body, root, partition)
    return n


def _replace_partitions(df: DataFrame, root: str, columns: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(root)


def _clear_partition(body: DataFrame, root: str, partition: dict) -> None:
    empty = body.sparkSession.createDataFrame([], body.schema)
    empty.write.mode("overwrite").parquet(_slice_path(root, partition))


def append_audit(spark: SparkSession, audit_path: str, step: str, target: str, status: str,
                 rows: int | None, error: str | None = None) -> None:
    """Append one status row to the load audit table."""
    row = [(step, target, status, rows, error, dt.datetime.now().replace(microsecond=0))]
    spark.createDataFrame(row, AUDIT_SCHEMA).write.mode("append").parquet(audit_path)


def load_fact_slice(df: DataFrame, fact_root: str, school_year: int, fact_type: str,
                    audit_path: str | None = None, step: str | None = None) -> int:
    """Replace the (school_year, fact_type) slice of a fact table and record the outcome.

    A failure is recorded and re-raised; the slice is only replaced by a
    completed write.
    """
    spark = df.sparkSession
    step = step or fact_type
    try:
        n = replace_slice(df, fact_root, {"school_year": school_year, "fact_type": fact_type})
    except Exception as exc:
        if audit_path:
            append_audit(spark, audit_path, step, fact_root, "FAILED", None, str(exc))
        raise
    if audit_path:
        append_audit(spark, audit_path, step, fact_root, "SUCCESS", n)
    return n


def replace_collections(df: DataFrame, root: str, column: str = "data_collection_name",
                        loaded: list[str] | None = None) -> None:
    """Replace the partitions of the data collections in ``df``; others stay.

    ``loaded`` names all collections that were loaded: one of them without rows
    in ``df`` is emptied. Old rows stay until the new ones are written.
    """
    loaded = sorted(set(loaded or []))
    obs = Observation()
    counts = [F.count_if(F.col(column) == F.lit(c)).alias(f"n{i}") for i, c in enumerate(loaded)]
    _replace_partitions(df.observe(obs, *counts) if loaded else df, root, [column])
    for i, name in enumerate(loaded):
        if not obs.get.get(f"n{i}"):
            _clear_partition(df.drop(column), root, {column: name})


def upsert_by_key(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Type 1 upsert: source rows replace every target row with the same key.

    Keys compare exactly; a NULL key never matches, so such rows are kept from
    either side. Repeated source keys all stay.
    """
    kept = target.join(source.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_if_absent(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Add source rows whose key the target lacks (NULLs equal), so reruns change nothing."""
    cond = [target[k].eqNullSafe(source[k]) for k in key]
    return target.unionByName(source.join(target, cond, "left_anti").select(*target.columns))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot of a whole table and make it the current one; returns it.

    The snapshot gets a folder of its own. Only when it is complete does one more
    row in the table's log name it, so a load that fails at any point leaves the
    snapshot before it, and ``df`` may read the table it replaces. Older snapshots
    stay until someone removes them.
    """
    spark, name = df.sparkSession, f"snapshot-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{name}")
    current = _current(spark, path)
    row = spark.createDataFrame([(current[0] + 1 if current else 1, name)], SNAPSHOTS)
    row.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/{name}")


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current snapshot of a table, or None before the first."""
    current = _current(spark, path)
    return spark.read.parquet(f"{path}/{current[1]}") if current else None


def _current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(SNAPSHOTS).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = log.agg(F.max(F.struct("number", "name")).alias("last")).first()["last"]
    return tuple(last) if last else None
