"""Cutting lineage safely: intermediate results go to storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpointed(df: DataFrame) -> DataFrame:
    """df, computed once and kept in the session's checkpoint folder.

    The folder is the one named in spark.checkpoint.dir. Only a session that
    names none (a local one) gets a temporary folder.
    """
    spark = df.sparkSession
    _ensure_folder(spark)
    return df.checkpoint()


def _ensure_folder(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total bytes of a text column, for sizing partitions to the input."""
    return df.selectExpr(f"coalesce(sum(octet_length(`{column}`)), 0)").first()[0]


def written(df: DataFrame) -> DataFrame:
    """df, written as Parquet to a new folder beside the session's checkpoints and read back."""
    spark = df.sparkSession
    _ensure_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
