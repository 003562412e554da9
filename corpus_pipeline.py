"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where docs has the columns of the
documents table and folder holds the labels and benchmark tables, and works on
all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.decontaminate import find_passages
from cohortlake.llm.jobs import TOXIC_FROM, contaminated
from cohortlake.llm.mixing import mix_sources
from cohortlake.llm.near_dedup import without_near_duplicates
from cohortlake.llm.repeated_text import cut_repeats
from cohortlake.llm.store import written
from cohortlake.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 200-byte strings that occur more than once; characters cut in half go too. Other documents stay as they are."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = cut_repeats(docs.select(others.alias("doc"), F.col("text").isNull().alias("no_text"), "text"))
    text, lost, escape = F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\x01")
    # Replacement characters of the text itself are escaped while broken bytes become such characters and go.
    whole = F.replace(F.replace(text, escape, F.lit("\x01a")), lost, F.lit("\x01b"))
    whole = F.replace(F.make_valid_utf8(whole), lost, F.lit(""))
    whole = F.replace(F.replace(whole, F.lit("\x01b"), lost), F.lit("\x01a"), escape)
    is_cut = F.col("n_removed") > 0
    new = {"text": F.when(~F.col("row.no_text"), F.when(is_cut, whole).otherwise(text))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(is_cut, F.length(new["text"]).cast("long")).otherwise(F.col("row.doc.n_chars"))
    return found.select(*[(new[c] if c in new else F.col(f"row.doc.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words from the benchmark."""
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~contaminated()).select("row.*", "text").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle; `copy` numbers the copies, in place of any such column."""
    return mix_sources(docs).select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
