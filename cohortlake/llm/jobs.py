"""Corpus jobs: each takes (spark, folder) and applies one operator to the whole of its table.

The folder holds Parquet tables: documents (doc_id, text, lang, source, n_chars),
benchmark (item_id, text) and labels (doc_id, quality, toxic). Texts are always
read whole; a null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import add_tokens
from .centroids import centroid_digest, cluster_vectors
from .decontaminate import find_passages
from .fill_in_middle import rearrange_middles, restored
from .licences import scan_licences
from .mixing import mix_sources
from .near_dedup import near_duplicates
from .passages import shared_passages
from .quality import score_quality, train_quality
from .repeated_text import cut_repeats
from .store import written
from .toxicity import score_toxicity, train_toxicity
from .training import is_held_out

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def contaminated() -> Column:
    """A document is contaminated when a twentieth of its words or more are a benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and whether it is the one to keep."""
    return near_duplicates(_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter's labels."""
    docs = _texts(spark, folder)
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _scores(score_toxicity(docs, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out quarter's labels."""
    docs = _texts(spark, folder)
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _scores(score_quality(docs, model), GOOD_FROM)


def _scores(scored: DataFrame, least: float) -> DataFrame:
    key = F.col("row.doc_id")
    return scored.select(key.alias("doc_id"), is_held_out(key).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark wording, and of which items."""
    found = find_passages(_texts(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), contaminated().alias("contaminated"))


def shared_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one, small edits allowed."""
    return shared_passages(_texts(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "copy"], "copy")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licences(_texts(spark, folder))
    joined = [F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("row.doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    found = cut_repeats(_texts(spark, folder), length=200)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to; without a path, the tokenizer is word_bpe_49k.json in TOKENIZER_DIR."""
    found = add_tokens(_texts(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster and the whole are."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = written(found)
    digests = spark.createDataFrame([(k, centroid_digest(c)) for k, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = each.agg(F.sum("cluster_inertia").alias("inertia"))
    clusters = each.join(digests, "cluster").join(F.broadcast(total))  # one row per centroid
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, and digests to check that nothing is lost."""
    found = rearrange_middles(_texts(spark, folder))
    digests = [F.sha2(c, 256).alias(n) for n, c in (("output_sha256", F.col("output")), ("restored_sha256", restored(F.col("output"), F.col("form"))))]
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
