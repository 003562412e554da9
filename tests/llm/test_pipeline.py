"""The corpus pipeline, stage by stage, on small rows with one planted case for every stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from cohortlake.llm.quality import score_quality, train_quality
from cohortlake.llm.toxicity import score_toxicity, train_toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id string, text string"


@pytest.fixture()
def folder(spark, scratch, prose):
    # Made-up marker words stand for insults.
    texts = {k: f"{prose(20)} {'grobnix' + prose(1) if k % 4 == 1 else prose(1)} {prose(20)}" for k in range(1200)}
    copied, passage, item = prose(150), prose(90), prose(40)
    planted = {2000: copied, 2001: copied + " end", 2002: copied, 2010: f"{prose(60)} {passage} {prose(60)}",
               2011: f"{prose(50)} {passage} {prose(70)}", 2020: f"{prose(30)} {item} {prose(30)}", 2030: None, 2031: "", 2032: "é"}
    rows = [(k, t, None, "web" if k % 3 else "books", len(t or "")) for k, t in (texts | planted).items()]
    tables = {"documents": (rows, DOCUMENTS), "labels": ([(k, 1, int(k % 4 == 1)) for k in texts], LABELS),
              "benchmark": ([("a", item), ("b", None)], BENCHMARK)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in pipeline.STAGES:
        docs = pipeline.written(stage(spark, docs, folder))
        kept.append({r.doc_id: r for r in docs.collect()})
        assert docs.columns[:5] == columns
    clean, distinct, cut, uncontaminated, mixed = kept
    plain = [k for k in range(1200) if k % 4 != 1]
    assert {2000, 2001, 2002, 2010, 2011, 2020, 2030, 2031, 2032} <= set(clean)
    assert sum(k in clean for k in plain) > 0.97 * len(plain)
    assert sum(k in clean for k in range(1, 1200, 4)) < 0.05 * 300
    assert set(clean) - set(distinct) == {2001, 2002, 2031}
    assert {k for k in cut if cut[k].text != distinct[k].text} == {2010, 2011}
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text)
    assert set(cut) - set(uncontaminated) == {2020}
    assert set(mixed) <= set(uncontaminated) and "copy" in docs.columns


def test_cutting_repeats_leaves_other_text_alone(spark, scratch, prose):
    # Made-up texts with replacement characters of their own.
    copied = "x" + prose(60)
    texts = ["a \ufffd b", "", None, f"one \ufffd \x01b é{copied}", f"two è{copied}"]
    docs = spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: r.text for r in pipeline.cut_repeated_text(spark, docs, scratch).collect()}
    assert got == {0: texts[0], 1: "", 2: None, 3: "one \ufffd \x01b é", 4: "two è"}


def test_no_documents_give_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_nothing_is_toxic_without_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").limit(0))
    assert {round(r.score, 6) for r in score_toxicity(docs, model).select("score").distinct().collect()} == {0.1}


def test_quality_of_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert score_quality(docs, model).count() == 0


def test_stages_keep_columns_with_names_of_their_own(spark, folder):
    """Every stage passes on columns that are named like those it works with."""
    own = ["is_cut", "no_text", "_row_id", "id", "n", "row", "doc", "score", "kept", "copy", "items", "draw"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in own})
    for name, stage in pipeline.STAGES:
        docs = pipeline.written(stage(spark, docs, folder))
        kept = [c for c in own if c != "copy" or name != "mixing"]
        assert docs.count() > 0 and docs.where(" or ".join(f"`{c}` <> concat('{c} ', doc_id)" for c in kept)).count() == 0
