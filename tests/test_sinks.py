"""Slice replacement, collection partitions and the load audit."""


import pytest
from pyspark.sql import functions as F

from cohortlake.sources.sinks import load_fact_slice, publish, published, replace_collections


def _facts(spark, n, year=2023):
    return spark.range(n).select(F.col("id").alias("record_id"), F.lit(1).alias("student_count"))


def test_slice_rerun_empty_and_others_untouched(spark, scratch):
    root, audit = f"{scratch}/fact", f"{scratch}/audit"
    assert load_fact_slice(_facts(spark, 5), root, 2023, "membership", audit) == 5
    assert load_fact_slice(_facts(spark, 3), root, 2022, "membership", audit) == 3
    assert load_fact_slice(_facts(spark, 5), root, 2023, "membership", audit) == 5
    t = spark.read.parquet(root)
    assert t.where("school_year = 2023").count() == 5 and t.where("school_year = 2022").count() == 3
    assert load_fact_slice(_facts(spark, 0), root, 2023, "membership", audit) == 0
    t = spark.read.parquet(root)
    assert t.where("school_year = 2023").count() == 0 and t.where("school_year = 2022").count() == 3
    a = spark.read.parquet(audit)
    assert a.count() == 4 and a.where("status = 'SUCCESS'").count() == 4


def test_collection_partitions_replace_only_loaded(spark, scratch):
    root = f"{scratch}/enr"
    a = spark.createDataFrame([(1, "C1"), (2, "C2")], "record_id long, data_collection_name string")
    replace_collections(a, root)
    b = spark.createDataFrame([(3, "C2")], "record_id long, data_collection_name string")
    replace_collections(b, root)
    replace_collections(b, root)
    got = sorted((r.record_id, r.data_collection_name) for r in spark.read.parquet(root).collect())
    assert got == [(1, "C1"), (3, "C2")]


def _failing(spark):
    return _facts(spark, 1000).withColumn("student_count", F.expr("if(record_id = 999, raise_error('lost'), 1)").cast("int"))


def test_failed_reload_keeps_the_old_rows(spark, scratch):
    root, audit = f"{scratch}/fact", f"{scratch}/audit"
    load_fact_slice(_facts(spark, 5), root, 2023, "membership", audit)
    with pytest.raises(Exception):
        load_fact_slice(_failing(spark), root, 2023, "membership", audit)
    assert spark.read.parquet(root).count() == 5
    assert spark.read.parquet(audit).where("status = 'FAILED' and error like '%lost%'").count() == 1


def test_published_table_outlives_a_failure_at_any_point(spark, scratch, monkeypatch):
    path = f"{scratch}/dim"
    assert published(spark, path) is None
    publish(_facts(spark, 5), path)
    with pytest.raises(Exception):
        publish(_failing(spark), path)
    assert published(spark, path).count() == 5
    with monkeypatch.context() as broken:  # lost after the rows are written, before they are named
        broken.setattr("cohortlake.sources.sinks._current", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(_facts(spark, 7), path)
    assert published(spark, path).count() == 5
    publish(published(spark, path).where("record_id > 0"), path)
    assert published(spark, path).count() == 4


def test_emptied_collections_with_special_names(spark, scratch):
    root, names = f"{scratch}/enr", ["2023/24 Fall", "a=b", "50 % {x}: 'q'", "plain"]
    schema = "record_id long, data_collection_name string"
    replace_collections(spark.createDataFrame([(k, n) for k, n in enumerate([*names, None])], schema), root)
    replace_collections(spark.createDataFrame([], schema), root, loaded=[*names[:3], ""])
    assert [r.record_id for r in spark.read.parquet(root).collect()] == [3]


def test_loaded_collection_without_rows_is_emptied(spark, scratch):
    root = f"{scratch}/enr"
    schema = "record_id long, data_collection_name string"
    replace_collections(spark.createDataFrame([(1, "C1"), (2, "C2"), (3, "C3")], schema), root)
    replace_collections(spark.createDataFrame([(4, "C2")], schema), root, loaded=["C2", "C3"])
    assert sorted(r.record_id for r in spark.read.parquet(root).collect()) == [1, 4]
