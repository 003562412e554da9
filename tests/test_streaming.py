"""Landed submissions are loaded once; of each spell the newest one counts."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlake import jobs
from cohortlake.sources.staging import SCHEMAS
from cohortlake.streaming.collection_feed import (current_submissions, newest_submissions, start_collection_feed,
                                                  start_submission_feed)


def _land(spark, path, rows):
    schema = SCHEMAS["k12_enrollment"]
    data = [{f.name: None for f in schema.fields} | r for r in rows]
    spark.createDataFrame(data, schema).write.mode("append").parquet(path)


def test_collection_feed_replaces_resent_spell(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/facts", f"{scratch}/ckpt"
    d = dt.date(2022, 9, 1)
    _land(spark, landing, [{"record_id": 1, "school_year": 2023, "student_identifier_state": "A", "enrollment_entry_date": d,
                            "data_collection_name": "FALL"},
                           {"record_id": 2, "school_year": 2023, "student_identifier_state": "A", "enrollment_entry_date": d,
                            "data_collection_name": "SPRING"}])

    def build(batch):
        return batch.select("record_id", "data_collection_name", F.lit(1).alias("student_count"))

    start_collection_feed(spark, landing, "k12_enrollment", target, ckpt, build).awaitTermination()
    assert spark.read.parquet(target).count() == 2
    _land(spark, landing, [{"record_id": 3, "school_year": 2023, "student_identifier_state": "A", "enrollment_entry_date": d,
                            "data_collection_name": "FALL"}])
    start_collection_feed(spark, landing, "k12_enrollment", target, ckpt, build).awaitTermination()
    got = sorted((r.record_id, r.data_collection_name) for r in spark.read.parquet(target).collect())
    assert got == [(2, "SPRING"), (3, "FALL")]


def test_newest_submission_of_each_spell_counts_in_any_order(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/facts", f"{scratch}/ckpt"

    def load(*rows):
        _land(spark, landing, [{"record_id": k, "student_identifier_state": student, "data_collection_name": "FALL",
                                "run_date_time": day and dt.datetime(2022, 10, day)} for k, student, day in rows])
        start_collection_feed(spark, landing, "k12_enrollment", target, ckpt,
                              lambda batch: batch.select("record_id", "data_collection_name")).awaitTermination()
        return sorted(r.record_id for r in spark.read.parquet(target).collect())

    assert load((1, "A", 1), (2, "B", 2), (3, "C", 3), (4, None, 1), (5, None, 2)) == [1, 2, 3, 4, 5]
    assert load((6, "A", 9), (7, "D", 8)) == [2, 3, 4, 5, 6, 7]
    assert load((8, "B", 1), (9, "C", 3), (10, "E", None), (4, None, 1), (7, "D", 8)) == [2, 4, 5, 6, 7, 9, 10]


def test_submission_feed_goes_on_after_a_stop(spark, odd_dir, scratch):
    rows = spark.read.parquet(f"{odd_dir}/k12_enrollment.parquet")
    whole = newest_submissions(rows).select("record_id", "data_collection_name")
    parts = rows.randomSplit([1.0] * 4, seed=3)
    for part in (*parts, parts[1]):  # the second part is delivered twice
        part.write.mode("append").parquet(f"{scratch}/landing")
        feed = start_submission_feed(spark, f"{scratch}/landing", "k12_enrollment", f"{scratch}/spells", f"{scratch}/progress", files_per_batch=5)
        feed.awaitTermination()
    got = current_submissions(spark, "k12_enrollment", f"{scratch}/spells").select("record_id", "data_collection_name")
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    assert sorted(map(str, whole.collect())) == sorted(map(str, jobs.enrollment_submission_feed(spark, odd_dir).select("record_id", "data_collection_name").collect()))
