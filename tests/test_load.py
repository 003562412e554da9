"""The whole-year load: audit, restart and reruns that change nothing."""

import os

from pyspark.sql import functions as F

from cohortlake.plans.context import LoadContext
from cohortlake.plans.load import COUNT_FACTS, warehouse_year_load
from cohortlake.sources.sinks import published


def test_year_load_restart_and_rerun(spark, scratch):
    from tests.conftest import data_root
    sf = os.path.join(data_root(), "sf0.001")
    wh = f"{scratch}/warehouse"
    audit = warehouse_year_load(LoadContext.open(spark, sf), wh, 2023)
    first = {r.step: r.row_count for r in audit.collect()}
    assert all(r.status == "SUCCESS" for r in audit.collect())
    assert f"fact_{COUNT_FACTS[0]}@2023" in first
    again = warehouse_year_load(LoadContext.open(spark, sf), wh, 2023)
    assert again.count() == len(first)
    keys_before = {(r.school_identifier_sea, r.record_start_date): r.k12_school_id
                   for r in published(spark, f"{wh}/dim_k12_schools").collect()}
    warehouse_year_load(LoadContext.open(spark, sf), wh, 2023, restart=False)
    keys_after = {(r.school_identifier_sea, r.record_start_date): r.k12_school_id
                  for r in published(spark, f"{wh}/dim_k12_schools").collect()}
    assert keys_after == keys_before and keys_after[("-1", None)] == -1
    assert len(set(keys_after.values())) == len(keys_after)
    counts = spark.read.parquet(f"{wh}/fact_k12_student_counts")
    assert counts.where(F.col("fact_type") == "membership").count() == first["fact_membership_count@2023"]
    assert published(spark, f"{wh}/dim_people_students").count() == first["dim_people_students@2023"]
    assert published(spark, f"{wh}/dim_k12_schools").count() == first["dim_k12_schools@2023"]
    checked = published(spark, f"{wh}/key_check").collect()
    assert len(checked) > 15 and not any(r.orphan_rows for r in checked)
    known = {(r.table_name, r.key_column): r.rows - r.unknown_rows for r in checked}
    assert known["fact_k12_student_counts", "k12_student_id"] > 0.9 * counts.count()
    assert all(known["fact_k12_student_counts", k] > 0 for k in ("k12_school_id", "race_id", "grade_level_id", "idea_status_id", "economic_status_id"))
    assert published(spark, f"{wh}/dim_leas").where("k12_lea_id = -1").count() == 1


def test_loaded_slice_equals_standalone_job(spark, scratch):
    from collections import Counter

    from cohortlake.plans import student_counts
    from tests.conftest import data_root
    sf = os.path.join(data_root(), "sf0.001")
    wh = f"{scratch}/warehouse"
    warehouse_year_load(LoadContext.open(spark, sf), wh, 2023)
    loaded = spark.read.parquet(f"{wh}/fact_k12_student_counts").where(
        (F.col("fact_type") == "childcount") & (F.col("school_year") == 2023))
    direct = student_counts.child_count(LoadContext.open(spark, sf), 2023)
    cols = direct.columns
    assert Counter(tuple(r) for r in loaded.select(*cols).collect()) == Counter(tuple(r) for r in direct.collect())
