"""Hand-built edge cases for the shared operators, on small rows made in the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlake.functions.codes import with_student_key
from cohortlake.functions.dates import active_on, age_on, nearest_weekday
from cohortlake.operators.crosswalk import CodeSpec, crosswalk_rollover, map_codes
from cohortlake.operators.junk import code_dimension, junk_dimension
from cohortlake.operators.temporal import attach, exists, right_side
from cohortlake.operators.versions import assign_surrogate_keys, close_versions, scd2_merge
from cohortlake.plans.settings import Settings, reporting_dates
from cohortlake.plans.students import reporting_race_by_key
from cohortlake.sources.sinks import insert_if_absent, upsert_by_key

D = dt.date
XW = "crosswalk_id bigint, school_year smallint, table_name string, table_filter string, input_code string, output_code string"


def test_age_rules(spark):
    rows = [(D(2000, 2, 29), D(2021, 2, 28)), (D(2000, 2, 29), D(2021, 3, 1)), (None, D(2021, 3, 1)),
            (D(2021, 1, 1), D(2021, 7, 1)), (D(1990, 1, 1), D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "b date, r date")
    got = [r[0] for r in df.select(age_on("b", F.col("r"))).collect()]
    assert got == [20, 21, -1, -1, 30]


def test_calendar_dates():
    s = Settings(child_count=(12, 1), membership=None, grade_13=False, ungraded=False, adult_education=False,
                 default_exit_period=True, exit_start=None, exit_end=None)
    d = reporting_dates(s, 2023)
    assert (d.year_start, d.year_end) == (D(2022, 7, 1), D(2023, 6, 30))
    assert d.membership_date == D(2022, 10, 1) and d.child_count_date == D(2022, 12, 1)
    assert (d.exit_start, d.exit_end) == (d.year_start, d.year_end)
    assert nearest_weekday(D(2017, 10, 1)) == D(2017, 10, 2)
    assert nearest_weekday(D(2016, 10, 1)) == D(2016, 9, 30)


def test_rollover_copies_greatest_year(spark):
    xw = spark.createDataFrame([(1, 2020, "RefSex", None, "M", "Male"), (2, 2022, "RefSex", None, "M", "Male"),
                                (3, 2022, "RefSex", None, "F", "Female")], XW)
    staged = spark.createDataFrame([(2021,), (2022,), (2021,)], "school_year smallint")
    out = crosswalk_rollover(xw, staged)
    got = sorted((r.school_year, r.input_code) for r in out.collect())
    assert got == [(2020, "M"), (2021, "F"), (2021, "M"), (2022, "F"), (2022, "M")]
    again = crosswalk_rollover(out, staged)
    assert again.count() == out.count()


def test_rollover_empty_crosswalk_fails(spark):
    xw = spark.createDataFrame([], XW)
    with pytest.raises(ValueError):
        crosswalk_rollover(xw, spark.createDataFrame([(2021,)], "school_year smallint"))


def test_code_mapping_case_blanks_and_ties(spark):
    xw = spark.createDataFrame([(1, 2023, "refSex", None, "m ", "Male"), (2, 2023, "RefSex", None, "X", "b"),
                                (3, 2023, "RefSex", None, "X", "a"), (4, 2023, "RefSex", None, None, "Q"),
                                (5, 2023, "RefGradeLevel", "000100", "K", "KG"),
                                (6, 2023, "RefGradeLevel", "001210", "K", "ZZ")], XW)
    df = spark.createDataFrame([(1, 2023, "M", "k"), (2, 2023, "x", " K"), (3, 2023, None, None),
                                (4, 2024, "M", "K")], "id int, school_year smallint, sex string, grade string")
    out = map_codes(df, xw, [CodeSpec("sex_code", "sex", "RefSex"),
                             CodeSpec("grade_code", "grade", "RefGradeLevel", "000100")])
    got = {r.id: (r.sex_code, r.grade_code) for r in out.collect()}
    assert got == {1: ("Male", "KG"), 2: ("a", "MISSING"), 3: ("MISSING", "MISSING"), 4: ("MISSING", "MISSING")}


def _enr(spark, rows):
    return spark.createDataFrame(rows, "record_id long, student_identifier_state string, "
                                       "lea_identifier_sea_accountability string, school_identifier_sea string, "
                                       "school_year smallint, hispanic_latino_ethnicity boolean")


def test_reporting_race_rules(spark):
    xw = spark.createDataFrame([(1, 2023, "RefRace", None, "WH7", "White"),
                                (2, 2023, "RefRace", None, "BL7", "BlackorAfricanAmerican")], XW)
    enr = _enr(spark, [(1, "A", "L", "S", 2023, False), (2, "B", None, "S", 2023, False),
                       (3, "C", "L", "S", 2023, False), (4, "D", "L", "S", 2023, False),
                       (5, "E", "L", "S", 2023, True), (6, "E", "L", "S", 2023, False)])
    race = spark.createDataFrame(
        [(1, "A", "L", "S", "wh7 ", 2023), (2, "B", "", "S", "WH7", 2023), (3, "B", "", "S", "BL7", 2023),
         (4, "C", "L", "S", "WH7", 2023), (5, "C", "L", "S", "WH7", 2023), (6, "D", "L", "S", "XX9", 2023),
         (7, "E", "L", "S", "WH7", 2023)],
        "record_id long, student_identifier_state string, lea_identifier_sea_accountability string, "
        "school_identifier_sea string, race_type string, school_year smallint")
    got = {r.k_sid: r.race_code for r in reporting_race_by_key(enr, race, xw, 2023).collect()}
    assert got == {"A": "White", "B": "TwoOrMoreRaces", "C": "TwoOrMoreRaces", "D": "MISSING",
                   "E": "HispanicorLatinoEthnicity"}


def test_active_on_bounds(spark):
    as_of = D(2025, 6, 30)
    df = spark.createDataFrame([(D(2022, 10, 1), D(2023, 1, 1)), (D(2022, 1, 1), D(2022, 10, 1)),
                                (D(2022, 1, 1), None)], "s date, e date")
    inside = [r[0] for r in df.select(active_on("s", "e", D(2022, 10, 1), as_of)).collect()]
    assert inside == [True, True, True]
    after = [r[0] for r in df.select(active_on("s", "e", D(2026, 1, 1), as_of)).collect()]
    assert after == [False, False, False]


def test_sentinel_key_join(spark):
    left = with_student_key(_enr(spark, [(1, "A", None, "S", 2023, False)]))
    right = spark.createDataFrame([(9, "A", "", "S")], "record_id long, student_identifier_state string, "
                                                       "lea_identifier_sea_accountability string, school_identifier_sea string")
    out = attach(left, right_side(right, ["record_id"]), [exists(F.col("r_record_id").isNotNull()).alias("hit")])
    assert out.first().hit is True


def test_close_versions_modes(spark):
    df = spark.createDataFrame([("S", D(2021, 7, 1), None), ("S", D(2022, 7, 1), None), ("S", D(2022, 7, 1), None),
                                ("T", D(2020, 1, 1), D(2020, 5, 1)), ("T", D(2021, 1, 1), None)],
                               "k string, record_start_date date, record_end_date date")
    got = sorted(tuple(r) for r in close_versions(df, ["k"]).collect())
    assert got == [("S", D(2021, 7, 1), D(2022, 6, 30)), ("S", D(2022, 7, 1), None), ("S", D(2022, 7, 1), None),
                   ("T", D(2020, 1, 1), D(2020, 12, 31)), ("T", D(2021, 1, 1), None)]
    filled = sorted(tuple(r) for r in close_versions(df, ["k"], mode="fill").collect())
    assert ("T", D(2020, 1, 1), D(2020, 5, 1)) in filled


def test_scd2_merge_keeps_surrogate(spark):
    existing = spark.createDataFrame([(1, "S", D(2021, 7, 1), "Old")],
                                     "sk long, school string, record_start_date date, name string")
    incoming = spark.createDataFrame([("S", D(2021, 7, 1), "New"), ("S", D(2022, 7, 1), "Next")],
                                     "school string, record_start_date date, name string")
    out = {(r.record_start_date, r.name): r.sk for r in
           scd2_merge(existing, incoming, ["school"], surrogate="sk").collect()}
    assert out == {(D(2021, 7, 1), "New"): 1, (D(2022, 7, 1), "Next"): 2}


def test_surrogate_keys_are_dense_and_ordered(spark):
    new = spark.range(0, 500).select(F.format_string("%05d", F.col("id")).alias("code")).repartition(7)
    keyed = assign_surrogate_keys(new, spark.createDataFrame([(10,)], "sk long"), "sk", ["code"])
    rows = sorted((r.code, r.sk) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(11, 511))


def test_surrogate_keys_stay_unique_on_many_wide_rows(spark, scratch):
    wide = [F.sha2(F.concat("id", F.lit(k)).cast("string"), 256).alias(f"w{k}") for k in range(4)]
    new = spark.range(0, 300_000).select((F.col("id") * 7919 % 300_007).alias("code"), *wide)
    assign_surrogate_keys(new, None, "sk", ["code"]).write.parquet(f"{scratch}/keyed")
    first = spark.read.parquet(f"{scratch}/keyed")
    assert first.agg(F.count("*"), F.countDistinct("sk"), F.min("sk"), F.max("sk")).first() == (300_000, 300_000, 1, 300_000)
    again = assign_surrogate_keys(new.repartition(13), None, "again", ["code"])
    assert first.join(again, "code").where("sk <> again").count() == 0


def test_code_dimension_rerun_adds_only_new(spark):
    opts = spark.createDataFrame([("White",), ("asian",), ("WHITE ",)], "race_code string")
    first = code_dimension(opts, "race_code", "race_id")
    assert sorted((r.race_id, r.race_code) for r in first.collect()) == [(-1, "MISSING"), (1, "asian"), (2, "WHITE ")] \
        or sorted((r.race_id, r.race_code) for r in first.collect()) == [(-1, "MISSING"), (1, "asian"), (2, "White")]
    more = spark.createDataFrame([("White",), ("Black",)], "race_code string")
    second = code_dimension(more, "race_code", "race_id", first)
    ids = {r.race_code.upper().rstrip(): r.race_id for r in second.collect()}
    assert ids["BLACK"] == 3 and ids["WHITE"] == 2 and second.count() == 4


def test_junk_dimension_laws(spark):
    a = spark.createDataFrame([("Yes",), ("No",)], "c string")
    b = spark.createDataFrame([("X",), ("Y",), ("Y",)], "c string")
    dim = junk_dimension({"a": a, "b": b})
    assert dim.count() == 3 * 3 and dim.distinct().count() == 9
    assert junk_dimension({"a": a, "b": b}, existing=dim).count() == 0
    b2 = b.unionByName(spark.createDataFrame([("Z",)], "c string"))
    assert junk_dimension({"a": a, "b": b2}, existing=dim).count() == 3


def test_upsert_and_insert_if_absent(spark):
    tgt = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "id int, k string")
    src = spark.createDataFrame([(5, "A"), (6, "A"), (7, "C"), (8, None)], "id int, k string")
    assert sorted(r.id for r in upsert_by_key(tgt, src, ["k"]).collect()) == [3, 4, 5, 6, 7, 8]
    once = insert_if_absent(tgt, src, ["k"])
    assert sorted(r.id for r in once.collect()) == [1, 2, 3, 4, 7]
    assert insert_if_absent(once, src, ["k"]).count() == once.count()


def test_broadcast_only_within_bound(spark, monkeypatch):
    from cohortlake.operators import crosswalk as cw
    from cohortlake.operators.versions import broadcast_if_at_most
    small = spark.range(3)
    assert "broadcast" in small.hint("broadcast")._jdf.queryExecution().logical().toString().lower()
    assert broadcast_if_at_most(small, 2) is small
    assert broadcast_if_at_most(small, 3) is not small
    xw = spark.createDataFrame([(1, 2023, "RefSex", None, "M", "Male")], XW)
    monkeypatch.setattr(cw, "MAX_BROADCAST_ROWS", 0)
    lk = cw.code_lookup(xw, "RefSex")
    assert cw.bounded(lk, xw) is lk


def test_cluster_settings_scale_with_input():
    from cohortlake.session import cluster_settings
    s = cluster_settings(100 * 1024 ** 4, executors=1000, cores_per_executor=4)
    assert int(s["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert int(cluster_settings(10, 2, 2)["spark.sql.shuffle.partitions"]) == 8


def test_starts_within_matches_brute_force(spark):
    import random
    from cohortlake.operators.temporal import starts_within
    rnd = random.Random(7)
    base, as_of = D(2022, 1, 1), D(2022, 3, 1)
    day = lambda: base + dt.timedelta(days=rnd.randint(0, 80))
    keys = [("A", "L", "S"), ("B", "", "S"), (None, "L", "S"), ("C", "L", "")]
    rows, events = [], []
    for rid in range(200):
        k = rnd.choice(keys)
        entry = day() if rnd.random() > 0.05 else None
        exit_ = (entry + dt.timedelta(days=rnd.randint(0, 20))) if entry and rnd.random() > 0.3 else None
        rows.append((rid, *k, entry, exit_))
    for _ in range(150):
        k = rnd.choice(keys)
        events.append((*k, rnd.choice(["x", "y"]), day() if rnd.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "record_id long, k_sid string, k_lea string, k_sch string, entry date, exit date")
    ev = spark.createDataFrame(events, "k_sid string, k_lea string, k_sch string, flag string, start date")
    got = {r.record_id: (r.x, r.y) for r in starts_within(df, ev, ["x", "y"], as_of).collect()}

    def brute(rid, sid, lea, sch, entry, exit_, flag):
        if sid is None or entry is None:
            return False
        end = exit_ or as_of
        return any(e[0] == sid and e[1] == lea and e[2] == sch and e[3] == flag and e[4] is not None
                   and entry <= e[4] <= end for e in events)
    want = {r[0]: (brute(*r, "x"), brute(*r, "y")) for r in rows}
    assert got == want


def test_active_at_point_matches_brute_force(spark):
    import random
    from cohortlake.operators.temporal import active_at_point
    rnd = random.Random(11)
    base, as_of = D(2022, 1, 1), D(2022, 3, 1)
    day = lambda: base + dt.timedelta(days=rnd.randint(0, 80))
    keys = [("A", "L", "S"), ("B", "", "S"), (None, "L", "S")]
    rows = [(rid, *rnd.choice(keys), day() if rnd.random() > 0.05 else None) for rid in range(200)]
    ivs = []
    for _ in range(120):
        s = day() if rnd.random() > 0.05 else None
        e = (s + dt.timedelta(days=rnd.randint(0, 15))) if s and rnd.random() > 0.3 else None
        ivs.append((*rnd.choice(keys), s, e))
    df = spark.createDataFrame(rows, "record_id long, k_sid string, k_lea string, k_sch string, d date")
    iv = spark.createDataFrame(ivs, "k_sid string, k_lea string, k_sch string, start date, end date")
    got = {r.record_id: r.hit for r in active_at_point(df, iv, "d", "hit", as_of).collect()}
    want = {r[0]: r[1] is not None and r[4] is not None and any(
        i[:3] == r[1:4] and i[3] is not None and i[3] <= r[4] <= (i[4] or as_of) for i in ivs) for r in rows}
    assert got == want
