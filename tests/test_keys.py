"""Keys of facts: combinations of codes, and persons by identity and date."""

import datetime as dt
from random import Random

from pyspark.sql import functions as F

from cohortlake.plans.keys import junk_key_lookup, person_key
from cohortlake.plans.people import merge_people

AS_OF = dt.date(2025, 6, 30)
PEOPLE = "student_identifier_state string, first_name string, middle_name string, last_or_surname string, birthdate date, record_start_date date, record_end_date date"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_one_unmapped_code_makes_the_key_unknown(spark):
    members = spark.createDataFrame([(-1, "MISSING", "MISSING"), (1, "Yes", "MISSING"), (2, "Yes", "A"), (3, "MISSING", "A")], "id long, flag string, kind string")
    rows = spark.createDataFrame([(1, "Yes", "A"), (2, "Yes", None), (3, "MISSING", "MISSING"), (4, "No", "A")], "row long, flag string, kind string")
    both = junk_key_lookup(rows, members, "id", {"flag": F.col("flag"), "kind": F.col("kind")})
    assert sorted((r.row, r.id) for r in both.collect()) == [(1, 2), (2, -1), (3, -1), (4, -1)]
    unsourced = junk_key_lookup(rows, members, "id", {"flag": F.col("flag")})
    assert sorted((r.row, r.id) for r in unsourced.collect()) == [(1, 1), (2, 1), (3, -1), (4, -1)]


def test_person_versions_fall_back_in_order(spark):
    draw = Random(2)
    versions, rows = [], []
    for k in range(400):
        start = draw.randrange(300)
        versions.append((k, f"S{draw.randrange(40)}", "Ann" if draw.random() < 0.9 else None, day(start), draw.choice([None, day(start + draw.randrange(60))])))
        at = draw.randrange(400)
        rows.append((k, f"S{draw.randrange(45)}", draw.choice(["Ann", "ANN ", None]), day(at), day(at - draw.randrange(30)), draw.choice([None, day(at + draw.randrange(30))])))
    rows.append((1000, None, "Ann", day(1), day(1), None))
    extra = {"middle_name": F.lit(None).cast("string"), "last_or_surname": F.lit("Bo"), "birthdate": F.lit(day(0))}
    people = spark.createDataFrame(versions, "k12_student_id long, student_identifier_state string, first_name string, record_start_date date, record_end_date date").withColumns(extra)
    asked = spark.createDataFrame(rows, "row long, student_identifier_state string, first_name string, at date, lo date, hi date").withColumns(extra)
    got = {r.row: r.k12_student_id for r in person_key(asked, people, F.col("at"), F.col("lo"), F.col("hi"), AS_OF).collect()}
    assert len(got) == len(rows)
    for row, student, name, at, lo, hi in rows:
        own = sorted((s, k, e or AS_OF) for k, i, n, s, e in versions if i == student and (n or "").upper() == (name or "").strip().upper())
        tiers = [v for v in own if v[0] <= at <= v[2]], [v for v in own if v[0] <= (hi or AS_OF) and v[2] >= lo], own
        assert got[row] == next((t[0][1] for t in tiers if t), -1)


def test_new_exit_date_is_a_new_version_and_a_rerun_is_none(spark):
    def load(stored, *spells):
        fresh = spark.createDataFrame([("S1", "Ann", None, "Bo", None, a, b) for a, b in spells], PEOPLE)
        return merge_people(stored, fresh, "id", "student_identifier_state", "birthdate").checkpoint()

    first = load(None, (day(0), None), (day(100), day(150)))
    again = load(first, (day(0), None), (day(100), day(150)))
    assert sorted(map(str, again.select(first.columns).collect())) == sorted(map(str, first.collect()))
    assert {r.record_start_date: r.record_end_date for r in first.collect()} == {day(0): day(99), day(100): day(150)}
    changed = load(again, (day(0), None), (day(100), day(160)))
    assert sorted((r.record_start_date, r.record_end_date) for r in changed.collect()) == [(day(0), day(99)), (day(100), day(150)), (day(100), day(160))]
    assert len({r.id for r in changed.collect()}) == 3
