"""Outcome and federal reports against plain loops over the odd rows, and the laws they keep."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cohortlake import jobs

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    kept = {}

    def rows(name):
        if name not in kept:
            kept[name] = spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()
        return kept[name]

    return rows


def code(value):
    return None if value is None else value.rstrip(" ").upper()


def first(value):
    """Sorts nulls before everything."""
    return (value is not None, value or 0) if not isinstance(value, (dt.date, dt.datetime)) else (True, value)


def test_paths_join_spells_across_summers(spark, odd_dir, staged):
    spells = defaultdict(set)
    for r in staged("k12_enrollment"):
        end = r.enrollment_exit_date or AS_OF
        if None not in (r.student_identifier_state, r.school_identifier_sea, r.enrollment_entry_date) and r.enrollment_entry_date <= end:
            spells[r.student_identifier_state, r.school_identifier_sea].add((r.enrollment_entry_date, end, r.school_year))
    stays = defaultdict(list)
    for (student, school), own in spells.items():
        current = None
        for entry, end, year in sorted(own, key=lambda s: s[:2]):
            if current is None or (entry - current[1]).days > 120:
                current = [entry, end, set(), school]
                stays[student].append(current)
            current[1] = max(current[1], end)
            current[2] |= {year} - {None}
    want = []
    for student, own in stays.items():
        before = None
        for n, (start, end, years, school) in enumerate(sorted(own, key=lambda s: (s[0], s[1], s[3])), 1):
            want.append((student, n, school, start, end, len(years), before))
            before = school
    assert sorted(map(tuple, jobs.student_school_paths(spark, odd_dir).collect()), key=str) == sorted(want, key=str)


def test_college_outcomes(spark, odd_dir, staged):
    left = {}
    for r in staged("k12_enrollment"):
        if None not in (r.student_identifier_state, r.enrollment_exit_date, r.high_school_diploma_type):
            row = (r.enrollment_exit_date, r.record_id, r.school_year, r.school_identifier_sea)
            left[r.student_identifier_state] = min(left.get(r.student_identifier_state, row), row, key=lambda x: x[:2])
    terms, records, awards = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in staged("ps_enrollment"):
        if r.entry_date:
            terms[r.student_identifier_state].append((r.entry_date.date(), code(r.academic_term_designator) == "FA"))
    for r in staged("student_extract"):
        if r.extract_name == "ps_academic_record" and r.entry_date:
            records[r.student_identifier_state].add(tuple(r)[1:])
    hours, entry = (staged("student_extract")[0].__fields__.index(c) - 1 for c in ("instructional_activity_hours_completed_credit", "entry_date"))
    for r in staged("ps_academic_award"):
        if r.academic_award_date:
            awards[r.student_identifier_state].append(r.academic_award_date.date())
    want = defaultdict(lambda: [0] * 5)
    for student, (exit_date, _, year, school) in left.items():
        group = want[year, school]
        group[0] += 1
        entered = [t for t in terms[student] if t[0] >= exit_date]
        if entered:
            start = min(entered)[0]
            falls = {d.year for d, fall in entered if fall}
            earned = sum(x[hours] or 0 for x in records[student] if start <= x[entry].date() < start.replace(year=start.year + 1))
            group[1] += 1
            group[2] += bool(falls) and min(falls) + 1 in falls
            group[3] += earned >= 24
            group[4] += any(a >= start for a in awards[student])
    got = {(r[0], r[1]): list(r)[2:] for r in jobs.high_school_college_outcomes(spark, odd_dir).collect()}
    assert got == dict(want)


def test_child_count_report_counts_distinct_students(spark, odd_dir):
    sets = {"CSA": ("disability_code", "race_code", "sex_code"), "CSB": ("disability_code", "age", "environment_code"), "CSC": ("disability_code", "english_learner"), "TOT": ()}
    columns = ("disability_code", "race_code", "sex_code", "age", "environment_code", "english_learner")
    want = defaultdict(set)
    for r in jobs.child_count(spark, odd_dir).collect():
        for level, org in (("SEA", ""), ("LEA", r.lea_identifier_sea_accountability), ("SCH", r.school_identifier_sea)):
            for name, own in sets.items():
                if org is not None and r.student_identifier_state is not None:
                    want[level, org, name, *(r[c] if c in own else None for c in columns)].add(r.student_identifier_state)
    rows = jobs.federal_child_count_report(spark, odd_dir).collect()
    assert {tuple(r)[:2] for r in rows} == {("002", 2023)}
    assert {tuple(r)[2:-1]: r.student_count for r in rows} == {k: len(v) for k, v in want.items()}


def test_reports_replace_only_their_year(spark, odd_dir, scratch):
    for year in (2022, 2023, 2022):
        jobs.federal_child_count_report(spark, odd_dir, school_year=year, target=f"{scratch}/reports")
        jobs.cohort_graduation_rates(spark, odd_dir, graduation_year=year, target=f"{scratch}/rates")
    for folder, year, job in (("reports", "school_year", jobs.federal_child_count_report), ("rates", "graduation_year", jobs.cohort_graduation_rates)):
        stored = spark.read.parquet(f"{scratch}/{folder}").groupBy(year).count().collect()
        assert {r[0] for r in stored} == {2022, 2023}
        assert dict(map(tuple, stored))[2023] == job(spark, odd_dir).count()


def test_graduation_rates(spark, odd_dir, staged):
    codes = {r.record_id: r for r in jobs.enrollment_code_conformance(spark, odd_dir).collect()}
    race = {tuple(r)[:4]: r.race_code for r in jobs.student_reporting_race(spark, odd_dir).collect()}
    last, graduated = {}, set()
    for r in staged("k12_enrollment"):
        if r.student_identifier_state is not None and r.school_year is not None and r.school_year <= 2023:
            place = (first(r.enrollment_entry_date), first(r.run_date_time), r.record_id)
            if r.student_identifier_state not in last or place > last[r.student_identifier_state][0]:
                last[r.student_identifier_state] = place, r
            if codes[r.record_id].diploma_code == "RegularDiploma":
                graduated.add(r.student_identifier_state)
    status = staged("person_status")
    groups = {n: {r.student_identifier_state for r in status if r[c]} for n, c in (("EL", "english_learner_status"), ("ECO", "economic_disadvantage_status"), ("HOM", "homelessness_status"))}
    groups["IDEA"] = {r.student_identifier_state for r in staged("special_education") if r.idea_indicator}
    want = defaultdict(lambda: [0, 0])
    for student, (_, r) in last.items():
        if (r.cohort_graduation_year or "").strip() == "2023" and codes[r.record_id].exit_code != "01923":
            key = student, r.lea_identifier_sea_accountability, r.school_identifier_sea
            own = {"ALL", race[*key, r.school_year], *(n for n, g in groups.items() if student in g)}
            for level, org in (("SEA", ""), ("LEA", key[1]), ("SCH", key[2])):
                for group in own if org is not None else ():
                    want[level, org, group][0] += 1
                    want[level, org, group][1] += student in graduated
    got = {tuple(r)[:3]: (r.members, r.graduates, r.graduation_rate) for r in jobs.cohort_graduation_rates(spark, odd_dir).collect()}
    assert got == {k: (n, g, g / n) for k, (n, g) in want.items()}


def test_risk_ratios(spark, odd_dir):
    children = {(r.student_identifier_state, r.lea_identifier_sea_accountability, r.race_code) for r in jobs.child_count(spark, odd_dir).collect() if r.student_identifier_state}
    punished = {r.student_identifier_state for r in jobs.discipline_fact(spark, odd_dir).collect()}
    want = {}
    for lea, race in {(lea, race) for _, lea, race in children if lea is not None}:
        own = {s for s, at, r in children if (at, r) == (lea, race)}
        others = {s for s, at, r in children if at == lea and r != race}
        statewide = len(others) < 10 or not others & punished
        if statewide:
            others = {s for s, _, r in children if r != race}
        risk = len(own & punished) / len(own)
        base = len(others & punished) / len(others) if others else None
        want[lea, race] = (len(own), len(own & punished), risk, statewide, base, risk / base if len(own) >= 10 and base else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.discipline_risk_ratios(spark, odd_dir).collect()}
    assert got == want


def test_teacher_equity(spark, odd_dir, staged):
    poor = defaultdict(dict)
    for r in jobs.membership_count(spark, odd_dir).collect():
        if None not in (r.school_identifier_sea, r.student_identifier_state):
            own = poor[r.school_identifier_sea]
            own[r.student_identifier_state] = own.get(r.student_identifier_state, False) or r.economic_disadvantage == "Yes"
    ranked = sorted(poor, key=lambda s: (-sum(poor[s].values()) / len(poor[s]), s))
    n, level = len(ranked), {}
    for rank, school in enumerate(ranked, 1):
        level[school] = "HighQuartile" if 4 * rank <= n else "LowQuartile" if 4 * (rank - 1) >= 3 * n else "MiddleQuartiles"
    staff = {r.record_id: r for r in staged("staff_assignment")}
    want = defaultdict(lambda: [0, 0, 0])
    for r in jobs.staff_count_fact(spark, odd_dir).collect():
        if r.classification_code == "Teachers" and r.school_identifier_sea in level:
            fte, s = r.fte or 0, staff[r.record_id]
            parts = fte, fte * (code(s.ed_facts_teacher_inexperienced_status) == "TCHINEXP"), fte * (code(s.ed_facts_teacher_out_of_field_status) == "TCHWOFLD")
            for at in {("SEA", ""), ("LEA", r.lea_identifier_sea)} - {("LEA", None)}:
                want[*at, level[r.school_identifier_sea]] = [a + b for a, b in zip(want[*at, level[r.school_identifier_sea]], parts)]
    assert {tuple(r)[:3]: list(r)[3:] for r in jobs.teacher_equity_report(spark, odd_dir).collect()} == dict(want)


def test_mapped_codes_are_a_complete_grid(spark, odd_dir, staged):
    rows = [*staged("code_crosswalk"), *staged("code_crosswalk_extension")]
    years = {r.school_year for r in rows}
    members, spelled, sources = defaultdict(set), {}, defaultdict(set)
    for part in ("code_crosswalk", "code_crosswalk_extension"):
        for r in sorted(staged(part), key=lambda r: r.crosswalk_id):
            table = code(r.table_name)
            spelled.setdefault(table, r.table_name)
            members[table].add("MISSING")
            if r.output_code is not None:
                spelled.setdefault((table, code(r.output_code)), r.output_code)
                members[table].add(code(r.output_code))
                if r.input_code is not None:
                    sources[table, code(r.output_code), r.school_year].add((code(r.table_filter), code(r.input_code)))
    want = [(spelled[t], spelled.get((t, m), m), y, *s) for t, own in members.items() for m in own for y in years for s in sources.get((t, m, y), {(None, None)})]
    assert Counter(map(tuple, jobs.mapped_code_dimensions(spark, odd_dir).collect())) == Counter(want)
