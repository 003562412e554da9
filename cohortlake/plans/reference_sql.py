"""Reference SQL for the warehouse jobs, written independently of the Spark plans.

Each constant is a DuckDB query over the staged tables registered as views
under their table names; tests run it next to the Spark job and compare the
two results row for row. Fixed parameters match the job defaults: school
year 2023, run date 2025-06-30.
"""

# The crosswalk after rollover, and its lookups by (year, table[, filter], code).
XWALK = """
xw AS (
  SELECT crosswalk_id, school_year, table_name, table_filter, input_code, output_code FROM code_crosswalk
  UNION ALL
  SELECT c.crosswalk_id, s.school_year, c.table_name, c.table_filter, c.input_code, c.output_code
  FROM (SELECT DISTINCT school_year FROM k12_enrollment
        WHERE school_year IS NOT NULL AND school_year NOT IN (SELECT school_year FROM code_crosswalk)) s
  JOIN code_crosswalk c ON c.school_year = (SELECT max(school_year) FROM code_crosswalk)
),
lkf AS (
  SELECT school_year AS y, upper(rtrim(table_name)) AS t, upper(rtrim(coalesce(table_filter, ''))) AS f,
         upper(rtrim(input_code)) AS i, min(output_code) AS o
  FROM xw WHERE input_code IS NOT NULL AND output_code IS NOT NULL GROUP BY ALL
),
lkn AS (SELECT y, t, i, min(o) AS o FROM lkf GROUP BY ALL)
"""

# Reporting race per student key and school year.
RACE = """
race AS (
  SELECT h.sid, h.lea, h.sch, h.school_year,
         CASE WHEN h.hisp THEN 'HispanicorLatinoEthnicity' WHEN r.n > 1 THEN 'TwoOrMoreRaces'
              WHEN r.n = 1 THEN r.one ELSE 'MISSING' END AS race_code
  FROM (SELECT student_identifier_state AS sid, coalesce(lea_identifier_sea_accountability, '') AS lea,
               coalesce(school_identifier_sea, '') AS sch, school_year,
               coalesce(bool_or(hispanic_latino_ethnicity), false) AS hisp
        FROM k12_enrollment GROUP BY ALL) h
  LEFT JOIN (SELECT p.student_identifier_state AS sid, coalesce(p.lea_identifier_sea_accountability, '') AS lea,
                    coalesce(p.school_identifier_sea, '') AS sch, p.school_year, count(*) AS n, min(l.o) AS one
             FROM k12_person_race p
             JOIN lkn l ON l.y = p.school_year AND l.t = 'REFRACE' AND l.i = upper(rtrim(p.race_type))
             GROUP BY ALL) r
    ON r.sid = h.sid AND r.lea = h.lea AND r.sch = h.sch AND r.school_year = h.school_year
)
"""

# Keyed copies of the student tables (null LEA or school read as '').
KEYED = """
e_all AS (SELECT *, coalesce(lea_identifier_sea_accountability, '') AS lea, coalesce(school_identifier_sea, '') AS sch
          FROM k12_enrollment),
e AS (SELECT * FROM e_all WHERE school_year = 2023),
ps AS (SELECT *, coalesce(lea_identifier_sea_accountability, '') AS lea, coalesce(school_identifier_sea, '') AS sch
       FROM person_status),
sp AS (SELECT *, coalesce(lea_identifier_sea_accountability, '') AS lea, coalesce(school_identifier_sea, '') AS sch
       FROM special_education),
di AS (SELECT *, coalesce(lea_identifier_sea_accountability, '') AS lea, coalesce(school_identifier_sea, '') AS sch
       FROM idea_disability),
tg AS (SELECT upper(trim(emaps_question_abbrv)) AS q, arg_min(response_value, toggle_response_id) AS v
       FROM toggle_responses GROUP BY 1),
cal AS (SELECT
  make_date(2022, CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 1, 2) AS INT),
                  CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 4, 2) AS INT)) AS ccd,
  make_date(2021, CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 1, 2) AS INT),
                  CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 4, 2) AS INT)) AS ccd_prev,
  coalesce(make_date(2022, CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 1, 2) AS INT),
                           CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 4, 2) AS INT)),
           DATE '2022-10-01') AS mem,
  CASE WHEN lower(trim((SELECT v FROM tg WHERE q = 'DEFEXREFPER'))) = 'false'
       THEN make_date(2022, CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTESTART'), 1, 2) AS INT),
                            CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTESTART'), 4, 2) AS INT))
       ELSE DATE '2022-07-01' END AS ex_lo,
  CASE WHEN lower(trim((SELECT v FROM tg WHERE q = 'DEFEXREFPER'))) = 'false'
       THEN make_date(2023, CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTEEND'), 1, 2) AS INT),
                            CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTEEND'), 4, 2) AS INT))
       ELSE DATE '2023-06-30' END AS ex_hi
)
"""

AS_OF = "DATE '2025-06-30'"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


def _age(birth: str, ref: str) -> str:
    n = (f"((year({ref}) * 10000 + month({ref}) * 100 + day({ref})) - "
         f"(year({birth}) * 10000 + month({birth}) * 100 + day({birth})))")
    return (f"CASE WHEN {birth} IS NULL OR ({ref}) IS NULL OR floor({n} / 10000) <= 0 THEN -1 "
            f"ELSE CAST(floor({n} / 10000) AS INT) END")


def _code(table: str, expr: str, filt: str | None = None, year: str = "e.school_year", missing: bool = True) -> str:
    if filt is None:
        q = f"(SELECT o FROM lkn WHERE lkn.y = {year} AND lkn.t = '{table.upper()}' AND lkn.i = upper(rtrim({expr})))"
    else:
        q = (f"(SELECT o FROM lkf WHERE lkf.y = {year} AND lkf.t = '{table.upper()}' AND lkf.f = '{filt}' "
             f"AND lkf.i = upper(rtrim({expr})))")
    return f"coalesce({q}, 'MISSING')" if missing else q


def _key(a: str, b: str) -> str:
    return f"{a}.student_identifier_state = {b}.student_identifier_state AND {a}.lea = {b}.lea AND {a}.sch = {b}.sch"


def _race(alias: str = "e", year: str = "e.school_year") -> str:
    return (f"coalesce((SELECT race_code FROM race r WHERE r.sid IS NOT DISTINCT FROM {alias}.student_identifier_state "
            f"AND r.lea = {alias}.lea AND r.sch = {alias}.sch AND r.school_year = {year}), 'MISSING')")


def _within(d: str, lo: str, hi: str) -> str:
    return f"({d} >= {lo} AND {d} <= coalesce({hi}, {AS_OF}))"


def _active(lo: str, hi: str, d: str) -> str:
    return f"({lo} <= {d} AND {d} <= coalesce({hi}, {AS_OF}))"


def _flag(v: str) -> str:
    return f"CASE WHEN {v} THEN 'Yes' WHEN NOT {v} THEN 'No' ELSE 'MISSING' END"


def _status_starts(flag: str, start: str) -> str:
    return (f"CASE WHEN EXISTS (SELECT 1 FROM ps WHERE {_key('ps', 'e')} AND ps.{flag} "
            f"AND {_within('ps.' + start, 'e.enrollment_entry_date', 'e.enrollment_exit_date')}) "
            f"THEN 'Yes' ELSE 'MISSING' END")


def _idea_begins(require_true: bool) -> str:
    t = " AND sp.idea_indicator" if require_true else ""
    return (f"CASE WHEN EXISTS (SELECT 1 FROM sp WHERE {_key('sp', 'e')}{t} AND "
            f"{_within('sp.program_participation_begin_date', 'e.enrollment_entry_date', 'e.enrollment_exit_date')}) "
            f"THEN 'Yes' ELSE 'MISSING' END")


IDS = "e.record_id, e.student_identifier_state, e.lea_identifier_sea_accountability, e.school_identifier_sea"
PRE = _with(XWALK, RACE, KEYED)

MEMBERSHIP_COUNT_SQL = PRE + f""",
pick AS (SELECT e.record_id AS erid, min(ps.record_id) AS prid FROM e JOIN ps ON {_key('ps', 'e')} GROUP BY 1)
SELECT {IDS}, {_age('e.birthdate', '(SELECT mem FROM cal)')} AS age,
       {_code('RefSex', 'e.sex')} AS sex_code, {_race()} AS race_code,
       {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code,
       {_flag('p.economic_disadvantage_status')} AS economic_disadvantage,
       {_code('RefFoodServiceEligibility', 'p.eligibility_status_for_school_food_service_programs')} AS lunch_code,
       1 AS student_count
FROM e LEFT JOIN pick ON pick.erid = e.record_id LEFT JOIN person_status p ON p.record_id = pick.prid
WHERE {_active('e.enrollment_entry_date', 'e.enrollment_exit_date', '(SELECT mem FROM cal)')}
  AND (upper(rtrim(e.grade_level)) IN ('PK', 'KG', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')
       OR (upper(rtrim(e.grade_level)) = '13' AND lower(trim((SELECT v FROM tg WHERE q = 'CCDGRADE13'))) = 'true')
       OR (upper(rtrim(e.grade_level)) = 'UG' AND lower(trim((SELECT v FROM tg WHERE q = 'CCDUNGRADED'))) = 'true')
       OR (upper(rtrim(e.grade_level)) = 'ABE' AND lower(trim((SELECT v FROM tg WHERE q = 'ADULTEDU'))) = 'true'))
"""

MEMBERSHIP_BY_SCHOOL_GRADE_RACE_SQL = f"""
SELECT school_identifier_sea, grade_code, race_code, count(DISTINCT student_identifier_state) AS students
FROM ({MEMBERSHIP_COUNT_SQL}) m GROUP BY ALL
"""

CHILD_COUNT_SQL = PRE + f""",
d AS (SELECT ccd AS d FROM cal),
spk AS (SELECT e.record_id AS erid, min(sp.record_id) AS srid FROM e JOIN sp ON {_key('sp', 'e')}
        WHERE {_active('sp.program_participation_begin_date', 'sp.program_participation_end_date', '(SELECT d FROM d)')}
        GROUP BY 1),
dik AS (SELECT e.record_id AS erid, min(di.record_id) AS drid FROM e JOIN di ON {_key('di', 'e')}
        WHERE di.school_year = 2023 AND di.is_primary_disability
          AND {_active('CAST(di.record_start_date_time AS DATE)', 'CAST(di.record_end_date_time AS DATE)', '(SELECT d FROM d)')}
        GROUP BY 1),
elk AS (SELECT e.record_id AS erid, min(ps.record_id) AS prid FROM e JOIN ps ON {_key('ps', 'e')}
        WHERE {_active('ps.english_learner_status_start_date', 'ps.english_learner_status_end_date', '(SELECT d FROM d)')}
        GROUP BY 1)
SELECT {IDS}, {_age('e.birthdate', '(SELECT d FROM d)')} AS age,
       {_code('RefSex', 'e.sex')} AS sex_code, {_race()} AS race_code,
       {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code,
       {_flag('p.english_learner_status')} AS english_learner,
       CASE WHEN s.idea_educational_environment_for_school_age IS NOT NULL
            THEN {_code('RefIDEAEducationalEnvironmentSchoolAge', 's.idea_educational_environment_for_school_age')}
            ELSE {_code('RefIDEAEducationalEnvironmentEC', 's.idea_educational_environment_for_early_childhood')} END
         AS environment_code,
       {_code('RefIDEADisabilityType', 'x.idea_disability_type_code')} AS disability_code,
       1 AS student_count
FROM e JOIN spk ON spk.erid = e.record_id JOIN special_education s ON s.record_id = spk.srid
JOIN dik ON dik.erid = e.record_id JOIN idea_disability x ON x.record_id = dik.drid
LEFT JOIN elk ON elk.erid = e.record_id LEFT JOIN person_status p ON p.record_id = elk.prid
WHERE {_active('e.enrollment_entry_date', 'e.enrollment_exit_date', '(SELECT d FROM d)')}
"""

EL_OCTOBER_COUNT_SQL = PRE + f""",
elk AS (SELECT e.record_id AS erid, min(ps.record_id) AS prid FROM e JOIN ps ON {_key('ps', 'e')}
        WHERE ps.english_learner_status
          AND {_active('ps.english_learner_status_start_date', 'ps.english_learner_status_end_date', "DATE '2022-10-01'")}
        GROUP BY 1)
SELECT {IDS}, {_code('RefLanguage', 'p.iso_639_2_native_language')} AS language_code, {_race()} AS race_code,
       CASE WHEN EXISTS (SELECT 1 FROM sp WHERE {_key('sp', 'e')} AND sp.idea_indicator AND
            {_active('sp.program_participation_begin_date', 'sp.program_participation_end_date', "DATE '2022-10-01'")})
            THEN 'Yes' ELSE 'No' END AS idea_indicator,
       {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code, 1 AS student_count
FROM e JOIN elk ON elk.erid = e.record_id JOIN person_status p ON p.record_id = elk.prid
WHERE {_active('e.enrollment_entry_date', 'e.enrollment_exit_date', "DATE '2022-10-01'")}
  AND upper(rtrim(e.grade_level)) IN ('KG', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12',
                                     '13', 'UG')
"""

EL_SCHOOL_YEAR_COUNT_SQL = PRE + f"""
SELECT {IDS}, {_race()} AS race_code, {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code,
       {_code('RefSex', 'e.sex')} AS sex_code, 1 AS student_count
FROM e
WHERE e.enrollment_entry_date <= DATE '2023-06-30' AND coalesce(e.enrollment_exit_date, {AS_OF}) >= DATE '2022-07-01'
  AND EXISTS (SELECT 1 FROM ps WHERE {_key('ps', 'e')} AND ps.english_learner_status
              AND ps.english_learner_status_start_date <= DATE '2023-06-30'
              AND coalesce(ps.english_learner_status_end_date, {AS_OF}) >= DATE '2022-07-01')
"""

HOMELESS_COUNT_SQL = PRE + f""",
hk AS (SELECT e.record_id AS erid, min(ps.record_id) AS prid FROM e JOIN ps ON {_key('ps', 'e')}
       WHERE ps.homelessness_status
         AND {_within('ps.homelessness_status_start_date', 'e.enrollment_entry_date', 'e.enrollment_exit_date')}
       GROUP BY 1)
SELECT {IDS}, {_age('e.birthdate', "DATE '2022-07-01'")} AS age,
       {_code('RefHomelessNighttimeResidence', 'p.homeless_night_time_residence')} AS residence_code,
       {_flag('p.homeless_unaccompanied_youth')} AS unaccompanied,
       CASE WHEN {_active('p.english_learner_status_start_date', 'p.english_learner_status_end_date',
                          'p.homelessness_status_start_date')}
            THEN {_flag('p.english_learner_status')} ELSE 'MISSING' END AS english_learner,
       CASE WHEN EXISTS (SELECT 1 FROM sp WHERE {_key('sp', 'e')} AND
            {_active('sp.program_participation_begin_date', 'sp.program_participation_end_date',
                     'p.homelessness_status_start_date')}) THEN 'Yes' ELSE 'No' END AS idea_indicator,
       {_race()} AS race_code, {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code, 1 AS student_count
FROM e JOIN hk ON hk.erid = e.record_id JOIN person_status p ON p.record_id = hk.prid
"""

SPECIAL_ED_EXIT_SQL = PRE + f""",
xk AS (SELECT e.record_id AS erid, min(sp.record_id) AS srid FROM e JOIN sp ON {_key('sp', 'e')}
       WHERE sp.program_participation_end_date BETWEEN (SELECT ex_lo FROM cal) AND (SELECT ex_hi FROM cal)
         AND {_active('e.enrollment_entry_date', 'e.enrollment_exit_date', 'sp.program_participation_end_date')}
       GROUP BY 1),
base AS (SELECT e.*, s.record_id AS special_education_record_id, s.program_participation_end_date AS ex,
                s.special_education_exit_reason AS reason
         FROM e JOIN xk ON xk.erid = e.record_id JOIN special_education s ON s.record_id = xk.srid),
dk AS (SELECT b.record_id AS erid, min(di.record_id) AS drid FROM base b JOIN di ON {_key('di', 'b')}
       WHERE di.is_primary_disability
         AND {_active('CAST(di.record_start_date_time AS DATE)', 'CAST(di.record_end_date_time AS DATE)', 'b.ex')}
       GROUP BY 1),
lk AS (SELECT b.record_id AS erid, min(ps.record_id) AS prid FROM base b JOIN ps ON {_key('ps', 'b')}
       WHERE {_active('ps.english_learner_status_start_date', 'ps.english_learner_status_end_date', 'b.ex')}
       GROUP BY 1)
SELECT {IDS.replace('e.', 'b.')}, b.special_education_record_id,
       {_age('b.birthdate', 'CASE WHEN b.ex < (SELECT ccd FROM cal) THEN (SELECT ccd_prev FROM cal) ELSE (SELECT ccd FROM cal) END')} AS age,
       {_code('RefSex', 'b.sex', year='b.school_year')} AS sex_code, {_race('b', 'b.school_year')} AS race_code,
       {_code('RefSpecialEducationExitReason', 'b.reason', year='b.school_year')} AS exit_reason_code,
       {_code('RefIDEADisabilityType', 'x.idea_disability_type_code', year='b.school_year')} AS disability_code,
       {_flag('p.english_learner_status')} AS english_learner, 1 AS student_count
FROM base b LEFT JOIN dk ON dk.erid = b.record_id LEFT JOIN idea_disability x ON x.record_id = dk.drid
LEFT JOIN lk ON lk.erid = b.record_id LEFT JOIN person_status p ON p.record_id = lk.prid
"""

GRADUATES_COMPLETERS_SQL = PRE + f"""
SELECT {IDS}, {_code('RefHighSchoolDiplomaType', 'e.high_school_diploma_type')} AS diploma_code, {_race()} AS race_code,
       {_status_starts('economic_disadvantage_status', 'economic_disadvantage_status_start_date')} AS economic,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_status_starts('homelessness_status', 'homelessness_status_start_date')} AS homeless,
       {_status_starts('migrant_status', 'migrant_status_start_date')} AS migrant,
       {_idea_begins(True)} AS idea_indicator, 1 AS student_count
FROM e
WHERE ((e.enrollment_entry_date BETWEEN DATE '2022-10-01' AND DATE '2023-09-30')
       OR (e.enrollment_entry_date < DATE '2022-10-01' AND coalesce(e.enrollment_exit_date, {AS_OF}) > DATE '2022-10-01'))
  AND e.high_school_diploma_type IS NOT NULL
"""

GRADUATION_COHORT_SQL = PRE + f"""
SELECT {IDS}, e.cohort_year, e.cohort_graduation_year, {_race()} AS race_code,
       {_status_starts('economic_disadvantage_status', 'economic_disadvantage_status_start_date')} AS economic,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_status_starts('homelessness_status', 'homelessness_status_start_date')} AS homeless,
       {_status_starts('program_type_foster_care', 'foster_care_program_participation_start_date')} AS foster_care,
       {_idea_begins(True)} AS idea_indicator, 1 AS student_count
FROM e
"""

DROPOUT_COUNT_SQL = PRE + f"""
SELECT {IDS}, {_code('RefGradeLevel', 'e.grade_level', '001210')} AS exit_grade_code,
       {_code('RefExitOrWithdrawalType', 'e.exit_or_withdrawal_type')} AS exit_code, {_race()} AS race_code,
       {_status_starts('economic_disadvantage_status', 'economic_disadvantage_status_start_date')} AS economic,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_status_starts('homelessness_status', 'homelessness_status_start_date')} AS homeless,
       {_status_starts('migrant_status', 'migrant_status_start_date')} AS migrant,
       {_idea_begins(False)} AS idea_indicator, 1 AS student_count
FROM e
"""

CHRONIC_ABSENCE_COUNT_SQL = PRE + f"""
SELECT {IDS}, e.number_of_days_absent AS days_absent, e.number_of_school_days AS school_days, {_race()} AS race_code,
       {_status_starts('homelessness_status', 'homelessness_status_start_date')} AS homeless,
       {_status_starts('program_type_section504', 'section504_program_participation_start_date')} AS section504,
       {_status_starts('economic_disadvantage_status', 'economic_disadvantage_status_start_date')} AS economic,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_idea_begins(False)} AS idea_indicator, 1 AS student_count
FROM e
"""

HS_GRAD_PS_ENROLLMENT_SQL = PRE + f"""
SELECT {IDS},
       CASE WHEN EXISTS (SELECT 1 FROM ps_enrollment p WHERE p.student_identifier_state = e.student_identifier_state
              AND coalesce(upper(rtrim(p.last_or_surname)), '') = coalesce(upper(rtrim(e.last_or_surname)), '')
              AND coalesce(p.birthdate, DATE '1900-01-01') = coalesce(e.birthdate, DATE '1900-01-01')
              AND CAST(p.entry_date AS DATE) >= coalesce(e.enrollment_exit_date, {AS_OF}))
            THEN 'Yes' ELSE 'No' END AS ps_enrolled,
       {_race()} AS race_code,
       {_status_starts('economic_disadvantage_status', 'economic_disadvantage_status_start_date')} AS economic,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_idea_begins(False)} AS idea_indicator, 1 AS student_count
FROM e WHERE e.high_school_diploma_type IS NOT NULL
"""

IMMIGRANT_COUNT_SQL = PRE + f"""
SELECT {IDS},
       {_status_starts('program_type_immigrant', 'immigrant_program_participation_start_date')} AS immigrant,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_race()} AS race_code, {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code, 1 AS student_count
FROM e
"""

MIGRANT_COUNT_SQL = PRE + f"""
SELECT {IDS},
       {_status_starts('migrant_status', 'migrant_status_start_date')} AS migrant,
       {_status_starts('english_learner_status', 'english_learner_status_start_date')} AS english_learner,
       {_idea_begins(False)} AS idea_indicator,
       {_race()} AS race_code, {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code, 1 AS student_count
FROM e
"""

STUDENT_REPORTING_RACE_SQL = _with(XWALK, RACE) + """
SELECT DISTINCT k.student_identifier_state, k.lea_identifier_sea_accountability, k.school_identifier_sea, k.school_year,
       coalesce(r.race_code, 'MISSING') AS race_code
FROM k12_enrollment k LEFT JOIN race r
  ON r.sid IS NOT DISTINCT FROM k.student_identifier_state AND r.lea = coalesce(k.lea_identifier_sea_accountability, '')
 AND r.sch = coalesce(k.school_identifier_sea, '') AND r.school_year IS NOT DISTINCT FROM k.school_year
"""

STUDENT_AGE_ON_DATE_SQL = _with(KEYED) + f"""
SELECT k.record_id,
  {_age('k.birthdate', "coalesce(make_date(k.school_year - 1, CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 1, 2) AS INT), CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 4, 2) AS INT)), make_date(k.school_year - 1, 10, 1))")} AS age
FROM k12_enrollment k
"""

ENROLLMENT_CODE_CONFORMANCE_SQL = _with(XWALK) + f"""
SELECT e.record_id,
  {_code('RefSex', 'e.sex', missing=False)} AS sex_code,
  {_code('RefGradeLevel', 'e.grade_level', '000100', missing=False)} AS grade_code,
  {_code('RefExitOrWithdrawalType', 'e.exit_or_withdrawal_type', missing=False)} AS exit_code,
  {_code('RefEnrollmentStatus', 'e.enrollment_status', missing=False)} AS status_code,
  {_code('RefEntryType', 'e.entry_type', missing=False)} AS entry_code,
  {_code('RefHighSchoolDiplomaType', 'e.high_school_diploma_type', missing=False)} AS diploma_code,
  {_code('RefFoodServiceEligibility', 'e.food_service_eligibility', missing=False)} AS food_code,
  {_code('RefLanguage', 'e.language_native', missing=False)} AS language_code
FROM k12_enrollment e
"""

CROSSWALK_ROLLOVER_SQL = _with(XWALK) + """
SELECT school_year, table_name, table_filter, input_code, output_code FROM xw
"""

CROSSWALK_AMBIGUITY_CHECK_SQL = """
SELECT school_year, upper(rtrim(table_name)) AS table_name, upper(rtrim(coalesce(table_filter, ''))) AS table_filter,
       upper(rtrim(input_code)) AS input_code, CAST(count(DISTINCT upper(rtrim(output_code))) AS INT) AS output_codes
FROM code_crosswalk WHERE input_code IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT upper(rtrim(output_code))) > 1
"""

REPORTING_CALENDAR_SQL = _with(KEYED) + """
SELECT y.school_year, make_date(y.school_year - 1, 7, 1) AS year_start, make_date(y.school_year, 6, 30) AS year_end,
  make_date(y.school_year - 1, CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 1, 2) AS INT),
            CAST(substr((SELECT v FROM tg WHERE q = 'CHDCTDTE'), 4, 2) AS INT)) AS child_count_date,
  coalesce(make_date(y.school_year - 1, CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 1, 2) AS INT),
            CAST(substr((SELECT v FROM tg WHERE q = 'MEMBERDTE'), 4, 2) AS INT)), make_date(y.school_year - 1, 10, 1))
    AS membership_date,
  CASE WHEN lower(trim((SELECT v FROM tg WHERE q = 'DEFEXREFPER'))) = 'false'
       THEN make_date(y.school_year - 1, CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTESTART'), 1, 2) AS INT),
                      CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTESTART'), 4, 2) AS INT))
       ELSE make_date(y.school_year - 1, 7, 1) END AS exit_start,
  CASE WHEN lower(trim((SELECT v FROM tg WHERE q = 'DEFEXREFPER'))) = 'false'
       THEN make_date(y.school_year, CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTEEND'), 1, 2) AS INT),
                      CAST(substr((SELECT v FROM tg WHERE q = 'DEFEXREFDTEEND'), 4, 2) AS INT))
       ELSE make_date(y.school_year, 6, 30) END AS exit_end,
  make_date(y.school_year - 1, 10, 1) AS grad_start, make_date(y.school_year, 9, 30) AS grad_end,
  CASE dayofweek(make_date(y.school_year - 1, 10, 1)) WHEN 6 THEN make_date(y.school_year - 1, 9, 30)
       WHEN 0 THEN make_date(y.school_year - 1, 10, 2) ELSE make_date(y.school_year - 1, 10, 1) END AS october_date
FROM (SELECT DISTINCT school_year FROM k12_enrollment WHERE school_year IS NOT NULL) y
"""

RACE_DIMENSION_SQL = """
WITH c AS (SELECT upper(rtrim(output_code)) AS k, arg_min(output_code, crosswalk_id) AS race_code
           FROM code_crosswalk WHERE upper(rtrim(table_name)) = 'REFRACE' AND output_code IS NOT NULL
             AND upper(rtrim(output_code)) <> 'MISSING' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS INT) AS race_id, race_code FROM c
UNION ALL SELECT -1, 'MISSING'
"""

IDEA_STATUS_DIMENSION_SQL = """
WITH s AS (SELECT upper(rtrim(table_name)) AS t, upper(rtrim(output_code)) AS k, arg_min(output_code, crosswalk_id) AS c
           FROM code_crosswalk WHERE output_code IS NOT NULL GROUP BY 1, 2),
a AS (SELECT 'Yes' AS idea_indicator_code UNION SELECT 'No' UNION SELECT 'MISSING'),
b AS (SELECT c AS exit_reason_code FROM s WHERE t = 'REFSPECIALEDUCATIONEXITREASON' UNION SELECT 'MISSING'),
c2 AS (SELECT c AS early_childhood_code FROM s WHERE t = 'REFIDEAEDUCATIONALENVIRONMENTEC' UNION SELECT 'MISSING'),
d AS (SELECT c AS school_age_code FROM s WHERE t = 'REFIDEAEDUCATIONALENVIRONMENTSCHOOLAGE' UNION SELECT 'MISSING')
SELECT DISTINCT * FROM a, b, c2, d
"""

ENROLLMENT_SUMMARY_BY_SCHOOL_SQL = """
SELECT lea_identifier_sea_accountability, school_identifier_sea, school_year, count(*) AS enrollments,
       count(DISTINCT student_identifier_state) AS students, 1.0 AS mean_count
FROM k12_enrollment GROUP BY 1, 2, 3
"""

DEMOGRAPHICS_SUMMARY_SQL = _with(XWALK, RACE) + f"""
SELECT k.school_year,
       coalesce((SELECT race_code FROM race r WHERE r.sid IS NOT DISTINCT FROM k.student_identifier_state
                 AND r.lea = coalesce(k.lea_identifier_sea_accountability, '') AND r.sch = coalesce(k.school_identifier_sea, '')
                 AND r.school_year IS NOT DISTINCT FROM k.school_year), 'MISSING') AS race_code,
       k.hispanic_latino_ethnicity AS hispanic, {_code('RefSex', 'k.sex', year='k.school_year')} AS sex_code,
       count(*) AS enrollments, count(*) AS student_count
FROM k12_enrollment k GROUP BY 1, 2, 3, 4
"""

DEMOGRAPHICS_REPORT_SQL = f"""
SELECT race_code, hispanic, sex_code, sum(enrollments)::BIGINT AS enrollments, sum(student_count)::BIGINT AS student_count
FROM ({DEMOGRAPHICS_SUMMARY_SQL}) s WHERE school_year = 2023 GROUP BY 1, 2, 3
"""

ENROLLMENT_TREND_SQL = """
SELECT school_year, count(*) AS enrollments, count(*) AS student_count FROM k12_enrollment
WHERE school_year BETWEEN 2020 AND 2024 GROUP BY 1 ORDER BY 1
"""

YEAR_TOTALS_SQL = """
SELECT school_year, count(*) AS enrollments, 1.0 AS mean_count, count(DISTINCT school_identifier_sea) AS schools
FROM k12_enrollment WHERE school_year = (SELECT max(school_year) FROM k12_enrollment) GROUP BY 1
"""

UNIQUE_STUDENTS_BY_DISTRICT_SQL = """
SELECT lea_identifier_sea_accountability, count(DISTINCT student_identifier_state) AS students, count(*) AS enrollments
FROM k12_enrollment WHERE school_year = 2023 GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

LEA_GRADE_REPORT_SQL = _with(XWALK) + f"""
SELECT lea_identifier_sea_accountability, school_year, grade_code, count(DISTINCT student_identifier_state) AS students,
       1.0 AS mean_count
FROM (SELECT e.*, {_code('RefGradeLevel', 'e.grade_level', '000100')} AS grade_code FROM k12_enrollment e
      WHERE e.school_year BETWEEN 2020 AND 2024) f
GROUP BY 1, 2, 3 HAVING count(DISTINCT student_identifier_state) > 100
"""

TOP_SCHOOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY enrollments DESC, school_identifier_sea, school_year) AS INT) AS rank,
       school_identifier_sea, school_year, enrollments
FROM (SELECT school_identifier_sea, school_year, count(*) AS enrollments FROM k12_enrollment
      WHERE school_identifier_sea IS NOT NULL GROUP BY 1, 2)
ORDER BY 1 LIMIT 10
"""

ORDERED_SAMPLE_SQL = """
SELECT record_id, student_identifier_state, school_identifier_sea, school_year, enrollment_entry_date
FROM k12_enrollment ORDER BY record_id LIMIT 100
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in [
        "code_crosswalk", "toggle_responses", "k12_organization", "k12_enrollment", "k12_person_race", "person_status",
        "special_education", "idea_disability", "discipline", "staff_assignment", "ps_enrollment", "ps_academic_award"])

DUPLICATE_KEY_CHECK_SQL = """
SELECT student_identifier_state, school_identifier_sea, enrollment_entry_date, count(*) AS occurrences
FROM k12_enrollment GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATEST_SCHOOL_VERSION_SQL = """
SELECT school_identifier_sea, CAST(school_record_start_date_time AS DATE) AS record_start_date,
       school_organization_name, record_id
FROM (SELECT *, row_number() OVER (PARTITION BY school_identifier_sea ORDER BY school_record_start_date_time DESC NULLS LAST,
                                   run_date_time DESC NULLS LAST, record_id DESC) AS rn
      FROM k12_organization WHERE school_identifier_sea IS NOT NULL)
WHERE rn = 1
"""

UPSERT_BY_KEY_SQL = """
SELECT * FROM k12_organization t WHERE t.school_year < 2025
  AND NOT EXISTS (SELECT 1 FROM k12_organization s WHERE s.school_year = 2025
                  AND s.school_identifier_sea = t.school_identifier_sea)
UNION ALL SELECT * FROM k12_organization WHERE school_year = 2025
"""

REQUIRED_VALUE_CHECK_SQL = """
WITH o AS (
  SELECT 'student_identifier_state' AS column_name, record_id FROM k12_enrollment
    WHERE student_identifier_state IS NULL OR trim(student_identifier_state) = '' OR upper(trim(student_identifier_state)) = 'MISSING'
  UNION ALL SELECT 'lea_identifier_sea_accountability', record_id FROM k12_enrollment
    WHERE lea_identifier_sea_accountability IS NULL OR trim(lea_identifier_sea_accountability) = '' OR upper(trim(lea_identifier_sea_accountability)) = 'MISSING'
  UNION ALL SELECT 'school_identifier_sea', record_id FROM k12_enrollment
    WHERE school_identifier_sea IS NULL OR trim(school_identifier_sea) = '' OR upper(trim(school_identifier_sea)) = 'MISSING'
  UNION ALL SELECT 'birthdate', record_id FROM k12_enrollment WHERE birthdate IS NULL
  UNION ALL SELECT 'sex', record_id FROM k12_enrollment WHERE sex IS NULL OR trim(sex) = '' OR upper(trim(sex)) = 'MISSING'
  UNION ALL SELECT 'last_or_surname', record_id FROM k12_enrollment
    WHERE last_or_surname IS NULL OR trim(last_or_surname) = '' OR upper(trim(last_or_surname)) = 'MISSING'
  UNION ALL SELECT 'grade_level', record_id FROM k12_enrollment
    WHERE grade_level IS NULL OR trim(grade_level) = '' OR upper(trim(grade_level)) = 'MISSING'),
c AS (SELECT unnest(['student_identifier_state', 'lea_identifier_sea_accountability', 'school_identifier_sea',
                     'birthdate', 'sex', 'last_or_surname', 'grade_level']) AS column_name)
SELECT c.column_name, count(o.record_id) AS offending,
       coalesce(list_sort(list(DISTINCT o.record_id) FILTER (WHERE o.record_id IS NOT NULL)), []::BIGINT[]) AS offending_ids
FROM c LEFT JOIN o USING (column_name) GROUP BY 1
"""

ORPHAN_CHECK_SQL = """
WITH ek AS (SELECT DISTINCT student_identifier_state AS sid, coalesce(lea_identifier_sea_accountability, '') AS lea,
                   coalesce(school_identifier_sea, '') AS sch FROM k12_enrollment),
sch AS (SELECT school_identifier_sea FROM k12_enrollment e WHERE school_identifier_sea IS NOT NULL
        AND school_identifier_sea NOT IN (SELECT school_identifier_sea FROM k12_organization WHERE school_identifier_sea IS NOT NULL)),
lea AS (SELECT lea_identifier_sea_accountability AS k FROM k12_enrollment WHERE lea_identifier_sea_accountability IS NOT NULL
        AND lea_identifier_sea_accountability NOT IN (SELECT lea_identifier_sea FROM k12_organization WHERE lea_identifier_sea IS NOT NULL)),
psk AS (SELECT student_identifier_state AS sid, coalesce(lea_identifier_sea_accountability, '') AS lea,
               coalesce(school_identifier_sea, '') AS sch FROM person_status),
spk AS (SELECT student_identifier_state AS sid, coalesce(lea_identifier_sea_accountability, '') AS lea,
               coalesce(school_identifier_sea, '') AS sch FROM special_education),
dsk AS (SELECT student_identifier_state AS sid, coalesce(lea_identifier_sea_accountability, '') AS lea,
               coalesce(school_identifier_sea, '') AS sch FROM discipline)
SELECT 'enrollment_school' AS check_name, count(*) AS orphan_rows, count(DISTINCT school_identifier_sea) AS orphan_keys FROM sch
UNION ALL SELECT 'enrollment_lea', count(*), count(DISTINCT k) FROM lea
UNION ALL SELECT 'person_status_student_key', count(*), count(DISTINCT (sid, lea, sch)) FROM psk
  WHERE sid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ek WHERE ek.sid = psk.sid AND ek.lea = psk.lea AND ek.sch = psk.sch)
UNION ALL SELECT 'special_education_student_key', count(*), count(DISTINCT (sid, lea, sch)) FROM spk
  WHERE sid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ek WHERE ek.sid = spk.sid AND ek.lea = spk.lea AND ek.sch = spk.sch)
UNION ALL SELECT 'discipline_student_key', count(*), count(DISTINCT (sid, lea, sch)) FROM dsk
  WHERE sid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ek WHERE ek.sid = dsk.sid AND ek.lea = dsk.lea AND ek.sch = dsk.sch)
"""

MAPPING_COVERAGE_SQL = _with(XWALK) + """,
m AS (SELECT DISTINCT upper(rtrim(output_code)) AS k FROM code_crosswalk
      WHERE upper(rtrim(table_name)) = 'REFRACE' AND output_code IS NOT NULL AND upper(rtrim(output_code)) <> 'MISSING')
SELECT y.school_year, (SELECT count(*) FROM m) AS members,
       (SELECT count(*) FROM m WHERE NOT EXISTS (SELECT 1 FROM xw WHERE xw.school_year = y.school_year
          AND upper(rtrim(xw.table_name)) = 'REFRACE' AND xw.input_code IS NOT NULL
          AND upper(rtrim(xw.output_code)) = m.k)) AS unmapped
FROM (SELECT DISTINCT school_year FROM xw) y
"""

LEA_VERSIONS = """
lv AS (
  SELECT * FROM (
    SELECT o.*, CAST(lea_record_start_date_time AS DATE) AS record_start_date,
           row_number() OVER (PARTITION BY lea_identifier_sea, CAST(lea_record_start_date_time AS DATE)
                              ORDER BY run_date_time DESC NULLS LAST, record_id DESC) AS rn
    FROM k12_organization o WHERE lea_identifier_sea IS NOT NULL) WHERE rn = 1
)
"""

DIM_LEAS_SQL = _with(XWALK, LEA_VERSIONS) + f""",
coded AS (
  SELECT lv.*, {_code('RefLeaType', 'lv.lea_type', year='lv.school_year')} AS lea_type_code,
         {_code('RefOperationalStatus', 'lv.lea_operational_status', '000174', year='lv.school_year')} AS operational_status_code,
         {_code('RefCharterLeaStatus', 'lv.lea_charter_lea_status', year='lv.school_year')} AS charter_code
  FROM lv)
SELECT lea_identifier_sea, record_start_date,
       CAST((SELECT min(b.record_start_date) FROM coded b WHERE b.lea_identifier_sea = c.lea_identifier_sea
          AND b.record_start_date > c.record_start_date) - INTERVAL 1 DAY AS DATE) AS record_end_date,
       lea_organization_name, lea_identifier_nces, lea_type_code, operational_status_code,
       CASE WHEN lea_charter_school_indicator AND lea_type_code IN ('RegularNotInSupervisoryUnion', 'IndependentCharterDistrict')
            THEN charter_code
            WHEN EXISTS (SELECT 1 FROM k12_organization WHERE lea_charter_school_indicator) THEN 'NOTCHR' ELSE 'NA' END
         AS charter_lea_status,
       lea_is_reported_federally AS reported_federally
FROM coded c
"""

DIM_K12_SCHOOLS_SQL = _with(XWALK) + f""",
sv AS (
  SELECT * FROM (
    SELECT o.*, CAST(school_record_start_date_time AS DATE) AS record_start_date,
           row_number() OVER (PARTITION BY school_identifier_sea, CAST(school_record_start_date_time AS DATE)
                              ORDER BY run_date_time DESC NULLS LAST, record_id DESC) AS rn
    FROM k12_organization o WHERE school_identifier_sea IS NOT NULL) WHERE rn = 1)
SELECT school_identifier_sea, record_start_date,
       coalesce(CAST((SELECT min(b.record_start_date) FROM sv b WHERE b.school_identifier_sea = s.school_identifier_sea
                  AND b.record_start_date > s.record_start_date) - INTERVAL 1 DAY AS DATE),
                CAST(school_record_end_date_time AS DATE)) AS record_end_date,
       school_organization_name, school_identifier_nces, lea_identifier_sea, ieu_identifier_sea,
       {_code('RefSchoolType', 's.school_type', year='s.school_year')} AS school_type_code,
       {_code('RefOperationalStatus', 's.school_operational_status', '000533', year='s.school_year')} AS operational_status_code,
       school_charter_school_indicator AS charter_school_indicator, school_is_reported_federally AS reported_federally
FROM sv s
"""

DIM_PEOPLE_STUDENTS_SQL = """
WITH g AS (
  SELECT student_identifier_state AS sid, coalesce(upper(rtrim(first_name)), '') AS f,
         coalesce(upper(rtrim(middle_name)), '') AS m, coalesce(upper(rtrim(last_or_surname)), '') AS l,
         coalesce(birthdate, DATE '1900-01-01') AS b, enrollment_entry_date AS s, enrollment_exit_date AS e,
         min(record_id) AS rid
  FROM k12_enrollment WHERE student_identifier_state IS NOT NULL GROUP BY ALL)
SELECT k.student_identifier_state, k.first_name, k.middle_name, k.last_or_surname, k.birthdate,
       g.s AS record_start_date,
       coalesce(g.e, CAST((SELECT min(x.s) FROM g x WHERE x.sid = g.sid AND x.s > g.s) - INTERVAL 1 DAY AS DATE))
         AS record_end_date
FROM g JOIN k12_enrollment k ON k.record_id = g.rid
"""

DIM_PEOPLE_STAFF_SQL = """
WITH g AS (
  SELECT staff_member_identifier_state AS sid, coalesce(upper(rtrim(first_name)), '') AS f,
         coalesce(upper(rtrim(middle_name)), '') AS m, coalesce(upper(rtrim(last_or_surname)), '') AS l,
         coalesce(birth_date, DATE '1900-01-01') AS b, coalesce(upper(rtrim(position_title)), '') AS t,
         CAST(record_start_date_time AS DATE) AS s, CAST(record_end_date_time AS DATE) AS e, min(record_id) AS rid
  FROM staff_assignment WHERE staff_member_identifier_state IS NOT NULL GROUP BY ALL)
SELECT k.staff_member_identifier_state, k.first_name, k.middle_name, k.last_or_surname, k.birth_date, k.position_title,
       g.s AS record_start_date,
       coalesce(g.e, CAST((SELECT min(x.s) FROM g x WHERE x.sid = g.sid AND x.s > g.s) - INTERVAL 1 DAY AS DATE))
         AS record_end_date
FROM g JOIN staff_assignment k ON k.record_id = g.rid
"""

K12_PS_PERSON_LINKAGE_SQL = """
SELECT k.record_id AS k12_record_id, p.record_id AS ps_record_id,
       coalesce(coalesce(upper(rtrim(k.first_name)), '') = coalesce(upper(rtrim(p.first_name)), '')
         AND coalesce(upper(rtrim(k.middle_name)), '') = coalesce(upper(rtrim(p.middle_name)), '')
         AND k.record_start_date_time < coalesce(p.record_end_date_time, TIMESTAMP '2025-06-30 00:00:00')
         AND coalesce(k.record_end_date_time, TIMESTAMP '2025-06-30 00:00:00') >= p.record_start_date_time, false)
         AS full_match
FROM k12_enrollment k JOIN ps_enrollment p
  ON k.student_identifier_state = p.student_identifier_state
 AND coalesce(upper(rtrim(k.last_or_surname)), '') = coalesce(upper(rtrim(p.last_or_surname)), '')
 AND coalesce(k.birthdate, DATE '1900-01-01') = coalesce(p.birthdate, DATE '1900-01-01')
"""

STAFF_COUNT_FACT_SQL = _with(XWALK, KEYED) + f"""
SELECT record_id, staff_member_identifier_state, lea_identifier_sea, school_identifier_sea,
       full_time_equivalency AS fte,
       {_code('RefK12StaffClassification', 's.k12_staff_classification', year='s.school_year')} AS classification_code,
       {_code('RefSpecialEducationStaffCategory', 's.special_education_staff_category', year='s.school_year')} AS sped_category_code,
       {_code('RefTeachingCredentialType', 's.teaching_credential_type', year='s.school_year')} AS credential_code,
       credential_issuance_date, credential_expiration_date, 1 AS staff_count
FROM staff_assignment s
WHERE s.school_year = 2023 AND {_active('s.assignment_start_date', 's.assignment_end_date', '(SELECT ccd FROM cal)')}
"""

PS_ENROLLMENT_FACT_SQL = _with(XWALK) + f"""
SELECT record_id, student_identifier_state, institution_ipeds_unit_id,
       {_code('RefSex', 'p.sex', year='p.school_year')} AS sex_code,
       {_code('RefAcademicTermDesignator', 'p.academic_term_designator', year='p.school_year')} AS term_code,
       {_code('RefPSExitOrWithdrawalType', 'p.postsecondary_exit_or_withdrawal_type', year='p.school_year')} AS exit_code,
       CAST(entry_date AS DATE) AS entry_date, CAST(exit_date AS DATE) AS exit_date, 1 AS enrollment_count
FROM ps_enrollment p
WHERE p.sex IS NULL OR {_code('RefSex', 'p.sex', year='p.school_year', missing=False)} IS NOT NULL
"""

PS_AWARD_FACT_SQL = _with(XWALK) + f""",
c AS (
  SELECT a.record_id AS aid, s.record_id AS sid, s.sex,
         CASE WHEN CAST(s.entry_date AS DATE) = CAST(a.entry_date AS DATE)
                   OR (a.academic_award_date IS NOT NULL AND CAST(a.academic_award_date AS DATE) >= CAST(s.entry_date AS DATE)
                       AND CAST(a.academic_award_date AS DATE) <= coalesce(CAST(s.exit_date AS DATE), {AS_OF})) THEN 1
              WHEN a.academic_award_date IS NOT NULL AND CAST(s.entry_date AS DATE) > CAST(a.academic_award_date AS DATE) THEN 2
              WHEN a.academic_award_date IS NOT NULL AND coalesce(CAST(s.exit_date AS DATE), {AS_OF}) < CAST(a.academic_award_date AS DATE) THEN 3
         END AS tier, CAST(s.entry_date AS DATE) AS se
  FROM ps_academic_award a JOIN ps_enrollment s
    ON s.student_identifier_state = a.student_identifier_state AND s.institution_ipeds_unit_id = a.institution_ipeds_unit_id),
best AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY aid ORDER BY tier,
                   CASE WHEN tier = 3 THEN NULL ELSE se END ASC, CASE WHEN tier = 3 THEN se END DESC, sid) AS rn
                 FROM c WHERE tier IS NOT NULL) WHERE rn = 1)
SELECT a.record_id, b.sid AS enrollment_record_id, a.student_identifier_state, a.institution_ipeds_unit_id,
       {_code('RefPescAwardLevelType', 'a.pesc_award_level_type', year='a.school_year')} AS award_level_code,
       CAST(a.academic_award_date AS DATE) AS award_date,
       {_code('RefSex', 'b.sex', year='a.school_year')} AS sex_code, 1 AS award_count
FROM ps_academic_award a LEFT JOIN best b ON b.aid = a.record_id
"""

SPECIAL_EDUCATION_FACT_SQL = _with(XWALK, KEYED) + f""",
m AS (SELECT sp.record_id AS srid, min(k.record_id) AS erid FROM sp JOIN e_all k ON {_key('k', 'sp')}
      AND k.enrollment_entry_date <= coalesce(sp.program_participation_end_date, {AS_OF})
      AND coalesce(k.enrollment_exit_date, {AS_OF}) >= sp.program_participation_begin_date GROUP BY 1)
SELECT s.record_id, m.erid AS enrollment_record_id, s.student_identifier_state,
       s.program_participation_begin_date AS begin_date, s.program_participation_end_date AS end_date,
       s.special_education_fte AS fte, {_flag('s.idea_indicator')} AS idea_indicator,
       {_code('RefSpecialEducationExitReason', 's.special_education_exit_reason', year='k.school_year')} AS exit_reason_code,
       CASE WHEN s.idea_educational_environment_for_school_age IS NOT NULL
            THEN {_code('RefIDEAEducationalEnvironmentSchoolAge', 's.idea_educational_environment_for_school_age', year='k.school_year')}
            ELSE {_code('RefIDEAEducationalEnvironmentEC', 's.idea_educational_environment_for_early_childhood', year='k.school_year')}
       END AS environment_code
FROM special_education s JOIN m ON m.srid = s.record_id JOIN k12_enrollment k ON k.record_id = m.erid
"""

DISCIPLINE_FACT_SQL = _with(XWALK, RACE, KEYED) + f""",
d AS (SELECT *, coalesce(lea_identifier_sea_accountability, '') AS lea, coalesce(school_identifier_sea, '') AS sch
      FROM discipline WHERE school_year = 2023),
m AS (SELECT d.record_id AS drid, min(k.record_id) AS erid FROM d JOIN e_all k ON {_key('k', 'd')}
      AND {_within('d.disciplinary_action_start_date', 'k.enrollment_entry_date', 'k.enrollment_exit_date')} GROUP BY 1)
SELECT d.record_id, m.erid AS enrollment_record_id, d.student_identifier_state, d.school_identifier_sea,
       {_code('RefDisciplinaryActionTaken', 'd.disciplinary_action_taken', year='d.school_year')} AS action_code,
       {_code('RefIdeaInterimRemoval', 'd.idea_interim_removal', year='d.school_year')} AS removal_code,
       {_code('RefIdeaInterimRemovalReason', 'd.idea_interim_removal_reason', year='d.school_year')} AS removal_reason_code,
       {_code('RefDisciplineMethodFirearms', 'd.discipline_method_firearm', year='d.school_year')} AS firearm_code,
       {_code('RefFirearmType', 'd.firearm_type', year='d.school_year')} AS firearm_type_code,
       coalesce(TRY_CAST(trim(d.duration_of_disciplinary_action) AS DECIMAL(9,2)), 0) AS duration,
       CASE WHEN EXISTS (SELECT 1 FROM ps WHERE {_key('ps', 'd')} AND ps.english_learner_status AND
            {_active('ps.english_learner_status_start_date', 'ps.english_learner_status_end_date', 'd.disciplinary_action_start_date')})
            THEN 'Yes' ELSE 'No' END AS english_learner,
       CASE WHEN EXISTS (SELECT 1 FROM sp WHERE {_key('sp', 'd')} AND
            {_active('sp.program_participation_begin_date', 'sp.program_participation_end_date', 'd.disciplinary_action_start_date')})
            THEN 'Yes' ELSE 'No' END AS idea_indicator,
       {_race('d', 'd.school_year')} AS race_code, 1 AS discipline_count
FROM d JOIN m ON m.drid = d.record_id
"""

RACE_BRIDGE_SQL = _with(XWALK) + """
SELECT DISTINCT k.record_id,
       coalesce(l.o, CASE WHEN k.hispanic_latino_ethnicity THEN 'HispanicorLatinoEthnicity' ELSE 'MISSING' END) AS race_code
FROM k12_enrollment k
LEFT JOIN k12_person_race p
  ON p.student_identifier_state = k.student_identifier_state
 AND coalesce(p.lea_identifier_sea_accountability, '') = coalesce(k.lea_identifier_sea_accountability, '')
 AND coalesce(p.school_identifier_sea, '') = coalesce(k.school_identifier_sea, '') AND p.school_year = k.school_year
 AND EXISTS (SELECT 1 FROM lkn WHERE lkn.y = p.school_year AND lkn.t = 'REFRACE' AND lkn.i = upper(rtrim(p.race_type)))
LEFT JOIN lkn l ON l.y = p.school_year AND l.t = 'REFRACE' AND l.i = upper(rtrim(p.race_type))
"""

DISABILITY_BRIDGE_SQL = _with(XWALK, KEYED) + f"""
SELECT DISTINCT e.record_id, coalesce(x.code, 'MISSING') AS disability_code
FROM e LEFT JOIN (
  SELECT di.*, {_code('RefIDEADisabilityType', 'di.idea_disability_type_code', year='di.school_year')} AS code FROM di
  WHERE di.school_year = 2023
    AND {_active('CAST(di.record_start_date_time AS DATE)', 'CAST(di.record_end_date_time AS DATE)', '(SELECT ccd FROM cal)')}) x
  ON {_key('x', 'e')}
"""



def _school_at(d: str) -> str:
    return (f"FROM sch WHERE sch.school_identifier_sea = k.school_identifier_sea "
            f"AND {_active('sch.record_start_date', 'sch.record_end_date', d)}")


def _lea_at(c: str) -> str:
    return (f"(SELECT min(record_start_date) FROM lea WHERE lea.lea_identifier_sea = k.{c} "
            f"AND {_active('lea.record_start_date', 'lea.record_end_date', 'k.enrollment_entry_date')})")


_TIERS = ["k.enrollment_entry_date", "k.enrollment_exit_date", "make_date(k.school_year, 6, 30)"]

K12_ENROLLMENT_FACT_SQL = (
    "WITH sch AS (" + DIM_K12_SCHOOLS_SQL + "), lea AS (" + DIM_LEAS_SQL + ")\nSELECT k.record_id, coalesce("
    + ", ".join(f"(SELECT min(record_start_date) {_school_at(d)})" for d in _TIERS) + ") AS school_version_start, "
    + ", ".join(f"{_lea_at(c)} AS {r}_lea_version_start" for r, c in [
        ("accountability", "lea_identifier_sea_accountability"), ("attendance", "lea_identifier_sea_attendance"),
        ("funding", "lea_identifier_sea_funding"), ("graduation", "lea_identifier_sea_graduation"),
        ("iep", "lea_identifier_sea_individualized_education_program"),
        ("membership_resident", "lea_identifier_sea_membership_resident")])
    + ", coalesce(CASE "
    + " ".join(f"WHEN (SELECT min(record_start_date) {_school_at(d)}) IS NOT NULL "
               f"THEN (SELECT arg_min(ieu_identifier_sea, record_start_date) {_school_at(d)})" for d in _TIERS)
    + " END, (SELECT arg_min(ieu_identifier_sea, record_id) FROM k12_organization o "
      "WHERE o.lea_identifier_sea = k.lea_identifier_sea_accountability)) AS ieu_identifier_sea, "
      "k.enrollment_entry_date AS entry_date, k.enrollment_exit_date AS exit_date, k.full_time_equivalency AS fte "
      "FROM k12_enrollment k"
)

DIM_PEOPLE_UNIFIED_SQL = """
WITH k AS (
  SELECT record_id AS rid, student_identifier_state AS sid, coalesce(upper(rtrim(first_name)), '') AS f,
         coalesce(upper(rtrim(middle_name)), '') AS m, coalesce(upper(rtrim(last_or_surname)), '') AS l,
         coalesce(birthdate, DATE '1900-01-01') AS b, CAST(record_start_date_time AS DATE) AS s,
         coalesce(CAST(record_end_date_time AS DATE), DATE '2025-06-30') AS e,
         first_name, middle_name, coalesce(last_or_surname, 'MISSING') AS last_t, birthdate
  FROM k12_enrollment
  WHERE student_identifier_state IS NOT NULL AND upper(coalesce(data_collection_name, '')) NOT LIKE '%DSCP%'),
p AS (
  SELECT record_id AS rid, student_identifier_state AS sid, coalesce(upper(rtrim(first_name)), '') AS f,
         coalesce(upper(rtrim(middle_name)), '') AS m, coalesce(upper(rtrim(last_or_surname)), '') AS l,
         coalesce(birthdate, DATE '1900-01-01') AS b, CAST(record_start_date_time AS DATE) AS s,
         coalesce(CAST(record_end_date_time AS DATE), DATE '2025-06-30') AS e,
         first_name, middle_name, coalesce(last_or_surname, 'MISSING') AS last_t, birthdate
  FROM ps_enrollment WHERE student_identifier_state IS NOT NULL),
kl AS (SELECT k.*, EXISTS (SELECT 1 FROM p WHERE p.sid = k.sid AND p.b = k.b AND p.f = k.f AND p.m = k.m
                           AND p.l = k.l AND k.s < p.e AND k.e >= p.s) AS linked FROM k),
kv AS (SELECT sid, f, m, l, b, s, bool_or(linked) AS linked,
              min({'r': rid, 'fn': first_name, 'mn': middle_name, 'ln': last_t, 'bd': birthdate}) AS t
       FROM kl GROUP BY sid, f, m, l, b, s),
kv2 AS (SELECT * FROM kv WHERE linked OR NOT EXISTS (
          SELECT 1 FROM kv x WHERE x.linked AND x.sid = kv.sid AND x.b = kv.b AND x.s = kv.s)),
pv AS (SELECT sid, f, m, l, b, s, min({'r': rid, 'fn': first_name, 'mn': middle_name, 'ln': last_t, 'bd': birthdate}) AS t
       FROM p WHERE NOT EXISTS (SELECT 1 FROM k WHERE p.sid = k.sid AND p.b = k.b AND p.f = k.f AND p.m = k.m
                                AND p.l = k.l AND k.s < p.e AND k.e >= p.s)
       GROUP BY sid, f, m, l, b, s),
people AS (
  SELECT sid AS k12_student_identifier_state, CASE WHEN linked THEN sid END AS ps_student_identifier_state,
         t.fn AS first_name, t.mn AS middle_name, t.ln AS last_or_surname, t.bd AS birthdate,
         true AS is_active_k12_student, linked AS is_active_ps_student, s AS record_start_date, sid AS person
  FROM kv2
  UNION ALL
  SELECT NULL, sid, t.fn, t.mn, t.ln, t.bd, false, true, s, sid FROM pv)
SELECT k12_student_identifier_state, ps_student_identifier_state, first_name, middle_name, last_or_surname, birthdate,
       is_active_k12_student, is_active_ps_student, record_start_date,
       CAST((SELECT min(x.record_start_date) FROM people x WHERE x.person = people.person
             AND x.record_start_date > people.record_start_date) - INTERVAL 1 DAY AS DATE) AS record_end_date
FROM people
"""


_SPELL_YEAR = ("CAST(year(x.program_participation_begin_date) + CASE WHEN month(x.program_participation_begin_date) >= 7 "
               "THEN 1 ELSE 0 END AS SMALLINT)")

UNMAPPED_SOURCE_CODES_SQL = _with(XWALK) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{ct}' AS code_table,
       {"school_year" if t != "special_education" else _SPELL_YEAR} AS school_year,
       {c} AS source_code, count(*) AS rows
FROM {t} x WHERE {c} IS NOT NULL
  AND {_code(ct, 'x.' + c, f, year=('x.school_year' if t != 'special_education' else _SPELL_YEAR), missing=False)} IS NULL
GROUP BY 1, 2, 3, 4, 5""" for t, c, ct, f in [
        ("k12_enrollment", "sex", "RefSex", None), ("k12_enrollment", "grade_level", "RefGradeLevel", "000100"),
        ("k12_enrollment", "enrollment_status", "RefEnrollmentStatus", None),
        ("k12_enrollment", "entry_type", "RefEntryType", None),
        ("k12_enrollment", "exit_or_withdrawal_type", "RefExitOrWithdrawalType", None),
        ("k12_person_race", "race_type", "RefRace", None),
        ("special_education", "special_education_exit_reason", "RefSpecialEducationExitReason", None),
        ("idea_disability", "idea_disability_type_code", "RefIDEADisabilityType", None),
        ("discipline", "disciplinary_action_taken", "RefDisciplinaryActionTaken", None),
        ("staff_assignment", "k12_staff_classification", "RefK12StaffClassification", None),
        ("ps_enrollment", "sex", "RefSex", None)])

CHRONICALLY_ABSENT_COUNT_SQL = (CHRONIC_ABSENCE_COUNT_SQL.rstrip().removesuffix("FROM e").rstrip()
                                + "\nFROM e WHERE e.number_of_school_days > 0"
                                + " AND e.number_of_days_absent / e.number_of_school_days >= 0.10\n")
