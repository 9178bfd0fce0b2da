"""Reference SQL (DuckDB dialect) for the student-table jobs, used by the tests.

Each constant states in plain SQL what one job returns, over the table
registered as the view ``student_performance``. The shared stages are CTEs:
``d`` distinct rows, ``c`` complete rows, ``o`` oriented rows, ``t`` rows
after exact sequential trimming, ``z`` the z-scored table.
"""

from __future__ import annotations

# Columns of the raw table in schema order.
STUDENT_COLUMNS = (
    "RecordId", "StudentId", "SchoolId", "Term", "CourseCode", "StudyHours", "Attendance",
    "ExamScore", "AssignmentCompletion", "Discussions", "Motivation", "StressLevel",
    "OnlineCourses", "Internet", "Age", "Gender", "FinalGrade", "SubmittedAt", "TeacherNote",
)
# Numeric measures trimmed in this order (every int/double column but the label).
TRIM_COLUMNS = (
    "StudyHours", "Attendance", "ExamScore", "AssignmentCompletion", "Discussions",
    "Motivation", "StressLevel", "OnlineCourses", "Internet", "Age",
)
# Numeric columns of the trimmed table, labels included.
TRIMMED_NUMERIC = (*TRIM_COLUMNS, "FinalGrade", "FinalGrade_Goc")


def _complete_condition() -> str:
    parts = [f"{c} IS NOT NULL" for c in STUDENT_COLUMNS] + ["NOT isnan(Attendance)"]
    return " AND ".join(parts)


def _trim_chain(source: str, method: str = "disc") -> str:
    ctes, prev = [], source
    for i, c in enumerate(TRIM_COLUMNS, start=1):
        ctes.append(f"f{i} AS (SELECT quantile_{method}({c}, 0.25) AS q1, "
                    f"quantile_{method}({c}, 0.75) AS q3 FROM {prev})")
        ctes.append(f"t{i} AS (SELECT {prev}.* FROM {prev}, f{i} WHERE {prev}.{c} BETWEEN "
                    f"f{i}.q1 - 1.5 * (f{i}.q3 - f{i}.q1) AND f{i}.q3 + 1.5 * (f{i}.q3 - f{i}.q1))")
        prev = f"t{i}"
    ctes.append(f"t AS (SELECT * FROM {prev})")
    return ",\n".join(ctes)


def _scaler_cte() -> str:
    stats = []
    for c in TRIMMED_NUMERIC:
        stats.append(f"avg({c}) AS m_{c}")
        stats.append(f"CASE WHEN coalesce(stddev_samp({c}), 0) = 0 THEN 1.0 "
                     f"ELSE stddev_samp({c}) END AS s_{c}")
    zs = ", ".join(f"(t.{c} - s.m_{c}) / s.s_{c} AS {c}_z" for c in TRIMMED_NUMERIC)
    return (f"s AS (SELECT {', '.join(stats)} FROM t),\n"
            f"z AS (SELECT t.*, {zs} FROM t, s)")


DISTINCT_CTE = "d AS (SELECT DISTINCT * FROM student_performance)"
COMPLETE_CTE = f"c AS (SELECT * FROM d WHERE {_complete_condition()})"
ORIENT_CTE = (
    "r AS (SELECT count(*) AS n, CASE WHEN var_pop(ExamScore) > 0 AND var_pop(FinalGrade) > 0 "
    "THEN corr(ExamScore, FinalGrade) END AS r FROM c),\n"
    "o AS (SELECT c.* REPLACE (CASE WHEN r.r < -0.5 THEN 3 - c.FinalGrade ELSE c.FinalGrade END "
    "AS FinalGrade), c.FinalGrade AS FinalGrade_Goc FROM c, r)")

ORIENTED_PREFIX = f"WITH {DISTINCT_CTE},\n{COMPLETE_CTE},\n{ORIENT_CTE}"
TRIMMED_PREFIX = f"{ORIENTED_PREFIX},\n{_trim_chain('o')}"
ZSCORED_PREFIX = f"{TRIMMED_PREFIX},\n{_scaler_cte()}"


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM student_performance"

COMPLETE_ROWS_SQL = f"WITH {DISTINCT_CTE},\n{COMPLETE_CTE}\nSELECT * FROM c"

REVERSED_LABEL_SQL = (
    f"WITH {DISTINCT_CTE},\n{COMPLETE_CTE}\n"
    "SELECT c.* REPLACE (3 - FinalGrade AS FinalGrade), FinalGrade AS FinalGrade_Goc FROM c")

ORIENTED_ROWS_SQL = f"{ORIENTED_PREFIX}\nSELECT * FROM o"

ORIENTATION_REPORT_SQL = (
    f"{ORIENTED_PREFIX},\n"
    "a AS (SELECT CASE WHEN var_pop(ExamScore) > 0 AND var_pop(FinalGrade) > 0 "
    "THEN corr(ExamScore, FinalGrade) END AS r FROM o)\n"
    "SELECT CAST(r.n AS BIGINT) AS n, r.r AS corr_before, coalesce(r.r < -0.5, false) AS flipped, "
    "a.r AS corr_after FROM r, a")

ATTENDANCE_IN_RANGE_SQL = (
    f"WITH {DISTINCT_CTE},\n{COMPLETE_CTE}\nSELECT * FROM c WHERE Attendance BETWEEN 0 AND 100")

TRIMMED_ROWS_SQL = f"{TRIMMED_PREFIX}\nSELECT * FROM t"

ZSCORED_ROWS_SQL = f"{ZSCORED_PREFIX}\nSELECT * FROM z"

SCALER_SQL = f"{TRIMMED_PREFIX},\n{_scaler_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column, m_{c} AS mean, s_{c} AS std FROM s"
    for i, c in enumerate(TRIMMED_NUMERIC, start=1))

# Spark type names of the raw columns.
STUDENT_TYPES = {
    "RecordId": "bigint", "StudentId": "bigint", "SchoolId": "bigint", "Term": "string",
    "CourseCode": "string", "StudyHours": "int", "Attendance": "double", "ExamScore": "int",
    "AssignmentCompletion": "int", "Discussions": "int", "Motivation": "int",
    "StressLevel": "int", "OnlineCourses": "int", "Internet": "int", "Age": "int",
    "Gender": "string", "FinalGrade": "int", "SubmittedAt": "timestamp", "TeacherNote": "string",
}

MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column, '{STUDENT_TYPES[c]}' AS dtype, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing FROM student_performance"
    for i, c in enumerate(STUDENT_COLUMNS, start=1))

DUPLICATE_REPORT_SQL = (
    "SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct, "
    "CAST(n_rows - n_distinct AS BIGINT) AS n_duplicates FROM "
    "(SELECT (SELECT count(*) FROM student_performance) AS n_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM student_performance)) AS n_distinct)")

EXAM_GRADE_CORRELATION_SQL = (
    f"WITH {DISTINCT_CTE},\n"
    "p AS (SELECT ExamScore, FinalGrade FROM d WHERE ExamScore IS NOT NULL AND FinalGrade IS NOT NULL)\n"
    "SELECT CAST(count(*) AS BIGINT) AS n_pairs, CASE WHEN var_pop(ExamScore) > 0 AND "
    "var_pop(FinalGrade) > 0 THEN corr(ExamScore, FinalGrade) END AS corr FROM p")

IQR_FENCES_SQL = f"{ORIENTED_PREFIX},\n" + ",\n".join(
    f"g{i} AS (SELECT '{c}' AS column, quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM o)"
    for i, c in enumerate(TRIM_COLUMNS)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT g{i}.column, g{i}.q1::DOUBLE AS q1, g{i}.q3::DOUBLE AS q3, (g{i}.q3 - g{i}.q1)::DOUBLE AS iqr, "
    f"(g{i}.q1 - 1.5 * (g{i}.q3 - g{i}.q1))::DOUBLE AS lower, (g{i}.q3 + 1.5 * (g{i}.q3 - g{i}.q1))::DOUBLE AS upper, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM o WHERE o.{c} < g{i}.q1 - 1.5 * (g{i}.q3 - g{i}.q1) "
    f"OR o.{c} > g{i}.q3 + 1.5 * (g{i}.q3 - g{i}.q1)) AS n_outside FROM g{i}"
    for i, c in enumerate(TRIM_COLUMNS))


def _outlier_report_sql() -> str:
    rows = []
    prev = "o"
    for i, c in enumerate(TRIM_COLUMNS, start=1):
        rows.append(
            f"SELECT {i} AS step, '{c}' AS column, f{i}.q1::DOUBLE AS q1, f{i}.q3::DOUBLE AS q3, "
            f"(f{i}.q3 - f{i}.q1)::DOUBLE AS iqr, (f{i}.q1 - 1.5 * (f{i}.q3 - f{i}.q1))::DOUBLE AS lower, "
            f"(f{i}.q3 + 1.5 * (f{i}.q3 - f{i}.q1))::DOUBLE AS upper, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {prev}) AS n_before, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {prev}) - (SELECT CAST(count(*) AS BIGINT) FROM t{i}) AS n_outliers, "
            f"CASE WHEN (SELECT count(*) FROM o) = 0 THEN NULL ELSE 100.0 * ((SELECT count(*) FROM {prev}) - "
            f"(SELECT count(*) FROM t{i})) / (SELECT count(*) FROM o) END AS pct FROM f{i}")
        prev = f"t{i}"
    return f"{TRIMMED_PREFIX}\n" + "\nUNION ALL\n".join(rows)


OUTLIER_REPORT_SQL = _outlier_report_sql()

REMOVAL_SUMMARY_SQL = (
    f"{TRIMMED_PREFIX}\nSELECT CAST(a AS BIGINT) AS n_before, CAST(b AS BIGINT) AS n_after, "
    "CAST(a - b AS BIGINT) AS n_removed, CASE WHEN a = 0 THEN NULL ELSE 100.0 * (a - b) / a END AS pct "
    "FROM (SELECT (SELECT count(*) FROM o) AS a, (SELECT count(*) FROM t) AS b)")

STAGE_ROW_COUNTS_SQL = (
    f"{TRIMMED_PREFIX}\n"
    "SELECT 1 AS position, 'raw' AS stage, CAST((SELECT count(*) FROM student_performance) AS BIGINT) AS n\n"
    "UNION ALL SELECT 2, 'distinct', CAST((SELECT count(*) FROM d) AS BIGINT)\n"
    "UNION ALL SELECT 3, 'complete', CAST((SELECT count(*) FROM c) AS BIGINT)\n"
    "UNION ALL SELECT 4, 'oriented', CAST((SELECT count(*) FROM o) AS BIGINT)\n"
    "UNION ALL SELECT 5, 'trimmed', CAST((SELECT count(*) FROM t) AS BIGINT)")

GRADE_DISTRIBUTION_SQL = (
    f"{TRIMMED_PREFIX}\nSELECT FinalGrade, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY FinalGrade")

GRADE_IMBALANCE_SQL = (
    f"{TRIMMED_PREFIX},\nk AS (SELECT FinalGrade, count(*) AS cnt FROM t GROUP BY FinalGrade)\n"
    "SELECT CAST(count(*) AS BIGINT) AS n_classes, CAST(max(cnt) AS BIGINT) AS max_count, "
    "CAST(min(cnt) AS BIGINT) AS min_count, max(cnt)::DOUBLE / min(cnt) AS ratio, "
    "coalesce(max(cnt)::DOUBLE / min(cnt) > 3, false) AS imbalanced FROM k")

GRADE_DISTRIBUTION_BY_TERM_SQL = (
    f"{TRIMMED_PREFIX}\nSELECT Term, FinalGrade, CAST(count(*) AS BIGINT) AS count, "
    "count(*) / sum(count(*)) OVER (PARTITION BY Term) AS share FROM t GROUP BY Term, FinalGrade")

GRADE_BALANCE_BY_SCHOOL_SQL = (
    f"{TRIMMED_PREFIX},\nk AS (SELECT SchoolId, FinalGrade, count(*) AS cnt FROM t GROUP BY SchoolId, FinalGrade)\n"
    "SELECT SchoolId, CAST(sum(cnt) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_classes, "
    "CAST(max(cnt) AS BIGINT) AS max_count, CAST(min(cnt) AS BIGINT) AS min_count, "
    "max(cnt)::DOUBLE / min(cnt) AS ratio, max(cnt)::DOUBLE / min(cnt) > 3 AS imbalanced "
    "FROM k GROUP BY SchoolId")


def _target_corr_rows(source: str, group: str | None = None) -> str:
    rows = []
    for i, c in enumerate(TRIM_COLUMNS, start=1):
        sel = f"{group}, " if group else ""
        corr = (f"CASE WHEN coalesce(stddev_samp({c}), 0) = 0 THEN 0.0 "
                f"WHEN var_pop(FinalGrade) > 0 THEN corr({c}, FinalGrade) END")
        extra = "CAST(count(*) AS BIGINT) AS n, " if group else ""
        grp = f" GROUP BY {group}" if group else ""
        rows.append(f"SELECT {sel}{i} AS position, '{c}' AS feature, {extra}{corr} AS corr "
                    f"FROM {source}{grp}")
    return "\nUNION ALL\n".join(rows)


GRADE_CORRELATIONS_SQL = (
    f"{TRIMMED_PREFIX},\nq AS ({_target_corr_rows('t')})\n"
    "SELECT position, feature, corr FROM q WHERE corr IS NOT NULL")

RANK_GRADE_CORRELATIONS_SQL = (
    f"{TRIMMED_PREFIX},\nq AS ({_target_corr_rows('t')})\n"
    "SELECT CAST(row_number() OVER (ORDER BY abs(round(corr, 12)) DESC, position) AS INTEGER) AS rank, "
    "feature, corr FROM q WHERE corr IS NOT NULL")

TOP_GRADE_FEATURES_SQL = (
    f"SELECT * FROM ({RANK_GRADE_CORRELATIONS_SQL}) WHERE rank <= 10")

SELECT_GRADE_FEATURES_SQL = (
    f"SELECT * FROM ({RANK_GRADE_CORRELATIONS_SQL}) WHERE abs(corr) > 0.1")

GRADE_FEATURE_RANKING_SQL = (
    f"{ORIENTED_PREFIX},\nq AS ({_target_corr_rows('o')})\n"
    "SELECT CAST(row_number() OVER (ORDER BY abs(round(corr, 12)) DESC, position) AS INTEGER) AS rank, "
    "feature, corr FROM q WHERE corr IS NOT NULL")

GRADE_CORRELATIONS_BY_SCHOOL_SQL = (
    f"{TRIMMED_PREFIX},\nq AS ({_target_corr_rows('t', 'SchoolId')})\n"
    "SELECT SchoolId, feature, n, corr FROM q WHERE corr IS NOT NULL")

# Columns of the heatmap: six attributes and the label (Discussions is not drawn).
HEATMAP_COLUMNS = ("StudyHours", "Attendance", "AssignmentCompletion", "ExamScore",
                   "Motivation", "StressLevel", "FinalGrade")

CORRELATION_MATRIX_SQL = f"{TRIMMED_PREFIX}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM t"
    for a in HEATMAP_COLUMNS for b in HEATMAP_COLUMNS)

PREVIEW_SQL = (
    f"{ZSCORED_PREFIX}\nSELECT RecordId, SubmittedAt, "
    + ", ".join(f"{c}_z" for c in TRIMMED_NUMERIC)
    + " FROM z ORDER BY RecordId, SubmittedAt LIMIT 5")

STORED_GRADE_COUNTS_SQL = (
    "SELECT FinalGrade, CAST(count(*) AS BIGINT) AS count "
    "FROM (SELECT DISTINCT * FROM student_performance) GROUP BY FinalGrade")

CURRENT_RECORDS_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM student_performance) "
    "QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY SubmittedAt DESC) = 1")

GRADE_CORRELATIONS_BY_TERM_SQL = (
    f"{TRIMMED_PREFIX},\nq AS ({_target_corr_rows('t', 'Term')})\n"
    "SELECT Term, feature, n, corr FROM q WHERE corr IS NOT NULL")

CORRECTION_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM student_performance),\n"
    "r AS (SELECT RecordId, count(*) AS versions, "
    "arg_min(struct_pack(SchoolId, Term, ExamScore, Attendance, FinalGrade), SubmittedAt) AS f, "
    "arg_max(struct_pack(SchoolId, Term, ExamScore, Attendance, FinalGrade), SubmittedAt) AS l "
    "FROM d GROUP BY RecordId HAVING count(*) > 1)\n"
    "SELECT l.SchoolId AS SchoolId, l.Term AS Term, CAST(count(*) AS BIGINT) AS n_corrected, "
    "CAST(sum(versions - 1) AS BIGINT) AS n_corrections, "
    "CAST(count_if(f.ExamScore IS DISTINCT FROM l.ExamScore) AS BIGINT) AS n_ExamScore_changed, "
    "CAST(count_if(f.Attendance IS DISTINCT FROM l.Attendance) AS BIGINT) AS n_Attendance_changed, "
    "CAST(count_if(f.FinalGrade IS DISTINCT FROM l.FinalGrade) AS BIGINT) AS n_FinalGrade_changed "
    "FROM r GROUP BY l.SchoolId, l.Term")

NUMERIC_COLUMNS_SQL = (
    "WITH s AS (SELECT column_name, column_type, row_number() OVER () AS ordinal "
    "FROM (DESCRIBE student_performance))\n"
    "SELECT CAST(row_number() OVER (ORDER BY ordinal) AS INTEGER) AS position, "
    "column_name AS column, CASE column_type WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS type, "
    "column_name <> 'FinalGrade' AS trimmed FROM s WHERE column_type IN ('INTEGER', 'DOUBLE')")

STUDENT_PROGRESS_SQL = (
    f"{TRIMMED_PREFIX},\n"
    "p AS (SELECT StudentId, Term, CAST(FinalGrade AS HUGEINT) AS y, "
    "CAST((CAST(substr(Term, 1, 4) AS INTEGER) - 2000) * 2 + CAST(substr(Term, 7, 1) AS INTEGER) - 1 "
    "AS HUGEINT) AS x FROM t QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY SubmittedAt DESC) = 1),\n"
    "s AS (SELECT StudentId, count(*) AS n, min(Term) AS first_term, max(Term) AS last_term, "
    "avg(y) AS mean_grade, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy "
    "FROM p GROUP BY StudentId)\n"
    "SELECT StudentId, CAST(n AS BIGINT) AS n, first_term, last_term, mean_grade, "
    "CASE WHEN n * sxx - sx * sx > 0 THEN CAST(n * sxy - sx * sy AS DOUBLE) / "
    "CAST(n * sxx - sx * sx AS DOUBLE) END AS grade_trend FROM s")

LATE_SUBMISSION_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM student_performance),\n"
    "r AS (SELECT d.SchoolId, d.Term, c.EndDate, date_diff('day', c.EndDate, CAST(d.SubmittedAt AS DATE)) AS days "
    "FROM d LEFT JOIN term_calendar c USING (Term))\n"
    "SELECT SchoolId, Term, count(*) AS n, CASE WHEN count(EndDate) > 0 THEN count_if(days >= 30) END AS n_late, "
    "CASE WHEN count(EndDate) > 0 THEN count_if(days >= 30) / count(*) END AS late_share, "
    "max(days) FILTER (days >= 30) AS max_days_late FROM r GROUP BY SchoolId, Term")


def _distribution_sql(column: str, value: str) -> str:
    return (f"{TRIMMED_PREFIX},\ng AS (SELECT {value} AS {column}, FinalGrade FROM t)\n"
            f"SELECT {column}, FinalGrade, count(*) AS count, "
            f"count(*) / sum(count(*)) OVER (PARTITION BY {column}) AS share FROM g GROUP BY {column}, FinalGrade")


GRADE_DISTRIBUTION_BY_GENDER_SQL = _distribution_sql(
    "Gender", "CASE WHEN lower(trim(Gender, e' \\t\\r\\n')) IN ('female', 'f') THEN 'Female' "
              "WHEN lower(trim(Gender, e' \\t\\r\\n')) IN ('male', 'm') THEN 'Male' ELSE 'Other' END")

GRADE_DISTRIBUTION_BY_COURSE_SQL = _distribution_sql("CourseCode", "upper(trim(CourseCode, e' \\t\\r\\n'))")


def _explain_dropped_sql() -> str:
    """Each dropped row at the trimming step that it entered but did not leave."""
    missing = " ".join(f"WHEN {c} IS NULL{' OR isnan(Attendance)' if c == 'Attendance' else ''} THEN '{c}'"
                       for c in STUDENT_COLUMNS)
    parts = [f"SELECT RecordId, SubmittedAt, SchoolId, 'missing' AS reason, CASE {missing} END AS \"column\", "
             f"NULL::DOUBLE AS value, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM d WHERE NOT ({_complete_condition()})"]
    for i, c in enumerate(TRIM_COLUMNS, start=1):
        before = f"t{i - 1}" if i > 1 else "o"
        parts.append(f"SELECT RecordId, SubmittedAt, SchoolId, 'outlier', '{c}', {c}::DOUBLE, q1 - 1.5 * (q3 - q1), "
                     f"q3 + 1.5 * (q3 - q1) FROM {before}, f{i} WHERE (RecordId, SubmittedAt) NOT IN (SELECT (RecordId, SubmittedAt) FROM t{i})")
    return f"{TRIMMED_PREFIX}\n" + "\nUNION ALL\n".join(parts)


EXPLAIN_DROPPED_SQL = _explain_dropped_sql()

COURSE_CORRELATIONS_SQL = (
    f"{TRIMMED_PREFIX},\n"
    "v AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY SubmittedAt DESC) = 1),\n"
    "g AS (SELECT StudentId, upper(trim(CourseCode, e' \\t\\r\\n')) AS course, avg(FinalGrade) AS grade FROM v GROUP BY ALL)\n"
    "SELECT x.course AS course_x, y.course AS course_y, count(*) AS n_students, "
    "CASE WHEN min(x.grade) < max(x.grade) AND min(y.grade) < max(y.grade) THEN round(corr(x.grade, y.grade), 6) END AS corr "
    "FROM g x JOIN g y ON x.StudentId = y.StudentId AND x.course < y.course GROUP BY ALL")
