"""Reference SQL (DuckDB dialect) for the model jobs, used by the tests.

Views: ``student_performance`` and ``grade_models``. The stored model that
scoring uses is version v2026.1, run 1; each feature's input column is its
name without the ``_z`` suffix.
"""

from __future__ import annotations

from gradewise.plans.student_sql import (
    COMPLETE_CTE,
    DISTINCT_CTE,
    TRIMMED_PREFIX,
    ZSCORED_PREFIX,
)

# The seven model inputs in coefficient order.
INPUTS = ("StudyHours", "Attendance", "ExamScore", "AssignmentCompletion", "Discussions",
          "Motivation", "StressLevel")


def _split_hash(seed: str, key: str) -> str:
    return f"('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT"


HOLDOUT_SPLIT_SQL = (
    f"{ZSCORED_PREFIX},\nruns AS (SELECT unnest(range(1, 11)) AS run)\n"
    "SELECT CAST(run AS INTEGER) AS run, RecordId, SubmittedAt, "
    f"CASE WHEN {_split_hash('run * 42', 'RecordId')} < 0.8 * 4294967296 THEN 'train' ELSE 'test' END "
    "AS side FROM z, runs")

FEATURE_VECTORS_SQL = (
    f"{ZSCORED_PREFIX}\nSELECT RecordId, SubmittedAt, ["
    + ", ".join(f"{c}_z" for c in INPUTS)
    + "]::DOUBLE[] AS features, FinalGrade::DOUBLE AS label FROM z")

COEFFICIENT_STABILITY_SQL = (
    "WITH e AS (SELECT ModelVersion, unnest(range(1, len(Features) + 1)) AS pos, "
    "unnest(Features) AS feature, unnest(Coefficients) AS c FROM grade_models)\n"
    "SELECT ModelVersion, CAST(min(pos) AS INTEGER) AS position, feature, "
    "CAST(count(*) AS BIGINT) AS n_runs, avg(c) AS coefficient_mean, stddev_pop(c) AS coefficient_std "
    "FROM e GROUP BY ModelVersion, feature")

INTERCEPT_STABILITY_SQL = (
    "SELECT ModelVersion, CAST(count(*) AS BIGINT) AS n_runs, avg(Intercept) AS intercept_mean, "
    "stddev_pop(Intercept) AS intercept_std FROM grade_models GROUP BY ModelVersion")

LOAD_MODEL_SQL = (
    "SELECT CAST(pos AS INTEGER) AS position, feature, regexp_replace(feature, '_z$', '') AS input, "
    "coefficient, mean, std, Intercept AS intercept, LabelReversed AS label_reversed FROM ("
    "SELECT unnest(range(1, len(Features) + 1)) AS pos, unnest(Features) AS feature, "
    "unnest(Coefficients) AS coefficient, unnest(Means) AS mean, unnest(Stds) AS std, "
    "Intercept, LabelReversed FROM grade_models WHERE ModelVersion = 'v2026.1' AND Run = 1)")

SCORING_MODEL_CTE = "m AS (SELECT * FROM grade_models WHERE ModelVersion = 'v2026.1' AND Run = 1)"


def linear_raw(row: str, values: dict[str, str] | None = None) -> str:
    """Intercept + sum of Coefficients[i] * (value - Means[i]) / Stds[i] over the seven inputs."""
    terms = []
    for c in INPUTS:
        pos = f"list_position(m.Features, '{c}_z')"
        v = (values or {}).get(c, f"{row}.{c}")
        terms.append(f"m.Coefficients[{pos}] * ((CAST({v} AS DOUBLE) - m.Means[{pos}]) / m.Stds[{pos}])")
    return "m.Intercept + " + " + ".join(terms)


APPLY_STORED_SCALER_SQL = (
    f"WITH {DISTINCT_CTE},\n{COMPLETE_CTE},\n{SCORING_MODEL_CTE}\n"
    "SELECT c.RecordId, c.SubmittedAt, "
    + ", ".join(f"(CAST(c.{x} AS DOUBLE) - m.Means[list_position(m.Features, '{x}_z')]) / "
                f"m.Stds[list_position(m.Features, '{x}_z')] AS {x}_z" for x in INPUTS)
    + " FROM c, m")

SCORE_STUDENT_RECORDS_SQL = (
    f"{TRIMMED_PREFIX},\n{SCORING_MODEL_CTE}\n"
    f"SELECT t.RecordId, t.SubmittedAt, t.FinalGrade, round(greatest(0.0, least(3.0, {linear_raw('t')})), 2) "
    "AS score FROM t, m")

EVALUATE_STORED_MODELS_SQL = (
    f"{TRIMMED_PREFIX},\n"
    "e AS (SELECT m.ModelVersion, m.Run, CASE WHEN m.LabelReversed THEN t.FinalGrade ELSE t.FinalGrade_Goc END "
    f"AS y, {linear_raw('t')} AS p FROM t, grade_models m)\n"
    "SELECT ModelVersion, CAST(Run AS INTEGER) AS Run, CAST(count(*) AS BIGINT) AS n, "
    "sqrt(avg((y - p) * (y - p))) AS rmse, CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END "
    "AS r2 FROM e GROUP BY ModelVersion, Run")

MODEL_DRIFT_BY_TERM_SQL = (
    f"{TRIMMED_PREFIX},\n{SCORING_MODEL_CTE},\n"
    "e AS (SELECT t.Term, CASE WHEN m.LabelReversed THEN t.FinalGrade ELSE t.FinalGrade_Goc END "
    f"AS y, {linear_raw('t')} AS p FROM t, m)\n"
    "SELECT Term, CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2 "
    "FROM e GROUP BY Term")

PREDICT_MISSING_GRADES_SQL = (
    f"WITH {DISTINCT_CTE},\n{SCORING_MODEL_CTE},\n"
    "v AS (SELECT * REPLACE (CASE WHEN NOT isnan(Attendance) THEN Attendance END AS Attendance) FROM d "
    "QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY SubmittedAt DESC) = 1)\n"
    "SELECT v.RecordId, v.StudentId, v.SchoolId, v.Term, v.CourseCode, "
    f"CASE WHEN ({linear_raw('v')}) IS NOT NULL THEN round(greatest(0.0, least(3.0, {linear_raw('v')})), 2) END AS score "
    "FROM v, m WHERE v.FinalGrade IS NULL")

SCHOOL_MODEL_DRIFT_SQL = (
    f"{TRIMMED_PREFIX},\n{SCORING_MODEL_CTE},\n"
    f"e AS (SELECT t.SchoolId, t.Term, {linear_raw('t')} - t.FinalGrade AS error FROM t, m),\n"
    "a AS (SELECT Term, sqrt(avg(error * error)) AS term_rmse FROM e GROUP BY Term)\n"
    "SELECT SchoolId, e.Term, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error, any_value(term_rmse) AS term_rmse, "
    "count(*) >= 30 AS reliable FROM e JOIN a USING (Term) GROUP BY SchoolId, e.Term")
