"""Reference SQL (DuckDB dialect) for the request and upload jobs, used by the tests.

Views: ``scoring_requests``, ``grade_models`` and ``raw_uploads``.
"""

from __future__ import annotations

from gradewise.plans.model_sql import INPUTS, SCORING_MODEL_CTE, linear_raw
from gradewise.plans.student_sql import ORIENTED_PREFIX, TRIMMED_PREFIX

# Optional sign, digits with at most one decimal point, optional exponent (full match).
NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _request_fields() -> str:
    cols = []
    for c in INPUTS:
        t = f"trim({c}, e' \\t\\r\\n')"
        valid = f"(regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)))"
        cols.append(f"CASE WHEN {c} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
                    f"WHEN coalesce({valid}, false) THEN 'valid' ELSE 'invalid' END AS k_{c}")
        cols.append(f"CASE WHEN coalesce({valid}, false) THEN TRY_CAST({t} AS DOUBLE) END AS v_{c}")
    return ", ".join(cols)


REQUESTS_CTE = (
    "r AS (SELECT DISTINCT * FROM scoring_requests),\n"
    f"p AS (SELECT RequestId, ReceivedAt, Channel, {_request_fields()} FROM r)")

_N_INVALID = " + ".join(f"CASE WHEN v_{c} IS NULL THEN 1 ELSE 0 END" for c in INPUTS)

VALIDATE_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE}\nSELECT RequestId, "
    + ", ".join(f"v_{c} AS {c}" for c in INPUTS)
    + f", CAST({_N_INVALID} AS INTEGER) AS n_invalid, ({_N_INVALID}) = 0 AS is_valid FROM p")

REQUEST_FIELD_QUALITY_SQL = f"WITH {REQUESTS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT Channel, {i} AS position, '{c}' AS field, CAST(count(*) AS BIGINT) AS n, "
    f"CAST(count_if(k_{c} = 'null') AS BIGINT) AS n_null, CAST(count_if(k_{c} = 'blank') AS BIGINT) AS n_blank, "
    f"CAST(count_if(k_{c} = 'invalid') AS BIGINT) AS n_invalid, "
    f"CAST(count_if(k_{c} = 'valid') AS BIGINT) AS n_valid FROM p GROUP BY Channel"
    for i, c in enumerate(INPUTS, start=1))

SCORE_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE},\n{SCORING_MODEL_CTE}\n"
    f"SELECT RequestId, ReceivedAt, ({_N_INVALID}) = 0 AS is_valid, "
    f"CASE WHEN ({_N_INVALID}) = 0 THEN round(greatest(0.0, least(3.0, "
    f"{linear_raw('p', {c: f'p.v_{c}' for c in INPUTS})})), 2) END AS score FROM p, m")

# The columns an upload carries, in the header's usual order.
UPLOAD_COLUMNS = (*INPUTS, "FinalGrade")


def _upload_fields() -> str:
    cols = []
    for c in UPLOAD_COLUMNS:
        u = f"regexp_replace(trim(fields[list_position(names, '{c}')], e' \\t\\r'), '^\"(.*)\"$', '\\1')"
        cols.append(f"{u} AS u_{c}")
    return ", ".join(cols)


def _ok(c: str) -> str:
    return (f"coalesce(u_{c} = '' OR lower(u_{c}) IN ('na', 'null') OR "
            f"regexp_full_match(u_{c}, '{NUMBER_RE}'), false)")


UPLOAD_LINES_CTE = (
    "h AS (SELECT UploadId, trim(regexp_replace(Line, '^' || chr(65279), ''), e' \\t\\r\\n') AS header "
    "FROM raw_uploads WHERE LineNo = 1),\n"
    "l AS (SELECT u.*, h.header, string_split(u.Line, ',') AS fields, "
    "list_transform(string_split(h.header, ','), lambda x: trim(x, e' \\t\\r')) AS names "
    "FROM raw_uploads u LEFT JOIN h USING (UploadId)),\n"
    "k AS (SELECT *, CASE WHEN LineNo = 1 THEN 'header' WHEN trim(Line, e' \\t\\r\\n') = '' THEN 'blank' "
    "WHEN trim(Line, e' \\t\\r\\n') = header THEN 'header_repeat' ELSE 'data' END AS kind FROM l),\n"
    f"f AS (SELECT *, {_upload_fields()} FROM k),\n"
    "g AS (SELECT *, CASE WHEN kind = 'data' THEN len(fields) <> 8 OR NOT ("
    + " AND ".join(_ok(c) for c in UPLOAD_COLUMNS) + ") END AS malformed FROM f)")

INGEST_UPLOADS_SQL = (
    f"WITH {UPLOAD_LINES_CTE}\nSELECT UploadId, LineNo, "
    + ", ".join(f"CASE WHEN NOT malformed AND regexp_full_match(u_{c}, '{NUMBER_RE}') "
                f"AND NOT lower(u_{c}) IN ('na', 'null') THEN TRY_CAST(u_{c} AS DOUBLE) END AS {c}"
                for c in UPLOAD_COLUMNS)
    + ", malformed FROM g WHERE kind = 'data'")

UPLOAD_QUALITY_SQL = (
    f"WITH {UPLOAD_LINES_CTE}\nSELECT UploadId, any_value(SchoolId) AS SchoolId, "
    "any_value(UploadedAt) AS UploadedAt, CAST(count(*) AS BIGINT) AS n_lines, "
    "coalesce(bool_or(LineNo = 1 AND starts_with(Line, chr(65279))), false) AS has_bom, "
    "CAST(count_if(kind = 'blank') AS BIGINT) AS n_blank, "
    "CAST(count_if(kind = 'header_repeat') AS BIGINT) AS n_header_repeats, "
    "CAST(count_if(kind = 'data') AS BIGINT) AS n_data, "
    "CAST(count_if(coalesce(malformed, false)) AS BIGINT) AS n_malformed FROM g GROUP BY UploadId")

REQUEST_SCORE_SUMMARY_SQL = (
    f"WITH {REQUESTS_CTE},\n{SCORING_MODEL_CTE},\n"
    f"s AS (SELECT Channel, ({_N_INVALID}) = 0 AS is_valid, CASE WHEN ({_N_INVALID}) = 0 THEN "
    f"{linear_raw('p', {c: f'p.v_{c}' for c in INPUTS})} END AS raw FROM p, m),\n"
    "c AS (SELECT *, CASE WHEN raw IS NOT NULL THEN round(greatest(0.0, least(3.0, raw)), 2) END "
    "AS score FROM s)\n"
    "SELECT Channel, CAST(count(*) AS BIGINT) AS n, CAST(count_if(is_valid) AS BIGINT) AS n_valid, "
    "count_if(is_valid) / count(*) AS valid_share, avg(score) AS mean_score, "
    "min(score) AS min_score, max(score) AS max_score, "
    "CAST(count_if(raw < 0) AS BIGINT) AS n_clipped_low, CAST(count_if(raw > 3) AS BIGINT) AS n_clipped_high "
    "FROM c GROUP BY Channel")


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


UPLOAD_SCHOOL_QUALITY_SQL = (
    f"WITH q AS ({UPLOAD_QUALITY_SQL})\n"
    f"SELECT SchoolId, CAST(date_trunc('month', {_utc_date('UploadedAt')}) AS DATE) AS month, "
    "CAST(count(*) AS BIGINT) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines, "
    "CAST(sum(n_blank) AS BIGINT) AS n_blank, CAST(sum(n_header_repeats) AS BIGINT) AS n_header_repeats, "
    "CAST(sum(n_data) AS BIGINT) AS n_data, CAST(sum(n_malformed) AS BIGINT) AS n_malformed, "
    "CASE WHEN sum(n_data) = 0 THEN NULL ELSE sum(n_malformed) / sum(n_data) END AS malformed_share "
    "FROM q GROUP BY ALL")

SCORE_REQUEST_VOLUME_SQL = (
    f"WITH {REQUESTS_CTE},\n"
    f"s AS (SELECT Channel, {_utc_date('ReceivedAt')} AS day, ({_N_INVALID}) = 0 AS is_valid FROM p)\n"
    "SELECT Channel, day, CAST(count(*) AS BIGINT) AS n, CAST(count_if(is_valid) AS BIGINT) AS n_valid, "
    "count_if(is_valid) / count(*) AS valid_share FROM s GROUP BY Channel, day")

REPEATED_UPLOADS_SQL = (
    "WITH f AS (SELECT UploadId, any_value(SchoolId) AS SchoolId, any_value(UploadedAt) AS UploadedAt, count(*) AS n_lines, "
    "list({'n': LineNo, 'l': Line} ORDER BY LineNo) AS lines FROM raw_uploads GROUP BY UploadId),\n"
    "o AS (SELECT *, first_value(UploadId) OVER (PARTITION BY SchoolId, lines ORDER BY UploadedAt, UploadId) AS original_id "
    "FROM f)\n"
    "SELECT UploadId, SchoolId, UploadedAt, original_id, n_lines FROM o WHERE UploadId <> original_id")

# Each request beside all later results of its student, of which the first is taken.
COMPARE_SCORES_SQL = (
    f"{ORIENTED_PREFIX},\ns AS ({SCORE_REQUESTS_SQL}),\n"
    "q AS (SELECT DISTINCT s.RequestId, x.StudentId, x.Channel, s.ReceivedAt, s.score FROM s JOIN scoring_requests x "
    "USING (RequestId) WHERE s.is_valid AND x.StudentId IS NOT NULL),\n"
    "v AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY SubmittedAt DESC) = 1),\n"
    "e AS (SELECT v.*, a.first_at FROM v JOIN (SELECT RecordId, min(SubmittedAt) AS first_at FROM student_performance "
    "GROUP BY RecordId) a USING (RecordId))\n"
    "SELECT q.RequestId, q.StudentId, q.Channel, q.score, e.RecordId, e.Term, e.FinalGrade, q.score - e.FinalGrade AS error "
    "FROM q LEFT JOIN e ON q.StudentId = e.StudentId AND e.first_at > q.ReceivedAt "
    "QUALIFY row_number() OVER (PARTITION BY q.RequestId ORDER BY e.first_at, e.RecordId) = 1")


def _upload_results(table: str) -> str:
    """The results of one table of uploaded lines, with their school, file and time."""
    values = ", ".join(f"CASE WHEN regexp_full_match(u_{c}, '{NUMBER_RE}') AND NOT lower(u_{c}) IN ('na', 'null') "
                       f"THEN TRY_CAST(u_{c} AS DOUBLE) END AS {c}" for c in UPLOAD_COLUMNS)
    return (f"(WITH {UPLOAD_LINES_CTE.replace('raw_uploads', table)}\n"
            f"SELECT '{table}' AS source, SchoolId, UploadId, UploadedAt, {values} FROM g WHERE kind = 'data' AND NOT malformed)")


UPLOAD_DUPLICATES_SQL = (
    f"WITH r AS (SELECT * FROM {_upload_results('raw_uploads')} UNION ALL SELECT * FROM {_upload_results('followup_uploads')})\n"
    f"SELECT SchoolId, {', '.join(UPLOAD_COLUMNS)}, "
    "coalesce(list_sort(list(DISTINCT UploadId) FILTER (source = 'raw_uploads')), []) AS raw_ids, "
    "coalesce(list_sort(list(DISTINCT UploadId) FILTER (source = 'followup_uploads')), []) AS followup_ids, "
    f"min(UploadedAt) AS first_uploaded_at FROM r WHERE coalesce({', '.join(UPLOAD_COLUMNS)}) IS NOT NULL "
    f"GROUP BY SchoolId, {', '.join(UPLOAD_COLUMNS)} HAVING count(DISTINCT (source, UploadId)) > 1")

SCORING_INPUT_DRIFT_SQL = (
    f"{TRIMMED_PREFIX},\n"
    f"q AS (WITH {REQUESTS_CTE} SELECT CAST(date_trunc('month', {_utc_date('ReceivedAt')}) AS DATE) AS month, * FROM p "
    f"WHERE ({_N_INVALID}) = 0),\n"
    "b AS (" + " UNION ALL ".join(f"SELECT '{c}' AS feature, min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM t" for c in INPUTS)
    + "),\nv AS ("
    + " UNION ALL ".join(f"SELECT month, '{c}' AS feature, v_{c} AS v FROM q UNION ALL SELECT NULL, '{c}', {c}::DOUBLE FROM t"
                         for c in INPUTS)
    + "),\nbinned AS (SELECT month, feature, CASE WHEN v < lo THEN -1 WHEN v > hi THEN 10 WHEN lo = hi THEN 0 "
    "ELSE least(floor(10 * (v - lo) / (hi - lo)), 9) END AS bin, count(*) AS rows FROM v JOIN b USING (feature) GROUP BY ALL),\n"
    "shares AS (SELECT *, rows / sum(rows) OVER (PARTITION BY month, feature) AS share, "
    "sum(rows) OVER (PARTITION BY month, feature) AS n FROM binned),\n"
    "k AS (SELECT DISTINCT month, feature, n, unnest(range(-1, 11)) AS bin FROM shares WHERE month IS NOT NULL)\n"
    "SELECT k.month, k.feature, CAST(any_value(k.n) AS BIGINT) AS n, "
    "sum(abs(coalesce(a.share, 0) - coalesce(t.share, 0))) / 2 AS distance, "
    "coalesce(sum(a.share) FILTER (k.bin IN (-1, 10)), 0) AS outside_share FROM k "
    "LEFT JOIN shares a ON a.month = k.month AND a.feature = k.feature AND a.bin = k.bin "
    "LEFT JOIN shares t ON t.month IS NULL AND t.feature = k.feature AND t.bin = k.bin GROUP BY k.month, k.feature")
