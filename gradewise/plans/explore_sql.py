"""Reference SQL (DuckDB dialect) for the chart-data jobs, used by the tests.

All charts are drawn from ``t``, the exactly trimmed student rows.
"""

from __future__ import annotations

from gradewise.plans.student_sql import TRIMMED_PREFIX

# Attributes drawn as histograms with a density curve.
HISTOGRAM_COLUMNS = ("StudyHours", "Attendance", "ExamScore")
# Scatter plots: (x, y).
SCATTER_PAIRS = (("StudyHours", "FinalGrade"), ("Attendance", "FinalGrade"),
                 ("ExamScore", "FinalGrade"), ("StudyHours", "ExamScore"))
# Attributes drawn as box plots per grade.
BOX_COLUMNS = ("StudyHours", "Attendance", "AssignmentCompletion", "ExamScore")

_VALUES = "v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM t" for c in HISTOGRAM_COLUMNS) + ")"

_BINS = (
    "s AS (SELECT \"column\", count(*) AS n, min(value) AS lo, max(value) AS hi, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY \"column\"),\n"
    "w AS (SELECT *, hi - lo AS rng, least(greatest(2 * (q3 - q1) * pow(n, -1 / 3), "
    "(hi - lo) / (2 * sqrt(n))), (hi - lo) / (log2(n) + 1)) AS width FROM s),\n"
    "k AS (SELECT \"column\", n, CASE WHEN rng = 0 THEN lo - 0.5 ELSE lo END AS lo, "
    "CASE WHEN rng = 0 THEN hi + 0.5 ELSE hi END AS hi, "
    "CASE WHEN rng = 0 THEN 1 ELSE CAST(ceil(rng / width) AS BIGINT) END AS k FROM w),\n"
    "b AS (SELECT \"column\", n, lo, hi, k, unnest(range(1, k + 1)) AS bin FROM k),\n"
    "e AS (SELECT \"column\", n, k, bin, (bin - 1) * ((hi - lo) / k) + lo AS lower, "
    "CASE WHEN bin = k THEN hi ELSE bin * ((hi - lo) / k) + lo END AS upper FROM b)")

HISTOGRAM_SQL = (
    f"{TRIMMED_PREFIX},\n{_VALUES},\n{_BINS},\n"
    "hc AS (SELECT e.\"column\", e.bin, count(v.value) AS cnt FROM e LEFT JOIN v ON v.\"column\" = e.\"column\" "
    "AND v.value >= e.lower AND (v.value < e.upper OR (e.bin = e.k AND v.value <= e.upper)) "
    "GROUP BY e.\"column\", e.bin)\n"
    "SELECT e.\"column\", CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, CAST(hc.cnt AS BIGINT) AS count "
    "FROM e JOIN hc USING (\"column\", bin)")

DENSITY_SQL = (
    f"{TRIMMED_PREFIX},\n{_VALUES},\n{_BINS},\n"
    "ds AS (SELECT \"column\", count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd "
    "FROM v GROUP BY \"column\"),\n"
    "g AS (SELECT \"column\", n, lo, hi, sd * pow(n, -0.2) AS h, unnest(range(1, 201)) AS point FROM ds "
    "WHERE n >= 2 AND sd > 0 AND hi > lo),\n"
    "gx AS (SELECT *, lo + (point - 1) * (hi - lo) / 199 AS x FROM g),\n"
    "ks AS (SELECT gx.\"column\", gx.point, any_value(gx.x) AS x, any_value(gx.n) AS n, any_value(gx.h) AS h, "
    "sum(exp(-0.5 * ((gx.x - v.value) / gx.h) * ((gx.x - v.value) / gx.h))) AS s "
    "FROM gx JOIN v ON v.\"column\" = gx.\"column\" GROUP BY gx.\"column\", gx.point),\n"
    "bw AS (SELECT \"column\", (hi - lo) / k AS width FROM k)\n"
    "SELECT ks.\"column\", CAST(ks.point AS INTEGER) AS point, ks.x, ks.s / (ks.n * ks.h * sqrt(2 * pi())) AS density, "
    "ks.s / (ks.n * ks.h * sqrt(2 * pi())) * ks.n * bw.width AS scaled_count FROM ks JOIN bw USING (\"column\")")

SCATTER_COUNTS_SQL = f"{TRIMMED_PREFIX}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x_column, '{b}' AS y_column, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y, "
    f"CAST(count(*) AS BIGINT) AS count FROM t GROUP BY {a}, {b}" for a, b in SCATTER_PAIRS)

_BOX = (
    "bv AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", FinalGrade, CAST({c} AS DOUBLE) AS value FROM t" for c in BOX_COLUMNS)
    + "),\n"
    "bs AS (SELECT \"column\", FinalGrade, count(*) AS n, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM bv GROUP BY \"column\", FinalGrade),\n"
    "bf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM bs),\n"
    "bw AS (SELECT bf.\"column\", bf.FinalGrade, min(bv.value) FILTER (WHERE bv.value >= bf.lo) AS lo_in, "
    "max(bv.value) FILTER (WHERE bv.value <= bf.hi) AS hi_in FROM bf JOIN bv USING (\"column\", FinalGrade) "
    "GROUP BY bf.\"column\", bf.FinalGrade),\n"
    "bx AS (SELECT bf.*, CASE WHEN lo_in IS NULL OR lo_in > q1 THEN q1 ELSE lo_in END AS whisker_low, "
    "CASE WHEN hi_in IS NULL OR hi_in < q3 THEN q3 ELSE hi_in END AS whisker_high "
    "FROM bf JOIN bw USING (\"column\", FinalGrade))")

BOX_STATS_SQL = (
    f"{TRIMMED_PREFIX},\n{_BOX}\n"
    "SELECT bx.\"column\", bx.FinalGrade, CAST(bx.n AS BIGINT) AS n, bx.q1, bx.median, bx.q3, bx.whisker_low, "
    "bx.whisker_high, CAST(count_if(bv.value < bx.whisker_low OR bv.value > bx.whisker_high) AS BIGINT) "
    "AS n_fliers FROM bx JOIN bv USING (\"column\", FinalGrade) GROUP BY ALL")

BOX_FLIERS_SQL = (
    f"{TRIMMED_PREFIX},\n{_BOX}\n"
    "SELECT bx.\"column\", bx.FinalGrade, bv.value, CAST(count(*) AS BIGINT) AS count FROM bx "
    "JOIN bv USING (\"column\", FinalGrade) WHERE bv.value < bx.whisker_low OR bv.value > bx.whisker_high "
    "GROUP BY bx.\"column\", bx.FinalGrade, bv.value")
