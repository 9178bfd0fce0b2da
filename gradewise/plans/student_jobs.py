"""Jobs over the raw student performance table, each a function of (spark, data_dir).

``data_dir`` is the folder holding ``student_performance.parquet``. Jobs that
depend on trimming share one ``Preparation`` (see ``preparation.py``), which
fits the orientation, the fences and the scaler on a checkpointed narrow
projection and applies them as literal filters and projections.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.dates import utc_date
from gradewise.functions.stats import pearson
from gradewise.functions.text import strip_space
from gradewise.operators import cleaning, profiling
from gradewise.plans.preparation import Preparation
from gradewise.sources import csv as csv_io
from gradewise.sources.tables import (
    ANCHOR,
    GRADE_HIGH,
    GRADE_LOW,
    LABEL,
    STUDENT_KEY,
    TERM_TABLE,
    read_students,
    read_table,
)
from gradewise.session import stable_path

# Rank error of the sketch that the approximate trimming uses.
TRIM_RELATIVE_ERROR = 0.01
# Attendance is a percentage.
ATTENDANCE_RANGE = ("Attendance", 0.0, 100.0)
# Columns of the heatmap: six attributes and the label.
HEATMAP_COLUMNS = ("StudyHours", "Attendance", "AssignmentCompletion", "ExamScore",
                   "Motivation", "StressLevel", LABEL)


def prepare(spark: SparkSession, data_dir: str, exact: bool = True) -> Preparation:
    """The preparation of the student table under ``data_dir``.

    ``exact`` trims with exact quartiles (repeatable); otherwise with a
    quantile sketch of rank error 0.01, as the original workflow did.
    """
    return Preparation(read_students(spark, data_dir),
                       relative_error=0.0 if exact else TRIM_RELATIVE_ERROR)


# ---- raw-table reports ---------------------------------------------------------------

def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of every raw column, before any cleaning."""
    return profiling.missing_report(read_students(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct rows and surplus copies."""
    return profiling.duplicate_report(read_students(spark, data_dir), STUDENT_KEY)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The int and double columns every statistic runs on, and which of them trimming covers."""
    df = read_students(spark, data_dir)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(i, c, types[c], c != LABEL)
            for i, c in enumerate(cleaning.numeric_columns(df), start=1)]
    return spark.createDataFrame(rows, "position int, column string, type string, trimmed boolean")


def exam_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of exam score and stored grade over distinct rows with both present."""
    prep = prepare(spark, data_dir)
    return profiling.correlation(prep.distinct([ANCHOR, LABEL]), ANCHOR, LABEL)


# ---- cleaning stages -----------------------------------------------------------------

def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw row."""
    return prepare(spark, data_dir).distinct()


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with no null and no NaN."""
    return prepare(spark, data_dir).complete()


def reverse_grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with the grade reversed unconditionally and the original kept last."""
    return cleaning.reverse_code(prepare(spark, data_dir).complete(), LABEL, GRADE_LOW, GRADE_HIGH)


def orient_grade_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with the grade reversed when it runs strongly against the exam score."""
    return prepare(spark, data_dir).oriented()


def label_orientation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exam-grade correlation before and after orientation, and the decision."""
    prep = prepare(spark, data_dir)
    o = prep.orientation
    return spark.createDataFrame(
        [(o.n, o.corr_before, o.flipped, prep.orientation_after())],
        "n bigint, corr_before double, flipped boolean, corr_after double")


def records_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows whose attendance is a valid percentage."""
    column, low, high = ATTENDANCE_RANGE
    return cleaning.filter_range(prepare(spark, data_dir).complete(), column, low, high)


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Tukey trimming with sketch quartiles (rank error 0.01)."""
    return prepare(spark, data_dir, exact=False).trimmed()


def trim_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Tukey trimming with exact quartiles."""
    return prepare(spark, data_dir).trimmed()


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed rows with a z-score column for every numeric column."""
    return prepare(spark, data_dir).zscored()


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std (1 when zero or undefined) of every numeric column of T."""
    prep = prepare(spark, data_dir)
    return spark.createDataFrame(
        [(i, s.column, s.mean, s.std) for i, s in enumerate(prep.scaler, start=1)],
        "position int, column string, mean double, std double")


# ---- trimming reports ----------------------------------------------------------------

def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and median of every numeric column of the complete rows."""
    prep = prepare(spark, data_dir)
    return profiling.quantile_table(prep.complete(prep.measures), prep.measures,
                                    [0.25, 0.5, 0.75], relative_error=1e-4)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences of every trimmed measure, all on the oriented rows at once."""
    prep = prepare(spark, data_dir)
    return profiling.iqr_fences(prep.complete(prep.trim_columns).checkpoint(eager=True), prep.trim_columns)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and removed rows of each sequential trimming step."""
    prep = prepare(spark, data_dir)
    return profiling.outlier_report(spark, prep.steps, prep.n_trimmed)


def removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after trimming, removed rows and their share."""
    prep = prepare(spark, data_dir)
    return profiling.removal_summary(spark, prep.orientation.n, prep.n_trimmed)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each preparation stage."""
    counts = prepare(spark, data_dir).stage_counts()
    return spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(counts, start=1)],
                                 "position int, stage string, n bigint")


# ---- grade classes -------------------------------------------------------------------

def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed rows per observed grade band (the bar chart's data)."""
    return profiling.class_distribution(prepare(spark, data_dir).trimmed_measures(), LABEL)


def grade_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest band over smallest, flagged above three."""
    dist = profiling.class_distribution(prepare(spark, data_dir).trimmed_measures(), LABEL)
    return profiling.class_imbalance(dist)


def grade_distribution_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts and shares per academic term."""
    t = prepare(spark, data_dir).trimmed(["Term"])
    counts = t.groupBy("Term", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    # One row per term and band: the window holds a term's few bands.
    term_rows = F.sum("count").over(Window.partitionBy("Term"))
    return counts.select("Term", LABEL, "count", (F.col("count") / term_rows).alias("share"))


def grade_balance_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: rows, observed bands, largest and smallest band, imbalance flag.

    Counting (school, band) first bounds the second aggregate by schools x bands,
    so a school that sends a third of all rows is combined map-side, not in one task.
    """
    t = prepare(spark, data_dir).trimmed(["SchoolId"])
    counts = t.groupBy("SchoolId", LABEL).agg(F.count(F.lit(1)).alias("count"))
    balance = profiling.class_imbalance(counts, by=["SchoolId"], with_total=True)
    return balance.select("SchoolId", "n", "n_classes", "max_count", "min_count", "ratio",
                          "imbalanced")


# ---- correlations --------------------------------------------------------------------

def _grade_corrs(prep: Preparation) -> DataFrame:
    return profiling.target_correlations(prep.trimmed_measures(), LABEL, prep.trim_columns)


def grade_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every measure with the oriented grade over T."""
    return _grade_corrs(prepare(spark, data_dir)).select("position", "feature", "corr")


def rank_grade_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures ranked by |corr| with the grade, sign kept."""
    return profiling.rank_features(_grade_corrs(prepare(spark, data_dir)))


def top_grade_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k measures most strongly correlated with the grade."""
    return profiling.top_features(rank_grade_correlations(spark, data_dir), k)


def select_grade_features(spark: SparkSession, data_dir: str, threshold: float = 0.1
                          ) -> DataFrame:
    """Measures whose |corr| with the grade is above the threshold (advisory)."""
    return profiling.select_features(rank_grade_correlations(spark, data_dir), threshold)


def grade_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures ranked by correlation with the grade after cleaning and orientation, untrimmed."""
    prep = prepare(spark, data_dir)
    corrs = profiling.target_correlations(prep.oriented(prep.trim_columns), LABEL,
                                          prep.trim_columns)
    return profiling.rank_features(corrs)


def grade_correlations_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, correlation of each measure with the table-wide oriented grade."""
    prep = prepare(spark, data_dir)
    t = prep.trimmed(["SchoolId", *prep.trim_columns])
    return profiling.target_correlations(t, LABEL, prep.trim_columns, by=["SchoolId"]).select(
        "SchoolId", "feature", "n", "corr")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight rounded statistics for every numeric column of T."""
    prep = prepare(spark, data_dir)
    return profiling.describe(prep.trimmed_measures(), prep.numeric_after)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs correlation of six attributes and the grade over T."""
    return profiling.correlation_matrix(prepare(spark, data_dir).trimmed_measures(),
                                        list(HEATMAP_COLUMNS))


def preview_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n z-scored rows by (RecordId, SubmittedAt)."""
    prep = prepare(spark, data_dir)
    z_cols = [c + "_z" for c in prep.numeric_after]
    return profiling.preview(prep.zscored_measures(), list(STUDENT_KEY), n,
                             [*STUDENT_KEY, *z_cols])


# ---- exports -------------------------------------------------------------------------

def export_clean_csv(spark: SparkSession, data_dir: str, output: str | None = None
                     ) -> DataFrame:
    """Write T as a CSV folder (replacing earlier output) and read it back with T's schema."""
    t = prepare(spark, data_dir).trimmed()
    path = output or stable_path(spark, "student_clean_csv", data_dir)
    csv_io.write_csv(t, path)
    return csv_io.read_csv(spark, path, t.schema)


def prepare_student_data(spark: SparkSession, data_dir: str, output: str | None = None,
                         parallel_writes: int = 4) -> DataFrame:
    """The whole preparation workflow: reports, the trimmed table and the z-scored table.

    Writes under ``output`` (default: a folder of the session's shared
    directory, replaced on each run); see ``write_preparation``. Returns Z read
    back from its CSV folder.
    """
    out = output or stable_path(spark, "student_preparation", data_dir)
    prep = prepare(spark, data_dir)
    return write_preparation(prep, prep.trimmed, out, parallel_writes)


def write_preparation(prep: Preparation, trimmed: Callable[[], DataFrame], out: str,
                      parallel_writes: int = 4) -> DataFrame:
    """Write all reports and tables of a preparation below ``out``; return Z read back.

    ``reports/<name>`` are single-file CSV reports (missing values, duplicates,
    label orientation, outlier steps, removal summary, grade distribution and
    imbalance, correlation ranking, descriptive statistics); ``student_clean``
    (T, as ``trimmed`` gives it) and ``student_clean_zscore`` (Z) are folders of CSV files
    compressed with gzip: as text, the scores alone take several times the room of the raw
    table, and each file is read by one task in any case.

    The fences are fitted first, so that everything else reads their checkpoint.
    T is deduplicated and written once, and Z is computed from what was written.
    The independent writes run as concurrent Spark jobs.
    """
    spark, raw, steps = prep.raw.sparkSession, prep.raw, prep.steps
    o = prep.orientation
    scaler = prep.scaler
    dist = profiling.class_distribution(prep.trimmed_measures(), prep.label)
    corrs = profiling.target_correlations(prep.trimmed_measures(), prep.label, prep.trim_columns)
    reports = [
        (profiling.missing_report(raw), "missing_values", ["position"]),
        (profiling.duplicate_report(raw, prep.key), "duplicates", None),
        (spark.createDataFrame([(o.n, o.corr_before, o.flipped, prep.orientation_after())],
                               "n bigint, corr_before double, flipped boolean, corr_after double"),
         "label_orientation", None),
        (profiling.outlier_report(spark, steps, prep.n_trimmed), "outliers", ["step"]),
        (profiling.removal_summary(spark, o.n, prep.n_trimmed), "outlier_removal", None),
        (dist, "grade_distribution", [prep.label]),
        (profiling.class_imbalance(dist), "grade_imbalance", None),
        (profiling.rank_features(corrs), "grade_correlations", ["rank"]),
        (profiling.describe(prep.trimmed_measures(), prep.numeric_after), "describe", None),
    ]

    def write_tables() -> DataFrame:
        t = trimmed()
        csv_io.write_csv(t, f"{out}/student_clean", "gzip")
        z = cleaning.apply_scaler(csv_io.read_csv(spark, f"{out}/student_clean", t.schema), scaler)
        csv_io.write_csv(z, f"{out}/student_clean_zscore", "gzip")
        return csv_io.read_csv(spark, f"{out}/student_clean_zscore", z.schema)

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        tables = pool.submit(write_tables)
        jobs = [pool.submit(csv_io.write_report, df, f"{out}/reports/{name}", order)
                for df, name, order in reports]
        for job in jobs:
            job.result()
        return tables.result()


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest submitted version of every course result.

    A school corrects a result by sending its RecordId again later with
    changed values; analyses that count each result once should use the
    latest version. Its time is found on two columns alone; the rows that have
    it are then distinct but for exact copies.
    """
    return latest_versions(cleaning.drop_duplicates(read_students(spark, data_dir)))


def latest_versions(rows: DataFrame) -> DataFrame:
    """Of distinct rows, the one submitted last for each RecordId."""
    last = rows.groupBy("RecordId").agg(F.max("SubmittedAt").alias("SubmittedAt"))
    return rows.join(last, ["RecordId", "SubmittedAt"]).select(*rows.columns)


def grade_correlations_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per academic term, correlation of each measure with the table-wide oriented grade,
    to follow how the grade's drivers move over time."""
    prep = prepare(spark, data_dir)
    t = prep.trimmed(["Term", *prep.trim_columns])
    return profiling.target_correlations(t, LABEL, prep.trim_columns, by=["Term"]).select(
        "Term", "feature", "n", "corr")


# Fields a correction may change, compared between a result's first and latest version.
CORRECTED_FIELDS = ("ExamScore", "Attendance", "FinalGrade")


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term: results sent more than once with different values, and how
    many corrections changed each field.

    Copies collapse first; each RecordId's first and latest versions come from one
    ``min_by``/``max_by`` aggregate combined map-side. Fields compare null-safely
    (NaN equals NaN). School and term are the latest version's.
    """
    d = prepare(spark, data_dir).distinct(
        ["SchoolId", "Term", *CORRECTED_FIELDS])
    fields = F.struct(*[F.col(c) for c in ("SchoolId", "Term", *CORRECTED_FIELDS)])
    per_record = d.groupBy("RecordId").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(fields, F.col("SubmittedAt")).alias("first"),
        F.max_by(fields, F.col("SubmittedAt")).alias("last"))
    corrected = per_record.where(F.col("versions") > 1)
    changed = {c: ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")) for c in CORRECTED_FIELDS}
    return corrected.groupBy(F.col("last.SchoolId").alias("SchoolId"),
                             F.col("last.Term").alias("Term")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_corrected"),
        F.sum(F.col("versions") - 1).cast("bigint").alias("n_corrections"),
        *[F.count_if(changed[c]).cast("bigint").alias(f"n_{c}_changed")
          for c in CORRECTED_FIELDS])


def term_index(term: str | F.Column) -> F.Column:
    """Terms 'YYYY-S1' and 'YYYY-S2' as consecutive integers counted from 2000-S1."""
    t = F.col(term) if isinstance(term, str) else term
    return (F.substring(t, 1, 4).cast("int") - 2000) * 2 + F.substring(t, 7, 1).cast("int") - 1


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known student over the trimmed rows: results, first and latest term, mean
    oriented grade, and the grade's least-squares trend per term (null when all of the
    student's results fall in one term). A corrected result counts once, as last submitted.

    One aggregate of integer sums per student, combined map-side, so a student with
    many results is never gathered into one task. The trend is the exact ratio of
    integer sums, divided once, so it does not depend on summation order.
    """
    t = latest_versions(prepare(spark, data_dir).trimmed(["StudentId", "Term"]))
    x, y = term_index("Term").cast("bigint"), F.col(LABEL).cast("bigint")
    wide = "decimal(38,0)"
    sums = t.groupBy("StudentId").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("Term").alias("first_term"),
        F.max("Term").alias("last_term"), F.avg(y).alias("mean_grade"),
        F.sum(x).cast(wide).alias("sx"), F.sum(y).cast(wide).alias("sy"),
        F.sum(x * x).cast(wide).alias("sxx"), F.sum(x * y).cast(wide).alias("sxy"))
    n = F.col("n").cast(wide)
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    trend = F.when(den > 0, num.cast("double") / den.cast("double"))
    return sums.select("StudentId", "n", "first_term", "last_term", "mean_grade",
                       trend.alias("grade_trend"))


# Days after the end of a term from which a submission counts as late.
LATE_DAYS = 30


def late_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term: distinct rows, those submitted 30 days or more after the term
    ended, their share, and the most days that one of them was late.

    A term that the calendar lacks has only its number of rows.
    """
    rows = prepare(spark, data_dir).distinct(["SchoolId", "Term"])
    terms = read_table(spark, data_dir, TERM_TABLE).select("Term", "EndDate")
    days = F.date_diff(utc_date("SubmittedAt"), F.col("EndDate"))
    counts = rows.join(terms, "Term", "left").withColumn("days", days).groupBy("SchoolId", "Term").agg(
        F.count(F.lit(1)).alias("n"), F.count("EndDate").alias("dated"),
        F.count_if(F.col("days") >= LATE_DAYS).alias("late"),
        F.max(F.when(F.col("days") >= LATE_DAYS, F.col("days"))).alias("max_days_late"))
    late = F.when(F.col("dated") > 0, F.col("late"))
    return counts.select("SchoolId", "Term", "n", late.alias("n_late"), (late / F.col("n")).alias("late_share"),
                         "max_days_late")


def _distribution_by(rows: DataFrame, group: str) -> DataFrame:
    """Rows and share of each grade band within each value of ``group``."""
    counts = rows.groupBy(group, LABEL).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(group)))


def grade_distribution_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed rows and shares per grade band and gender, with free text brought to
    Female, Male and Other."""
    entered = F.lower(strip_space("Gender"))
    gender = F.when(entered.isin("female", "f"), "Female").when(entered.isin("male", "m"), "Male").otherwise("Other")
    return _distribution_by(prepare(spark, data_dir).trimmed(["Gender"]).withColumn("Gender", gender), "Gender")


def grade_distribution_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed rows and shares per grade band and course, whatever the case and outer
    white space of the course code."""
    rows = prepare(spark, data_dir).trimmed(["CourseCode"])
    return _distribution_by(rows.withColumn("CourseCode", F.upper(strip_space("CourseCode"))), "CourseCode")


def explain_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct result that preparation left out, with the missing column or the fence it broke.

    The reason depends on the row alone once the fences are known. It is found before copies
    are removed, so only dropped rows are shuffled, and without their texts.
    """
    prep = prepare(spark, data_dir)
    raw, value = prep.raw, lambda c: F.col(c).cast("double")
    reason = F.lit(None)
    for step in reversed(prep.steps):
        if step.applied and step.q1 is not None:
            reason = F.when(~step.predicate(), F.struct(
                F.lit("outlier").alias("reason"), F.lit(step.column).alias("column"), value(step.column).alias("value"),
                F.lit(step.lower).alias("lower"), F.lit(step.upper).alias("upper"))).otherwise(reason)
    nothing = F.lit(None).cast("double")
    for field in reversed(raw.schema.fields):
        missing = F.col(field.name).isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(field.name)
        reason = F.when(missing, F.struct(F.lit("missing").alias("reason"), F.lit(field.name).alias("column"),
                                          nothing.alias("value"), nothing.alias("lower"), nothing.alias("upper"))).otherwise(reason)
    dropped = raw.select(*STUDENT_KEY, "SchoolId", reason.alias("why")).where(F.col("why").isNotNull())
    return dropped.select(*STUDENT_KEY, "SchoolId", "why.*").distinct()


def course_grade_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two courses that some student took both: correlation of the students' mean grades.

    Results are first reduced to one grade per student and course. What is then paired is a
    student's courses, at most as many as the catalogue has, however many results were sent.
    """
    results = latest_versions(prepare(spark, data_dir).trimmed(["StudentId", "CourseCode"]))
    grades = results.groupBy("StudentId", F.upper(strip_space("CourseCode")).alias("course")).agg(F.avg(LABEL).alias("grade"))
    taken = grades.groupBy("StudentId").agg(F.sort_array(F.collect_list(F.struct("course", "grade"))).alias("taken"))
    first = taken.select("taken", F.posexplode("taken").alias("at", "x"))
    pairs = first.select("x", F.explode(F.slice("taken", F.col("at") + 2, F.size("taken"))).alias("y"))
    return pairs.groupBy(F.col("x.course").alias("course_x"), F.col("y.course").alias("course_y")).agg(
        F.count(F.lit(1)).alias("n_students"), F.round(pearson(F.col("x.grade"), F.col("y.grade")), 6).alias("corr"))
