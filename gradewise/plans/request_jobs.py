"""Jobs over typed scoring requests and uploaded CSV files, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.scoring import (
    field_quality,
    form_score,
    raw_score,
    score_requests,
    validate_inputs,
)
from gradewise.functions.dates import utc_date
from gradewise.operators.cleaning import drop_duplicates
from gradewise.plans.model_jobs import scoring_model
from gradewise.plans.preparation import Preparation
from gradewise.plans.student_jobs import latest_versions, prepare, write_preparation
from gradewise.sources.tables import (
    FOLLOWUP_TABLE,
    LABEL,
    MODEL_INPUTS,
    REQUEST_TABLE,
    UPLOAD_TABLE,
    read_table,
)
from gradewise.session import stable_path
from gradewise.sources.uploads import (
    UPLOAD_COLUMNS,
    attach_headers,
    classify_lines,
    parse_with_lines,
    read_ingested_rows,
    upload_quality,
    write_ingested,
)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id. Retries are identical copies (a table promise), so
    distinct rows are distinct requests; a hash aggregate combines them map-side."""
    return drop_duplicates(read_table(spark, data_dir, REQUEST_TABLE))


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven typed inputs of every request parsed; one bad field rejects the request."""
    return validate_inputs(distinct_requests(spark, data_dir), MODEL_INPUTS, keep=["RequestId"])


def request_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and input field: null, blank, invalid and valid counts."""
    return field_quality(distinct_requests(spark, data_dir), MODEL_INPUTS, by=["Channel"])


def score_grade_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored with the stored model: validated, scaled, clipped to 0-3, rounded."""
    model = scoring_model(spark, data_dir)
    return score_requests(distinct_requests(spark, data_dir), model,
                          keep=["RequestId", "ReceivedAt"])


def _upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_headers(read_table(spark, data_dir, UPLOAD_TABLE))


def ingest_performance_uploads(spark: SparkSession, data_dir: str, output: str | None = None
                               ) -> DataFrame:
    """One typed row per data line of every uploaded file, malformed lines flagged.

    The parsed lines are written once, split by the malformed flag into the typed
    table and the quarantine (which keeps each bad line's file, number and text),
    replacing earlier output; the result is read back from there.
    """
    path = output or stable_path(spark, "upload_rows", data_dir)
    write_ingested(parse_with_lines(_upload_lines(spark, data_dir)), path)
    return read_ingested_rows(spark, path)


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header, blank, repeated-header, data and malformed line counts."""
    return upload_quality(_upload_lines(spark, data_dir)).select(
        "UploadId", "SchoolId", "UploadedAt", "n_lines", "has_bom", "n_blank",
        "n_header_repeats", "n_data", "n_malformed")


def request_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: requests, valid ones and their share, and the scores they got.

    n_clipped_low and n_clipped_high count valid requests whose raw score fell
    below 0 or above 3 before clipping: many of them point to inputs outside
    the range the model was fitted on.
    """
    model = scoring_model(spark, data_dir)
    checked = validate_inputs(distinct_requests(spark, data_dir), MODEL_INPUTS,
                              keep=["Channel"])
    raw = F.when(F.col("is_valid"), raw_score(model, [F.col(c) for c in model.inputs]))
    score = form_score(raw)
    return checked.groupBy("Channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if("is_valid").cast("bigint").alias("n_valid"),
        (F.count_if("is_valid") / F.count(F.lit(1))).alias("valid_share"),
        F.avg(score).alias("mean_score"), F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.count_if(raw < 0).cast("bigint").alias("n_clipped_low"),
        F.count_if(raw > 3).cast("bigint").alias("n_clipped_high"))


def upload_school_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and calendar month (UTC) of upload: files, lines, blank and repeated-header
    lines, data lines, malformed lines and their share, to find schools whose exports
    need fixing. Built on the per-file report, so the second aggregate sees one row
    per file."""
    files = upload_quality(_upload_lines(spark, data_dir))
    month = F.trunc(utc_date("UploadedAt"), "month").alias("month")
    out = files.groupBy("SchoolId", month).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("n_lines", "n_blank", "n_header_repeats", "n_data", "n_malformed")])
    return out.withColumn("malformed_share",
                          F.try_divide(F.col("n_malformed").cast("double"), F.col("n_data")))


def score_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC day of receipt: distinct requests, valid ones and their share,
    to watch the scoring service's load and input quality."""
    checked = validate_inputs(distinct_requests(spark, data_dir), MODEL_INPUTS,
                              keep=["Channel", "ReceivedAt"])
    return checked.groupBy("Channel", utc_date("ReceivedAt").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if("is_valid").cast("bigint").alias("n_valid"),
        (F.count_if("is_valid") / F.count(F.lit(1))).alias("valid_share"))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that repeat an earlier file of the same school line by line.

    Each file is reduced to its number of lines and two sums of line hashes (number and text
    of every line), combined map-side, so a huge file is never gathered. Files of a school
    that agree in all three are the same; the first uploaded is the original.
    """
    lines = read_table(spark, data_dir, UPLOAD_TABLE)
    sums = [F.sum(F.xxhash64(F.lit(seed), "LineNo", "Line").cast("decimal(38,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    files = lines.groupBy("UploadId").agg(F.min("SchoolId").alias("SchoolId"), F.min("UploadedAt").alias("UploadedAt"),
                                          F.count(F.lit(1)).alias("n_lines"), *sums)
    same = ["SchoolId", "n_lines", "hash1", "hash2"]
    first = files.groupBy(*same).agg(F.min(F.struct("UploadedAt", "UploadId")).alias("first"))
    return files.join(first, same).where(F.col("UploadId") != F.col("first.UploadId")).select(
        "UploadId", "SchoolId", "UploadedAt", F.col("first.UploadId").alias("original_id"), "n_lines")


def compare_scores_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request of a known student beside the next result that student received.

    A result's time is when it was first submitted, its grade the last correction's. Requests
    and results of a student are put in one line from the latest to the earliest, where the
    next result of a request is simply the last one before it; no pairs are formed.
    """
    requests = score_requests(distinct_requests(spark, data_dir).where(F.col("StudentId").isNotNull()),
                              scoring_model(spark, data_dir), keep=["RequestId", "StudentId", "Channel", "ReceivedAt"])
    prep = prepare(spark, data_dir)
    first = prep.raw.groupBy("RecordId").agg(F.min("SubmittedAt").alias("at"))
    results = latest_versions(prep.oriented(["StudentId", "Term"])).join(first, "RecordId")
    result = F.struct("RecordId", "Term", LABEL)
    events = requests.where("is_valid").select(
        "StudentId", F.col("ReceivedAt").alias("at"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("order"),
        F.struct("RequestId", "Channel", "score").alias("request"), F.lit(None).alias("result")
    ).unionByName(results.select(
        "StudentId", "at", F.lit(1).alias("kind"), F.col("RecordId").alias("order"),
        F.lit(None).alias("request"), result.alias("result")))
    backwards = Window.partitionBy("StudentId").orderBy(F.desc("at"), "kind", F.desc("order")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = events.withColumn("next", F.last("result", ignorenulls=True).over(backwards)).where("kind = 0")
    return following.select("request.RequestId", "StudentId", "request.Channel", "request.score", "next.*",
                            (F.col("request.score") - F.col(f"next.{LABEL}")).alias("error"))


def prepare_uploaded_results(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole preparation, starting from the schools' CSV files instead of a typed table.

    Lines that do not parse go to the quarantine of the ingest, with their file and line
    number. The other lines of all files together are deduplicated, so a file uploaded again
    changes nothing, and then cleaned, oriented, trimmed and z-scored. Reports and CSV tables
    are written below ``output`` (default: a folder of the session's shared directory,
    replaced on each run). Returns the z-scored rows.
    """
    out = output or stable_path(spark, "uploaded_results", data_dir)
    lines = ingest_performance_uploads(spark, data_dir, f"{out}/ingested")
    # A number too large for a double reads as infinite, and counts as missing.
    values = [F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in UPLOAD_COLUMNS]
    prep = Preparation(lines.where(~F.col("malformed")).select(*values), key=(), never_null=(), group_columns=())
    return write_preparation(prep, prep.trimmed_measures, out)


def upload_grade_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that two or more uploaded files of a school hold, with those files.

    Schools export overlapping periods, so the same result arrives in files that differ. Lines
    are compared by their parsed numbers. A file counts once however often it repeats a
    result; those repetitions are combined before files are listed.
    """
    def results(table: str, source: int) -> DataFrame:
        lines = classify_lines(attach_headers(read_table(spark, data_dir, table)), keep=["SchoolId", "UploadedAt"])
        held = lines.where("kind = 'data' AND NOT malformed").where(F.coalesce(*UPLOAD_COLUMNS).isNotNull())
        return held.select("SchoolId", *UPLOAD_COLUMNS, F.lit(source).alias("source"), "UploadId", "UploadedAt")

    result = ["SchoolId", *UPLOAD_COLUMNS]
    files = results(UPLOAD_TABLE, 0).unionByName(results(FOLLOWUP_TABLE, 1)).groupBy(*result, "source", "UploadId").agg(
        F.min("UploadedAt").alias("UploadedAt"))
    ids = [F.sort_array(F.collect_list(F.when(F.col("source") == source, F.col("UploadId")))).alias(name)
           for source, name in ((0, "raw_ids"), (1, "followup_ids"))]
    return files.groupBy(*result).agg(*ids, F.min("UploadedAt").alias("first_uploaded_at"),
                                      F.count(F.lit(1)).alias("files")).where("files > 1").drop("files")
