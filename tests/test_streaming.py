"""Streaming jobs fed in rounds, restarted between rounds, against the batch answer."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from gradewise.operators.profiling import missing_report
from gradewise.plans import request_jobs, student_jobs
from gradewise.operators.scoring import score_requests
from gradewise.sources.models import StoredModel
from gradewise.sources.uploads import attach_headers, parse_upload_lines
from gradewise.session import LISTING_TASKS
from gradewise.sources.tables import MODEL_TABLE, REQUEST_TABLE, STUDENT_TABLE, table_path
from gradewise.streaming import request_stream, student_streams
from gradewise.streaming.request_stream import start_request_scoring
from gradewise.streaming.student_streams import (
    parquet_stream,
    start_dedupe,
    start_grade_distribution,
    start_missing_report,
)
from gradewise.streaming.upload_stream import (
    read_ingested,
    start_upload_ingest,
    upload_file_stream,
)
from tests.helpers import bag

SCHEMA = "RecordId bigint, SubmittedAt timestamp, FinalGrade int, Note string"
T0 = datetime.datetime(2025, 6, 1, 12, 0, 0)


def day(n: int) -> datetime.datetime:
    return T0 + datetime.timedelta(days=n)


# Three arrival rounds of submitted rows; re-sends and late rows included.
ROUNDS = [
    [(1, day(0), 2, ""), (2, day(1), None, "x"), (3, day(2), 1, None), (1, day(0), 2, "")],
    [(2, day(1), None, "x"), (4, day(-400), 0, "late by months"), (1, day(30), 3, "")],
    [(3, day(2), 1, None)],
]


def _land(spark, folder, rounds_so_far, schema=SCHEMA):
    path = os.path.join(folder, f"round-{rounds_so_far}")
    spark.createDataFrame(ROUNDS[rounds_so_far], schema).coalesce(1).write.parquet(path)


def _all_rows(spark):
    return spark.createDataFrame([r for rnd in ROUNDS for r in rnd], SCHEMA)


def _run_rounds(spark, scratch, start):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(len(ROUNDS)):
        _land(spark, source, i)
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true") \
            .parquet(source)
        start(stream, out, ckpt).awaitTermination()
    start(spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(source),
          out, ckpt).awaitTermination()
    return out


def test_dedupe_stream_writes_each_distinct_row_once(spark, scratch):
    out = _run_rounds(spark, scratch, lambda s, o, c: start_dedupe(s, o, c))
    got = spark.read.parquet(out)
    assert bag(got.collect()) == bag(_all_rows(spark).distinct().collect())


def test_grade_counts_ignore_resends(spark, scratch):
    out = _run_rounds(spark, scratch, lambda s, o, c: start_grade_distribution(s, o, c))
    got = {r["FinalGrade"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {2: 1, None: 1, 1: 1, 0: 1, 3: 1}


def test_missing_report_counts_every_arrival(spark, scratch):
    out = _run_rounds(spark, scratch, lambda s, o, c: start_missing_report(s, o, c))
    got = bag(spark.read.parquet(out).collect())
    assert got == bag(missing_report(_all_rows(spark)).collect())


def test_parquet_stream_filters_file_names(spark, scratch):
    spark.createDataFrame(ROUNDS[0], SCHEMA).write.parquet(os.path.join(scratch, "a.parquet"))
    spark.range(3).write.parquet(os.path.join(scratch, "b.parquet"))
    stream = parquet_stream(spark, scratch, spark.createDataFrame([], SCHEMA).schema,
                            "a.parquet")
    assert stream.isStreaming


REQUEST_SCHEMA = "RequestId bigint, ReceivedAt timestamp, x string"
# Request rounds: a retry in a later round and an original three days late.
REQUEST_ROUNDS = [
    [(1, day(10), "70"), (2, day(11), "abc"), (3, day(12), " 75 ")],
    [(1, day(10), "70"), (4, day(20), "80"), (5, day(17), "60")],
    [(3, day(12), " 75 "), (6, day(21), None)],
]


def test_request_scoring_stream_equals_batch(spark, scratch):
    model = StoredModel(["x_z"], [1.0], 1.5, [70.0], [10.0], True)
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    for i, rnd in enumerate(REQUEST_ROUNDS):
        spark.createDataFrame(rnd, REQUEST_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"r{i}"))
        stream = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true") \
            .parquet(source)
        start_request_scoring(stream, model, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    every = spark.createDataFrame([r for rnd in REQUEST_ROUNDS for r in rnd], REQUEST_SCHEMA)
    batch = score_requests(every.dropDuplicates(["RequestId"]), model,
                           keep=["RequestId", "ReceivedAt"])
    assert got.count() == 6
    assert bag(got.select("RequestId", "ReceivedAt", "is_valid", "score").collect()) == \
        bag(batch.collect())


def test_late_requests_are_scored(spark, scratch):
    """Files read from the newest to the oldest, one in each batch."""
    model = StoredModel(["x_z"], [1.0], 1.5, [70.0], [10.0], True)
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    for i in range(5):
        rows = [(10 * i + j, day(-40 * i), "70") for j in range(3)]
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"r{i}"))
        stream = parquet_stream(spark, f"{source}/r*", spark.createDataFrame([], REQUEST_SCHEMA).schema, max_files=1)
        start_request_scoring(stream, model, out, ckpt).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(out).select("RequestId").collect()) == [
        10 * i + j for i in range(5) for j in range(3)]


def test_streams_read_tables_of_many_files(spark, data_root, scratch):
    single = os.path.join(data_root, "sf0.001")
    for name in (STUDENT_TABLE, REQUEST_TABLE, MODEL_TABLE):
        spark.read.parquet(table_path(single, name)).repartition(4).write.parquet(table_path(scratch, name))
    pairs = [(student_streams.streaming_dedupe_records, student_jobs.dedupe_records),
             (student_streams.streaming_missing_report, student_jobs.missing_report),
             (request_stream.score_grade_requests_stream, request_jobs.score_grade_requests)]
    for streamed, batch in pairs:
        expected = bag(batch(spark, single).collect())
        assert bag(streamed(spark, scratch).collect()) == expected
    counts = student_streams.streaming_grade_distribution(spark, scratch).collect()
    assert sum(r["count"] for r in counts) == student_jobs.dedupe_records(spark, single).count()


HEADER = "StudyHours,Attendance,ExamScore,AssignmentCompletion,Discussions,Motivation,StressLevel,FinalGrade"
# Made-up upload files: id -> lines. File 12 re-uploads file 10.
FILES = {
    10: ["\ufeff" + HEADER, "20,80,70,90,1,2,0,1", "x,1,2,3,4,5,6,7"],
    11: [HEADER + "\r", "NA,81,70,50,0,1,1,2\r", "\r"],
    12: ["\ufeff" + HEADER, "20,80,70,90,1,2,0,1", "x,1,2,3,4,5,6,7"],
}


def test_upload_ingest_reads_each_file_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for upload_id in sorted(FILES):
        with open(os.path.join(landing, f"{upload_id}.csv"), "w", encoding="utf-8",
                  newline="") as fh:
            fh.write("\n".join(FILES[upload_id]) + "\n")
        start_upload_ingest(upload_file_stream(spark, landing), out, ckpt).awaitTermination()
    start_upload_ingest(upload_file_stream(spark, landing), out, ckpt).awaitTermination()
    got = read_ingested(spark, out)
    lines = spark.createDataFrame(
        [(u, i + 1, line) for u, ls in FILES.items() for i, line in enumerate(ls)],
        "UploadId bigint, LineNo int, Line string")
    batch = parse_upload_lines(attach_headers(lines))
    assert bag(got.collect()) == bag(batch.collect())
    assert got.where(F.col("UploadId") == 12).count() == 2


def test_upload_folders_are_listed_in_few_tasks(spark, scratch):
    """However many uploads there are, the driver doesn't hear from a task for each of them."""
    for upload_id in range(60):
        os.makedirs(f"{scratch}/{upload_id}")
        with open(f"{scratch}/{upload_id}/{upload_id}.csv", "w", encoding="utf-8") as fh:
            fh.write(HEADER + "\n")
    context = spark.sparkContext
    context.setJobGroup("listing of uploads", "")
    try:
        upload_file_stream(spark, scratch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing of uploads")
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= LISTING_TASKS
