"""Text validation, form scoring, upload parsing and CSV round trips on built rows."""

from __future__ import annotations

import datetime
import math
import re

import pytest
from pyspark.sql import functions as F

from gradewise.operators.scoring import field_quality, score_requests, validate_inputs
from gradewise.sources import csv as csv_io
from gradewise.sources.models import StoredModel
from gradewise.sources.uploads import (
    attach_headers,
    parse_upload_lines,
    read_upload_folder,
    upload_quality,
)
from tests.helpers import bag

# Values a person might type into a score request (made up for the test).
TYPED = ["70", " 75 ", "100", "40", "abc", "", "nan", "inf", None, "\t80\r\n", "+5", "-3.",
         ".5", "1e1", "7,5", "80%", "twenty", "１２", "٣", "NaN", "-Infinity", "1e999", "5.00",
         "   ", "--", "n/a", "1.2.3", "e5", "+", "."]


def python_rule(text):
    """The validation rule written out in plain Python, as a second opinion."""
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_validation_matches_plain_rule(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TYPED)], "id int, v string")
    out = {r["id"]: r for r in validate_inputs(df, ["v"], keep=["id"]).collect()}
    for i, t in enumerate(TYPED):
        assert out[i]["v"] == python_rule(t), t
        assert out[i]["is_valid"] == (python_rule(t) is not None)


def test_form_scores_clip_and_round(spark):
    model = StoredModel(["x_z"], [1.0], 1.5, [70.0], [10.0], True)
    texts = ["70", " 75 ", "100", "40", "abc", "", "nan", "inf", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, x string")
    got = {r["id"]: (r["is_valid"], r["score"]) for r in
           score_requests(df, model, keep=["id"]).collect()}
    assert [got[i] for i in range(4)] == [(True, 1.5), (True, 2.0), (True, 3.0), (True, 0.0)]
    assert all(got[i] == (False, None) for i in range(4, 9))


def test_field_quality_counts_add_up(spark):
    df = spark.createDataFrame([("web", t) for t in TYPED], "Channel string, v string")
    r = field_quality(df, ["v"], by=["Channel"]).first()
    assert r["n"] == len(TYPED)
    assert r["n_null"] + r["n_blank"] + r["n_invalid"] + r["n_valid"] == r["n"]
    assert r["n_null"] == 1 and r["n_blank"] == 2
    assert r["n_valid"] == sum(python_rule(t) is not None for t in TYPED)


HEADER = "StudyHours,Attendance,ExamScore,AssignmentCompletion,Discussions,Motivation,StressLevel,FinalGrade"
# Lines of two made-up upload files.
FILE_A = ["\ufeff" + HEADER + "\r", "20,80.5,70,90,1,2,0,1\r", "   \r", "NA, 81 ,\"70\",null,1,2,0,1\r",
          "20,80,5,70,90,1,2,0,1\r", HEADER + "\r", "abc,80,70,90,1,2,0,1\r", "1,2,3\r"]
FILE_B = ["ExamScore,StudyHours,Attendance,AssignmentCompletion,Discussions,Motivation,StressLevel,FinalGrade",
          "66,12,90.5,80,0,1,1,2", ""]


def _lines(spark):
    rows = [(1, i + 1, 10, line) for i, line in enumerate(FILE_A)]
    rows += [(2, i + 1, 11, line) for i, line in enumerate(FILE_B)]
    df = spark.createDataFrame(rows, "UploadId bigint, LineNo int, SchoolId bigint, Line string")
    return df.withColumn("UploadedAt", df.LineNo.cast("timestamp"))


def test_upload_lines_parse_by_header_position(spark):
    out = {(r["UploadId"], r["LineNo"]): r for r in
           parse_upload_lines(attach_headers(_lines(spark))).collect()}
    assert set(out) == {(1, 2), (1, 4), (1, 5), (1, 7), (1, 8), (2, 2)}
    assert out[(1, 2)]["Attendance"] == 80.5 and not out[(1, 2)]["malformed"]
    r = out[(1, 4)]
    assert (r["StudyHours"], r["Attendance"], r["ExamScore"], r["AssignmentCompletion"]) == \
        (None, 81.0, 70.0, None) and not r["malformed"]
    for bad in [(1, 5), (1, 7), (1, 8)]:
        assert out[bad]["malformed"] and out[bad]["FinalGrade"] is None
    assert (out[(2, 2)]["ExamScore"], out[(2, 2)]["StudyHours"]) == (66.0, 12.0)


def test_upload_quality_counts(spark):
    q = {r["UploadId"]: r for r in upload_quality(attach_headers(_lines(spark))).collect()}
    a, b = q[1], q[2]
    assert (a["n_lines"], a["has_bom"], a["n_blank"], a["n_header_repeats"], a["n_data"],
            a["n_malformed"]) == (8, True, 1, 1, 5, 3)
    assert (b["n_lines"], b["has_bom"], b["n_blank"], b["n_data"]) == (3, False, 1, 1)


def test_upload_folder_lines_are_numbered_per_file(spark, scratch):
    files = {1: FILE_A, 2: FILE_B, 3: [f"{i},{i}" for i in range(5000)]}
    for upload_id, lines in files.items():
        with open(f"{scratch}/{upload_id}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    # Small blocks, so the long file is read in many pieces.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_upload_folder(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The line reader drops a byte-order mark at the start of a file.
    expected = {(u, i + 1, line.removeprefix("\ufeff")) for u, ls in files.items()
                for i, line in enumerate(ls)}
    assert {(r["UploadId"], r["LineNo"], r["Line"]) for r in got} == expected
    assert len(got) == len(expected)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    ts = datetime.datetime(2025, 3, 4, 5, 6, 7, 123456)
    # Notes made up for the test: spaces, tabs, quotes, commas, line breaks, accents.
    notes = ["", " leading", "trailing\t", 'say "hi", ok', "two\nlines", "Điểm cao ê", None, "\\N"]
    rows = [(i, n, float(i) / 3, ts) for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, "id int, note string, x double, at timestamp")
    path = f"{scratch}/out"
    csv_io.write_csv(df, path)
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reader_accepts_byte_order_mark(spark, scratch):
    path = f"{scratch}/bom.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffa,b,c,d,e\n1,3000000000,1.5,,true\n")
    df = csv_io.read_csv(spark, path)
    assert df.columns == ["a", "b", "c", "d", "e"]
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "string", "boolean"]


@pytest.mark.parametrize("text", ["1e999", "-1e999"])
def test_overflowing_values_are_invalid(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert validate_inputs(df, ["v"]).first()["is_valid"] is False


def test_utc_date_ignores_session_time_zone(spark):
    from gradewise.functions.dates import utc_date
    df = spark.createDataFrame([(1,)], "x int").select(
        F.timestamp_micros(F.lit(1_700_000_000_000_000 - 3_600_000_000)).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = df.select(utc_date("ts")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = df.select(utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east == datetime.date(2023, 11, 14)


def test_ingest_writes_typed_rows_and_quarantine_in_one_table(spark, scratch):
    from gradewise.sources.uploads import parse_with_lines, read_ingested_rows, write_ingested
    path = f"{scratch}/ingested"
    write_ingested(parse_with_lines(attach_headers(_lines(spark))), path)
    quarantine = spark.read.parquet(f"{path}/malformed=true")
    assert sorted((r["LineNo"], r["Line"]) for r in quarantine.collect()) == [
        (5, FILE_A[4]), (7, FILE_A[6]), (8, FILE_A[7])]
    typed = spark.read.parquet(f"{path}/malformed=false")
    assert typed.where("Line IS NOT NULL").count() == 0
    back = read_ingested_rows(spark, path)
    assert bag(back.collect()) == bag(parse_upload_lines(attach_headers(_lines(spark))).collect())
