"""Names, keys and readers of the grading office's tables.

Each table is stored as Parquet under a data folder as ``<name>.parquet``.
Reading Parquet lets Spark push filters into the scan and read only the
columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDENT_TABLE = "student_performance"
UPLOAD_TABLE = "raw_uploads"
FOLLOWUP_TABLE = "followup_uploads"
REQUEST_TABLE = "scoring_requests"
MODEL_TABLE = "grade_models"
TERM_TABLE = "term_calendar"

# Rows equal in these columns are copies of one another (a table promise),
# so distinct rows can be found by shuffling only the key.
STUDENT_KEY = ("RecordId", "SubmittedAt")
# Columns that per-group reports use, kept with the measures in narrow tables.
STUDENT_GROUPS = ("SchoolId", "Term")
# Columns the student table promises are never null.
STUDENT_NEVER_NULL = ("RecordId", "SchoolId", "SubmittedAt", "TeacherNote", "Term")
REQUEST_KEY = ("RequestId",)
UPLOAD_LINE_KEY = ("UploadId", "LineNo")
MODEL_KEY = ("ModelVersion", "Run")

# The label, the attribute that reveals its direction, and the grade scale.
LABEL = "FinalGrade"
ANCHOR = "ExamScore"
GRADE_LOW, GRADE_HIGH = 0, 3
ORIGINAL_SUFFIX = "_Goc"

# The seven inputs of the grade model, in coefficient order.
MODEL_INPUTS = ("StudyHours", "Attendance", "ExamScore", "AssignmentCompletion",
                "Discussions", "Motivation", "StressLevel")

# The model version and run that scoring uses by default.
SCORING_VERSION, SCORING_RUN = "v2026.1", 1


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STUDENT_TABLE)
