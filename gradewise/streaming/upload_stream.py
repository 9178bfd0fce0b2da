"""Incremental ingest of uploaded CSV files as they land in a folder.

The file source remembers in its checkpoint which files it has read, so each
file is read once however often the job is stopped and restarted, and a
re-uploaded file (a new file) is read again under its own id. A micro-batch
always holds whole files; its lines are read in parallel, numbered per file
(see ``sources.uploads.number_lines``) and parsed with their file's header.
Each batch's parsed lines are written to their own folder ``batch=<id>`` of
the output table, split by the malformed flag into typed rows and the
quarantine (file, line number and raw text), replacing the folder if a
restart replays the batch, so the table never holds a row twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewise.session import listing_session
from gradewise.sources.uploads import (
    attach_headers,
    number_lines,
    parse_upload_lines,
    parse_with_lines,
    read_ingested_rows,
    text_lines,
    upload_lines,
    write_ingested,
)
from gradewise.streaming.student_streams import MAX_FILES_PER_BATCH

# The upload id is the number in the file name, e.g. ``2000000000005.csv``.
FILE_ID_PATTERN = r"([0-9]+)\.csv$"


def upload_file_stream(spark: SparkSession, landing: str, file_glob: str | None = None
                       ) -> DataFrame:
    """(path, block, value): the lines of every new file under ``landing``."""
    reader = listing_session(spark).readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
    return text_lines(reader, landing, file_glob)


def start_upload_ingest(files: DataFrame, output: str, checkpoint: str,
                        id_pattern: str = FILE_ID_PATTERN, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Parse every new file into typed rows and add them to the table at ``output``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = attach_headers(upload_lines(number_lines(batch), id_pattern))
        write_ingested(parse_with_lines(lines), f"{output}/batch={batch_id}")

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The ingested table: all batches' rows and quarantined lines, typed. Empty before the first file."""
    try:
        return read_ingested_rows(spark, output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return parse_upload_lines(attach_headers(spark.createDataFrame([], "UploadId bigint, LineNo int, Line string")))
