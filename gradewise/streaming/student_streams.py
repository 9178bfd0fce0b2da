"""Streaming jobs over student rows as schools submit them.

Each job keeps its progress and state in a checkpoint folder, so stopping and
restarting it neither loses nor repeats a row:

* the missing-value report keeps running null counts and republishes the
  whole report after every micro-batch (idempotent overwrite);
* the grade distribution keeps the keys of rows already seen, so an exact
  re-send adds nothing however late it arrives, and counts per stored grade;
* deduplication appends each distinct row once to a Parquet table through
  the exactly-once file sink.

Rows may arrive months late, so no watermark bounds the deduplication state:
it holds one key per distinct row. Rows equal in (RecordId, SubmittedAt) are
copies (a table promise), so the state holds two columns per row, not the row.
For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradewise.session import scratch_path
from gradewise.sources.tables import LABEL, STUDENT_KEY, STUDENT_TABLE, table_path


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# Files per micro-batch: a backlog is worked off in bounded batches.
MAX_FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table under ``data_dir`` read as a stream, be it one file or a folder of part files.

    A stream takes only folders by name, but a pattern may match a file as well, so the
    path is given as one that matches just itself.
    """
    path = table_path(data_dir, name)
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema,
                          max_files=MAX_FILES_PER_BATCH)


def student_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table under ``data_dir`` read as a stream."""
    return table_stream(spark, data_dir, STUDENT_TABLE)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def start_missing_report(rows: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute"
                         ) -> StreamingQuery:
    """Running null counts of every column; the full report is rewritten after each batch."""
    fields = rows.schema.fields
    counts = rows.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"m{i}")
                        for i, f in enumerate(fields)])

    def publish(batch: DataFrame, batch_id: int) -> None:
        structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                            F.lit(f.dataType.simpleString()).alias("dtype"),
                            F.col(f"m{i}").cast("bigint").alias("n_missing"))
                   for i, f in enumerate(fields)]
        batch.select(F.inline(F.array(*structs))).write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_grade_distribution(rows: DataFrame, output: str, checkpoint: str,
                             key: tuple[str, ...] = STUDENT_KEY, label: str = LABEL,
                             available_now: bool = True, interval: str = "1 minute"
                             ) -> StreamingQuery:
    """Distinct rows per stored label value (null included), republished after each batch."""
    counts = (rows.dropDuplicates(list(key)).groupBy(label)
              .agg(F.count(F.lit(1)).cast("bigint").alias("count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_dedupe(rows: DataFrame, output: str, checkpoint: str,
                 key: tuple[str, ...] = STUDENT_KEY, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append each distinct row once to a Parquet table (exactly-once file sink)."""
    writer = (rows.dropDuplicates(list(key)).writeStream.outputMode("append")
              .format("parquet").option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(output)


def _run(spark: SparkSession, name: str, start) -> str:
    work = scratch_path(spark, name)
    query = start(f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/output"


def streaming_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the student stream through the running missing-value report; return the report."""
    rows = student_stream(spark, data_dir)
    out = _run(spark, "missing_report_stream",
               lambda o, c: start_missing_report(rows, o, c))
    return spark.read.parquet(out)


def streaming_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the student stream through the distinct-row grade counts; return the counts."""
    rows = student_stream(spark, data_dir)
    out = _run(spark, "grade_distribution_stream",
               lambda o, c: start_grade_distribution(rows, o, c))
    return spark.read.parquet(out)


def streaming_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the student stream through deduplication; return the output table."""
    rows = student_stream(spark, data_dir)
    out = _run(spark, "dedupe_stream", lambda o, c: start_dedupe(rows, o, c))
    return spark.read.schema(rows.schema).parquet(out)

