"""CSV import and export that round-trips every value.

Spark's CSV writer trims leading and trailing white space and keeps only
milliseconds by default; the options below keep text and timestamps exactly,
write empty strings as quoted empties (never as null) and escape quotes the
RFC 4180 way, so reading the folder back with the same schema gives the same
rows. Output is a folder of part files, each with its own header line, written
in parallel; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# On reading, an unquoted empty field becomes the null marker below and a
# quoted empty field stays an empty string, so null and "" round-trip apart.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": NULL_MARKER,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; types are inferred when no schema is given.

    A UTF-8 byte-order mark before the first header is accepted. A value may
    hold line breaks, which takes reading each file in one task; without
    ``multi_line`` large files are split among tasks.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a CSV folder with a header per file, replacing earlier output.

    With ``compression`` "gzip" the files end in ``.csv.gz``; ``read_csv`` reads them alike.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("compression", compression).csv(path)


def write_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report (one row per run, column or class) as a single CSV file.

    Reports have a size fixed by their columns or runs, so one file is safe.
    """
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    write_csv(out, path)
