"""Ingest of CSV files that schools upload with the eight known columns.

Schools send hand-made CSV files: headers with a byte-order mark, Windows line
ends, blank and repeated header lines, padded or quoted fields, ``NA`` and
``null`` markers, decimal commas and stray words. Each file's header maps
fields to columns by position. A data line becomes one typed row; a line
that does not parse is kept with its file and line number, flagged
``malformed`` and with all values null, instead of failing the load.

Lines arrive either as rows (file id, line number, text), or as text files
read from a folder (batch or stream), which are numbered into such rows here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.text import NUMBER_PATTERN
from gradewise.session import shared_dir
from gradewise.sources.tables import LABEL, MODEL_INPUTS

# The columns an upload carries: the seven model inputs and the label.
UPLOAD_COLUMNS = (*MODEL_INPUTS, LABEL)
BOM = "\ufeff"
# Lines of one file that a header is joined to at once.
LINES_PER_RUN = 500_000
# Trimmed from both ends of a line or field.
LINE_SPACE = " \t\r\n"
FIELD_SPACE = " \t\r"
# Field values that mean "missing", compared without case.
NULL_MARKERS = ("na", "null")


def clean_header(line: Column) -> Column:
    """Header text without a leading byte-order mark and surrounding white space."""
    return F.btrim(F.regexp_replace(line, "^" + BOM, ""), F.lit(LINE_SPACE))


def header_fields(line: Column) -> Column:
    """The header's column names, each trimmed."""
    return F.transform(F.split(clean_header(line), ",", -1),
                       lambda f: F.btrim(f, F.lit(FIELD_SPACE)))


def header_columns(header: Column) -> dict[str, Column]:
    """Per-file header facts, computed once per file: names, clean text, BOM flag."""
    return {"HeaderNames": header_fields(header), "HeaderText": clean_header(header),
            "HasBom": header.startswith(BOM)}


def attach_headers(lines: DataFrame, file_col: str = "UploadId", line_col: str = "LineNo",
                   text_col: str = "Line") -> DataFrame:
    """Add each file's parsed header (HeaderNames, HeaderText, HasBom) to all of its lines.

    The header is parsed once per file. It is joined to runs of half a million lines
    rather than to whole files, so the lines of a very large file stay spread.
    """
    run = F.floor((F.col(line_col) - 1) / LINES_PER_RUN)
    runs = lines.groupBy(file_col).agg(F.max(run).alias("__last"))
    first = lines.where(F.col(line_col) == 1).select(file_col, F.col(text_col).alias("Header"))
    headers = first.withColumns(header_columns(F.col("Header"))).drop("Header").join(runs, file_col)
    headers = headers.withColumn("__run", F.explode(F.sequence(F.lit(0).cast("bigint"), "__last"))).drop("__last")
    return lines.withColumn("__run", run).join(headers, [file_col, "__run"], "left").drop("__run")


def _field_value(field: Column) -> tuple[Column, Column]:
    """(value as double or null, field is acceptable) for one raw field."""
    trimmed = F.btrim(field, F.lit(FIELD_SPACE))
    unquoted = F.regexp_replace(trimmed, '^"(.*)"$', "$1")
    is_null = (unquoted == "") | F.lower(unquoted).isin(*NULL_MARKERS)
    is_number = unquoted.rlike(NUMBER_PATTERN)
    value = F.when(~is_null & is_number, unquoted.try_cast("double"))
    return value, is_null | is_number


def line_kind(line: Column, header_text: Column) -> Column:
    """'header', 'blank', 'header_repeat' or 'data', for a line at its position."""
    trimmed = F.btrim(line, F.lit(LINE_SPACE))
    return (F.when(F.col("LineNo") == 1, F.lit("header"))
            .when(trimmed == "", F.lit("blank"))
            .when(trimmed == header_text, F.lit("header_repeat"))
            .otherwise(F.lit("data")))


def classify_lines(lines_with_header: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """(UploadId, LineNo, keep..., kind, <columns> as double, malformed) for every line.

    Values and ``malformed`` are set on data lines only.
    """
    split = lines_with_header.select(
        "UploadId", "LineNo", *keep, "HeaderNames",
        line_kind(F.col("Line"), F.col("HeaderText")).alias("kind"),
        F.split(F.col("Line"), ",", -1).alias("__fields"))
    fields, names = F.col("__fields"), F.col("HeaderNames")
    parsed, ok = [], []
    for c in columns:
        pos = F.array_position(names, F.lit(c)).cast("int")
        value, good = _field_value(F.when(pos > 0, F.try_element_at(fields, pos)))
        parsed.append((c, value))
        ok.append(F.coalesce(good, F.lit(False)))
    all_ok = F.lit(True)
    for g in ok:
        all_ok = all_ok & g
    kind = F.col("kind")
    malformed = F.when(kind == "data", (F.size(fields) != F.lit(len(columns))) | ~all_ok)
    out = split.select("UploadId", "LineNo", *keep, "kind",
                       *[v.alias(c) for c, v in parsed], malformed.alias("malformed"))
    return out.withColumns({c: F.when(~F.col("malformed"), F.col(c)) for c in columns})


def parse_upload_lines(lines_with_header: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS
                       ) -> DataFrame:
    """One typed row per data line: (UploadId, LineNo, <columns>, malformed)."""
    return (classify_lines(lines_with_header, columns).where(F.col("kind") == "data")
            .select("UploadId", "LineNo", *columns, "malformed"))


def parse_with_lines(lines_with_header: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS
                     ) -> DataFrame:
    """Typed data lines that keep the raw text of malformed ones:
    (UploadId, LineNo, <columns>, malformed, Line), Line null for good lines."""
    parsed = classify_lines(lines_with_header, columns, keep=["Line"]).where(
        F.col("kind") == "data")
    return parsed.select("UploadId", "LineNo", *columns, "malformed",
                         F.when(F.col("malformed"), F.col("Line")).alias("Line"))


def write_ingested(parsed: DataFrame, path: str) -> None:
    """Write parsed lines in one pass, partitioned by ``malformed``: the
    ``malformed=false`` folder is the typed table, ``malformed=true`` the
    quarantine with file, line number and raw text. Replaces earlier output."""
    parsed.write.mode("overwrite").partitionBy("malformed").parquet(path)


def read_ingested_rows(spark: SparkSession, path: str,
                       columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """Typed rows and quarantined lines read back as (UploadId, LineNo, <columns>, malformed)."""
    schema = f"UploadId bigint, LineNo int, {', '.join(f'`{c}` double' for c in columns)}, Line string, malformed boolean"
    return spark.read.schema(schema).parquet(path).select("UploadId", "LineNo", *columns, "malformed")


def upload_quality(lines_with_header: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS
                   ) -> DataFrame:
    """Per file: SchoolId, UploadedAt, n_lines, has_bom, n_blank, n_header_repeats,
    n_data, n_malformed. One aggregate per file id, combined map-side."""
    kinds = classify_lines(lines_with_header, columns, keep=["SchoolId", "UploadedAt", "HasBom"])
    k = F.col("kind")
    return kinds.groupBy("UploadId").agg(
        F.first("SchoolId", ignorenulls=True).alias("SchoolId"),
        F.first("UploadedAt", ignorenulls=True).alias("UploadedAt"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.max("HasBom"), F.lit(False)).alias("has_bom"),
        F.count_if(k == "blank").cast("bigint").alias("n_blank"),
        F.count_if(k == "header_repeat").cast("bigint").alias("n_header_repeats"),
        F.count_if(k == "data").cast("bigint").alias("n_data"),
        F.count_if(F.col("malformed")).cast("bigint").alias("n_malformed"))


def number_lines(lines: DataFrame, path_col: str = "path", block_col: str = "block",
                 text_col: str = "value") -> DataFrame:
    """(path, LineNo, Line) for rows read line by line from text files.

    ``lines`` must come straight from a text scan, with each row's file path
    and the start of the file block it was read from. Lines of one block are
    consecutive in their scan partition, so a row's position in its block is
    its scan id minus the block's first id; adding the lines of the file's
    earlier blocks (a window over the small per-block table) gives the line
    number. Files are split into blocks like any other input, so a very large
    file is read by many tasks. The ids depend on how the scan was split, so
    they are checkpointed before they are used twice.
    """
    shared_dir(lines.sparkSession)
    with_id = lines.select(path_col, block_col, text_col,
                           F.monotonically_increasing_id().alias("__id")).checkpoint()
    blocks = with_id.groupBy(path_col, block_col).agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(path_col).orderBy(block_col).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = with_id.join(blocks, [path_col, block_col])
    line_no = F.col("__before") + F.col("__id") - F.col("__first") + 1
    return numbered.select(path_col, line_no.cast("int").alias("LineNo"),
                           F.col(text_col).alias("Line"))


def text_lines(reader, folder: str, file_glob: str | None = None) -> DataFrame:
    """(path, block, value) rows of every text file under ``folder``.

    Lines end at LF only; a CR before it stays part of the line, as the file
    holds it. The line reader drops a UTF-8 byte-order mark at the start of a
    file, which header parsing would drop anyway.
    """
    reader = (reader.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"),
                                      F.col("_metadata.file_block_start").alias("block"),
                                      "value")


def upload_lines(numbered: DataFrame, id_pattern: str = r"([0-9]+)\.csv$") -> DataFrame:
    """(UploadId, LineNo, Line) with the upload id taken from the file name."""
    upload_id = F.regexp_extract(F.col("path"), id_pattern, 1).cast("bigint")
    return numbered.select(upload_id.alias("UploadId"), "LineNo", "Line")


def read_upload_folder(spark: SparkSession, folder: str,
                       id_pattern: str = r"([0-9]+)\.csv$") -> DataFrame:
    """Every uploaded file under ``folder`` as (UploadId, LineNo, Line) rows, in parallel."""
    return upload_lines(number_lines(text_lines(spark.read, folder)), id_pattern)
