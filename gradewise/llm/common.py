"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.session import scratch_path, shared_dir

# A table of at most this many rows of a few numbers each is sent to every executor.
BROADCAST_ROWS = 20_000
# Python code works through texts in portions of about this size.
PORTION_BYTES = 6_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Cuts the lineage, keeps columns prunable, and survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """A checkpoint of a narrow table; Spark removes it once nothing refers to it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def beside(small: DataFrame, rows: int) -> DataFrame:
    """``small`` marked for broadcast if its counted ``rows`` are few.

    A larger table is joined by a shuffle, whose hot keys adaptive execution splits.
    """
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on nothing but the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def portions(texts: pa.Array, size: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes, at least one text each."""
    if not len(texts):
        return
    step = max(1, int(len(texts) * size / max(texts.nbytes, 1)))
    for begin in range(0, len(texts), step):
        yield texts.slice(begin, step)
