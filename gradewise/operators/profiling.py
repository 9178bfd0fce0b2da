"""Profiling operators: missing values, copies, classes, correlations, quantiles,
descriptive statistics and rankings.

Each report is one wide aggregate over the data (a single scan, combined
map-side), reshaped into one row per column, class or pair with ``inline``.
Reports therefore have a size fixed by the number of columns or classes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gradewise.functions.stats import (
    approx_quantiles,
    exact_quantile,
    pearson,
    varies,
)
from gradewise.operators.cleaning import FenceStep, numeric_columns
from gradewise.operators.quantiles import exact_quantiles


def _inline(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def missing_report(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, column, dtype, n_missing (nulls only)."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("dtype"),
                        F.col(f"m{i}").cast("bigint").alias("n_missing"))
               for i, f in enumerate(fields)]
    return _inline(agg, structs)


def duplicate_report(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row: n_rows, n_distinct, n_duplicates (surplus copies).

    Copies are collapsed per key (or per full row) in a map-side partial
    aggregate, so a row repeated many times never lands in one task whole.
    """
    group = list(key) if key else df.columns
    per_row = df.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n_pairs (rows with both values) and their Pearson correlation."""
    return df.agg(
        F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).cast("bigint").alias("n_pairs"),
        pearson(x, y).alias("corr"))


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per observed class of ``label``, in class order."""
    return (df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .orderBy(label))


def class_imbalance(distribution: DataFrame, threshold: float = 3.0,
                    count_col: str = "count", by: Sequence[str] = (),
                    with_total: bool = False) -> DataFrame:
    """Largest class count over smallest, flagged when strictly above ``threshold``.

    Only observed classes take part, so the ratio is never infinite. With
    ``with_total`` the rows of all classes are added as ``n``.
    """
    aggs = [F.sum(count_col).cast("bigint").alias("n")] if with_total else []
    aggs += [F.count(F.lit(1)).cast("bigint").alias("n_classes"),
            F.max(count_col).cast("bigint").alias("max_count"),
            F.min(count_col).cast("bigint").alias("min_count")]
    out = distribution.groupBy(*by).agg(*aggs) if by else distribution.agg(*aggs)
    ratio = F.try_divide(F.col("max_count").cast("double"), F.col("min_count").cast("double"))
    return out.withColumn("ratio", ratio).withColumn(
        "imbalanced", F.coalesce(F.col("ratio") > F.lit(float(threshold)), F.lit(False)))


def target_correlations(df: DataFrame, label: str, features: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """Correlation of each feature with the label.

    A feature whose sample std is zero or undefined gets 0.0; a feature whose
    correlation is undefined for another reason (a constant label) gets no
    row. Columns: [by...], position, feature, n, corr.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    for i, f in enumerate(features):
        aggs += [varies(f).alias(f"v{i}"), pearson(f, label).alias(f"r{i}")]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = []
    for i, f in enumerate(features):
        spread = F.coalesce(F.col(f"v{i}"), F.lit(False))
        corr = F.when(~spread, F.lit(0.0)).otherwise(F.col(f"r{i}"))
        structs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                                corr.alias("corr")))
    out = agg.select(*by, "n", F.inline(F.array(*structs)))
    return out.where(F.col("corr").isNotNull())


def rank_features(corrs: DataFrame, digits: int = 12) -> DataFrame:
    """Rank by |corr| descending; ties keep position order. Columns: rank, feature, corr.

    |corr| is rounded to ``digits`` for ordering so that values equal up to
    floating-point noise count as ties. The input has one row per feature,
    so the single-partition window is bounded by the number of columns.
    """
    order = [F.abs(F.round(F.col("corr"), digits)).desc(), F.col("position").asc()]
    w = Window.orderBy(*order)
    return corrs.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "corr")


def top_features(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a ranking."""
    return ranked.where(F.col("rank") <= k)


def select_features(ranked: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Rows of a ranking whose |corr| is strictly above ``threshold``."""
    return ranked.where(F.abs(F.col("corr")) > F.lit(float(threshold)))


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                   relative_error: float = 1e-4) -> DataFrame:
    """One row per column and probability: a data value at (about) rank ceil(p n).

    ``relative_error`` 0 gives exact ranks; otherwise a sketch whose rank is
    within relative_error * n.
    """
    aggs, structs = [], []
    for i, c in enumerate(columns):
        if relative_error <= 0:
            for j, p in enumerate(probs):
                aggs.append(exact_quantile(c, p).alias(f"q{i}_{j}"))
        else:
            aggs.append(approx_quantiles(F.col(c), list(probs), relative_error).alias(f"q{i}"))
        for j, p in enumerate(probs):
            v = F.col(f"q{i}_{j}") if relative_error <= 0 else F.col(f"q{i}").getItem(j)
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("prob"),
                                    v.cast("double").alias("value")))
    return _inline(df.agg(*aggs), structs)


def describe(df: DataFrame, columns: Sequence[str] | None = None, digits: int = 2,
             relative_error: float = 1e-4) -> DataFrame:
    """Min, max, mean, sample variance and std, and Q1-Q3, rounded, for each column.

    Quartiles are data values within relative_error * n of their exact rank.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)

    def r(e: Column) -> Column:
        return F.round(e, digits)

    aggs, structs = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"),
                 F.var_samp(x).alias(f"va{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 approx_quantiles(x, [0.25, 0.5, 0.75], relative_error).alias(f"q{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column"), r(F.col(f"mn{i}")).alias("min"),
            r(F.col(f"mx{i}")).alias("max"), r(F.col(f"av{i}")).alias("mean"),
            r(F.col(f"va{i}")).alias("var"), r(F.col(f"sd{i}")).alias("std"),
            r(F.col(f"q{i}").getItem(0)).alias("q1"), r(F.col(f"q{i}").getItem(1)).alias("q2"),
            r(F.col(f"q{i}").getItem(2)).alias("q3")))
    return _inline(df.agg(*aggs), structs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, from one aggregate.

    Only the upper triangle is aggregated; the lower one is its mirror.
    """
    aggs = {}
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs[(i, j)] = pearson(a, columns[j]).alias(f"c{i}_{j}")
    agg = df.agg(*aggs.values())
    structs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"c{min(i, j)}_{max(i, j)}"
            structs.append(F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
                                    F.col(name).alias("corr")))
    return _inline(agg, structs)


def wide_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``correlation_matrix`` for hundreds of columns, over the rows without a missing value.

    The pairwise form adds aggregates for every pair to one plan, which soon outgrows what
    Spark can compile. Here each row becomes one vector, and MLlib sums vectors. The matrix
    reaches the driver: eight bytes for each pair of columns. Pairs with a constant column
    are null.
    """
    vectors = VectorAssembler(inputCols=list(columns), outputCol="__x", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])).select("__x")
    found = np.full((len(columns), len(columns)), np.nan)
    if not vectors.isEmpty():
        low, high = vectors.agg(Summarizer.min(F.col("__x")), Summarizer.max(F.col("__x"))).first()
        varying = low.toArray() < high.toArray()
        if varying.any():
            found = np.where(np.outer(varying, varying), Correlation.corr(vectors, "__x").first()[0].toArray(), np.nan)
    rows = [(a, b, None if np.isnan(r) else float(r)) for a, line in zip(columns, found) for b, r in zip(columns, line)]
    return df.sparkSession.createDataFrame(rows, "column_x string, column_y string, corr double")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5,
            columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*columns) if columns else out


FENCE_REPORT_SCHEMA = StructType([
    StructField("step", IntegerType()), StructField("column", StringType()),
    StructField("q1", DoubleType()), StructField("q3", DoubleType()),
    StructField("iqr", DoubleType()), StructField("lower", DoubleType()),
    StructField("upper", DoubleType()), StructField("n_before", LongType()),
    StructField("n_outliers", LongType()), StructField("pct", DoubleType()),
])


def outlier_report(spark: SparkSession, steps: Sequence[FenceStep], n_after: int) -> DataFrame:
    """One row per trimming step: its fences, rows entering it, rows it removed.

    ``pct`` divides by the rows before the first step.
    """
    rows = []
    total = steps[0].n_before if steps else n_after
    for i, s in enumerate(steps):
        nxt = steps[i + 1].n_before if i + 1 < len(steps) else n_after
        removed = s.n_before - nxt
        pct = None if total == 0 else 100.0 * removed / total
        rows.append((s.step, s.column, s.q1, s.q3, s.iqr, s.lower, s.upper,
                     s.n_before, removed, pct))
    return spark.createDataFrame(rows, FENCE_REPORT_SCHEMA)


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Tukey fences of every column on the same rows (not one after another),
    with the number of rows outside each. Reads its input a few times: for exact
    quartiles by rank selection, then for the rows outside.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, q1 double, q3 double, iqr double, "
                                         "lower double, upper double, n_outside bigint")
    quartiles = exact_quantiles(df, columns, [0.25, 0.75])[None]
    fences = []
    for c in columns:
        q1, q3 = (q.guess for q in quartiles[c])
        iqr = None if q1 is None else q3 - q1
        lo = None if q1 is None else q1 - k * iqr
        hi = None if q1 is None else q3 + k * iqr
        fences.append((c, q1, q3, iqr, lo, hi))
    counts = df.agg(*[
        F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(f"o{i}")
        if lo is not None else F.lit(0).alias(f"o{i}")
        for i, (c, _, _, _, lo, hi) in enumerate(fences)]).first()
    structs = [F.struct(F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
                        F.lit(q3).cast("double").alias("q3"),
                        F.lit(iqr).cast("double").alias("iqr"),
                        F.lit(lo).cast("double").alias("lower"),
                        F.lit(hi).cast("double").alias("upper"),
                        F.lit(int(counts[f"o{i}"])).cast("bigint").alias("n_outside"))
               for i, (c, q1, q3, iqr, lo, hi) in enumerate(fences)]
    return spark.range(1).select(F.inline(F.array(*structs)))


def removal_summary(spark: SparkSession, n_before: int, n_after: int) -> DataFrame:
    """One row: n_before, n_after, n_removed and its percentage of n_before."""
    removed = n_before - n_after
    pct = None if n_before == 0 else 100.0 * removed / n_before
    return spark.createDataFrame(
        [(n_before, n_after, removed, pct)],
        "n_before bigint, n_after bigint, n_removed bigint, pct double")
