"""Chart-data jobs over the trimmed student table, each a function of (spark, data_dir).

The ten exploratory figures of the grade study become tables: histograms with
density curves for three attributes, grade bars, four scatter plots, box
plots of four attributes per grade, and a correlation heatmap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import charts, profiling
from gradewise.plans.prepared import prepared
from gradewise.plans.student_jobs import HEATMAP_COLUMNS
from gradewise.sources.tables import LABEL

# Attributes drawn as histograms with a density curve.
HISTOGRAM_COLUMNS = ("StudyHours", "Attendance", "ExamScore")
# Scatter plots: (x, y).
SCATTER_PAIRS = (("StudyHours", LABEL), ("Attendance", LABEL), ("ExamScore", LABEL),
                 ("StudyHours", "ExamScore"))
# Attributes drawn as box plots per grade.
BOX_COLUMNS = ("StudyHours", "Attendance", "AssignmentCompletion", "ExamScore")


def _trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).trimmed


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram counts of three attributes with the automatic bin rule."""
    return charts.histogram(_trimmed(spark, data_dir), HISTOGRAM_COLUMNS)


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves over the three histograms, also scaled to counts."""
    return charts.kde(_trimmed(spark, data_dir), HISTOGRAM_COLUMNS)


def scatter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint value counts of the four scatter plots."""
    return charts.scatter_counts(_trimmed(spark, data_dir), SCATTER_PAIRS)


def grade_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of four attributes per grade band."""
    return charts.box_stats(_trimmed(spark, data_dir), LABEL, BOX_COLUMNS)


def grade_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the box whiskers, per attribute and grade band, with multiplicity."""
    return charts.box_fliers(_trimmed(spark, data_dir), LABEL, BOX_COLUMNS)


def explore_grade_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of all ten figures as one long table.

    Columns: figure (1-10), chart (histogram, density, bar, scatter, box,
    flier, heatmap), series (the attribute or pair), item (bin, grid point,
    statistic or partner column), x, y and value. Figures 1-3 carry a
    histogram and its density curve; 4 the grade bars; 5-8 the scatter
    counts; 9 the box statistics and fliers; 10 the heatmap.
    """
    return chart_data(_trimmed(spark, data_dir))


def chart_data(t: DataFrame) -> DataFrame:
    """The data of all figures from trimmed rows, prepared just now or saved earlier."""
    figure_of = {c: i for i, c in enumerate(HISTOGRAM_COLUMNS, start=1)}
    # Value counts per grade feed histograms, densities and grade bars. They are checkpointed
    # (one row per distinct value), while quartiles are selected at the same time.
    with ThreadPoolExecutor(max_workers=3) as pool:
        counting = pool.submit(lambda: charts.value_counts(t, HISTOGRAM_COLUMNS, by=[LABEL]).checkpoint(eager=True))
        profiling_columns = pool.submit(charts.column_profiles, t, HISTOGRAM_COLUMNS)
        boxing = pool.submit(charts.box_stats, t, LABEL, BOX_COLUMNS)
        by_grade, profiles, stats = counting.result(), profiling_columns.result(), boxing.result()
    counts = by_grade.groupBy("column", "value").agg(F.sum("count").alias("count"))
    specs = [charts.bin_spec(p) for p in profiles]

    def fig(col: str, mapping: dict) -> F.Column:
        out = F.lit(None).cast("int")
        for k, v in mapping.items():
            out = F.when(F.col(col) == k, F.lit(v)).otherwise(out)
        return out

    hist = charts.histogram(t, HISTOGRAM_COLUMNS, specs, counts).select(
        fig("column", figure_of).alias("figure"), F.lit("histogram").alias("chart"),
        F.col("column").alias("series"), F.col("bin").cast("string").alias("item"),
        F.col("lower").alias("x"), F.col("upper").alias("y"),
        F.col("count").cast("double").alias("value"))
    dens = charts.kde(t, HISTOGRAM_COLUMNS, specs=specs, profiles=profiles, counts=counts).select(
        fig("column", figure_of).alias("figure"), F.lit("density").alias("chart"),
        F.col("column").alias("series"), F.col("point").cast("string").alias("item"),
        "x", F.col("density").alias("y"), F.col("scaled_count").alias("value"))
    bars = (by_grade.where(F.col("column") == HISTOGRAM_COLUMNS[0]).groupBy(LABEL)
            .agg(F.sum("count").alias("count"))).select(
        F.lit(4).alias("figure"), F.lit("bar").alias("chart"), F.lit(LABEL).alias("series"),
        F.col(LABEL).cast("string").alias("item"), F.col(LABEL).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("count").cast("double").alias("value"))
    pair_fig = {f"{a}~{b}": i for i, (a, b) in enumerate(SCATTER_PAIRS, start=5)}
    scatter = charts.scatter_counts(t, SCATTER_PAIRS).withColumn(
        "series", F.concat_ws("~", "x_column", "y_column")).select(
        fig("series", pair_fig).alias("figure"), F.lit("scatter").alias("chart"), "series",
        F.lit(None).cast("string").alias("item"), "x", "y",
        F.col("count").cast("double").alias("value"))
    stat_names = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers"]
    box = stats.select("column", LABEL, F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v"))
        for s in stat_names]))).select(
        F.lit(9).alias("figure"), F.lit("box").alias("chart"), F.col("column").alias("series"),
        F.col("stat").alias("item"), F.col(LABEL).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("v").alias("value"))
    fliers = charts.box_fliers(t, LABEL, BOX_COLUMNS, stats).select(
        F.lit(9).alias("figure"), F.lit("flier").alias("chart"), F.col("column").alias("series"),
        F.lit(None).cast("string").alias("item"), F.col(LABEL).cast("double").alias("x"),
        F.col("value").alias("y"), F.col("count").cast("double").alias("value"))
    heat = profiling.correlation_matrix(t, list(HEATMAP_COLUMNS)).select(
        F.lit(10).alias("figure"), F.lit("heatmap").alias("chart"),
        F.col("column_x").alias("series"), F.col("column_y").alias("item"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
        F.col("corr").alias("value"))
    parts = [hist, dens, bars, scatter, box, fliers, heat]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
