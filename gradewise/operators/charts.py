"""Chart data: the numbers behind histograms, density curves, scatter plots,
box plots and the correlation heatmap, as tables instead of pictures.

Plan shape: histograms and density curves work on value counts (one shuffle
with a map-side combine), whose size is the number of distinct values, not the
number of rows. Quartiles come from rank selection, so no task sorts or holds a
column or a group; whiskers and fliers then take one more aggregate. Density
curves evaluate each distinct value on a fixed grid of 200 points as one array
and sum the arrays per column. Tables are read a few times: pass one that is
cheap to read, such as a checkpointed projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.stats import varies
from gradewise.operators.quantiles import exact_quantiles

SQRT_2PI = math.sqrt(2.0 * math.pi)


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (ids..., column, value) with values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), "column", "value")


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column, value, count): the multiplicity of every non-null value."""
    return (long_values(df, columns, by).where(F.col("value").isNotNull())
            .groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("count")))


# ---- histograms ---------------------------------------------------------------------

@dataclass(frozen=True)
class ColumnProfile:
    """n, range, interpolated quartiles and sample std of one column."""
    column: str
    n: int
    lo: float | None
    hi: float | None
    q1: float | None
    q3: float | None
    std: float | None


def column_profiles(df: DataFrame, columns: Sequence[str]) -> list[ColumnProfile]:
    """Profiles of all columns: one aggregate for range and spread, and rank selection."""
    if not columns:
        return []
    aggregates = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggregates += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                       F.when(varies(x), F.stddev_samp(x)).otherwise(F.when(F.count(x) > 1, 0.0)).alias(f"std{i}")]
    row = df.agg(*aggregates).first()
    quartiles = exact_quantiles(df, columns, [0.25, 0.75], between=True)[None]
    return [ColumnProfile(c, quartiles[c][0].known, row[f"lo{i}"], row[f"hi{i}"],
                          *[q.interpolated for q in quartiles[c]], row[f"std{i}"]) for i, c in enumerate(columns)]


@dataclass(frozen=True)
class BinSpec:
    """Equal-width bins of one column: k bins from ``lo`` to ``hi``."""
    column: str
    n: int
    lo: float | None
    hi: float | None
    k: int

    @property
    def width(self) -> float | None:
        if self.k == 0:
            return None
        return (self.hi - self.lo) / self.k

    def edge(self, j: int) -> float:
        return self.hi if j == self.k else j * self.width + self.lo


def auto_bin_count(n: int, value_range: float, iqr: float) -> int:
    """NumPy's 'auto' rule: the smaller of the Freedman-Diaconis width (bounded
    below by half the square-root width) and the Sturges width."""
    if n == 0:
        return 0
    if value_range == 0:
        return 1
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    width = min(max(fd, value_range / (2.0 * math.sqrt(n))), value_range / (math.log2(n) + 1.0))
    return int(math.ceil(value_range / width)) if width > 0 else 1


def bin_spec(p: ColumnProfile, bins: int | None = None) -> BinSpec:
    """``bins`` equal bins, or as many as the automatic rule gives. A constant column is
    widened by a half on both sides."""
    if p.n == 0:
        return BinSpec(p.column, 0, None, None, 0)
    if p.hi == p.lo:
        return BinSpec(p.column, p.n, p.lo - 0.5, p.hi + 0.5, bins or 1)
    return BinSpec(p.column, p.n, p.lo, p.hi, bins or auto_bin_count(p.n, p.hi - p.lo, p.q3 - p.q1))


def bin_specs(df: DataFrame, columns: Sequence[str], bins: int | None = None) -> list[BinSpec]:
    """Bin layout of each column; a given number of ``bins`` needs only range and count."""
    if bins is None:
        return [bin_spec(p) for p in column_profiles(df, columns)]
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    if not columns:
        return []
    row = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(columns)
                   for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    return [bin_spec(ColumnProfile(c, row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], None, None, None), bins)
            for i, c in enumerate(columns)]


def bin_index(value: Column, spec: BinSpec) -> Column:
    """1-based bin of ``value``: [edge(i-1), edge(i)), the last bin closed.

    The first guess from arithmetic is corrected against the computed edges,
    so values on an edge always fall into the bin that starts there.
    """
    k, lo, hi = spec.k, spec.lo, spec.hi
    if k == 1:
        return F.lit(1)
    step = spec.width

    def edge(j: Column) -> Column:
        return F.when(j == F.lit(k), F.lit(hi)).otherwise(j.cast("double") * F.lit(step) + F.lit(lo))

    guess = F.least(F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(k))),
                    F.lit(k - 1))
    down = F.when(value < edge(guess), guess - 1).otherwise(guess)
    up = F.when((value >= edge(down + 1)) & (down != F.lit(k - 1)), down + 1).otherwise(down)
    return (up + 1).cast("int")


def histogram(df: DataFrame, columns: Sequence[str],
              specs: Sequence[BinSpec] | None = None,
              counts: DataFrame | None = None, bins: int | None = None) -> DataFrame:
    """(column, bin, lower, upper, count) with empty bins included; counts sum to n.

    There are ``bins`` equal bins, or by default as many as the automatic rule gives.
    Binning runs on value counts (``counts``: column, value, count), so each
    distinct value is placed once.
    """
    specs = list(specs) if specs is not None else bin_specs(df, columns, bins)
    spark = df.sparkSession
    live = [s for s in specs if s.k > 0]
    schema = "column string, bin int, lower double, upper double, count bigint"
    if not live:
        return spark.createDataFrame([], schema)
    counts = counts if counts is not None else value_counts(df, [s.column for s in live])
    # The skeleton of all bins (up to about 2 sqrt(n) per column) is generated by
    # Spark from each column's layout, not listed on the driver.
    parts = []
    for s in live:
        j = F.col("id").cast("int")

        def edge(i: F.Column, spec: BinSpec = s) -> F.Column:
            return F.when(i == F.lit(spec.k), F.lit(spec.hi)).otherwise(
                i.cast("double") * F.lit(spec.width) + F.lit(spec.lo))

        parts.append(spark.range(1, s.k + 1).select(
            F.lit(s.column).alias("column"), j.alias("bin"), edge(j - 1).alias("lower"),
            edge(j).alias("upper")))
    skeleton = parts[0]
    for part in parts[1:]:
        skeleton = skeleton.unionByName(part)
    which = F.lit(None).cast("int")
    for s in live:
        which = F.when(F.col("column") == s.column, bin_index(F.col("value"), s)).otherwise(which)
    binned = (counts.where(F.col("column").isin([s.column for s in live]))
              .select("column", which.alias("bin"), "count")
              .groupBy("column", "bin").agg(F.sum("count").alias("count")))
    return (skeleton.join(binned, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# ---- density curves -----------------------------------------------------------------

def kde(df: DataFrame, columns: Sequence[str], points: int = 200,
        specs: Sequence[BinSpec] | None = None,
        profiles: Sequence[ColumnProfile] | None = None,
        counts: DataFrame | None = None) -> DataFrame:
    """Gaussian density on a grid from min to max, with Scott's bandwidth.

    (column, point, x, density, scaled_count); scaled_count multiplies by n
    and the column's histogram bin width. Each distinct value (with its
    count) evaluates the kernel at all grid points as one fixed-size array,
    and the arrays are summed element-wise per column in one aggregate,
    combined map-side: no join, and a repeated value costs one term.
    """
    spark = df.sparkSession
    profiles = list(profiles) if profiles is not None else column_profiles(df, columns)
    specs = list(specs) if specs is not None else [bin_spec(p) for p in profiles]
    width = {s.column: s.width for s in specs}
    drawn = [p for p in profiles
             if p.n >= 2 and p.std is not None and p.std != 0 and p.hi != p.lo]
    schema = "column string, point int, x double, density double, scaled_count double"
    if not drawn:
        return spark.createDataFrame([], schema)
    vc = counts if counts is not None else value_counts(df, [p.column for p in drawn])
    grid_of, h_of = {}, {}
    for p in drawn:
        grid_of[p.column] = [p.lo + (j - 1) * (p.hi - p.lo) / (points - 1)
                             for j in range(1, points + 1)]
        h_of[p.column] = p.std * p.n ** (-0.2)

    def per_column(values: dict) -> Column:
        out = F.lit(None)
        for name, value in values.items():
            out = F.when(F.col("column") == name, value).otherwise(out)
        return out

    grid = per_column({c: F.array(*[F.lit(float(x)) for x in xs]) for c, xs in grid_of.items()})
    h = per_column({c: F.lit(float(v)) for c, v in h_of.items()})
    kernel = F.transform(grid, lambda x: F.col("count") * F.exp(
        F.lit(-0.5) * ((x - F.col("value")) / h) * ((x - F.col("value")) / h)))
    # Element-wise vector sum per column: one aggregate, combined map-side.
    sums = (vc.where(F.col("column").isin(list(grid_of)))
            .select("column", array_to_vector(kernel).alias("k"))
            .groupBy("column").agg(Summarizer.sum(F.col("k")).alias("s")))
    # One vector of grid sums per drawn column: a result of fixed size.
    totals = {r["column"]: r["s"].toArray() for r in sums.collect()}
    out = []
    for p in drawn:
        norm = p.n * h_of[p.column] * SQRT_2PI
        row = totals.get(p.column)
        for j, x in enumerate(grid_of[p.column]):
            density = float(row[j]) / norm if row is not None else 0.0
            out.append((p.column, j + 1, float(x), density,
                        density * p.n * width.get(p.column)))
    return spark.createDataFrame(out, schema)


# ---- scatter counts -----------------------------------------------------------------

def scatter_counts(df: DataFrame, pairs: Sequence[tuple[str, str]],
                   bins: int | None = None) -> DataFrame:
    """(x_column, y_column, x, y, count) for each pair and distinct value combination.

    With ``bins``, continuous axes are first cut into that many equal-width
    bins and x, y are the bins' lower edges, so the count table stays small.
    """
    axis = {c: F.col(c).cast("double") for pair in pairs for c in pair}
    if bins:
        names = list(axis)
        row = df.agg(*[F.min(axis[c]).alias(f"lo{i}") for i, c in enumerate(names)],
                     *[F.max(axis[c]).alias(f"hi{i}") for i, c in enumerate(names)]).first()
        for i, c in enumerate(names):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            if lo is not None and hi > lo:
                width = (hi - lo) / bins
                k = F.least(F.floor((axis[c] - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
                axis[c] = F.lit(lo) + k * F.lit(width)
    structs = [F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"),
                        axis[a].alias("x"), axis[b].alias("y"))
               for a, b in pairs]
    points = df.select(F.inline(F.array(*structs)))
    return points.groupBy("x_column", "y_column", "x", "y").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))


# ---- box plots ----------------------------------------------------------------------

BOX_STATS = ("q1", "median", "q3", "whisker_low", "whisker_high")


def box_stats(df: DataFrame, by: str, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Box statistics of each column within each value of ``by`` (few values; null has no box).

    (column, <by>, n, q1, median, q3, whisker_low, whisker_high, n_fliers):
    quartiles interpolated at (n - 1) p; whiskers are the furthest values
    within k IQR of the box, never inside it; fliers lie beyond the whiskers.
    """
    df = df.where(F.col(by).isNotNull())
    boxes = exact_quantiles(df, columns, [0.25, 0.5, 0.75], by, between=True)
    fences = {}
    for key, found in boxes.items():
        for c in columns:
            q1, _, q3 = (q.interpolated for q in found[c])
            fences[key, c] = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    aggregates = []
    for i, c in enumerate(columns):
        x, bounds = F.col(c).cast("double"), []
        for side in (0, 1):
            bound = F.lit(None).cast("double")
            for key in boxes:
                bound = F.when(F.col(by) == F.lit(key), F.lit(fences[key, c][side])).otherwise(bound)
            bounds.append(bound)
        aggregates += [F.min(F.when(x >= bounds[0], x)).alias(f"lo{i}"), F.max(F.when(x <= bounds[1], x)).alias(f"hi{i}"),
                       F.count_if((x < bounds[0]) | (x > bounds[1])).alias(f"out{i}")]
    rows = []
    for row in df.groupBy(by).agg(*aggregates).collect() if columns else []:
        for i, c in enumerate(columns):
            found = boxes[row[by]][c]
            q1, median, q3 = (q.interpolated for q in found)
            if found[0].known:
                rows.append((c, row[by], found[0].known, q1, median, q3, min(row[f"lo{i}"], q1), max(row[f"hi{i}"], q3),
                             row[f"out{i}"]))
    label = df.schema[by].dataType.simpleString()
    return df.sparkSession.createDataFrame(
        rows, f"column string, `{by}` {label}, n bigint, {', '.join(f'{s} double' for s in BOX_STATS)}, n_fliers bigint")


def box_fliers(df: DataFrame, by: str, columns: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """(column, <by>, value, count) for the values beyond the whiskers of ``box_stats``.

    Only those values are shuffled, as counts.
    """
    stats = box_stats(df, by, columns) if stats is None else stats
    v = F.col("value")
    return (long_values(df, columns, [by]).join(stats.select("column", by, "whisker_low", "whisker_high"), ["column", by])
            .where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
            .groupBy("column", by, "value").agg(F.count(F.lit(1)).alias("count")))
