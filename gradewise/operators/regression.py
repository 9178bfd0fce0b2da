"""Ridge regression with repeated seeded hold-out evaluation, from sufficient statistics.

A linear least-squares fit needs only the count, the means and the co-moments
about them. One aggregate therefore yields, for every run and side at once,
the moments from which each run's coefficients (training side) and its RMSE
and R2 (test side) follow exactly. Ten runs cost one scan instead of thirty;
the executors combine the moments map-side, and only a few hundred numbers
per run reach the driver, where a 7 x 7 system is solved.

The penalty is MLlib's: with population moments of the training rows
(feature covariance C, feature-label covariance c, label std sy),

    (C + (reg / sy) diag(C)) b = c,        intercept = mean(y) - mean(x) . b

which is what ``LinearRegression(regParam=reg, elasticNetParam=0)`` solves
with its default standardisation. A constant feature gets coefficient 0.

The split is keyed, so it does not depend on partitioning: a row trains in a
run when the first 8 hex digits of md5('<seed>:<key>') are below train * 2^32.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gradewise.functions.linear import clip
from gradewise.functions.stats import varies

TWO_32 = float(2 ** 32)


# ---- split --------------------------------------------------------------------------

def split_hash(seed: Column | int, key: str | Column) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned integer."""
    seed_c = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    key_c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(seed_c, F.lit(":"), key_c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(seed: Column | int, key: str | Column, train: float = 0.8) -> Column:
    return split_hash(seed, key) < F.lit(train * TWO_32)


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Seeded per-row split into (train, test).

    With ``key`` the side depends only on the key's hash, so it is the same on
    any partitioning; without one Spark's ``randomSplit`` is used, whose rows
    depend on the input's partitioning.
    """
    if key is None:
        parts = df.randomSplit([train, 1.0 - train], seed=seed)
        return parts[0], parts[1]
    side = is_train(seed, key, train)
    return df.where(side), df.where(~side)


def seeds(runs: int = 10, seed_step: int = 42) -> list[tuple[int, int]]:
    """(run, seed) pairs: run r uses seed r * seed_step."""
    return [(r, r * seed_step) for r in range(1, runs + 1)]


def holdout_sides(df: DataFrame, key: str, runs: int = 10, seed_step: int = 42,
                  train: float = 0.8, keep: Sequence[str] = ()) -> DataFrame:
    """One row per run and input row: (run, keep..., side) with side 'train' or 'test'."""
    run_col = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    exploded = df.select(run_col, *keep, F.col(key).alias("__key"))
    seed = F.col("run").cast("bigint") * F.lit(seed_step)
    side = F.when(is_train(seed, F.col("__key"), train), F.lit("train")).otherwise(F.lit("test"))
    return exploded.select(F.col("run").cast("int").alias("run"), *keep, side.alias("side"))


# ---- moments -----------------------------------------------------------------------

def moment_aggs(features: Sequence[str], labels: Sequence[str]) -> list[Column]:
    """Count, means and central co-moments of the features with each other and each label.

    Spark merges covariances about the mean, so large offsets don't cancel away the spread.
    """
    x = [F.col(f).cast("double") for f in features]
    aggs = [F.count(F.lit(1)).alias("n"), *[F.avg(xi).alias(f"mx{i}") for i, xi in enumerate(x)]]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"cxx{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    for t, lab in enumerate(labels):
        y = F.col(lab).cast("double")
        aggs += [F.avg(y).alias(f"my{t}"), F.covar_pop(y, y).alias(f"cyy{t}")]
        aggs += [F.covar_pop(xi, y).alias(f"cxy{t}_{i}") for i, xi in enumerate(x)]
    return aggs


# A variance below this share of that of all rows is rounding left over from a difference.
ROUNDING = 1e-12


@dataclass
class Moments:
    """Count, means and summed products of deviations from them, of the features x and,
    last, one label y."""
    n: float
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def empty(cls, p: int) -> Moments:
        return cls(0, np.zeros(p + 1), np.zeros((p + 1, p + 1)))

    @classmethod
    def from_row(cls, row, p: int, label_index: int = 0) -> Moments:
        n, t = int(row["n"] or 0), label_index
        if n == 0:
            return cls.empty(p)
        spread = np.zeros((p + 1, p + 1))
        for i in range(p):
            for j in range(i, p):
                spread[i, j] = spread[j, i] = row[f"cxx{i}_{j}"]
            spread[i, p] = spread[p, i] = row[f"cxy{t}_{i}"]
        spread[p, p] = row[f"cyy{t}"]
        return cls(n, np.array([*[row[f"mx{i}"] for i in range(p)], row[f"my{t}"]], dtype=float), spread * n)

    def less(self, part: Moments) -> Moments:
        """The moments of these rows without those of ``part``."""
        n = self.n - part.n
        if n <= 0:
            return Moments.empty(len(self.mean) - 1)
        if part.n == 0:
            return self
        mean = (self.mean * self.n - part.mean * part.n) / n
        apart = part.mean - mean
        spread = self.spread - part.spread - np.outer(apart, apart) * (n * part.n / self.n)
        constant = np.diag(spread) <= ROUNDING * np.diag(self.spread)
        spread[constant, :] = spread[:, constant] = 0.0
        return Moments(n, mean, spread)

    def plus(self, part: Moments) -> Moments:
        """The moments of these rows and those of ``part`` together."""
        n = self.n + part.n
        if n == 0:
            return self
        apart = part.mean - self.mean
        return Moments(n, self.mean + apart * (part.n / n),
                       self.spread + part.spread + np.outer(apart, apart) * (self.n * part.n / n))

    def times(self, weight: float) -> Moments:
        """The moments of the same rows when each of them counts ``weight`` times."""
        return Moments(self.n * weight, self.mean, self.spread * weight)

    def only(self, kept: Sequence[int]) -> Moments:
        """The same rows with some of the features."""
        kept = [*kept, len(self.mean) - 1]
        return Moments(self.n, self.mean[kept], self.spread[np.ix_(kept, kept)])


def moments_by(df: DataFrame, group: Sequence[str], features: Sequence[str],
               labels: Sequence[str]) -> list:
    """Collect the moment rows of each group (one row per group; groups are runs and sides)."""
    return df.groupBy(*group).agg(*moment_aggs(features, labels)).collect()


# ---- fit and evaluate ---------------------------------------------------------------

@dataclass
class RidgeFit:
    coefficients: list[float]
    intercept: float


def solve_ridge(m: Moments, reg: float = 0.01) -> RidgeFit | None:
    """MLlib-equivalent L2 fit from training moments; None for an empty training set."""
    if m.n == 0:
        return None
    cov = m.spread / m.n
    beta, live = np.zeros(len(cov) - 1), np.flatnonzero(np.diag(cov)[:-1] > 0)
    if cov[-1, -1] > 0 and len(live):
        a = cov[np.ix_(live, live)]
        a = a + (reg / math.sqrt(cov[-1, -1])) * np.diag(np.diag(a))
        beta[live] = np.linalg.solve(a, cov[live, -1])
    return RidgeFit([float(b) for b in beta], float(m.mean[-1] - m.mean[:-1] @ beta))


def solve_elastic_net(spark: SparkSession, m: Moments, reg: float, elastic_net: float) -> RidgeFit | None:
    """MLlib's ``LinearRegression`` with an L1 share, from training moments.

    The fit depends on the rows only through their moments, so MLlib gets two rows per
    column that have the same ones, and the training rows are not read again.
    """
    if m.n == 0:
        return None
    live, cov = np.flatnonzero(np.diag(m.spread) > 0), m.spread / m.n
    if cov[-1, -1] <= 0:
        return RidgeFit([0.0] * (len(cov) - 1), float(m.mean[-1]))
    sizes, axes = np.linalg.eigh(cov[np.ix_(live, live)])
    offsets = np.zeros((len(live), len(cov)))
    offsets[:, live] = (axes * np.sqrt(np.maximum(sizes, 0.0) * len(live))).T
    rows = spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for sign in (1, -1)
                                  for r in m.mean + sign * offsets],
                                 StructType([StructField("x", VectorUDT()), StructField("y", DoubleType())]))
    fit = LinearRegression(featuresCol="x", labelCol="y", regParam=reg, elasticNetParam=elastic_net, solver="normal",
                           tol=1e-10, maxIter=1000).fit(rows)
    return RidgeFit([float(b) for b in fit.coefficients], float(fit.intercept))


@dataclass
class Metrics:
    n: int
    rmse: float | None
    r2: float | None


def evaluate_linear(m: Moments, weights: Sequence[float], intercept: float) -> Metrics:
    """RMSE and R2 of y against intercept + weights . x, from the moments of the rows.

    The squared error is that of the mean plus the spread of the residuals about it.
    """
    if m.n == 0:
        return Metrics(0, None, None)
    residual = np.append(np.asarray(weights, dtype=float), -1.0)
    sse = max(float(residual @ m.spread @ residual), 0.0) + m.n * float(intercept + residual @ m.mean) ** 2
    sst = float(m.spread[-1, -1])
    return Metrics(m.n, math.sqrt(sse / m.n), 1.0 - sse / sst if sst > 0 else None)


@dataclass
class RunResult:
    run: int
    seed: int
    n_train: int
    n_test: int
    fit: RidgeFit | None
    test: Metrics


def holdout_moments(df: DataFrame, key: str, label: str, features: Sequence[str], runs: int = 10,
                    seed_step: int = 42, train: float = 0.8) -> dict[int, tuple[Moments, Moments]]:
    """Training and test moments of every seeded run.

    Only test rows are copied, about two copies each for ten runs: a run's training
    moments are those of all rows less those of its test rows.
    """
    columns = [label, *features]
    total = df.agg(*moment_aggs(features, [label])).first()
    tests = [F.when(~is_train(seed, key, train), F.lit(run)) for run, seed in seeds(runs, seed_step)]
    copies = df.select(F.explode(F.array_compact(F.array(*tests))).alias("run"), *columns)
    found = {r["run"]: Moments.from_row(r, len(features)) for r in moments_by(copies, ["run"], features, [label])}
    whole, empty = Moments.from_row(total, len(features)), Moments.empty(len(features))
    return {run: (whole.less(found.get(run, empty)), found.get(run, empty)) for run, _ in seeds(runs, seed_step)}


def repeated_holdout(df: DataFrame, key: str, label: str, features: Sequence[str],
                     runs: int = 10, seed_step: int = 42, train: float = 0.8,
                     reg: float = 0.01, elastic_net: float = 0.0) -> list[RunResult]:
    """Fit and evaluate every seeded run from its moments. ``elastic_net`` is the L1 share of
    the penalty: 0 for ridge, 1 for lasso."""
    return fit_holdout(df.sparkSession, holdout_moments(df, key, label, features, runs, seed_step, train),
                       seed_step, reg, elastic_net)


def fit_holdout(spark: SparkSession, moments: Mapping[int, tuple[Moments, Moments]], seed_step: int = 42,
                reg: float = 0.01, elastic_net: float = 0.0) -> list[RunResult]:
    """One fitted and evaluated run for each pair of training and test moments."""
    if not 0.0 <= elastic_net <= 1.0:
        raise ValueError("elastic_net is a share between 0 and 1")
    results = []
    for run, (tr, te) in moments.items():
        fit = solve_elastic_net(spark, tr, reg, elastic_net) if elastic_net else solve_ridge(tr, reg)
        test = (evaluate_linear(te, fit.coefficients, fit.intercept) if fit is not None
                else Metrics(te.n, None, None))
        results.append(RunResult(run, run * seed_step, tr.n, te.n, fit, test))
    return results


def tune_holdout(df: DataFrame, key: str, label: str, features: Sequence[str], settings: Sequence[tuple[float, float]],
                 runs: int = 10, seed_step: int = 42, train: float = 0.8) -> dict[tuple[float, float], list[RunResult]]:
    """The hold-out runs of every (reg, elastic_net) setting, from one set of moments.

    Settings only differ in what is solved for, so they add no pass over the data; their
    small MLlib jobs run side by side.
    """
    moments = holdout_moments(df, key, label, features, runs, seed_step, train)
    with ThreadPoolExecutor(max_workers=8) as pool:
        jobs = {s: pool.submit(fit_holdout, df.sparkSession, moments, seed_step, *s) for s in settings}
        return {s: job.result() for s, job in jobs.items()}


def best_setting(tuned: Mapping[tuple[float, float], Sequence[RunResult]]) -> tuple[float, float] | None:
    """The setting with the smallest mean RMSE over its runs; the first of equals."""
    means = {s: mean_defined(r.test.rmse for r in runs) for s, runs in tuned.items()}
    known = {s: m for s, m in means.items() if m is not None}
    return min(known, key=known.get) if known else None


def mean_defined(values: Iterable[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def holdout_ablation(df: DataFrame, key: str, label: str, features: Sequence[str], runs: int = 10,
                     seed_step: int = 42, train: float = 0.8, reg: float = 0.01
                     ) -> list[tuple[str, float | None, float | None]]:
    """(removed feature or 'none', mean RMSE, mean R2) over the runs, for all features and
    for all but one."""
    moments = holdout_moments(df, key, label, features, runs, seed_step, train)
    out = []
    for removed in ["none", *features]:
        kept = [i for i, f in enumerate(features) if f != removed]
        tests = []
        for tr, te in moments.values():
            fit = solve_ridge(tr.only(kept), reg)
            if fit is not None:
                tests.append(evaluate_linear(te.only(kept), fit.coefficients, fit.intercept))
        out.append((removed, mean_defined(t.rmse for t in tests), mean_defined(t.r2 for t in tests)))
    return out


def class_moments(df: DataFrame, key: str, label: str, features: Sequence[str], runs: int = 10, seed_step: int = 42,
                  train: float = 0.8) -> dict[int, dict[int, tuple[Moments, Moments]]]:
    """Training and test moments of every seeded run and class of the label."""
    in_test = [F.when(~is_train(seed, key, train), F.lit(run)) for run, seed in seeds(runs, seed_step)]
    # Run 0 stands for all rows.
    copies = df.select(F.explode(F.array_compact(F.array(F.lit(0), *in_test))).alias("run"),
                       F.col(label).alias("class"), label, *features)
    found = {(r["run"], r["class"]): Moments.from_row(r, len(features))
             for r in moments_by(copies, ["run", "class"], features, [label])}
    empty = Moments.empty(len(features))
    classes = sorted(c for run, c in found if run == 0)
    return {run: {c: (found[0, c].less(found.get((run, c), empty)), found.get((run, c), empty)) for c in classes}
            for run, _ in seeds(runs, seed_step)}


def balanced_holdout(df: DataFrame, key: str, label: str, features: Sequence[str], runs: int = 10,
                     seed_step: int = 42, train: float = 0.8, reg: float = 0.01
                     ) -> list[tuple[RunResult, RunResult]]:
    """Per seeded run a plain fit and one in which all classes of the label weigh the same.

    With n training rows in k classes, a row of a class of m rows weighs n / (k m). Weights
    depend on the class alone, so sums per class and run serve both fits.
    """
    empty, results = Moments.empty(len(features)), []
    for run, classes in class_moments(df, key, label, features, runs, seed_step, train).items():
        trains = [t for t, _ in classes.values() if t.n > 0]
        plain, test = reduce(Moments.plus, trains, empty), reduce(Moments.plus, [t for _, t in classes.values()], empty)
        balanced = reduce(Moments.plus, [t.times(plain.n / (len(trains) * t.n)) for t in trains], empty)
        fits = [solve_ridge(m, reg) for m in (plain, balanced)]
        results.append(tuple(RunResult(run, run * seed_step, plain.n, test.n, fit, Metrics(test.n, None, None) if fit is None
                                       else evaluate_linear(test, fit.coefficients, fit.intercept)) for fit in fits))
    return results


def class_errors(df: DataFrame, key: str, label: str, features: Sequence[str],
                 models: Sequence[tuple[RunResult, RunResult]], names: tuple[str, str], low: int, high: int,
                 train: float = 0.8) -> DataFrame:
    """Per run and class of its test rows: n_test, and for both models of the run the RMSE and
    the rows whose prediction, clipped and rounded half up, is the class (``hits``)."""
    y = F.col(label).cast("double")

    def predicted(fit: RidgeFit | None) -> Column:
        if fit is None:
            return F.lit(None).cast("double")
        return sum((F.lit(b) * F.col(f) for f, b in zip(features, fit.coefficients)), F.lit(fit.intercept))

    tests = [F.when(~is_train(pair[0].seed, key, train), F.struct(
        F.lit(pair[0].run).alias("run"), *[predicted(m.fit).alias(n) for m, n in zip(pair, names)])) for pair in models]
    rows = df.select(label, F.explode(F.array_compact(F.array(*tests))).alias("test")).select(label, "test.*")
    rmse = [F.sqrt(F.avg((y - F.col(n)) * (y - F.col(n)))).alias(f"rmse_{n}") for n in names]
    hits = [F.count_if(F.floor(clip(n, low, high) + 0.5) == y).alias(f"hits_{n}") for n in names]
    return rows.groupBy("run", label).agg(F.count(F.lit(1)).alias("n_test"), *rmse, *hits)


def fit_ridge(df: DataFrame, label: str, features: Sequence[str], reg: float = 0.01,
              elastic_net: float = 0.0) -> RidgeFit | None:
    """One fit over all rows of ``df``, with an L1 share of the penalty if ``elastic_net`` is set."""
    moments = Moments.from_row(df.agg(*moment_aggs(features, [label])).first(), len(features))
    if elastic_net:
        return solve_elastic_net(df.sparkSession, moments, reg, elastic_net)
    return solve_ridge(moments, reg)


def predict(df: DataFrame, features: Sequence[str], fit: RidgeFit,
            output: str = "prediction") -> DataFrame:
    """Append the unclipped prediction intercept + sum(coefficient * feature)."""
    total = F.lit(float(fit.intercept))
    for f, b in zip(features, fit.coefficients):
        total = total + F.lit(float(b)) * F.col(f).cast("double")
    return df.withColumn(output, total)


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction"
                       ) -> DataFrame:
    """One row: n, rmse, r2 (SST about this table's mean; null when undefined)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    mse = F.avg((y - p) * (y - p))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(mse).alias("rmse"),
                  F.when(varies(y), F.lit(1.0) - mse / F.var_pop(y)).alias("r2"))


def assemble_features(df: DataFrame, features: Sequence[str], label: str,
                      keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., features array<double>, label double); a null or NaN input raises."""
    checked = []
    for f in features:
        x = F.col(f).cast("double")
        checked.append(F.when(x.isNull() | F.isnan(x), F.raise_error(
            F.lit(f"feature {f} is null or NaN"))).otherwise(x))
    return df.select(*keep, F.array(*checked).alias("features"),
                     F.col(label).cast("double").alias("label"))


# ---- model table -------------------------------------------------------------------

MODEL_SCHEMA = StructType([
    StructField("run", IntegerType()), StructField("seed", LongType()),
    StructField("label", StringType()), StructField("features", ArrayType(StringType())),
    StructField("coefficients", ArrayType(DoubleType())), StructField("intercept", DoubleType()),
    StructField("means", ArrayType(DoubleType())), StructField("stds", ArrayType(DoubleType())),
    StructField("label_reversed", BooleanType()),
])

RUN_METRICS_SCHEMA = StructType([
    StructField("run", IntegerType()), StructField("seed", LongType()),
    StructField("n_train", LongType()), StructField("n_test", LongType()),
    StructField("rmse", DoubleType()), StructField("r2", DoubleType()),
])


def model_table(spark: SparkSession, results: Sequence[RunResult], label: str,
                features: Sequence[str], means: Sequence[float | None], stds: Sequence[float],
                label_reversed: bool) -> DataFrame:
    """One row per run: features, coefficients, intercept, scaling statistics, direction."""
    rows = [(r.run, r.seed, label, list(features),
             None if r.fit is None else r.fit.coefficients,
             None if r.fit is None else r.fit.intercept,
             [None if m is None else float(m) for m in means], [float(s) for s in stds], bool(label_reversed))
            for r in results]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def run_metrics(spark: SparkSession, results: Sequence[RunResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.run, r.seed, r.n_train, r.n_test, r.test.rmse, r.test.r2) for r in results],
        RUN_METRICS_SCHEMA)


def coefficient_summary(models: DataFrame, by: Sequence[str] = (),
                        features: str = "features", coefficients: str = "coefficients"
                        ) -> DataFrame:
    """Per feature (matched by name): position, n_runs, mean and population std of its coefficient."""
    pairs = models.select(*by, F.posexplode(F.arrays_zip(
        F.col(features).alias("f"), F.col(coefficients).alias("c"))).alias("pos", "fc"))
    return (pairs.groupBy(*by, F.col("fc.f").alias("feature"))
            .agg(F.min(F.col("pos") + 1).cast("int").alias("position"),
                 F.count(F.lit(1)).cast("bigint").alias("n_runs"),
                 F.avg("fc.c").alias("coefficient_mean"),
                 F.stddev_pop("fc.c").alias("coefficient_std"))
            .select(*by, "position", "feature", "n_runs", "coefficient_mean",
                    "coefficient_std"))


def intercept_summary(models: DataFrame, by: Sequence[str] = (),
                      intercept: str = "intercept") -> DataFrame:
    """n_runs, mean and population std of the intercept (per group)."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_runs"),
            F.avg(intercept).alias("intercept_mean"),
            F.stddev_pop(intercept).alias("intercept_std")]
    return models.groupBy(*by).agg(*aggs) if by else models.agg(*aggs)


def metric_summary(metrics: DataFrame) -> DataFrame:
    """runs, mean and population std of rmse and r2 across runs, nulls ignored."""
    return metrics.agg(F.count("rmse").cast("bigint").alias("runs"),
                       F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
                       F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"))
