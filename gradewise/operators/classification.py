"""Linear discriminants of a label's classes over seeded hold-out runs.

A discriminant needs only each class's size, means and the spread about them, so the sums
that regression fits use serve here too: all runs are fitted from one pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.regression import Moments, class_moments, is_train

# Per run and class: the weight of each feature and the constant.
Discriminants = Mapping[int, Mapping[int, tuple[list[float], float]]]


def solve_discriminants(classes: Mapping[int, Moments]) -> dict[int, tuple[list[float], float]]:
    """The linear score of each class that has training rows; the highest score wins.

    Classes are taken to have normal features with a common spread. A feature without
    spread inside the classes tells nothing and weighs nothing.
    """
    known = {c: m for c, m in classes.items() if m.n > 0}
    if not known:
        return {}
    n = sum(m.n for m in known.values())
    spread = sum(m.spread[:-1, :-1] for m in known.values()) / n
    inverse = np.linalg.pinv(spread, rcond=1e-10, hermitian=True)
    found = {}
    for c, m in known.items():
        mean = m.mean[:-1]
        weights = inverse @ mean
        found[c] = [float(w) for w in weights], float(math.log(m.n / n) - weights @ mean / 2)
    return found


def discriminants(df: DataFrame, key: str, label: str, features: Sequence[str], runs: int = 10, seed_step: int = 42,
                  train: float = 0.8) -> Discriminants:
    """The discriminants of every seeded run, fitted on its training rows."""
    return {run: solve_discriminants({c: tr for c, (tr, _) in classes.items()})
            for run, classes in class_moments(df, key, label, features, runs, seed_step, train).items()}


def discriminant_table(spark: SparkSession, models: Discriminants, features: Sequence[str], label: str) -> DataFrame:
    """One row per run and class: label, class, features, coefficients and intercept."""
    rows = [(run, label, c, list(features), *model) for run, classes in models.items() for c, model in classes.items()]
    return spark.createDataFrame(rows, "run int, label string, class int, features array<string>, "
                                       "coefficients array<double>, intercept double")


def predicted_class(features: Sequence[str], classes: Mapping[int, tuple[list[float], float]]) -> Column:
    """The class with the highest score (of equals the higher class); null without classes."""
    scores = [F.struct(sum((F.lit(w) * F.col(f) for f, w in zip(features, weights)), F.lit(constant)).alias("score"),
                       F.lit(c).alias("class")) for c, (weights, constant) in classes.items()]
    return F.array_max(F.array(*scores))["class"] if scores else F.lit(None).cast("int")


def confusion(df: DataFrame, key: str, label: str, features: Sequence[str], models: Discriminants, seed_step: int = 42,
              train: float = 0.8) -> DataFrame:
    """(run, <label>, predicted, count) over each run's test rows."""
    tests = [F.when(~is_train(run * seed_step, key, train), F.struct(
        F.lit(run).alias("run"), predicted_class(features, classes).alias("predicted"))) for run, classes in models.items()]
    rows = df.select(label, F.explode(F.array_compact(F.array(*tests))).alias("test"))
    return rows.groupBy("test.run", label, "test.predicted").agg(F.count(F.lit(1)).alias("count"))
