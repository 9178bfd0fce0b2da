"""Storage of fitted grade models: one row per run, partitioned by run.

A model row holds the feature names in coefficient order, the coefficients,
the intercept, the scaling statistics that produced the z-scores, and whether
the label was reversed, so that a stored run can score raw values alone.
Both the training output (``run``, ``features``, ...) and the registry layout
(``ModelVersion``, ``Run``, ``Features``, ...) are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StoredModel:
    features: list[str]
    coefficients: list[float]
    intercept: float
    means: list[float]
    stds: list[float]
    label_reversed: bool

    @property
    def inputs(self) -> list[str]:
        """Raw input column of each feature: the feature name without its ``_z`` suffix."""
        return [f[:-2] if f.endswith("_z") else f for f in self.features]


def _norm(name: str) -> str:
    return name.lower().replace("_", "")


def _field(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case and underscores."""
    for c in df.columns:
        if _norm(c) == _norm(name):
            return c
    raise KeyError(name)


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table partitioned by run, replacing earlier runs."""
    models.write.mode("overwrite").partitionBy(_field(models, "run")).parquet(path)


def load_models(spark: SparkSession, path: str, run: int | None = None) -> DataFrame:
    """All stored runs, or one; the run filter prunes partitions."""
    df = spark.read.parquet(path)
    return df if run is None else df.where(F.col(_field(df, "run")) == F.lit(run))


def select_model(models: DataFrame, run: int, version: str | None = None) -> DataFrame:
    """The rows of one run (and version, for a registry)."""
    cond = F.col(_field(models, "run")) == F.lit(run)
    if version is not None:
        cond = cond & (F.col(_field(models, "ModelVersion")) == F.lit(version))
    return models.where(cond)


def model_features(model: DataFrame) -> DataFrame:
    """One row per feature of the selected run: position, feature, input, coefficient,
    mean, std, intercept and label_reversed."""
    def f(name: str):
        return F.col(_field(model, name))

    zipped = F.arrays_zip(f("features").alias("feature"), f("coefficients").alias("coefficient"),
                          f("means").alias("mean"), f("stds").alias("std"))
    rows = model.select(F.posexplode(zipped).alias("pos", "p"),
                        f("intercept").alias("intercept"),
                        f("label_reversed").alias("label_reversed"))
    return rows.select(
        (F.col("pos") + 1).cast("int").alias("position"), F.col("p.feature").alias("feature"),
        F.regexp_replace(F.col("p.feature"), "_z$", "").alias("input"),
        F.col("p.coefficient").alias("coefficient"), F.col("p.mean").alias("mean"),
        F.col("p.std").alias("std"), "intercept", "label_reversed")


def collect_model(model: DataFrame) -> StoredModel | None:
    """Bring one selected run's parameters to the driver (a single row of a few arrays).

    A run that had no rows to train on has no coefficients, so there is no model: None.
    """
    rows = model.limit(2).collect()
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError("the model selection matched more than one row")
    get = {_norm(k): v for k, v in rows[0].asDict().items()}
    if get["coefficients"] is None:
        return None
    return StoredModel(list(get["features"]), [float(x) for x in get["coefficients"]],
                       float(get["intercept"]), [float(x) for x in get["means"]],
                       [float(x) for x in get["stds"]], bool(get["labelreversed"]))
