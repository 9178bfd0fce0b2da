"""The whole chain from student rows to scored requests, prepared once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import regression as reg
from gradewise.operators.cleaning import apply_scaler
from gradewise.operators.scoring import score_requests, validate_inputs
from gradewise.plans.explore import chart_data
from gradewise.plans.model_jobs import fit_runs
from gradewise.plans.prepared import PreparedTable
from gradewise.plans.request_jobs import distinct_requests
from gradewise.plans.student_jobs import prepare
from gradewise.session import scratch_path
from gradewise.sources import csv as csv_io
from gradewise.sources.models import collect_model, save_models, select_model
from gradewise.sources.tables import MODEL_INPUTS, MODEL_TABLE, SCORING_RUN, read_table

NEW_VERSION = "refreshed"


def refresh_models_and_scores(spark: SparkSession, data_dir: str, output: str | None = None,
                              version: str = NEW_VERSION) -> DataFrame:
    """Prepare the student table once; train, chart and score from what was saved.

    Writes below ``output`` (by default a new folder in the session's shared one): ``clean``
    and ``zscored`` (the prepared rows with all their columns), ``evaluation`` and ``coefficients`` (reports),
    ``charts``, and ``registry``: the stored model runs and the ten new ones under
    ``version``. Returns every request with the score of the new version's first run; without
    training rows there is no such run, and scores are null.
    """
    out = output or scratch_path(spark, "refresh")
    prep = prepare(spark, data_dir)
    prep.trimmed().write.mode("overwrite").parquet(f"{out}/clean")
    apply_scaler(spark.read.parquet(f"{out}/clean"), prep.scaler).write.mode("overwrite").parquet(f"{out}/zscored")
    training = fit_runs(spark, data_dir, table=PreparedTable(spark.read.parquet(f"{out}/zscored"), prep.scaler,
                                                             prep.flipped, prep.original, prep.measures))
    models = training.model_table(spark)
    csv_io.write_report(training.metrics(spark), f"{out}/evaluation", ["run"])
    csv_io.write_report(reg.coefficient_summary(models), f"{out}/coefficients", ["position"])
    chart_data(spark.read.parquet(f"{out}/clean")).write.mode("overwrite").parquet(f"{out}/charts")

    stored = read_table(spark, data_dir, MODEL_TABLE)
    new = models.select(*[_registry_column(models, c, version).cast(t).alias(c) for c, t in stored.dtypes])
    save_models(stored.where(F.col("ModelVersion") != version).unionByName(new), f"{out}/registry")
    model = collect_model(select_model(spark.read.parquet(f"{out}/registry"), SCORING_RUN, version))
    requests, keep = distinct_requests(spark, data_dir), ["RequestId", "ReceivedAt"]
    if model is None:
        return validate_inputs(requests, MODEL_INPUTS, keep).select(*keep, "is_valid", F.lit(None).cast("double").alias("score"))
    return score_requests(requests, model, keep)


def _registry_column(models: DataFrame, name: str, version: str) -> F.Column:
    """A column of the stored runs, taken from a table of new ones."""
    given = {"ModelVersion": F.lit(version), "TrainedAt": F.current_timestamp()}
    same = {c.replace("_", "").lower(): c for c in models.columns}
    return given[name] if name in given else F.col(same[name.lower()])
