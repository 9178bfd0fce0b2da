"""Jobs that train, store, evaluate and apply grade models, each a function of (spark, data_dir).

Training reads the saved prepared table (see ``prepared``), which the first job
on a source makes and later ones reuse. All ten seeded runs are fitted and
evaluated from one aggregate of co-moments per run; see ``operators.regression``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.stats import varies
from gradewise.operators import regression as reg
from gradewise.operators.scoring import form_score, raw_score, score_records, standardise_inputs
from gradewise.plans.prepared import PreparedTable, prepared, scaling
from gradewise.plans.student_jobs import latest_versions, prepare
from gradewise.session import stable_path
from gradewise.sources import csv as csv_io
from gradewise.sources.models import (
    collect_model,
    load_models,
    model_features,
    save_models,
    select_model,
)
from gradewise.sources.tables import (
    GRADE_HIGH,
    GRADE_LOW,
    LABEL,
    MODEL_INPUTS,
    MODEL_TABLE,
    SCORING_RUN,
    SCORING_VERSION,
    STUDENT_KEY,
    read_table,
)

# Model features: the z-score of each input, in coefficient order.
FEATURES = tuple(c + "_z" for c in MODEL_INPUTS)
RUNS, SEED_STEP, TRAIN_SHARE, REG_PARAM = 10, 42, 0.8, 0.01
SPLIT_KEY = "RecordId"


@dataclass
class Training:
    """Fitted runs with the prepared table whose rows they saw."""
    table: PreparedTable
    results: list[reg.RunResult]

    def model_table(self, spark: SparkSession) -> DataFrame:
        return reg.model_table(spark, self.results, LABEL, list(FEATURES), *scaling(self.table, MODEL_INPUTS),
                               self.table.flipped)

    def metrics(self, spark: SparkSession) -> DataFrame:
        return reg.run_metrics(spark, self.results)


def fit_runs(spark: SparkSession, data_dir: str, runs: int = RUNS, table: PreparedTable | None = None) -> Training:
    """Fit seeded runs on the prepared table of ``data_dir``, or on a given one."""
    table = table or prepared(spark, data_dir)
    return Training(table, reg.repeated_holdout(table.zscored, SPLIT_KEY, LABEL, list(FEATURES), runs, SEED_STEP,
                                                TRAIN_SHARE, REG_PARAM))


def train_grade_models(spark: SparkSession, data_dir: str, output: str | None = None
                       ) -> DataFrame:
    """Fit ten seeded ridge runs; write the model table, the per-run evaluation,
    the coefficient summary and the intercept summary; return the evaluation."""
    out = output or stable_path(spark, "grade_model_runs", data_dir)
    training = fit_runs(spark, data_dir)
    models = training.model_table(spark)
    writes = [
        (save_models, models, f"{out}/models"),
        (csv_io.write_report, training.metrics(spark), f"{out}/evaluation", ["run"]),
        (csv_io.write_report, reg.coefficient_summary(models), f"{out}/coefficients",
         ["position"]),
        (csv_io.write_report, reg.intercept_summary(models), f"{out}/intercept"),
    ]
    # The four outputs are independent small jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for job in [pool.submit(w[0], *w[1:]) for w in writes]:
            job.result()
    return csv_io.read_csv(spark, f"{out}/evaluation", reg.RUN_METRICS_SCHEMA)


def write_grade_model_table(spark: SparkSession, data_dir: str, output: str | None = None
                            ) -> DataFrame:
    """Fit the ten runs and store the model table partitioned by run; return it read back."""
    path = output or stable_path(spark, "grade_model_table", data_dir)
    save_models(fit_runs(spark, data_dir).model_table(spark), path)
    return load_models(spark, path).select(*reg.MODEL_SCHEMA.fieldNames())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every prepared row in each of the ten seeded runs."""
    z = prepared(spark, data_dir).zscored
    return reg.holdout_sides(z, SPLIT_KEY, RUNS, SEED_STEP, TRAIN_SHARE, keep=list(STUDENT_KEY))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven z-scores of each prepared row as one ordered array, with the label."""
    z = prepared(spark, data_dir).zscored
    return reg.assemble_features(z, list(FEATURES), LABEL, keep=list(STUDENT_KEY))


def fit_grade_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of run 1's ridge fit, one row per feature."""
    fit = fit_runs(spark, data_dir, runs=1).results[0].fit
    rows = [] if fit is None else [(i, f, b, fit.intercept) for i, (f, b)
                                   in enumerate(zip(FEATURES, fit.coefficients), start=1)]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double, "
                                       "intercept double")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped predictions of run 1's model for run 1's test rows."""
    training = fit_runs(spark, data_dir, runs=1)
    run = training.results[0]
    test = training.table.zscored.where(~reg.is_train(run.seed, SPLIT_KEY, TRAIN_SHARE))
    fit = run.fit or reg.RidgeFit([0.0] * len(FEATURES), 0.0)
    return reg.predict(test, list(FEATURES), fit).select(
        *STUDENT_KEY, F.col(LABEL).cast("double").alias("label"), "prediction")


def holdout_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of RMSE and R2 across the ten runs."""
    return reg.metric_summary(fit_runs(spark, data_dir).metrics(spark))


# ---- stored models -------------------------------------------------------------------

def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_TABLE)


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and feature: runs, mean and population std of the coefficient."""
    return reg.coefficient_summary(_registry(spark, data_dir), by=["ModelVersion"],
                                   features="Features", coefficients="Coefficients")


def intercept_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: runs, mean and population std of the intercept."""
    return reg.intercept_summary(_registry(spark, data_dir), by=["ModelVersion"],
                                 intercept="Intercept")


def load_grade_model(spark: SparkSession, data_dir: str, version: str = SCORING_VERSION,
                     run: int = SCORING_RUN) -> DataFrame:
    """One stored run as one row per feature, ready for scoring."""
    return model_features(select_model(_registry(spark, data_dir), run, version))


def scoring_model(spark: SparkSession, data_dir: str, version: str = SCORING_VERSION,
                  run: int = SCORING_RUN):
    model = collect_model(select_model(_registry(spark, data_dir), run, version))
    if model is None:
        raise LookupError(f"no stored model {version} run {run}")
    return model


def apply_stored_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows standardised with a stored model's scaling statistics."""
    model = scoring_model(spark, data_dir)
    c = prepare(spark, data_dir).complete(model.inputs)
    return standardise_inputs(c, model, keep=list(STUDENT_KEY))


def score_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trimmed row scored with the form's model, clipped and rounded, beside its grade."""
    model = scoring_model(spark, data_dir)
    t = prepare(spark, data_dir).trimmed_measures()
    return score_records(t, model, keep=[*STUDENT_KEY, LABEL])


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R2 of every stored run on the current trimmed rows, unclipped.

    Predictions are linear in the raw inputs, so one aggregate of the inputs'
    moments (with both label directions) evaluates every stored run; the
    number of runs does not add passes over the data.
    """
    table = prepared(spark, data_dir)
    registry = _registry(spark, data_dir).select(
        "ModelVersion", "Run", "Features", "Coefficients", "Intercept", "Means", "Stds",
        "LabelReversed").collect()
    inputs = sorted({f[:-2] if f.endswith("_z") else f
                     for r in registry for f in r["Features"]})
    labels = [LABEL, table.original]
    row = table.trimmed.agg(*reg.moment_aggs(inputs, labels)).first()
    moments = [reg.Moments.from_row(row, len(inputs), i) for i in range(len(labels))]
    out = []
    for r in registry:
        weights = [0.0] * len(inputs)
        intercept = float(r["Intercept"])
        for f, b, m, s in zip(r["Features"], r["Coefficients"], r["Means"], r["Stds"]):
            i = inputs.index(f[:-2] if f.endswith("_z") else f)
            weights[i] += b / s
            intercept -= b * m / s
        metrics = reg.evaluate_linear(moments[0 if r["LabelReversed"] else 1], weights,
                                      intercept)
        out.append((r["ModelVersion"], r["Run"], metrics.n, metrics.rmse, metrics.r2))
    return spark.createDataFrame(
        out, "ModelVersion string, Run int, n bigint, rmse double, r2 double")


def model_drift_by_term(spark: SparkSession, data_dir: str, version: str = SCORING_VERSION,
                        run: int = SCORING_RUN) -> DataFrame:
    """Per academic term: rows, RMSE and R2 of the scoring model's unclipped predictions.

    Shows whether the stored model still fits recent terms. The label is the
    oriented grade when the model was trained on reversed labels, otherwise
    the grade as stored. One aggregate grouped by term.
    """
    model = scoring_model(spark, data_dir, version, run)
    prep = prepare(spark, data_dir)
    t = prep.trimmed(["Term", *model.inputs])
    y = F.col(LABEL if model.label_reversed else prep.original).cast("double")
    err = y - raw_score(model)
    mse = F.avg(err * err)
    return t.groupBy("Term").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(mse).alias("rmse"),
        F.when(varies(y), F.lit(1.0) - mse / F.var_pop(y)).alias("r2"))


def predict_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's grade for every result whose latest version has none.

    The score is null where one of the seven inputs is missing.
    """
    model = scoring_model(spark, data_dir)
    named = ["StudentId", "SchoolId", "Term", "CourseCode"]
    latest = latest_versions(prepare(spark, data_dir).distinct([*named, *model.inputs])).where(F.col(LABEL).isNull())
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in model.inputs]
    return latest.select("RecordId", *named, form_score(raw_score(model, values)).alias("score"))


def grade_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hold-out RMSE and R2 of the ten runs with all inputs and without each in turn.

    All eight sets of inputs are fitted and evaluated from the same sums of products, so
    leaving inputs out adds no pass over the data.
    """
    rows = reg.holdout_ablation(prepared(spark, data_dir).zscored, SPLIT_KEY, LABEL, list(FEATURES), RUNS,
                                SEED_STEP, TRAIN_SHARE, REG_PARAM)
    return spark.createDataFrame(rows, "removed string, mean_rmse double, mean_r2 double")


def train_balanced_grade_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train with grade bands that weigh the same, and compare errors per band with the plain models.

    Most results fall in few bands, and a plain fit serves those best. Rows, runs and splits
    are those of ``train_grade_models``. The balanced models are written to ``output``
    (default: a folder of the session's shared directory, replaced on each run), one row per run.
    """
    table = prepared(spark, data_dir)
    z = table.zscored
    models = reg.balanced_holdout(z, SPLIT_KEY, LABEL, list(FEATURES), RUNS, SEED_STEP, TRAIN_SHARE, REG_PARAM)
    balanced = Training(table, [weighted for _, weighted in models])
    save_models(balanced.model_table(spark), output or stable_path(spark, "balanced_grade_models", data_dir))
    return reg.class_errors(z, SPLIT_KEY, LABEL, list(FEATURES), models, ("plain", "weighted"), GRADE_LOW, GRADE_HIGH,
                            TRAIN_SHARE).select("run", LABEL, "n_test", "rmse_plain", "rmse_weighted",
                                                "hits_plain", "hits_weighted")
