"""Jobs that choose, back-test and compare grade models, each a function of (spark, data_dir).

All of them train on the saved prepared table (see ``prepared``) and read it once or twice:
fits of any number of runs, terms and penalties come from the same few sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import classification
from gradewise.operators import regression as reg
from gradewise.plans.model_jobs import FEATURES, REG_PARAM, RUNS, SEED_STEP, SPLIT_KEY, TRAIN_SHARE, Training
from gradewise.plans.prepared import prepared
from gradewise.session import stable_path
from gradewise.sources.models import save_models
from gradewise.sources.tables import LABEL

# Penalties to choose from: strength, and the share of it that is absolute (L1).
STRENGTHS = (0.001, 0.01, 0.1)
MIXES = (0.0, 0.5, 1.0)


def backtest_grade_models(spark: SparkSession, data_dir: str, output: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Per term but the first: RMSE and R2 of a model trained on all earlier terms.

    A random hold-out lets a model see results of the term that it predicts; this is how it
    does on a term that has yet to come. The sums of each term are taken once, and each
    model's training sums are those of the terms before. The models are written to
    ``output``, one row per term (``run`` counts the terms).
    """
    table = prepared(spark, data_dir, store)
    terms = {r["Term"]: reg.Moments.from_row(r, len(FEATURES))
             for r in reg.moments_by(table.zscored, ["Term"], FEATURES, [LABEL])}
    order = sorted(terms)
    results = []
    for i, term in enumerate(order[1:], start=1):
        earlier, test = reduce(reg.Moments.plus, [terms[t] for t in order[:i]]), terms[term]
        fit = reg.solve_ridge(earlier, REG_PARAM)
        results.append(reg.RunResult(i, 0, earlier.n, test.n, fit,
                                     reg.evaluate_linear(test, fit.coefficients, fit.intercept)))
    names = spark.createDataFrame(list(enumerate(order)), "run int, Term string")
    save_models(Training(table, results).model_table(spark).join(names, "run"),
                output or stable_path(spark, "backtest_models", data_dir))
    return spark.createDataFrame([(order[r.run], r.n_train, r.n_test, r.test.rmse, r.test.r2) for r in results],
                                 "Term string, n_train bigint, n_test bigint, rmse double, r2 double")


def tune_grade_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean hold-out RMSE and R2 of ridge, elastic-net and lasso fits of three strengths each.

    Runs and splits are those of ``train_grade_models``. ``best`` marks the setting with the
    smallest error, whose ten models are written to ``output``.
    """
    table = prepared(spark, data_dir)
    tuned = reg.tune_holdout(table.zscored, SPLIT_KEY, LABEL, list(FEATURES), [(s, m) for s in STRENGTHS for m in MIXES],
                             RUNS, SEED_STEP, TRAIN_SHARE)
    best = reg.best_setting(tuned)
    if best:
        save_models(Training(table, tuned[best]).model_table(spark), output or stable_path(spark, "tuned_models", data_dir))
    rows = [(*setting, reg.mean_defined(r.test.rmse for r in runs), reg.mean_defined(r.test.r2 for r in runs),
             setting == best) for setting, runs in tuned.items()]
    return spark.createDataFrame(rows, "reg double, mix double, mean_rmse double, mean_r2 double, best boolean")


def train_grade_classifier(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per hold-out run, how many results of each grade band a classifier puts into which band.

    A regression of the band's number treats a wrong band two steps off as twice as wrong and
    favours the middle; a discriminant per band does not. Rows, runs and splits are those of
    ``train_grade_models``. The discriminants are written to ``output``, one row per run and band.
    """
    z = prepared(spark, data_dir).zscored
    models = classification.discriminants(z, SPLIT_KEY, LABEL, list(FEATURES), RUNS, SEED_STEP, TRAIN_SHARE)
    save_models(classification.discriminant_table(spark, models, list(FEATURES), LABEL),
                output or stable_path(spark, "grade_classifiers", data_dir))
    return classification.confusion(z, SPLIT_KEY, LABEL, list(FEATURES), models, SEED_STEP, TRAIN_SHARE)
