"""Jobs that follow whether data and models still fit each other, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.dates import utc_date
from gradewise.operators.scoring import raw_score, validate_inputs
from gradewise.plans.model_jobs import scoring_model
from gradewise.plans.prepared import prepared
from gradewise.plans.request_jobs import distinct_requests
from gradewise.sources.tables import LABEL, MODEL_INPUTS

# Equal bins between an input's smallest and largest training value; one more lies beyond each end.
DRIFT_BINS = 10
BELOW, ABOVE = -1, DRIFT_BINS
# Groups with fewer rows are too small to judge a model by.
RELIABLE_ROWS = 30


def _bin(value: Column, low: float, high: float) -> Column:
    inside = F.least(F.floor(F.lit(float(DRIFT_BINS)) * (value - F.lit(low)) / F.lit(high - low)), F.lit(DRIFT_BINS - 1)) \
        if high > low else F.lit(0)
    return F.when(value < low, BELOW).when(value > high, ABOVE).otherwise(inside).cast("int")


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and input: how far the values typed into scoring requests lie from training data.

    ``distance`` is the share of requests that would have to move to another bin for both to
    be spread alike; ``outside_share`` the share beyond any training value. Both sides are
    counted per bin first, so only a few dozen rows per month meet.
    """
    trimmed = prepared(spark, data_dir).trimmed
    row = trimmed.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(MODEL_INPUTS)
                        for name, f in (("lo", F.min), ("hi", F.max))]).first()
    ends = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(MODEL_INPUTS)}
    known = ends[MODEL_INPUTS[0]][0] is not None

    def binned(rows: DataFrame, *keep: str) -> DataFrame:
        items = [F.struct(F.lit(c).alias("feature"), (_bin(F.col(c).cast("double"), *ends[c]) if known else F.lit(0)).alias("bin"))
                 for c in MODEL_INPUTS]
        return rows.select(*keep, F.inline(F.array(*items))).groupBy(*keep, "feature", "bin").agg(
            F.count(F.lit(1)).alias("rows"))

    n_trained = F.lit(max(trimmed.count(), 1))
    trained = binned(trimmed).select("feature", "bin", (F.col("rows") / n_trained).alias("trained"))
    valid = validate_inputs(distinct_requests(spark, data_dir), MODEL_INPUTS, ["ReceivedAt"]).where("is_valid")
    asked = binned(valid.withColumn("month", F.trunc(utc_date("ReceivedAt"), "month")), "month")
    totals = asked.groupBy("month", "feature").agg(F.sum("rows").alias("n"))
    share = F.col("rows") / F.col("n")
    # Shares of both sides add up to 1, so what is too many in some bins is half of all differences.
    surplus = F.greatest(share - F.coalesce("trained", F.lit(0.0)), F.lit(0.0))
    found = asked.join(totals, ["month", "feature"]).join(trained, ["feature", "bin"], "left").groupBy(
        "month", "feature", "n").agg(F.least(F.sum(surplus), F.lit(1.0)).alias("distance"),
                                     F.sum(F.when(F.col("bin").isin(BELOW, ABOVE), share).otherwise(0.0)).alias("outside"))
    defined = lambda c: F.when(F.lit(known), F.col(c))
    return found.select("month", "feature", "n", defined("distance").alias("distance"), defined("outside").alias("outside_share"))


def school_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term: size and direction of the scoring model's error, beside the term's
    error over all schools, to find schools whose results the model no longer fits.

    Rows are reduced to sums per school and term, from which the term's error follows.
    """
    model = scoring_model(spark, data_dir)
    error = raw_score(model) - F.col(LABEL)
    sums = prepared(spark, data_dir).trimmed.select("SchoolId", "Term", error.alias("error")).groupBy("SchoolId", "Term").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("error") * F.col("error")).alias("squares"), F.avg("error").alias("mean_error"))
    terms = sums.groupBy("Term").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("term_rmse"))
    return sums.join(terms, "Term").select("SchoolId", "Term", "n", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"),
                                           "mean_error", "term_rmse", (F.col("n") >= RELIABLE_ROWS).alias("reliable"))
