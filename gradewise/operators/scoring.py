"""Validation and scoring of typed score requests with a stored model.

Scoring is one stateless projection: parse each text field, standardise with
the model's stored statistics, take the linear score, clip it to the grade
scale and round it. The same expression serves a table or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.linear import clip, linear_score, round_half_up
from gradewise.functions.text import is_blank, parse_number
from gradewise.sources.models import StoredModel


def validate_inputs(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
                    ) -> DataFrame:
    """(keep..., one double per field or null when invalid, n_invalid, is_valid).

    One invalid field rejects the whole record; ranges are not checked.
    """
    parsed = {f: parse_number(F.col(f)) for f in fields}
    n_invalid = sum((F.when(v.isNull(), 1).otherwise(0) for v in parsed.values()), F.lit(0))
    return df.select(*keep, *[v.alias(f) for f, v in parsed.items()],
                     n_invalid.cast("int").alias("n_invalid")).withColumn(
        "is_valid", F.col("n_invalid") == 0)


def field_quality(df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and field: n, n_null, n_blank, n_invalid, n_valid (they add up to n).

    One aggregate with four counters per field, combined map-side, then one
    row per field.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    for i, f in enumerate(fields):
        c = F.col(f)
        valid = parse_number(c).isNotNull()
        aggs += [F.count_if(c.isNull()).alias(f"nn{i}"), F.count_if(is_blank(c)).alias(f"nb{i}"),
                 F.count_if(valid).alias(f"nv{i}")]
    agg = df.groupBy(*by).agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        invalid = F.col("n") - F.col(f"nn{i}") - F.col(f"nb{i}") - F.col(f"nv{i}")
        structs.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f).alias("field"), F.col("n").alias("n"),
            F.col(f"nn{i}").cast("bigint").alias("n_null"),
            F.col(f"nb{i}").cast("bigint").alias("n_blank"),
            invalid.cast("bigint").alias("n_invalid"),
            F.col(f"nv{i}").cast("bigint").alias("n_valid")))
    return agg.select(*by, F.inline(F.array(*structs)))


def raw_score(model: StoredModel, values: Sequence[Column] | None = None) -> Column:
    """Unclipped linear score of the model's raw inputs."""
    values = values if values is not None else [F.col(c) for c in model.inputs]
    return linear_score(values, model.coefficients, model.intercept, model.means, model.stds)


def form_score(raw: Column, low: float = 0.0, high: float = 3.0, digits: int = 2) -> Column:
    """Clip to the grade scale and round half away from zero."""
    return round_half_up(clip(raw, low, high), digits)


def score_requests(df: DataFrame, model: StoredModel, keep: Sequence[str] = (),
                   low: float = 0.0, high: float = 3.0, digits: int = 2) -> DataFrame:
    """(keep..., is_valid, score): score is null unless every input parses."""
    checked = validate_inputs(df, model.inputs, keep)
    score = F.when(F.col("is_valid"),
                   form_score(raw_score(model, [F.col(c) for c in model.inputs]), low, high,
                              digits))
    return checked.select(*keep, "is_valid", score.alias("score"))


def score_records(df: DataFrame, model: StoredModel, keep: Sequence[str] = (),
                  low: float = 0.0, high: float = 3.0, digits: int = 2) -> DataFrame:
    """(keep..., score) for typed numeric rows, clipped and rounded like the form."""
    return df.select(*keep, form_score(raw_score(model), low, high, digits).alias("score"))


def standardise_inputs(df: DataFrame, model: StoredModel, keep: Sequence[str] = (),
                       suffix: str = "_z") -> DataFrame:
    """(keep..., <input>_z ...) using the model's stored means and stds, unclipped."""
    cols = [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c + suffix)
            for c, m, s in zip(model.inputs, model.means, model.stds)]
    return df.select(*keep, *cols)
