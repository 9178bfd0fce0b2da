"""Linear-model scoring expressions built from stored parameters.

The parameters become literals, so scoring is a single stateless projection
that Spark compiles into the scan's generated code, in batch or streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardise(value: str | Column, mean: float, std: float) -> Column:
    """(value - mean) / std as double."""
    return (_col(value).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def linear_score(values: Sequence[str | Column], coefficients: Sequence[float],
                 intercept: float, means: Sequence[float] | None = None,
                 stds: Sequence[float] | None = None) -> Column:
    """intercept + sum(coefficient_i * z_i), z_i standardised when means/stds are given."""
    terms = []
    for i, v in enumerate(values):
        z = standardise(v, means[i], stds[i]) if means is not None else _col(v).cast("double")
        terms.append(F.lit(float(coefficients[i])) * z)
    total = F.lit(float(intercept))
    for t in terms:
        total = total + t
    return total


def clip(c: str | Column, low: float, high: float) -> Column:
    """Limit to [low, high]; null and NaN stay null instead of becoming a bound."""
    x = _col(c)
    return F.when(x.isNotNull() & ~F.isnan(x),
                  F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), x)))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)
