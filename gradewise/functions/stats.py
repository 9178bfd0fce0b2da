"""Aggregate expressions with the edge cases of small or constant data handled.

With ANSI mode on, Spark's ``corr`` raises on a constant column. The guarded
forms below return null instead, so one degenerate column never fails a job.
Whether a column is constant is decided exactly, by comparing its minimum and
maximum: a variance merged across partitions can be 1e-17 instead of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Back-quote a column name for use inside a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are present.

    Null when fewer than two complete pairs exist or either side is constant.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xm, ym = F.when(both, xc), F.when(both, yc)
    var_x, var_y = F.var_pop(xm), F.var_pop(ym)
    return F.when(varies(xm) & varies(ym) & (var_x > 0) & (var_y > 0),
                  F.covar_pop(xm, ym) / F.sqrt(var_x * var_y))


def varies(c: str | Column) -> Column:
    """Aggregate: true when the non-null values are not all equal (and there are two)."""
    x = _col(c)
    return F.min(x) < F.max(x)


def safe_std(c: str | Column) -> Column:
    """Sample standard deviation, with 1.0 where it is zero or undefined.

    Used as a divisor: a constant or single-row column then scales to zeros.
    """
    x = _col(c).cast("double")
    s = F.stddev_samp(x)
    return F.when(s.isNull() | ~varies(x), F.lit(1.0)).otherwise(s)


def population_std(c: str | Column) -> Column:
    """Standard deviation dividing by the number of values."""
    return F.stddev_pop(_col(c).cast("double"))


def exact_quantile(name: str, p: float) -> Column:
    """The value at 1-based rank ceil(p * n) of the sorted column.

    Spark keeps one counter per distinct value, merged across partitions, so
    memory follows the column's domain (scores, hours, percentages), not the
    row count. Use ``approx_quantiles`` for continuous, high-cardinality data.
    """
    return F.expr(
        f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY {quote(name)})"
    ).cast("double")


def conditional_exact_quantile(name: str, p: float, where: str = "true") -> Column:
    """``exact_quantile`` over the rows where the SQL condition ``where`` holds."""
    if where == "true":
        return exact_quantile(name, p)
    return F.expr(
        f"percentile_disc({float(p)!r}) WITHIN GROUP "
        f"(ORDER BY CASE WHEN {where} THEN {quote(name)} END)").cast("double")


def approx_quantiles(c: str | Column, probs: list[float],
                     relative_error: float = 1e-4) -> Column:
    """Quantile sketch values that occur in the data, rank error <= relative_error * n.

    The sketch runs at twice the requested accuracy: summaries merged across
    partitions can drift slightly past their nominal error, and the requested
    bound must hold as a guarantee.
    """
    accuracy = max(1, int(math.ceil(2.0 / relative_error)))
    return F.percentile_approx(_col(c), list(probs), accuracy)


def interpolated_quantiles(c: str | Column, probs: list[float]) -> Column:
    """Exact quantiles, linearly interpolated at 0-based position (n - 1) * p."""
    return F.percentile(_col(c).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
