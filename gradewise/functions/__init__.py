"""Column expressions shared by the operators: statistics, text parsing, linear scores."""

from gradewise.functions.stats import (
    approx_quantiles,
    conditional_exact_quantile,
    exact_quantile,
    interpolated_quantiles,
    pearson,
    population_std,
    safe_std,
    varies,
)
from gradewise.functions.text import (
    NUMBER_PATTERN,
    is_blank,
    parse_number,
    strip_space,
)
from gradewise.functions.linear import clip, linear_score, round_half_up

__all__ = [
    "NUMBER_PATTERN",
    "approx_quantiles",
    "clip",
    "conditional_exact_quantile",
    "exact_quantile",
    "interpolated_quantiles",
    "is_blank",
    "linear_score",
    "parse_number",
    "pearson",
    "population_std",
    "round_half_up",
    "safe_std",
    "strip_space",
    "varies",
]
