"""Cleaning operators: numeric columns, distinct and complete rows, label
reversal, range filters, sequential Tukey trimming and z-score scaling.

Fitting steps (fences, scaler statistics, the orientation decision) run one
aggregate each and return a handful of numbers; applying them is a filter or
projection with literals, which Spark pushes into the scan or fuses into
generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType

from gradewise.functions.stats import (
    approx_quantiles,
    conditional_exact_quantile,
    pearson,
    quote,
    safe_std,
)
from gradewise.operators.quantiles import LADDER, Rank, number, open_shares, rank_aggregates

# The types treated as measures. Wider integers are identifiers, not measures.
NUMERIC_TYPES = (IntegerType, DoubleType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the int and double columns, in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a named, ordered list of columns (pruned down to the scan)."""
    return df.select(*columns)


def complete_predicate(df: DataFrame, never_null: Iterable[str] = ()) -> Column:
    """True for rows with no null anywhere and no NaN in a floating column.

    Columns in ``never_null`` (promised by the table) are not tested, so a
    job that does not output them need not read them.
    """
    skip = set(never_null)
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in skip:
            cond = cond & c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def drop_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One copy of each distinct row, comparing all columns (null equals null,
    NaN equals NaN), optionally after projecting to ``columns``.

    Projecting first is exact when the projection keeps a key that the table
    promises identifies copies; the shuffle then carries only those columns.
    Copies collapse in the map-side partial aggregate, so a row repeated many
    times costs one shuffled record per task.
    """
    return (df.select(*columns) if columns else df).distinct()


def drop_missing(df: DataFrame, never_null: Iterable[str] = ()) -> DataFrame:
    """Rows with no null and no NaN in any column."""
    return df.where(complete_predicate(df, never_null))


def clean(df: DataFrame, never_null: Iterable[str] = ()) -> DataFrame:
    """Distinct complete rows.

    Completeness is a property of a row, so filtering before the shuffle gives
    the same rows as filtering after it, and lets the filter reach the scan.
    """
    return drop_duplicates(drop_missing(df, never_null))


def keep_original(df: DataFrame, label: str, suffix: str = "_Goc") -> DataFrame:
    """Append ``<label><suffix>`` as the last column, a copy of the label."""
    return df.withColumn(label + suffix, F.col(label))


def reverse_code(df: DataFrame, label: str, low: int = 0, high: int = 3,
                 suffix: str = "_Goc") -> DataFrame:
    """Keep the label in a new last column and replace it by low + high - label."""
    return keep_original(df, label, suffix).withColumn(
        label, F.lit(low + high) - F.col(label))


def orient(df: DataFrame, label: str, flipped: bool, low: int = 0, high: int = 3,
           suffix: str = "_Goc") -> DataFrame:
    """Apply a table-wide orientation decision, always keeping the original label."""
    if flipped:
        return reverse_code(df, label, low, high, suffix)
    return keep_original(df, label, suffix)


@dataclass(frozen=True)
class Orientation:
    n: int
    corr_before: float | None
    flipped: bool


def decide_orientation(df: DataFrame, label: str, anchor: str,
                       threshold: float = -0.5) -> Orientation:
    """One aggregate: the anchor-label correlation and whether to reverse the label."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 pearson(anchor, label).alias("r")).first()
    r = row["r"]
    return Orientation(int(row["n"]), r, r is not None and r < threshold)


def orient_label(df: DataFrame, label: str, anchor: str, threshold: float = -0.5,
                 low: int = 0, high: int = 3, suffix: str = "_Goc"
                 ) -> tuple[DataFrame, Orientation]:
    """Reverse the label table-wide when its correlation with ``anchor`` is below
    ``threshold``; always keep the original label as the last column."""
    decision = decide_orientation(df, label, anchor, threshold)
    return orient(df, label, decision.flipped, low, high, suffix), decision


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose value lies in [low, high], both ends included."""
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


@dataclass(frozen=True)
class FenceStep:
    """One step of sequential trimming, fitted on the rows that entered it."""
    step: int
    column: str
    q1: float | None
    q3: float | None
    n_before: int
    k: float = 1.5
    applied: bool = True

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.k * self.iqr

    def predicate(self) -> Column:
        if not self.applied:
            return F.lit(True)
        if self.q1 is None:
            return F.lit(False)
        return F.col(self.column).between(F.lit(self.lower), F.lit(self.upper))

    def sql(self) -> str:
        """The predicate as SQL text, with double literals."""
        if not self.applied:
            return "true"
        if self.q1 is None:
            return "false"
        return f"({quote(self.column)} BETWEEN {self.lower!r}D AND {self.upper!r}D)"

    def same_fence(self, other: FenceStep | None) -> bool:
        return (other is not None and self.q1 == other.q1 and self.q3 == other.q3
                and self.applied == other.applied)


def fence_predicate(steps: Sequence[FenceStep]) -> Column:
    """The conjunction of all fences: the rows that survive every step."""
    cond = F.lit(True)
    for s in steps:
        cond = cond & s.predicate()
    return cond


def quartile_exprs(column: str, relative_error: float, where: str = "true"
                   ) -> tuple[Column, Column]:
    """Q1 and Q3 that are data values, over the rows where the SQL condition holds:
    exact ranks, or a sketch within the rank error."""
    if relative_error <= 0:
        return (conditional_exact_quantile(column, 0.25, where),
                conditional_exact_quantile(column, 0.75, where))
    values = F.when(F.expr(where), F.col(column))
    q = approx_quantiles(values, [0.25, 0.75], relative_error)
    return q.getItem(0).cast("double"), q.getItem(1).cast("double")


def fit_sequential_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                          relative_error: float = 0.0, skip_zero_iqr: bool = False
                          ) -> list[FenceStep]:
    """Tukey fences for each column in turn, each on the rows that survived the previous ones.

    A column whose Q1 equals Q3 keeps only that value unless ``skip_zero_iqr``
    is set. Pass a persisted or checkpointed input: the fit reads it a few
    times (see ``fit_with``).
    """
    return fit_with(df, columns, k, relative_error, skip_zero_iqr)[0]


def fence_sketches(columns: Sequence[str], relative_error: float,
                   guesses: Sequence[FenceStep | None] = ()) -> list[Column]:
    """Aggregates of one sketched fitting pass: for each step, the rows inside the guessed
    fences of the earlier steps and their quartiles; and the rows inside all guessed fences.

    Their size depends on the rank error, not on the data."""
    aggs, prefix = [], "true"
    for j, c in enumerate(columns):
        q1, q3 = quartile_exprs(c, relative_error, prefix)
        aggs += [F.count_if(F.expr(prefix)).alias(f"__n{j}"), q1.alias(f"__a{j}"),
                 q3.alias(f"__b{j}")]
        if guesses and guesses[j] is not None:
            prefix = f"{prefix} AND {guesses[j].sql()}"
    aggs.append(F.count_if(F.expr(prefix)).alias("__after"))
    return aggs


def _fit_exact(df: DataFrame, columns: Sequence[str], k: float, skip_zero_iqr: bool,
               guesses: list[FenceStep | None]) -> tuple[list[FenceStep], int]:
    """``fit_with`` for exact quartiles: every pass takes one step of each column's rank
    searches, over the rows inside the fences guessed so far."""
    quartiles = [[Rank(share, guess=guess) for share, guess in ((0.25, g and g.q1), (0.75, g and g.q3))]
                 for g in guesses]
    start = open_shares([0.25, 0.75])
    doubles = [F.col(c).cast("double").alias(f"c{j}") for j, c in enumerate(columns)]
    while True:
        depth = str(len(columns) + 1)  # a row counts up to the first fence it is outside of
        for j in reversed(range(len(columns))):
            if guesses[j] is not None:
                depth = f"CASE WHEN {guesses[j].sql()} THEN {depth} ELSE {j + 1} END"
        aggregates, shares = [f"count_if(depth > {len(columns)}) AS after"], {}
        for j in range(len(columns)):
            aggregates.append(f"count_if(depth > {j}) AS n{j}")
            for i, q in enumerate(quartiles[j]):
                name = f"r{j}_{i}"
                shares[name] = None if not q.unsure else LADDER if q.bounded else start
                bracket = (number(q.low), number(q.high)) if q.bounded else None
                aggregates += rank_aggregates(name, f"(CASE WHEN depth > {j} THEN c{j} END)", number(q.guess), bracket,
                                              shares[name])
        row = df.select(*doubles, F.expr(depth).alias("depth")).agg(*map(F.expr, aggregates)).first().asDict()
        steps = []
        for j, c in enumerate(columns):
            for i, q in enumerate(quartiles[j]):
                q.advance(row, f"r{j}_{i}", shares[f"r{j}_{i}"])
            lo, hi = (q.guess for q in quartiles[j])
            steps.append(FenceStep(j + 1, c, lo, hi, row[f"n{j}"], k, not (skip_zero_iqr and lo is not None and lo == hi)))
        if all(q.found for pair in quartiles for q in pair) and all(s.same_fence(g) for s, g in zip(steps, guesses)):
            return steps, row["after"]
        guesses = steps


def fit_with(df: DataFrame, columns: Sequence[str], k: float = 1.5,
             relative_error: float = 0.0, skip_zero_iqr: bool = False,
             first_row: Mapping | None = None) -> tuple[list[FenceStep], int]:
    """Sequential fences by repeated passes: the steps and the number of surviving rows.

    Step j's fences depend on the rows left by steps 1..j-1, which would take
    one pass per column. Instead each pass computes every step's quartiles
    over the rows inside the previous pass's fences of the earlier steps. A
    pass that reproduces its input fences is right for all steps, and its
    counts give the rows entering each step. Data whose quartiles barely move
    under trimming needs two or three passes.

    After pass i the first i steps rest on settled fences only, so they are
    settled too and kept. That bounds the passes by one per column plus one,
    also for sketches, whose answers can vary from pass to pass.

    ``first_row`` may carry sketched quartiles of the unfiltered rows
    (``fence_sketches`` without guesses), observed while the input was
    materialised. They are the first pass of a sketched fit, and only a first
    guess of an exact one.
    """
    def steps_of(row: Mapping) -> list[FenceStep]:
        steps = []
        for j, c in enumerate(columns):
            lo, hi = row[f"__a{j}"], row[f"__b{j}"]
            applied = not (skip_zero_iqr and lo is not None and lo == hi)
            steps.append(FenceStep(j + 1, c, lo, hi, int(row[f"__n{j}"]), k, applied))
        return steps

    guesses: list[FenceStep | None] = [None] * len(columns)
    settled = 0
    if first_row is not None:
        guesses, settled = steps_of(first_row), 1
    if relative_error <= 0:
        return _fit_exact(df, columns, k, skip_zero_iqr, guesses)
    while True:
        row = df.agg(*fence_sketches(columns, relative_error, guesses)).first()
        steps = steps_of(row)
        for j in range(min(settled, len(steps))):
            steps[j] = replace(guesses[j], n_before=steps[j].n_before)
        if all(s.same_fence(g) for s, g in zip(steps, guesses)):
            return steps, int(row["__after"])
        guesses, settled = steps, settled + 1


def fit_stepwise(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                 relative_error: float = 0.0, skip_zero_iqr: bool = False
                 ) -> list[FenceStep]:
    """The same fences as ``fit_sequential_fences``, one pass per column in order."""
    steps: list[FenceStep] = []
    for j, c in enumerate(columns, start=1):
        q1, q3 = quartile_exprs(c, relative_error)
        row = df.where(fence_predicate(steps)).agg(
            F.count(F.lit(1)).alias("n"), q1.alias("q1"), q3.alias("q3")).first()
        lo, hi = row["q1"], row["q3"]
        applied = not (skip_zero_iqr and lo is not None and lo == hi)
        steps.append(FenceStep(j, c, lo, hi, int(row["n"]), k, applied))
    return steps


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                    relative_error: float = 0.0, skip_zero_iqr: bool = False
                    ) -> tuple[DataFrame, list[FenceStep]]:
    """Sequential Tukey trimming: the surviving rows and the fitted steps."""
    steps = fit_sequential_fences(df, columns, k, relative_error, skip_zero_iqr)
    return df.where(fence_predicate(steps)), steps


@dataclass(frozen=True)
class ScalerColumn:
    column: str
    mean: float | None
    std: float


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> list[ScalerColumn]:
    """Mean and sample std of each column in one aggregate; a zero or undefined std is 1."""
    if not columns:
        return []
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), safe_std(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return [ScalerColumn(c, row[f"m{i}"], float(row[f"s{i}"])) for i, c in enumerate(columns)]


def apply_scaler(df: DataFrame, scaler: Sequence[ScalerColumn], suffix: str = "_z",
                 source: dict[str, str] | None = None) -> DataFrame:
    """Append ``<column><suffix> = (value - mean) / std`` for each fitted column.

    ``source`` maps a fitted column to the input column holding its values,
    for tables whose names differ from the scaler's.
    """
    source = source or {}
    cols = {}
    for s in scaler:
        value = F.col(source.get(s.column, s.column)).cast("double")
        mean = F.lit(s.mean).cast("double")
        cols[s.column + suffix] = ((value - mean) / F.lit(float(s.std))).cast("double")
    return df.withColumns(cols) if cols else df


def zscore(df: DataFrame, columns: Sequence[str], suffix: str = "_z"
           ) -> tuple[DataFrame, list[ScalerColumn]]:
    """Fit the scaler on ``df`` and append the z-score columns."""
    scaler = fit_scaler(df, columns)
    return apply_scaler(df, scaler, suffix), scaler
