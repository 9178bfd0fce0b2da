"""The preparation chain of the student table, shared by every downstream job.

    raw -> distinct (D) -> complete (C) -> oriented (O) -> trimmed (T) -> z-scored (Z)

Plan shape, chosen for very large inputs:

* Row-wise filters (completeness, fences) commute with deduplication, so they
  are applied before the shuffle, where Parquet can push them into the scan.
* Rows equal in the table's key are copies (a table promise), so a projection
  that keeps the key can be deduplicated instead of the full rows: the
  shuffle then carries only the columns a job reads. Columns the table
  promises are never null are not tested, so they need not be read either.
* The fitting work (orientation, ten sequential fences, scaler) runs on one
  narrow, checkpointed projection: key, measures and the school and term that
  reports group by (so per-school and per-term reports read it too). Each fitting pass reads
  a few numeric columns instead of raw rows with long notes, and the
  checkpoint cuts the lineage, so a lost executor recomputes nothing upstream.
  The orientation, the row count and a first guess of all fences (from small
  sketches) are observed while the checkpoint is written, so they cost no extra scan; jobs
  that need no fences decide the orientation from two columns alone.
* The fitted values are literals, so the full-width trimmed table is one scan,
  one filter and one shuffle, however many steps the trimming had.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from gradewise.functions.stats import pearson
from gradewise.session import shared_dir
from gradewise.operators.cleaning import (
    FenceStep,
    Orientation,
    ScalerColumn,
    apply_scaler,
    complete_predicate,
    drop_duplicates,
    fence_predicate,
    fence_sketches,
    fit_scaler,
    fit_with,
    numeric_columns,
    orient,
)
from gradewise.sources.tables import (
    ANCHOR,
    GRADE_HIGH,
    GRADE_LOW,
    LABEL,
    ORIGINAL_SUFFIX,
    STUDENT_GROUPS,
    STUDENT_KEY,
    STUDENT_NEVER_NULL,
)


# Rank error of the sketches that the first guess of exact fences comes from.
GUESS_ERROR = 0.001


class Preparation:
    """Lazily fitted preparation of one raw student table.

    Nothing runs until a fitted value or a frame is asked for; each fitted
    value is computed once per instance. ``key`` names columns whose equal
    values mark copies, ``never_null`` columns that are never null; both are
    table promises and may be empty for a table without them.
    """

    def __init__(self, raw: DataFrame, key: Sequence[str] = STUDENT_KEY,
                 never_null: Sequence[str] = STUDENT_NEVER_NULL,
                 label: str = LABEL, anchor: str = ANCHOR, low: int = GRADE_LOW,
                 high: int = GRADE_HIGH, threshold: float = -0.5, k: float = 1.5,
                 relative_error: float = 0.0, trim_columns: Sequence[str] | None = None,
                 skip_zero_iqr: bool = False, suffix: str = ORIGINAL_SUFFIX,
                 group_columns: Sequence[str] = STUDENT_GROUPS):
        self.raw = raw
        self.key = list(key)
        self.never_null = list(never_null)
        self.label = label
        self.anchor = anchor
        self.low, self.high = low, high
        self.threshold = threshold
        self.k = k
        self.relative_error = relative_error
        self.skip_zero_iqr = skip_zero_iqr
        self.suffix = suffix
        self.original = label + suffix
        self.measures = numeric_columns(raw)
        self.trim_columns = (list(trim_columns) if trim_columns is not None
                             else [c for c in self.measures if c != label])
        # Columns that reports group by travel with the measures in the checkpoint.
        self.group_columns = [c for c in group_columns if c in raw.columns]

    # ---- frames ---------------------------------------------------------------------

    def _complete(self) -> DataFrame:
        return self.raw.where(complete_predicate(self.raw, self.never_null))

    def _projection(self, columns: Sequence[str] | None) -> list[str] | None:
        """Columns to deduplicate: the requested ones plus key and label, or all."""
        if columns is None or not self.key:
            return None
        wanted = [*self.key, *[c for c in columns if c != self.original], self.label]
        return [c for c in self.raw.columns if c in set(wanted)]

    def distinct(self, columns: Sequence[str] | None = None) -> DataFrame:
        """D: one copy of each distinct raw row (optionally only some columns)."""
        return drop_duplicates(self.raw, self._projection(columns))

    def complete(self, columns: Sequence[str] | None = None) -> DataFrame:
        """C: distinct rows with no null and no NaN (optionally only some columns)."""
        return drop_duplicates(self._complete(), self._projection(columns))

    def oriented(self, columns: Sequence[str] | None = None) -> DataFrame:
        """O: C with the table-wide label decision applied and the original label kept last."""
        return self._orient(self.complete(columns))

    def trimmed(self, columns: Sequence[str] | None = None) -> DataFrame:
        """T: O restricted to the rows that survive every fence.

        With ``columns`` only those (plus key and labels) are returned: from the
        narrow checkpoint when it holds them all, else read and shuffled again.
        """
        narrow = set(self.key) | set(self.measures) | set(self.group_columns)
        if columns is not None and self.key and set(columns) - {self.original} <= narrow:
            return self.trimmed_measures()
        rows = self._complete().where(fence_predicate(self.steps))
        return self._orient(drop_duplicates(rows, self._projection(columns)))

    def trimmed_measures(self) -> DataFrame:
        """T restricted to the key, the numeric columns and the group columns, read from
        the checkpoint."""
        return self._orient(self.work.where(fence_predicate(self.steps)))

    def zscored(self) -> DataFrame:
        """Z: T followed by a z-score column for every numeric column of T."""
        return apply_scaler(self.trimmed(), self.scaler)

    def zscored_measures(self) -> DataFrame:
        """Z restricted to the key, the numeric columns and their z-scores."""
        return apply_scaler(self.trimmed_measures(), self.scaler)

    def _orient(self, df: DataFrame) -> DataFrame:
        return orient(df, self.label, self.flipped, self.low, self.high, self.suffix)

    # ---- fitted values --------------------------------------------------------------

    def _first_pass(self) -> list:
        return [F.count(F.lit(1)).alias("__rows"), pearson(self.anchor, self.label).alias("__r")]

    @cached_property
    def _materialised(self):
        """The narrow projection of C, checkpointed to the session's shared folder,
        with the first fitting pass observed while it is written (see ``fit_with``)."""
        shared_dir(self.raw.sparkSession)
        observed = Observation()
        aggs = fence_sketches(self.trim_columns, self.relative_error or GUESS_ERROR) + self._first_pass()
        narrow = self.complete([*self.measures, *self.group_columns])
        work = narrow.observe(observed, *aggs).checkpoint(eager=True)
        return work, Row(**observed.get)

    @property
    def work(self) -> DataFrame:
        """Checkpointed narrow projection of C: key, numeric and group columns."""
        return self._materialised[0]

    @cached_property
    def _fit(self) -> tuple[Orientation, list[FenceStep], int]:
        known = self.__dict__.get("orientation")
        work, first_row = self._materialised
        steps, n_after = fit_with(work, self.trim_columns, self.k, self.relative_error,
                                  self.skip_zero_iqr, first_row.asDict())
        if known is None:
            r = first_row["__r"]
            known = Orientation(int(first_row["__rows"]), r, r is not None and r < self.threshold)
            self.__dict__["orientation"] = known
        return known, steps, n_after

    @cached_property
    def orientation(self) -> Orientation:
        """The label decision over C. Decided in the first fence pass when the fences
        are fitted anyway; otherwise from the anchor and label columns alone."""
        if "_fit" in self.__dict__:
            return self._fit[0]
        if "_materialised" in self.__dict__:
            first = self._materialised[1]
            n, r = int(first["__rows"]), first["__r"]
        else:
            pairs = self.complete([self.anchor, self.label])
            row = pairs.agg(F.count(F.lit(1)).alias("n"),
                            pearson(self.anchor, self.label).alias("r")).first()
            n, r = int(row["n"]), row["r"]
        return Orientation(n, r, r is not None and r < self.threshold)

    @property
    def flipped(self) -> bool:
        return self.orientation.flipped

    @property
    def steps(self) -> list[FenceStep]:
        return self._fit[1]

    @property
    def n_trimmed(self) -> int:
        return self._fit[2]

    @property
    def numeric_after(self) -> list[str]:
        """Numeric columns of T in schema order: the measures, then the kept original label."""
        return self.measures + [self.original]

    @cached_property
    def scaler(self) -> list[ScalerColumn]:
        return fit_scaler(self.trimmed_measures(), self.numeric_after)

    def orientation_after(self) -> float | None:
        """The anchor-label correlation over O, recomputed after the decision
        (from the narrow checkpoint when it exists, else from two columns)."""
        source = (self.work if "_materialised" in self.__dict__
                  else self.complete([self.anchor, self.label]))
        return self._orient(source).agg(pearson(self.anchor, self.label)).first()[0]

    def stage_counts(self) -> list[tuple[str, int]]:
        """Rows left after each stage: raw, distinct, complete, oriented, trimmed.

        Raw, distinct and complete counts come from one shuffle of the key and
        a completeness flag.
        """
        flag = complete_predicate(self.raw, self.never_null).cast("int").alias("__complete")
        group = self.key or self.raw.columns
        per_key = self.raw.select(*group, flag).groupBy(*group).agg(
            F.count(F.lit(1)).alias("copies"), F.max("__complete").alias("complete"))
        row = per_key.agg(F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("distinct"),
                          F.sum("complete").alias("complete")).first()
        n_raw, n_distinct, n_complete = (int(row["raw"] or 0), int(row["distinct"]),
                                         int(row["complete"] or 0))
        return [("raw", n_raw), ("distinct", n_distinct), ("complete", n_complete),
                ("oriented", n_complete), ("trimmed", self.n_trimmed)]
