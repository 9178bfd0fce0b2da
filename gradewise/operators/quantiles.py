"""Exact order statistics by rank selection, without sorting or shuffling a column.

The value at a rank is found in a few passes of one aggregate each. A sketch guesses the value
and brackets it. The next pass counts the rows up to the guess, which proves it right or wrong,
and those below and inside the bracket, which tells where in it the rank lies. Another sketch,
of the values inside, then guesses again from a bracket a few hundred times narrower.

Columns with few distinct values take two passes; ten million distinct ones take about six.
Whatever the data, tasks and the driver hold only sketches of fixed size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Sketches err by about one rank in so many.
ACCURACY = 2_000
# Inside a bracket, values are sketched at this many evenly spaced ranks.
LADDER = [i / 500 for i in range(501)]


@dataclass
class Rank:
    """The search for the value at a rank: what is known of it after each pass.

    The rank is ceil(share * n), or for ``between`` the last one not above position
    (n - 1) * share, counted from 0, whose value interpolation starts from.
    """
    share: float
    between: bool = False
    guess: float | None = None
    low: float | None = None
    high: float | None = None
    reach: int = 1
    known: int = 0
    found: bool = False
    missed: bool = False
    following: float | None = None

    def position(self, n: int) -> int:
        return math.floor((n - 1) * self.share) + 1 if self.between else max(math.ceil(self.share * n), 1)

    @property
    def interpolated(self) -> float | None:
        """The value at the fractional position, from the two beside it."""
        part = (self.known - 1) * self.share % 1
        return self.guess if not part or self.guess is None else (1 - part) * self.guess + part * self.following

    @property
    def bounded(self) -> bool:
        return self.low is not None or self.high is not None

    @property
    def unsure(self) -> bool:
        """Whether the next pass should sketch: not while a guess may prove right."""
        return self.guess is None or self.missed

    def advance(self, row: Mapping, name: str, shares: Sequence[float] | None) -> None:
        """Learn from a pass that sketched the bracket at ``shares``."""
        self.known = row[f"{name}_known"]
        if self.known == 0:
            self.guess, self.found = None, True
            return
        rank = self.position(self.known)
        self.found = row[f"{name}_below"] < rank <= row[f"{name}_upto"]
        self.missed = not self.found
        if self.found:
            self.following = self.guess if rank < row[f"{name}_upto"] else row[f"{name}_next"]
            return
        below, upto = row[f"{name}_below"], row[f"{name}_upto"]
        if max(below - rank + 1, rank - upto) <= upto - below:  # near enough that the next value is likely the one
            self.guess, self.missed = row[f"{name}_{'previous' if rank <= below else 'next'}"], False
            return
        if f"{name}_sketch" not in row:
            return
        self.missed = self.bounded  # a first guess may well be right
        inside, within = row.get(f"{name}_inside", self.known), rank - row.get(f"{name}_before", 0)
        if not 0 < within <= inside:  # the rank lies outside: start again, with a wider bracket next
            self.low, self.high, self.reach = None, None, self.reach * 2
            return
        sketch = row[f"{name}_sketch"]
        at = max(bisect_right(shares, within / inside) - 1, 0)
        self.guess = sketch[at]
        self.low = sketch[at - self.reach] if at >= self.reach else self.low
        self.high = sketch[at + self.reach] if at + self.reach < len(sketch) else self.high


def open_shares(shares: Sequence[float]) -> list[float]:
    """Where to sketch a whole column: at each sought share and just beside it."""
    return sorted({min(max(s + d / ACCURACY, 0.0), 1.0) for s in shares for d in (-2, 0, 2)})


def number(value: float | None) -> str:
    """A double as SQL text."""
    return f"DOUBLE({str(value)!r})" if value is not None else "DOUBLE(NULL)"


def rank_aggregates(name: str, values: str, guess: str, bracket: tuple[str, str] | None,
                    shares: Sequence[float] | None) -> list[str]:
    """What ``Rank.advance`` learns from, as SQL text, for the non-null ``values`` of type double.

    Without ``shares`` to sketch at, only whether the guess is right. Text keeps hundreds of
    aggregates cheap to build.
    """
    found = [f"count({values}) AS {name}_known", f"count_if({values} < {guess}) AS {name}_below",
             f"count_if({values} <= {guess}) AS {name}_upto", f"max(CASE WHEN {values} < {guess} THEN {values} END) AS {name}_previous",
             f"min(CASE WHEN {values} > {guess} THEN {values} END) AS {name}_next"]
    if not shares:
        return found
    inside = values
    if bracket:
        low, high = bracket
        inside = (f"CASE WHEN coalesce({values} >= {low}, {values} IS NOT NULL) AND coalesce({values} <= {high}, "
                  f"{values} IS NOT NULL) THEN {values} END")
        found += [f"count_if({values} < {low}) AS {name}_before", f"count({inside}) AS {name}_inside"]
    at = ", ".join(f"{s!r}D" for s in shares)
    return [*found, f"percentile_approx({inside}, array({at}), {ACCURACY}) AS {name}_sketch"]


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float], by: str | None = None,
                    between: bool = False) -> dict[object, dict[str, list[Rank]]]:
    """Per value of ``by`` (None without it) and column, the rank of each share, found.

    Each pass reads ``df``, so pass a narrow table that is cheap to read again. State is kept
    per value of ``by``: use a column with few values, such as the classes of a chart.
    """
    groups: dict[object, dict[str, list[Rank]]] = {}
    start = open_shares(shares)
    doubles = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
    while True:
        group = F.lit(0)
        for g, key in enumerate(groups if by else ()):
            group = F.when(F.col(by).eqNullSafe(F.lit(key)), g).otherwise(group)
        aggregates, ladders = [], {}
        for i, column in enumerate(columns):
            for j in range(len(shares)):
                sought = [found[column][j] for found in groups.values()]

                def given(field: str) -> str:
                    values = [number(getattr(rank, field)) for rank in sought]
                    if len(values) < 2:
                        return values[0] if values else number(None)
                    return f"CASE g {' '.join(f'WHEN {g} THEN {v}' for g, v in enumerate(values))} END"

                name = f"r{i}_{j}"
                narrow = any(r.bounded for r in sought)
                unsure = not sought or any(r.unsure for r in sought)
                ladders[name] = None if not unsure else LADDER if narrow else start
                aggregates += rank_aggregates(name, f"c{i}", given("guess"), (given("low"), given("high")) if narrow else None,
                                              ladders[name])
        keys = [F.col(by).alias("k")] if by else []
        rows = df.select(*keys, group.alias("g"), *doubles).groupBy(*["k"] * len(keys)).agg(
            *map(F.expr, aggregates)).collect()
        for row in map(Row.asDict, rows):
            found = groups.setdefault(row.get("k"), {c: [Rank(s, between) for s in shares] for c in columns})
            for i, column in enumerate(columns):
                for j, rank in enumerate(found[column]):
                    rank.advance(row, f"r{i}_{j}", ladders[f"r{i}_{j}"])
        if all(r.found for found in groups.values() for ranks in found.values() for r in ranks):
            return groups
