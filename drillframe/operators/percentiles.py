"""Compute exact or approximate percentiles in bounded memory.

Spark's ``percentile`` collects every distinct value in one task. This module instead uses a sketch
to pick pivots around the target rank, computes their exact ranks, and continues searching between
the two closest. Each iteration takes two scans, shuffles no input rows, and narrows the range by a
factor on the order of a thousand.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class _Range:
    """An open interval of a column's values, covering ranks ``start`` to ``stop - 1``."""

    column: str
    low: float
    high: float
    start: int
    stop: int

    def proposals(self, ranks: Iterable[int]) -> Column:
        """Return an aggregate that picks pivots just below, at and just above each rank."""
        value = F.col(self.column).cast("double")
        margin = 2 / SKETCH_ACCURACY
        quantiles = [
            min(
                max((rank - self.start + 0.5) / (self.stop - self.start) + offset, 0.0),
                1.0,
            )
            for rank in ranks
            for offset in (-margin, 0.0, margin)
        ]
        value_in_range = F.when((value > self.low) & (value < self.high), value)
        return F.array_distinct(
            F.percentile_approx(value_in_range, sorted(quantiles), SKETCH_ACCURACY)
        )

    def narrow(
        self, rank: int, pivots: Iterable[tuple[float, int, int]]
    ) -> "_Range | float":
        """Return the value at ``rank`` if it is a pivot, otherwise the subrange containing it."""
        low, start = self.low, self.start
        for value, start_rank, stop_rank in pivots:
            if rank < start_rank:
                return _Range(self.column, low, value, start, start_rank)
            if rank < stop_rank:
                return value
            low, start = value, stop_rank
        return _Range(self.column, low, self.high, start, self.stop)


def compute_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    row_count: int,
    exact: bool = True,
) -> dict[str, list[float]]:
    """Compute percentiles by linear interpolation at the zero-based ranks ``quantile * (n - 1)``.

    Columns must contain only finite values. With ``exact=False``, a single scan gives results
    accurate to a hundredth of a percentile.
    """
    if not columns:
        return {}
    positions = [quantile * (row_count - 1) for quantile in quantiles]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    values = (_find_exact_values_at_ranks if exact else _approximate_values_at_ranks)(
        rows, columns, ranks, row_count
    )

    def interpolate(name: str, position: float) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, position) for position in positions]
        for name in columns
    }


def _approximate_values_at_ranks(
    rows: DataFrame, columns: Sequence[str], ranks: list[int], row_count: int
) -> dict[tuple[str, int], float]:
    quantiles = [(rank + 0.5) / row_count for rank in ranks]
    sketches = [
        F.percentile_approx(F.col(name).cast("double"), quantiles, SKETCH_ACCURACY)
        for name in columns
    ]
    return {
        (name, rank): value
        for name, values in zip(columns, rows.agg(*sketches).first(), strict=True)
        for rank, value in zip(ranks, values, strict=True)
    }


def _find_exact_values_at_ranks(
    rows: DataFrame, columns: Sequence[str], ranks: list[int], row_count: int
) -> dict[tuple[str, int], float]:
    searches = {
        _Range(name, -math.inf, math.inf, 0, row_count): ranks for name in columns
    }
    exact_values = {}
    while searches:
        pivot_values = rows.agg(
            *[interval.proposals(ranks) for interval, ranks in searches.items()]
        ).first()
        rank_exprs = [
            _rank_bounds(interval.column, values)
            for interval, values in zip(searches, pivot_values)
        ]
        next_searches = defaultdict(list)
        for (interval, ranks), pivots in zip(
            searches.items(), rows.agg(*rank_exprs).first()
        ):
            for rank in ranks:
                result = interval.narrow(rank, pivots)
                if isinstance(result, _Range):
                    next_searches[result].append(rank)
                else:
                    exact_values[interval.column, rank] = result
        searches = next_searches
    return exact_values


def _rank_bounds(name: str, values: Sequence[float]) -> Column:
    """Return an aggregate of each value with the number of rows below it and at or below it."""
    column = F.col(name).cast("double")
    return F.array(
        *[
            F.struct(
                F.lit(value).alias("value"),
                F.count_if(column < value).alias("below"),
                F.count_if(column <= value).alias("up_to"),
            )
            for value in values
        ]
    )
