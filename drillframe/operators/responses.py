"""Compute predicted probability curves along one feature for a batch of rows within a task.

Explaining a model requires scoring every row at hundreds of grid values. These classes use the
model's structure to evaluate the whole grid at once, instead of replicating and scoring each row
for every grid value.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from drillframe.operators.classifiers import Classifier
from drillframe.operators.forest import extract_forest_nodes

MAX_FOREST_NODES = 5_000_000
MAX_LOOKUP_CELLS = 20_000_000

# Votes are fixed-point (integer multiples of this unit), so sums are exact in any order.
_VOTE_UNIT = 2.0**-40
_MAX_ROW_LEAF_PAIRS = 1 << 22


@dataclass
class LogisticResponse:
    """Computes predicted probabilities for a logistic regression model."""

    intercept: float
    weights: np.ndarray

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each point."""
        return self._probability(list(points.T))

    def curves(self, points: np.ndarray, axis: int, grid: np.ndarray) -> np.ndarray:
        """Score each point with feature ``axis`` set to each grid value."""
        coordinates = [values[:, None] for values in points.T]
        coordinates[axis] = np.broadcast_to(grid, (len(points), len(grid)))
        return self._probability(coordinates)

    def _probability(self, coordinates: list[np.ndarray]) -> np.ndarray:
        terms = (
            weight * values
            for weight, values in zip(self.weights, coordinates, strict=True)
        )
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-sum(terms, self.intercept)))


@dataclass
class LeafResponse:
    """Computes forest probabilities as the mean vote of the leaves whose bounds contain a point."""

    lower: np.ndarray
    upper: np.ndarray
    votes: np.ndarray
    trees: int

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each point."""
        return self._mean_vote(points, None, self.votes)

    def curves(self, points: np.ndarray, axis: int, grid: np.ndarray) -> np.ndarray:
        """Score each point with feature ``axis`` set to each grid value."""
        return self._mean_vote(points, axis, (self._within(grid, axis) * self.votes).T)

    def _within(self, values: np.ndarray, axis: int) -> np.ndarray:
        return (self.lower[:, axis] < values[:, None]) & (
            values[:, None] <= self.upper[:, axis]
        )

    def _mean_vote(
        self, points: np.ndarray, grid_axis: int | None, votes: np.ndarray
    ) -> np.ndarray:
        totals = []
        for chunk in np.array_split(
            points, 1 + len(points) * len(votes) // _MAX_ROW_LEAF_PAIRS
        ):
            leaf_mask = np.ones((len(chunk), len(votes)), bool)
            for axis, values in enumerate(chunk.T):
                if axis != grid_axis:
                    leaf_mask &= self._within(values, axis)
            totals.append(leaf_mask @ votes)
        return np.concatenate(totals) * _VOTE_UNIT / self.trees


@dataclass
class LookupResponse:
    """Reads forest probabilities from a lookup table with one cell per combination of split ranges.

    Produces the same results as ``LeafResponse`` with one lookup per point. Each task builds the
    table locally from the leaves, which are much smaller to serialize.
    """

    leaves: LeafResponse
    thresholds: list[np.ndarray]

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each point."""
        return self._look_up(list(points.T))

    def curves(self, points: np.ndarray, axis: int, grid: np.ndarray) -> np.ndarray:
        """Score each point with feature ``axis`` set to each grid value."""
        coordinates = [values[:, None] for values in points.T]
        coordinates[axis] = grid
        return np.broadcast_to(self._look_up(coordinates), (len(points), len(grid)))

    def _look_up(self, coordinates: list[np.ndarray]) -> np.ndarray:
        votes = self._table[tuple(map(np.searchsorted, self.thresholds, coordinates))]
        return votes / (self.leaves.trees / _VOTE_UNIT)

    @cached_property
    def _table(self) -> np.ndarray:
        """Build a difference array of signed votes at the leaf corners, then take prefix sums."""
        edges = [
            np.concatenate([[-np.inf], splits, [np.inf]]) for splits in self.thresholds
        ]
        starts = list(map(np.searchsorted, edges, self.leaves.lower.T))
        stops = list(map(np.searchsorted, edges, self.leaves.upper.T))
        votes = self.leaves.votes.astype(np.int64)
        table = np.zeros([len(bounds) for bounds in edges], np.int64)
        for use_stop in product((False, True), repeat=len(edges)):
            corner = tuple(map(np.where, use_stop, stops, starts))
            np.add.at(table, corner, -votes if sum(use_stop) % 2 else votes)
        # On all but the last axis, adding whole slices is several times faster than ``cumsum``.
        for axis in range(table.ndim - 1):
            for previous_slice, current_slice in pairwise(np.moveaxis(table, axis, 0)):
                current_slice += previous_slice
        return np.cumsum(table, axis=-1, out=table)


Response = LogisticResponse | LeafResponse | LookupResponse


def build_response(spark: SparkSession, classifier: Classifier) -> Response:
    """Convert a model to the fastest representation that fits in task memory."""
    model = classifier.model
    if isinstance(model, LogisticRegressionModel):
        return LogisticResponse(model.intercept, model.coefficients.toArray())
    leaves = _build_leaf_response(spark, classifier)
    thresholds = [np.unique(bounds[np.isfinite(bounds)]) for bounds in leaves.upper.T]
    if math.prod(len(splits) + 2 for splits in thresholds) > MAX_LOOKUP_CELLS:
        return leaves
    return LookupResponse(leaves, thresholds)


def _build_leaf_response(spark: SparkSession, forest: Classifier) -> LeafResponse:
    if forest.model.totalNumNodes > MAX_FOREST_NODES:
        raise ValueError(
            f"a forest of over {MAX_FOREST_NODES} nodes is too large to send to tasks"
        )
    # Exclude trees with an empty bootstrap sample, since they have no probability.
    leaves = (
        extract_forest_nodes(spark, forest).filter("is_leaf AND samples > 0").toArrow()
    )
    return LeafResponse(
        lower=np.stack(leaves["lower_bounds"].to_numpy()),
        upper=np.stack(leaves["upper_bounds"].to_numpy()),
        votes=np.rint(leaves["probability"].to_numpy() / _VOTE_UNIT),
        trees=len(leaves["tree_no"].unique()),
    )
