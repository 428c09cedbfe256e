"""Compute partial dependence and individual conditional expectation (ICE) curves."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from drillframe.execution import spread
from drillframe.operators.classifiers import Classifier
from drillframe.operators.counting import SKETCH_BITS
from drillframe.operators.percentiles import compute_percentiles
from drillframe.operators.responses import Response, build_response
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import Run

GRID_POINTS = 100
GRID_PERCENTILES = (0.05, 0.95)

Grids = Mapping[str, np.ndarray]

_CURVES, _SUMS = "individual_curves", "curve_sums"
_CURVE_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "grid_points": pa.int32(),
        "curve": pa.list_(pa.float64()),
        "own_probability": pa.float64(),
    }
)
_PARTIAL_SUM_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "grid_no": pa.int32(),
        "grid_value": pa.float64(),
        "total": pa.float64(),
        "row_count": pa.int64(),
    }
)


def build_feature_grids(
    df: DataFrame,
    features: Sequence[str],
    points: int = GRID_POINTS,
    exact: bool = True,
) -> Grids:
    """Build an evaluation grid for each feature. Expects valid rows.

    A feature with fewer than ``points`` distinct values uses those values in ascending order. Other
    features use evenly spaced points from the 5th to the 95th percentile, which excludes outliers.
    """
    # Sketches are exact at low cardinality, so only sets known to be small are collected.
    sketches = [
        F.theta_sketch_agg(F.col(name).cast("double"), SKETCH_BITS) for name in features
    ]
    row_count, *cardinalities = df.agg(
        F.count("*"), *map(F.theta_sketch_estimate, sketches)
    ).first()
    discrete = [
        name
        for name, count in zip(features, cardinalities, strict=True)
        if count < points
    ]
    continuous = [name for name in features if name not in discrete]

    bounds = compute_percentiles(df, continuous, GRID_PERCENTILES, row_count, exact)
    grids = {
        name: np.linspace(low, high, points) for name, (low, high) in bounds.items()
    }
    if discrete:
        value_sets = df.agg(
            *[F.collect_set(F.col(name).cast("double")) for name in discrete]
        ).first()
        grids.update(zip(discrete, map(np.unique, value_sets), strict=True))
    return {name: grids[name] for name in features}


@dataclass(frozen=True)
class Explainer:
    """A model's response function and an evaluation grid per feature, in model feature order."""

    response: Response
    grids: Grids

    @classmethod
    def of(
        cls,
        classifier: Classifier,
        df: DataFrame,
        points: int = GRID_POINTS,
        exact: bool = True,
    ) -> "Explainer":
        """Create an explainer with feature grids derived from ``df``. Expects valid rows."""
        grids = build_feature_grids(df, classifier.features, points, exact)
        return cls(build_response(df.sparkSession, classifier), grids)

    def grid_table(self, spark: SparkSession) -> DataFrame:
        """Return the grids as rows of ``feature``, ``grid_no`` (1-based) and ``grid_value``."""
        points = [
            (feature, grid_no, value)
            for feature, grid in self.grids.items()
            for grid_no, value in enumerate(grid.tolist(), start=1)
        ]
        return create_dataframe(
            spark, points, "feature string, grid_no int, grid_value double"
        )

    def partial_dependence(self, df: DataFrame) -> DataFrame:
        """Compute the mean predicted probability with one feature fixed at each grid value.

        Expects valid rows. Returns the grid table with ``mean_probability`` and ``row_count``. Each
        task emits only partial sums, so one scan covers all features and no input rows are shuffled.
        """
        return _average_curves(self._curves(df))

    def individual_curves(self, df: DataFrame, key: str) -> DataFrame:
        """Return the ICE ``curve`` and ``own_probability`` for each valid row and ``feature``."""
        return (
            self._curves(df, key)
            .where(F.col("table") == _CURVES)
            .select(key, *_CURVE_SCHEMA.names)
        )

    def write_explanation(self, run: Run, df: DataFrame, key: str) -> None:
        """Write ``individual_curves`` and ``partial_dependence``, computing each curve once."""
        tables = {
            _CURVES: [key, *_CURVE_SCHEMA.names],
            _SUMS: _PARTIAL_SUM_SCHEMA.names,
        }
        run.write_together(self._curves(df, key), tables)
        run.write("partial_dependence", _average_curves(run.read(_SUMS)))

    def _curves(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return per-partition sums and, if ``key`` is set, per-row curves, tagged by ``table``."""
        keys = [key] if key else []
        schema = pa.unify_schemas(
            [
                to_arrow_schema(df.select(*keys).schema),
                _CURVE_SCHEMA,
                _PARTIAL_SUM_SCHEMA,
            ]
        )
        schema = pa.schema(
            [("table", pa.string()), *(field.with_nullable(True) for field in schema)]
        )
        compute_curves = partial(
            _compute_dependence_curves,
            response=self.response,
            grids=self.grids,
            key=key,
            schema=schema,
        )
        return spread(df.select(*keys, *self.grids)).mapInArrow(
            compute_curves, from_arrow_schema(schema)
        )


def _average_curves(partial_sums_df: DataFrame) -> DataFrame:
    return partial_sums_df.groupBy("feature", "grid_no", "grid_value").agg(
        (F.sum("total") / F.sum("row_count")).alias("mean_probability"),
        F.sum("row_count").alias("row_count"),
    )


def _compute_dependence_curves(
    batches: Iterable[pa.RecordBatch],
    response: Response,
    grids: Grids,
    key: str | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        table: str, feature: str, num_rows: int, columns: dict
    ) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
        tag_columns = {
            "table": pa.repeat(table, num_rows),
            "feature": pa.repeat(feature, num_rows),
        }
        return pa.record_batch(null_columns | tag_columns | columns, schema=schema)

    totals = {feature: np.zeros(len(grid)) for feature, grid in grids.items()}
    row_count = 0
    for batch in batches:
        samples = np.column_stack(
            [batch[name].to_numpy().astype(float) for name in grids]
        )
        baseline_probabilities = response.probabilities(samples) if key else None
        row_count += len(samples)
        for feature_index, (feature, grid) in enumerate(grids.items()):
            curves = response.curves(samples, feature_index, grid)
            totals[feature] += curves.sum(axis=0)
            if key:
                offsets = np.arange(len(samples) + 1, dtype=np.int32) * len(grid)
                columns = {
                    key: batch[key],
                    "grid_points": np.full(len(samples), len(grid), np.int32),
                    "curve": pa.ListArray.from_arrays(offsets, curves.ravel()),
                    "own_probability": baseline_probabilities,
                }
                yield build_batch(_CURVES, feature, len(samples), columns)
    for feature, grid in grids.items() if row_count else ():
        columns = {
            "grid_no": np.arange(1, len(grid) + 1, dtype=np.int32),
            "grid_value": grid,
            "total": totals[feature],
            "row_count": pa.repeat(row_count, len(grid)),
        }
        yield build_batch(_SUMS, feature, len(grid), columns)
