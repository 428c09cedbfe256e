"""Validate and assemble model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import is_finite

CLASSES = (0, 1)


def feature_array(features: Sequence[str]) -> Column:
    """Combine numeric columns, in order, into an array of doubles."""
    return F.array(*[F.col(name).cast("double") for name in features])


def first_invalid_column(features: Sequence[str], label: str | None = None) -> Column:
    """Return the name of the first invalid column, or null if the row is valid.

    Features must be finite. The label, if given, is checked last and must be 0 or 1.
    """
    return F.coalesce(
        *[
            F.when(~is_valid, name)
            for name, is_valid in _build_validity_checks(features, label).items()
        ]
    )


def assemble_features(
    df: DataFrame, features: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add a ``features`` array and a ``bad_feature`` column naming the first non-finite feature.

    The array is null for invalid rows, and no imputation or scaling is applied. With ``strict``, a
    non-finite feature fails the job.
    """
    invalid_feature = first_invalid_column(features)
    if strict:
        message = F.concat(F.lit("feature is null, NaN or infinite: "), invalid_feature)
        df = df.filter(F.assert_true(invalid_feature.isNull(), message).isNull())
    feature_values = F.when(invalid_feature.isNull(), feature_array(features))
    return df.withColumns({"features": feature_values, "bad_feature": invalid_feature})


def filter_valid_rows(
    df: DataFrame, features: Sequence[str], label: str | None = None
) -> DataFrame:
    """Return the rows whose features are finite and whose label, if given, is 0 or 1."""
    for is_valid in _build_validity_checks(features, label).values():
        df = df.filter(is_valid)
    return df


def count_invalid_rows(
    df: DataFrame, features: Sequence[str], label: str | None = None
) -> DataFrame:
    """Count the rows ``filter_valid_rows`` drops, by first invalid column (``bad_column``)."""
    return (
        df.select(first_invalid_column(features, label).alias("bad_column"))
        .filter(F.col("bad_column").isNotNull())
        .groupBy("bad_column")
        .agg(F.count("*").alias("row_count"))
    )


def _build_validity_checks(
    features: Sequence[str], label: str | None
) -> dict[str, Column]:
    checks = {name: is_finite(F.col(name)) for name in features}
    if label:
        checks[label] = F.col(label).isNotNull() & F.col(label).isin(*CLASSES)
    return checks
