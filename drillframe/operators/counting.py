"""Row counts and exact or approximate distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch retains 2**14 hashes: it is exact up to that cardinality, with about 0.8% error above it.
SKETCH_BITS = 14


def count_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(output_column))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, including null."""
    return df.select(column).distinct()


def count_distinct_by(
    df: DataFrame, group_key: str, column: str, output_column: str
) -> DataFrame:
    """Count distinct non-null values per group.

    Spark first shuffles on both the group key and the value, which mitigates skew in the key.
    """
    return df.groupBy(group_key).agg(F.count_distinct(column).alias(output_column))


def estimate_distinct_by(df: DataFrame, group_key: str, column: str) -> DataFrame:
    """Estimate distinct non-null counts per group and overall, in one scan and bounded memory.

    Returns ``is_total``, the group key, the exact ``row_count`` and the ``estimate``. Theta
    sketches are used because, unlike HLL sketches, their estimate does not depend on row order,
    duplicates or partitioning.
    """
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(column, SKETCH_BITS).alias("sketch"),
    ]
    sketches_df = df.groupBy(group_key).agg(*agg_exprs)
    # An empty sketch guarantees a total row even when the input is empty.
    empty_sketch_df = df.limit(0).agg(*agg_exprs).withColumn("is_total", F.lit(True))
    return (
        sketches_df.withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(empty_sketch_df, allowMissingColumns=True)
        .groupBy(
            "is_total", F.when(~F.col("is_total"), F.col(group_key)).alias(group_key)
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "estimate"
            ),
        )
    )
