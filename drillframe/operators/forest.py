"""Extract feature importances and tree structure from a fitted random forest."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drillframe.operators.classifiers import Classifier
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import new_scratch_path

_PATH_COLUMNS = (
    "parent_no int, depth int, lower_bounds array<double>, upper_bounds array<double>"
)


def compute_feature_importances(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Rank features by their normalized decrease in Gini impurity, averaged over the trees."""
    importances = zip(
        forest.features, forest.model.featureImportances.toArray().tolist(), strict=True
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    return create_dataframe(
        spark,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )


def extract_forest_nodes(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Return one row per split or leaf, numbered from 0 in each tree with parents before children.

    A split sends rows whose ``feature`` is at most ``threshold`` to ``left_no`` and the rest to
    ``right_no``. ``samples`` counts the bootstrap samples that reach the node, and ``probability``
    is the fraction of them in class 1. A row reaches a node if every feature is between its
    ``lower_bounds`` (exclusive) and ``upper_bounds`` (inclusive) entries.
    """
    # PySpark exposes a forest's nodes only through the saved model, which is a Parquet table.
    path = forest.stored_at
    if path is None:
        path = new_scratch_path(spark, "forest")
        forest.model.save(path)
    is_split = F.col("leftChild") >= 0
    feature = F.get(F.lit(list(forest.features)), F.col("split.featureIndex"))
    negatives = F.col("impurityStats")[0]
    positives = F.col("impurityStats")[1]
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            F.col("treeID").alias("tree_no"),
            F.col("id").alias("node_no"),
            (~is_split).alias("is_leaf"),
            F.when(is_split, feature).alias("feature"),
            F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            F.when(is_split, F.col("leftChild")).alias("left_no"),
            F.when(is_split, F.col("rightChild")).alias("right_no"),
            (negatives + positives).cast("bigint").alias("samples"),
            F.try_divide(positives, negatives + positives).alias("probability"),
            "impurity",
        )
    )
    schema = StructType(
        nodes_df.schema.fields + StructType.fromDDL(_PATH_COLUMNS).fields
    )
    features = forest.features
    return nodes_df.groupBy("tree_no").applyInArrow(
        lambda tree: _trace_paths(features, tree), schema
    )


def _trace_paths(features: tuple[str, ...], tree: pa.Table) -> pa.Table:
    """Add parent, depth and feature bounds to one tree's nodes. Tree depth limits the node count."""
    tree = tree.sort_by("node_no")
    paths = {0: (None, 0, [-math.inf] * len(features), [math.inf] * len(features))}
    for node in tree.to_pylist():
        if node["is_leaf"]:
            continue
        _, depth, lower, upper = paths[node["node_no"]]
        feature_index = features.index(node["feature"])
        left_upper = upper.copy()
        right_lower = lower.copy()
        left_upper[feature_index] = right_lower[feature_index] = node["threshold"]
        paths[node["left_no"]] = (node["node_no"], depth + 1, lower, left_upper)
        paths[node["right_no"]] = (node["node_no"], depth + 1, right_lower, upper)
    parents, depths, lower_bounds, upper_bounds = zip(
        *(paths[node_no] for node_no in sorted(paths))
    )
    return (
        tree.append_column("parent_no", pa.array(parents, pa.int32()))
        .append_column("depth", pa.array(depths, pa.int32()))
        .append_column("lower_bounds", pa.array(lower_bounds))
        .append_column("upper_bounds", pa.array(upper_bounds))
    )
