"""Build product features and cluster products into categories for inventory reporting."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import sum_or_zero
from drillframe.operators import kmeans
from drillframe.operators.scaling import standardize
from drillframe.plans.retail.lines import (
    line_amount,
    is_sale,
    returned_units,
    sum_money,
)
from drillframe.sources.storage import materialize

_FEATURE_SOURCE_COLUMNS = {
    "price_z": "mean_price",
    "units_z": "units_sold",
    "invoices_z": "invoices",
}
PRODUCT_FEATURES = tuple(_FEATURE_SOURCE_COLUMNS)


def build_product_features(lines: DataFrame) -> DataFrame:
    """Compute price, sales volume, customer reach and return rate for each product with sales."""
    month = F.trunc(F.col("invoice_date").cast("date"), "month")
    units_sold = F.sum(_when_sale(F.col("quantity")))
    price = _when_sale(F.col("unit_price"))
    # Scale to integer thousandths before dividing so that floating-point error cannot give
    # equal prices different means.
    mean_price = F.try_divide(
        (F.sum(price) * 1000).cast("double"), F.count(price) * 1000
    )
    return (
        lines.groupBy("stock_code")
        .agg(
            mean_price.alias("mean_price"),
            units_sold.alias("units_sold"),
            sum_money(_when_sale(line_amount())).alias("revenue"),
            F.count_distinct(_when_sale(F.col("invoice_no"))).alias("invoices"),
            F.count_distinct(_when_sale(F.col("customer_id"))).alias("customers"),
            F.count_distinct(_when_sale(month)).cast("int").alias("active_months"),
            (sum_or_zero(returned_units()) / units_sold).alias("return_share"),
        )
        .filter(F.col("units_sold") > 0)
    )


def build_scaled_product_features(lines: DataFrame) -> DataFrame:
    """Log-transform and standardize each product's mean price, units sold and invoice count.

    Sales are heavily skewed; without the log transform, a few best sellers would dominate the
    clustering.
    """
    log_features = [
        F.log(source_col).alias(name)
        for name, source_col in _FEATURE_SOURCE_COLUMNS.items()
    ]
    products = build_product_features(lines).select(
        "stock_code", "units_sold", "revenue", *log_features
    )
    return standardize(materialize(products), PRODUCT_FEATURES)


def categorize_products(lines: DataFrame, num_categories: int = 5) -> DataFrame:
    """Cluster products into ``num_categories`` categories using k-means."""
    features_df = build_scaled_product_features(lines).select(
        "stock_code", *PRODUCT_FEATURES
    )
    centres = kmeans.fit_centres(features_df, PRODUCT_FEATURES, num_categories)
    assignments = kmeans.assign_clusters(features_df, PRODUCT_FEATURES, centres)
    return assignments.withColumnRenamed("cluster_no", "category")


def profile_categories(
    lines: DataFrame, k_values: Iterable[int] = kmeans.DEFAULT_K_VALUES
) -> DataFrame:
    """Return each category's centre, product count, sales and k-means cost for each k."""
    features_df = build_scaled_product_features(lines)
    centres_by_k = kmeans.fit_sweep(features_df, PRODUCT_FEATURES, k_values)
    return kmeans.profile_sweep(
        features_df, PRODUCT_FEATURES, centres_by_k, ["units_sold", "revenue"]
    ).select(
        "k",
        F.col("cluster_no").alias("category"),
        *PRODUCT_FEATURES,
        F.col("members").alias("products"),
        "units_sold",
        "revenue",
        F.col("cluster_cost").alias("cost"),
    )


def _when_sale(value: Column) -> Column:
    return F.when(is_sale(), value)
