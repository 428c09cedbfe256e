"""Queries on the retail invoice line and CSV export tables."""

from pyspark.sql import DataFrame, SparkSession

from drillframe.execution import spread
from drillframe.operators import counting, ranking
from drillframe.plans.retail import customers, exports, products, sales
from drillframe.plans.retail.lines import LINE_COLUMNS
from drillframe.sources.storage import new_scratch_path
from drillframe.sources.tables import read_table


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines."""
    return counting.count_rows(_read_invoice_lines(spark, data_dir), "line_count")


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the earliest invoice lines, sorting by every column for a deterministic result."""
    sort_cols = [
        "invoice_date",
        *[name for name in LINE_COLUMNS if name != "invoice_date"],
    ]
    return ranking.preview(
        _read_invoice_lines(spark, data_dir), sort_cols, exports.PREVIEW_ROWS
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer IDs, including null."""
    return counting.distinct_values(_read_invoice_lines(spark, data_dir), "customer_id")


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer IDs, treating null as one value."""
    return counting.count_rows(distinct_customers(spark, data_dir), "customers")


def country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null customer IDs per country."""
    lines = _read_invoice_lines(spark, data_dir)
    return counting.count_distinct_by(lines, "country", "customer_id", "country_count")


def estimated_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per country and overall, using little memory per group."""
    estimates = counting.estimate_distinct_by(
        _read_invoice_lines(spark, data_dir), "country", "customer_id"
    )
    return estimates.withColumnsRenamed(
        {"row_count": "line_count", "estimate": "customers"}
    )


def most_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units returned."""
    return sales.rank_products_by_returns(_read_invoice_lines(spark, data_dir))


def uk_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from United Kingdom customers by week, month and quarter."""
    return sales.aggregate_uk_revenue_by_period(_read_invoice_lines(spark, data_dir))


def order_size_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether non-UK orders are significantly larger than UK orders."""
    return sales.run_order_size_test(_read_invoice_lines(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and cancelled value by country and month."""
    return sales.compute_cancellation_rates(_read_invoice_lines(spark, data_dir))


def exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all invoice lines as CSV and return the written records."""
    return exports.export_lines(
        _read_invoice_lines(spark, data_dir), new_scratch_path(spark, "export")
    )


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to help detect schema drift."""
    return exports.infer_column_types(
        spread(read_table(spark, data_dir, "retail_files"))
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw and standardized recency, frequency and monetary value."""
    return customers.build_rfm_features(_read_invoice_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with a purchase to one of four segments."""
    return customers.segment_customers(_read_invoice_lines(spark, data_dir))


def refreshed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the four predefined customer segments from the default initial centres."""
    return customers.refresh_segments(
        _read_invoice_lines(spark, data_dir), new_scratch_path(spark, "segments")
    )


def segment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for two to nine customer segments."""
    return customers.compute_segment_costs(_read_invoice_lines(spark, data_dir))


def segment_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of customer segments, from two to nine, by silhouette score."""
    return customers.compute_segment_silhouettes(_read_invoice_lines(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, sales volume, customer reach and return rate for each product."""
    return products.build_product_features(_read_invoice_lines(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five categories by price, units sold and invoice count."""
    return products.categorize_products(_read_invoice_lines(spark, data_dir))


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile clusterings of two to nine product categories for the inventory report."""
    return products.profile_categories(_read_invoice_lines(spark, data_dir))


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")
