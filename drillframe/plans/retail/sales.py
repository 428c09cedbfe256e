"""Sales metrics: returns, revenue, order sizes and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import sum_or_zero
from drillframe.operators.ranking import rank_descending
from drillframe.operators.significance import welch_test
from drillframe.plans.retail.lines import (
    line_amount,
    is_cancellation,
    is_sale,
    is_uk,
    returned_units,
    sum_money,
)
from drillframe.sources.storage import materialize

GRAINS = ("week", "month", "quarter")
# Standard normal critical value for a one-sided test at the 5% significance level.
ONE_SIDED_CRITICAL_VALUE = 1.645


def rank_products_by_returns(lines: DataFrame) -> DataFrame:
    """Rank products with returns by units returned, using each one's most frequent description."""
    description_totals = lines.groupBy("stock_code", "description").agg(
        F.count("*").alias("uses"),
        F.sum(returned_units()).alias("units_returned"),
        F.count(returned_units()).alias("return_lines"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("units_sold"),
    )
    sort_key = F.when(
        F.col("description").isNotNull(), F.struct(-F.col("uses"), "description")
    )
    product_totals = description_totals.groupBy("stock_code").agg(
        F.min_by("description", sort_key).alias("description"),
        F.sum("units_returned").alias("units_returned"),
        F.sum("return_lines").alias("return_lines"),
        sum_or_zero(F.col("units_sold")).alias("units_sold"),
    )
    returned_products = materialize(product_totals.filter(F.col("return_lines") > 0))
    return rank_descending(returned_products, "units_returned", "return_rank")


def aggregate_uk_revenue_by_period(lines: DataFrame) -> DataFrame:
    """Aggregate UK revenue, net of returns, by week (starting Monday), month and quarter.

    Invoice lines are aggregated by day once, then rolled up to each grain.
    """
    daily_totals = (
        lines.filter(
            is_uk() & F.col("invoice_date").isNotNull() & line_amount().isNotNull()
        )
        .groupBy(F.col("invoice_date").cast("date").alias("day"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_amount()).alias("revenue"),
            F.sum(returned_units() * F.col("unit_price")).alias("refunds"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("day", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        daily_totals.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money(F.col("revenue")).alias("revenue"),
            sum_money(F.col("refunds")).alias("refunds"),
        )
    )


def run_order_size_test(lines: DataFrame) -> DataFrame:
    """Test whether non-UK orders exceed UK orders in units and in value, using Welch's t-test."""
    orders = (
        lines.filter(is_sale() & ~is_cancellation() & F.col("country").isNotNull())
        .groupBy("invoice_no", is_uk().alias("is_uk"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("value"))
    )
    return welch_test(orders, F.col("is_uk"), ["units", "value"]).select(
        "measure",
        F.col("baseline.size").alias("uk_orders"),
        F.col("other.size").alias("other_orders"),
        F.col("baseline.mean").alias("uk_mean"),
        F.col("other.mean").alias("other_mean"),
        "t_statistic",
        "degrees_of_freedom",
        (F.col("t_statistic") > ONE_SIDED_CRITICAL_VALUE).alias("other_larger"),
    )


def compute_cancellation_rates(lines: DataFrame) -> DataFrame:
    """Count invoices and cancellations, and sum the cancelled value, by country and month."""
    month_start = F.trunc(F.col("invoice_date").cast("date"), "month").alias(
        "month_start"
    )
    invoices = lines.groupBy("country", month_start, "invoice_no").agg(
        F.sum(F.when(is_cancellation(), -line_amount())).alias("cancelled_value")
    )
    return invoices.groupBy("country", "month_start").agg(
        F.count("*").alias("invoices"),
        F.count_if(is_cancellation()).alias("cancellations"),
        (F.count_if(is_cancellation()) / F.count("*")).alias("cancellation_rate"),
        sum_money(F.col("cancelled_value")).alias("cancelled_value"),
    )
