"""Column expressions for invoice lines. Lines have no primary key, so duplicates are counted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drillframe.functions.numbers import sum_or_zero
from drillframe.functions.text import is_full_match

LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
MONEY_TYPE = "decimal(38,3)"


def line_amount() -> Column:
    """Return the exact line amount in GBP."""
    return F.col("quantity") * F.col("unit_price")


def sum_money(amount: Column) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def is_sale() -> Column:
    """Return whether the line has a positive quantity and unit price."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def returned_units() -> Column:
    """Return the absolute quantity for return lines, and null for all other lines."""
    return F.when(F.col("quantity") < 0, -F.col("quantity").cast("bigint"))


def is_cancellation() -> Column:
    """Return whether the invoice number has the cancellation prefix."""
    return F.col("invoice_no").startswith("C") | F.col("invoice_no").startswith("c")


def is_uk() -> Column:
    """Return whether the country is United Kingdom, ignoring ASCII case and surrounding spaces."""
    return is_full_match(F.col("country"), "(?i) *United Kingdom *")
