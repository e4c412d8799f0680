"""Monetary expressions. Amounts stay decimal, so sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import matches

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


def total_or_zero(total: Column | str) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return total_or_zero(F.sum(amount))


def parse_amount(text: Column) -> Column:
    """Parse a machine-formatted amount such as ``-12.5``; null unless it fits without rounding."""
    return F.when(matches(text, r"-?[0-9]{1,10}(\.[0-9]{1,2})?"), text.try_cast(MONEY))


def parse_price(text: Column) -> Column:
    """Parse a hand-entered price with a decimal point or comma, rounding half away from zero."""
    is_number = matches(text, r"-?[0-9]+([.,][0-9]+)?")
    return F.when(is_number, F.translate(text, ",", ".").try_cast(MONEY))
