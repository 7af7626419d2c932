"""Unit conversions, ratios and growth rates. Undefined rates yield null, never an error or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

# The source reports coffee volumes in thousands of 60-kg bags.
BAGS_PER_UNIT = 1000
KG_PER_BAG = 60

NET_PRODUCER = "Net producer"
NET_IMPORTER = "Net importer"

# Relative tolerance for rounding a floating-point sum to the nearest integer.
SUM_TOLERANCE = 1e-12


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def units_to_kg(units: Column | str) -> Column:
    """Convert thousands of bags to kilograms."""
    return _to_column(units) * BAGS_PER_UNIT * KG_PER_BAG


def kg_to_million_bags(kg: Column | str) -> Column:
    """Convert kilograms to millions of bags, the standard industry unit."""
    return _to_column(kg) / KG_PER_BAG / 1_000_000


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_kg(kg: Column | str) -> Column:
    """Sum a volume column, returning null if there are no non-null values.

    Source values with up to four decimals convert to whole kilograms, but their floating-point sum can have
    a rounding error that depends on row order. Sums within ``SUM_TOLERANCE`` of an integer are rounded, so
    that equal volumes tie in rankings and unchanged volumes show no growth.
    """
    total = F.sum(kg)
    rounded = rint(total)
    return when(
        F.abs(total - rounded) <= F.abs(total) * SUM_TOLERANCE, rounded
    ).otherwise(total)


def kg_per_capita(kg: Column | str, population: Column | str) -> Column:
    """Compute kilograms per capita; null unless the population is positive."""
    population_col = _to_column(population)
    return when(population_col > 0, try_divide(kg, population_col))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return try_divide(_to_column(part) * 100.0, total)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Compute the percentage change from ``previous`` to ``current``; null if ``previous`` is null or 0."""
    base = _to_column(previous)
    return percent(_to_column(current) - base, base)


def cagr_percent(current: Column | str, previous: Column | str, years: int) -> Column:
    """Compute the compound annual growth rate from ``previous`` to ``current`` as a percentage.

    Return null if ``previous`` is null or 0, or if the values have opposite signs.
    """
    ratio = try_divide(current, previous)
    return when(ratio >= 0, (F.pow(ratio, 1 / years) - 1) * 100)


def percentile_rank(rows_below: Column | str, rows: Column | str) -> Column:
    """Return the fraction of other rows with a strictly lower value, or 0 if there is only one row."""
    return null_to_zero(try_divide(rows_below, _to_column(rows) - 1))


def rounded_fraction(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative bigints, rounding half up to four decimals without floating-point arithmetic."""
    ten_thousandths = call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    return (ten_thousandths.cast("decimal(18,0)") / 10_000).cast("decimal(18,4)")


def supply_position(production: Column | str, imports: Column | str) -> Column:
    """Classify a country as a net producer if production >= imports, or a net importer if it is lower or null."""
    return when(
        _to_column(production) >= null_to_zero(imports), NET_PRODUCER
    ).otherwise(NET_IMPORTER)
