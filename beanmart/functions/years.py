"""Window helpers for yearly time series.

These are applied only to rows already aggregated by year, so window partition size is bounded by the number
of years, regardless of the number of source reports.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def country_year_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by year, for tables with one row per country and year."""
    return Window.partitionBy("country_id").orderBy("year")


def global_year_window() -> WindowSpec:
    """Return an unpartitioned window ordered by year, for tables with one row per year."""
    return Window.orderBy("year")


def value_at_year_offset(
    value: Column | str, offset: int, window: WindowSpec
) -> Column:
    """Return ``value`` exactly ``offset`` calendar years later (earlier if negative); null if that year is missing."""
    return F.max(value).over(window.rangeBetween(offset, offset))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the current year and all preceding years."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
