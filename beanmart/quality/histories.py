"""Anomaly detection for consumption time series: missing years, spikes and dips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lag, lead, least, when

from beanmart.functions.years import country_year_window
from beanmart.plans.analytics import CONSUMPTION, HAS_CONSUMPTION

SPIKE_FACTOR = 1.5


def history_gaps(history: DataFrame) -> DataFrame:
    """Return each range of missing years between two of a country's consumption values."""
    window = country_year_window()
    year = col("year")
    previous_year = col("year_before")
    return (
        history.filter(HAS_CONSUMPTION)
        .withColumns(
            {
                "year_before": lag(year).over(window),
                "before_kg": lag(CONSUMPTION).over(window),
            }
        )
        .select(
            "country_id",
            (previous_year + 1).alias("gap_start"),
            (year - 1).alias("gap_end"),
            (year - previous_year - 1).alias("missing_years"),
            "before_kg",
            col(CONSUMPTION).alias("after_kg"),
        )
        .filter("missing_years > 0")
    )


def consumption_spikes(
    fact_coffee: DataFrame, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find consumption values above or below both adjacent calendar years by a ratio of at least ``factor``."""
    if not factor > 1:
        raise ValueError(f"the factor must be above 1, not {factor}")
    window = country_year_window()
    kg = col(CONSUMPTION)
    # The fact table retains out-of-range years, so their difference could overflow an int.
    year_span = lead("year").over(window).cast("bigint") - lag("year").over(window)
    is_spike = col("kg") >= greatest("previous_kg", "next_kg") * factor
    is_dip = col("kg") * factor <= least("previous_kg", "next_kg")
    return (
        fact_coffee.filter(HAS_CONSUMPTION)
        .select(
            "country_id",
            "year",
            lag(kg).over(window).alias("previous_kg"),
            kg.alias("kg"),
            lead(kg).over(window).alias("next_kg"),
            year_span.alias("span"),
        )
        .withColumn("direction", when(is_spike, "spike").when(is_dip, "dip"))
        .filter(
            "span = 2 AND previous_kg > 0 AND next_kg > 0 AND direction IS NOT NULL"
        )
        .drop("span")
    )
