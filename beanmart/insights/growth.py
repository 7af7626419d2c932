"""Alternative growth metrics at the country and global level.

``reported`` refers to ``Model.reported``: all reported consumption values, with a ``latest_year`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lag,
    lead,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from beanmart.functions import measures
from beanmart.functions.measures import null_to_zero
from beanmart.functions.years import (
    country_year_window,
    global_year_window,
    value_at_year_offset,
)
from beanmart.plans import analytics
from beanmart.plans.analytics import (
    CONSUMPTION,
    GROWTH_COLUMNS,
    GROWTH_SPANS,
    HAS_CONSUMPTION,
)

LOOKBACK_YEARS = 10
MIN_FITTED_POINTS = 3


def growth_history(history: DataFrame) -> DataFrame:
    """Return the standard growth rates for every country-year with reported consumption."""
    return analytics.with_growth(history).select(
        "country_id", "year", CONSUMPTION, *GROWTH_COLUMNS
    )


def calendar_growth(history: DataFrame) -> DataFrame:
    """Return latest-year growth over exact calendar spans, plus the actual span of the standard five-year rate."""
    window = country_year_window()
    standard_span = col("year") - lag("year", 5).over(window)
    spans = history.filter(HAS_CONSUMPTION).withColumn(
        "standard_span_years", standard_span
    )
    rates = analytics.with_growth_since(
        spans,
        {
            span: value_at_year_offset(CONSUMPTION, -span, window)
            for span in GROWTH_SPANS
        },
    )
    latest_rows = analytics.latest_rows_per_country(rates).select(
        "country_id", "year", *GROWTH_COLUMNS, "standard_span_years"
    )
    return analytics.filter_to_latest_year(latest_rows).frame


def _base_year() -> Column:
    return col("latest_year") - LOOKBACK_YEARS


def fitted_growth(reported: DataFrame) -> DataFrame:
    """Fit a log-linear least-squares trend to each country's consumption over the last ten years."""
    log_kg = ln(CONSUMPTION)
    offset = col("year") - col("latest_year")
    return (
        reported.filter((col("year") >= _base_year()) & (col(CONSUMPTION) > 0))
        .groupBy("country_id")
        .agg(
            count("*").alias("points"),
            exp(regr_slope(log_kg, offset)).alias("yearly_factor"),
            exp(regr_intercept(log_kg, offset)).alias("fitted_latest_kg"),
        )
        .filter(col("points") >= MIN_FITTED_POINTS)
    )


def _get_base_and_latest_values(reported: DataFrame) -> DataFrame:
    """Return base-year and latest-year consumption and population for each country that reports in either year."""
    year_filters = {
        "base": col("year") == _base_year(),
        "latest": col("year") == col("latest_year"),
    }
    aggregates = [
        F.max(when(condition, col(column))).alias(f"{prefix}_{name}")
        for prefix, condition in year_filters.items()
        for name, column in (("kg", CONSUMPTION), ("population", "population"))
    ]
    return (
        reported.filter(year_filters["base"] | year_filters["latest"])
        .groupBy("country_id")
        .agg(*aggregates)
    )


def growth_contribution(reported: DataFrame) -> DataFrame:
    """Return each country's contribution to global growth over the last ten years, in percentage points."""
    world_base = (
        reported.filter(col("year") == _base_year()).agg(F.sum(CONSUMPTION)).scalar()
    )
    change = null_to_zero("latest_kg") - null_to_zero("base_kg")
    status = (
        when(isnull("base_kg"), "entered")
        .when(isnull("latest_kg"), "left")
        .otherwise("both")
    )
    return _get_base_and_latest_values(reported).select(
        "country_id",
        "base_kg",
        "latest_kg",
        change.alias("change_kg"),
        measures.percent(change, world_base).alias("contribution_pct"),
        status.alias("status"),
    )


def growth_decomposition(reported: DataFrame) -> DataFrame:
    """Decompose each country's ten-year change into a population effect and a per-capita consumption effect.

    Each factor's change is weighted by the other's mean across both years, so the effects sum exactly to the total.
    """
    base_pop = col("base_population").cast("double")
    latest_pop = col("latest_population").cast("double")
    base_rate = measures.kg_per_capita("base_kg", base_pop)
    latest_rate = measures.kg_per_capita("latest_kg", latest_pop)
    return (
        _get_base_and_latest_values(reported)
        .filter("base_population > 0 AND latest_population > 0")
        .select(
            "country_id",
            (col("latest_kg") - col("base_kg")).alias("change_kg"),
            ((latest_pop - base_pop) * (base_rate + latest_rate) / 2).alias(
                "from_population_kg"
            ),
            ((latest_rate - base_rate) * (base_pop + latest_pop) / 2).alias(
                "from_habit_kg"
            ),
        )
    )


def like_for_like_trend(history: DataFrame) -> DataFrame:
    """Return global year-over-year growth for countries reporting in both years, with entry and exit counts."""
    has_previous_year = isnotnull("kg_before")
    by_year = (
        history.filter(HAS_CONSUMPTION)
        .withColumn(
            "kg_before", value_at_year_offset(CONSUMPTION, -1, country_year_window())
        )
        .groupBy("year")
        .agg(
            count("*").alias("countries"),
            count_if(has_previous_year).alias("paired_countries"),
            F.sum(when(has_previous_year, col(CONSUMPTION))).alias("current_kg"),
            F.sum("kg_before").alias("previous_kg"),
        )
    )
    paired_count = col("paired_countries")
    return by_year.select(
        "year",
        paired_count,
        (col("countries") - paired_count).alias("entered_countries"),
        (
            null_to_zero(value_at_year_offset("countries", -1, global_year_window()))
            - paired_count
        ).alias("left_countries"),
        "current_kg",
        "previous_kg",
        measures.percent_change("current_kg", "previous_kg").alias("like_for_like_pct"),
    )


def entry_timing(trend: DataFrame) -> DataFrame:
    """Return one row with the ten-year change in global consumption and whether growth is accelerating."""
    window = global_year_window()
    with_offsets = trend.withColumns(
        {
            "base_kg": value_at_year_offset(
                "world_consumption_kg", -LOOKBACK_YEARS, window
            ),
            "previous_yoy_pct": lag("yoy_pct").over(window),
            "next_year": lead("year").over(window),
        }
    )
    return with_offsets.filter("next_year IS NULL").select(
        col("year").alias("latest_year"),
        (col("year") - LOOKBACK_YEARS).alias("base_year"),
        measures.kg_to_million_bags("world_consumption_kg").alias("latest_m_bags"),
        measures.kg_to_million_bags("base_kg").alias("base_m_bags"),
        measures.percent_change("world_consumption_kg", "base_kg").alias("change_pct"),
        "yoy_pct",
        "previous_yoy_pct",
        (col("yoy_pct") > col("previous_yoy_pct")).alias("accelerating"),
    )
