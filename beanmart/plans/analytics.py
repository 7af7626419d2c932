"""The analytics layer: the country-year panel, and global and per-country trends.

The *history* contains the panel's rows and measures. Country attributes cost an extra join and the latest-year
flag an extra pass, so functions that need neither accept a history. The panel is also a valid history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    lag,
    lead,
    map_from_entries,
    struct,
    try_divide,
)

from beanmart.functions import measures
from beanmart.functions.years import country_year_window, global_year_window
from beanmart.plans.core import VOLUME_COLUMNS, join_facts
from beanmart.runtime import CountedFrame, checkpoint

CONSUMPTION = "domestic_consumption_kg"
HAS_CONSUMPTION = f"{CONSUMPTION} IS NOT NULL"

COUNTRY_COLUMNS = ("country_id", "country_name", "iso2", "iso3", "lat", "lon")
GROWTH_SPANS = (1, 5, 10)
GROWTH_COLUMNS = ("yoy_pct", "cagr_5y_pct", "cagr_10y_pct")


def history(fact_coffee: DataFrame, fact_population: DataFrame) -> DataFrame:
    """Return one row per country and year present in both fact tables, with per-capita consumption in kilograms."""
    return _select_history_columns(join_facts(fact_population, fact_coffee))


def _select_history_columns(joined_df: DataFrame) -> DataFrame:
    per_capita = measures.kg_per_capita(CONSUMPTION, "population").alias(
        "per_capita_kg"
    )
    return joined_df.select(
        "country_id", "year", *VOLUME_COLUMNS, "population", per_capita
    )


def history_with_latest_year_flag(
    fact_coffee: DataFrame, fact_population: DataFrame
) -> DataFrame:
    """Return the history with ``is_latest_year``. The facts are read several times, so they should be materialized.

    Populations are collected into one map per country. The coffee rows are therefore shuffled once, by country,
    and that partitioning is reused for the country dimension join and for sorting the stored panel.
    """
    population_by_year = map_from_entries(
        collect_list(struct("year", "population"))
    ).alias("_by_year")
    joined_df = (
        fact_coffee.join(
            fact_population.groupBy("country_id").agg(population_by_year).hint("merge"),
            "country_id",
        )
        .filter("map_contains_key(_by_year, year)")
        .withColumn("population", expr("_by_year[year]"))
    )
    max_reported_year = last_reported_year(fact_coffee, fact_population)
    return _select_history_columns(joined_df).withColumn(
        "is_latest_year", col("year") == max_reported_year
    )


def last_reported_year(
    fact_coffee: DataFrame, fact_population: DataFrame
) -> int | None:
    """Return the latest year in which any country has both consumption and population data.

    This is almost always the latest year common to both facts, so earlier years are joined only as a fallback.
    """
    consumption_df = fact_coffee.filter(HAS_CONSUMPTION)

    def get_max_joined_year(year_filter: Column) -> int | None:
        return (
            join_facts(
                fact_population.filter(year_filter), consumption_df.filter(year_filter)
            )
            .agg(F.max("year"))
            .first()[0]
        )

    tagged_years_df = consumption_df.selectExpr("year", "1 AS side").union(
        fact_population.selectExpr("year", "2 AS side")
    )
    common_years_df = (
        tagged_years_df.groupBy("year")
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
    )
    max_common_year = common_years_df.agg(F.max("year")).first()[0]
    if (
        max_common_year is None
        or get_max_joined_year(col("year") == max_common_year) is not None
    ):
        return max_common_year
    return get_max_joined_year(col("year") < max_common_year)


def with_countries(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each country's name, codes and coordinates onto ``rows`` as the leading columns."""
    return countries.select(*COUNTRY_COLUMNS).join(rows, "country_id")


def consumption_per_capita(history: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the panel by adding country attributes to the output of ``history_with_latest_year_flag``.

    The latest year is the last with any consumption. A year with no population data yet is not in the history,
    so it is never flagged as the latest.
    """
    return with_countries(history, countries)


def latest_year(panel: DataFrame) -> int | None:
    """Return the year flagged as the latest in the panel, if any."""
    row = panel.filter("is_latest_year").select("year").first()
    return row.year if row else None


def latest_rows_per_country(consumption_df: DataFrame) -> DataFrame:
    """Return the latest history row for each country. All input rows must have non-null consumption."""
    return (
        consumption_df.withColumn("_next", lead("year").over(country_year_window()))
        .filter("_next IS NULL")
        .drop("_next")
    )


def filter_to_latest_year(latest_per_country_df: DataFrame) -> CountedFrame:
    """Filter the per-country latest rows to the overall latest year, without materializing the whole panel."""
    checkpointed = checkpoint(latest_per_country_df, latest=F.max("year"))
    return checkpointed.derive(
        checkpointed.frame.filter(col("year") == checkpointed.measured["latest"])
    )


def global_trend(history: DataFrame) -> DataFrame:
    """Aggregate world consumption by year: total, per capita across reporting countries, and year-over-year change.

    The change is relative to the previous available year, even across a gap.
    """
    return (
        history.filter(HAS_CONSUMPTION)
        .groupBy("year")
        .agg(
            measures.sum_kg(CONSUMPTION).alias("kg"),
            F.sum("population").alias("covered_population"),
        )
        .withColumn("previous_kg", lag("kg").over(global_year_window()))
        .select(
            "year",
            col("kg").alias("world_consumption_kg"),
            "covered_population",
            try_divide("kg", "covered_population").alias("world_per_capita_kg"),
            measures.percent_change("kg", "previous_kg").alias("yoy_pct"),
        )
    )


def with_growth_since(
    rows: DataFrame, lagged_consumption: Mapping[int, Column]
) -> DataFrame:
    """Add the three growth columns, given the lagged consumption for each span in ``GROWTH_SPANS``."""
    baseline_exprs = {f"_before_{span}": kg for span, kg in lagged_consumption.items()}
    growth_exprs = {
        "yoy_pct": measures.percent_change(CONSUMPTION, "_before_1"),
        "cagr_5y_pct": measures.cagr_percent(CONSUMPTION, "_before_5", years=5),
        "cagr_10y_pct": measures.cagr_percent(CONSUMPTION, "_before_10", years=10),
    }
    return (
        rows.withColumns(baseline_exprs).withColumns(growth_exprs).drop(*baseline_exprs)
    )


def with_growth(history: DataFrame) -> DataFrame:
    """Return rows with non-null consumption, adding year-over-year change and five- and ten-year CAGR.

    Lags are measured in rows, not calendar years, so a gap in a country's history lengthens the period.
    """
    window = country_year_window()
    lagged_consumption = {
        span: lag(CONSUMPTION, span).over(window) for span in GROWTH_SPANS
    }
    return with_growth_since(history.filter(HAS_CONSUMPTION), lagged_consumption)


def market_growth(latest: DataFrame) -> DataFrame:
    """Select each reporting country's growth metrics from latest-year rows that already have the growth columns."""
    return latest.select(
        "country_id",
        "country_name",
        "year",
        CONSUMPTION,
        "per_capita_kg",
        *GROWTH_COLUMNS,
    )
