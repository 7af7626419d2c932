"""Demand distribution metrics: per capita, by country and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    last,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
)

from beanmart.functions import measures
from beanmart.functions.years import country_year_window, cumulative_window
from beanmart.operators.ordering import with_ranks, with_running_aggregates
from beanmart.plans.analytics import CONSUMPTION, HAS_CONSUMPTION
from beanmart.plans.core import join_facts
from beanmart.plans.scoring import IS_MARKET
from beanmart.runtime import CountedFrame, checkpoint

LEGEND_PERCENTILES = (10, 25, 50, 75, 90)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def per_capita_last_known_population(
    fact_coffee_df: DataFrame, fact_population_df: DataFrame
) -> DataFrame:
    """Compute per-capita consumption using each country's last known positive population, with no lookback limit.

    The as-of join is implemented as a per-country window over both fact tables, avoiding a range join on year.
    """
    window = cumulative_window(country_year_window())

    def forward_fill(column: str) -> Column:
        return last(when(col("population") > 0, col(column)), ignorenulls=True).over(
            window
        )

    return (
        join_facts(fact_population_df, fact_coffee_df.filter(HAS_CONSUMPTION), "full")
        .select(
            "country_id",
            "year",
            CONSUMPTION,
            forward_fill("year").alias("population_year"),
            forward_fill("population").alias("population"),
        )
        .filter(HAS_CONSUMPTION)
        .withColumn("per_capita_kg", measures.kg_per_capita(CONSUMPTION, "population"))
    )


def per_capita_headroom(latest_df: DataFrame) -> DataFrame:
    """Compute each market's additional demand if it reached the world per-capita average.

    ``latest_df`` must contain all latest-year rows that have a consumption value.
    """
    world_average = latest_df.agg(
        try_divide(F.sum(CONSUMPTION), F.sum("population"))
    ).scalar()
    kg = col(CONSUMPTION)
    shortfall = col("world_per_capita_kg") * col("population") - kg
    headroom = when(shortfall < 0, 0).otherwise(shortfall)
    return (
        latest_df.filter(IS_MARKET)
        .withColumn("world_per_capita_kg", world_average)
        .select(
            "country_id",
            "country_name",
            "population",
            "per_capita_kg",
            "world_per_capita_kg",
            headroom.alias("headroom_kg"),
            ((kg + headroom) / kg).alias("potential_multiple"),
        )
    )


def approx_per_capita_quantiles(history_df: DataFrame) -> DataFrame:
    """Approximate five percentiles of per-capita consumption across countries per year. Only sketches are shuffled."""
    quantiles = percentile_approx(
        "per_capita_kg", [pct / 100 for pct in LEGEND_PERCENTILES], QUANTILE_ACCURACY
    )
    quantiles_by_pct = map_from_arrays(lit(list(LEGEND_PERCENTILES)), quantiles)
    return (
        history_df.filter("per_capita_kg IS NOT NULL")
        .groupBy("year")
        .agg(count("*").alias("countries"), quantiles_by_pct.alias("by_pct"))
        .select("year", "countries", explode("by_pct").alias("pct", "per_capita_kg"))
        .select("year", "pct", "countries", "per_capita_kg")
    )


def market_concentration(markets: CountedFrame) -> DataFrame:
    """Rank markets by descending consumption and compute their individual and cumulative shares of the total."""
    kg = col(CONSUMPTION)
    market_sizes = markets.derive(markets.frame.select("country_id", kg))
    cumulative_df = with_running_aggregates(
        market_sizes,
        order=[-kg, col("country_id")],
        sums={"position": lit(1), "reached_kg": kg},
    )
    return cumulative_df.withColumn(
        "total_kg", market_sizes.frame.agg(F.sum(kg)).scalar()
    ).select(
        "country_id",
        "position",
        kg,
        measures.percent(kg, "total_kg").alias("share_pct"),
        measures.percent("reached_kg", "total_kg").alias("cumulative_share_pct"),
    )


def all_time_ranks(history_df: DataFrame) -> DataFrame:
    """Compute the exact percentile and dense rank of each consumption value across all countries and years."""
    consumption_df = history_df.filter(HAS_CONSUMPTION).select(
        "country_id", "year", CONSUMPTION
    )
    return with_ranks(checkpoint(consumption_df), {"volume": col(CONSUMPTION)}).select(
        *consumption_df.columns,
        measures.percentile_rank("volume_below", "ranked_rows").alias("percentile"),
        "volume_rank",
    )
