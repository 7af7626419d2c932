"""Analysis entry points. Each takes a Spark session and a folder containing a built warehouse or raw Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanmart.dashboard.views import DEFAULT_RECOMMENDATION_LIMIT
from beanmart.insights import demand, forecast, growth, ranking, segments, supply
from beanmart.plans.model import Model, open_model
from beanmart.runtime import checkpoint
from beanmart.warehouse.tables import (
    FACT_COFFEE,
    FACT_POPULATION,
    GLOBAL_TREND,
    MARKET_SCORE,
)


def _open_demand_model(spark: SparkSession, folder: str) -> Model:
    return open_model(spark, folder, demand_only=True)


def growth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year change and five- and ten-year CAGR for every country and year, not just the latest."""
    return growth.growth_history(_open_demand_model(spark, folder).history)


def calendar_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return latest-year growth over exact calendar spans, showing where the standard rate spans missing years."""
    return growth.calendar_growth(_open_demand_model(spark, folder).history)


def fitted_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's growth by regression over the last ten years, which is more stable than using two endpoints."""
    return growth.fitted_growth(_open_demand_model(spark, folder).reported)


def growth_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the ten-year change in global consumption to individual countries."""
    return growth.growth_contribution(_open_demand_model(spark, folder).reported)


def growth_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each country's ten-year growth into population and per-capita consumption effects."""
    return growth.growth_decomposition(_open_demand_model(spark, folder).reported)


def like_for_like_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return like-for-like global growth, excluding changes in reporting coverage."""
    return growth.like_for_like_trend(_open_demand_model(spark, folder).history)


def entry_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return market entry timing indicators: the global ten-year change and whether growth is accelerating."""
    return growth.entry_timing(_open_demand_model(spark, folder)[GLOBAL_TREND])


def per_capita_last_known_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-capita consumption, forward-filling population for years that lack it, such as the latest coffee year."""
    model = _open_demand_model(spark, folder)
    return demand.per_capita_last_known_population(
        model[FACT_COFFEE], model[FACT_POPULATION]
    )


def per_capita_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much more each market would consume at the global per-capita average."""
    return demand.per_capita_headroom(_open_demand_model(spark, folder).latest.frame)


def approx_per_capita_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of per-capita consumption by year, for map legends and maturity bands."""
    return demand.approx_per_capita_quantiles(_open_demand_model(spark, folder).history)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated the latest year's demand is in the largest markets."""
    return demand.market_concentration(_open_demand_model(spark, folder).markets)


def all_time_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country-year's exact consumption rank across all countries and years."""
    return demand.all_time_ranks(_open_demand_model(spark, folder).history)


def supply_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of global demand in import-dependent markets, by year."""
    return supply.supply_exposure(open_model(spark, folder).history)


def supply_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's production, imports and exports with its consumption over time."""
    return supply.supply_balance(open_model(spark, folder)[FACT_COFFEE])


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time market scores and ranks for every year, with rank changes."""
    return ranking.score_history(_open_demand_model(spark, folder).history)


def score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest whether high-scoring markets grew more over the following five years."""
    return ranking.score_backtest(_open_demand_model(spark, folder).history)


def weight_sensitivity(
    spark: SparkSession, folder: str, places: int = DEFAULT_RECOMMENDATION_LIMIT
) -> DataFrame:
    """Show how the recommended markets (three by default) change with the weighting of size versus growth."""
    return ranking.weight_sensitivity(_open_demand_model(spark, folder).markets, places)


def size_versus_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's volume rank with its score rank and growth direction to show where size alone misleads."""
    return ranking.size_versus_score(_open_demand_model(spark, folder).markets)


def market_shortlist_tiers(
    spark: SparkSession, folder: str, tiers: int = ranking.SHORTLIST_TIERS
) -> DataFrame:
    """Shortlist markets without weights, using the first Pareto fronts (three by default) on size and growth."""
    return ranking.shortlist_tiers(
        _open_demand_model(spark, folder)[MARKET_SCORE], tiers
    )


def approx_market_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score all markets using approximate percentiles, for exploratory analysis of a very large panel."""
    return ranking.approx_market_score(_open_demand_model(spark, folder).markets.frame)


def market_segments(
    spark: SparkSession, folder: str, count: int = segments.DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Cluster markets into segments (four by default) of similar size, growth and maturity."""
    return segments.market_segments(_open_demand_model(spark, folder).markets, count)


def forecast_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's consumption from earlier years and return the predicted and actual values.

    Logs the forecast error alongside that of the naive last-value baseline.
    """
    predictions = checkpoint(
        forecast.forecast_latest_year(_open_demand_model(spark, folder).reported)
    ).frame
    forecast.log_accuracy(predictions)
    return predictions


def forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each market's consumption one year past the latest, using the model ``forecast_consumption`` evaluates."""
    return forecast.forecast_next_year(_open_demand_model(spark, folder).reported)
