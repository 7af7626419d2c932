"""Transformations from analytics tables to dashboard views. Filters and top-k run in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from beanmart.functions.measures import kg_to_million_bags
from beanmart.operators.ordering import top_rows, with_running_aggregates
from beanmart.operators.reshape import melt
from beanmart.plans.analytics import CONSUMPTION
from beanmart.plans.core import VOLUME_COLUMNS
from beanmart.runtime import checkpoint

# Dashboard display labels mapped to their source columns.
TREND_SERIES = {"Consumption (kg)": "world_consumption_kg", "YoY %": "yoy_pct"}
MAP_METRICS = {
    "Total consumption": CONSUMPTION,
    "Per-capita consumption": "per_capita_kg",
}
DRILLDOWN_METRICS = {
    "Consumption": CONSUMPTION,
    "Production": "production_kg",
    "Imports": "imports_kg",
}

DEFAULT_RANKING_LIMIT = 15
DEFAULT_RECOMMENDATION_LIMIT = 3

# Markets can share a rank, so country_id is the tiebreaker.
RANK_ORDER = ("market_rank", "country_id")


def headline_kpis(trend_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return one row with the latest world consumption, YoY change and top market, or no rows if the trend is empty."""
    top_market = scores_df.agg(F.min(struct(*RANK_ORDER, "country_name"))).scalar()
    latest_df = trend_df.orderBy(desc("year")).limit(1)
    return latest_df.withColumn("top", top_market).select(
        col("year").alias("latest_year"),
        kg_to_million_bags("world_consumption_kg").alias("world_m_bags"),
        col("yoy_pct").alias("world_yoy_pct"),
        col("top.country_id").alias("top_country_id"),
        col("top.country_name").alias("top_market"),
    )


def trend_chart_series(trend_df: DataFrame) -> DataFrame:
    """Unpivot the trend into consumption and YoY series. The YoY series omits years with a null change."""
    return melt(trend_df, ["year"], TREND_SERIES, "series", "value").select(
        "series", "year", "value"
    )


def demand_map(
    panel_df: DataFrame, metrics: Sequence[str] = tuple(MAP_METRICS)
) -> DataFrame:
    """Return the latest-year value of each requested metric by country, keeping null values."""
    if unknown_metrics := set(metrics) - MAP_METRICS.keys():
        raise ValueError(
            f"unknown map metrics {sorted(unknown_metrics)}: choose from {list(MAP_METRICS)}"
        )
    id_cols = ["iso3", "country_name", "year"]
    metric_cols = {metric: MAP_METRICS[metric] for metric in metrics}
    unpivoted_df = melt(
        panel_df.filter("is_latest_year"),
        id_cols,
        metric_cols,
        "metric",
        "value",
        keep_nulls=True,
    )
    return unpivoted_df.select("metric", *id_cols, "value")


def top_markets(scores_df: DataFrame, count: int = DEFAULT_RANKING_LIMIT) -> DataFrame:
    """Return the top-ranked markets with their volume and supply position."""
    return top_rows(scores_df, RANK_ORDER, count, "position").select(
        "position",
        "market_rank",
        "country_id",
        col("country_name").alias("market"),
        kg_to_million_bags(CONSUMPTION).alias("consumption_m_bags"),
        col("supply_position").alias("supply"),
    )


def recommended_markets(
    scores_df: DataFrame, count: int = DEFAULT_RECOMMENDATION_LIMIT
) -> DataFrame:
    """Return the markets recommended for entry with their supporting metrics."""
    return top_rows(scores_df, RANK_ORDER, count, "place").select(
        "place",
        "country_id",
        "country_name",
        kg_to_million_bags(CONSUMPTION).alias("consumption_m_bags"),
        "per_capita_kg",
        "cagr_5y_pct",
        "size_score",
        "growth_score",
        "composite_score",
        "supply_position",
    )


def default_country(panel_df: DataFrame, scores_df: DataFrame) -> str | None:
    """Return the default drill-down country name: the top market, falling back to the first name in sort order."""
    top_market = scores_df.orderBy(*RANK_ORDER).select("country_name").first()
    if top_market and top_market.country_name is not None:
        return top_market.country_name
    return panel_df.agg(F.min("country_name")).first()[0]


def country_options(panel_df: DataFrame, default_name: str | None) -> DataFrame:
    """Return the distinct country names numbered in code point order, flagging the default selection."""
    name_col = col("country_name")
    distinct_names = checkpoint(panel_df.select(name_col).dropna().distinct())
    return with_running_aggregates(
        distinct_names, [name_col], sums={"position": lit(1)}
    ).withColumn("is_default", name_col == default_name)


def drilldowns(panel_df: DataFrame) -> DataFrame:
    """Unpivot consumption, production and imports by country and year, dropping null names and volumes."""
    named_countries_df = panel_df.filter("country_name IS NOT NULL")
    return melt(
        named_countries_df,
        ["country_id", "country_name", "year"],
        DRILLDOWN_METRICS,
        "metric",
        "kg",
    )


def country_drilldown(panel_df: DataFrame, country_name: str | None) -> DataFrame:
    """Return the drill-down series for all countries whose name exactly matches ``country_name``."""
    return drilldowns(panel_df.filter(col("country_name") == country_name))


def panel_lookups(panel_df: DataFrame, country_ids: Sequence[str]) -> DataFrame:
    """Union the latest-year rows with the rows for ``country_ids``, tagged by a ``lookup`` column.

    The 'latest' lookup filters on the partition column; the 'country' lookup filters on the files' sort key.
    """
    output_cols = [
        "country_id",
        "year",
        "country_name",
        *VOLUME_COLUMNS,
        "population",
        "per_capita_kg",
        "is_latest_year",
    ]
    latest_df = panel_df.filter("is_latest_year").select(
        lit("latest").alias("lookup"), *output_cols
    )
    return latest_df.union(
        panel_df.filter(col("country_id").isin(list(country_ids))).select(
            lit("country"), *output_cols
        )
    )
