"""Entry points for building individual model tables.

Each function derives its table from ``folder``, overwrites that table in ``warehouse_dir`` and returns the
stored rows. ``folder`` contains the raw Parquet sources or, for a core or analytics table, may be an existing
warehouse to read from. If ``warehouse_dir`` is omitted, a new warehouse is created in the shared scratch
directory. Use ``beanmart.jobs`` to build all tables in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanmart.plans import scoring, staging
from beanmart.plans.model import Model, open_model
from beanmart.quality import rejects
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import Table


def _replace(
    table: Table, spark: SparkSession, folder: str, warehouse_dir: str | None
) -> DataFrame:
    if table in tables.STAGING:
        model = Model(SourceFolder(spark, folder))
    else:
        model = open_model(
            spark,
            folder,
            demand_only=table in (tables.GLOBAL_TREND, tables.MARKET_GROWTH),
        )
    return Warehouse.at(spark, warehouse_dir).store(table, model.plan(table))


def stage_coffee(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned coffee data in kilograms and quarantine rows that cleaning drops or sets to null."""
    raw_df = SourceFolder(spark, folder).coffee
    warehouse = Warehouse.at(spark, warehouse_dir)
    warehouse.replace(
        {
            tables.COFFEE: staging.coffee(raw_df),
            tables.REJECTED_COFFEE_ROWS: rejects.invalid_coffee_rows(raw_df),
        }
    )
    return warehouse.read(tables.COFFEE)


def stage_population(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the population data, unpivoting all year columns present into one row per code and year."""
    return _replace(tables.POPULATION, spark, folder, warehouse_dir)


def stage_country_codes(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned country data, keeping the first row for each country."""
    return _replace(tables.COUNTRY_CODES, spark, folder, warehouse_dir)


def stage_crosswalk(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the normalised mapping from source codes to countries, keeping every entry."""
    return _replace(tables.COFFEE_CROSSWALK, spark, folder, warehouse_dir)


def dim_country(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the conformed country dimension shared by the coffee and population facts."""
    return _replace(tables.DIM_COUNTRY, spark, folder, warehouse_dir)


def fact_coffee(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of consumption, production, imports and exports per country and year."""
    return _replace(tables.FACT_COFFEE, spark, folder, warehouse_dir)


def fact_population(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the yearly population fact table for known countries. Duplicate country-year keys fail the job."""
    return _replace(tables.FACT_POPULATION, spark, folder, warehouse_dir)


def consumption_per_capita(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join coffee, population and country data into a panel with per-capita kilograms and a latest-year flag."""
    return _replace(tables.CONSUMPTION_PER_CAPITA, spark, folder, warehouse_dir)


def global_trend(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute global consumption by year, including per-capita values and year-over-year change."""
    return _replace(tables.GLOBAL_TREND, spark, folder, warehouse_dir)


def market_growth(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each country's year-over-year change and five- and ten-year CAGR as of the latest year."""
    return _replace(tables.MARKET_GROWTH, spark, folder, warehouse_dir)


def market_score(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str | None = None,
    size_weight_pct: int = scoring.SIZE_WEIGHT_PCT,
) -> DataFrame:
    """Rank all candidate markets by size and growth (weighted 60/40 by default) and add their supply position."""
    scores = scoring.market_score(open_model(spark, folder).markets, size_weight_pct)
    return Warehouse.at(spark, warehouse_dir).store(tables.MARKET_SCORE, scores)


def unmatched_codes(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the coffee and population codes that match no country, so that nothing is dropped silently."""
    return _replace(tables.UNMATCHED_CODES, spark, folder, warehouse_dir)


def validation_report(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a report of twelve named checks covering row counts, the latest year and unmatched codes."""
    return _replace(tables.VALIDATION_REPORT, spark, folder, warehouse_dir)
