"""The core layer: the country dimension, and the coffee and population fact tables keyed by it.

The coffee source uses its own codes, many of which look like the ISO code of a different country. Coffee rows
are therefore mapped to countries only through the crosswalk. Trade blocs and population aggregates have no
row in the dimension, so they are filtered out.

The crosswalk and the dimension grow with the data, so no join here uses a broadcast hint: Spark broadcasts a
side when it is small. Coffee rows are aggregated before the join, which reduces a hot code to one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from beanmart.functions.measures import sum_kg
from beanmart.operators.joins import anti_join, splittable_key, weigh
from beanmart.operators.reshape import pivot_sums
from beanmart.plans.staging import IS_CONSUMPTION, VOLUMES
from beanmart.warehouse.tables import COUNTRY_YEAR

VOLUME_COLUMNS = tuple(VOLUMES.values())


def dim_country(country_codes: DataFrame) -> DataFrame:
    """Build the conformed country dimension for the coffee and population facts; ``country_id`` is the ``iso3``."""
    return country_codes.filter("iso3 IS NOT NULL").select(
        splittable_key("iso3", "country_id"), "*"
    )


def _count_crosswalk_entries(crosswalk: DataFrame) -> DataFrame:
    return (
        crosswalk.filter("usda_code IS NOT NULL")
        .groupBy("usda_code", "iso3")
        .agg(count("*").alias("listings"))
    )


def code_links(crosswalk: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each ``usda_code`` to ``country_id`` mapping, with its crosswalk entry count in ``listings``."""
    mappings_df = _count_crosswalk_entries(crosswalk).withColumnRenamed(
        "iso3", "country_id"
    )
    return mappings_df.join(countries, "country_id", "left_semi")


def listed_codes(crosswalk: DataFrame, countries: DataFrame) -> DataFrame:
    """Count crosswalk entries per ``usda_code``: in total (``listings``) and matching a country (``resolved_listings``).

    ``targets`` counts the code's distinct ``iso3`` values, including null; ``has_target`` is false if all are null.
    """
    return (
        _count_crosswalk_entries(crosswalk)
        .join(countries.select("country_id"), col("iso3") == col("country_id"), "left")
        .groupBy("usda_code")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum(when(isnull("country_id"), 0).otherwise(col("listings"))).alias(
                "resolved_listings"
            ),
            count("*").alias("targets"),
            (count("iso3") > 0).alias("has_target"),
        )
    )


def code_usage(coffee: DataFrame) -> DataFrame:
    """Summarize each source code: row count (``report_rows``), total ``consumption_kg``, and first and last year."""
    return coffee.groupBy("usda_code").agg(
        count("*").alias("report_rows"),
        F.sum(when(expr(IS_CONSUMPTION), col("value_kg"))).alias("consumption_kg"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def code_volumes(coffee: DataFrame) -> DataFrame:
    """Pivot the four volumes into columns, with one row per source code and year."""
    return pivot_sums(coffee, ["usda_code", "year"], "attribute", "value_kg", VOLUMES)


def country_totals(volumes: DataFrame, times: str | None = None) -> DataFrame:
    """Sum the four volumes per country and year, optionally weighting each row by the column named in ``times``."""
    weight = col(times) if times else 1
    return volumes.groupBy(*COUNTRY_YEAR).agg(
        *(sum_kg(col(name) * weight).alias(name) for name in VOLUME_COLUMNS)
    )


def fact_coffee(coffee: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Build the coffee fact table: the four volumes per country and year, null where a volume has no values.

    Codes that map to the same country are summed, and a code with two crosswalk entries is counted twice.
    """
    return country_totals(
        code_volumes(coffee).join(mappings_df, "usda_code"), times="listings"
    )


def fact_population(
    population: DataFrame, countries: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Build the yearly population fact table for countries in the dimension, without aggregating or deduplicating.

    If ``is_materialized``, the input is first scanned for codes missing from the dimension. As long as there are
    few of those, the population rows are not shuffled, regardless of the size of the dimension.
    """
    population_df = population.select(
        col("iso3").alias("country_id"), "year", "population"
    )
    if not is_materialized:
        return population_df.join(countries, "country_id", "left_semi")
    non_null_df = population_df.filter("country_id IS NOT NULL")
    unmatched_codes_df = (
        non_null_df.select("country_id")
        .distinct()
        .join(countries, "country_id", "left_anti")
    )
    return anti_join(non_null_df, weigh(unmatched_codes_df), ["country_id"])


def join_facts(
    population: DataFrame, coffee: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the two fact tables on country and year, a key that is unique on both sides.

    Uses a sort-merge hint: Spark estimates the population's size from its smaller wide-format source, and would
    otherwise broadcast far too much data.
    """
    return population.hint("merge").join(coffee, list(COUNTRY_YEAR), how)
