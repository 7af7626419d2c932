"""Reports on codes that match no country, with suggestions based on fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from beanmart.functions import cells
from beanmart.operators.joins import salted_lookup
from beanmart.operators.keys import last_by_key
from beanmart.operators.ordering import top_rows
from beanmart.operators.similarity import find_nearest_names
from beanmart.runtime import checkpoint

NO_TARGET = "coffee_no_iso3"
UNKNOWN_TARGET = "coffee_iso3_not_in_dim"
UNKNOWN_POPULATION_CODE = "population_not_in_dim"

PREVIEW_CODES = 25


def unknown_population_codes(population: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct non-null population codes that match no country, mostly regions and income groups."""
    codes = population.select(col("iso3").alias("code")).dropna().distinct()
    return codes.join(countries, col("code") == col("country_id"), "left_anti")


def code_lists(
    coffee: DataFrame, population: DataFrame, crosswalk: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return unmatched codes, each labelled in ``list_name`` with one of three failure categories.

    The cleaned ``crosswalk`` must include ``line_no``, because only the last entry for each code is used here.
    """
    last_mappings = last_by_key(
        crosswalk.select("usda_code", "iso3", "line_no"), ["usda_code"], ["line_no"]
    )
    coffee_mappings = (
        coffee.select("usda_code").distinct().join(last_mappings, "usda_code", "left")
    )
    has_target = col("iso3") != ""
    coffee_codes = coffee_mappings.select(
        when(has_target, UNKNOWN_TARGET).otherwise(NO_TARGET).alias("list_name"),
        when(has_target, col("iso3")).otherwise(col("usda_code")).alias("code"),
    )
    population_codes = population.select(
        lit(UNKNOWN_POPULATION_CODE).alias("list_name"), col("iso3").alias("code")
    )
    matches_country = (col("code") == col("country_id")) & (
        col("list_name") != NO_TARGET
    )
    return (
        coffee_codes.unionByName(population_codes)
        .dropna()
        .distinct()
        .join(countries, matches_country, "left_anti")
    )


def preview_codes(codes: DataFrame, limit: int = PREVIEW_CODES) -> DataFrame:
    """Return the first ``limit`` codes in code point order, with the total code count on each row."""
    checkpointed = checkpoint(codes)
    summary_columns = {
        "total_codes": lit(checkpointed.rows).cast("bigint"),
        "has_more": lit(checkpointed.rows > limit),
    }
    return top_rows(checkpointed.frame, ["code"], limit, "position").withColumns(
        summary_columns
    )


def suggest_countries(unmatched: DataFrame, countries: DataFrame) -> DataFrame:
    """Fuzzy match each named unmatched code to the closest country name within edit distance 2, or null if none."""
    normalised = unmatched.filter("source_name IS NOT NULL").withColumn(
        "name", cells.comparable_name("source_name")
    )
    source_names = checkpoint(normalised).frame
    candidates = countries.filter("country_name IS NOT NULL").select(
        cells.comparable_name("country_name").alias("name"),
        struct("country_id", "country_name").alias("candidate"),
    )
    suggestions = salted_lookup(
        source_names, find_nearest_names(source_names, candidates), "name", "left"
    )
    return suggestions.select("code", "source_name", "candidate.*", "distance")
