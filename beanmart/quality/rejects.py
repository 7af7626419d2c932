"""Reports on rows and cells rejected during cleaning, and on duplicates that cleaning does not remove."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, struct, when

from beanmart.functions import cells
from beanmart.functions.measures import null_to_zero
from beanmart.operators.joins import salted_lookup
from beanmart.operators.keys import (
    KEY_COUNT_COLUMN,
    find_invalid_keys,
    count_rows_per_key,
)
from beanmart.operators.reshape import explode_years, union_by_name
from beanmart.plans import staging
from beanmart.sources.raw import Sources

COUNTRY_DETAILS = ("iso2", "onu_code", "country_name", "lat", "lon")


def invalid_coffee_rows(raw_df: DataFrame) -> DataFrame:
    """Return invalid volume rows with their raw values and the first applicable ``reason``.

    Rows without a valid code or year are ``dropped`` from staging; rows that only lack a valid value are retained.
    """
    reason = (
        when(cells.is_missing("country_code"), "missing code")
        .when(cells.is_missing("market_year"), "missing year")
        .when(isnull(cells.whole_number("market_year")), "bad year")
        .when(cells.is_missing("reported_value"), "missing value")
        .when(isnull(cells.number("reported_value")), "bad value")
    )
    return (
        staging.filter_volume_reports(raw_df)
        .select(
            "country_code", "market_year", "attribute_description", "reported_value"
        )
        .withColumn("reason", cells.evaluate_once(reason))
        .filter("reason IS NOT NULL")
        .withColumn("dropped", ~col("reason").isin("missing value", "bad value"))
    )


def invalid_population_cells(wide_df: DataFrame) -> DataFrame:
    """Return non-empty population cells that are unparseable or not positive, and so unusable as a denominator."""
    reason = when(isnull("population"), "unreadable").otherwise("not positive")
    return (
        explode_years(wide_df, ["country_code"])
        .filter(~cells.is_missing("cell"))
        .withColumn("population", cells.evaluate_once(cells.truncated_number("cell")))
        .filter(null_to_zero("population") <= 0)
        .select("country_code", "year", "cell", reason.alias("reason"))
    )


def discarded_country_rows(raw_df: DataFrame) -> DataFrame:
    """Return each country row dropped in staging and whether it ``differs`` from the retained row."""
    cleaned = staging.clean_country_rows(raw_df).select(
        "line_no", "iso3", struct(*COUNTRY_DETAILS).alias("details")
    )
    deduplicated = staging.deduplicate_country_rows(cleaned).withColumnsRenamed(
        {"line_no": "kept_line_no", "details": "kept_details"}
    )
    has_code = isnotnull("iso3")
    return (
        salted_lookup(cleaned, deduplicated, "iso3", "left")
        .filter("iso3 IS NULL OR line_no != kept_line_no")
        .select(
            "line_no",
            "iso3",
            when(has_code, "repeated").otherwise("no iso3").alias("reason"),
            "kept_line_no",
            when(has_code, ~equal_null("details", "kept_details")).alias("differs"),
        )
    )


def key_violations(sources: Sources) -> DataFrame:
    """Find null and duplicate keys in the four cleaned sources before they fail a load or inflate totals."""
    keys_by_table = {
        "coffee": staging.coffee(sources.coffee).select(
            col("usda_code").alias("code"), "year", "attribute"
        ),
        "population": staging.population(sources.population).select(
            col("iso3").alias("code"), "year"
        ),
        "crosswalk": staging.crosswalk(sources.crosswalk).select(
            col("usda_code").alias("code")
        ),
        "country_list": staging.clean_country_rows(sources.countries).select(
            col("iso3").alias("code")
        ),
    }
    violations = union_by_name(
        find_invalid_keys(keys, keys.columns).select(lit(name).alias("table_name"), "*")
        for name, keys in keys_by_table.items()
    )
    return violations.withColumn(
        "problem", when(isnull("code"), "null key").otherwise("repeated")
    )


def summarize_duplicate_reports(raw_df: DataFrame) -> DataFrame:
    """Return the row count and volume from exact duplicates of raw rows, per code and attribute.

    The model sums duplicates. For k identical rows, k - 1 are counted as surplus here.
    """
    distinct_rows = count_rows_per_key(
        staging.filter_volume_reports(raw_df), raw_df.columns
    )
    row_count = col(KEY_COUNT_COLUMN)
    kg = null_to_zero("value_kg")
    return (
        staging.coffee(distinct_rows, keep=[KEY_COUNT_COLUMN])
        .groupBy("usda_code", "attribute")
        .agg(
            F.sum(row_count).alias("all_rows"),
            F.sum(row_count * kg).alias("all_kg"),
            F.sum(row_count - 1).alias("surplus_rows"),
            F.sum(when(row_count > 1, (row_count - 1) * kg)).alias("surplus_kg"),
        )
        .filter("surplus_rows > 0")
    )
