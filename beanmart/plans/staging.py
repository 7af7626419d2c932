"""Staging layer: clean each raw source, cast its columns and reshape it to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beanmart.functions import cells
from beanmart.functions.measures import units_to_kg
from beanmart.operators.keys import first_by_key
from beanmart.operators.reshape import explode_years

# Maps each coffee attribute used by the model to its volume column.
VOLUMES = {
    "Domestic Consumption": "domestic_consumption_kg",
    "Production": "production_kg",
    "Imports": "imports_kg",
    "Exports": "exports_kg",
}

IS_CONSUMPTION = "attribute = 'Domestic Consumption'"


def filter_volume_reports(raw_df: DataFrame) -> DataFrame:
    """Return the raw coffee rows whose attribute exactly matches a key of ``VOLUMES``."""
    return raw_df.filter(col("attribute_description").isin(*VOLUMES))


def coffee(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per reported volume with a code and an integer year, passing through the ``keep`` columns.

    Unparseable values become null and their rows are retained. Rows are not deduplicated.
    """
    return (
        filter_volume_reports(raw_df)
        .select(
            cells.evaluate_once(cells.code("country_code")).alias("usda_code"),
            cells.text("country_name").alias("usda_name"),
            cells.evaluate_once(cells.whole_number("market_year")).alias("year"),
            col("attribute_description").alias("attribute"),
            cells.number("reported_value").alias("value"),
            *keep,
        )
        .filter("usda_code IS NOT NULL AND year IS NOT NULL")
        .withColumn("value_kg", units_to_kg("value"))
    )


def cluster_by_code(reports: DataFrame) -> DataFrame:
    """Cluster cleaned coffee rows by code for storage, splitting skewed codes across multiple files.

    Source data is ordered by year, so with many codes partial aggregation has little effect and each task
    shuffles most of its rows. Shuffling once here lets every later aggregation by code reduce its input map-side.
    The order of the codes is irrelevant, and sorting by hash is faster than sorting by string.
    """
    return reports.hint("rebalance", "usda_code").sortWithinPartitions(
        F.hash("usda_code")
    )


def population(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per source row and year with a numeric value. Aggregates and null codes are retained."""
    id_columns = {
        "iso3": cells.evaluate_once(cells.code("country_code")),
        "country_name_src": cells.text("country_name"),
    }
    return (
        explode_years(wide_df.withColumns(id_columns), list(id_columns))
        .select(
            *id_columns,
            "year",
            cells.evaluate_once(cells.truncated_number("cell")).alias("population"),
        )
        .filter("population IS NOT NULL")
    )


def clean_country_rows(raw_df: DataFrame) -> DataFrame:
    """Clean every row of the country file, preserving ``line_no``."""
    return raw_df.withColumns(
        {
            "lat": cells.get_csv_field("geo_point_2d", 0),
            "lon": cells.get_csv_field("geo_point_2d", 1),
        }
    ).select(
        "line_no",
        cells.code("iso2_code").alias("iso2"),
        cells.evaluate_once(cells.code("iso3_code")).alias("iso3"),
        cells.whole_number("onu_code").alias("onu_code"),
        cells.text("label_en").alias("country_name"),
        cells.number("lat").alias("lat"),
        cells.number("lon").alias("lon"),
    )


def deduplicate_country_rows(rows: DataFrame) -> DataFrame:
    """Return the first cleaned country row, in file order, for each non-null ``iso3``."""
    return first_by_key(rows.filter("iso3 IS NOT NULL"), ["iso3"], ["line_no"])


def country_codes(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate the country file, taking all columns from each country's first row."""
    return deduplicate_country_rows(clean_country_rows(raw_df)).drop("line_no")


def crosswalk(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise the mapping from source codes to ``iso3`` without dropping or merging entries."""
    return raw_df.select(
        cells.evaluate_once(cells.code("usda_code")).alias("usda_code"),
        cells.text("usda_name").alias("usda_name"),
        cells.evaluate_once(cells.code("iso3")).alias("iso3"),
        cells.text("note").alias("note"),
        *keep,
    )
