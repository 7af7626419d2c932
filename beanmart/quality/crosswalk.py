"""Reports on the manually maintained crosswalk, where one bad entry can map a whole market to the wrong country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from beanmart.functions import cells
from beanmart.functions.measures import null_to_zero, sum_kg
from beanmart.operators.components import connected_components
from beanmart.operators.joins import salted_lookup, splittable_key
from beanmart.plans.core import code_usage, listed_codes
from beanmart.plans.staging import IS_CONSUMPTION
from beanmart.runtime import checkpoint

# Two names are a mismatch if their edit distance exceeds this fraction of the longer name's length.
MAX_EDIT_RATIO = 0.5


def audit(coffee: DataFrame, crosswalk: DataFrame, countries: DataFrame) -> DataFrame:
    """Return a ``status`` for each crosswalk code and the consumption overcounted due to multiple entries."""
    resolved_count = col("resolved_listings")
    status = (
        when(col("targets") > 1, "conflicting")
        .when(col("listings") > 1, "repeated")
        .when(~col("has_target"), "no target")
        .when(resolved_count == 0, "unknown target")
        .when(isnull("report_rows"), "unused")
        .otherwise("ok")
    )
    return (
        listed_codes(crosswalk, countries)
        .join(code_usage(coffee), "usda_code", "left")
        .select(
            "usda_code",
            "listings",
            resolved_count,
            null_to_zero("report_rows").alias("coffee_rows"),
            null_to_zero(
                when(resolved_count > 1, col("consumption_kg") * (resolved_count - 1))
            ).alias("extra_consumption_kg"),
            status.alias("status"),
        )
    )


def name_mismatches(
    crosswalk: DataFrame, countries: DataFrame, max_edit_ratio: float = MAX_EDIT_RATIO
) -> DataFrame:
    """Return crosswalk entries whose name differs too much from the target country's, with the edit ``distance``.

    A mistyped target that happens to be another country's code passes every other check.
    """
    mappings = (
        crosswalk.select("usda_code", "usda_name", col("iso3").alias("country_id"))
        .dropna()
        .distinct()
    )
    source_name = cells.comparable_name("usda_name")
    target_name = cells.comparable_name("country_name")
    return (
        salted_lookup(
            mappings, countries.select("country_id", "country_name"), "country_id"
        )
        .withColumn(
            "distance", cells.evaluate_once(levenshtein(source_name, target_name))
        )
        .filter(
            col("distance")
            > greatest(length(source_name), length(target_name)) * max_edit_ratio
        )
        .select(*mappings.columns, "country_name", "distance")
    )


def _countries_by_iso2(countries: DataFrame) -> DataFrame:
    """Return countries with a non-empty ``iso2``, aliased as ``usda_code`` to match against source codes."""
    return countries.filter("iso2 != ''").select(
        col("iso2").alias("usda_code"), "country_id", "country_name"
    )


def find_code_collisions(
    coffee: DataFrame, links: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find codes that map to one country but equal the ``iso2`` of another, with the affected consumption."""
    consumption_by_code = code_usage(coffee).select(
        splittable_key("usda_code", "usda_code"), "consumption_kg"
    )
    mapped_countries = (
        salted_lookup(
            links.drop("listings"),
            countries.select("country_id", "country_name"),
            "country_id",
        )
        .withColumnsRenamed(
            {"country_id": "true_country_id", "country_name": "true_name"}
        )
        .join(consumption_by_code, "usda_code", "left")
    )
    return (
        salted_lookup(_countries_by_iso2(countries), mapped_countries, "usda_code")
        .withColumnsRenamed(
            {"country_id": "mistaken_country_id", "country_name": "mistaken_name"}
        )
        .filter("true_country_id != mistaken_country_id")
        .select(
            "usda_code",
            "true_country_id",
            "mistaken_country_id",
            "true_name",
            "mistaken_name",
            "consumption_kg",
        )
    )


def collision_groups(links: DataFrame, countries: DataFrame) -> DataFrame:
    """Find the connected components of countries linked directly or transitively by code collisions.

    All countries that match a colliding code, by crosswalk or by ``iso2``, belong to one component. Each is
    therefore linked only to their minimum ``country_id``, which needs one edge per country instead of one per pair.
    """
    mapped_countries = links.select("usda_code", "country_id", lit(True).alias("owns"))
    iso2_countries = _countries_by_iso2(countries).select(
        "usda_code", "country_id", lit(False).alias("owns")
    )
    members = checkpoint(mapped_countries.unionByName(iso2_countries)).frame
    hubs = (
        members.groupBy("usda_code")
        .agg(
            F.min("country_id").alias("hub"),
            (bool_or("owns") & ~bool_and("owns")).alias("collides"),
        )
        .filter("collides")
    )
    edges = salted_lookup(members, hubs, "usda_code").withColumnsRenamed(
        {"country_id": "a", "hub": "b"}
    )
    column_renames = {
        "node": "country_id",
        "component": "group_id",
        "size": "group_size",
    }
    return connected_components(edges).withColumnsRenamed(column_renames)


def merged_code_overlaps(coffee: DataFrame, links: DataFrame) -> DataFrame:
    """Find country-years with consumption from multiple source codes, and identify the largest contributor."""
    volumes = (
        coffee.filter(IS_CONSUMPTION)
        .groupBy("usda_code", "year")
        .agg(sum_kg("value_kg").alias("kg"))
    )
    return (
        volumes.filter("kg IS NOT NULL")
        .join(links, "usda_code")
        .groupBy("country_id", "year")
        .agg(
            count("*").alias("codes"),
            F.sum("kg").alias("total_kg"),
            min_by("usda_code", struct(negative("kg"), "usda_code")).alias("main_code"),
            F.max("kg").alias("main_kg"),
        )
        .filter("codes > 1")
    )
