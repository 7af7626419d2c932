"""Coverage reports on the volumes, years and countries excluded from the analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from beanmart.functions.measures import null_to_zero, percent
from beanmart.operators.reshape import melt, union_by_name
from beanmart.plans import core
from beanmart.plans.analytics import CONSUMPTION, HAS_CONSUMPTION
from beanmart.plans.staging import VOLUMES
from beanmart.runtime import checkpoint

# A HyperLogLog sketch with 2**14 buckets estimates distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def volume_reconciliation(
    coffee: DataFrame, links: DataFrame, fact_population: DataFrame
) -> DataFrame:
    """Reconcile staged volumes against the panel for each year and attribute.

    ``staged_kg - unmatched_kg + extra_kg = no_population_kg + panel_kg``. The left side is aggregated by source
    code and the right side by country, so the equation validates the joins between them.
    """
    by_code = checkpoint(
        core.code_volumes(coffee.withColumn("value_kg", null_to_zero("value_kg")))
    ).frame
    mapping_counts = links.groupBy("usda_code").agg(F.sum("listings").alias("times"))
    staged_volumes = by_code.join(mapping_counts, "usda_code", "left").withColumn(
        "times", null_to_zero("times")
    )
    by_country = core.country_totals(by_code.join(links, "usda_code"), times="listings")
    mapped_volumes = core.join_facts(fact_population, by_country, "right").withColumn(
        "in_panel", isnotnull("population")
    )

    def sum_kg_if(condition: Column, weight: Column | int = 1) -> Column:
        return null_to_zero(F.sum(when(condition, col("kg") * weight)))

    mapping_count = col("times")
    in_panel = col("in_panel")
    return (
        melt(
            union_by_name([staged_volumes, mapped_volumes]),
            ["year", "times", "in_panel"],
            VOLUMES,
            "attribute",
            "kg",
        )
        .groupBy("year", "attribute")
        .agg(
            sum_kg_if(mapping_count >= 0).alias("staged_kg"),
            sum_kg_if(mapping_count == 0).alias("unmatched_kg"),
            sum_kg_if(mapping_count > 1, weight=mapping_count - 1).alias("extra_kg"),
            sum_kg_if(~in_panel).alias("no_population_kg"),
            sum_kg_if(in_panel).alias("panel_kg"),
        )
    )


def coverage_by_year(fact_coffee: DataFrame, fact_population: DataFrame) -> DataFrame:
    """Count countries with consumption, population and both per year. The latest year with both is used for scoring."""
    counts = (
        core.join_facts(fact_population, fact_coffee, "full")
        .groupBy("year")
        .agg(
            count(CONSUMPTION).alias("with_consumption"),
            count("population").alias("with_population"),
            count_if(isnotnull(CONSUMPTION) & isnotnull("population")).alias(
                "with_both"
            ),
        )
        .withColumn("covered_pct", percent("with_both", "with_consumption"))
    )
    checkpointed = checkpoint(
        counts, latest=F.max(when(col("with_both") > 0, col("year")))
    )
    return checkpointed.frame.withColumn(
        "is_reference_year", col("year").eqNullSafe(checkpointed.measured["latest"])
    )


def _outer_join_facts(fact_coffee: DataFrame, fact_population: DataFrame) -> DataFrame:
    """Full outer join non-null consumption (aliased as ``kg``) with population on country and year."""
    joined = core.join_facts(
        fact_population, fact_coffee.filter(HAS_CONSUMPTION), "full"
    )
    return joined.select(
        "country_id", "year", col(CONSUMPTION).alias("kg"), "population"
    )


def markets_without_population(
    fact_coffee: DataFrame, fact_population: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find countries with consumption but no population in years for which other countries have population data."""
    year = col("year")
    lacks_population = isnull("population")
    # The collected set is bounded by the number of year columns in the population file.
    checkpointed = checkpoint(
        _outer_join_facts(fact_coffee, fact_population),
        years=collect_set(when(~lacks_population, year)),
    )
    coverage_gaps = (
        checkpointed.frame.filter(year.isin(checkpointed.measured["years"]))
        .groupBy("country_id")
        .agg(
            count_if(lacks_population).alias("lost_years"),
            F.min(when(lacks_population, year)).alias("first_lost_year"),
            F.max(when(lacks_population, year)).alias("last_lost_year"),
            F.sum(when(lacks_population, col("kg"))).alias("lost_kg"),
            bool_and(lacks_population).alias("never_covered"),
        )
        .filter("lost_years > 0")
    )
    return countries.select("country_id", "country_name").join(
        coverage_gaps, "country_id"
    )


def unscored_countries(
    fact_coffee: DataFrame,
    fact_population: DataFrame,
    links: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Return each unranked country with the first applicable ``reason`` and its latest reported consumption."""
    year = col("year")
    has_consumption = isnotnull("kg")
    latest_year = F.max(when(has_consumption & isnotnull("population"), year))
    checkpointed = checkpoint(
        _outer_join_facts(fact_coffee, fact_population), latest=latest_year
    )
    is_latest = year == checkpointed.measured["latest"]
    country_metrics = checkpointed.frame.groupBy("country_id").agg(
        F.max(when(has_consumption, year)).alias("last_year"),
        max_by("kg", when(has_consumption, year)).alias("last_kg"),
        F.max(when(is_latest, col("kg"))).alias("kg"),
        F.max(when(is_latest, col("population"))).alias("population"),
    )
    reason = (
        when(isnull("codes"), "no source code")
        .when(isnull("last_year"), "no consumption")
        .when(isnull("population"), "no population")
        .when(isnull("kg"), "no figure for the year")
        .when((col("kg") <= 0) | (col("population") <= 0), "not positive")
    )
    return (
        countries.join(
            links.groupBy("country_id").agg(count("*").alias("codes")),
            "country_id",
            "left",
        )
        .join(country_metrics, "country_id", "left")
        .select(
            "country_id", "country_name", reason.alias("reason"), "last_year", "last_kg"
        )
        .filter("reason IS NOT NULL")
    )


def approx_reporting_codes(coffee: DataFrame) -> DataFrame:
    """Count rows with a non-null value and estimate their distinct codes, per year and attribute.

    Only HLL sketches are shuffled. Each year's four sketches share a row, because Spark falls back to sort-based
    aggregation once a task holds more than 128 groups. Codes are hashed because sketches ignore empty strings.
    """

    def aggregate_attribute(attribute: str) -> Column:
        code = when(col("attribute") == attribute, col("code"))
        return struct(
            lit(attribute).alias("attribute"),
            count(code).alias("report_rows"),
            hll_sketch_estimate(hll_sketch_agg(code, SKETCH_BITS)).alias(
                "approx_codes"
            ),
        )

    return (
        coffee.filter("value IS NOT NULL")
        .select("year", "attribute", xxhash64("usda_code").alias("code"))
        .groupBy("year")
        .agg(array(*map(aggregate_attribute, VOLUMES)).alias("counts"))
        .select("year", inline("counts"))
        .filter("report_rows > 0")
    )
