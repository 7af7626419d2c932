"""Analytics tables that report unmatched source codes and row counts for each model layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from beanmart.functions.measures import null_to_zero, sum_kg
from beanmart.operators.joins import splittable_key
from beanmart.operators.keys import require_key
from beanmart.operators.reshape import union_by_name
from beanmart.plans import core
from beanmart.plans.analytics import CONSUMPTION
from beanmart.plans.scoring import IS_MARKET
from beanmart.plans.staging import IS_CONSUMPTION
from beanmart.runtime import run_in_parallel, scratch_table
from beanmart.warehouse import tables
from beanmart.warehouse.tables import Table

COUNTED_TABLES = (
    *tables.STAGING,
    *tables.CORE,
    tables.CONSUMPTION_PER_CAPITA,
    tables.MARKET_SCORE,
)


def _unmatched_code_names(source_codes: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return the distinct (code, name) pairs whose code is not in ``known_codes``."""
    return (
        source_codes.toDF("code", "source_name")
        .distinct()
        .join(known_codes.toDF("code"), "code", "left_anti")
    )


def unmatched_coffee_codes(
    coffee: DataFrame, crosswalk: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return ``code`` and ``source_name`` for codes with no crosswalk entry, or an entry that matches no country."""
    resolved = core.listed_codes(crosswalk, countries).filter(
        "resolved_listings = listings"
    )
    resolved_codes = resolved.select(splittable_key("usda_code", "code"))
    return _unmatched_code_names(
        coffee.select("usda_code", "usda_name"), resolved_codes
    )


def unmatched_population_codes(
    population: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return ``code`` and ``source_name`` for population codes that are null or match no country."""
    return _unmatched_code_names(
        population.select("iso3", "country_name_src"), countries.select("country_id")
    )


def unmatched_codes(
    coffee: DataFrame, population: DataFrame, crosswalk: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the unmatched coffee and population codes, with one row per distinct source, code and name."""
    by_source = {
        "coffee": unmatched_coffee_codes(coffee, crosswalk, countries),
        "population": unmatched_population_codes(population, countries),
    }
    return union_by_name(
        codes.select(lit(source).alias("source"), "*")
        for source, codes in by_source.items()
    )


def validation_report(
    row_counts: Mapping[Table, int], latest_year: int | None, unmatched: DataFrame
) -> DataFrame:
    """Report row counts, the latest year and unmatched code counts per source as named string values."""
    checks = {f"{table.name} rows": lit(row_counts[table]) for table in COUNTED_TABLES}
    checks["latest data year"] = lit(latest_year)
    for source in ("coffee", "population"):
        checks[f"unmatched {source} codes"] = count_if(col("source") == source)
    summary = unmatched.agg(
        *(value.cast("string").alias(name) for name, value in checks.items())
    )
    return summary.unpivot([], None, "check_name", "value")


def validation_report_from_staging(
    coffee: DataFrame,
    population: DataFrame,
    country_codes: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Compute the validation report directly from staging data, without writing any model tables.

    Only codes, names and yearly totals are materialised for later steps, with row counts collected in the same pass.
    """
    row_count = count("*").alias("rows")
    total_rows = null_to_zero(F.sum("rows"))
    consumption_kg = F.sum(when(expr(IS_CONSUMPTION), col("value_kg"))).alias("kg")
    coffee_totals, population_counts, countries, mappings = run_in_parallel(
        coffee.sparkSession,
        [
            partial(
                scratch_table,
                coffee.groupBy("usda_code", "usda_name", "year").agg(
                    row_count, consumption_kg
                ),
                rows=total_rows,
            ),
            partial(
                scratch_table,
                population.groupBy("iso3", "country_name_src").agg(row_count),
                rows=total_rows,
            ),
            partial(
                scratch_table, core.dim_country(country_codes).select("country_id")
            ),
            partial(scratch_table, crosswalk.select("usda_code", "iso3")),
        ],
    )
    mapped_coffee = coffee_totals.frame.join(
        core.code_links(mappings.frame, countries.frame), "usda_code"
    )
    consumption = mapped_coffee.groupBy(*tables.COUNTRY_YEAR).agg(
        sum_kg(col("kg") * col("listings")).alias(CONSUMPTION), row_count
    )
    fact_population = core.fact_population(population, countries.frame)
    fact_population = require_key(
        fact_population, tables.COUNTRY_YEAR, tables.FACT_POPULATION.name
    )

    count_exprs = {
        tables.FACT_COFFEE: "count(rows)",
        tables.FACT_POPULATION: "count(population)",
        tables.CONSUMPTION_PER_CAPITA: "count(rows, population)",
    }
    by_year = core.join_facts(fact_population, consumption, "full").groupBy("year")
    yearly_counts = by_year.agg(
        *(
            expr(count_expr).alias(table.short_name)
            for table, count_expr in count_exprs.items()
        ),
        expr(
            f"if(count({CONSUMPTION}, population) > 0, array(year, count_if({IS_MARKET})), NULL) AS scored"
        ),
    )
    *totals, latest = yearly_counts.agg(
        *(null_to_zero(F.sum(table.short_name)) for table in count_exprs),
        F.max("scored"),
    ).first()
    latest_year, market_count = latest or (None, 0)
    row_counts = {
        tables.COFFEE: coffee_totals.measured["rows"],
        tables.POPULATION: population_counts.measured["rows"],
        tables.COUNTRY_CODES: countries.rows,
        tables.COFFEE_CROSSWALK: mappings.rows,
        tables.DIM_COUNTRY: countries.rows,
        **dict(zip(count_exprs, totals, strict=True)),
        tables.MARKET_SCORE: market_count,
    }
    unmatched = unmatched_codes(
        coffee_totals.frame, population_counts.frame, mappings.frame, countries.frame
    )
    return validation_report(row_counts, latest_year, unmatched)
