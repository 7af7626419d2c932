"""Entry points for the data-quality reports. Each takes a Spark session and an input folder.

Reports on raw data require the Parquet source folder. The others also accept an existing warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanmart.plans import staging, validation
from beanmart.plans.model import Model, open_model
from beanmart.quality import coverage, crosswalk, histories, rejects, unmatched
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import (
    COFFEE,
    COFFEE_CROSSWALK,
    DIM_COUNTRY,
    FACT_COFFEE,
    FACT_POPULATION,
    POPULATION,
    REJECTED_COFFEE_ROWS,
    REJECTED_POPULATION_CELLS,
)


def rejected_coffee_rows(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine raw coffee rows that cleaning drops or sets to null, with the rejection reason."""
    invalid_rows = rejects.invalid_coffee_rows(SourceFolder(spark, folder).coffee)
    return Warehouse.at(spark, warehouse_dir).store(REJECTED_COFFEE_ROWS, invalid_rows)


def rejected_population_cells(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine non-empty raw population cells that are invalid for per-capita calculations."""
    invalid_cells = rejects.invalid_population_cells(
        SourceFolder(spark, folder).population
    )
    return Warehouse.at(spark, warehouse_dir).store(
        REJECTED_POPULATION_CELLS, invalid_cells
    )


def discarded_country_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw country rows dropped in staging and whether they conflict with the retained row."""
    return rejects.discarded_country_rows(SourceFolder(spark, folder).countries)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in the cleaned sources before they fail a load or inflate totals."""
    return rejects.key_violations(SourceFolder(spark, folder))


def repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report the volume from duplicate raw coffee rows, which the model sums without deduplicating."""
    return rejects.summarize_duplicate_reports(
        SourceFolder(spark, folder).whole_table("coffee_reports")
    )


def unmatched_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List unmapped raw coffee codes, plus crosswalk targets and population codes that match no country."""
    model = Model(SourceFolder(spark, folder))
    numbered_crosswalk = staging.crosswalk(model.sources.crosswalk, keep=["line_no"])
    return unmatched.code_lists(
        model[COFFEE], model[POPULATION], numbered_crosswalk, model[DIM_COUNTRY]
    )


def unmatched_population_preview(
    spark: SparkSession, folder: str, count: int = unmatched.PREVIEW_CODES
) -> DataFrame:
    """Return the first ``count`` unmatched population codes (25 by default) and the total number unmatched."""
    model = open_model(spark, folder)
    return unmatched.preview_codes(
        unmatched.unknown_population_codes(model[POPULATION], model[DIM_COUNTRY]), count
    )


def crosswalk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status of each crosswalk code and the consumption overcounted due to multiple entries."""
    model = open_model(spark, folder)
    return crosswalk.audit(model[COFFEE], model[COFFEE_CROSSWALK], model[DIM_COUNTRY])


def crosswalk_name_mismatches(
    spark: SparkSession, folder: str, max_share: float = crosswalk.MAX_EDIT_RATIO
) -> DataFrame:
    """Crosswalk entries whose name is unlike that of their country: a wrong target, or a former territory."""
    model = open_model(spark, folder)
    return crosswalk.name_mismatches(
        model[COFFEE_CROSSWALK], model[DIM_COUNTRY], max_share
    )


def code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find source codes equal to another country's ISO code, and the consumption a naive join would misattribute."""
    model = open_model(spark, folder, demand_only=True)
    return crosswalk.find_code_collisions(
        model[COFFEE], model.links, model[DIM_COUNTRY]
    )


def code_collision_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group countries linked transitively by code collisions, so that related collisions can be resolved together."""
    model = open_model(spark, folder)
    return crosswalk.collision_groups(model.links, model[DIM_COUNTRY])


def suggest_crosswalk_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the country with the most similar name for each unmatched coffee code, for manual review."""
    model = open_model(spark, folder)
    unmatched_codes = validation.unmatched_coffee_codes(
        model[COFFEE], model[COFFEE_CROSSWALK], model[DIM_COUNTRY]
    )
    return unmatched.suggest_countries(unmatched_codes, model[DIM_COUNTRY])


def folded_code_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which a country gets consumption from several codes, as when a former territory still reports."""
    model = open_model(spark, folder, demand_only=True)
    return crosswalk.merged_code_overlaps(model[COFFEE], model.links)


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all staged coffee volumes, including trade blocs, against the panel."""
    model = open_model(spark, folder)
    return coverage.volume_reconciliation(
        model[COFFEE], model.links, model[FACT_POPULATION]
    )


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count countries with coffee and population data per year, to explain the choice of scoring year."""
    model = open_model(spark, folder)
    return coverage.coverage_by_year(model[FACT_COFFEE], model[FACT_POPULATION])


def markets_without_population(spark: SparkSession, folder: str) -> DataFrame:
    """Find matched countries whose consumption is excluded from the analysis only due to missing population data."""
    model = open_model(spark, folder, demand_only=True)
    return coverage.markets_without_population(
        model[FACT_COFFEE], model[FACT_POPULATION], model[DIM_COUNTRY]
    )


def unscored_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List each unranked country with its exclusion reason and latest reported consumption."""
    model = open_model(spark, folder, demand_only=True)
    return coverage.unscored_countries(
        model[FACT_COFFEE], model[FACT_POPULATION], model.links, model[DIM_COUNTRY]
    )


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each country's consumption history, which silently extend the periods its growth rates cover."""
    return histories.history_gaps(open_model(spark, folder, demand_only=True).history)


def consumption_spikes(
    spark: SparkSession, folder: str, factor: float = histories.SPIKE_FACTOR
) -> DataFrame:
    """Find single-year spikes and dips in a country's consumption, which suggest a duplicate or missing report."""
    return histories.consumption_spikes(
        open_model(spark, folder, demand_only=True)[FACT_COFFEE], factor
    )


def approx_reporting_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct source codes per attribute and year, to detect years with incomplete data."""
    return coverage.approx_reporting_codes(open_model(spark, folder)[COFFEE])
