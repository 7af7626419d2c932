"""Extract: clean the raw sources into four tidy datasets and quarantine invalid records for manual review."""

from __future__ import annotations

import logging

from beanmart.operators.ordering import top_rows_by
from beanmart.plans import core, staging
from beanmart.quality import rejects, unmatched
from beanmart.runtime import run_in_parallel
from beanmart.sources.delivery import Delivery
from beanmart.sources.raw import Sources
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import Table

log = logging.getLogger(__name__)


def extract(
    sources: Sources, warehouse: Warehouse, run_id: str | None = None
) -> dict[Table, int]:
    """Replace the cleaned datasets and report unmatched country codes. Return the row count written per dataset."""
    row_counts = clean_sources(sources, warehouse, run_id)
    report_unmatched(sources, warehouse, run_id)
    return row_counts


def count_raw_rows(sources: Sources) -> dict[Table, int]:
    """Return the raw source row count for each cleaned dataset."""
    raw_dfs = (sources.coffee, sources.population, sources.countries, sources.crosswalk)
    counts = run_in_parallel(sources.coffee.sparkSession, (df.count for df in raw_dfs))
    return dict(zip(tables.PROCESSED, counts, strict=True))


def clean_sources(
    sources: Sources, warehouse: Warehouse, run_id: str | None = None
) -> dict[Table, int]:
    """Replace the four cleaned datasets and the quarantine tables in one commit. Return the cleaned row counts."""
    cleaned = {
        tables.CLEAN_COFFEE: staging.cluster_by_code(staging.coffee(sources.coffee)),
        tables.CLEAN_POPULATION: staging.population(sources.population),
        tables.CLEAN_COUNTRY_CODES: staging.country_codes(sources.countries),
        tables.CLEAN_CROSSWALK: staging.crosswalk(sources.crosswalk),
    }
    quarantined = {
        tables.REJECTED_COFFEE_ROWS: rejects.invalid_coffee_rows(sources.coffee),
        tables.REJECTED_POPULATION_CELLS: rejects.invalid_population_cells(
            sources.population
        ),
    }
    if isinstance(sources, Delivery):
        quarantined[tables.REJECTED_LINES] = sources.rejected_lines()
    elif tables.REJECTED_LINES in warehouse.snapshot():
        warehouse.withdraw(tables.REJECTED_LINES)

    warehouse.create_layers(cleaned)
    versions = warehouse.replace(cleaned | quarantined, run_id)
    return {table: versions[table].rows for table in cleaned}


def report_unmatched(
    sources: Sources, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Store the three lists of unmatched country codes, and log the size and a preview of each."""
    snapshot = warehouse.snapshot()
    code_lists = unmatched.code_lists(
        snapshot.read(tables.CLEAN_COFFEE),
        snapshot.read(tables.CLEAN_POPULATION),
        staging.crosswalk(sources.crosswalk, keep=["line_no"]),
        core.dim_country(snapshot.read(tables.CLEAN_COUNTRY_CODES)),
    )
    stored = warehouse.store(tables.UNMATCHED_CODE_LISTS, code_lists, run_id)
    if not log.isEnabledFor(logging.INFO):
        return
    preview = top_rows_by(
        stored, ["list_name"], ["code"], unmatched.PREVIEW_CODES, "position"
    )
    sizes, preview_rows = run_in_parallel(
        warehouse.spark, [stored.groupBy("list_name").count().collect, preview.collect]
    )
    for name, size in sorted(sizes):
        codes = sorted(row.code for row in preview_rows if row.list_name == name)
        log.info(
            "%s has %d codes: %s%s",
            name,
            size,
            ", ".join(codes),
            " and more" if size > len(codes) else "",
        )
