"""Load: replace the staging tables with the cleaned datasets, or load selected tables directly from files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from beanmart.jobs.extract import clean_sources, report_unmatched
from beanmart.plans.model import Model
from beanmart.runtime import run_in_parallel
from beanmart.sources.delivery import Delivery
from beanmart.sources.raw import Sources
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import Table

log = logging.getLogger(__name__)

STAGING_BY_FILE_KIND = {
    "coffee": tables.COFFEE,
    "population": tables.POPULATION,
    "countries": tables.COUNTRY_CODES,
    "crosswalk": tables.COFFEE_CROSSWALK,
}


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: whether the cleaned datasets were rebuilt first, and each staging table's row count."""

    rebuilt: bool
    rows: dict[Table, int]


def load_staging(
    sources: Sources, warehouse: Warehouse, run_id: str | None = None
) -> LoadResult:
    """Replace all four staging tables in one commit.

    ``sources`` is read only if a cleaned dataset is missing. In that case all four are rebuilt, so staging
    never mixes two deliveries. The data is copied, so the processed layer can safely be cleared afterwards.
    """
    if warehouse.snapshot().holds(tables.PROCESSED):
        return LoadResult(rebuilt=False, rows=_copy_datasets(warehouse, run_id))

    log.info("a cleaned dataset is absent, so the raw sources are cleaned first")
    clean_sources(sources, warehouse, run_id)
    row_counts, _ = run_in_parallel(
        warehouse.spark,
        [
            partial(_copy_datasets, warehouse, run_id),
            partial(report_unmatched, sources, warehouse, run_id),
        ],
    )
    return LoadResult(rebuilt=True, rows=row_counts)


def _copy_datasets(warehouse: Warehouse, run_id: str | None) -> dict[Table, int]:
    snapshot = warehouse.snapshot()
    warehouse.create_layers(tables.STAGING)
    datasets = dict(
        zip(tables.STAGING, map(snapshot.version, tables.PROCESSED), strict=True)
    )
    copies = run_in_parallel(
        warehouse.spark,
        (partial(warehouse.write_copy, *item, run_id) for item in datasets.items()),
    )
    warehouse.publish(*copies)
    return {
        table: version.rows for table, version in zip(datasets, copies, strict=True)
    }


def stage_files(delivery: Delivery, warehouse: Warehouse) -> None:
    """Replace only the staging tables for the file kinds in a delivery, and quarantine its malformed lines.

    For example, a corrected crosswalk then needs only a rebuild, without rereading the coffee files. The cleaned
    datasets are not updated, so the next ``load_staging`` reverts staging to their contents.
    """
    staged = Model(delivery).staged(
        STAGING_BY_FILE_KIND[kind] for kind in delivery.paths
    )
    warehouse.replace(staged | {tables.REJECTED_LINES: delivery.rejected_lines()})
