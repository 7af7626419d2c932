"""End-to-end pipeline from raw sources to a fully built warehouse."""

from __future__ import annotations

import logging
import uuid
from itertools import dropwhile

from pyspark.sql import DataFrame

from beanmart.jobs.build import STEPS, build_model
from beanmart.jobs.extract import clean_sources, report_unmatched
from beanmart.jobs.load import load_staging
from beanmart.runtime import side_by_side
from beanmart.sources.raw import Sources
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Warehouse

log = logging.getLogger(__name__)


class TooFewMarkets(Exception):
    """Raised when a run completes but scores fewer markets than the required minimum."""


def run_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    run_id: str | None = None,
    min_markets: int = 0,
) -> Snapshot:
    """Extract, load staging and build the model, replacing every table. Return the final snapshot.

    An interrupted run is always safe to restart. Passing the same ``run_id`` resumes it and skips
    completed steps, so a run ID must not be reused with different sources.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("run %s into %s", run_id, warehouse.root.uri)
    initial_snapshot = warehouse.snapshot()
    if initial_snapshot.holds([*tables.STAGING, tables.UNMATCHED_CODE_LISTS], run_id):
        remaining_steps = list(
            dropwhile(lambda step: initial_snapshot.holds(STEPS[step], run_id), STEPS)
        )
        log.info("resuming with the steps %s", remaining_steps)
        build_model(warehouse, run_id, remaining_steps)
    else:
        clean_sources(sources, warehouse, run_id)
        with side_by_side(warehouse.spark) as submit:
            report_future = submit(report_unmatched, sources, warehouse, run_id)
            load_staging(sources, warehouse, run_id)
            build_model(warehouse, run_id)
            report_future.result()

    final_snapshot = warehouse.snapshot()
    market_count = final_snapshot.read(tables.MARKET_SCORE).count()
    if market_count < min_markets:
        raise TooFewMarkets(
            f"{tables.MARKET_SCORE.name} has {market_count} rows, but at least {min_markets} are expected"
        )
    log.log(
        logging.INFO if market_count else logging.WARNING,
        "run %s has scored %d markets",
        run_id,
        market_count,
    )
    return final_snapshot


def market_ranking(snapshot: Snapshot) -> DataFrame:
    """Return the stored market ranking with its underlying metrics."""
    return snapshot.read(tables.MARKET_SCORE).select(
        "country_id",
        "country_name",
        "year",
        "domestic_consumption_kg",
        "per_capita_kg",
        "cagr_5y_pct",
        "composite_score",
        "supply_position",
        "market_rank",
    )
