"""Build: derive the core and analytics layers from the stored staging tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterable
from concurrent.futures import Future

from beanmart.plans.model import PublishedModel
from beanmart.runtime import side_by_side
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import Table

log = logging.getLogger(__name__)

STEPS = {
    1: (tables.DIM_COUNTRY,),
    2: (tables.FACT_COFFEE,),
    3: (tables.FACT_POPULATION,),
    4: (tables.CONSUMPTION_PER_CAPITA,),
    5: (tables.GLOBAL_TREND, tables.MARKET_GROWTH),
    6: (tables.MARKET_SCORE,),
    7: (tables.UNMATCHED_CODES, tables.VALIDATION_REPORT),
}
ANALYTICS_STEPS = range(4, 8)

# Maps a table to later tables that do not depend on it. They are written concurrently but published in their own step.
COMPANION_TABLES = {
    tables.FACT_COFFEE: (tables.FACT_POPULATION,),
    tables.CONSUMPTION_PER_CAPITA: (tables.UNMATCHED_CODES,),
    tables.GLOBAL_TREND: (tables.MARKET_GROWTH,),
}


def build_model(
    warehouse: Warehouse,
    run_id: str | None = None,
    steps: Iterable[int] = STEPS,
    unchanged: Collection[Table] = (),
) -> None:
    """Run the given steps in order, each reading the tables written by earlier steps.

    Each step's tables are published atomically. A failed step aborts the job, and earlier steps stay
    published. A null or duplicate key in a core table raises ``KeyViolation``. Existing tables listed in
    ``unchanged`` are reused; the caller guarantees that their inputs have not changed.
    """
    run_id = run_id or uuid.uuid4().hex

    def write_table(table: Table, inputs: Snapshot) -> Version:
        if table in unchanged and table in inputs:
            return inputs.version(table)
        return warehouse.write(table, PublishedModel(inputs).plan(table), run_id)

    warehouse.create_layers(tables.MODEL)
    snapshot = warehouse.snapshot()
    futures: dict[Table, Future] = {}
    with side_by_side(warehouse.spark) as submit:
        for step in steps:
            log.info("step %d of %d", step, len(STEPS))
            for table in STEPS[step]:
                targets = (table, *COMPANION_TABLES.get(table, ()))
                futures |= {
                    target: submit(write_table, target, snapshot)
                    for target in targets
                    if target not in futures
                }
                snapshot = snapshot.including(futures[table].result())
            warehouse.publish(*map(snapshot.version, STEPS[step]))
