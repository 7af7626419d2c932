"""Merge a batch of revisions into the warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from beanmart.jobs.build import ANALYTICS_STEPS, build_model
from beanmart.operators.joins import broadcast_if_small, weigh
from beanmart.operators.keys import check_key
from beanmart.plans.model import PublishedModel
from beanmart.revisions import figures
from beanmart.runtime import CountedFrame, run_in_parallel
from beanmart.warehouse.store import MANY_PATCH_ROWS, Snapshot, Version, Warehouse
from beanmart.warehouse.tables import (
    COFFEE,
    COFFEE_FIGURES,
    FACT_COFFEE,
    FIGURE_KEY,
    UNMATCHED_CODES,
)

# At or above this fraction of patched rows, rewriting the fact table is cheaper than merge-on-read during a build.
COMPACTION_THRESHOLD = 0.02


def merge_figures(
    warehouse: Warehouse, current: Version, winners: CountedFrame
) -> Version:
    """Upsert ``winners``, the latest revision per figure, into the figures table. Return the unpublished version."""
    existing = warehouse.read_near(current, winners, FIGURE_KEY)
    return warehouse.write_upsert(
        COFFEE_FIGURES, current, figures.changed_figures(existing, winners.frame)
    )


def merge_facts(
    warehouse: Warehouse, current: Version, updates: DataFrame, fold: bool = False
) -> Version:
    """Upsert ``updates`` into the coffee fact table, validate its key, and return the unpublished version.

    With ``fold``, large patches are compacted immediately, which benefits callers that read the table repeatedly.
    """
    merged = warehouse.write_upsert(FACT_COFFEE, current, updates)
    if fold and merged.patch_rows >= max(
        MANY_PATCH_ROWS, COMPACTION_THRESHOLD * merged.rows
    ):
        compacted = warehouse.write(
            FACT_COFFEE, warehouse.read_version(merged), merged.run_id
        )
        for new_patch in set(merged.folders) - set(current.folders):
            warehouse.remove_own(warehouse.root.path(new_patch))
        return compacted
    check_key(warehouse.read_version(merged), FACT_COFFEE.key, FACT_COFFEE.name)
    return merged


def apply_revisions(raw_revisions: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Apply a batch from the revision feed to an existing warehouse.

    The figures and coffee fact tables are updated in one commit, then the analytics layer is rebuilt. Batches are
    idempotent and can be applied in any order. A run or build that recomputes the coffee fact table starts over
    from staging, so any revisions that are still needed must be reapplied afterwards.
    """
    snapshot = warehouse.snapshot()
    facts = snapshot.version(FACT_COFFEE)

    def get_or_create_figures() -> Version:
        if snapshot.holds([COFFEE_FIGURES], facts.run_id):
            return snapshot.version(COFFEE_FIGURES)
        return warehouse.write(
            COFFEE_FIGURES,
            figures.original_figures(snapshot.read(COFFEE)),
            facts.run_id,
        )

    current_figures, revisions, links = run_in_parallel(
        warehouse.spark,
        [
            get_or_create_figures,
            partial(weigh, figures.winning_revisions(raw_revisions)),
            partial(weigh, PublishedModel(snapshot).links),
        ],
    )
    revised_figures, affected = run_in_parallel(
        warehouse.spark,
        [
            partial(merge_figures, warehouse, current_figures, revisions),
            partial(
                weigh,
                figures.affected_links(revisions.frame, broadcast_if_small(links)),
            ),
        ],
    )
    updates = figures.affected_facts(
        warehouse.read_near(revised_figures, affected, figures.CODE_YEAR), affected
    )
    warehouse.publish(
        revised_figures,
        merge_facts(warehouse, facts, updates, fold=True),
        based_on=snapshot,
    )
    build_model(warehouse, facts.run_id, ANALYTICS_STEPS, unchanged=[UNMATCHED_CODES])
    return warehouse.snapshot()
