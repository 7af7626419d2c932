"""Queries that apply the revision feed in a folder of raw Parquet sources to the figures, facts and ranking.

If ``warehouse_dir`` is omitted, a new warehouse is created in the shared scratch folder. To update an existing
warehouse incrementally, use ``refresh.apply_revisions``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beanmart.jobs.run import market_ranking, run_warehouse
from beanmart.operators.joins import broadcast_if_small, semi_join, salt, weigh
from beanmart.plans import core, staging
from beanmart.plans.model import Model
from beanmart.revisions import figures, refresh
from beanmart.runtime import CountedFrame, run_in_parallel
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import (
    COFFEE,
    COFFEE_CROSSWALK,
    COFFEE_FIGURES,
    COUNTRY_YEAR,
    DIM_COUNTRY,
    FACT_COFFEE,
    FACT_POPULATION,
    MARKET_SCORE,
)


def merge_revisions(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the original coffee figures, then upsert the latest revision of each figure."""
    sources = SourceFolder(spark, folder)
    warehouse = Warehouse.at(spark, warehouse_dir)
    store_figures = partial(
        warehouse.store,
        COFFEE_FIGURES,
        figures.original_figures(staging.coffee(sources.coffee)),
    )
    _, revisions = run_in_parallel(
        spark,
        [store_figures, partial(weigh, figures.winning_revisions(sources.revisions))],
    )
    warehouse.publish(
        refresh.merge_figures(
            warehouse, warehouse.snapshot().version(COFFEE_FIGURES), revisions
        )
    )
    return warehouse.read(COFFEE_FIGURES).drop("released_at")


def refresh_fact_coffee(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the coffee fact table, then refresh and return only the country-years affected by revisions."""
    model = Model(SourceFolder(spark, folder))
    warehouse = Warehouse.at(spark, warehouse_dir)
    coffee, revisions, counted_links = run_in_parallel(
        spark,
        [
            partial(warehouse.store, COFFEE, model[COFFEE]),
            partial(weigh, figures.winning_revisions(model.sources.revisions)),
            partial(weigh, model.links),
        ],
    )
    links = broadcast_if_small(counted_links)

    def compute_updates() -> CountedFrame:
        return weigh(
            figures.refreshed_facts(
                coffee,
                revisions.frame,
                weigh(figures.affected_links(revisions.frame, links)),
            )
        )

    store_facts = partial(warehouse.store, FACT_COFFEE, core.fact_coffee(coffee, links))
    original_facts, updates = run_in_parallel(spark, [store_facts, compute_updates])
    warehouse.publish(
        refresh.merge_facts(
            warehouse, warehouse.snapshot().version(FACT_COFFEE), updates.frame
        )
    )

    replaced = semi_join(original_facts, updates, COUNTRY_YEAR).select(
        *COUNTRY_YEAR, lit(False).alias("is_new")
    )
    refreshed = semi_join(warehouse.read(FACT_COFFEE), updates, COUNTRY_YEAR)
    return refreshed.join(replaced, list(COUNTRY_YEAR), "left").fillna({"is_new": True})


def revise_warehouse(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build the warehouse, apply the revision feed in batches, and return the rebuilt ranking."""
    sources = SourceFolder(spark, folder)
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_warehouse(sources, warehouse)
    for batch in range(batches):
        refresh.apply_revisions(
            sources.revisions.filter(salt(["revision_id"], batches) == batch), warehouse
        )
    return market_ranking(warehouse.snapshot())


def revision_rank_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the market ranking before and after applying all revisions."""
    sources = SourceFolder(spark, folder)
    consumption = staging.coffee(sources.coffee).filter(staging.IS_CONSUMPTION)
    before = Model(sources, given={COFFEE: figures.original_figures(consumption)})
    unchanged_tables = (COFFEE_CROSSWALK, DIM_COUNTRY, FACT_POPULATION)
    before.save([COFFEE, *unchanged_tables])
    revisions = figures.winning_revisions(sources.revisions).filter(
        staging.IS_CONSUMPTION
    )
    revised_tables = {COFFEE: figures.revised_coffee(before[COFFEE], revisions)}
    after = Model(
        given={table: before[table] for table in unchanged_tables} | revised_tables
    )
    return figures.rank_changes(
        *run_in_parallel(
            spark, (partial(model.plan, MARKET_SCORE) for model in (before, after))
        )
    )


def revision_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the size of revisions per year and attribute, as an indicator of how reliable first releases are."""
    sources = SourceFolder(spark, folder)
    return figures.revision_sizes(
        staging.coffee(sources.coffee), figures.winning_revisions(sources.revisions)
    )
