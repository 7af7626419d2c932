"""Streaming queries over incoming coffee reports. The other sources are static lookups, read once at setup.

Late data is accepted for any year, so there is no watermark. The target table serves as the state: each micro-batch
uses the same plan as a full run, which pre-aggregates skewed codes before any join, and the result is merged into
the table. A stateful Spark aggregation could only run after the joins. Tables at country-year grain are sharded by
both columns, and a batch scans only the affected shards.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from beanmart.functions.measures import null_to_zero
from beanmart.operators.joins import broadcast_if_small, semi_join, weigh
from beanmart.plans import analytics, core, staging
from beanmart.plans.analytics import CONSUMPTION, HAS_CONSUMPTION
from beanmart.plans.model import Model
from beanmart.runtime import checkpoint, run_in_parallel
from beanmart.streaming import feed
from beanmart.streaming.feed import Batch
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import COUNTRY_YEAR, Table

SHARDED_POPULATION = Table("lookups.population", sharded_by=COUNTRY_YEAR)


class Lookups:
    """Static crosswalk, country and population lookups from a model, materialized on first use."""

    def __init__(self, model: Model):
        self._model = model

    @cached_property
    def links(self) -> DataFrame:
        return broadcast_if_small(weigh(self._model.links))

    @cached_property
    def listed_codes(self) -> DataFrame:
        listed_codes_df = core.listed_codes(
            self._model[tables.COFFEE_CROSSWALK], self._model[tables.DIM_COUNTRY]
        )
        return broadcast_if_small(weigh(listed_codes_df))

    @cached_property
    def population(self) -> Snapshot:
        """A scratch warehouse snapshot holding ``SHARDED_POPULATION``, so a batch reads only the shards it needs."""
        population_df = self._model[tables.FACT_POPULATION]
        scratch_warehouse = Warehouse.at(population_df.sparkSession)
        scratch_warehouse.store(SHARDED_POPULATION, population_df)
        return scratch_warehouse.snapshot()


def start_fact_coffee(
    reports: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live.fact_coffee`` from all reports received so far. Each batch upserts only the affected rows."""
    table = tables.LIVE_FACT_COFFEE
    links_df = lookups.links

    def process_batch(batch: Batch) -> list[Version]:
        batch_facts_df = core.fact_coffee(batch.rows, links_df)
        if not batch.number:
            return [batch.write(table, batch_facts_df)]
        counted_facts = weigh(batch_facts_df)
        existing_df = batch.stored_for(table, counted_facts)
        return [
            batch.upsert(
                table, core.country_totals(existing_df.unionByName(counted_facts.frame))
            )
        ]

    return feed.start(
        _clean_report_stream(reports), warehouse, table, process_batch, interval
    )


def start_global_trend(
    reports: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live.global_trend`` from all reports received so far.

    To avoid double-counting population across batches, ``live.covered_countries`` tracks the country-year pairs
    that have already been counted.
    """
    links_df = lookups.links
    population_snapshot = lookups.population

    def process_batch(batch: Batch) -> list[Version]:
        facts = weigh(
            core.fact_coffee(batch.rows, links_df)
            .filter(HAS_CONSUMPTION)
            .select(*COUNTRY_YEAR, CONSUMPTION)
        )
        covered_df = batch.stored_for(tables.LIVE_COVERED_COUNTRIES, facts).select(
            *COUNTRY_YEAR
        )
        population_df = semi_join(
            population_snapshot.read_around(SHARDED_POPULATION, facts.frame),
            facts,
            COUNTRY_YEAR,
        )
        joined_df = checkpoint(
            core.join_facts(population_df, facts.frame)
            .join(
                covered_df.withColumn("is_new", lit(False)), list(COUNTRY_YEAR), "left"
            )
            .fillna({"is_new": True})
        ).frame
        return run_in_parallel(
            warehouse.spark,
            [
                partial(
                    batch.upsert,
                    tables.LIVE_COVERED_COUNTRIES,
                    joined_df.filter("is_new").select(*COUNTRY_YEAR),
                ),
                partial(
                    batch.write,
                    tables.LIVE_GLOBAL_TREND,
                    _accumulate_trend(batch, joined_df),
                ),
            ],
        )

    consumption_df = _clean_report_stream(reports).filter(staging.IS_CONSUMPTION)
    return feed.start(
        consumption_df, warehouse, tables.LIVE_GLOBAL_TREND, process_batch, interval
    )


def _accumulate_trend(batch: Batch, joined_df: DataFrame) -> DataFrame:
    """Add a batch's consumption, and the population of its new country-year pairs, to the stored trend."""
    increment_df = joined_df.select(
        "year",
        col(CONSUMPTION).alias("world_consumption_kg"),
        when(col("is_new"), col("population")).alias("covered_population"),
    )
    combined_df = increment_df.unionByName(
        batch.stored(tables.LIVE_GLOBAL_TREND, like=increment_df)
    )
    return analytics.global_trend(combined_df.toDF("year", CONSUMPTION, "population"))


def start_unmatched_codes(
    reports: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live.unmatched_codes``: codes that map to no country, with the reason and the excluded volume.

    Each batch re-evaluates the stored codes, so resuming the stream with a corrected crosswalk removes those that
    now resolve.
    """
    table = tables.LIVE_UNMATCHED_CODES
    listed_codes_df = lookups.listed_codes
    has_target = col("has_target")
    reason = (
        when(has_target.isNull(), "not listed")
        .when(has_target, "unknown target")
        .otherwise("no target")
    )

    def process_batch(batch: Batch) -> list[Version]:
        batch_usage_df = core.code_usage(batch.rows)
        usage_df = (
            batch_usage_df.unionByName(batch.stored(table, like=batch_usage_df))
            .groupBy("usda_code")
            .agg(
                F.sum("report_rows").alias("report_rows"),
                F.sum("consumption_kg").alias("consumption_kg"),
                F.min("first_year").alias("first_year"),
                F.max("last_year").alias("last_year"),
            )
        )
        unmatched_df = usage_df.join(listed_codes_df, "usda_code", "left").filter(
            null_to_zero("resolved_listings") == 0
        )
        return [
            batch.write(
                table,
                unmatched_df.select(
                    "usda_code", reason.alias("reason"), *usage_df.columns[1:]
                ),
            )
        ]

    return feed.start(
        _clean_report_stream(reports), warehouse, table, process_batch, interval
    )


def _clean_report_stream(reports: DataFrame) -> DataFrame:
    """Clean reports before ``foreachBatch``, where filters can no longer be pushed down to the file scan."""
    return staging.coffee(reports).select(*tables.FIGURE_KEY, "value_kg")
