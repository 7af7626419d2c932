"""Incremental warehouse updates that do not re-read earlier sources: loading years and correcting the crosswalk.

Staging and core are updated in one commit, and the analytics layer is then rebuilt. Applied revisions are preserved,
except in reloaded years. The cleaned datasets are not modified, so ``load_staging`` reverts to them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from beanmart.functions import cells
from beanmart.jobs.build import ANALYTICS_STEPS, build_model
from beanmart.operators.joins import broadcast_if_small, semi_join, anti_join, weigh
from beanmart.operators.keys import check_key
from beanmart.plans import core, staging
from beanmart.revisions.figures import original_figures
from beanmart.runtime import CountedFrame, run_in_parallel, scratch_space
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import Table

CORRECTION_NOTE = "confirmed correction"


def load_years(
    raw_coffee: DataFrame, raw_population: DataFrame, warehouse: Warehouse
) -> Snapshot:
    """Load a batch covering a subset of years. For each source, stored rows for those years are overwritten.

    New years are appended without rewriting existing files. The load is idempotent. A duplicate population figure
    raises ``KeyViolation`` before anything is published.
    """
    before = warehouse.snapshot()
    spark = warehouse.spark
    countries = before.read(tables.DIM_COUNTRY)
    links = core.code_links(before.read(tables.COFFEE_CROSSWALK), countries)
    with scratch_space(spark) as materialize:
        coffee, coffee_years, population, population_years = run_in_parallel(
            spark,
            [
                partial(materialize, staging.coffee(raw_coffee)),
                partial(
                    weigh,
                    raw_coffee.select(
                        cells.whole_number("market_year").alias("year")
                    ).distinct(),
                ),
                partial(materialize, staging.population(raw_population)),
                partial(
                    weigh,
                    raw_population.select(explode("years").alias("year")).distinct(),
                ),
            ],
        )
        updates = [
            (tables.COFFEE, coffee_years, coffee.frame),
            (tables.FACT_COFFEE, coffee_years, core.fact_coffee(coffee.frame, links)),
            (tables.POPULATION, population_years, population.frame),
            (
                tables.FACT_POPULATION,
                population_years,
                core.fact_population(population.frame, countries),
            ),
        ]
        if tables.COFFEE_FIGURES in before:
            updates.append(
                (tables.COFFEE_FIGURES, coffee_years, original_figures(coffee.frame))
            )
        versions = run_in_parallel(
            spark, (partial(_replace_years, before, *update) for update in updates)
        )
    return _publish_and_rebuild(before, *versions)


def correct_crosswalk(corrections: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Remap each ``usda_code`` in ``corrections`` to a single ``iso3`` and restate the affected countries.

    Both codes are assumed to be cleaned already. Only countries that gain or lose a code are re-aggregated.
    Nothing changes if a code is null or has two targets (``KeyViolation``), or a target is unknown (``ValueError``).
    """
    before = warehouse.snapshot()
    crosswalk = before.read(tables.COFFEE_CROSSWALK)
    countries = before.read(tables.DIM_COUNTRY)
    mappings = weigh(corrections.select("usda_code", "iso3").distinct())
    check_key(mappings.frame, ["usda_code"], "the list of corrections")
    if unmatched := mappings.frame.join(countries, "iso3", "left_anti").first():
        raise ValueError(
            f"the correction of {unmatched.usda_code} names {unmatched.iso3}, which is no country"
        )

    old_entries = semi_join(crosswalk, mappings, ["usda_code"])
    usda_names = old_entries.groupBy("usda_code").agg(
        F.min("usda_name").alias("usda_name")
    )
    new_entries = mappings.frame.join(usda_names, "usda_code", "left").withColumn(
        "note", lit(CORRECTION_NOTE)
    )
    corrected = anti_join(crosswalk, mappings, ["usda_code"]).unionByName(new_entries)
    crosswalk_version = _rewrite_table(before, tables.COFFEE_CROSSWALK, corrected)

    affected_ids = weigh(
        old_entries.select("iso3")
        .union(mappings.frame.select("iso3"))
        .distinct()
        .toDF("country_id")
    )
    all_links = core.code_links(warehouse.read_version(crosswalk_version), countries)
    links = weigh(semi_join(all_links, affected_ids, ["country_id"]))
    source = tables.COFFEE_FIGURES if tables.COFFEE_FIGURES in before else tables.COFFEE
    restated = core.fact_coffee(
        semi_join(before.read(source), links, ["usda_code"]), broadcast_if_small(links)
    )
    facts = anti_join(
        before.read(tables.FACT_COFFEE), affected_ids, ["country_id"]
    ).unionByName(restated)
    facts_version = _rewrite_table(before, tables.FACT_COFFEE, facts)
    return _publish_and_rebuild(
        before, crosswalk_version, facts_version, before.version(source)
    )


def _replace_years(
    before: Snapshot, table: Table, years: CountedFrame, rows: DataFrame
) -> Version:
    existing = before.read(table)
    if semi_join(existing, years, ["year"]).isEmpty():
        return before.warehouse.write_upsert(table, before.version(table), rows)
    return _rewrite_table(
        before, table, anti_join(existing, years, ["year"]).unionByName(rows)
    )


def _rewrite_table(before: Snapshot, table: Table, rows: DataFrame) -> Version:
    return before.warehouse.write(table, rows, before.version(table).run_id)


def _publish_and_rebuild(before: Snapshot, *versions: Version) -> Snapshot:
    before.warehouse.publish(*versions, based_on=before)
    build_model(
        before.warehouse, before.version(tables.FACT_COFFEE).run_id, ANALYTICS_STEPS
    )
    return before.warehouse.snapshot()
