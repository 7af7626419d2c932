"""Batch job entry points. Each runs on a folder of Parquet sources and returns its result as a DataFrame.

If ``warehouse_dir`` is omitted, a new warehouse is created in the shared scratch folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from beanmart.jobs import build, extract, run, update
from beanmart.plans.analytics import CONSUMPTION
from beanmart.plans.model import Model
from beanmart.quality.queries import suggest_crosswalk_entries
from beanmart.runtime import run_in_parallel, log_frame, scratch_folder
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse import tables, transfer
from beanmart.warehouse.store import Warehouse


def warehouse_full_run(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all thirteen tables from the raw sources in one run, and return the market ranking."""
    return run.market_ranking(
        run.run_warehouse(
            SourceFolder(spark, folder), Warehouse.at(spark, warehouse_dir)
        )
    )


def extract_sources(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the four raw sources into tidy datasets, and return the input and output row counts for each."""
    sources = SourceFolder(spark, folder)
    warehouse = Warehouse.at(spark, warehouse_dir)
    rows_read, rows_written = run_in_parallel(
        spark,
        [
            partial(extract.count_raw_rows, sources),
            partial(extract.extract, sources, warehouse),
        ],
    )
    summary_rows = [
        (table.short_name, rows_read[table], rows_written[table])
        for table in tables.PROCESSED
    ]
    return log_frame(
        spark, summary_rows, "dataset string, rows_read bigint, rows_written bigint"
    )


def build_model(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the nine core and analytics tables from stored staging tables, and return their row counts.

    If any staging table is missing, all four are first rebuilt from the raw sources.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not warehouse.snapshot().holds(tables.STAGING):
        warehouse.replace(Model(SourceFolder(spark, folder)).staged(tables.STAGING))
    build.build_model(warehouse)
    snapshot = warehouse.snapshot()
    summary_rows = [
        (table.name, step, snapshot.version(table).rows)
        for step, outputs in build.STEPS.items()
        for table in outputs
    ]
    return log_frame(
        spark, summary_rows, "table_name string, step_no int, row_count bigint"
    )


def export_and_restore(
    spark: SparkSession,
    folder: str,
    export_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export a built warehouse, restore it from the export alone, and compare the two row by row.

    If ``folder`` contains raw sources rather than a warehouse, the full pipeline runs first.
    """
    original = Warehouse(spark, folder).snapshot()
    if not original.number:
        original = run.run_warehouse(SourceFolder(spark, folder), Warehouse.at(spark))
    export_dir = export_dir or scratch_folder(spark, "export")
    transfer.export_warehouse(original, export_dir)
    restored = transfer.restore_warehouse(
        export_dir, Warehouse.at(spark, warehouse_dir)
    )
    return transfer.compare_warehouses(original, restored)


def apply_crosswalk_corrections(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, apply unambiguous crosswalk suggestions, and compare the coffee fact table before and after."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    before = run.run_warehouse(SourceFolder(spark, folder), warehouse)
    suggestions_by_code = suggest_crosswalk_entries(spark, warehouse.root.uri).groupBy(
        col("code").alias("usda_code")
    )
    mappings = suggestions_by_code.agg(
        F.min("country_id").alias("iso3"), F.max("country_id").alias("last")
    )
    after = update.correct_crosswalk(mappings.filter("iso3 = last"), warehouse)

    old_facts, new_facts = (
        snapshot.read(tables.FACT_COFFEE).selectExpr(
            *tables.COUNTRY_YEAR, f"{CONSUMPTION} {side}_kg", f"true {side}"
        )
        for side, snapshot in (("before", before), ("after", after))
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("kept")
    )
    ranks = after.read(tables.MARKET_SCORE).select(
        "country_id", col("market_rank").alias("rank_after")
    )
    joined = old_facts.join(new_facts, list(tables.COUNTRY_YEAR), "full").join(
        ranks, "country_id", "left"
    )
    return joined.select(
        *tables.COUNTRY_YEAR,
        "before_kg",
        "after_kg",
        status.alias("status"),
        "rank_after",
    )
