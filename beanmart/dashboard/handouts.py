"""Export full analytics tables as Parquet reports, globally sorted across part files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from beanmart.dashboard.views import RANK_ORDER
from beanmart.operators.joins import broadcast_if_small, weigh
from beanmart.operators.ordering import with_running_aggregates
from beanmart.plans.analytics import CONSUMPTION
from beanmart.runtime import checkpoint, run_in_parallel
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot

# Source table and sort columns for each report.
REPORTS = {
    "ranking": (tables.MARKET_SCORE, RANK_ORDER),
    "trend": (tables.GLOBAL_TREND, ("year",)),
    "history": (tables.CONSUMPTION_PER_CAPITA, tables.COUNTRY_YEAR),
}


def write_reports(snapshot: Snapshot, output_dir: str) -> None:
    """Write each report to a new subfolder named after it. Each task sorts and writes one range partition."""
    write_jobs = (
        partial(
            snapshot.read(table).orderBy(*sort_cols).write.parquet,
            f"{output_dir}/{name}",
        )
        for name, (table, sort_cols) in REPORTS.items()
    )
    run_in_parallel(snapshot.warehouse.spark, write_jobs)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder and add a 1-based ``position`` column, ordered by file name and row index."""
    df = spark.read.parquet(path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_counts = checkpoint(df.groupBy("file_name").agg(count("*").alias("file_rows")))
    end_offsets = weigh(
        with_running_aggregates(
            file_counts, [col("file_name")], {"file_end": col("file_rows")}
        )
    )
    position = col("file_end") - col("file_rows") + col("row_index") + 1
    numbered_df = df.join(broadcast_if_small(end_offsets), "file_name").withColumn(
        "position", position
    )
    return numbered_df.drop("row_index", *end_offsets.frame.columns)


def read_report_rows(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Union the written reports, returning each row's position, key, consumption and rank."""
    read_jobs = (
        partial(read_in_file_order, spark, f"{reports_dir}/{name}") for name in REPORTS
    )
    ranking_df, trend_df, history_df = run_in_parallel(spark, read_jobs)
    return (
        ranking_df.select(
            lit("ranking"), "position", "country_id", "year", CONSUMPTION, "market_rank"
        )
        .union(
            trend_df.select(
                lit("trend"),
                "position",
                lit(None),
                "year",
                "world_consumption_kg",
                lit(None),
            )
        )
        .union(
            history_df.select(
                lit("history"), "position", "country_id", "year", CONSUMPTION, lit(None)
            )
        )
        .toDF(
            "report", "position", "country_id", "year", "consumption_kg", "market_rank"
        )
    )
