"""Dashboard queries over the published analytics tables of the warehouse in ``folder``.

If ``folder`` contains raw Parquet sources instead, the required tables are first published to a scratch
warehouse. If it contains neither, ``TableNotBuilt`` is raised: the warehouse must be built first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beanmart.dashboard import handouts, views
from beanmart.plans.model import open_model
from beanmart.runtime import run_in_parallel, log_frame, scratch_folder
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import (
    CONSUMPTION_PER_CAPITA,
    CORE,
    COUNTRY_DRILLDOWNS,
    DIM_COUNTRY,
    GLOBAL_TREND,
    MARKET_SCORE,
    Table,
)

MAX_IDS_IN_FILTER = 100


def _resolve_snapshot(spark: SparkSession, folder: str, *needed: Table) -> Snapshot:
    snapshot = Warehouse(spark, folder).snapshot()
    if not snapshot.number and SourceFolder(spark, folder).holds("coffee_reports"):
        return _publish_to_scratch(spark, folder, needed)
    return snapshot


def _read_published_tables(
    spark: SparkSession, folder: str, *needed: Table
) -> list[DataFrame]:
    """Read the required tables from a single consistent snapshot."""
    snapshot = _resolve_snapshot(spark, folder, *needed)
    return [snapshot.read(table) for table in needed]


def _publish_to_scratch(
    spark: SparkSession, folder: str, needed: tuple[Table, ...]
) -> Snapshot:
    model = open_model(spark, folder, demand_only=needed == (GLOBAL_TREND,))
    scratch_warehouse = Warehouse.at(spark)
    if len(needed) > 1:
        model.save(CORE)

    def write_table(table: Table) -> Version:
        return scratch_warehouse.write(table, model[table], run_id="scratch")

    scratch_warehouse.publish(
        *run_in_parallel(spark, (partial(write_table, table) for table in needed))
    )
    return scratch_warehouse.snapshot()


def _prefilter_panel_by_country(
    snapshot: Snapshot, country_name: str | None
) -> DataFrame:
    """Filter the panel to the country IDs matching ``country_name``.

    Return the full panel if there is no country dimension from the same run or too many IDs match.
    """
    panel_df = snapshot.read(CONSUMPTION_PER_CAPITA)
    if not snapshot.holds(
        [DIM_COUNTRY], snapshot.version(CONSUMPTION_PER_CAPITA).run_id
    ):
        return panel_df
    matched_df = (
        snapshot.read(DIM_COUNTRY)
        .filter(col("country_name") == country_name)
        .select("country_id")
    )
    ids = [row.country_id for row in matched_df.take(MAX_IDS_IN_FILTER + 1)]
    return (
        panel_df
        if len(ids) > MAX_IDS_IN_FILTER
        else panel_df.filter(col("country_id").isin(ids))
    )


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest world consumption in millions of bags, its year-over-year change and the top market."""
    return views.headline_kpis(
        *_read_published_tables(spark, folder, GLOBAL_TREND, MARKET_SCORE)
    )


def trend_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend chart series: world consumption and its year-over-year change."""
    return views.trend_chart_series(
        *_read_published_tables(spark, folder, GLOBAL_TREND)
    )


def demand_map(
    spark: SparkSession, folder: str, metric: str | None = None
) -> DataFrame:
    """Every country's latest demand for the map: "Total consumption", "Per-capita consumption", or by default both."""
    [panel_df] = _read_published_tables(spark, folder, CONSUMPTION_PER_CAPITA)
    return views.demand_map(
        panel_df, list(views.MAP_METRICS) if metric is None else [metric]
    )


def top_markets(
    spark: SparkSession, folder: str, count: int = views.DEFAULT_RANKING_LIMIT
) -> DataFrame:
    """Return the top-ranked markets (15 by default) with their volume and supply position."""
    return views.top_markets(
        *_read_published_tables(spark, folder, MARKET_SCORE), count
    )


def recommended_markets(
    spark: SparkSession, folder: str, count: int = views.DEFAULT_RECOMMENDATION_LIMIT
) -> DataFrame:
    """Return the markets recommended for entry (3 by default) with their supporting metrics."""
    return views.recommended_markets(
        *_read_published_tables(spark, folder, MARKET_SCORE), count
    )


def country_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted country names for the drill-down selector, flagging the default selection."""
    panel_df, scores_df = _read_published_tables(
        spark, folder, CONSUMPTION_PER_CAPITA, MARKET_SCORE
    )
    return views.country_options(panel_df, views.default_country(panel_df, scores_df))


def country_drilldown(
    spark: SparkSession, folder: str, country_name: str | None = None
) -> DataFrame:
    """Return yearly consumption, production and imports for a country, defaulting to the top market.

    If ``all_country_drilldowns`` has been materialized since the panel last changed, read one shard of that table.
    Otherwise resolve the name to country IDs, the sort key of the panel's files.
    """
    extra_tables = [MARKET_SCORE] if country_name is None else []
    snapshot = _resolve_snapshot(
        spark, folder, CONSUMPTION_PER_CAPITA, DIM_COUNTRY, *extra_tables
    )
    if country_name is None:
        country_name = views.default_country(
            snapshot.read(CONSUMPTION_PER_CAPITA), snapshot.read(MARKET_SCORE)
        )
    if COUNTRY_DRILLDOWNS not in snapshot:
        return views.country_drilldown(
            _prefilter_panel_by_country(snapshot, country_name), country_name
        )
    series_df = snapshot.read_around(
        COUNTRY_DRILLDOWNS, log_frame(spark, [(country_name,)], "country_name string")
    )
    return series_df.filter(col("country_name") == country_name)


def all_country_drilldowns(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the drill-down series for all countries as a single table for dashboard lookups."""
    series_df = views.drilldowns(open_model(spark, folder).named_history)
    return Warehouse.at(spark, warehouse_dir).store(COUNTRY_DRILLDOWNS, series_df)


def panel_lookups(
    spark: SparkSession, folder: str, country_ids: str | None = None
) -> DataFrame:
    """Return latest-year panel rows, plus history for comma-separated country IDs (default: recommended markets)."""
    if country_ids is not None:
        return views.panel_lookups(
            *_read_published_tables(spark, folder, CONSUMPTION_PER_CAPITA),
            country_ids.split(","),
        )
    panel_df, scores_df = _read_published_tables(
        spark, folder, CONSUMPTION_PER_CAPITA, MARKET_SCORE
    )
    return views.panel_lookups(
        panel_df,
        [row.country_id for row in views.recommended_markets(scores_df).collect()],
    )


def ordered_reports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted ranking, trend and history reports, and return their rows numbered in file order."""
    output_dir = output_dir or scratch_folder(spark, "reports")
    handouts.write_reports(
        _resolve_snapshot(
            spark, folder, MARKET_SCORE, GLOBAL_TREND, CONSUMPTION_PER_CAPITA
        ),
        output_dir,
    )
    return handouts.read_report_rows(spark, output_dir)
