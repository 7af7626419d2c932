"""Tests for dashboard query parameters and defaults."""

import re

import pyarrow.parquet as pq
import pytest

from beanmart.dashboard import queries, views
from beanmart.warehouse import tables
from beanmart.warehouse.store import TableNotBuilt
from tests.comparing import assert_rows, final_plan


def test_demand_map_returns_selected_metric(spark, tidy_warehouse):
    result_df = queries.demand_map(spark, tidy_warehouse, "Total consumption")
    assert_rows(
        result_df.select("iso3", "value"),
        [("AVL", 366e6), ("BRK", 270e6), ("COR", 0.9e6)],
    )
    with pytest.raises(ValueError, match="unknown map metrics"):
        queries.demand_map(spark, tidy_warehouse, "Price")


def test_drilldown_returns_selected_country(spark, tidy_warehouse):
    result_df = queries.country_drilldown(spark, tidy_warehouse, "Corma").filter(
        "year > 2022"
    )
    expected = [
        (2023, "Consumption", 0.6e6),
        (2024, "Consumption", 0.9e6),
        (2024, "Production", 18e6),
    ]
    assert_rows(result_df.select("year", "metric", "kg"), expected)
    assert queries.country_drilldown(spark, tidy_warehouse, "Val d'Or").collect() == []


def test_default_country_falls_back_to_first_sorted_name_without_named_top_market(
    spark,
):
    panel_df = spark.createDataFrame([("b",), ("B",), (None,)], "country_name string")
    tied_rows = [(1, "X", None), (1, "Y", "b")]
    scores_df = spark.createDataFrame(
        tied_rows, "market_rank int, country_id string, country_name string"
    )
    assert views.default_country(panel_df, scores_df) == "B"
    assert views.default_country(panel_df, scores_df.limit(0)) == "B"


def test_missing_table_raises_table_not_built(spark, filled, tmp_path):
    filled.withdraw(tables.MARKET_SCORE)
    for warehouse_dir in (filled.root.uri, str(tmp_path / "nothing")):
        with pytest.raises(
            TableNotBuilt, match="analytics.market_score .* build the warehouse first"
        ):
            queries.top_markets(spark, warehouse_dir)


def test_panel_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, configure, tidy_warehouse
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert re.search(
        r"PartitionFilters: \[[^]]*is_latest_year",
        final_plan(queries.demand_map(spark, tidy_warehouse)),
    )
    assert "EqualTo(country_id,COR)" in final_plan(
        queries.country_drilldown(spark, tidy_warehouse, "Corma")
    )
    result_df = queries.panel_lookups(spark, tidy_warehouse, "COR,Atlantis,COR")
    assert "PushedFilters: [In(country_id, [Atlantis,COR])]" in final_plan(result_df)
    latest_rows = [("latest", country, 2024) for country in ("AVL", "BRK", "COR")]
    history_rows = [("country", "COR", year) for year in range(2019, 2025)]
    assert_rows(
        result_df.select("lookup", "country_id", "year"), latest_rows + history_rows
    )


def test_drilldown_reads_one_shard_of_materialized_table_unless_stale(
    spark, configure, filled
):
    configure("spark.sql.shuffle.partitions", 64)
    warehouse_dir = filled.root.uri
    expected_df = queries.country_drilldown(spark, warehouse_dir, "Corma")
    assert (
        len(
            queries.all_country_drilldowns(
                spark, warehouse_dir, warehouse_dir
            ).inputFiles()
        )
        > 1
    )
    materialized_df = queries.country_drilldown(spark, warehouse_dir, "Corma")
    assert [
        "/country_drilldowns/" in file for file in materialized_df.inputFiles()
    ] == [True]
    assert_rows(materialized_df, expected_df)

    filled.store(
        tables.CONSUMPTION_PER_CAPITA,
        filled.read(tables.CONSUMPTION_PER_CAPITA).filter("year < 2024"),
    )
    assert_rows(
        queries.country_drilldown(spark, warehouse_dir, "Corma"),
        expected_df.filter("year < 2024"),
    )


def test_report_is_globally_sorted_across_files(
    spark, configure, tidy_warehouse, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    report_df = queries.ordered_reports(spark, tidy_warehouse, str(tmp_path)).filter(
        "report = 'history'"
    )
    files = sorted((tmp_path / "history").glob("*.parquet"))
    written_keys = [
        (row["country_id"], row["year"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and written_keys == sorted(written_keys)
    assert_rows(
        report_df.select("position", "country_id", "year"),
        [(position, *key) for position, key in enumerate(written_keys, start=1)],
    )
