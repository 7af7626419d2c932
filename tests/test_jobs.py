"""Test warehouse state after batch job reruns, invalid input, interrupted writes and executor loss."""

import logging
import shutil
from concurrent.futures import wait
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from beanmart.jobs.extract import extract
from beanmart.jobs.load import load_staging
from beanmart.jobs.run import TooFewMarkets, run_warehouse
from beanmart.operators.keys import KeyViolation
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from beanmart.plans import analytics
from beanmart.reports import REPORTS
from beanmart.revisions.figures import original_figures
from beanmart.runtime import side_by_side
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse import store, tables
from beanmart.warehouse.expiry import drop_expired
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_rows


def get_tables_written_by_run(warehouse: Warehouse, run_id: str) -> list:
    snapshot = warehouse.snapshot()
    return [table for table in tables.MODEL if snapshot.holds([table], run_id)]


def test_extract_logs_counts_and_unmatched_codes_and_quarantines_invalid_rows(
    spark, caplog, tidy_sources, warehouse
):
    with caplog.at_level(logging.INFO, "beanmart"):
        row_counts = extract(SourceFolder(spark, tidy_sources), warehouse)
    assert list(row_counts.values()) == [33, 24, 5, 7]
    assert "processed.coffee with 33 rows" in caplog.text
    assert "coffee_no_iso3 has 2 codes: E4, ZZ" in caplog.messages
    assert "coffee_iso3_not_in_dim has 1 codes: XKV" in caplog.messages
    assert "population_not_in_dim has 1 codes: WLD" in caplog.messages
    rejected_rows = [("AV", "2023.5", samples.CONSUMPTION, "99", "bad year", True)]
    assert_rows(warehouse.read(tables.REJECTED_COFFEE_ROWS), rejected_rows)


def test_missing_source_column_raises(spark, warehouse, tmp_path):
    source_dir = samples.write(samples.build_clean_sample(), tmp_path)
    samples.write_rows(
        tmp_path / "coffee_reports.parquet", samples.REPORT_COLUMNS[:-1], []
    )
    with pytest.raises(ValueError, match="reported_value"):
        extract(SourceFolder(spark, source_dir), warehouse)
    for name in ("stage_coffee", "market_score", "build_model", "coverage_by_year"):
        with pytest.raises(ValueError, match="reported_value"):
            REPORTS[name](spark, source_dir)


def test_load_reuses_processed_datasets_without_reading_sources(
    spark, filled, tmp_path
):
    load_result = load_staging(SourceFolder(spark, str(tmp_path / "absent")), filled)
    assert (load_result.rebuilt, list(load_result.rows.values())) == (
        False,
        [33, 24, 5, 7],
    )


def test_load_rebuilds_all_processed_datasets_when_one_is_missing(
    spark, tidy_warehouse, tmp_path
):
    root = shutil.copytree(
        tidy_warehouse,
        tmp_path / "warehouse",
        ignore=shutil.ignore_patterns("crosswalk"),
    )
    new_sources = SourceFolder(
        spark,
        samples.write(samples.markets({"AAA": {2023: 1, 2024: 2}}), tmp_path / "raw"),
    )
    load_result = load_staging(new_sources, Warehouse(spark, str(root)))
    assert (load_result.rebuilt, list(load_result.rows.values())) == (
        True,
        [2, 2, 1, 1],
    )


def test_load_copies_large_datasets_file_by_file(
    spark, monkeypatch, tidy_sources, tidy_warehouse, tmp_path
):
    def read_layer_files(layer: str) -> dict[str, bytes]:
        return {
            path.name: path.read_bytes() for path in (root / layer).rglob("*.parquet")
        }

    monkeypatch.setattr(store, "MANY_COPIED_ROWS", 1, raising=False)
    root = tmp_path / "café 100%"
    sources = SourceFolder(spark, tidy_sources)
    warehouse = Warehouse(spark, str(root))
    assert list(load_staging(sources, warehouse).rows.values()) == [33, 24, 5, 7]
    assert read_layer_files("staging") == read_layer_files("processed") != {}

    load_staging(sources, warehouse, "second")
    for dataset in tables.PROCESSED:
        warehouse.withdraw(dataset)
    assert drop_expired(warehouse, timedelta(0)) == []
    assert (
        read_layer_files("processed") == {}
        and len(warehouse.root.names("staging/coffee")) == 1
    )
    assert get_tables_written_by_run(warehouse, "second") == list(tables.STAGING)
    for table in tables.STAGING:
        assert_rows(warehouse.read(table), Warehouse(spark, tidy_warehouse).read(table))


def test_copy_includes_upserts_and_detects_row_count_mismatch(
    spark, monkeypatch, warehouse
):
    monkeypatch.setattr(store, "MANY_COPIED_ROWS", 1)
    base_version = warehouse.write(tables.CLEAN_COFFEE, spark.range(9))
    upserted_version = warehouse.write_upsert(
        tables.CLEAN_COFFEE, base_version, spark.range(9, 10)
    )
    assert_rows(
        warehouse.read_version(warehouse.write_copy(tables.COFFEE, upserted_version)),
        spark.range(10),
    )
    with pytest.raises(OSError, match="has 9 rows, but 12"):
        warehouse.write_copy(tables.COFFEE, replace(base_version, rows=12))


def test_rerun_replaces_or_drops_all_tables_from_previous_run(spark, filled, tmp_path):
    new_sources = SourceFolder(
        spark, samples.write(samples.markets({"AAA": {2020: 1}}), tmp_path / "raw")
    )
    REPORTS["all_country_drilldowns"](spark, filled.root.uri, filled.root.uri)
    filled.store(tables.COFFEE_FIGURES, original_figures(filled.read(tables.COFFEE)))
    with pytest.raises(TooFewMarkets, match="has 1 rows"):
        run_warehouse(new_sources, filled, "second", min_markets=3)
    assert {version.run_id for version in filled.snapshot().versions.values()} == {
        "second"
    }
    assert get_tables_written_by_run(filled, "second") == list(tables.MODEL)
    assert_rows(
        filled.read(tables.FACT_COFFEE), [("AAA", 2020, 60_000.0, None, None, None)]
    )
    assert filled.read(tables.REJECTED_COFFEE_ROWS).collect() == []


def test_duplicate_population_key_fails_run_and_preserves_last_good_tables(
    spark, filled, tmp_path
):
    sample = samples.build_clean_sample()
    sample.population.append(("avl", "Avalor", {2021: 1}))
    with pytest.raises(
        KeyViolation, match="core.fact_population .* country_id = AVL, year = 2021"
    ):
        run_warehouse(
            SourceFolder(spark, samples.write(sample, tmp_path / "raw")),
            filled,
            "second",
        )
    assert get_tables_written_by_run(filled, "second") == [
        *tables.STAGING,
        tables.DIM_COUNTRY,
        tables.FACT_COFFEE,
    ]
    assert get_tables_written_by_run(filled, "first") == [
        tables.FACT_POPULATION,
        *tables.ANALYTICS,
    ]
    assert filled.read(tables.FACT_POPULATION).count() == 18


def test_run_resumes_after_write_failure_and_skips_completed_steps(
    spark, monkeypatch, tidy_sources, tidy_warehouse, warehouse
):
    sources = SourceFolder(spark, tidy_sources)
    build_panel = analytics.consumption_per_capita

    def build_failing_panel(history, countries):
        year_col = when(col("year") < 2024, col("year")).otherwise(
            raise_error("stopped")
        )
        return build_panel(history, countries).withColumn("year", year_col)

    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stopped"
    ):
        patch.setattr(analytics, "consumption_per_capita", build_failing_panel)
        run_warehouse(sources, warehouse, "nightly")
    assert get_tables_written_by_run(warehouse, "nightly") == [
        *tables.STAGING,
        *tables.CORE,
    ]
    partial_snapshot = warehouse.snapshot()

    final_snapshot = run_warehouse(sources, warehouse, "nightly")
    assert all(
        final_snapshot.version(table) == partial_snapshot.version(table)
        for table in tables.CORE
    )
    for table in tables.MODEL:
        assert_rows(
            final_snapshot.read(table), Warehouse(spark, tidy_warehouse).read(table)
        )


def test_run_recovers_from_lost_shuffle_output(
    spark, configure, odd_sources, odd_warehouse, warehouse
):
    configure(ROWS_PER_SLICE_SETTING, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_env = spark.sparkContext._jsc.sc().env()
    with side_by_side(spark) as submit:
        future = submit(run_warehouse, SourceFolder(spark, odd_sources), warehouse)
        for _ in range(25):
            wait([future], timeout=0.4)
            # Simulate host loss by unregistering its map outputs, forcing Spark to recompute upstream stages.
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
    for table in tables.MODEL:
        assert_rows(
            future.result().read(table), Warehouse(spark, odd_warehouse).read(table)
        )
