"""Incremental year loads and crosswalk corrections match a full warehouse rebuild from the updated sources."""

from dataclasses import replace

import pytest

from beanmart.jobs.queries import apply_crosswalk_corrections
from beanmart.jobs.run import run_warehouse
from beanmart.jobs.update import correct_crosswalk, load_years
from beanmart.operators.keys import KeyViolation
from beanmart.revisions.refresh import apply_revisions
from beanmart.sources.raw import REVISION_SCHEMA, SourceFolder
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_rows

CORRECTIONS = "usda_code string, iso3 string"


def filter_sample_by_years(sample: samples.Sample, years: range) -> samples.Sample:
    population = [
        (*id_fields, {year: by_year[year] for year in by_year.keys() & years})
        for *id_fields, by_year in sample.population
    ]
    return replace(
        sample,
        reports=[report for report in sample.reports if report[2] in years],
        population=population,
    )


def test_load_years_is_incremental_and_idempotent(
    spark, tidy_warehouse, warehouse, tmp_path
):
    old_source = SourceFolder(
        spark,
        samples.write(
            filter_sample_by_years(samples.build_clean_sample(), range(2024)),
            tmp_path / "old",
        ),
    )
    new_source = SourceFolder(
        spark,
        samples.write(
            filter_sample_by_years(samples.build_clean_sample(), range(2024, 2026)),
            tmp_path / "new",
        ),
    )
    initial_snapshot = run_warehouse(old_source, warehouse)
    first_snapshot, second_snapshot = (
        load_years(new_source.coffee, new_source.population, warehouse)
        for _ in range(2)
    )

    assert all(
        first_snapshot.version(table).folder == initial_snapshot.version(table).folder
        for table in (*tables.STAGING, *tables.CORE)
    )
    for table in tables.MODEL:
        expected = Warehouse(spark, tidy_warehouse).read(table).collect()
        assert_rows(first_snapshot.read(table), expected)
        assert_rows(second_snapshot.read(table), expected)


def test_duplicate_population_key_leaves_warehouse_unchanged(spark, filled, tmp_path):
    duplicate_sample = samples.Sample(
        population=[("AVL", "Avalor", {2025: 1}), ("avl", "Avalor", {2025: 2})]
    )
    source = SourceFolder(spark, samples.write(duplicate_sample, tmp_path / "raw"))
    initial_snapshot_number = filled.snapshot().number
    with pytest.raises(KeyViolation, match="AVL, year = 2025"):
        load_years(source.coffee, source.population, filled)
    assert filled.snapshot().number == initial_snapshot_number


def test_corrections_recompute_old_and_new_target_countries(
    spark, filled, warehouse, tmp_path
):
    country_by_code = {"ZZ": "COR", "DW": "EIS", "CN": "BRK"}
    sample = samples.build_clean_sample()
    sample.crosswalk = [
        entry for entry in sample.crosswalk if entry[0] not in country_by_code
    ]
    sample.crosswalk += [
        (code, None, country, None) for code, country in country_by_code.items()
    ]
    rebuilt_snapshot = run_warehouse(
        SourceFolder(spark, samples.write(sample, tmp_path / "raw")), warehouse
    )

    corrections_df = spark.createDataFrame([*country_by_code.items()] * 2, CORRECTIONS)
    first_snapshot, second_snapshot = (
        correct_crosswalk(corrections_df, filled) for _ in range(2)
    )
    assert_rows(
        second_snapshot.read(tables.COFFEE_CROSSWALK),
        first_snapshot.read(tables.COFFEE_CROSSWALK),
    )
    for table in (*tables.CORE, *tables.ANALYTICS):
        assert_rows(second_snapshot.read(table), rebuilt_snapshot.read(table))


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([("ZZ", "COR"), ("ZZ", "AVL")], KeyViolation),
        ([(None, "COR")], KeyViolation),
        ([("ZZ", "XKV")], ValueError),
    ],
)
def test_invalid_corrections_are_rejected(spark, filled, rows, error):
    with pytest.raises(error):
        correct_crosswalk(spark.createDataFrame(rows, CORRECTIONS), filled)


def test_revision_is_remapped_to_corrected_country(spark, filled):
    revision = (
        1,
        samples.NEW_YEAR,
        samples.NEW_YEAR,
        "ZZ",
        None,
        "2024",
        samples.CONSUMPTION,
        "85",
    )
    apply_revisions(spark.createDataFrame([revision], REVISION_SCHEMA), filled)
    corrected_snapshot = correct_crosswalk(
        spark.createDataFrame([("ZZ", "COR")], CORRECTIONS), filled
    )
    assert tables.COFFEE_FIGURES in corrected_snapshot
    assert (
        corrected_snapshot.read(tables.MARKET_SCORE)
        .filter("country_id = 'COR'")
        .first()
        .domestic_consumption_kg
        == 6e6
    )


def test_only_codes_with_one_suggested_country_are_corrected(spark, tmp_path):
    sample = samples.markets({"AVALOR": {2024: 10}, "BRAKKEN": {2024: 12}})
    sample.reports += samples.build_consumption_reports("A2", "Avalon", 2023, [1, 5])
    sample.reports += [
        *samples.build_consumption_reports("X", "Avalor", 2024, [7]),
        *samples.build_consumption_reports("X", "Braken", 2024, [7]),
    ]
    assert_rows(
        apply_crosswalk_corrections(spark, samples.write(sample, tmp_path)),
        [
            ("AVALOR", 2023, None, 60_000.0, "added", 1),
            ("AVALOR", 2024, 600_000.0, 900_000.0, "kept", 1),
            ("BRAKKEN", 2024, 720_000.0, 720_000.0, "kept", 2),
        ],
    )
