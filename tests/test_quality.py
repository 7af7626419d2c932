"""Tests for data quality reports, with one injected defect of each kind. Expected rows are calculated by hand."""

import pytest

from beanmart.quality import queries
from tests import samples
from tests.comparing import assert_rows
from tests.samples import CONSUMPTION

# Kilograms per source unit.
KG_PER_UNIT = 60_000.0


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a query runner over the clean sample plus defective data for Fenn and a few unmatched rows."""
    sample = samples.build_clean_sample()
    for first_year, units in {2018: [10, 10, 10, 1, 10], 2019: [10], 2024: [0]}.items():
        sample.reports += samples.build_consumption_reports(
            "FN", "Fenn", first_year, units
        )
    sample.crosswalk += [
        ("FN", "Fenn", "FEN", None),
        (" fn", "Fenn", "fen", None),
        ("XX", "Idle", "BRK", None),
    ]
    sample.crosswalk += [("YY", "Torn", "BRK", None), ("YY", "Torn", None, None)]
    sample.countries += [
        ("FE", "FEN", 6, "Fenn", "1, 2"),
        ("FE", "fen ", "6.0", "Fenn", "1,2"),
    ]
    sample.countries += [
        ("FE", "FEN", 6, "Fen", "1, 2"),
        ("ZZ", "NA", 7, "Nowhere", None),
    ]
    sample.population += [
        (
            "FEN",
            "Fenn",
            {2019: 5, 2020: "1,000", 2021: "NA", 2022: "0.9", 2023: 5, 2024: 5},
        )
    ]
    sample.population += [(f"Z{i:02d}", "Area", {2024: 9}) for i in range(25)]
    folder = samples.write(sample, tmp_path_factory.mktemp("faulty"))
    return lambda query: query(spark, folder)


def test_crosswalk_audit_assigns_first_matching_status(ask):
    assert_rows(
        ask(queries.crosswalk_audit).filter("status != 'ok' OR usda_code = 'AV'"),
        [
            ("AV", 1, 1, 9, 0.0, "ok"),
            ("E4", 1, 0, 1, 0.0, "no target"),
            ("KV", 1, 0, 1, 0.0, "unknown target"),
            ("FN", 2, 2, 7, 51 * KG_PER_UNIT, "repeated"),
            ("XX", 1, 1, 0, 0.0, "unused"),
            ("YY", 2, 1, 0, 0.0, "conflicting"),
        ],
    )


def test_detects_collision_with_iso2_code_of_another_country(ask):
    assert_rows(
        ask(queries.code_collisions),
        [("AV", "AVL", "EIS", "Avalor", "Eisland", 33_000 * KG_PER_UNIT)],
    )


def test_overlaps_count_distinct_codes_not_duplicate_mappings(ask):
    assert_rows(
        ask(queries.folded_code_overlaps),
        [("COR", 2024, 2, 15 * KG_PER_UNIT, "CM", 10 * KG_PER_UNIT)],
    )


def test_only_identical_reports_count_as_duplicates(ask):
    assert_rows(
        ask(queries.repeated_reports),
        [("FN", CONSUMPTION, 7, 51 * KG_PER_UNIT, 1, 10 * KG_PER_UNIT)],
    )


def test_volume_reconciliation_balances(ask):
    reconciliation = ask(queries.volume_reconciliation)
    assert_rows(
        reconciliation.filter(
            f"attribute = '{CONSUMPTION}' AND year IN (2019, 2024, 2025)"
        ).drop("attribute"),
        [
            (
                2019,
                7730 * KG_PER_UNIT,
                0.0,
                20 * KG_PER_UNIT,
                700 * KG_PER_UNIT,
                7050 * KG_PER_UNIT,
            ),
            (
                2024,
                51_336 * KG_PER_UNIT,
                40_021 * KG_PER_UNIT,
                0.0,
                700 * KG_PER_UNIT,
                10_615 * KG_PER_UNIT,
            ),
            (2025, 6500 * KG_PER_UNIT, 0.0, 0.0, 6500 * KG_PER_UNIT, 0.0),
        ],
    )
    assert (
        reconciliation.filter(
            "staged_kg - unmatched_kg + extra_kg != no_population_kg + panel_kg"
        ).collect()
        == []
    )


def test_reference_year_is_latest_with_consumption_and_population(ask):
    expected = [
        (2020, 5, 3, 3, 60.0, False),
        (2024, 5, 4, 4, 80.0, True),
        (2025, 1, 0, 0, 0.0, False),
    ]
    assert_rows(
        ask(queries.coverage_by_year).filter("year IN (2020, 2024, 2025)"), expected
    )


def test_missing_population_report_ignores_years_missing_for_all_countries(ask):
    expected = [
        ("DUN", "Dunwall", 6, 2019, 2024, 4200 * KG_PER_UNIT, True),
        ("FEN", "Fenn", 2, 2020, 2021, 22 * KG_PER_UNIT, False),
    ]
    assert_rows(ask(queries.markets_without_population), expected)


def test_unscored_countries_include_reason(ask):
    assert_rows(
        ask(queries.unscored_countries),
        [
            ("DUN", "Dunwall", "no population", 2024, 700 * KG_PER_UNIT),
            ("EIS", "Eisland", "no source code", None, None),
            ("FEN", "Fenn", "not positive", 2024, 0.0),
        ],
    )


def test_history_gaps_detect_missing_consumption_or_population(ask):
    expected = [
        ("FEN", 2020, 2021, 2, 40 * KG_PER_UNIT, 20 * KG_PER_UNIT),
        ("FEN", 2023, 2023, 1, 20 * KG_PER_UNIT, 0.0),
    ]
    assert_rows(ask(queries.history_gaps), expected)


def test_flags_duplicate_report_as_spike_and_dropped_digit_as_dip(ask):
    expected = [
        ("FEN", 2019, 20 * KG_PER_UNIT, 40 * KG_PER_UNIT, 20 * KG_PER_UNIT, "spike"),
        ("FEN", 2021, 20 * KG_PER_UNIT, 2 * KG_PER_UNIT, 20 * KG_PER_UNIT, "dip"),
    ]
    assert_rows(ask(queries.consumption_spikes), expected)


def test_rejected_population_cells_exclude_missing_values(ask):
    expected = [
        ("FEN", 2020, "1,000", "unreadable"),
        ("FEN", 2022, "0.9", "not positive"),
    ]
    assert_rows(ask(queries.rejected_population_cells), expected)


def test_country_rows_are_compared_after_normalization(ask):
    expected = [
        (7, "FEN", "repeated", 6, False),
        (8, "FEN", "repeated", 6, True),
        (9, None, "no iso3", None, None),
    ]
    assert_rows(ask(queries.discarded_country_rows), expected)


def test_unmatched_preview_shows_25_codes_with_total_count(ask):
    codes = ["WLD", *(f"Z{i:02d}" for i in range(24))]
    expected = [
        (position, code, 26, True) for position, code in enumerate(codes, start=1)
    ]
    assert_rows(ask(queries.unmatched_population_preview), expected)
