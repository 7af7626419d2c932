"""Test the insight queries on five synthetic markets against hand-calculated results."""

from decimal import Decimal

import pytest

from beanmart.dashboard.queries import recommended_markets, trend_chart_series
from beanmart.insights import queries
from beanmart.jobs.queries import warehouse_full_run
from tests import samples
from tests.comparing import assert_rows

# Kilograms per source unit.
KG_PER_UNIT = 60_000.0

# Global consumption is 250 units in 2014, then 132, 125, 117, 111, 100 and 100 from 2019 to 2024.
CONSUMPTION_UNITS = {
    "BIG": {2014: 200, 2019: 128, 2020: 120, 2021: 110, 2022: 100, 2023: 80, 2024: 64},
    "FAST": {2014: 1, 2019: 1, 2020: 2, 2021: 4, 2022: 8, 2023: 16, 2024: 32},
    "FLAT": dict.fromkeys(range(2019, 2025), 3),
    "NEW": {2024: 1},
    "GONE": {2014: 49, 2023: 1},
}
FIVE_YEAR_HALVING_CAGR_PCT = (0.5**0.2 - 1) * 100


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Build the test warehouse and return a function that runs a query against it.

    FAST doubles its population and starts producing coffee in 2024, and also reports consumption for 2025.
    """
    sample = samples.markets(CONSUMPTION_UNITS)
    base_dir = tmp_path_factory.mktemp("five_markets")
    sample.population[1][2][2024] = 2000
    supply = {"Production": 40, "Imports": 2, "Exports": 5}
    sample.reports += [("FAST", "FAST", 2024, *measure) for measure in supply.items()]
    sample.reports += samples.build_consumption_reports("FAST", "FAST", 2025, [64])
    warehouse_full_run(
        spark, samples.write(sample, base_dir / "raw"), str(base_dir / "warehouse")
    )
    return lambda query: query(spark, str(base_dir / "warehouse"))


def test_growth_history_lags_by_rows(ask):
    result_df = ask(queries.growth_history).filter(
        "country_id = 'FAST' AND year IN (2014, 2019, 2023, 2024)"
    )
    assert_rows(
        result_df.drop("country_id"),
        [
            (2014, KG_PER_UNIT, None, None, None),
            (2019, KG_PER_UNIT, 0.0, None, None),
            (2023, 16 * KG_PER_UNIT, 100.0, (16**0.2 - 1) * 100, None),
            (2024, 32 * KG_PER_UNIT, 100.0, 100.0, None),
        ],
    )


def test_calendar_growth_lags_by_calendar_years(ask):
    assert_rows(
        ask(queries.calendar_growth),
        [
            ("BIG", 2024, -20.0, FIVE_YEAR_HALVING_CAGR_PCT, (0.32**0.1 - 1) * 100, 5),
            ("FAST", 2024, 100.0, 100.0, (2**0.5 - 1) * 100, 5),
            ("FLAT", 2024, 0.0, 0.0, None, 5),
            ("NEW", 2024, None, None, None, None),
        ],
    )


def test_like_for_like_excludes_entering_and_exiting_markets(ask):
    assert_rows(
        ask(queries.like_for_like_trend).filter("year IN (2019, 2023, 2024)"),
        [
            (2019, 0, 3, 0, None, None, None),
            (2023, 3, 1, 0, 99 * KG_PER_UNIT, 111 * KG_PER_UNIT, -1200 / 111),
            (2024, 3, 1, 1, 99 * KG_PER_UNIT, 99 * KG_PER_UNIT, 0.0),
        ],
    )


def test_growth_contributions_sum_to_global_change(ask):
    assert_rows(
        ask(queries.entry_timing),
        [(2024, 2014, 0.1, 0.25, -60.0, 0.0, -1100 / 111, True)],
    )
    contributions = [
        ("BIG", 200 * KG_PER_UNIT, 64 * KG_PER_UNIT, -136 * KG_PER_UNIT, -54.4, "both"),
        ("FAST", KG_PER_UNIT, 32 * KG_PER_UNIT, 31 * KG_PER_UNIT, 12.4, "both"),
        ("FLAT", None, 3 * KG_PER_UNIT, 3 * KG_PER_UNIT, 1.2, "entered"),
        ("NEW", None, KG_PER_UNIT, KG_PER_UNIT, 0.4, "entered"),
        ("GONE", 49 * KG_PER_UNIT, None, -49 * KG_PER_UNIT, -19.6, "left"),
    ]
    assert_rows(ask(queries.growth_contribution), contributions)
    assert sum(row[4] for row in contributions) == pytest.approx(-60)


def test_growth_decomposes_into_population_and_per_capita_effects(ask):
    expected = [
        ("BIG", -136 * KG_PER_UNIT, 0.0, -136 * KG_PER_UNIT),
        ("FAST", 31 * KG_PER_UNIT, 8.5 * KG_PER_UNIT, 22.5 * KG_PER_UNIT),
    ]
    assert_rows(ask(queries.growth_decomposition), expected)


def test_fitted_growth_regresses_on_calendar_year(ask):
    # For FAST, log2(units) is 0, 0, 1, 2, 3, 4 and 5 at year offsets -10, -5, -4, -3, -2, -1 and 0.
    slope = (7 * -20 + 25 * 15) / (7 * 155 - 25**2)
    expected = [
        ("FAST", 7, 2**slope, 2 ** ((15 + 25 * slope) / 7) * KG_PER_UNIT),
        ("FLAT", 6, 1.0, 3 * KG_PER_UNIT),
    ]
    assert_rows(ask(queries.fitted_growth).filter("country_id != 'BIG'"), expected)


def test_latest_year_of_score_history_matches_current_ranking(ask):
    assert_rows(
        ask(queries.score_history).filter("year = 2024").drop("year"),
        [
            ("FAST", 2 / 3, 1.0, Decimal("0.8"), 1, 2, 1),
            ("BIG", 1.0, 1 / 3, Decimal("0.7333"), 2, 1, -1),
            ("FLAT", 1 / 3, 2 / 3, Decimal("0.4667"), 3, 3, 0),
            ("NEW", 0.0, 0.0, Decimal(0), 4, None, None),
        ],
    )
    top_markets = [
        (1, "FAST", Decimal("0.8")),
        (2, "BIG", Decimal("0.7333")),
        (3, "FLAT", Decimal("0.4667")),
    ]
    assert_rows(
        ask(recommended_markets).select("place", "country_id", "composite_score"),
        top_markets,
    )


def test_backtest_uses_five_calendar_year_horizon(ask):
    assert_rows(
        ask(queries.score_backtest).filter("year <= 2019"),
        [
            (2014, 6, 1, 1, 200 * KG_PER_UNIT, 128 * KG_PER_UNIT, -36.0),
            (2014, 3, 1, 0, None, None, None),
            (2014, 0, 1, 1, KG_PER_UNIT, KG_PER_UNIT, 0.0),
            (2019, 6, 1, 1, 128 * KG_PER_UNIT, 64 * KG_PER_UNIT, -50.0),
            (2019, 3, 1, 1, 3 * KG_PER_UNIT, 3 * KG_PER_UNIT, 0.0),
            (2019, 0, 1, 1, KG_PER_UNIT, 32 * KG_PER_UNIT, 3100.0),
        ],
    )


def test_top_market_changes_when_size_weight_exceeds_two_thirds(ask):
    result_df = ask(queries.weight_sensitivity)
    top_markets = [
        (weight, "FAST" if weight < 67 else "BIG") for weight in range(0, 101, 10)
    ]
    assert_rows(
        result_df.filter("place = 1").select("size_weight_pct", "country_id"),
        top_markets,
    )
    default_weight_rows = [
        (60, 1, "FAST", 0.8, 1),
        (60, 2, "BIG", 11 / 15, 2),
        (60, 3, "FLAT", 7 / 15, 3),
    ]
    growth_only_rows = [
        (0, 1, "FAST", 1.0, 1),
        (0, 2, "FLAT", 2 / 3, 3),
        (0, 3, "BIG", 1 / 3, 2),
    ]
    assert_rows(
        result_df.filter("size_weight_pct IN (0, 60)"),
        default_weight_rows + growth_only_rows,
    )


def test_size_only_ranking_puts_shrinking_market_first(ask):
    expected = [
        ("BIG", 1, 2, "shrinking"),
        ("FAST", 2, 1, "growing"),
        ("FLAT", 3, 3, "flat"),
        ("NEW", 4, 4, "unknown"),
    ]
    assert_rows(ask(queries.size_versus_score).drop("country_name"), expected)


def test_shortlist_tiers_are_successive_pareto_fronts(ask):
    tiers_df = ask(queries.market_shortlist_tiers).select("country_id", "tier")
    assert_rows(tiers_df, [("BIG", 1), ("FAST", 1), ("FLAT", 2), ("NEW", 3)])


def test_demand_shares_sum_to_100_percent(ask):
    expected = [
        ("BIG", 1, 64.0, 64.0),
        ("FAST", 2, 32.0, 96.0),
        ("FLAT", 3, 3.0, 99.0),
        ("NEW", 4, 1.0, 100.0),
    ]
    assert_rows(
        ask(queries.market_concentration).drop("domestic_consumption_kg"), expected
    )


def test_tied_volumes_share_rank_across_years(ask):
    # There are 23 observations with 15 distinct values: four equal 1, one equals 2 and six equal 3.
    result_df = ask(queries.all_time_ranks).filter(
        f"domestic_consumption_kg IN ({KG_PER_UNIT}, {3 * KG_PER_UNIT}, {200 * KG_PER_UNIT})"
    )
    expected = (
        [(KG_PER_UNIT, 0.0, 15)] * 4
        + [(3 * KG_PER_UNIT, 5 / 22, 13)] * 6
        + [(200 * KG_PER_UNIT, 1.0, 1)]
    )
    assert_rows(result_df.drop("country_id", "year"), expected)


def test_headroom_is_relative_to_global_average(ask):
    result_df = ask(queries.per_capita_headroom).drop(
        "country_name", "population", "per_capita_kg"
    )
    expected = [
        ("BIG", 0.0, 1.0),
        ("FAST", 8 * KG_PER_UNIT, 1.25),
        ("FLAT", 17 * KG_PER_UNIT, 20 / 3),
        ("NEW", 19 * KG_PER_UNIT, 20.0),
    ]
    assert_rows(
        result_df,
        [
            (country, 100 * KG_PER_UNIT / 5000, *metrics)
            for country, *metrics in expected
        ],
    )


def test_missing_population_is_forward_filled(ask):
    result_df = ask(queries.per_capita_last_known_population).filter(
        "country_id = 'FAST' AND year >= 2023"
    )
    expected = [
        (2023, 2023, 1000, 960.0),
        (2024, 2024, 2000, 960.0),
        (2025, 2024, 2000, 1920.0),
    ]
    assert_rows(result_df.drop("country_id", "domestic_consumption_kg"), expected)


def test_new_production_reclassifies_net_importer_as_net_producer(ask):
    assert_rows(
        ask(queries.supply_exposure).filter("year >= 2023"),
        [
            (2023, "Net importer", 4, 100 * KG_PER_UNIT, 100.0, 0),
            (2024, "Net importer", 3, 68 * KG_PER_UNIT, 68.0, 0),
            (2024, "Net producer", 1, 32 * KG_PER_UNIT, 32.0, 1),
        ],
    )
    balance_df = (
        ask(queries.supply_balance)
        .filter("country_id = 'FAST' AND year >= 2024")
        .drop("country_id")
    )
    assert_rows(
        balance_df,
        [
            (2024, -3 * KG_PER_UNIT, 5 * KG_PER_UNIT, -27 * KG_PER_UNIT, 1.25, True),
            (2025, 0.0, -64 * KG_PER_UNIT, -91 * KG_PER_UNIT, None, False),
        ],
    )


def test_trend_omits_yoy_change_for_first_year(ask):
    expected = [
        ("Consumption (kg)", 2014, 250 * KG_PER_UNIT),
        ("Consumption (kg)", 2019, 132 * KG_PER_UNIT),
        ("YoY %", 2019, -47.2),
    ]
    assert_rows(ask(trend_chart_series).filter("year <= 2019"), expected)
