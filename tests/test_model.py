"""Tests for the model's results on small, hand-checkable sources, and for its query plans."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException

from beanmart.plans import scoring
from beanmart.plans.model import Model, PublishedModel
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_rows, final_plan


@pytest.fixture
def stored(spark, tidy_warehouse):
    return Warehouse(spark, tidy_warehouse).read


@pytest.fixture
def model_of(spark, tmp_path):
    return lambda sample: Model(SourceFolder(spark, samples.write(sample, tmp_path)))


def test_ranking(stored):
    scores = stored(tables.MARKET_SCORE)
    assert_rows(
        scores.select(
            "country_id",
            "size_score",
            "growth_score",
            "composite_score",
            "supply_position",
            "market_rank",
        ),
        [
            ("AVL", 1.0, 1.0, Decimal("1"), "Net importer", 1),
            ("BRK", 0.5, 0.0, Decimal("0.3"), "Net importer", 2),
            ("COR", 0.0, 0.5, Decimal("0.2"), "Net producer", 3),
        ],
    )
    metrics = scores.orderBy("market_rank").select(
        "domestic_consumption_kg", "per_capita_kg", "yoy_pct", "cagr_5y_pct"
    )
    assert [tuple(row) for row in metrics.collect()] == [
        pytest.approx((366e6, 0.259574, 15.094340, 15.250208), abs=1e-6),
        pytest.approx((270e6, 3.913043, 2.272727, 2.383626), abs=1e-6),
        pytest.approx((0.9e6, 0.0225, 50.0, 8.447177), abs=1e-6),
    ]


def test_global_trend_excludes_blocs_and_years_without_population(stored):
    trend = stored(tables.GLOBAL_TREND).orderBy("year").collect()
    assert [row.year for row in trend] == list(range(2019, 2025))
    assert [row.world_consumption_kg for row in trend] == [
        420.6e6,
        456.6e6,
        492.6e6,
        534.6e6,
        582.6e6,
        636.9e6,
    ]
    assert {row.covered_population for row in trend} == {1_519_000_000}
    assert (trend[0].yoy_pct, trend[-1].yoy_pct) == (None, pytest.approx(9.320288))


def test_unmatched_codes(stored):
    coffee_codes = [
        ("coffee", "E4", "Eastern Union"),
        ("coffee", "KV", "Korvia"),
        ("coffee", "ZZ", "Nowhere"),
    ]
    assert_rows(
        stored(tables.UNMATCHED_CODES), [*coffee_codes, ("population", "WLD", "World")]
    )


def test_validation_report(stored):
    assert dict(stored(tables.VALIDATION_REPORT).collect()) == {
        "staging.coffee rows": "33",
        "staging.population rows": "24",
        "staging.country_codes rows": "5",
        "staging.coffee_crosswalk rows": "7",
        "core.dim_country rows": "5",
        "core.fact_coffee rows": "25",
        "core.fact_population rows": "18",
        "analytics.consumption_per_capita rows": "18",
        "analytics.market_score rows": "3",
        "latest data year": "2024",
        "unmatched coffee codes": "3",
        "unmatched population codes": "1",
    }


def test_missing_years_extend_growth_rate_period(model_of):
    units_by_year = {2000: 1, 2010: 2, 2011: 4, 2012: 8, 2020: 16, 2024: 32}
    model = model_of(samples.markets({"GAP": units_by_year, "GONE": {2023: 5}}))
    scores = model[tables.MARKET_SCORE].select(
        "country_id", "yoy_pct", "cagr_5y_pct", "composite_score", "market_rank"
    )
    assert_rows(scores, [("GAP", 100.0, 100.0, Decimal(0), 1)])


def test_mathematically_equal_composite_scores_share_rank(model_of):
    # Two size ranks carry the same weight as three growth ranks, but 0.6 * 0.2 != 0.4 * 0.3 in floating point.
    growth_ranks = [3, 1, 0, 2, 4, 5, 6, 7, 8, 9, 10]
    model = model_of(
        samples.markets(
            {
                f"M{size}": dict.fromkeys(
                    range(2019, 2024), (size + 1) * 1024 / 2**growth
                )
                | {2024: (size + 1) * 1024}
                for size, growth in enumerate(growth_ranks)
            }
        )
    )
    ranks = dict(
        model[tables.MARKET_SCORE].select("country_id", "market_rank").collect()
    )
    assert (ranks["M3"], ranks["M0"], ranks["M2"], ranks["M1"]) == (8, 9, 9, 10)

    size_only_scores = scoring.market_score(model.markets, size_weight_pct=100)
    assert_rows(
        size_only_scores.select("country_id", "market_rank"),
        [(f"M{size}", 11 - size) for size in range(11)],
    )


def test_latest_year_flag_is_null_without_consumption_data(model_of):
    model = model_of(samples.markets({"AAA": {2024: "unreadable"}}))
    assert_rows(
        model.panel.select("country_id", "per_capita_kg", "is_latest_year"),
        [("AAA", None, None)],
    )
    assert model[tables.MARKET_SCORE].collect() == []


def test_duplicate_population_key_fails_downstream_tables(model_of):
    sample = samples.build_clean_sample()
    sample.population.append((" brk", "Brakken", {2024: 69_000_000}))
    with pytest.raises(
        SparkRuntimeException, match="core.fact_population .* BRK, year = 2024"
    ):
        model_of(sample)[tables.GLOBAL_TREND].collect()


def test_demand_query_pushes_down_filter_and_prunes_columns(
    spark, configure, generated_sources
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = final_plan(
        Model.of_demand(SourceFolder(spark, generated_sources))[tables.GLOBAL_TREND]
    )
    assert "EqualTo(attribute_description,Domestic Consumption)" in plan
    scanned_cols = {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    code_cols = {"country_code", "usda_code", "iso3", "iso3_code"}
    data_cols = {"market_year", "reported_value"}
    assert {name for name in scanned_cols if not re.fullmatch(r"y\d+", name)} == {
        *code_cols,
        *data_cols,
        "attribute_description",
    }


def test_panel_plan_avoids_forced_broadcasts_and_python_udfs(
    spark, configure, generated_sources
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = final_plan(Model(SourceFolder(spark, generated_sources)).named_history)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_reports_are_partially_aggregated_before_first_shuffle(
    spark, generated_sources
):
    plan = final_plan(Model(SourceFolder(spark, generated_sources))[tables.FACT_COFFEE])
    plan_above_scan = plan.partition("FileScan parquet [country_code")[0]
    first_stage = plan_above_scan.rpartition("Exchange")[2]
    assert "partial_sum" in first_stage and "Join" not in first_stage


def test_population_duplicates_are_counted_before_shuffle(spark, generated_sources):
    plan = final_plan(
        Model(SourceFolder(spark, generated_sources))[tables.FACT_POPULATION]
    )
    plan_below_shuffle = plan.partition("Exchange hashpartitioning(country_id")[2]
    assert "partial_count" in plan_below_shuffle.splitlines()[1]


def test_global_trend_raises_on_population_overflow(model_of):
    sample = samples.markets({"AAA": {2024: 1}, "BBB": {2024: 1}})
    sample.population = [(code, code, {2024: 2**63 - 1}) for code in ("AAA", "BBB")]
    with pytest.raises(ArithmeticException, match="overflow"):
        model_of(sample)[tables.GLOBAL_TREND].collect()


def test_published_panel_plan_reads_core_tables_directly(filled):
    panel = PublishedModel(filled.snapshot()).plan(tables.CONSUMPTION_PER_CAPITA)
    assert set(panel.inputFiles()) == {
        file for table in tables.CORE for file in filled.read(table).inputFiles()
    }
