"""Operations on stored tables minimize shuffled rows, even with automatic broadcast joins disabled."""

import pytest
from pyspark.sql.functions import input_file_name, substring

from beanmart.jobs.load import load_staging
from beanmart.operators import joins, keys
from beanmart.operators.compare import count_differences
from beanmart.plans import analytics, core, staging
from beanmart.plans.model import Model, PublishedModel
from beanmart.revisions import figures, refresh
from beanmart.runtime import CountedFrame
from beanmart.sources.raw import RawSources, SourceFolder
from beanmart.warehouse import store, tables
from tests.comparing import assert_rows, shuffled_rows

ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def population(spark):
    """Population rows for 1,000 countries over 20 years."""
    return spark.range(ROW_COUNT).selectExpr(
        "string(id DIV 20) country_id", "int(2000 + id % 20) year", "id population"
    )


@pytest.fixture
def scattered(spark, tidy_sources):
    """Sources with synthetic reports for 2,500 codes, in eight partitions that each contain every code once."""
    base_sources = SourceFolder(spark, tidy_sources)
    reports = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "concat('C', id % 2500) country_code",
        "concat('Land ', id % 2500) country_name",
        "'2024' market_year",
        "'Imports' attribute_description",
        "string(id) reported_value",
    )
    return RawSources(
        reports, base_sources.population, base_sources.countries, base_sources.crosswalk
    )


def test_revision_batch_shuffles_only_candidate_rows(spark, warehouse, population):
    coffee = population.selectExpr(
        "country_id usda_code", "year", "'Imports' attribute", "1D value_kg"
    )
    warehouse.store(tables.COFFEE_FIGURES, figures.original_figures(coffee))

    def apply_revision(revision_id: int) -> None:
        revision_exprs = [
            f"{revision_id}D value_kg",
            f"{revision_id}L revision_id",
            "timestamp(NULL) released_at",
        ]
        latest_revisions = joins.weigh(
            coffee.filter("usda_code = '7'").selectExpr(
                *tables.FIGURE_KEY, *revision_exprs
            )
        )
        current_version = warehouse.snapshot().version(tables.COFFEE_FIGURES)
        warehouse.publish(
            refresh.merge_figures(warehouse, current_version, latest_revisions)
        )

    assert (
        shuffled_rows(
            spark, lambda: [apply_revision(revision_id) for revision_id in (2, 4, 3)]
        )
        < ROW_COUNT / 4
    )
    assert_rows(
        warehouse.read(tables.COFFEE_FIGURES).groupBy("value_kg").count(),
        [(1.0, ROW_COUNT - 20), (4.0, 20)],
    )


def test_large_patch_does_not_shuffle_unchanged_rows(
    spark, monkeypatch, warehouse, population
):
    monkeypatch.setattr(store, "MANY_PATCH_ROWS", 10)
    changes = population.filter("country_id = '7'").selectExpr(
        "country_id", "year + 1 year", "-1L population"
    )
    base_version = warehouse.write(tables.FACT_POPULATION, population)
    patched = warehouse.read_version(
        warehouse.write_upsert(tables.FACT_POPULATION, base_version, changes)
    )
    assert shuffled_rows(spark, patched.collect) < ROW_COUNT / 10
    assert_rows(
        patched, population.filter("country_id != '7' OR year = 2000").union(changes)
    )


@pytest.mark.parametrize("words", [1, 64, joins.MAX_FILTER_WORDS])
def test_key_filter_has_no_false_negatives_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    lookup_keys = CountedFrame(spark.range(0, 2000, 10).selectExpr("int(id) id"), 200)
    candidates, non_candidates = joins.split_by_candidate_keys(
        spark.range(2000), lookup_keys, ["id"]
    )
    assert_rows(candidates.union(non_candidates), spark.range(2000))
    assert non_candidates.filter("id % 10 = 0").isEmpty()


def test_last_reported_year_avoids_joining_all_years(spark, population):
    coffee = population.withColumnRenamed("population", analytics.CONSUMPTION)
    assert (
        shuffled_rows(spark, lambda: analytics.last_reported_year(coffee, population))
        < ROW_COUNT / 4
    )
    assert (
        analytics.last_reported_year(coffee, population.filter("year < 2019")) == 2018
    )

    disjoint_from_2015 = coffee.filter(
        "year < 2015 OR country_id = '1'"
    ), population.filter("year < 2015 OR country_id = '2'")
    assert analytics.last_reported_year(*disjoint_from_2015) == 2014
    assert (
        analytics.last_reported_year(
            coffee.filter("year < 2005"), population.filter("year >= 2005")
        )
        is None
    )


def test_count_differences_shuffles_only_candidate_rows(spark, population):
    changed = population.replace(7, -7, "population")
    assert count_differences(population, changed) == 2
    assert (
        shuffled_rows(spark, lambda: count_differences(population, changed))
        < ROW_COUNT / 2
    )


@pytest.mark.parametrize(
    ("left", "right", "differences"),
    [
        ("('a', string(NULL))", "(string(NULL), 'a')", 2),
        ("('', 'a')", "(string(NULL), 'a')", 2),
        ("('ab', 'c')", "('a', 'bc')", 2),
        ("('a', 1), ('b', 2)", "('a', 2), ('b', 1)", 4),
        ("('a'), ('a')", "('a '), ('a ')", 4),
        ("(array('a', NULL))", "(array(NULL, 'a'))", 2),
        ("(1, double('NaN'), 0D)", "(1L, double('NaN'), double('-0.0'))", 0),
    ],
)
def test_count_differences_distinguishes_similar_rows(spark, left, right, differences):
    assert (
        count_differences(spark.sql(f"VALUES {left}"), spark.sql(f"VALUES {right}"))
        == differences
    )


def test_key_constraint_is_enforced_without_full_shuffle(spark, warehouse, population):
    assert (
        shuffled_rows(
            spark, lambda: warehouse.store(tables.FACT_POPULATION, population)
        )
        < ROW_COUNT / 10
    )
    assert_rows(warehouse.read(tables.FACT_POPULATION), population)


@pytest.mark.parametrize(
    "bad",
    ["('7', 2003, 1)", "('7', NULL, 1)", "(NULL, 2003, 1)", "('', -1, 1), ('', -1, 2)"],
)
def test_single_key_violation_fails_write_and_leaves_no_files(
    spark, warehouse, population, bad
):
    with pytest.raises(keys.KeyViolation):
        warehouse.write(
            tables.FACT_POPULATION, population.union(spark.sql(f"VALUES {bad}"))
        )
    assert warehouse.root.names("core/fact_population") == []


def test_build_drops_unmatched_codes_without_shuffling_population(
    spark, warehouse, population
):
    staged = population.selectExpr("nullif(country_id, '8') iso3", "year", "population")
    countries = population.select("country_id").distinct().filter("country_id != '7'")
    warehouse.replace({tables.POPULATION: staged, tables.DIM_COUNTRY: countries})

    def build() -> None:
        warehouse.store(
            tables.FACT_POPULATION,
            PublishedModel(warehouse.snapshot()).plan(tables.FACT_POPULATION),
        )

    assert shuffled_rows(spark, build) < ROW_COUNT / 4
    assert_rows(
        warehouse.read(tables.FACT_POPULATION),
        population.filter("country_id NOT IN ('7', '8')"),
    )


@pytest.mark.parametrize("through_datasets", [True, False])
def test_stored_reports_are_aggregated_before_shuffle(
    spark, warehouse, scattered, through_datasets
):
    if through_datasets:
        load_staging(scattered, warehouse)
    else:
        warehouse.replace(Model(scattered).staged(tables.STAGING))
    coffee = warehouse.read(tables.COFFEE)
    assert shuffled_rows(spark, core.code_volumes(coffee).collect) == 2500
    assert (
        shuffled_rows(spark, coffee.select("usda_code", "usda_name").distinct().collect)
        == 2500
    )
    assert_rows(coffee, staging.coffee(scattered.coffee))


def test_skewed_code_is_written_by_multiple_tasks(configure, warehouse, scattered):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    reports = staging.coffee(
        scattered.coffee.withColumn("country_code", substring("country_code", 1, 1))
    )
    stored = warehouse.store(tables.COFFEE, staging.cluster_by_code(reports))
    assert (
        max(
            row_count
            for _, row_count in stored.groupBy(input_file_name()).count().collect()
        )
        <= ROW_COUNT / 4
    )
    assert_rows(stored, reports)
