"""Check that every query expressible in SQL matches the schema and rows of its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beanmart.crosscheck import SqlLibrary
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from beanmart.reports import REPORTS
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from tests.comparing import assert_matches_sql

STATEMENTS = SqlLibrary()
REPORTS_WITH_SQL = [name for name in REPORTS if name in STATEMENTS]

# Queries whose plan on a built warehouse differs by more than the source scan.
REPORTS_WITH_STORED_PLAN = [
    "calendar_growth",
    "country_drilldown",
    "fitted_growth",
    "growth_contribution",
    "headline_kpis",
    "market_concentration",
    "market_shortlist_tiers",
    "ordered_reports",
    "panel_lookups",
    "per_capita_headroom",
    "unscored_countries",
    "weight_sensitivity",
]
REPORTS_WITH_GLOBAL_ORDERING = [
    "market_score",
    "score_history",
    "market_concentration",
    "market_shortlist_tiers",
]

STAGING_STATEMENTS = {
    tables.COFFEE: "stage_coffee",
    tables.POPULATION: "stage_population",
    tables.COUNTRY_CODES: "stage_country_codes",
    tables.COFFEE_CROSSWALK: "stage_crosswalk",
}


@pytest.fixture(
    scope="module", params=["odd_sources", "generated_sources", "empty_sources"]
)
def comparisons(spark, request):
    """Return a future per selected query. Comparisons run concurrently because one alone leaves most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }

    def compare(name: str) -> None:
        assert_matches_sql(
            REPORTS[name](spark, source_dir), STATEMENTS[name], source_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name)
            for name in REPORTS_WITH_SQL
            if name in selected
        }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_query_matches_sql_on_raw_sources(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", REPORTS_WITH_STORED_PLAN)
def test_query_matches_sql_on_built_warehouse(spark, odd_sources, odd_warehouse, name):
    assert_matches_sql(
        REPORTS[name](spark, odd_warehouse), STATEMENTS[name], odd_sources
    )


@pytest.mark.parametrize("name", REPORTS_WITH_GLOBAL_ORDERING)
def test_query_matches_sql_with_large_data_plan(spark, configure, odd_sources, name):
    configure(ROWS_PER_SLICE_SETTING, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(REPORTS[name](spark, odd_sources), STATEMENTS[name], odd_sources)


@pytest.mark.parametrize("table", tables.MODEL, ids=lambda table: table.name)
def test_table_matches_sql_after_full_run(spark, odd_sources, odd_warehouse, table):
    statement = STATEMENTS[STAGING_STATEMENTS.get(table, table.short_name)]
    assert_matches_sql(
        Warehouse(spark, odd_warehouse).read(table), statement, odd_sources
    )
