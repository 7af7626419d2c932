"""Applying revisions produces the same warehouse state regardless of batching or order."""

import shutil
from datetime import timedelta
from decimal import Decimal
from itertools import permutations

import pytest

from beanmart.crosscheck import SqlLibrary
from beanmart.jobs.build import build_model
from beanmart.operators.joins import weigh
from beanmart.plans.model import Model
from beanmart.revisions import figures, queries, refresh
from beanmart.revisions.refresh import apply_revisions
from beanmart.sources.raw import REVISION_SCHEMA, SourceFolder
from beanmart.warehouse import store, tables
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_matches_sql, assert_rows, final_plan
from tests.samples import CONSUMPTION, NEW_YEAR


@pytest.mark.parametrize(
    ("first", "second"), list(permutations(["revision_id >= 150", "revision_id < 250"]))
)
def test_overlapping_batches_match_single_merge(
    spark, odd_sources, odd_warehouse, tmp_path, first, second
):
    warehouse = Warehouse(
        spark, str(shutil.copytree(odd_warehouse, tmp_path / "warehouse"))
    )
    revisions = SourceFolder(spark, odd_sources).revisions
    apply_revisions(revisions.filter(first), warehouse)
    revised = apply_revisions(revisions.filter(second), warehouse)

    statements = SqlLibrary()
    figures = revised.read(tables.COFFEE_FIGURES).drop("released_at")
    assert_matches_sql(figures, statements["merge_revisions"], odd_sources)
    assert_matches_sql(
        revised.read(tables.FACT_COFFEE), statements["revised_fact_coffee"], odd_sources
    )
    assert_matches_sql(
        revised.read(tables.MARKET_SCORE),
        statements["revised_market_score"],
        odd_sources,
    )
    checks = dict(revised.read(tables.VALIDATION_REPORT).collect())
    assert checks["core.fact_coffee rows"] == str(
        revised.read(tables.FACT_COFFEE).count()
    )


def test_only_affected_rows_are_written_and_rebuild_resets_revisions(spark, filled):
    def apply_single_revision(code: str, units: int):
        revision = (
            units,
            NEW_YEAR,
            NEW_YEAR + timedelta(hours=1),
            code,
            None,
            "2024",
            CONSUMPTION,
            str(units),
        )
        snapshot = apply_revisions(
            spark.createDataFrame([revision], REVISION_SCHEMA), filled
        )
        return snapshot.read(tables.FACT_COFFEE).filter(
            "country_id = 'COR' AND year = 2024"
        )

    before = filled.snapshot().version(tables.FACT_COFFEE)
    assert_rows(
        apply_single_revision("CN", 7),
        [("COR", 2024, (10 + 7) * 60_000.0, 18e6, None, None)],
    )
    after = filled.snapshot().version(tables.FACT_COFFEE)
    assert (after.folder, after.patch_rows) == (before.folder, 1)

    build_model(filled, steps=[2])
    assert_rows(
        apply_single_revision("CM", 20),
        [("COR", 2024, (20 + 5) * 60_000.0, 18e6, None, None)],
    )


def test_large_batch_is_compacted_into_fact_table(
    spark, monkeypatch, odd_sources, odd_warehouse, tmp_path
):
    monkeypatch.setattr(refresh, "MANY_PATCH_ROWS", 1)
    monkeypatch.setattr(store, "MANY_PATCH_ROWS", 1)
    warehouse = Warehouse(
        spark, str(shutil.copytree(odd_warehouse, tmp_path / "warehouse"))
    )
    revised = apply_revisions(SourceFolder(spark, odd_sources).revisions, warehouse)
    assert not revised.version(tables.FACT_COFFEE).patches
    assert revised.holds([tables.FACT_COFFEE, tables.COFFEE_FIGURES], "first")
    assert_matches_sql(
        revised.read(tables.FACT_COFFEE),
        SqlLibrary()["revised_fact_coffee"],
        odd_sources,
    )
    assert_matches_sql(
        revised.read(tables.MARKET_SCORE),
        SqlLibrary()["revised_market_score"],
        odd_sources,
    )


@pytest.fixture
def revised_sources(tmp_path):
    """Clean sources with revisions that double Brakken's consumption, slightly lower Avalor's and insert one figure."""
    sample = samples.build_clean_sample()
    sample.revisions = [
        (1, NEW_YEAR, NEW_YEAR, "BK", None, 2024, CONSUMPTION, 9000),
        (2, NEW_YEAR - timedelta(days=1), NEW_YEAR, "BK", None, 2024, CONSUMPTION, 1),
        (3, NEW_YEAR, NEW_YEAR, "AV", None, 2024, CONSUMPTION, 5300),
        (4, NEW_YEAR, NEW_YEAR, "AV", None, 2024, "Exports", 7),
    ]
    return samples.write(sample, tmp_path)


def test_revision_changes_market_ranks(spark, revised_sources):
    assert_rows(
        queries.revision_rank_impact(spark, revised_sources),
        [
            ("AVL", 1, 2, Decimal(1), Decimal("0.5"), -1),
            ("BRK", 2, 1, Decimal("0.3"), Decimal(1), 1),
            ("COR", 3, 3, Decimal("0.2"), Decimal(0), 0),
        ],
    )


def test_opposing_revisions_offset_only_in_net_change(spark, revised_sources):
    expected = [
        (2024, CONSUMPTION, 0, 2, 3700 * 60e3, 5300 * 60e3, 50.0),
        (2024, "Exports", 1, 0, None, None, None),
    ]
    assert_rows(queries.revision_sizes(spark, revised_sources), expected)


def test_refresh_filters_unaffected_reports_before_aggregation_or_shuffle(
    spark, revised_sources
):
    model = Model(SourceFolder(spark, revised_sources))
    latest_revisions = weigh(figures.winning_revisions(model.sources.revisions)).frame
    affected_links = weigh(figures.affected_links(latest_revisions, model.links))
    plan = final_plan(
        figures.refreshed_facts(model[tables.COFFEE], latest_revisions, affected_links)
    )
    plan_below_first_sum = plan.partition("FileScan parquet [country_code")[
        0
    ].rpartition("partial_sum")[2]
    assert "LeftSemi" in plan_below_first_sum and "Exchange" not in plan_below_first_sum
