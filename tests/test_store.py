"""Tests for table publishing, upserts, and warehouse export and restore."""

import shutil
from datetime import timedelta
from functools import partial

import pytest
from pyspark import TaskContext

from beanmart.operators.keys import KeyViolation
from beanmart.runtime import run_in_parallel
from beanmart.warehouse import expiry, store, tables, transfer
from beanmart.warehouse.catalog import register_views
from beanmart.warehouse.store import TableNotBuilt, Warehouse
from beanmart.warehouse.tables import Table
from tests.comparing import assert_rows

NOTES = Table("desk.notes", key=("id",), enforce_key=True)
DRAFTS = Table("desk.drafts")


@pytest.fixture
def notes(spark):
    return lambda start, end, text: spark.range(start, end, 1, 1).selectExpr(
        "id", f"'{text}' AS text"
    )


def test_reading_missing_table_raises_table_not_built(warehouse):
    with pytest.raises(TableNotBuilt, match="build the warehouse first"):
        warehouse.read(NOTES)


def test_write_is_not_visible_until_published(warehouse, notes):
    old_rows = warehouse.store(NOTES, notes(0, 2, "old"))
    new_version = warehouse.write(NOTES, notes(0, 1, "new"))
    assert_rows(warehouse.read(NOTES), [(0, "old"), (1, "old")])

    warehouse.publish(new_version)
    assert_rows(warehouse.read(NOTES), [(0, "new")])
    assert_rows(old_rows, [(0, "old"), (1, "old")])
    old_folder = warehouse.root.path(warehouse.snapshot(1).version(NOTES).folder)
    assert expiry.expired_folders(warehouse, timedelta(0)) == [old_folder]


def test_multi_table_publish_is_atomic(warehouse, notes):
    with pytest.raises(KeyViolation, match="desk.notes .* id = 1 in 2 row"):
        warehouse.replace(
            {DRAFTS: notes(0, 2, "a"), NOTES: notes(0, 2, "a").union(notes(1, 3, "b"))}
        )
    assert not warehouse.snapshot().versions


def test_task_retry_does_not_lose_or_duplicate_rows(spark, configure, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    stored = warehouse.store(
        DRAFTS, spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert_rows(stored, spark.range(100))
    assert warehouse.snapshot().count(DRAFTS) == 100


def test_concurrent_commits_are_all_preserved(spark, warehouse, notes):
    target_tables = [Table(f"desk.table_{i}") for i in range(18)]
    run_in_parallel(
        spark,
        (partial(warehouse.store, table, notes(0, 1, "a")) for table in target_tables),
    )
    assert warehouse.snapshot().number == len(target_tables)
    assert warehouse.snapshot().holds(target_tables)


def test_upsert_on_stale_version_raises_commit_conflict(warehouse, notes):
    warehouse.store(NOTES, notes(0, 1, "old"))
    snapshot = warehouse.snapshot()
    first_upsert, second_upsert = (
        warehouse.write_upsert(NOTES, snapshot.version(NOTES), notes(i, i + 1, "new"))
        for i in (1, 2)
    )
    warehouse.store(DRAFTS, notes(0, 1, "another table"))
    warehouse.publish(first_upsert, based_on=snapshot)
    with pytest.raises(store.ConcurrentChange):
        warehouse.publish(second_upsert, based_on=snapshot)
    assert_rows(warehouse.read(NOTES), [(0, "old"), (1, "new")])


def test_upserts_write_only_changes_and_are_periodically_compacted(
    monkeypatch, warehouse, notes
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    base_version = version = warehouse.write(NOTES, notes(0, 40, "first"))
    expected = dict.fromkeys(range(40), "first")
    layouts = []
    for i, (start, end) in enumerate(
        [(39, 41), (0, 0), (38, 40), (5, 6), (0, 20), (19, 22)]
    ):
        version = warehouse.write_upsert(
            NOTES, version, notes(start, end, f"change {i}")
        )
        warehouse.publish(version)
        expected |= dict.fromkeys(range(start, end), f"change {i}")
        assert_rows(warehouse.read(NOTES), expected.items())
        assert warehouse.snapshot().count(NOTES) == 41
        layouts.append(
            (
                version.folder == base_version.folder,
                len(version.patches),
                version.patch_rows,
            )
        )
    assert layouts == [
        (True, 1, 2),
        (True, 1, 2),
        (True, 2, 4),
        (True, 1, 4),
        (True, 2, 24),
        (False, 0, 0),
    ]


def test_lookup_prunes_shards_after_shuffle_partition_count_changes(
    spark, configure, warehouse
):
    table = tables.LIVE_FACT_COFFEE
    country_years = spark.range(400).selectExpr(
        "string(id DIV 8) AS country_id", "int(id % 8) AS year"
    )
    configure("spark.sql.shuffle.partitions", 16)
    base_version = warehouse.write(table, country_years.selectExpr("*", "1 AS kg"))
    configure("spark.sql.shuffle.partitions", 5)
    warehouse.publish(
        warehouse.write_upsert(
            table,
            base_version,
            country_years.filter("country_id = '7'").selectExpr("*", "2 AS kg"),
        )
    )

    pruned = warehouse.snapshot().read_around(
        table, country_years.filter("country_id = '7' AND year = 3")
    )
    assert (
        len(pruned.inputFiles()) == 2
        and len(warehouse.read(table).inputFiles()) == 16 + 8
    )
    assert_rows(pruned.filter("country_id = '7'"), [("7", 3, 2)])
    assert (
        warehouse.snapshot().read_around(table, country_years.limit(0)).collect() == []
    )


def test_sql_view_preserves_partitioned_table_schema(spark, filled):
    register_views(filled.snapshot())
    panel = spark.table(tables.CONSUMPTION_PER_CAPITA.name)
    assert panel.dtypes == filled.read(tables.CONSUMPTION_PER_CAPITA).dtypes
    assert panel.filter("is_latest_year").count() == 3


def test_sql_views_use_table_names_and_include_upserts(spark, warehouse, notes):
    versions = warehouse.replace(
        {NOTES: notes(0, 2, "old"), DRAFTS: notes(1, 3, "draft")}
    )
    warehouse.publish(
        warehouse.write_upsert(NOTES, versions[NOTES], notes(1, 2, "new"))
    )
    register_views(warehouse.snapshot())
    assert_rows(
        spark.sql("SELECT * FROM desk.notes JOIN desk.drafts USING (id)"),
        [(1, "new", "draft")],
    )


@pytest.fixture(scope="module")
def export(spark, odd_warehouse, tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    transfer.export_warehouse(Warehouse(spark, odd_warehouse).snapshot(), str(folder))
    return folder


def test_export_can_be_moved_and_restored(
    spark, odd_warehouse, export, warehouse, tmp_path
):
    original = Warehouse(spark, odd_warehouse).snapshot()
    restored = transfer.restore_warehouse(
        str(shutil.copytree(export, tmp_path / "moved")), warehouse
    )
    assert all(
        restored.read(table).dtypes == original.read(table).dtypes
        for table in tables.MODEL
    )
    expected = [(table.name, original.count(table), 0) for table in tables.MODEL]
    assert_rows(transfer.compare_warehouses(original, restored), expected)


def test_export_does_not_overwrite_existing_export(spark, odd_warehouse, export):
    with pytest.raises(FileExistsError):
        transfer.export_warehouse(
            Warehouse(spark, odd_warehouse).snapshot(), str(export)
        )


@pytest.mark.parametrize("lost", [transfer.MANIFEST_FILE, "*.parquet"])
def test_restore_rejects_incomplete_export_without_publishing(
    export, warehouse, tmp_path, lost
):
    incomplete_export = shutil.copytree(
        export, tmp_path / "damaged", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(transfer.BrokenExport):
        transfer.restore_warehouse(str(incomplete_export), warehouse)
    assert not warehouse.snapshot().versions
