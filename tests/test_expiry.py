"""Test that superseded versions stay readable during retention and cleanup only deletes this process's expired folders."""

import os
import shutil
import time
from datetime import timedelta

from beanmart.warehouse.expiry import drop_expired, expired_folders
from beanmart.warehouse.store import Warehouse
from beanmart.warehouse.tables import Table
from tests.comparing import assert_rows

NOTES = Table("desk.notes", key=("id",))
DRAFTS = Table("desk.drafts")
DAY, AT_ONCE = timedelta(days=1), timedelta(0)


def test_retention_starts_when_version_is_superseded(spark, warehouse, tmp_path):
    version_dfs = [
        warehouse.store(NOTES, spark.range(row_count)) for row_count in (1, 2, 3)
    ]
    last_week = time.time() - 7 * DAY.total_seconds()
    for commit_file in sorted((tmp_path / "warehouse" / "_commits").glob("*.json"))[:2]:
        os.utime(commit_file, (last_week, last_week))

    assert drop_expired(warehouse, DAY) == []
    assert [
        warehouse.snapshot(commit_number).holds([NOTES]) for commit_number in (1, 2, 3)
    ] == [False, True, True]
    assert_rows(version_dfs[1], spark.range(2))


def test_cleanup_preserves_published_data_pending_writes_and_untracked_files(
    spark, warehouse, tmp_path
):
    initial_versions = warehouse.replace(
        {NOTES: spark.range(9), DRAFTS: spark.range(1)}
    )
    warehouse.publish(
        warehouse.write_upsert(NOTES, initial_versions[NOTES], spark.range(9, 10))
    )
    warehouse.withdraw(DRAFTS)
    pending_version = warehouse.write(DRAFTS, spark.range(5))
    untracked_file = tmp_path / "warehouse" / "desk" / "notes" / "readme.txt"
    untracked_file.write_text("left here by a person")

    assert expired_folders(warehouse, AT_ONCE) == [
        warehouse.root.path(initial_versions[DRAFTS].folder)
    ]
    assert drop_expired(warehouse, AT_ONCE) == expired_folders(warehouse, AT_ONCE) == []
    assert_rows(warehouse.read(NOTES), spark.range(10))
    assert (
        warehouse.read_version(pending_version).count() == 5 and untracked_file.exists()
    )


def test_expired_folders_from_other_processes_are_listed_but_not_deleted(
    spark, warehouse, tmp_path
):
    for row_count in (1, 2):
        warehouse.store(NOTES, spark.range(row_count))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "inherited"))
    )
    assert drop_expired(warehouse_copy, AT_ONCE) == [
        warehouse_copy.root.path(warehouse_copy.snapshot(1).version(NOTES).folder)
    ]
    assert warehouse_copy.snapshot(1).holds([NOTES])
