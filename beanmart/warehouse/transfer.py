"""Export a fully built warehouse to a portable directory, and restore it elsewhere.

An export is plain Parquet that any tool can read, with one directory per table. The ``contents.json`` manifest
records schemas and row counts. It is written last, so an incomplete export cannot be restored.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame

from beanmart.folder import HadoopFolder
from beanmart.operators.compare import count_differences
from beanmart.runtime import run_in_parallel, log_frame
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import Table

MANIFEST_FILE = "contents.json"


class BrokenExport(Exception):
    """An export has no manifest, or its row counts do not match the manifest."""


def export_warehouse(snapshot: Snapshot, export_dir: str) -> None:
    """Export the thirteen model tables from one snapshot to a directory that must be new or empty."""
    spark = snapshot.warehouse.spark
    manifest = {}
    for table in tables.MODEL:
        version = snapshot.version(table)
        manifest[table.name] = {
            "schema": version.schema,
            "rows": snapshot.count(table),
            "run_id": version.run_id,
        }
    target = HadoopFolder(spark, export_dir)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")

    def export_table(table: Table) -> None:
        snapshot.read(table).write.parquet(target.path(table.name))

    run_in_parallel(spark, (partial(export_table, table) for table in tables.MODEL))
    if not target.create_text(MANIFEST_FILE, json.dumps(manifest, indent=1)):
        raise OSError(f"cannot write {target.path(MANIFEST_FILE)}")


def restore_warehouse(export_dir: str, warehouse: Warehouse) -> Snapshot:
    """Restore all tables from an export in one commit, after validating their keys and row counts."""
    source = HadoopFolder(warehouse.spark, export_dir)
    if not source.exists(MANIFEST_FILE):
        raise BrokenExport(
            f"{source.uri} has no {MANIFEST_FILE}, so it is not a finished export"
        )
    manifest = json.loads(source.read_text(MANIFEST_FILE))

    def restore_table(table: Table) -> Version:
        entry = manifest[table.name]
        df = warehouse.spark.read.schema(entry["schema"]).parquet(
            source.path(table.name)
        )
        version = warehouse.write(table, df, entry["run_id"])
        if version.rows != entry["rows"]:
            raise BrokenExport(
                f"{table.name} has {version.rows} rows, but {entry['rows']} were exported"
            )
        return version

    warehouse.publish(
        *run_in_parallel(
            warehouse.spark, (partial(restore_table, table) for table in tables.MODEL)
        )
    )
    return warehouse.snapshot()


def compare_warehouses(source: Snapshot, target: Snapshot) -> DataFrame:
    """Return each model table's row count in ``target`` and the number of rows found in only one snapshot."""
    spark = source.warehouse.spark

    def compare_table(table: Table) -> tuple[str, int, int]:
        return (
            table.name,
            target.count(table),
            count_differences(source.read(table), target.read(table)),
        )

    results = run_in_parallel(
        spark, (partial(compare_table, table) for table in tables.MODEL)
    )
    return log_frame(
        spark, results, "table_name string, row_count bigint, differing_rows bigint"
    )
