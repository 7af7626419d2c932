"""The warehouse in Spark's catalog, so that SQL can ask for ``analytics.market_score`` by name."""

from __future__ import annotations

from pyspark.sql.types import StructType

from beanmart.runtime import scratch_folder
from beanmart.warehouse.store import Snapshot


def register_views(snapshot: Snapshot) -> None:
    """Create or replace a view for each table in a snapshot, with one database per layer.

    A view reads a single Parquet directory, so patched or empty tables are first copied to the shared scratch
    directory. The views are pinned to this snapshot; call again with a later one to refresh them.
    """
    warehouse = snapshot.warehouse
    spark = snapshot.warehouse.spark
    for table_name, version in snapshot.versions.items():
        path = warehouse.root.path(version.folder)
        if version.patches or not version.rows:
            path = scratch_folder(spark, table_name)
            warehouse.read_version(version).write.parquet(path)
        # Cast explicitly because partition column types are not stored in the Parquet files.
        schema = StructType.fromDDL(version.schema)
        columns = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name.partition('.')[0]}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {table_name} AS SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
        )
