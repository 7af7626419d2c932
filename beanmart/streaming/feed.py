"""Streaming file sources and an exactly-once warehouse sink.

Spark checkpoints its progress in the warehouse and replays the last micro-batch after a restart. Each table version
is committed with the ID of the batch that wrote it, so a replayed batch is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beanmart.operators.joins import semi_join
from beanmart.runtime import CountedFrame
from beanmart.sources.raw import REPORT_SCHEMA, REVISION_SCHEMA
from beanmart.warehouse.store import Snapshot, Version, Warehouse
from beanmart.warehouse.tables import Table

# Process a backlog in micro-batches of about this size to limit the work lost if the query stops.
BYTES_PER_BATCH = 2**40


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, bytes_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        input_dir, recursiveFileLookup=True
    )


def read_report_stream(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream raw coffee reports from the Parquet files arriving in ``input_dir``."""
    return _read_parquet_stream(spark, input_dir, REPORT_SCHEMA, bytes_per_batch)


def read_revision_stream(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream raw revisions from the Parquet files arriving in ``input_dir``."""
    return _read_parquet_stream(spark, input_dir, REVISION_SCHEMA, bytes_per_batch)


@dataclass(frozen=True)
class Batch:
    """A micro-batch of new or updated rows, with the warehouse snapshot that precedes it.

    The first batch starts from empty tables, ignoring any data written by a previous stream.
    """

    rows: DataFrame
    number: int
    snapshot: Snapshot

    def stored(self, table: Table, like: DataFrame) -> DataFrame:
        """Read a table as of the previous batch, selecting the columns of ``like``."""
        return (
            self.snapshot.read(table).select(like.columns)
            if self.number
            else like.limit(0)
        )

    def stored_for(self, table: Table, lookup_keys: CountedFrame) -> DataFrame:
        """Read the existing rows whose keys appear in ``lookup_keys``, scanning only the matching shards."""
        candidates_df = (
            self.snapshot.read_around(table, lookup_keys.frame)
            if self.number
            else lookup_keys.frame.limit(0)
        )
        return semi_join(candidates_df, lookup_keys, table.key)

    def write(self, table: Table, rows: DataFrame) -> Version:
        """Write the next version of a table in full."""
        return self.snapshot.warehouse.write(table, rows)

    def upsert(self, table: Table, changes: DataFrame) -> Version:
        """Write the next version of a table by upserting ``changes``."""
        if not self.number:
            return self.write(table, changes)
        return self.snapshot.warehouse.write_upsert(
            table, self.snapshot.version(table), changes
        )


def start(
    rows: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[Batch], Sequence[Version]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the query that maintains ``table``. ``process_batch`` writes each batch's table versions.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs indefinitely. Without one, it processes all
    available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.snapshot()
        if batch_id and snapshot.version(table).batch_id >= batch_id:
            # Evaluate the replayed batch anyway: Spark commits its state only when the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            versions = process_batch(Batch(batch_df, batch_id, snapshot))
            warehouse.publish(
                *(replace(version, batch_id=batch_id) for version in versions),
                based_on=snapshot,
            )

    writer = rows.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=warehouse.root.path(f"_streams/{table.name}")
    )
