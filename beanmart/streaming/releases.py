"""Streaming queries over the revision feed, which can contain late, out-of-order and duplicate rows.

Late data is never dropped, so there is no watermark and the state store retains every figure or revision ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from beanmart.revisions import figures
from beanmart.streaming import feed
from beanmart.streaming.feed import Batch
from beanmart.warehouse import tables
from beanmart.warehouse.store import Version, Warehouse

# Durations in microseconds. Epoch arithmetic keeps the results independent of the session time zone.
SECOND = 1_000_000
DAY = 24 * 3600 * SECOND
LATENESS_THRESHOLD = DAY


def _floor_div(micros: Column, unit: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def start_latest_revisions(
    revisions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest released value of each figure in ``live.latest_revisions``.

    The state includes each value's release time, so a late-arriving older release never overwrites a newer one.
    """
    table = tables.LIVE_LATEST_REVISIONS

    def process_batch(batch: Batch) -> list[Version]:
        return [batch.upsert(table, batch.rows.drop("released_at"))]

    return feed.start(
        figures.winning_revisions(revisions), warehouse, table, process_batch, interval
    )


def start_release_activity(
    revisions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain revision counts and arrival delays per UTC release day in ``live.release_activity``.

    Redeliveries are deduplicated with an aggregation because ``dropDuplicates`` would shuffle all copies of a
    revision to one task. ``current_timestamp`` is constant per batch, even on replay, so a revision is new if its
    first-seen and last-seen timestamps are equal.
    """
    table = tables.LIVE_RELEASE_ACTIVITY
    released_micros = unix_micros("released_at")
    deduplicated_df = (
        revisions.filter("released_at IS NOT NULL")
        .select(
            "revision_id",
            date_from_unix_date(_floor_div(released_micros, DAY).cast("int")).alias(
                "release_day"
            ),
            (unix_micros("received_at") - released_micros).alias("delay"),
            current_timestamp().alias("batch_time"),
        )
        .groupBy("revision_id", "release_day", "delay")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def process_batch(batch: Batch) -> list[Version]:
        new_activity_df = batch.rows.filter("is_new").select(
            "release_day",
            lit(1).alias("revisions"),
            (col("delay") > LATENESS_THRESHOLD).cast("int").alias("late_revisions"),
            _floor_div(col("delay"), SECOND).alias("longest_delay_s"),
        )
        daily_activity_df = (
            batch.stored(table, like=new_activity_df)
            .unionByName(new_activity_df)
            .groupBy("release_day")
            .agg(
                F.sum("revisions").alias("revisions"),
                F.sum("late_revisions").alias("late_revisions"),
                F.max("longest_delay_s").alias("longest_delay_s"),
            )
        )
        return [batch.write(table, daily_activity_df)]

    return feed.start(deduplicated_df, warehouse, table, process_batch, interval)
