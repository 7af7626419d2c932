"""Streaming output matches the result for the full input, regardless of micro-batch boundaries or restarts."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from beanmart.crosscheck import SqlLibrary
from beanmart.plans.model import open_model
from beanmart.streaming.reports import Lookups
from beanmart.streaming.streams import start_stream
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_matches_sql, assert_rows


class CrashingWarehouse(Warehouse):
    """Fails after publishing a batch but before Spark commits it to the checkpoint, forcing a replay on restart."""

    def publish(self, *versions, based_on=None):
        super().publish(*versions, based_on=based_on)
        raise RuntimeError("stopped")


@pytest.fixture(scope="module")
def lookups(spark, odd_warehouse):
    return Lookups(open_model(spark, odd_warehouse))


@pytest.fixture
def streamed(spark, lookups, warehouse, tmp_path):
    """Stream rows from three files, crashing in the second batch. The last file's mtime is backdated by years."""

    def run(table, columns, rows):
        input_dir = tmp_path / "inbox"

        def process_available_files(target: Warehouse) -> None:
            start_stream(
                table.short_name, str(input_dir), target, lookups
            ).awaitTermination()

        samples.write_rows(input_dir / "first.parquet", columns, rows[0::3])
        process_available_files(warehouse)
        samples.write_rows(input_dir / "second.parquet", columns, rows[1::3])
        with pytest.raises(StreamingQueryException, match="stopped"):
            process_available_files(CrashingWarehouse(spark, warehouse.root.uri))
        samples.write_rows(input_dir / "late" / "third.parquet", columns, rows[2::3])
        os.utime(input_dir / "late" / "third.parquet", (10**9, 10**9))
        process_available_files(warehouse)
        assert warehouse.snapshot().number == 3
        return warehouse.read(table)

    return run


def test_fact_coffee(streamed, odd_sources):
    actual_df = streamed(
        tables.LIVE_FACT_COFFEE,
        samples.REPORT_COLUMNS,
        samples.build_dirty_sample().reports,
    )
    assert_matches_sql(actual_df, SqlLibrary()["fact_coffee"], odd_sources)


def test_global_trend(streamed, odd_sources):
    actual_df = streamed(
        tables.LIVE_GLOBAL_TREND,
        samples.REPORT_COLUMNS,
        samples.build_dirty_sample().reports,
    )
    assert_matches_sql(actual_df, SqlLibrary()["global_trend"], odd_sources)


def test_unmatched_codes(streamed):
    actual_df = streamed(
        tables.LIVE_UNMATCHED_CODES,
        samples.REPORT_COLUMNS,
        samples.build_dirty_sample().reports * 2,
    )
    assert_rows(
        actual_df,
        [
            ("BLOC", "no target", 4, 1800 * 60_000.0, 2023, 2024),
            ("LOST", "unknown target", 2, 6 * 60_000.0, 2024, 2024),
            ("NA", "not listed", 4, 12 * 60_000.0, 2024, 2024),
        ],
    )


def test_latest_revisions(streamed, odd_sources):
    actual_df = streamed(
        tables.LIVE_LATEST_REVISIONS,
        samples.REVISION_COLUMNS,
        samples.build_dirty_sample().revisions,
    )
    assert_matches_sql(actual_df, SqlLibrary()["winning_revisions"], odd_sources)


def test_release_activity_groups_by_utc_date(configure, streamed):
    configure("spark.sql.session.timeZone", "America/Lima")
    revisions = samples.build_dirty_sample().revisions
    delays_by_day = defaultdict(list)
    for _, released_at, received_at in {
        revision[:3] for revision in revisions if revision[1]
    }:
        delays_by_day[released_at.date()].append(received_at - released_at)
    expected = [
        (
            day,
            len(delays),
            sum(delay > timedelta(days=1) for delay in delays),
            math.floor(max(delays).total_seconds()),
        )
        for day, delays in delays_by_day.items()
    ]
    assert_rows(
        streamed(tables.LIVE_RELEASE_ACTIVITY, samples.REVISION_COLUMNS, revisions),
        expected,
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(
    lookups, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    staging_file = tmp_path / "draft.parquet"
    input_dir.mkdir()
    query = start_stream(
        "unmatched_codes",
        str(input_dir),
        warehouse,
        lookups,
        interval="100 milliseconds",
    )
    try:
        for year in (2023, 2024):
            samples.write_rows(
                staging_file,
                samples.REPORT_COLUMNS,
                samples.build_consumption_reports("ZZ", None, year, [1]),
            )
            staging_file.rename(input_dir / f"{year}.parquet")
            # The first call can return based on a file listing that Spark started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.read(tables.LIVE_UNMATCHED_CODES),
        [("ZZ", "not listed", 2, 120_000.0, 2023, 2024)],
    )
