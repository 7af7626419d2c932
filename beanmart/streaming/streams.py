"""Registry of the five streams. Each maintains the table of the same name in the warehouse's ``live`` layer."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from beanmart.plans.model import PublishedModel
from beanmart.streaming import feed, releases, reports
from beanmart.streaming.reports import Lookups
from beanmart.warehouse.store import Warehouse

_REPORT_STREAMS = {
    "fact_coffee": reports.start_fact_coffee,
    "global_trend": reports.start_global_trend,
    "unmatched_codes": reports.start_unmatched_codes,
}
_REVISION_STREAMS = {
    "latest_revisions": releases.start_latest_revisions,
    "release_activity": releases.start_release_activity,
}
STREAMS = (*_REPORT_STREAMS, *_REVISION_STREAMS)


def start_stream(
    name: str,
    input_dir: str,
    warehouse: Warehouse,
    lookups: Lookups | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream over the Parquet files arriving in ``input_dir``.

    If ``lookups`` is omitted, the crosswalk, countries and population are read from ``warehouse``.
    """
    if name in _REVISION_STREAMS:
        return _REVISION_STREAMS[name](
            feed.read_revision_stream(warehouse.spark, input_dir), warehouse, interval
        )
    lookups = lookups or Lookups(PublishedModel(warehouse.snapshot()))
    return _REPORT_STREAMS[name](
        feed.read_report_stream(warehouse.spark, input_dir),
        lookups,
        warehouse,
        interval,
    )
