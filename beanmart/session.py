"""Spark settings required by the library, and session creation for the command line."""

from __future__ import annotations

import weakref
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the query plans need to run at scale. All of these can be changed in a running session.
SCALE_SETTINGS = {
    # Let AQE choose between broadcast and shuffle joins from runtime statistics, and split skewed partitions
    # even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the Arrow batch size: a Python task holds several copies of its batch outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Use RocksDB because the streaming state holds every revision id ever seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **SCALE_SETTINGS,
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run consists of many short jobs, so reduce the per-job overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_adopted: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("beanmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Apply ``SCALE_SETTINGS`` to an existing session without overriding values the caller has set."""
    if spark not in _adopted:
        for name, value in SCALE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
        _adopted.add(spark)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings, restoring the previous values when the context exits."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
