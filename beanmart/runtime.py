"""Utilities for running Spark actions: shared scratch storage, checkpoints and concurrent jobs."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit
from pyspark.sql.types import StructType

from beanmart.folder import HadoopFolder
from beanmart.session import apply_scale_settings, temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 16

T = TypeVar("T")

_folder_lock = threading.Lock()
_scratch_roots: dict[str, HadoopFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    If the setting is missing, a temporary folder is created under ``spark.sql.warehouse.dir`` and deleted on exit.
    On a cluster it must not be on local disk, where losing any executor would lose data.
    """
    context = apply_scale_settings(spark).sparkContext
    with _folder_lock:
        root, current_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None),
            context.getCheckpointDir() or "",
        )
        if not root and not current_dir:
            warehouse_uri = HadoopFolder(
                spark, spark.conf.get("spark.sql.warehouse.dir")
            ).uri
            if (
                warehouse_uri.startswith("file:")
                and context.master.partition("[")[0] != "local"
            ):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            root = _get_scratch_root(spark, warehouse_uri).uri
        if root and not current_dir.startswith(HadoopFolder(spark, root).uri):
            context.setCheckpointDir(root)
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder. Its contents are deleted when the application exits."""
    shared_dir = shared_folder(spark)
    with _folder_lock:
        return _get_scratch_root(spark, shared_dir).path(f"{label}-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession, parent: str) -> HadoopFolder:
    """Return this process's scratch folder under ``parent``, created on first use and deleted on exit."""
    if parent not in _scratch_roots:
        root = _scratch_roots[parent] = HadoopFolder(
            spark, f"{parent}/scratch-{uuid.uuid4().hex}"
        )
        root.make("")
        root.remove_at_exit()
    return _scratch_roots[parent]


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame with an upper bound on its row count (``rows``), so operators can choose a plan by size.

    ``group_rows`` maps grouping columns to an upper bound on the number of rows per group.
    """

    frame: DataFrame
    rows: int
    is_saved: bool = False
    measured: Mapping[str, Any] = field(default_factory=dict)
    group_rows: Mapping[tuple[str, ...], int] = field(default_factory=dict)

    def derive(self, frame: DataFrame) -> CountedFrame:
        """Carry the row bounds over to a derived DataFrame, which must not add rows or move them between groups."""
        return CountedFrame(frame, self.rows, group_rows=self.group_rows)

    def count_groups(self, *by: str) -> CountedFrame:
        """Return a copy with the size of the largest ``by`` group recorded in ``group_rows``."""
        max_group_size = self.frame.groupBy(*by).count().agg(F.max("count")).first()[0]
        return replace(self, group_rows={**self.group_rows, by: max_group_size or 0})

    def saved(self) -> CountedFrame:
        """Materialize the DataFrame if needed, giving an exact row count and cheap repeated reads."""
        return self if self.is_saved else scratch_table(self.frame)


Save = Callable[..., CountedFrame]


def checkpoint(frame: DataFrame, **measures: Column) -> CountedFrame:
    """Checkpoint ``frame`` to the shared folder, collecting its row count and ``measures`` in the same pass."""
    shared_folder(frame.sparkSession)
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in measures.items()]
    checkpointed = frame.observe(
        observation, count("*").alias("_rows"), *aggregates
    ).checkpoint()
    metrics = dict(observation.get)
    return CountedFrame(
        checkpointed, metrics.pop("_rows"), is_saved=True, measured=metrics
    )


def scratch_table(frame: DataFrame, **measures: Column) -> CountedFrame:
    """Materialize ``frame`` as Parquet in the shared folder, where it is kept until the application exits.

    Unlike a checkpoint, it supports column pruning and has accurate size statistics. Iterative jobs rely on this:
    a checkpoint keeps Spark's size estimate, which each join multiplies until it is so large that planning stalls.
    """
    return _write_table(frame, _table_folder(frame.sparkSession), measures)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Save]:
    """Yield ``save(frame, **measures)``: like ``scratch_table``, but the tables are deleted when the context exits.

    Inside the context, each write also cleans up its shuffle files, so a multi-step job only needs enough disk
    for its largest step rather than for all steps combined.
    """
    temp_folders: list[HadoopFolder] = []

    def save(frame: DataFrame, **measures: Column) -> CountedFrame:
        temp_folders.append(folder := _table_folder(spark))
        return _write_table(frame, folder, measures)

    try:
        with temporary_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield save
    finally:
        for folder in temp_folders:
            folder.remove()


def _table_folder(spark: SparkSession) -> HadoopFolder:
    return HadoopFolder(spark, scratch_folder(spark, "table"))


def _write_table(
    frame: DataFrame, folder: HadoopFolder, measures: Mapping[str, Column]
) -> CountedFrame:
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in measures.items()]
    frame.observe(observation, count("*").alias("_rows"), *aggregates).write.parquet(
        folder.uri
    )
    metrics = dict(observation.get)
    materialized = frame.sparkSession.read.schema(frame.schema).parquet(folder.uri)
    return CountedFrame(
        materialized, metrics.pop("_rows"), is_saved=True, measured=metrics
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action asynchronously. Wait for all actions on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so large jobs do not block small ones, and return results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]


def log_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few log rows, embedded in the plan as a literal to avoid starting a Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )
