"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Overwriting a Parquet directory is not atomic, so every write goes to a new directory that becomes visible to
readers only when a small, numbered commit file references it::

    <root>/core/dim_country/<version>/part-*.parquet
    <root>/_commits/0000000007.json          the current directories of every table

One commit can publish several tables. Nothing is overwritten, so an interrupted run leaves the last commit
readable, and active readers stay pinned to the version they started with. See ``expiry`` for version retention.
"""

from __future__ import annotations

import bisect
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beanmart.folder import HadoopFolder, copy_files
from beanmart.operators import keys
from beanmart.operators.joins import split_by_candidate_keys
from beanmart.operators.reshape import union_by_name
from beanmart.runtime import CountedFrame, run_in_parallel, scratch_folder
from beanmart.session import apply_scale_settings
from beanmart.warehouse.shards import SHARD, shard_count, shard_number
from beanmart.warehouse.tables import COUPLED_TABLES, Table

log = logging.getLogger(__name__)

# Patches are compacted into the base data above this fraction of its rows, and into a single patch at this count.
MAX_PATCH_RATIO = 0.25
MAX_PATCHES = 16

# Patch row count at which the patch keys may be too large to broadcast.
MANY_PATCH_ROWS = 20_000

# Row count at which a file-level copy is worth the overhead of starting Python workers.
MANY_COPIED_ROWS = 1_000_000

_commit_lock = threading.Lock()

# Version directories created by this process, keyed by URI. Only these may be deleted.
_owned_folders: dict[str, HadoopFolder] = {}


class TableNotBuilt(LookupError):
    """The requested table does not exist in the warehouse."""

    def __init__(self, table: Table, root: str):
        super().__init__(
            f"{table.name} is not in {root}: build the warehouse first (python -m beanmart run)"
        )


class ConcurrentChange(Exception):
    """A concurrent job published a table while this job was computing its next version."""

    def __init__(self, table: str):
        super().__init__(
            f"{table} was changed by another job in the meantime: run this one again"
        )


@dataclass(frozen=True)
class Version:
    """Metadata for one table version, including the run or micro-batch that wrote it.

    ``folder`` holds the base data and ``rows`` is its row count. ``patches`` lists the directories of later upserts,
    oldest first. In a sharded table, the base data and all patches have the same number of ``shards``.
    """

    table: str
    schema: str
    key: Sequence[str]
    folder: str
    rows: int
    run_id: str
    patches: Sequence[str] = ()
    patch_rows: int = 0
    batch_id: int | None = None
    shards: int = 0

    @property
    def folders(self) -> list[str]:
        return [self.folder, *self.patches]

    def __str__(self) -> str:
        patch_suffix = f" and {self.patch_rows} upserted ones" if self.patches else ""
        return f"{self.table} with {self.rows} rows{patch_suffix} (run {self.run_id})"


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables as of one commit."""

    warehouse: Warehouse
    number: int
    versions: Mapping[str, Version]

    def __contains__(self, table: Table) -> bool:
        return table.name in self.versions

    def version(self, table: Table) -> Version:
        if table not in self:
            raise TableNotBuilt(table, self.warehouse.root.uri)
        return self.versions[table.name]

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read_version(self.version(table))

    def read_around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the shards matching the ``sharded_by`` values in ``keys_df``, or the whole table if it is unsharded."""
        version = self.version(table)
        if not version.shards:
            return self.read(table)
        matching_shards = (
            keys_df.select(shard_number(table.sharded_by, version.shards))
            .distinct()
            .collect()
        )
        return self.warehouse.read_version(
            version, [number for (number,) in matching_shards]
        )

    def count(self, table: Table) -> int:
        """Return a table's row count, using the count recorded at write time unless the table has patches."""
        version = self.version(table)
        return self.read(table).count() if version.patches else version.rows

    def including(self, *staged: Version) -> Snapshot:
        """Return a copy of this snapshot that includes the ``staged`` versions, as if they were published."""
        return replace(
            self,
            versions={
                **self.versions,
                **{version.table: version for version in staged},
            },
        )

    def holds(self, tables: Iterable[Table], run_id: str | None = None) -> bool:
        """Return whether all tables are published, by ``run_id`` if given, and their directories exist."""
        return all(
            table in self
            and run_id in (None, self.version(table).run_id)
            and all(map(self.warehouse.root.exists, self.version(table).folders))
            for table in tables
        )


class Warehouse:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_scale_settings(spark)
        self.root = HadoopFolder(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the shared scratch directory if ``root`` is omitted."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))

    def create_layers(self, tables: Iterable[Table]) -> None:
        """Create any missing layer directories for the given tables."""
        for layer in {table.layer for table in tables}:
            self.root.make(layer)

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Load the snapshot for a commit, defaulting to the latest. Commit 0 is the empty warehouse."""
        number = self._latest_commit() if number is None else number
        entries = (
            json.loads(self.root.read_text(_commit_file(number))) if number else []
        )
        return Snapshot(
            self, number, {entry["table"]: Version(**entry) for entry in entries}
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of a table. Raises ``TableNotBuilt`` if there is none."""
        return self.snapshot().read(table)

    def read_version(
        self, version: Version, shards: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a version, published or not, optionally restricted to the given shards."""
        base_df, *patch_dfs = self._layers(version, shards)
        if version.key and shards is None and version.patch_rows >= MANY_PATCH_ROWS:
            candidates_df, unchanged_df = split_by_candidate_keys(
                base_df,
                CountedFrame(union_by_name(patch_dfs), version.patch_rows),
                version.key,
            )
            return unchanged_df.unionByName(
                _apply_patches([candidates_df, *patch_dfs], version.key)
            )
        return _apply_patches([base_df, *patch_dfs], version.key)

    def read_near(
        self, version: Version, lookup_keys: CountedFrame, by: Sequence[str]
    ) -> DataFrame:
        """Read the rows of a version that match ``lookup_keys`` on the key columns ``by``, allowing false positives.

        All other rows are filtered out during the scan, before patches are applied.
        """
        return _apply_patches(
            [
                split_by_candidate_keys(layer, lookup_keys, by)[0]
                for layer in self._layers(version)
            ],
            version.key,
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        run_id: str | None = None,
        shards: int | None = None,
    ) -> Version:
        """Write a new version without publishing it. ``run_id`` defaults to the new version's ID.

        Rows are counted during the write. An enforced key is validated against the written files, raising
        ``KeyViolation`` on failure.
        """
        if shards is None:
            shards = shard_count(self.spark) if table.sharded_by else 0
        output_df = df
        partition_columns = list(table.partitioned_by)
        if shards:
            output_df = output_df.withColumn(
                SHARD, shard_number(table.sharded_by, shards)
            ).hint("rebalance", SHARD)
            partition_columns.append(SHARD)
        observation = Observation()
        output_df = output_df.observe(observation, F.count("*").alias("rows"))
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *table.sorted_by
            )

        version_id, folder, target = self._new_folder(table)
        output_df.write.parquet(target.uri, partitionBy=partition_columns or None)
        metrics = observation.get
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        version = Version(
            table.name,
            schema,
            table.key,
            folder,
            metrics["rows"],
            run_id or version_id,
            shards=shards,
        )
        if table.enforce_key:
            try:
                keys.check_key(self.read_version(version), table.key, table.name)
            except keys.KeyViolation:
                self.remove_own(self.root.path(folder))
                raise
        return version

    def write_copy(
        self, table: Table, source: Version, run_id: str | None = None
    ) -> Version:
        """Write a deep copy of ``source`` as a new, unpublished version.

        On a mounted filesystem, executors copy large tables file by file to avoid decoding and re-encoding rows.
        Otherwise, or if a key, file layout or patch must be applied, the rows are rewritten.
        """
        is_plain_table = table == Table(table.name) and not (
            source.patches or source.shards
        )
        if not (
            is_plain_table and self.root.is_mounted and source.rows >= MANY_COPIED_ROWS
        ):
            return self.write(table, self.read_version(source), run_id)
        version_id, folder, target = self._new_folder(table)
        copy_files(
            self.spark, HadoopFolder(self.spark, self.root.path(source.folder)), target
        )
        copied_version = Version(
            table.name,
            source.schema,
            table.key,
            folder,
            source.rows,
            run_id or version_id,
        )
        if (row_count := self.read_version(copied_version).count()) != source.rows:
            raise OSError(
                f"the copy of {source.table} has {row_count} rows, but {source.rows} were written"
            )
        return copied_version

    def write_upsert(
        self, table: Table, current_version: Version, changes: DataFrame
    ) -> Version:
        """Upsert ``changes`` by key on top of ``current_version`` and return the result without publishing it.

        If the table has no key, the changes are appended. Only the changed rows are written, as a merge-on-read
        patch. Patches are compacted periodically to keep reads cheap.
        """

        def compact(layers: list[DataFrame]) -> DataFrame:
            return (
                keys.merge_layers([*layers, changes], table.key)
                if table.key
                else union_by_name([*layers, changes])
            )

        if current_version.patch_rows > MAX_PATCH_RATIO * current_version.rows:
            return self.write(
                table, compact(self._layers(current_version)), current_version.run_id
            )
        if len(current_version.patches) >= MAX_PATCHES:
            changes = compact(self._layers(current_version)[1:])
            current_version = replace(current_version, patches=(), patch_rows=0)
        patch = self.write(
            table, changes, current_version.run_id, current_version.shards
        )
        if not patch.rows:
            self.remove_own(self.root.path(patch.folder))
            return current_version
        return replace(
            current_version,
            patches=(*current_version.patches, patch.folder),
            patch_rows=current_version.patch_rows + patch.rows,
        )

    def publish(self, *versions: Version, based_on: Snapshot | None = None) -> None:
        """Atomically publish ``versions`` and drop any tables coupled to the versions they replace.

        For versions derived from their predecessors, pass the source snapshot as ``based_on``. If any of those
        tables has changed since, ``ConcurrentChange`` is raised to prevent a lost update.
        """
        table_names = {version.table for version in versions}

        def update_versions(latest: Snapshot) -> Iterable[Version]:
            for name in table_names:
                if based_on and latest.versions.get(name) != based_on.versions.get(
                    name
                ):
                    raise ConcurrentChange(name)
            retained = (
                existing
                for name, existing in latest.versions.items()
                if table_names.isdisjoint([name, COUPLED_TABLES.get(name)])
            )
            return [*retained, *versions]

        self._commit(update_versions)
        for version in versions:
            log.info("published %s", version)

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], run_id: str | None = None
    ) -> dict[Table, Version]:
        """Write several tables in parallel and publish them atomically."""
        versions = run_in_parallel(
            self.spark,
            (partial(self.write, *item, run_id) for item in table_dfs.items()),
        )
        self.publish(*versions)
        return dict(zip(table_dfs, versions, strict=True))

    def store(
        self, table: Table, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Replace one table and return its stored rows."""
        version = self.write(table, df, run_id)
        self.publish(version)
        return self.read_version(version)

    def withdraw(self, table: Table) -> None:
        """Logically drop a table. Its files are retained, like those of any superseded version."""
        self._commit(
            lambda latest: [
                version
                for name, version in latest.versions.items()
                if name != table.name
            ]
        )

    def committed_at(self, number: int) -> float:
        """Return a commit's timestamp in seconds since the epoch."""
        return self.root.modified_at(_commit_file(number))

    def remove_own(self, uri: str) -> bool:
        """Delete a version directory created by this process. For any other path, do nothing and return False."""
        if folder := _owned_folders.pop(uri, None):
            folder.remove()
        return folder is not None

    def _new_folder(self, table: Table) -> tuple[str, str, HadoopFolder]:
        """Allocate a version directory owned by this process. Return its version ID, relative path and handle."""
        version_id = uuid.uuid4().hex
        folder = f"{table.layer}/{table.short_name}/{version_id}"
        target = _owned_folders[self.root.path(folder)] = HadoopFolder(
            self.spark, self.root.path(folder)
        )
        return version_id, folder, target

    def _layers(
        self, version: Version, shards: Iterable[int] | None = None
    ) -> list[DataFrame]:
        schema = StructType.fromDDL(version.schema)
        shard_dirs = {f"{SHARD}={number}" for number in shards or ()}

        def read_layer(folder: str) -> DataFrame:
            paths = (
                [folder]
                if shards is None
                else [
                    f"{folder}/{name}"
                    for name in shard_dirs & {*self.root.names(folder)}
                ]
            )
            return (
                self.spark.read.schema(schema)
                .parquet(*map(self.root.path, paths))
                .select(schema.names)
            )

        return [read_layer(folder) for folder in version.folders]

    def _commit(self, update_versions: Callable[[Snapshot], Iterable[Version]]) -> None:
        """Append the next commit. If another application claims its number first, retry on top of that commit."""
        with _commit_lock:
            while True:
                latest = self.snapshot()
                entries = [asdict(version) for version in update_versions(latest)]
                if self.root.create_text(
                    _commit_file(latest.number + 1), json.dumps(entries, indent=1)
                ):
                    return
                if not self.root.exists(_commit_file(latest.number + 1)):
                    raise OSError(f"cannot commit to {self.root.uri}")

    def _latest_commit(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not self.root.exists(_commit_file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 4
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 4 + 1, key=is_unused
            )
            - 1
        )


def _apply_patches(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    base_df, *patch_dfs = layers
    if not (patch_dfs and key):
        return union_by_name(layers)
    unchanged_df = base_df.join(
        union_by_name(patch_dfs).select(*key), list(key), "left_anti"
    )
    return unchanged_df.unionByName(keys.merge_layers(patch_dfs, key)).select(
        base_df.columns
    )


def _commit_file(number: int) -> str:
    return f"_commits/{number:010d}.json"
