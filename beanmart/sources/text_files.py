"""Read text files into a DataFrame of lines, and list the expected source files."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from beanmart.folder import HadoopFolder
from beanmart.session import temporary_settings

_PART_NUMBER = r"\Apart-([0-9]{5,6})\b"
_BYTES_PER_PART = 2**42
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Marker and metadata files that writers and file managers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(?:committed|started)_.*|\..*\.crc|\.DS_Store"
)


@dataclass(frozen=True)
class TextFiles:
    """A text source of one kind: a single file, or all files under a directory or glob.

    With ``in_parts``, each directory is one logical file split into ``part-00000``, ``part-00001`` and so on.
    """

    spark: SparkSession
    kind: str
    path: str
    in_parts: bool = False

    def lines(self) -> DataFrame:
        """Return all lines. Evaluate only within ``fixed_splits``, as ``line_id`` depends on the input splits."""
        uri = col("_metadata.file_path")
        block_offset = col("_metadata.file_block_start")
        if self.in_parts:
            part = regexp_extract("_metadata.file_name", _PART_NUMBER, 1).try_cast(
                "bigint"
            )
            block_offset += (
                coalesce(part, raise_error(concat(uri, lit(" is no numbered part"))))
                * _BYTES_PER_PART
            )
            uri = replace(uri, concat(lit("/"), "_metadata.file_name"))
        file_name = when(
            uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
        ).otherwise(uri)
        return self.spark.read.text(self.path, recursiveFileLookup=True).select(
            lit(self.kind).alias("file_kind"),
            file_name.alias("file_name"),
            block_offset.alias("block"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line_text"),
        )

    def listing(self) -> DataFrame:
        """Return the ``file_kind`` and ``file_name`` of every file, including empty ones.

        Raises ``ValueError`` for hidden files (names starting with ``_`` or ``.``), which Spark would silently skip.
        """
        root = HadoopFolder(self.spark, self.path)
        files = [
            uri
            for uri in root.all_files()
            if not _MARKER_FILE_PATTERN.fullmatch(uri.rpartition("/")[2])
        ]
        root_depth = root.uri.count("/") + 1

        def is_hidden(uri: str) -> bool:
            segments = uri.split("/")[root_depth:] or [uri.rpartition("/")[2]]
            return any(
                name.startswith(("_", ".")) or name.endswith("._COPYING_")
                for name in segments
            )

        if hidden := list(filter(is_hidden, files)):
            raise ValueError(
                f"Spark would skip {len(hidden)} hidden file(s); rename {', '.join(hidden[:10])}"
            )
        names = (
            sorted({uri.rpartition("/")[0] for uri in files})
            if self.in_parts
            else files
        )
        files_df = self.spark.createDataFrame(
            pyarrow.table({"file_name": pyarrow.array(names, pyarrow.string())})
        )
        return files_df.select(lit(self.kind).alias("file_kind"), "file_name")


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps input splits stable across scans, even if the executor count changes."""
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return temporary_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions})
