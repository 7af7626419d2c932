"""Readers for the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanmart.folder import HadoopFolder

# Single-file tables up to this size are repartitioned across cores, since Spark would scan them in a single task.
SMALL_FILE_BYTES = 64 * 2**20
_BYTES_PER_TASK = 256 * 2**10


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_text_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning small files for parallelism."""
    df = read_table(spark, folder, table_name)
    size_bytes = HadoopFolder(spark, folder).file_size(f"{table_name}.parquet")
    if size_bytes is None or not 2 * _BYTES_PER_TASK <= size_bytes <= SMALL_FILE_BYTES:
        return df
    return df.repartition(
        min(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism), df[0]
    )


def read_high_quality_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
