"""Shard a table into partition directories by lookup key, so selective reads can prune most of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

SHARD = "shard"
MIN_SHARDS, MAX_SHARDS = 4, 4096

# Given enough shards, years less than this far apart never share a shard.
YEAR_CYCLE = 64


def shard_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is already tuned to the data size, clamped to the shard limits."""
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_SHARDS), MAX_SHARDS
    )


def shard_number(key_columns: Sequence[str], num_shards: int) -> Column:
    """Compute a row's shard from a hash of its key, bucketing ``year`` separately if it is a key column.

    A lookup of one year across all countries, or of one country across all years, then touches few shards.
    """
    key_hash = xxhash64(*(name for name in key_columns if name != "year"))
    if "year" not in key_columns:
        return pmod(key_hash, lit(num_shards))
    year_buckets = min(num_shards // 2, YEAR_CYCLE)
    return pmod(key_hash, lit(num_shards // year_buckets)) * year_buckets + pmod(
        "year", lit(year_buckets)
    )
