"""Skew-resistant joins and size-checked broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from beanmart.functions.measures import null_to_zero
from beanmart.runtime import CountedFrame, checkpoint

NUM_SALTS = 4096
MAX_BROADCAST_BYTES = 32 * 2**20

# Conservative estimate of the memory used per value, excluding string contents.
_BYTES_PER_VALUE = 32

# Maximum Bloom filter size in 64-bit words. Beyond this, the false positive rate grows instead of the filter.
MAX_FILTER_WORDS = 2**20


def salt(columns: Sequence[str], num_salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt in ``[0, num_salts)`` by hashing ``columns``, so task retries get the same value."""
    return pmod(xxhash64(*columns), lit(num_salts))


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting the join key to spread it across tasks.

    The salt is a hash of the ``spread_by`` columns (all columns by default). Lookup rows are replicated only for the
    salts that occur with their key, so rare keys don't fan out. Finding those salts takes a second scan of ``rows``.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    salted = rows.withColumn("_salt", salt(spread_by or rows.columns))
    replicated_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def splittable_key(key: str, name: str) -> Column:
    """Return an aliased copy of a grouping key, for joins where the other side may be skewed.

    Adaptive query execution only splits a hot key across tasks if the join itself shuffles both sides. The copy
    hides the existing partitioning from Spark, which forces that shuffle.
    """
    return explode(array(key)).alias(name)


def weigh(frame: DataFrame) -> CountedFrame:
    """Checkpoint a DataFrame of numbers, strings and string arrays, estimating its size (``bytes``) in the same pass."""
    string_columns = [
        name for name, dtype in frame.dtypes if dtype in ("string", "array<string>")
    ]
    array_sizes = [
        null_to_zero(array_size(name))
        for name, dtype in frame.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = (
        octet_length(concat_ws("", *string_columns))
        + sum(array_sizes, len(frame.columns)) * _BYTES_PER_VALUE
    )
    return checkpoint(frame, bytes=null_to_zero(F.sum(row_bytes)))


def is_broadcastable(sized_frame: CountedFrame) -> bool:
    """Return whether the size estimated by ``weigh`` is within the broadcast threshold."""
    return sized_frame.measured["bytes"] <= MAX_BROADCAST_BYTES


def broadcast_if_small(sized_frame: CountedFrame) -> DataFrame:
    """Hint a broadcast join up to an estimated size of ``MAX_BROADCAST_BYTES``, and a sort-merge join above it."""
    return sized_frame.frame.hint(
        "broadcast" if is_broadcastable(sized_frame) else "merge"
    )


def semi_join(
    df: DataFrame, sized_frame: CountedFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``sized_frame``. Avoids a shuffle if ``sized_frame`` is small."""
    return df.join(broadcast_if_small(sized_frame), list(key), "left_semi")


def anti_join(
    df: DataFrame, sized_frame: CountedFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that ``semi_join`` excludes, preserving column order."""
    return df.join(broadcast_if_small(sized_frame), list(key), "left_anti").select(
        df.columns
    )


def split_by_candidate_keys(
    rows: DataFrame, target_keys: CountedFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``target_keys`` and definite non-matches, without shuffling them.

    The first result contains every match plus some false positives, so an exact join must follow. Rows with the same
    key stay together. Only a Bloom filter of bounded size is broadcast, regardless of the number of target keys.
    """
    num_words = min(2 ** (target_keys.rows // 4).bit_length(), MAX_FILTER_WORDS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )

    def with_bloom_bits(frame: DataFrame) -> DataFrame:
        hashed = frame.withColumn(
            "_hash",
            xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in key)),
        )
        return hashed.withColumns(
            {
                "_word": col("_hash").bitwiseAND(num_words - 1),
                "_bits": expr(bitmask_expr),
            }
        )

    bloom_filter = (
        with_bloom_bits(target_keys.frame)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_bits(rows).join(broadcast(bloom_filter), "_word", "left")
    is_candidate = expr("(coalesce(_set, 0) & _bits) = _bits")
    return probed.filter(is_candidate).select(rows.columns), probed.filter(
        ~is_candidate
    ).select(rows.columns)
