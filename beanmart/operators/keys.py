"""Key operations: deduplication, upserts, and validation of null or duplicate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from beanmart.operators.reshape import union_by_name

KEY_COUNT_COLUMN = "_copies"


class KeyViolation(Exception):
    """Raised when a table about to be written has a null or duplicate key."""

    def __init__(self, table: str, example: str):
        super().__init__(f"{table} has a null or repeated key: {example}")
        self.table = table
        self.example = example


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def first_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` ascending with nulls first.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, F.min)


def last_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols`` ascending with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.max)


def merge_layers(layers: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Merge layers by key, with later layers taking precedence. Each must have unique keys and is read once."""
    if len(layers) == 1:
        return layers[0]
    combined_df = union_by_name(
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    )
    return last_by_key(combined_df, key_cols, ["_layer"]).drop("_layer")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with matching keys.

    Unlike ``merge_layers``, this reads the updates twice, but avoids shuffling the target when they are small.
    """
    return (
        target_df.join(updates_df.select(*key_cols), list(key_cols), "left_anti")
        .unionByName(updates_df)
        .select(target_df.columns)
    )


def count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count in ``KEY_COUNT_COLUMN``.

    The other columns are only meaningful when the count is 1.
    """
    non_key_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*non_key_aggs, count("*").alias(KEY_COUNT_COLUMN))


def _is_invalid_key(key_cols: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, key_cols), col(KEY_COUNT_COLUMN) > 1)


def describe_invalid_key(key_cols: Sequence[str]) -> Column:
    """Format the key of a ``count_rows_per_key`` row if it is null or duplicated; otherwise return null."""
    template = ", ".join(f"{name} = %s" for name in key_cols) + " in %s row(s)"
    return when(
        _is_invalid_key(key_cols), format_string(template, *key_cols, KEY_COUNT_COLUMN)
    )


def find_invalid_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their ``row_count``."""
    return (
        count_rows_per_key(df.select(*key_cols), key_cols)
        .filter(_is_invalid_key(key_cols))
        .withColumnRenamed(KEY_COUNT_COLUMN, "row_count")
    )


def _may_have_invalid_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Pre-check for null or duplicate keys. May give false positives, but never false negatives.

    Each key sets one bit in its bucket's bitmap, so a duplicate leaves fewer set bits than rows. Keys that end in
    nearby integers, such as a country's years, share a bucket and are shuffled as one row.
    """
    *prefix_cols, last_col = key_cols
    bucket, bit_mask = xxhash64(*key_cols), lit(1)
    if isinstance(df.schema[last_col].dataType, IntegralType):
        bucket = xxhash64(*prefix_cols, shiftright(last_col, 6))
        bit_mask = expr(f"shiftleft(1L, int({last_col} & 63))")
    bitmap = bit_or(when(reduce(or_, map(isnull, key_cols)), 0).otherwise(bit_mask))
    buckets_df = df.groupBy(bucket).agg(
        (bit_count(bitmap) < count("*")).alias("_lacks_bits")
    )
    return buckets_df.agg(count_if("_lacks_bits")).first()[0] > 0


def check_key(df: DataFrame, key_cols: Sequence[str], table: str) -> None:
    """Raise ``KeyViolation`` if any key is null or duplicated."""
    if not _may_have_invalid_key(df, key_cols):
        return
    example = (
        count_rows_per_key(df.select(*key_cols), key_cols)
        .agg(F.min(describe_invalid_key(key_cols)))
        .first()[0]
    )
    if example is not None:
        raise KeyViolation(table, example)


def require_key(df: DataFrame, key_cols: Sequence[str], table: str) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on a null or duplicate key."""
    invalid_key = describe_invalid_key(key_cols)
    error_expr = raise_error(
        concat(lit(str(KeyViolation(table, example=""))), invalid_key)
    )
    return (
        count_rows_per_key(df, key_cols)
        .filter(when(invalid_key.isNull(), True).otherwise(error_expr))
        .drop(KEY_COUNT_COLUMN)
    )
