"""Exact global ranks, running totals and top-N rows, without a single-partition sort.

An unpartitioned window would send every row to one task. Instead, windows are partitioned by slice (a range of
the sort key), and a small table of slice totals provides each slice's offset. Offsets are skipped when the row
count shows that a table or group fits in one slice.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    from_json,
    greatest,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from beanmart.functions.measures import null_to_zero
from beanmart.operators.joins import salt
from beanmart.operators.slices import (
    count_below,
    is_single_key_slice,
    slice_count,
    slice_numbers,
)
from beanmart.runtime import CountedFrame

# An estimated percentile is off by at most 1 / QUANTILE_STEPS + QUANTILE_ERROR + 1 / row count.
QUANTILE_STEPS = 250
QUANTILE_ERROR = 0.001


def with_ranks(
    table: CountedFrame, rank_keys: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows in each group by several named keys. Rank keys and group columns must not be null.

    For each name, adds ``<name>_below`` (the number of rows with a strictly lower key) and ``<name>_rank`` (the
    descending dense rank). Also adds ``ranked_rows`` (the group size).
    """
    if slice_count(table, group_cols) > 1:
        return _rank_in_slices(table.saved(), rank_keys, group_cols)
    if group_cols:
        return _rank_small_groups(table.frame, rank_keys, group_cols)
    return _rank_small_groups(
        _coalesce_to_one_partition(table.frame), rank_keys, ["_slice"]
    ).drop("_slice")


def _rank_in_slices(
    materialized: CountedFrame,
    rank_keys: Mapping[str, Column],
    group_cols: Sequence[str],
) -> DataFrame:
    key_exprs = {f"_{name}_key": key for name, key in rank_keys.items()}
    ranked_df = keyed_df = materialized.frame.withColumns(key_exprs)
    slice_exprs = slice_numbers(materialized.derive(keyed_df), list(key_exprs))
    for name, key_col, slice_expr in zip(
        rank_keys, key_exprs, slice_exprs, strict=True
    ):
        offsets_df = _rank_offsets(
            keyed_df.withColumn("_slice", slice_expr), key_col, group_cols
        )
        # Tied rows get the same ranks in any partition, so hot keys can be salted safely.
        salt_expr = when(
            is_single_key_slice(col("_slice")),
            salt(materialized.frame.columns, slice_count(materialized)),
        )
        slice_window = Window.partitionBy(*group_cols, "_slice", "_salt").orderBy(
            key_col
        )
        rank_exprs = {
            f"{name}_below": col("_rows_before") + rank().over(slice_window) - 1,
            f"{name}_rank": col("_keys_from_here")
            - dense_rank().over(slice_window)
            + 1,
        }
        ranked_df = (
            ranked_df.drop("ranked_rows")
            .withColumn("_slice", slice_expr)
            .join(offsets_df, [*group_cols, "_slice"], "left")
            .withColumn("_salt", salt_expr)
            .withColumns(rank_exprs)
            .drop(key_col, "_slice", "_salt", "_rows_before", "_keys_from_here")
        )
    return ranked_df


def _rank_offsets(
    sliced_df: DataFrame, key_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """For each group and slice, count the rows in lower slices and the distinct keys in this and higher slices."""
    totals_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), count_distinct(key_col).alias("_keys")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = totals_df.select(
        *group_cols,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")).alias(
            "_rows_before"
        ),
        F.sum("_keys")
        .over(group_window.orderBy(desc("_slice")))
        .alias("_keys_from_here"),
        F.sum("_rows").over(group_window).alias("ranked_rows"),
    )
    # A single group has at most about 2 * MAX_SLICES offsets, so broadcast them. Otherwise Spark decides by runtime size.
    return offsets_df if group_cols else broadcast(offsets_df)


def _rank_small_groups(
    df: DataFrame, rank_keys: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    rank_exprs = {"ranked_rows": count("*").over(group_window)}
    for name, key in rank_keys.items():
        rank_exprs[f"{name}_below"] = (
            rank().over(group_window.orderBy(key)).cast("bigint") - 1
        )
        rank_exprs[f"{name}_rank"] = (
            dense_rank().over(group_window.orderBy(key.desc())).cast("bigint")
        )
    return df.withColumns(rank_exprs)


def _coalesce_to_one_partition(df: DataFrame) -> DataFrame:
    """Coalesce to one partition without a shuffle. The rows must be known to fit in one slice."""
    return df.coalesce(1).withColumn("_slice", spark_partition_id())


def approx_percentiles(
    df: DataFrame, rank_keys: Mapping[str, Column]
) -> dict[str, Column]:
    """For each named numeric key, estimate the fraction of rows with a strictly lower value.

    Computes approximate quantiles for all keys in one pass. Estimates are monotonic, and equal for equal keys.
    """
    probabilities = [step / QUANTILE_STEPS for step in range(1, QUANTILE_STEPS + 1)]
    quantiles_per_key = df.withColumns(dict(rank_keys)).approxQuantile(
        list(rank_keys), probabilities, QUANTILE_ERROR
    )
    estimates = {}
    for (name, key), quantiles in zip(
        rank_keys.items(), quantiles_per_key, strict=True
    ):
        bounds = from_json(lit(json.dumps(quantiles)), "array<double>")
        estimates[name] = count_below(key, bounds, len(quantiles)) / QUANTILE_STEPS
    return estimates


def with_running_aggregates(
    table: CountedFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    earlier_maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` (including the current row) and ``earlier_maxima`` (over preceding rows only).

    Both map an output column name to an expression; summing 1 gives a row number. The expressions in ``order``
    are sorted ascending, and together they must uniquely identify each row.
    """
    sums, maxima = sums or {}, earlier_maxima or {}
    sort_key = struct(
        *(expr.alias(f"part_{index}") for index, expr in enumerate(order))
    )
    slice_window = Window.partitionBy("_slice").orderBy("_key")
    running_aggs = {
        name: F.sum(value).over(_cumulative_window(slice_window, 0))
        for name, value in sums.items()
    }
    running_aggs |= {
        name: F.max(value).over(_cumulative_window(slice_window, -1))
        for name, value in maxima.items()
    }
    if slice_count(table) == 1:
        return (
            _coalesce_to_one_partition(table.frame.withColumn("_key", sort_key))
            .withColumns(running_aggs)
            .drop("_slice", "_key")
        )

    materialized = table.saved()
    keyed = materialized.derive(materialized.frame.withColumn("_key", sort_key))
    sliced_df = keyed.frame.withColumn("_slice", *slice_numbers(keyed, ["_key"]))
    preceding_slices = _cumulative_window(Window.orderBy("_slice"), -1)
    # There are at most about 2 * MAX_SLICES offsets.
    offsets_df = sliced_df.groupBy("_slice").agg(
        *(
            F.sum(F.sum(value)).over(preceding_slices).alias(f"_before_{name}")
            for name, value in sums.items()
        ),
        *(
            F.max(F.max(value)).over(preceding_slices).alias(f"_before_{name}")
            for name, value in maxima.items()
        ),
    )
    return (
        sliced_df.withColumns(running_aggs)
        .join(broadcast(offsets_df), "_slice", "left")
        .select(
            *materialized.frame.columns,
            *(
                (null_to_zero(f"_before_{name}") + col(name)).alias(name)
                for name in sums
            ),
            *(greatest(f"_before_{name}", name).alias(name) for name in maxima),
        )
    )


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based row number in ``rank_col``.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_rows_by(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so skewed groups stay small.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)
