"""Range-partition a table into slices of bounded size, so that globally ordered operations can run in parallel.

Slice boundaries are sampled once and embedded in the query plan as literals. A row's slice therefore depends
only on its key, and a task retried after an executor failure assigns every row to the same slice. Sampling
affects only how balanced the slices are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from beanmart.runtime import CountedFrame

ROWS_PER_SLICE_SETTING = "spark.beanmart.rowsPerSlice"
ROWS_PER_SLICE = 50_000

# Above this cap, slices get larger instead, which bounds the size of the sample and of any table of slice totals.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


def slice_count(table: CountedFrame, group_cols: Sequence[str] = ()) -> int:
    """Return the number of slices needed for a table, or for each of its ``group_cols`` groups."""
    row_count = table.group_rows.get(tuple(group_cols), table.rows)
    rows_per_slice = int(
        table.frame.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE))
    )
    return min(max(math.ceil(row_count / rows_per_slice), 1), MAX_SLICES)


def slice_numbers(table: CountedFrame, key_cols: Sequence[str]) -> list[Column]:
    """Return a slice number expression for each of ``key_cols``, monotonically non-decreasing in that key.

    A key equal to a boundary gets its own odd-numbered slice. Hot keys are almost certain to be sampled as
    boundaries, so only these slices can be large, and their rows need no sorting.
    """
    fraction = min(SAMPLES_PER_SLICE * slice_count(table) / max(table.rows, 1), 1.0)
    sample_df = table.frame.sample(fraction, seed=0).agg(
        *(sort_array(collect_list(key)).alias(key) for key in key_cols)
    )
    bounds_exprs = [
        array_distinct(
            F.filter(key, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0)
        )
        for key in key_cols
    ]
    bounds_row = sample_df.select(
        *(struct(to_json(bounds), size(bounds)) for bounds in bounds_exprs)
    ).first()

    slice_exprs = []
    for key, (bounds_json, num_bounds) in zip(key_cols, bounds_row, strict=True):
        bounds = from_json(
            lit(bounds_json), ArrayType(table.frame.schema[key].dataType)
        )
        num_below = count_below(col(key), bounds, num_bounds)
        slice_exprs.append(
            num_below * 2 + get(bounds, num_below).eqNullSafe(col(key)).cast("int")
        )
    return slice_exprs


def is_single_key_slice(slice_number: Column) -> Column:
    """Return whether a slice is dedicated to a single key value."""
    return slice_number % 2 == 1


def count_below(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the elements strictly below ``value`` by binary search of ``bounds``, a sorted array of length ``num_bounds``."""
    step_sizes = lit([2**power for power in range(num_bounds.bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) < value, index + step).otherwise(
            index
        )

    return aggregate(step_sizes, lit(0), advance)
