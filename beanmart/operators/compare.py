"""Comparing two tables row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnull, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType

from beanmart.functions.measures import null_to_zero

NUM_BUCKETS = 1024


def count_differences(left: DataFrame, right: DataFrame) -> int:
    """How many rows only one of the two tables holds, repeats included.

    Null equals null. Both sides meet in a single aggregate, in which equal rows cancel out. Whole buckets of rows
    cancel out before that, unshuffled, if their row counts and their sums of two hashes of every row agree.
    """
    sides = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(-1))
    )
    # Hashes do not see where the nulls within a nested value stand.
    if all(isinstance(field.dataType, AtomicType) for field in sides.schema):
        sides = _filter_to_mismatched_buckets(sides, left.columns)
    balances = sides.groupBy(*left.columns).agg(F.sum("_side").alias("_balance"))
    return balances.agg(null_to_zero(F.sum(F.abs("_balance")))).first()[0]


def _filter_to_mismatched_buckets(sides: DataFrame, columns: list[str]) -> DataFrame:
    # A hash skips nulls, so their places are hashed too.
    values = [*columns, *map(isnull, columns)]
    hashed = sides.withColumns({"_wide": xxhash64(*values), "_narrow": F.hash(*values)})
    bucket = pmod("_wide", lit(NUM_BUCKETS))
    # Parts of 32 bits leave room for the sum of four billion rows in a bucket.
    parts = [
        "1",
        "shiftright(_wide, 32)",
        "shiftright(shiftleft(_wide, 32), 32)",
        "bigint(_narrow)",
    ]
    differs = greatest(*(expr(f"sum({part} * _side) != 0") for part in parts))
    unequal = (
        hashed.groupBy(bucket.alias("bucket"))
        .agg(differs.alias("differs"))
        .filter("differs")
        .collect()
    )
    return hashed.filter(
        bucket.isin([row.bucket for row in unequal]) if unequal else lit(False)
    )
