"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, when


def pivot_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    value_col: str,
    label_to_col: Mapping[str, str],
) -> DataFrame:
    """Pivot from long to wide, summing ``value_col`` per key for each label in ``label_to_col``.

    A sum with no input values is null. This shuffles once, whereas ``DataFrame.pivot`` would shuffle twice.
    """
    labels = col(label_col)
    values = col(value_col)
    sums = [
        F.sum(when(labels == label, values)).alias(name)
        for label, name in label_to_col.items()
    ]
    return df.groupBy(*key_cols).agg(*sums)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    label_to_col: Mapping[str, str],
    label_col: str,
    value_col: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot from wide to long, producing one row per input row and column in ``label_to_col``."""
    labelled_df = df.select(
        *id_cols, *(col(name).alias(label) for label, name in label_to_col.items())
    )
    long_df = labelled_df.unpivot(list(id_cols), None, label_col, value_col)
    return long_df if keep_nulls else long_df.filter(col(value_col).isNotNull())


def explode_years(series_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode the parallel arrays ``years`` and ``cells`` into one row per ``year`` and ``cell`` pair.

    Wide rows are stored as arrays so that files with different year columns share one schema.
    """
    exploded_df = series_df.select(
        *id_cols, "years", posexplode("cells").alias("_at", "cell")
    )
    return exploded_df.select(*id_cols, get("years", "_at").alias("year"), "cell")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
