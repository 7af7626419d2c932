"""Helpers for operators implemented entirely in native Spark expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    transform,
)

# Word delimiters, for use inside a regex character class, and the pattern that matches one word.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings. An all-null column may have any input type."""
    return coalesce(col(column_name).cast("string"), lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a higher-order function's lambda for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once, even if a later filter uses them."""
    temp_column = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_column, explode(array(struct)))
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)
