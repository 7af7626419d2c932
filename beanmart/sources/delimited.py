"""Parse delimited text files that each have their own header.

Spark's CSV reader applies one schema to all files, cannot skip a preamble and guesses at malformed quoting.
This module reads files as lines, split across tasks like any text file. A single aggregation finds each file's header
at any offset. The lines are then joined to their header, and each line is split into cells once.

A lines DataFrame has the columns ``file_kind``, ``file_name``, ``block``, ``line_id`` and ``line_text``.
A block is a bounded chunk of one file, and ``block`` and ``line_id`` define the line order within a file. Headers are
broadcast if there are few enough. Otherwise the join is salted by block, so a very long file is never a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from beanmart.functions.cells import evaluate_once
from beanmart.functions.measures import null_to_zero
from beanmart.operators.joins import is_broadcastable, salted_lookup, weigh
from beanmart.operators.ordering import top_rows_by
from beanmart.runtime import scratch_table

FILE_KEY = ("file_kind", "file_name")
LINE_ORDER = ("block", "line_id")
LINES_PER_BLOCK = 500_000

BROKEN_QUOTING = "broken quoting"
TOO_MANY_CELLS = "too many cells"
UNUSABLE_FILE = "needed column missing"

_BLANK = r"\A[ \t]*+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BLANK_AFTER_BOM = r"\A\x{FEFF}?+[ \t]*+\z"


@dataclass(frozen=True)
class FileFormat:
    """The format of one kind of file: required columns (header name to column name), separator and preamble length.

    With ``year_columns``, every all-digit header is treated as a year.
    """

    kind: str
    columns: Mapping[str, str]
    separator: str = ","
    preamble_lines: int = 0
    year_columns: bool = False


@dataclass(frozen=True)
class ParsedLines:
    """One row per line. Valid data lines keep only required cells; rejected lines keep their text and ``reason``."""

    frame: DataFrame

    def saved(self) -> ParsedLines:
        """Materialize the parsed lines so they can be reused without reading or parsing the files again."""
        return ParsedLines(scratch_table(self.frame).frame)

    def with_empty_files(self, file_listing: DataFrame) -> ParsedLines:
        """Add one rejected row with null text for each file in ``file_listing`` that has no lines."""
        empty_files = file_listing.join(
            self.frame.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti"
        )
        rejected = empty_files.withColumns(
            {"header_ok": lit(False), "reason": lit(UNUSABLE_FILE)}
        )
        return ParsedLines(self.frame.unionByName(rejected, allowMissingColumns=True))

    def records(self, fmt: FileFormat) -> DataFrame:
        """Return the required columns of a format's valid data lines as strings. Short lines are padded with nulls.

        ``line_no`` orders the rows by file name, then by position. A format with year columns also gets the
        parallel arrays ``years`` and ``cells``.
        """
        valid_lines = self.frame.filter(col("file_kind") == fmt.kind).filter(
            "is_data AND reason IS NULL"
        )
        value_cols = [
            col(f"needed_{index}").alias(name)
            for index, name in enumerate(fmt.columns.values())
        ]
        year_cols = (
            ["years", col("year_cells").alias("cells")] if fmt.year_columns else []
        )
        return valid_lines.select(
            struct("file_name", *LINE_ORDER).alias("line_no"), *value_cols, *year_cols
        )

    def rejected_lines(self) -> DataFrame:
        """Return raw text and reason for malformed lines and for all lines of files missing a required column."""
        return self.frame.filter("reason IS NOT NULL").select(
            *FILE_KEY, *LINE_ORDER, "line_text", "reason"
        )

    def audit(self) -> DataFrame:
        """Return one row per file with its header validity and counts of malformed and short data lines."""

        def count_data_lines(condition: str) -> Column:
            return null_to_zero(
                F.sum(when(expr(f"is_data AND ({condition})"), col("count")))
            )

        line_counts = self.frame.groupBy(
            *FILE_KEY, "header_ok", "is_header", "is_data", "cell_count"
        ).count()
        header_cells = F.max(when(col("is_header"), col("cell_count"))).over(
            Window.partitionBy(*FILE_KEY)
        )
        return (
            line_counts.withColumn("header_cells", null_to_zero(header_cells))
            .groupBy(*FILE_KEY, "header_ok", "header_cells")
            .agg(
                count_data_lines("true").alias("data_lines"),
                count_data_lines(
                    "cell_count IS NULL OR cell_count > header_cells"
                ).alias("rejected_lines"),
                count_data_lines("cell_count < header_cells").alias("short_lines"),
            )
        )


def lines_from_table(df: DataFrame) -> DataFrame:
    """Convert a table of numbered lines to a lines DataFrame by deriving ``block`` from ``line_id``."""
    return df.selectExpr(
        *FILE_KEY, f"line_id DIV {LINES_PER_BLOCK} AS block", "line_id", "line_text"
    )


def parse_lines(lines: DataFrame, formats: Sequence[FileFormat]) -> ParsedLines:
    """Parse a lines DataFrame with the given formats. Headers are resolved eagerly; the rest is evaluated lazily."""
    lines = lines.filter(col("file_kind").isin([fmt.kind for fmt in formats]))
    text = col("line_text")
    line_position = struct(*LINE_ORDER)
    parsed = _join_file_metadata(lines, _find_layouts(lines, formats)).withColumns(
        {
            "cells": evaluate_once(
                _by_kind(formats, lambda fmt: _split_line(text, fmt.separator))
            ),
            "header_ok": col("header_ok").eqNullSafe(True),
            "is_header": line_position.eqNullSafe(col("header_at")),
            "is_data": (line_position > col("header_at")).eqNullSafe(True)
            & ~text.rlike(_BLANK),
        }
    )
    reason = (
        when(~col("header_ok"), UNUSABLE_FILE)
        .when(~col("is_data"), None)
        .when(isnull("cells"), BROKEN_QUOTING)
        .when(array_size("cells") > col("header_cells"), TOO_MANY_CELLS)
    )

    def get_cell(position: Column) -> Column:
        return _unquote(get("cells", position))

    required_indices = range(max(len(fmt.columns) for fmt in formats))
    value_cols = [
        get_cell(get("needed_at", index)).alias(f"needed_{index}")
        for index in required_indices
    ]
    if any(fmt.year_columns for fmt in formats):
        value_cols += [
            col("years"),
            transform("years_at", get_cell).alias("year_cells"),
        ]
    audit_cols = [
        "header_ok",
        "is_header",
        "is_data",
        array_size("cells").alias("cell_count"),
    ]
    rejection_cols = [
        reason.alias("reason"),
        when(reason.isNotNull(), text).alias("line_text"),
    ]
    return ParsedLines(
        parsed.select(*FILE_KEY, *LINE_ORDER, *audit_cols, *rejection_cols, *value_cols)
    )


def _by_kind(
    formats: Sequence[FileFormat], build_expr: Callable[[FileFormat], Column]
) -> Column:
    """Return a column that evaluates ``build_expr`` for the format matching each row's ``file_kind``."""
    return coalesce(
        *(when(col("file_kind") == fmt.kind, build_expr(fmt)) for fmt in formats)
    )


def _join_file_metadata(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join ``lines`` to ``metadata``, which must have at most one row per file."""
    counted_metadata = weigh(metadata)
    if is_broadcastable(counted_metadata):
        return lines.join(broadcast(counted_metadata.frame), list(FILE_KEY), "left")
    return salted_lookup(
        lines, counted_metadata.frame, FILE_KEY, "left", spread_by=["block"]
    )


def _skip_preamble(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Drop each file's preamble. To find where it ends, each task keeps only the first N line positions per file."""
    if not (kinds := [fmt.kind for fmt in formats if fmt.preamble_lines]):
        return lines
    has_preamble = col("file_kind").isin(kinds)
    limit = max(fmt.preamble_lines for fmt in formats)
    first_n = top_rows_by(
        lines.filter(has_preamble).select(*FILE_KEY, *LINE_ORDER),
        FILE_KEY,
        LINE_ORDER,
        limit,
        "nth",
    )
    preamble_ends = first_n.filter(
        col("nth") == _by_kind(formats, lambda fmt: lit(fmt.preamble_lines))
    )
    joined = _join_file_metadata(
        lines,
        preamble_ends.select(*FILE_KEY, struct(*LINE_ORDER).alias("preamble_end")),
    )
    return joined.filter(~has_preamble | (struct(*LINE_ORDER) > col("preamble_end")))


def header_candidates(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Return a few candidate headers per block, including each file's first non-blank line after the preamble.

    A line keeps its text only if it contains all required column names, as no other line can be a valid header.
    The remaining lines of a block collapse into one group of a hash aggregate, which avoids a sort.
    """
    text = col("line_text")
    has_required_names = _by_kind(
        formats, lambda fmt: reduce(and_, map(text.contains, fmt.columns))
    )
    non_blank_lines = _skip_preamble(lines, formats).filter(
        ~text.rlike(_BLANK_AFTER_BOM)
    )
    groups = non_blank_lines.groupBy(
        *FILE_KEY, "block", when(has_required_names, text).alias("line_text")
    )
    return groups.agg(F.min("line_id").alias("line_id"))


def _find_layouts(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Return one row per file that has a header, with the header's position, validity and column indices."""
    first_line = F.min(
        struct(struct(*LINE_ORDER).alias("header_at"), "line_text")
    ).alias("first")
    headers = (
        header_candidates(lines, formats)
        .groupBy(*FILE_KEY)
        .agg(first_line)
        .select(*FILE_KEY, "first.*")
    )
    text_without_bom = regexp_replace("line_text", _BYTE_ORDER_MARK, "")
    header_names = transform(
        _by_kind(formats, lambda fmt: _split_line(text_without_bom, fmt.separator)),
        _unquote,
    )
    required_names = _by_kind(formats, lambda fmt: lit(list(fmt.columns)))
    years = transform(
        "titles", lambda name: when(name.rlike(r"\A[0-9]+\z"), name.try_cast("int"))
    )
    return headers.withColumn("titles", header_names).select(
        *FILE_KEY,
        "header_at",
        "titles",
        (array_size(array_except(required_names, "titles")) == 0).alias("header_ok"),
        array_size("titles").alias("header_cells"),
        transform(
            required_names,
            lambda name: (array_position("titles", name) - 1).cast("int"),
        ).alias("needed_at"),
        array_compact(years).alias("years"),
        array_compact(
            transform(years, lambda year, index: when(year.isNotNull(), index))
        ).alias("years_at"),
    )


def _split_line(line: Column, separator: str) -> Column:
    """Split a line into cells, preserving their quotes. Return null if the quoting is malformed.

    Only a quote at the start of a cell opens a quoted value. Most lines have no quotes and use a plain split.
    """
    cell = f'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
    is_well_formed = line.rlike(rf"\A{cell}(?:{separator}{cell})*+\z")
    cells = regexp_extract_all(
        concat(line, lit(separator)), lit(rf"\G({cell}){separator}")
    )
    return when(~line.contains('"'), split(line, separator)).when(is_well_formed, cells)


def _unquote(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
