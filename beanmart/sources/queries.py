"""Pre-load validation of delivered files whose lines are stored in a folder's ``source_lines`` table.

``Delivery`` provides the same two checks for files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanmart.sources.delimited import ParsedLines, parse_lines, lines_from_table
from beanmart.sources.delivery import FORMATS
from beanmart.sources.raw import SourceFolder


def _files(spark: SparkSession, folder: str) -> ParsedLines:
    return parse_lines(
        lines_from_table(SourceFolder(spark, folder).table("source_lines")),
        list(FORMATS.values()),
    )


def audit_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report header validity and the number of malformed and short lines for each delivered file."""
    return _files(spark, folder).audit()


def rejected_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the lines that a load would reject, with the reason, so they can be reported to the publisher."""
    return _files(spark, folder).rejected_lines().drop("block")
