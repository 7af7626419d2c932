"""Raw source tables with string values. No cleaning is applied here."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beanmart.folder import HadoopFolder
from beanmart.session import apply_scale_settings
from beanmart.sources.delivery import Delivery

REPORT_SCHEMA = "country_code string, country_name string, market_year string, attribute_description string, reported_value string"
REVISION_SCHEMA = (
    f"revision_id bigint, released_at timestamp, received_at timestamp, {REPORT_SCHEMA}"
)

# The columns that jobs read from each Parquet table. The year columns of population_wide vary by delivery.
SCHEMAS = {
    "coffee_reports": REPORT_SCHEMA,
    "coffee_revisions": REVISION_SCHEMA,
    "code_crosswalk": "line_no bigint, usda_code string, usda_name string, iso3 string, note string",
    "country_list": (
        "line_no bigint, iso2_code string, iso3_code string, onu_code string, label_en string, geo_point_2d string"
    ),
    "population_wide": "country_code string, country_name string",
    "source_lines": "line_id bigint, file_kind string, file_name string, line_text string",
}

_YEAR_COLUMN = re.compile(r"y[0-9]+")


@dataclass(frozen=True)
class RawSources:
    """The four inputs of a warehouse run.

    * ``coffee``: ``country_code``, ``country_name``, ``market_year``, ``attribute_description`` and
      ``reported_value`` (thousands of bags).
    * ``population``: ``country_code``, ``country_name`` and the parallel arrays ``years`` and ``cells``.
    * ``countries``: ``line_no``, ``iso2_code``, ``iso3_code``, ``onu_code``, ``label_en``, ``geo_point_2d``.
    * ``crosswalk``: ``line_no``, ``usda_code``, ``usda_name``, ``iso3`` and ``note``.

    ``line_no`` may have any type that sorts in file order.
    """

    coffee: DataFrame
    population: DataFrame
    countries: DataFrame
    crosswalk: DataFrame


class SourceFolder:
    """A folder with one Parquet table per source. Can be used wherever ``RawSources`` is expected.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_scale_settings(spark)
        self.root = HadoopFolder(spark, path)

    def holds(self, name: str) -> bool:
        return self.root.exists(f"{name}.parquet")

    def _location(self, name: str) -> str:
        if not self.holds(name):
            raise FileNotFoundError(
                f"the raw table {name}.parquet is needed, but is not in {self.root.uri}"
            )
        return self.root.path(f"{name}.parquet")

    def whole_table(self, name: str) -> DataFrame:
        """Read a table with all its columns. Raises ``ValueError`` if a column declared in ``SCHEMAS`` is missing."""
        df = self.spark.read.parquet(
            self._location(name), mergeSchema=name == "population_wide"
        )
        if missing_columns := set(StructType.fromDDL(SCHEMAS[name]).names) - set(
            df.columns
        ):
            raise ValueError(
                f"{name} in {self.root.uri} lacks the columns {sorted(missing_columns)}"
            )
        return df

    def table(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        return self.whole_table(name).to(StructType.fromDDL(SCHEMAS[name]))

    @cached_property
    def coffee(self) -> DataFrame:
        return self.table("coffee_reports")

    @cached_property
    def population(self) -> DataFrame:
        return population_series(self.whole_table("population_wide"))

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("country_list")

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self.table("code_crosswalk")

    @cached_property
    def revisions(self) -> DataFrame:
        return self.table("coffee_revisions")


Sources = RawSources | SourceFolder | Delivery


def population_series(wide_df: DataFrame) -> DataFrame:
    """Combine the year columns (``y`` followed by digits) into the parallel arrays ``years`` and ``cells``."""
    year_cols = [name for name in wide_df.columns if _YEAR_COLUMN.fullmatch(name)]
    return wide_df.selectExpr(
        "country_code",
        "country_name",
        f"cast(array({', '.join(name[1:] for name in year_cols)}) AS array<int>) AS years",
        f"cast(array({', '.join(year_cols)}) AS array<string>) AS cells",
    )
