"""Read the four sources from delivered text files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from beanmart.operators.reshape import union_by_name
from beanmart.runtime import run_in_parallel
from beanmart.sources.delimited import FileFormat, ParsedLines, parse_lines
from beanmart.sources.text_files import TextFiles, fixed_splits

# The publishers' file formats: header names, separators and preambles.
COFFEE_FILES = FileFormat(
    "coffee",
    {
        "Country_Code": "country_code",
        "Country_Name": "country_name",
        "Market_Year": "market_year",
        "Attribute_Description": "attribute_description",
        "Value": "reported_value",
    },
)
POPULATION_FILES = FileFormat(
    "population",
    {"Country Name": "country_name", "Country Code": "country_code"},
    preamble_lines=4,
    year_columns=True,
)
COUNTRY_FILES = FileFormat(
    "countries",
    {
        "ISO2 CODE": "iso2_code",
        "ISO3 CODE": "iso3_code",
        "ONU CODE": "onu_code",
        "LABEL EN": "label_en",
        "geo_point_2d": "geo_point_2d",
    },
    separator=";",
)
CROSSWALK_FILES = FileFormat(
    "crosswalk", {name: name for name in ("usda_code", "usda_name", "iso3", "note")}
)

FORMATS = {
    fmt.kind: fmt
    for fmt in (COFFEE_FILES, POPULATION_FILES, COUNTRY_FILES, CROSSWALK_FILES)
}


class Delivery:
    """Delivered files exposed as raw tables. Can be used wherever ``RawSources`` is expected.

    ``paths`` maps each file kind to read to a file, folder or glob; see ``TextFiles`` for ``in_parts``. Files are
    parsed on first use, and their required cells and rejected lines are materialized. An empty file is treated
    as missing its required columns. A hidden file, which Spark would skip, raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, paths: Mapping[str, str], in_parts: bool = False
    ):
        if unknown := paths.keys() - FORMATS.keys():
            raise ValueError(f"unknown kinds of file: {sorted(unknown)}")
        self.spark = spark
        self.paths = dict(paths)
        self.in_parts = in_parts

    @classmethod
    def in_folder(
        cls, spark: SparkSession, raw_dir: str, in_parts: bool = False
    ) -> Delivery:
        """Create the sources from a folder with one subfolder per file kind."""
        return cls(spark, {kind: f"{raw_dir}/{kind}" for kind in FORMATS}, in_parts)

    @cached_property
    def coffee(self) -> DataFrame:
        return self._records(COFFEE_FILES)

    @cached_property
    def population(self) -> DataFrame:
        return self._records(POPULATION_FILES)

    @cached_property
    def countries(self) -> DataFrame:
        return self._records(COUNTRY_FILES)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._records(CROSSWALK_FILES)

    def rejected_lines(self) -> DataFrame:
        """Return raw text and reason for malformed lines and for all lines of files missing a required column."""
        return union_by_name(parsed.rejected_lines() for parsed in self._files.values())

    def audit(self) -> DataFrame:
        """Return the header validity and line counts for each file."""
        return union_by_name(parsed.audit() for parsed in self._files.values())

    @cached_property
    def _files(self) -> dict[str, ParsedLines]:
        def parse(kind: str, path: str) -> tuple[str, ParsedLines]:
            files = TextFiles(self.spark, kind, path, self.in_parts)
            file_listing = files.listing()
            return kind, parse_lines(
                files.lines(), [FORMATS[kind]]
            ).saved().with_empty_files(file_listing)

        with fixed_splits(self.spark):
            return dict(
                run_in_parallel(
                    self.spark, (partial(parse, *item) for item in self.paths.items())
                )
            )

    def _records(self, fmt: FileFormat) -> DataFrame:
        if fmt.kind not in self.paths:
            raise ValueError(f"the delivery names no {fmt.kind} files")
        return self._files[fmt.kind].records(fmt)
