"""Warehouse table definitions: names, keys and layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table, named ``layer.table``.

    Upserts match rows on ``key``. With ``enforce_key``, writes containing null or duplicate keys are rejected.
    The other fields control the file layout: filters on ``partitioned_by`` columns and lookups by the ``sharded_by``
    columns benefit from partition pruning, and filters on the first ``sorted_by`` column skip most Parquet pages.
    """

    name: str
    key: tuple[str, ...] = ()
    enforce_key: bool = False
    partitioned_by: tuple[str, ...] = ()
    sharded_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]


COUNTRY_YEAR = ("country_id", "year")
FIGURE_KEY = ("usda_code", "year", "attribute")

# Cleaned datasets: a cache between the raw sources and staging.
CLEAN_COFFEE = Table("processed.coffee")
CLEAN_POPULATION = Table("processed.population")
CLEAN_COUNTRY_CODES = Table("processed.country_codes")
CLEAN_CROSSWALK = Table("processed.crosswalk")

# Records quarantined during cleaning, for manual review.
REJECTED_COFFEE_ROWS = Table("quarantine.coffee_rows")
REJECTED_POPULATION_CELLS = Table("quarantine.population_cells")
REJECTED_LINES = Table("quarantine.source_lines")
UNMATCHED_CODE_LISTS = Table("quarantine.unmatched_code_lists")

COFFEE = Table("staging.coffee")
POPULATION = Table("staging.population")
COUNTRY_CODES = Table("staging.country_codes")
COFFEE_CROSSWALK = Table("staging.coffee_crosswalk")

DIM_COUNTRY = Table("core.dim_country", key=("country_id",), enforce_key=True)
FACT_COFFEE = Table("core.fact_coffee", key=COUNTRY_YEAR, enforce_key=True)
FACT_POPULATION = Table("core.fact_population", key=COUNTRY_YEAR, enforce_key=True)

CONSUMPTION_PER_CAPITA = Table(
    "analytics.consumption_per_capita",
    partitioned_by=("is_latest_year",),
    sorted_by=COUNTRY_YEAR,
)
GLOBAL_TREND = Table("analytics.global_trend", sorted_by=("year",))
MARKET_GROWTH = Table("analytics.market_growth")
MARKET_SCORE = Table("analytics.market_score", sorted_by=("market_rank",))
UNMATCHED_CODES = Table("analytics.unmatched_codes")
VALIDATION_REPORT = Table("analytics.validation_report")

# Precomputed for the dashboard, which looks up one country at a time.
COUNTRY_DRILLDOWNS = Table(
    "dashboard.country_drilldowns",
    sharded_by=("country_name",),
    sorted_by=("country_name",),
)

# One figure per source code, year and attribute, with later releases applied.
COFFEE_FIGURES = Table("revisions.coffee_figures", key=FIGURE_KEY)

# Maintained by the streaming jobs, separately from the tables that a full run replaces.
LIVE_FACT_COFFEE = Table("live.fact_coffee", key=COUNTRY_YEAR, sharded_by=COUNTRY_YEAR)
LIVE_COVERED_COUNTRIES = Table(
    "live.covered_countries", key=COUNTRY_YEAR, sharded_by=COUNTRY_YEAR
)
LIVE_GLOBAL_TREND = Table("live.global_trend")
LIVE_UNMATCHED_CODES = Table("live.unmatched_codes")
LIVE_LATEST_REVISIONS = Table("live.latest_revisions", key=FIGURE_KEY)
LIVE_RELEASE_ACTIVITY = Table("live.release_activity")

PROCESSED = (CLEAN_COFFEE, CLEAN_POPULATION, CLEAN_COUNTRY_CODES, CLEAN_CROSSWALK)
STAGING = (COFFEE, POPULATION, COUNTRY_CODES, COFFEE_CROSSWALK)
CORE = (DIM_COUNTRY, FACT_COFFEE, FACT_POPULATION)
ANALYTICS = (
    CONSUMPTION_PER_CAPITA,
    GLOBAL_TREND,
    MARKET_GROWTH,
    MARKET_SCORE,
    UNMATCHED_CODES,
    VALIDATION_REPORT,
)

# The thirteen tables that make up a fully built warehouse.
MODEL = (*STAGING, *CORE, *ANALYTICS)

# Maps dependent tables, which no run rebuilds, to their parents. A commit that replaces a parent drops its dependents.
COUPLED_TABLES = {
    COUNTRY_DRILLDOWNS.name: CONSUMPTION_PER_CAPITA.name,
    COFFEE_FIGURES.name: FACT_COFFEE.name,
}
