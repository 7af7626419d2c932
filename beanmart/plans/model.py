"""The dependency graph of the model's thirteen tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from beanmart.operators.keys import require_key
from beanmart.plans import analytics, core, scoring, staging, validation
from beanmart.plans.analytics import CONSUMPTION, GROWTH_COLUMNS, HAS_CONSUMPTION
from beanmart.runtime import CountedFrame, checkpoint, run_in_parallel, scratch_table
from beanmart.sources.raw import SourceFolder, Sources
from beanmart.warehouse import tables
from beanmart.warehouse.store import Snapshot, Warehouse
from beanmart.warehouse.tables import Table


class Model:
    """Provides each table of the model as a DataFrame: ``model[tables.MARKET_SCORE]``.

    Tables are built lazily from their upstream tables, back to the raw ``sources``. Staging or core tables can be
    overridden through ``given``, so the same dependency graph supports both ad hoc queries on raw data and
    what-if analysis with one table replaced.
    """

    def __init__(
        self,
        sources: Sources | None = None,
        given: Mapping[Table, DataFrame] | None = None,
    ):
        self.sources = sources
        self._frames = dict(given or {})
        self._stored: set[Table] = set()

    @staticmethod
    def of_demand(sources: Sources) -> Model:
        """Create a model that reads only consumption records, pushing the filter down to the coffee source scan.

        Suitable only for demand queries: the other three volumes are null, and country-years without a
        consumption record are omitted.
        """
        return Model(
            sources,
            {
                tables.COFFEE: staging.coffee(sources.coffee).filter(
                    staging.IS_CONSUMPTION
                )
            },
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._obtain(table)
        return self._frames[table]

    def _obtain(self, table: Table) -> DataFrame:
        # The other two core tables are grouped by their keys, so they are already unique.
        if table == tables.FACT_POPULATION:
            return require_key(self.plan(table), table.key, table.name)
        return self.plan(table)

    def plan(self, table: Table) -> DataFrame:
        """Build a new DataFrame for a table from its inputs, ready to be written."""
        match table:
            case tables.COFFEE:
                return staging.coffee(self.sources.coffee)
            case tables.POPULATION:
                return staging.population(self.sources.population)
            case tables.COUNTRY_CODES:
                return staging.country_codes(self.sources.countries)
            case tables.COFFEE_CROSSWALK:
                return staging.crosswalk(self.sources.crosswalk)
            case tables.DIM_COUNTRY:
                return core.dim_country(self[tables.COUNTRY_CODES])
            case tables.FACT_COFFEE:
                return core.fact_coffee(self[tables.COFFEE], self.links)
            case tables.FACT_POPULATION:
                is_materialized = tables.POPULATION in self._stored
                return core.fact_population(
                    self[tables.POPULATION], self[tables.DIM_COUNTRY], is_materialized
                )
            case tables.CONSUMPTION_PER_CAPITA:
                self.save([tables.FACT_COFFEE, tables.FACT_POPULATION])
                history = analytics.history_with_latest_year_flag(
                    self[tables.FACT_COFFEE], self[tables.FACT_POPULATION]
                )
                return analytics.consumption_per_capita(
                    history, self[tables.DIM_COUNTRY]
                )
            case tables.GLOBAL_TREND:
                return analytics.global_trend(self.history)
            case tables.MARKET_GROWTH:
                return analytics.market_growth(self.latest.frame)
            case tables.MARKET_SCORE:
                return scoring.market_score(self.markets)
            case tables.UNMATCHED_CODES:
                input_tables = (
                    tables.COFFEE,
                    tables.POPULATION,
                    tables.COFFEE_CROSSWALK,
                    tables.DIM_COUNTRY,
                )
                return validation.unmatched_codes(
                    *(self[input_table] for input_table in input_tables)
                )
            case tables.VALIDATION_REPORT:
                return validation.validation_report_from_staging(
                    *(self[input_table] for input_table in tables.STAGING)
                )
        raise KeyError(f"{table.name} is not a table of the model")

    def staged(self, staging_tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Return staging tables in the same warehouse layout as a load from the cleaned datasets."""
        dfs = {table: self[table] for table in staging_tables}
        if tables.COFFEE in dfs:
            dfs[tables.COFFEE] = staging.cluster_by_code(dfs[tables.COFFEE])
        return dfs

    @cached_property
    def links(self) -> DataFrame:
        """The mappings from source code to country, with their crosswalk entry counts."""
        return core.code_links(self[tables.COFFEE_CROSSWALK], self[tables.DIM_COUNTRY])

    @property
    def history(self) -> DataFrame:
        """The panel's measures, for single-pass queries that need neither country attributes nor ``is_latest_year``."""
        return analytics.history(self[tables.FACT_COFFEE], self[tables.FACT_POPULATION])

    @property
    def named_history(self) -> DataFrame:
        """The history joined with country attributes."""
        return analytics.with_countries(self.history, self[tables.DIM_COUNTRY])

    @property
    def panel(self) -> DataFrame:
        """The country-year panel table."""
        return self[tables.CONSUMPTION_PER_CAPITA]

    @cached_property
    def reported(self) -> DataFrame:
        """All non-null consumption values with country, year, population and ``latest_year``. Checkpointed for reuse."""
        consumption_df = self.history.filter(HAS_CONSUMPTION).select(
            *tables.COUNTRY_YEAR, CONSUMPTION, "population"
        )
        checkpointed = checkpoint(consumption_df, latest=F.max("year"))
        return checkpointed.frame.withColumn(
            "latest_year", lit(checkpointed.measured["latest"]).cast("int")
        )

    @cached_property
    def latest(self) -> CountedFrame:
        """The latest year's rows with non-null consumption, including growth metrics and country attributes."""
        latest_per_country_df = analytics.latest_rows_per_country(
            analytics.with_growth(self.history)
        )
        return analytics.filter_to_latest_year(
            analytics.with_countries(latest_per_country_df, self[tables.DIM_COUNTRY])
        )

    @property
    def markets(self) -> CountedFrame:
        """The candidates for scoring: the latest rows with consumption and population above 0."""
        return self.latest.derive(self.latest.frame.filter(scoring.IS_MARKET))

    def save(self, tables_to_save: Iterable[Table]) -> None:
        """Materialize tables to scratch storage for downstream reuse, skipping any that are already materialized."""
        if dfs := {
            table: self[table] for table in tables_to_save if table not in self._stored
        }:
            spark = next(iter(dfs.values())).sparkSession
            materialized = run_in_parallel(
                spark, (partial(scratch_table, df) for df in dfs.values())
            )
            self._frames |= {
                table: counted_frame.frame
                for table, counted_frame in zip(dfs, materialized, strict=True)
            }
            self._stored |= dfs.keys()


class PublishedModel(Model):
    """A model backed by a committed warehouse snapshot. Reading a missing table raises ``TableNotBuilt``."""

    def __init__(self, snapshot: Snapshot):
        super().__init__()
        self.snapshot = snapshot
        self._stored = set(tables.MODEL)

    def _obtain(self, table: Table) -> DataFrame:
        return self.snapshot.read(table)

    def plan(self, table: Table) -> DataFrame:
        # Here ``latest`` reads the stored growth table, so build that table from the panel to avoid a circular dependency.
        if table == tables.MARKET_GROWTH:
            return analytics.market_growth(
                analytics.with_growth(self.panel).filter("is_latest_year")
            )
        if table == tables.VALIDATION_REPORT:
            row_counts = {
                counted_table: self.snapshot.count(counted_table)
                for counted_table in validation.COUNTED_TABLES
            }
            return validation.validation_report(
                row_counts,
                analytics.latest_year(self.panel),
                self[tables.UNMATCHED_CODES],
            )
        return super().plan(table)

    @property
    def history(self) -> DataFrame:
        return self.panel

    @property
    def named_history(self) -> DataFrame:
        return self.panel

    @cached_property
    def reported(self) -> DataFrame:
        latest_year = lit(analytics.latest_year(self.panel)).cast("int")
        return self.panel.filter(HAS_CONSUMPTION).withColumn("latest_year", latest_year)

    @cached_property
    def latest(self) -> CountedFrame:
        growth_df = self[tables.MARKET_GROWTH].select("country_id", *GROWTH_COLUMNS)
        return checkpoint(
            self.panel.filter("is_latest_year").join(growth_df, "country_id")
        )


def open_model(spark: SparkSession, path: str, demand_only: bool = False) -> Model:
    """Open the model from a directory containing either the raw Parquet sources or a built warehouse.

    With ``demand_only``, the caller must use only rows with non-null consumption, and none of the other volumes.
    """
    snapshot = Warehouse(spark, path).snapshot()
    if snapshot.number:
        return PublishedModel(snapshot)
    sources = SourceFolder(spark, path)
    return Model.of_demand(sources) if demand_only else Model(sources)
