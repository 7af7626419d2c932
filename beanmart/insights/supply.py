"""Supply analysis: how production and trade cover each country's coffee consumption."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from beanmart.functions.measures import null_to_zero, percent, supply_position
from beanmart.functions.years import (
    country_year_window,
    cumulative_window,
    value_at_year_offset,
)
from beanmart.plans.analytics import CONSUMPTION
from beanmart.plans.core import VOLUME_COLUMNS
from beanmart.plans.scoring import IS_MARKET


def supply_exposure(history: DataFrame) -> DataFrame:
    """Aggregate yearly demand for net producers and net importers, and count markets that changed supply position."""
    yearly_total = F.sum("consumption_kg").over(Window.partitionBy("year"))
    return (
        history.filter(IS_MARKET)
        .withColumn("supply_position", supply_position("production_kg", "imports_kg"))
        .withColumn(
            "switched",
            value_at_year_offset("supply_position", -1, country_year_window())
            != col("supply_position"),
        )
        .groupBy("year", "supply_position")
        .agg(
            count("*").alias("markets"),
            F.sum(CONSUMPTION).alias("consumption_kg"),
            count_if("switched").alias("switched_in"),
        )
        .withColumn("share_pct", percent("consumption_kg", yearly_total))
        .select(
            "year",
            "supply_position",
            "markets",
            "consumption_kg",
            "share_pct",
            "switched_in",
        )
    )


def supply_balance(fact_coffee: DataFrame) -> DataFrame:
    """Return the annual and cumulative surplus of production plus net imports over consumption. Null volumes count as 0."""
    net_imports = null_to_zero("imports_kg") - null_to_zero("exports_kg")
    surplus = null_to_zero("production_kg") + net_imports - null_to_zero(CONSUMPTION)
    return fact_coffee.select(
        "country_id",
        "year",
        net_imports.alias("net_imports_kg"),
        surplus.alias("surplus_kg"),
        F.sum(surplus)
        .over(cumulative_window(country_year_window()))
        .alias("running_surplus_kg"),
        when(col(CONSUMPTION) > 0, try_divide("production_kg", CONSUMPTION)).alias(
            "self_sufficiency"
        ),
        reduce(and_, map(isnotnull, VOLUME_COLUMNS)).alias("complete"),
    )
