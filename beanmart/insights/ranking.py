"""Robustness checks for the market ranking: over time, with alternative weights, and without weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from beanmart.functions import measures
from beanmart.functions.years import country_year_window, value_at_year_offset
from beanmart.operators.joins import salt
from beanmart.operators.ordering import (
    approx_percentiles,
    top_rows_by,
    with_running_aggregates,
)
from beanmart.operators.reshape import union_by_name
from beanmart.operators.slices import slice_count
from beanmart.plans import analytics, scoring
from beanmart.plans.analytics import CONSUMPTION
from beanmart.runtime import CountedFrame, checkpoint

BACKTEST_YEARS = 5
SCORE_BANDS = 10
SHORTLIST_TIERS = 3
WEIGHT_STEP_PCT = 10


def _score_by_year(growth: DataFrame, *extra_cols: str) -> DataFrame:
    """Score markets independently within each year."""
    markets = growth.filter(scoring.IS_MARKET).select(
        "country_id", "year", CONSUMPTION, "cagr_5y_pct", *extra_cols
    )
    return scoring.with_scores(checkpoint(markets).count_groups("year"), by=["year"])


def score_history(history: DataFrame) -> DataFrame:
    """Return each year's point-in-time ranking, with the rank change since the previous calendar year."""
    return (
        _score_by_year(analytics.with_growth(history))
        .select(
            "country_id",
            "year",
            "size_score",
            "growth_score",
            "composite_score",
            "market_rank",
        )
        .withColumn(
            "previous_rank",
            value_at_year_offset("market_rank", -1, country_year_window()),
        )
        .withColumn("places_gained", col("previous_rank") - col("market_rank"))
    )


def score_backtest(history: DataFrame) -> DataFrame:
    """Return market growth over the following five years, grouped by year and ten equal-width score bands."""
    future_kg = value_at_year_offset(CONSUMPTION, BACKTEST_YEARS, country_year_window())
    band = least(
        (col("composite_score") * SCORE_BANDS).cast("int"), lit(SCORE_BANDS - 1)
    )
    return (
        _score_by_year(
            analytics.with_growth(history).withColumn("later_kg", future_kg), "later_kg"
        )
        .groupBy("year", band.alias("band"))
        .agg(
            count("*").alias("markets"),
            count("later_kg").alias("followed"),
            F.sum(when(isnotnull("later_kg"), col(CONSUMPTION))).alias("start_kg"),
            F.sum("later_kg").alias("end_kg"),
        )
        .withColumn("growth_pct", measures.percent_change("end_kg", "start_kg"))
    )


def weight_sensitivity(markets: CountedFrame, top_n: int) -> DataFrame:
    """Return the top markets for each size weight from 0 to 100 percent, with their standard rank."""
    weights = explode(lit(list(range(0, 101, WEIGHT_STEP_PCT))))
    weighted = scoring.with_scores(markets).withColumn("size_weight_pct", weights)
    numerator, denominator = scoring.composite_score_fraction(col("size_weight_pct"))
    return top_rows_by(
        weighted, ["size_weight_pct"], [numerator.desc(), "country_id"], top_n, "place"
    ).select(
        "size_weight_pct",
        "place",
        "country_id",
        (numerator / denominator).alias("blend"),
        col("market_rank").alias("standard_rank"),
    )


def size_versus_score(markets: CountedFrame) -> DataFrame:
    """Return each market's volume rank, score rank and five-year growth direction."""
    growth = col("cagr_5y_pct")
    direction = (
        when(growth > 0, "growing")
        .when(growth == 0, "flat")
        .when(growth < 0, "shrinking")
    )
    return scoring.with_scores(markets).select(
        "country_id",
        "country_name",
        col("size_rank").cast("int"),
        "market_rank",
        direction.otherwise("unknown").alias("direction"),
    )


def shortlist_tiers(scores: DataFrame, num_tiers: int = SHORTLIST_TIERS) -> DataFrame:
    """Return the markets in the first ``num_tiers`` Pareto fronts on size and growth (non-dominated sorting).

    In descending size order, a market can only be dominated by a preceding row. It is enough to check the
    fastest-growing preceding row, breaking ties by size, so a running maximum replaces pairwise comparison.
    """
    if num_tiers < 1:
        raise ValueError(f"the number of tiers must be at least 1, not {num_tiers}")
    country_cols = ["country_id", "country_name"]
    score_cols = ["size_score", "growth_score", "market_rank"]
    sort_keys = [-col("size_score"), -col("growth_score"), col("country_id")]
    dominance_key = struct("growth_score", "size_score")
    is_dominated = (col("rival") > dominance_key).eqNullSafe(True)

    remaining = checkpoint(scores.select(*country_cols, *score_cols))
    if (num_slices := slice_count(remaining)) > 1:
        # Prune per slice first: nearly all markets miss the last tier locally and cannot dominate any market that makes it.
        preceding_rows = (
            Window.partitionBy("slice")
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        salted = remaining.frame.withColumns(
            {"slice": salt(["country_id"], num_slices), "is_left": lit(True)}
        )
        for _ in range(num_tiers):
            preceding_max = F.max(when(col("is_left"), dominance_key)).over(
                preceding_rows
            )
            salted = salted.withColumn("rival", preceding_max).withColumn(
                "is_left", is_dominated
            )
        remaining = checkpoint(
            salted.filter(~col("is_left")).select(*country_cols, *score_cols)
        )
    fronts = []
    for tier in range(1, num_tiers + 1):
        candidates = with_running_aggregates(
            remaining, sort_keys, earlier_maxima={"rival": dominance_key}
        )
        fronts.append(
            candidates.filter(~is_dominated).select(
                *country_cols, lit(tier).alias("tier"), *score_cols
            )
        )
        remaining = remaining.derive(candidates.filter(is_dominated).drop("rival"))
    return union_by_name(fronts)


def approx_market_score(markets: DataFrame) -> DataFrame:
    """Estimate size and growth scores to within 0.01 using quantile sketches, without shuffling or sorting the markets."""
    inputs = markets.select("country_id", CONSUMPTION, "cagr_5y_pct")
    scores = {
        f"{name}_score": score
        for name, score in approx_percentiles(
            inputs, scoring.scoring_criteria()
        ).items()
    }
    size_weight = scoring.SIZE_WEIGHT_PCT / 100
    composite_score = col("size_score") * size_weight + col("growth_score") * (
        1 - size_weight
    )
    return inputs.withColumns(scores).withColumn("blend", composite_score)
