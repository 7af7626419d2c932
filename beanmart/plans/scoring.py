"""Market ranking by a weighted score of current coffee consumption and its growth rate.

Size alone would favour large but shrinking markets, and growth alone would favour tiny ones. Both are converted
to percentile ranks among the candidates, so that neither units nor outliers dominate the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from beanmart.functions import measures
from beanmart.operators.ordering import with_ranks
from beanmart.plans.analytics import CONSUMPTION, COUNTRY_COLUMNS, GROWTH_COLUMNS
from beanmart.runtime import CountedFrame

# The score is weighted 60% size and 40% growth. Null growth uses a sentinel that ranks below any real rate.
SIZE_WEIGHT_PCT = 60
UNKNOWN_GROWTH = -999.0

IS_MARKET = f"{CONSUMPTION} > 0 AND population > 0"


def scoring_criteria() -> dict[str, Column]:
    """Return the column expressions used to rank markets, keyed by criterion name."""
    return {
        "size": col(CONSUMPTION),
        "growth": coalesce("cagr_5y_pct", lit(UNKNOWN_GROWTH)),
    }


def composite_score_fraction(size_weight_pct: Column | int) -> tuple[Column, Column]:
    """Return the weighted average of the size and growth percentiles as an integer numerator and denominator.

    All markets in a ranking share the denominator. Comparing numerators ensures that mathematically
    equal scores tie, which floating-point arithmetic cannot guarantee.
    """
    numerator = col("size_below") * size_weight_pct + col("growth_below") * (
        100 - size_weight_pct
    )
    return numerator, greatest(col("ranked_rows") - 1, lit(1)) * 100


def with_scores(
    markets: CountedFrame,
    by: Sequence[str] = (),
    size_weight_pct: int = SIZE_WEIGHT_PCT,
) -> DataFrame:
    """Add ``size_score``, ``growth_score``, ``composite_score`` and ``market_rank`` within each ``by`` group.

    The intermediate columns ``size_below``, ``size_rank``, ``growth_below`` and ``ranked_rows`` are also retained.
    """
    if size_weight_pct not in range(101):
        raise ValueError(
            f"the weight of size must be a whole percentage, not {size_weight_pct}"
        )
    numerator, denominator = composite_score_fraction(int(size_weight_pct))
    ranked = markets.derive(
        with_ranks(markets, scoring_criteria(), by).drop("growth_rank")
    )
    return with_ranks(ranked, {"blend": numerator}, by).withColumns(
        {
            "size_score": measures.percentile_rank("size_below", "ranked_rows"),
            "growth_score": measures.percentile_rank("growth_below", "ranked_rows"),
            "composite_score": measures.rounded_fraction(numerator, denominator),
            "market_rank": col("blend_rank").cast("int"),
        }
    )


def market_score(
    markets: CountedFrame, size_weight_pct: int = SIZE_WEIGHT_PCT
) -> DataFrame:
    """Rank candidate markets by size and growth, and classify their dependence on imports.

    Per-capita consumption is included for context but not scored, to avoid penalising large populations.
    """
    return with_scores(markets, size_weight_pct=size_weight_pct).select(
        *COUNTRY_COLUMNS,
        "year",
        CONSUMPTION,
        "population",
        "per_capita_kg",
        "production_kg",
        "imports_kg",
        "exports_kg",
        *GROWTH_COLUMNS,
        "size_score",
        "growth_score",
        "composite_score",
        measures.supply_position("production_kg", "imports_kg").alias(
            "supply_position"
        ),
        "market_rank",
    )
