"""Transformations for coffee figures and their revisions.

A figure is the total for one source code, year and attribute. A revision carries the new total, not a delta, so it
replaces the figure. Each revised figure records which revision it came from, which makes merging idempotent
and independent of batching and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from beanmart.functions.measures import null_to_zero, percent
from beanmart.operators.joins import broadcast_if_small, semi_join
from beanmart.operators.keys import last_by_key, upsert
from beanmart.operators.reshape import pivot_sums
from beanmart.plans import core, staging
from beanmart.runtime import CountedFrame
from beanmart.warehouse.tables import COUNTRY_YEAR, FIGURE_KEY

# The latest release takes precedence, with ties broken by the highest id. A null release time sorts as the oldest.
RELEASE_ORDER = ("released_at", "revision_id")

CODE_YEAR = ["usda_code", "year"]


def original_figures(coffee: DataFrame) -> DataFrame:
    """Aggregate staged coffee rows into figures, with no revisions applied."""
    return coffee.groupBy(*FIGURE_KEY).agg(
        F.sum("value_kg").alias("value_kg"),
        lit(None).cast("bigint").alias("revision_id"),
        lit(None).cast("timestamp").alias("released_at"),
        lit("original").alias("origin"),
    )


def winning_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Apply coffee staging to a raw revision feed, drop null values, and keep the latest revision per figure."""
    cleaned = staging.coffee(raw_revisions, keep=RELEASE_ORDER).filter(
        "value IS NOT NULL"
    )
    return last_by_key(
        cleaned.select(*FIGURE_KEY, "value_kg", "revision_id", "released_at"),
        FIGURE_KEY,
        RELEASE_ORDER,
    )


def changed_figures(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the figures to insert or update, skipping those already at the same or a newer revision."""
    release = struct(*RELEASE_ORDER)
    # Both ordering fields are null for an unrevised figure, so any revision compares as greater.
    is_newer = isnull("held") | (release > col("held"))
    origin = when(col("origin").isin("original", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        revisions.join(
            existing.select(*FIGURE_KEY, release.alias("held"), "origin"),
            list(FIGURE_KEY),
            "left",
        )
        .filter(is_newer)
        .select(*revisions.columns, origin.alias("origin"))
    )


def revised_coffee(coffee: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions into the original figures. The model uses the result in place of staged rows."""
    columns = [*FIGURE_KEY, "value_kg"]
    return upsert(
        original_figures(coffee).select(columns), revisions.select(columns), FIGURE_KEY
    )


def affected_links(revisions: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``usda_code`` and ``year`` that contributes to a revised country-year, with its country link.

    This includes the country's other codes, even if they have no revisions of their own.
    """
    return (
        revisions.join(links, "usda_code")
        .select(*COUNTRY_YEAR)
        .distinct()
        .join(links, "country_id")
    )


def affected_facts(revised_figures: DataFrame, links: CountedFrame) -> DataFrame:
    """Compute coffee fact rows from ``revised_figures``, limited to ``links`` (the counted ``affected_links``)."""
    contributing = revised_figures.join(broadcast_if_small(links), CODE_YEAR)
    weighted = contributing.withColumn("kg", col("value_kg") * col("listings"))
    return core.country_totals(
        pivot_sums(weighted, COUNTRY_YEAR, "attribute", "kg", staging.VOLUMES)
    )


def refreshed_facts(
    coffee: DataFrame, revisions: DataFrame, links: CountedFrame
) -> DataFrame:
    """Compute ``affected_facts`` from staged rows, filtering out unaffected codes and years before aggregating."""
    return affected_facts(
        revised_coffee(semi_join(coffee, links, CODE_YEAR), revisions), links
    )


def revision_sizes(coffee: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count added and replaced figures per year and attribute, and measure how much the replaced ones change.

    Positive and negative corrections cancel out in ``net_change_kg``, but not in ``gross_change_kg``.
    """
    originals = original_figures(coffee).select(
        *FIGURE_KEY, null_to_zero("value_kg").alias("original_kg")
    )
    change = col("value_kg") - col("original_kg")
    return (
        revisions.join(originals, list(FIGURE_KEY), "left")
        .groupBy("year", "attribute")
        .agg(
            count_if(isnull("original_kg")).alias("added_figures"),
            count("original_kg").alias("replaced_figures"),
            F.sum(change).alias("net_change_kg"),
            F.sum(F.abs(change)).alias("gross_change_kg"),
            percent(F.sum(F.abs(change)), F.sum(F.abs("original_kg"))).alias(
                "gross_change_pct"
            ),
        )
    )


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare ranks and scores for every country that appears in either ranking."""

    def select_with_suffix(scores: DataFrame, suffix: str) -> DataFrame:
        return scores.select("country_id", "market_rank", "composite_score").toDF(
            "country_id", f"rank_{suffix}", f"score_{suffix}"
        )

    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), "country_id", "full")
        .select(
            "country_id", "rank_before", "rank_after", "score_before", "score_after"
        )
        .withColumn("places_gained", col("rank_before") - col("rank_after"))
    )
