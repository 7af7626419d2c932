"""Fuzzy name matching: exact nearest-neighbour search within edit distance 2, without a cross join.

Each reference name is split into six segments. Two edits leave at least four intact, so similar names share a
blocking key (bucket): the length and the text that remains after omitting two segments. Only names in the same
bucket are compared, up to a size limit.

A bucket over that limit contains many near-duplicates, which are matched by wildcard patterns instead. A
pattern is a name with up to two wildcards, each matching zero or one character. Two names are k edits apart
if and only if k is the fewest wildcards in any pattern they share. Only the best candidate per pattern is
kept, which avoids pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from beanmart.operators.joins import splittable_key
from beanmart.operators.ordering import top_rows_by
from beanmart.operators.reshape import union_by_name
from beanmart.runtime import checkpoint

MAX_EDITS = 2
SEGMENTS = 6
BUCKET_LIMIT = 500

# Possible changes in a segment's length after a single edit.
_LENGTH_CHANGES = (-1, 0, 1)


def find_nearest_names(
    query_df: DataFrame, reference_df: DataFrame, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return the nearest ``candidate`` and its Levenshtein ``distance`` for each query ``name`` that has a match.

    ``reference_df`` has the columns ``name`` and ``candidate``. Ties are broken by the smallest candidate.
    The joins use a sort-merge hint because buckets and patterns are many times larger than Spark estimates.
    """
    query_df = query_df.select("name").distinct()
    index_df = _blocking_keys(
        reference_df.groupBy("name").agg(F.min("candidate").alias("candidate")),
        changes=[0],
    )
    capped_index_df = top_rows_by(
        index_df, ["bucket"], ["name"], bucket_limit, "nth"
    ).select(
        splittable_key("bucket", "bucket"),
        col("name").alias("known_name"),
        "candidate",
        "nth",
    )
    matches = checkpoint(
        _blocking_keys(query_df, _LENGTH_CHANGES)
        .join(capped_index_df.hint("merge"), "bucket")
        .withColumn("distance", levenshtein("name", "known_name", MAX_EDITS))
        .groupBy("name")
        .agg(
            F.min(when(col("distance") >= 0, struct("distance", "candidate"))).alias(
                "best"
            ),
            (F.max("nth") == bucket_limit).alias("crowded"),
        ),
        crowded=count_if("crowded"),
    )
    best_matches_df = matches.frame.filter("NOT crowded AND best IS NOT NULL").select(
        "name", "best"
    )
    if matches.measured["crowded"]:
        unresolved_df = matches.frame.filter("crowded").select("name")
        unresolved_buckets_df = (
            _blocking_keys(unresolved_df, _LENGTH_CHANGES).select("bucket").distinct()
        )
        candidates_df = (
            index_df.join(unresolved_buckets_df.hint("merge"), "bucket", "left_semi")
            .drop("bucket")
            .distinct()
        )
        best_matches_df = best_matches_df.unionByName(
            _match_patterns(unresolved_df, candidates_df)
        )
    return best_matches_df.select("name", "best.candidate", "best.distance")


def _repartition_for_explode(names_df: DataFrame) -> DataFrame:
    """Repartition before an explode. Spark would size partitions from the small input and use too few tasks."""
    return names_df.repartition(
        int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _blocking_keys(names_df: DataFrame, changes: Sequence[int]) -> DataFrame:
    """Generate each name's buckets, letting omitted segments differ in length from a reference name's by ``changes``."""
    splits_sql = ", ".join(
        f"struct({first} AS first, {second} AS second, {first_change} AS first_change, {first_change + second_change} AS both_changes)"
        for (first, second), first_change, second_change in product(
            combinations(range(SEGMENTS), MAX_EDITS), changes, changes
        )
    )
    name = col("name")

    def compute_bucket(split: Column) -> Column:
        first, second = split["first"], split["second"]
        reference_length = col("_length") - split["both_changes"]

        def segment_start(segment: Column) -> Column:
            return (segment * reference_length / SEGMENTS).cast("int")

        prefix = substr(name, lit(1), segment_start(first))
        middle = substr(
            name,
            segment_start(first + 1) + split["first_change"] + 1,
            segment_start(second) - segment_start(first + 1),
        )
        suffix = substr(name, segment_start(second + 1) + split["both_changes"] + 1)
        return xxhash64(reference_length, first, second, prefix, middle, suffix)

    buckets = array_distinct(transform(expr(f"array({splits_sql})"), compute_bucket))
    with_length_df = _repartition_for_explode(names_df).withColumn(
        "_length", length(name)
    )
    return with_length_df.select(*names_df.columns, explode(buckets).alias("bucket"))


def _wildcard_patterns(names_df: DataFrame) -> DataFrame:
    """Generate every ``pattern`` for each name, as an array of the substrings around its wildcards."""
    initial_exprs = {"pieces": array().cast("array<string>"), "rest": col("name")}
    dfs_by_wildcard_count = [
        _repartition_for_explode(names_df).withColumns(initial_exprs)
    ]

    # Even positions insert a wildcard between characters; odd positions replace a character with one.
    wildcard_positions = explode(sequence(lit(0), length("rest") * 2))
    split_exprs = {
        "pieces": array_append("pieces", left("rest", shiftright("hole", 1))),
        "rest": substr("rest", shiftright(col("hole") + 1, 1) + 1),
    }
    for _ in range(MAX_EDITS):
        dfs_by_wildcard_count.append(
            dfs_by_wildcard_count[-1]
            .withColumn("hole", wildcard_positions)
            .withColumns(split_exprs)
            .drop("hole")
        )
    return union_by_name(dfs_by_wildcard_count).select(
        *names_df.columns, array_append("pieces", col("rest")).alias("pattern")
    )


def _match_patterns(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    best_per_pattern_df = (
        _wildcard_patterns(reference_df)
        .groupBy("pattern")
        .agg(F.min("candidate").alias("candidate"))
    )
    scored_candidate = struct((size("pattern") - 1).alias("distance"), "candidate")
    matches_df = _wildcard_patterns(query_df).join(
        best_per_pattern_df.hint("merge"), "pattern"
    )
    return matches_df.groupBy("name").agg(F.min(scored_candidate).alias("best"))
