"""Ranks and running totals match a plain sort regardless of slice size."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from beanmart.operators import ordering, slices
from beanmart.runtime import checkpoint
from tests.comparing import assert_rows


@pytest.fixture(
    params=[10_000, 500, 50, 1],
    ids=["one slice", "one slice per team", "some slices", "many slices"],
)
def any_slicing(request, configure):
    configure(slices.ROWS_PER_SLICE_SETTING, request.param)


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: a third share one value, many others tie, and most belong to one group."""
    rng = random.Random(1)
    values = (
        [5.0] * 200
        + [0.0, -0.0, math.inf, -math.inf]
        + [rng.randrange(-150, 150) / 4 for _ in range(396)]
    )
    return [
        (row_id, rng.choice("aaab") if row_id else "alone", value)
        for row_id, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return checkpoint(spark.createDataFrame(rows, "id int, team string, value double"))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks(any_slicing, rows, table, by):
    ranked = ordering.with_ranks(
        table.count_groups("team"), {"up": col("value"), "down": -col("value")}, by
    )
    expected = []
    for row_id, team, value in rows:
        group = [other for _, other_team, other in rows if not by or other_team == team]
        lower = [other for other in group if other < value]
        higher = [other for other in group if other > value]
        expected.append(
            (
                row_id,
                len(lower),
                len(set(higher)) + 1,
                len(higher),
                len(set(lower)) + 1,
                len(group),
            )
        )
    assert_rows(
        ranked.select(
            "id", "up_below", "up_rank", "down_below", "down_rank", "ranked_rows"
        ),
        expected,
    )


def test_running_totals(any_slicing, rows, table):
    running = ordering.with_running_aggregates(
        table,
        order=[-col("value"), col("id")],
        sums={"position": lit(1), "total": col("id")},
        earlier_maxima={"record": col("id")},
    )
    ids = [row_id for row_id, _, _ in sorted(rows, key=lambda row: (-row[2], row[0]))]
    expected = zip(
        ids,
        range(1, len(ids) + 1),
        accumulate(ids),
        [None, *accumulate(ids[:-1], max)],
        strict=True,
    )
    assert_rows(running.select("id", "position", "total", "record"), expected)


def test_strings_are_numbered_in_code_point_order(spark, any_slicing):
    names = [
        prefix + suffix
        for prefix in ("", " ", "Z", "a", "É", '"', "\\", "\uffee", "𐐀")
        for suffix in "0123456789abcdef"
    ]
    table = checkpoint(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    numbered = ordering.with_running_aggregates(
        table, [col("name")], sums={"position": lit(1)}
    )
    assert_rows(numbered.select("position", "name"), enumerate(sorted(names), start=1))


def test_table_filtered_to_empty_returns_no_rows(any_slicing, table):
    empty_table = table.derive(table.frame.filter("id < 0"))
    assert ordering.with_ranks(empty_table, {"up": col("value")}).collect() == []
    assert (
        ordering.with_running_aggregates(
            empty_table, [col("id")], sums={"position": lit(1)}
        ).collect()
        == []
    )


def test_ranking_spreads_hot_key_across_tasks(spark, configure):
    configure(slices.ROWS_PER_SLICE_SETTING, 300)
    configure("spark.sql.shuffle.partitions", 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = checkpoint(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 777, id) AS value")
    )
    ranked = ordering.with_ranks(table, {"up": col("value")}).withColumn(
        "task", spark_partition_id()
    )
    tasks = (
        ranked.groupBy("task").agg(count("*").alias("rows"), F.max("up_rank")).collect()
    )
    assert max(task.rows for task in tasks) < 0.15 * table.rows


def test_approx_percentiles(rows, table):
    percentile_col = ordering.approx_percentiles(table.frame, {"up": col("value")})[
        "up"
    ]
    for value, percentile in table.frame.select("value", percentile_col).collect():
        assert percentile == pytest.approx(
            sum(other < value for *_, other in rows) / (len(rows) - 1), abs=0.01
        )


def test_top_rows(rows, table):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    top = ordering.top_rows(table.frame, [desc("value"), "id"], 5, "place")
    assert_rows(
        top, [(rank, *row) for rank, row in enumerate(sorted_rows[:5], start=1)]
    )

    expected_by_team = [
        [row for row in sorted_rows if row[1] == team][:2]
        for team in ("a", "b", "alone")
    ]
    top_by_team = ordering.top_rows_by(
        table.frame, ["team"], [desc("value"), "id"], 2, "place"
    )
    assert_rows(
        top_by_team,
        [
            (*row, rank)
            for team in expected_by_team
            for rank, row in enumerate(team, start=1)
        ],
    )
