"""Tests for skewed joins and broadcast size checks."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from beanmart.operators import joins
from tests.comparing import assert_rows, final_plan


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows have join key 0 and about a tenth have a null key."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6000, 2).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.salted_lookup(skewed, lookup, "key", how)
    assert_rows(salted_df, skewed.join(lookup, "key", how).select(salted_df.columns))


def test_salted_lookup_distributes_hot_key_across_partitions(configure, skewed, lookup):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 20)
    partition_counts_df = (
        joins.salted_lookup(skewed, lookup, "key", "left")
        .groupBy(spark_partition_id())
        .agg(count("label"))
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 400


def test_splittable_key_enables_aqe_skew_join_with_aggregated_side(
    configure, skewed, lookup
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 20)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    distinct_keys_df = lookup.selectExpr("key DIV 4 AS key").distinct()
    assert "skew=true" not in final_plan(skewed.join(distinct_keys_df, "key"))
    assert "skew=true" in final_plan(
        skewed.join(distinct_keys_df.select(joins.splittable_key("key", "key")), "key")
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    def get_join_plan(label_length: int) -> str:
        labels_df = spark.range(40).selectExpr(
            "id AS key", f"array(repeat('x', {label_length})) AS labels"
        )
        return final_plan(joins.semi_join(skewed, joins.weigh(labels_df), ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(label_length=10)
    assert "Broadcast" not in get_join_plan(label_length=2**20)
