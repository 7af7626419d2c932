"""Tests for rate, ratio and sum measures."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from beanmart.functions import measures


def evaluate_measure(spark, measure, pairs, data_type="double"):
    return [
        row[0]
        for row in spark.createDataFrame(list(pairs), f"a {data_type}, b {data_type}")
        .select(measure)
        .collect()
    ]


def test_percent_change(spark):
    cases = {
        (110.0, 100.0): 10.0,
        (0.0, 4.0): -100.0,
        (1.0, 0.0): None,
        (1.0, None): None,
    }
    assert evaluate_measure(spark, measures.percent_change("a", "b"), cases) == list(
        cases.values()
    )


def test_cagr_percent(spark):
    cases = {
        (32.0, 1.0): 100.0,
        (-32.0, -1.0): 100.0,
        (7.0, 7.0): 0.0,
        (0.0, 3.0): -100.0,
    }
    cases |= dict.fromkeys([(-1.0, 2.0), (1.0, 0.0), (1.0, None)])
    assert evaluate_measure(
        spark, measures.cagr_percent("a", "b", 5), cases
    ) == pytest.approx(list(cases.values()), abs=0)


def test_kg_per_capita_requires_positive_population(spark):
    cases = {(6.0, 4.0): 1.5, (6.0, 0.0): None, (6.0, -4.0): None, (None, 4.0): None}
    assert evaluate_measure(spark, measures.kg_per_capita("a", "b"), cases) == list(
        cases.values()
    )


def test_supply_position(spark):
    producers = [(5.0, 5.0), (0.0, None)]
    importers = [(4.0, 5.0), (None, 0.0), (None, None), (-1.0, None)]
    positions = evaluate_measure(
        spark, measures.supply_position("a", "b"), producers + importers
    )
    assert positions == [measures.NET_PRODUCER] * 2 + [measures.NET_IMPORTER] * 4


def test_rounded_fraction_uses_exact_half_up_rounding(spark):
    cases = {
        (1, 20_000): "0.0001",
        (10**9 - 1, 2 * 10**13): "0",
        (2, 3): "0.6667",
        (5 * 10**12, 5 * 10**12): "1",
    }
    rounded = evaluate_measure(
        spark, measures.rounded_fraction(col("a"), col("b")), cases, "bigint"
    )
    assert rounded == list(map(Decimal, cases.values()))


def test_sum_kg_is_independent_of_how_volumes_are_split(spark):
    rows = [
        ("whole", 1.1),
        *[("split", 0.0011)] * 1000,
        ("fraction", 0.00001),
        ("unknown", None),
    ]
    df = spark.createDataFrame(rows, "name string, units double")
    totals = dict(
        df.groupBy("name").agg(measures.sum_kg(measures.units_to_kg("units"))).collect()
    )
    assert totals == {
        "whole": 66_000.0,
        "split": 66_000.0,
        "fraction": pytest.approx(0.6),
        "unknown": None,
    }
