"""Test connected components against a set-merging reference implementation."""

import random

import pytest

from beanmart.operators.components import connected_components
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from tests.comparing import assert_rows


def compute_expected_components(edges):
    components = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [nodes for nodes in components if nodes & endpoints]
        components = [nodes for nodes in components if not nodes & endpoints] + [
            endpoints.union(*overlapping)
        ]
    return [(node, min(nodes), len(nodes)) for nodes in components for node in nodes]


@pytest.mark.parametrize(
    "rows_per_slice", [10_000, 60], ids=["fits in one slice", "contracted first"]
)
def test_connected_components_handles_chains_cycles_and_stars(
    spark, configure, rows_per_slice
):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    rng = random.Random(2)
    edges = [
        *((f"chain{i}", f"chain{i + 1}") for i in range(400)),
        *((f"ring{i}", f"ring{(i + 1) % 30}") for i in range(30)),
        *((f"spoke{i}", "the hub") for i in range(300)),
        *((f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(100)),
        ("", "é"),
        ("é", ""),
        ("loop", "loop"),
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        compute_expected_components(edges),
    )
