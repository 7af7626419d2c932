"""Connected components of an undirected graph.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the smallest hash. Each iteration removes a constant
fraction of the nodes, regardless of graph diameter. Once the remaining edge count fits in one slice, union-find
computes the final components.
"""

from __future__ import annotations

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from beanmart.operators.joins import salted_lookup
from beanmart.operators.slices import slice_count
from beanmart.runtime import checkpoint, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's smallest node (``component``) and ``size``.

    ``edges`` has the string columns ``a`` and ``b``. Joins are salted to handle skew from hubs and giant components.
    """
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup(labels, components, "label").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Give each non-isolated ``node`` an arbitrary node of its component as ``label``, saving a groupBy and a join."""
    remaining = checkpoint(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while slice_count(remaining) > 1:
        mapping = checkpoint(
            _choose_representatives(remaining.frame, seed=len(mappings))
        ).frame
        mappings.append(mapping)
        partly_relabelled = checkpoint(
            _relabel_endpoint(remaining.frame, "a", mapping).distinct()
        ).frame
        remaining = scratch_table(
            _normalize_edges(_relabel_endpoint(partly_relabelled, "b", mapping))
        )

    # Propagate labels through the mappings in reverse order, so each join is only as large as its own iteration.
    labels = checkpoint(
        _union_find(remaining.frame).select("node", col("leader").alias("label"))
    ).frame
    for mapping in reversed(mappings):
        propagated = salted_lookup(
            mapping, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = checkpoint(
            propagated.select("node", coalesce("label", "leader").alias("label"))
        ).frame
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): itself or a neighbour, whichever has the smallest hash."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    """Replace one endpoint of every edge with its representative."""
    return (
        salted_lookup(edges, mapping.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )


def _union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the root (``leader``) of its component. The edges must fit in one slice."""

    # Nested functions are serialised with the task, so executors don't need this package installed.
    def find_components(batches):
        parents: dict[str, str] = {}

        def find_root(node: str) -> str:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find_root(a)] = find_root(b)
        if nodes := list(parents):
            yield pyarrow.record_batch(
                {"node": nodes, "leader": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInArrow(find_components, "node string, leader string")
