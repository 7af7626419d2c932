"""Exact set similarity search that finds the edges needed to merge components containing similar sets.

Prefix filtering: two sets with similarity of at least ``t`` share an element among the rarest ``1 - t`` of their
elements (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). This
prunes sets that only share a frequent passage. The remaining candidates form clusters, which are split into tiles of
bounded size and compared by matrix multiplication. The largest component of a cluster is never compared with itself,
and each tile emits at most one edge per set.
"""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beanmart.operators.components import component_labels
from beanmart.operators.joins import splittable_key
from beanmart.runtime import Save

# Approximate element count per tile side. Each set counts as at least ``_MIN_SET_WEIGHT``, to cap the sets per tile.
TILE_ELEMENTS = 2**19
_MIN_SET_WEIGHT = 512
_MIN_BLOCK_WEIGHT = 64 * _MIN_SET_WEIGHT
_COLUMN_BATCH_SIZE = 2048
_TILE_KEY_COLUMNS = ["cluster", "row", "column"]

Number = TypeVar("Number", Column, np.ndarray)


def is_similar(
    overlap: Number, first_size: Number, second_size: Number, threshold: Fraction
) -> Number:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding errors."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (first_size + second_size) * threshold.numerator
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``component``, identified by one of its member nodes."""
    labels = component_labels(
        edges.select(col("a").cast("string"), col("b").cast("string"))
    )
    return labels.select(
        col("node").cast("bigint"), col("label").cast("bigint").alias("component")
    )


def with_component(
    df: DataFrame, components: DataFrame, output_column: str = "component"
) -> DataFrame:
    """Add the component ID of each ``node``. An isolated node is its own component."""
    lookup = components.withColumnRenamed("component", output_column)
    return df.join(lookup, "node", "left").withColumn(
        output_column, coalesce(output_column, "node")
    )


def find_cross_component_links(
    sets: DataFrame, threshold: Fraction, save: Save, tile_elements: int = TILE_ELEMENTS
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between components to connect all those that contain similar sets.

    ``sets`` has a unique ``node``, its ``component`` and its ``elements``, an array of distinct integers.
    """
    edges = save(_link_by_rare_elements(sets, threshold)).frame
    candidates = with_component(
        sets.join(edges, sets["node"] == edges["a"], "left_semi"),
        find_connected_components(edges),
        "cluster",
    )
    tiles = _assign_tiles(save(candidates).frame, tile_elements)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(
            tile.filter(tile["is_row"]), tile.filter(tile["is_column"]), threshold
        )

    # The existing partitioning by cluster satisfies the groupBy, but would put all of a cluster's tiles in one task.
    return (
        tiles.repartition(*_TILE_KEY_COLUMNS)
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _link_by_rare_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Link each node ``a`` to the smallest node ``b`` containing each rare element it shares with another component."""
    with_size = sets.withColumn("size", size("elements").cast("bigint"))
    exploded = with_size.select(
        "node", "component", "size", explode("elements").alias("element")
    )
    element_stats = exploded.groupBy("element").agg(
        count("*").alias("holders"),
        F.min("node").alias("first"),
        F.min("size").alias("smallest"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    shared_elements = element_stats.filter("holders > 1").withColumn(
        "element", splittable_key("element", "element")
    )
    by_frequency = sort_array(
        collect_list(struct("holders", "element", "first", "smallest", "crosses"))
    )
    nodes = (
        exploded.join(shared_elements, "element")
        .groupBy("node", "size")
        .agg(by_frequency.alias("shared"))
    )

    def passes_prefix_filter(element: Column, index: Column) -> Column:
        """Check whether this and all more frequent elements could meet the threshold against the smallest candidate."""
        overlap = (size("shared") - index).cast("bigint")
        return element["crosses"] & is_similar(
            overlap, col("size"), greatest(element["smallest"], overlap), threshold
        )

    target_nodes = array_distinct(F.filter("shared", passes_prefix_filter)["first"])
    return nodes.select(col("node").alias("a"), explode(target_nodes).alias("b"))


def _assign_tiles(sets: DataFrame, tile_elements: int) -> DataFrame:
    """Replicate each set to every tile (``row`` <= ``column``) of its cluster that includes its block.

    Blocks of the cluster's main (largest) component are numbered last and are never a tile's row. Their target weight
    is capped at the total of the other components, which maximises parallelism without more than doubling the rows.
    """
    weight = F.sum(greatest(size("elements"), lit(_MIN_SET_WEIGHT))).alias("weight")
    components = sets.groupBy("cluster", "component").agg(weight)
    clusters = components.groupBy("cluster").agg(
        F.max(struct("weight", "component")).alias("main"),
        (F.sum("weight") - F.max("weight")).alias("rest"),
    )
    main_block_weight = least(
        greatest("rest", lit(_MIN_BLOCK_WEIGHT)), lit(tile_elements)
    )
    layout = clusters.filter("rest > 0").select(
        splittable_key("cluster", "cluster"),
        col("main.component").alias("main"),
        ceil(col("main.weight") / main_block_weight).alias("main_blocks"),
        ceil(col("rest") / tile_elements).alias("other_blocks"),
    )

    is_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(is_main, other_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, other_blocks)
    )
    num_partners = when(is_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    replicated = sets.join(layout, "cluster").withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return replicated.select(
        "cluster",
        "component",
        "elements",
        least(block, "partner").alias("row"),
        greatest(block, "partner").alias("column"),
        (block <= col("partner")).alias("is_row"),
        (block >= col("partner")).alias("is_column"),
    )


def _link_tile(rows: pa.Table, columns: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each matched set's component to the smallest component ID reachable within the tile."""
    row_sets = rows["elements"].combine_chunks()
    column_sets = columns["elements"].combine_chunks()
    row_sizes, column_sizes = (
        sets.value_lengths().to_numpy().astype(np.int64)
        for sets in (row_sets, column_sets)
    )
    match_mask = is_similar(
        _intersection_sizes(row_sets, column_sets),
        row_sizes[:, None],
        column_sizes,
        threshold,
    )

    row_indices, column_indices = np.nonzero(match_mask)
    endpoints = np.array(
        [
            rows["component"].to_numpy()[row_indices],
            columns["component"].to_numpy()[column_indices],
        ]
    )
    components, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, len(row_indices))
    labels = np.arange(len(components))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints.ravel(), labels[endpoints[::-1]].ravel())
        labels = labels[labels]
    return pa.table({"a": components, "b": components[labels]})


def _intersection_sizes(first: pa.ListArray, second: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``first`` and ``second``."""
    common_elements = np.intersect1d(
        first.flatten().unique(), second.flatten().unique(), assume_unique=True
    )
    incidence_indices = [
        _build_incidence_indices(sets, common_elements) for sets in (first, second)
    ]
    sizes = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, len(common_elements), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(common_elements))
        matrices = [
            np.zeros((num_sets, end - start), np.float32) for num_sets in sizes.shape
        ]
        for matrix, (set_indices, element_indices) in zip(
            matrices, incidence_indices, strict=True
        ):
            batch_slice = slice(*np.searchsorted(element_indices, [start, end]))
            matrix[set_indices[batch_slice], element_indices[batch_slice] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _build_incidence_indices(
    sets: pa.ListArray, common_elements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set and element indices of each occurrence of the sorted ``common_elements``, ordered by element."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    element_indices = np.searchsorted(common_elements, elements[order])
    is_common = (
        np.searchsorted(common_elements, elements[order], side="right")
        > element_indices
    )
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    return set_indices[order][is_common], element_indices[is_common]
