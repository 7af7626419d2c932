"""Tests for near-duplicate detection against a brute-force reference, and for SetSketch properties."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from beanmart.llm.near_duplicates import (
    REGISTERS_PER_BAND,
    drop_near_duplicates,
    near_duplicates,
)
from beanmart.llm.set_links import find_cross_component_links
from beanmart.llm.setsketch import JointLikelihood, SetSketcher, merge
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from beanmart.runtime import scratch_space
from tests.llm.corpora import collect_sorted, numbered_documents, prose, table


def shingles(text: str) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def near_duplicate_texts() -> list[str]:
    """Generate a large cluster near the threshold, a transitive chain, and short texts dominated by one passage."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(prose(1, 150), rng.randrange(1, 5), rng) for _ in range(120)
    ]
    texts += [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    texts += [
        f"{prose(3, 60)} {prose(100 + i % 40, rng.randrange(5, 40))}" for i in range(80)
    ]
    texts += [prose(200 + i, 50) for i in range(20)] + texts[:10]
    texts += [
        "Two Words",
        "two\t\nwords ",
        "two words more",
        "É",
        "é",
        "",
        " ",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "rows_per_slice"), [(80, 50_000), (85, 60)])
def test_clusters_match_brute_force_reference(
    spark, configure, percent, rows_per_slice
):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    texts = near_duplicate_texts()
    sets = list(map(shingles, texts))
    rows = collect_sorted(
        near_duplicates(numbered_documents(spark, texts), percent / 100)
    )
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == expected_component_labels(
        len(texts), similar_pairs(sets, percent)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = numbered_documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    assert [
        row.component_id for row in collect_sorted(near_duplicates(docs, 0.85))
    ] == [0, 0, 2, 3]


def test_keeps_exactly_one_row_per_cluster(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (4, text),
        (4, text),
        (4, text + " more"),
        (9, text),
        (None, text),
        (None, other_text),
        (5, None),
        (6, None),
    ]
    assert [
        row.doc_id for row in collect_sorted(drop_near_duplicates(table(spark, rows)))
    ] == [4, 5, 6, None]


def test_tiling_preserves_cross_component_links(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(44), 40)) | {1000 + node} for node in range(70)]
    components = [0 if node < 20 else node for node in range(70)]
    rows = [
        (node, components[node], sorted(elements)) for node, elements in enumerate(sets)
    ]
    with scratch_space(spark) as save:
        nodes_df = save(
            spark.createDataFrame(
                rows, "node bigint, component bigint, elements array<bigint>"
            )
        ).frame
        new_edges = find_cross_component_links(
            nodes_df, Fraction(85, 100), save, tile_elements=4000
        ).collect()
    existing_edges = list(enumerate(components))
    expected = expected_component_labels(70, existing_edges + similar_pairs(sets, 85))
    assert 1 < len(set(expected)) < len(set(components))
    assert expected_component_labels(70, existing_edges + new_edges) == expected


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    sketch = SetSketcher(64).sketch
    assert (
        merge(sketch(elements[:3000]), sketch(elements[2000:])) == sketch(elements)
    ).all()


@pytest.mark.parametrize(
    ("shared", "first_only", "second_only"),
    [(17, 1, 2), (850, 75, 75), (50, 0, 50), (0, 9, 90)],
)
def test_band_collision_rate_and_estimates_match_jaccard_similarity(
    shared, first_only, second_only
):
    union_size = shared + first_only + second_only
    n_pairs = 400
    sketcher = SetSketcher(30 * REGISTERS_PER_BAND)
    elements = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, union_size), dtype=np.uint64
    )
    first_sketches = np.array(
        [sketcher.sketch(row[: first_only + shared]) for row in elements]
    )
    second_sketches = np.array([sketcher.sketch(row[first_only:]) for row in elements])

    collisions = (
        (first_sketches == second_sketches)
        .reshape(n_pairs, 30, REGISTERS_PER_BAND)
        .all(axis=2)
    )
    assert collisions.mean() == pytest.approx(
        (shared / union_size) ** REGISTERS_PER_BAND, abs=0.015
    )
    sizes = np.full(n_pairs, shared + first_only), np.full(
        n_pairs, shared + second_only
    )
    estimates = JointLikelihood(first_sketches, second_sketches, *sizes).estimate()
    assert estimates.mean() == pytest.approx(shared / union_size, abs=0.01)
    assert (
        estimates.std() <= (first_sketches == second_sketches).mean(axis=1).std() + 1e-3
    )
