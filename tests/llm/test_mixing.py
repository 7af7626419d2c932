"""Tests for source mixing: per-source targets, stable proportions throughout the mix, and word order."""

import math
from collections import Counter, defaultdict

import pytest

from beanmart.llm.mixing import (
    GOLDEN_RATIO,
    cycled_weights,
    golden_ratio_stride,
    mix_sources,
)
from beanmart.llm.queries import standard_mixture
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from tests.comparing import assert_rows, final_plan
from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_documents, prose

BLOCK_SIZE = 16
WEIGHTS = [
    ("web", 1.0),
    ("books", 2.0),
    ("books", 1.0),
    ("rare", 4.0),
    (None, 1.0),
    ("spam", 0.0),
    ("absent", 9.0),
]
SOURCES = (
    ["web"] * 120 + ["books"] * 90 + ["rare"] * 3 + [None] * 30 + ["spam", "unlisted"]
)
ROWS = [
    (doc_id, f" {prose(doc_id, 5 + doc_id % 40)}\n", source)
    for doc_id, source in enumerate(SOURCES)
]


def expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate targets by weight, capping each at twice its source's size and redistributing the excess."""
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        total_weight = sum(weights.get(source, 0) for source in uncapped) or 1
        targets = {
            source: remaining * weights.get(source, 0) / total_weight
            for source in uncapped
        }
        if not (
            over_cap := [
                source for source in uncapped if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped
        capped |= {source: 2 * sizes[source] for source in over_cap}


def assert_targets_met(usage: list, weights: dict, budget: float) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(sizes, weights, budget)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = sampled_words[row.source] / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 2 * row.size
        )


def run_mix_sources(spark, rows=ROWS, seed=0):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return mix_sources(
        docs,
        spark.createDataFrame(WEIGHTS, "source string, weight double"),
        1.1,
        2,
        BLOCK_SIZE,
        seed,
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix_sources(spark)


@pytest.fixture(scope="module")
def pieces(mixture):
    return sorted(
        mixture.pieces().collect(), key=lambda piece: (piece.slot, piece.offset)
    )


def test_caps_targets_and_redistributes_excess(mixture):
    assert_targets_met(
        mixture.usage().collect(), {"web": 1, "books": 3, "rare": 4, None: 1}, 1.1
    )


def test_slots_contain_fixed_size_single_source_blocks(pieces):
    pieces_by_slot = defaultdict(list)
    for piece in pieces:
        assert piece.offset == sum(
            previous.n_words for previous in pieces_by_slot[piece.slot]
        )
        pieces_by_slot[piece.slot].append(piece)
    assert list(pieces_by_slot) == list(range(len(pieces_by_slot)))
    last_slots = {piece.source: piece.slot for piece in pieces}
    for slot, slot_pieces in pieces_by_slot.items():
        assert len({piece.source for piece in slot_pieces}) == 1
        assert (
            sum(piece.n_words for piece in slot_pieces) == BLOCK_SIZE
            or slot in last_slots.values()
        )


def test_every_prefix_preserves_source_proportions(pieces):
    sources = list({piece.slot: piece.source for piece in pieces}.values())
    for source, n_blocks in Counter(sources).items():
        drift = (
            sources[:end].count(source) - end * n_blocks / len(sources)
            for end in range(len(sources))
        )
        assert max(map(abs, drift)) < 3


def test_pieces_reconstruct_document_text(mixture, pieces):
    reconstructed = defaultdict(str)
    word_counts = Counter()
    for piece in pieces:
        assert len(reconstructed[piece.doc_id, piece.epoch].split()) == piece.first_word
        reconstructed[piece.doc_id, piece.epoch] += piece.text
        word_counts[piece.doc_id] += len(piece.text.split())
    assert all(
        ROWS[doc_id][1].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert (
        sum(ROWS[doc_id][1] != text for (doc_id, _), text in reconstructed.items()) <= 4
    )
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )


def test_schedule_depends_on_seed_not_input_order(spark, mixture):
    assert_rows(run_mix_sources(spark, ROWS[::-1]).schedule(), mixture.schedule())
    assert set(run_mix_sources(spark, seed=1).schedule().collect()) != set(
        mixture.schedule().collect()
    )


def test_handles_more_sources_than_rows_per_slice(spark, configure):
    configure(ROWS_PER_SLICE_SETTING, 25)
    sources = sorted(f"{letter}{i}" for letter in "aZé𐐀" for i in range(25))
    rows = [
        (doc_id, prose(doc_id, 1 + doc_id % 17), source)
        for doc_id, source in enumerate([*sources, None])
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {source: (3.0, 1.0, 2.0)[doc_id % 3] for doc_id, _, source in rows}
    assert_rows(cycled_weights(docs, (3, 1, 2)), weights.items())
    assert_targets_met(standard_mixture(docs).usage().collect(), weights, 1.5)


def test_handles_edge_case_rows(spark):
    mixture = standard_mixture(edge_case_documents(spark))
    usage = mixture.usage().collect()
    expected = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(expected)
    assert_targets_met(usage, {"books": 3, "web": 1, None: 2}, 1.5)
    assert sum(
        len(row.text.encode().split()) for row in mixture.pieces().collect()
    ) == sum(row.taken for row in usage)


@pytest.mark.parametrize(("condition", "rows"), [("false", 0), ("text IS NULL", 2)])
def test_input_without_text_produces_empty_mix(spark, condition, rows):
    mixture = standard_mixture(edge_case_documents(spark).where(condition))
    assert [(row.target, row.taken) for row in mixture.usage().collect()] == [
        (0, 0)
    ] * rows
    assert mixture.pieces().collect() == []


def test_plan_has_no_python_udfs(mixture):
    assert not any(
        keyword in final_plan(mixture.pieces())
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 1024, 6765, 30_030, 10**12])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1
    assert abs(golden_ratio_stride(slots) - slots / GOLDEN_RATIO) <= 201
