"""Validate exact substring deduplication against a brute-force search."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beanmart.llm.repeats import MAX_BUCKET_BYTES, remove_repeats
from beanmart.llm.suffixes import (
    SUFFIXES_PER_CHUNK,
    split_suffix_blocks,
    longest_previous_factors,
    sort_suffixes,
)
from tests.llm.corpora import collect_sorted, numbered_documents, prose, table

small_alphabet_bytes = st.text("ab\x00ÿ", min_size=30, max_size=120).map(
    lambda text: text.encode("latin-1")
)


def brute_force_spans(
    texts: list[str], min_length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return the duplicate byte spans to remove from each text by checking every offset."""
    encoded = [text.encode() for text in texts]
    occurrences_by_substring = defaultdict(list)
    for doc_index, text in enumerate(encoded):
        for start in range(len(text) - min_length + 1):
            occurrences_by_substring[text[start : start + min_length]].append(
                (doc_index, start)
            )
    masks = [bytearray(len(text)) for text in encoded]
    for occurrences in occurrences_by_substring.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            masks[doc_index][start : start + min_length] = b"x" * min_length
    return [[match.span() for match in re.finditer(b"x+", mask)] for mask in masks]


def overlapping_texts() -> list[str]:
    """Generate texts with overlapping excerpts, duplicates, periodic runs, and a passage shared by a third of them."""
    rng, source = random.Random(1), prose(0, 500)
    texts = [
        "ha" * 300,
        "a" * (SUFFIXES_PER_CHUNK + 70),
        "é" * 25,
        source,
        prose(1, 1500) + source,
    ]
    for i in range(90):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(4))]
        parts = [source[start : start + rng.randrange(20, 120)] for start in starts]
        parts += [prose(100 + i, 12)] + [prose(2, 25)] * (i % 3 == 0)
        rng.shuffle(parts)
        texts.append("".join(parts))
    return texts + texts[10:20]


@pytest.mark.parametrize(
    ("length", "keep_first", "max_bucket_bytes"),
    [
        (40, True, MAX_BUCKET_BYTES),
        (40, False, MAX_BUCKET_BYTES),
        (41, True, 3000),
        (7, False, 100),
        (1, True, 500),
    ],
)
def test_removed_byte_spans_match_brute_force(
    spark, length, keep_first, max_bucket_bytes
):
    texts = overlapping_texts()
    docs = numbered_documents(spark, texts).repartition(3)
    rows = collect_sorted(
        remove_repeats(
            docs, length, keep_first=keep_first, max_bucket_bytes=max_bucket_bytes
        )
    )
    assert [list(map(tuple, row.removed_spans)) for row in rows] == brute_force_spans(
        texts, length, keep_first
    )
    for row in rows:
        removed_offsets = {
            i for start, end in row.removed_spans for i in range(start, end)
        }
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(row.text.encode()) if i not in removed_offsets
        )


def test_keeps_occurrence_with_lowest_id_and_drops_partial_characters(spark):
    # The two accented letters share their first UTF-8 byte, so the match ends mid-character.
    rows = [
        (None, "[0123456789]"),
        (7, "x0123456789èy"),
        (3, "0123456789é"),
        (9, "01234"),
        (10, "56789"),
    ]
    kept_texts = [
        row.kept_text for row in collect_sorted(remove_repeats(table(spark, rows), 10))
    ]
    assert kept_texts == ["0123456789é", "xy", "01234", "56789", "[]"]


def test_preserves_null_empty_and_whitespace_texts(spark):
    rows = collect_sorted(remove_repeats(numbered_documents(spark, [None, "", " \n"])))
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"", None),
        (b"", ""),
        (b" \n", " \n"),
    ]


@pytest.mark.parametrize(
    ("keep_first", "kept"), [(True, "one text twice"), (False, "")]
)
def test_identical_rows_are_duplicates_tied_for_first_occurrence(
    spark, keep_first, kept
):
    docs = table(spark, [(1, "one text twice")] * 2 + [(1, "quite another")])
    rows = remove_repeats(docs, 8, keep_first=keep_first).collect()
    assert sorted(row.kept_text for row in rows) == [kept, kept, "quite another"]


@settings(deadline=None, derandomize=True)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_longest_previous_factors(text, depth):
    positions = np.arange(len(text) - depth + 1)
    suffix_array, common_prefixes = sort_suffixes(
        np.frombuffer(text, np.uint8), positions, depth
    )
    assert suffix_array.tolist() == sorted(
        positions, key=lambda pos: text[pos : pos + depth]
    )
    for pos, factor in zip(
        suffix_array,
        longest_previous_factors(suffix_array, common_prefixes),
        strict=True,
    ):
        matches = (
            commonprefix([text[pos : pos + depth], text[prev_pos:]])
            for prev_pos in range(pos)
        )
        assert factor == max(map(len, matches), default=0)


@settings(deadline=None, derandomize=True)
@given(small_alphabet_bytes, st.integers(1, 20), st.integers(1, 20))
def test_equal_suffixes_share_bucket_with_repeated_anchor(text, depth, num_candidates):
    text *= 2
    blocks = np.concatenate(
        list(split_suffix_blocks(text, depth, min(num_candidates, depth))), axis=1
    )
    anchors_by_suffix = defaultdict(list)
    counts = defaultdict(int)
    for anchor, _, start, suffix_count, anchor_count in blocks.T:
        counts[anchor] += anchor_count
        for pos in range(start, start + suffix_count):
            anchors_by_suffix[text[pos : pos + depth]].append(anchor)
    assert sum(map(len, anchors_by_suffix.values())) == len(text) - depth + 1
    assert all(
        len(set(keys)) == 1 and counts[keys[0]] >= min(len(keys), 2)
        for keys in anchors_by_suffix.values()
    )
