"""Per-task steps of repeated substring detection: split a text into suffix blocks, and sort a bucket of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from beanmart.llm.batches import mix64

# Texts are scanned in chunks of this many suffixes, to bound memory usage and block size.
SUFFIXES_PER_CHUNK = 8192

BLOCK_COLUMNS = ["anchor", "digest", "start", "suffixes", "anchor_count"]


def split_suffix_blocks(
    text: bytes, prefix_length: int, num_ngrams: int
) -> Iterator[np.ndarray]:
    """Group suffixes of at least ``prefix_length`` bytes into blocks, as matrices with one row per ``BLOCK_COLUMNS``.

    The first ``prefix_length`` bytes of a suffix contain ``num_ngrams`` overlapping n-grams. Its anchor is their
    minimum hash (a minimiser), so suffixes with the same prefix have the same anchor. A block is a run of consecutive
    suffixes with the same anchor, or a single suffix if ``num_ngrams`` is 1. ``digest`` is a hash of the block's bytes.
    ``anchor_count`` exceeds 1 when the anchor repeats so that two suffixes within the block could share a prefix.
    """
    for offset in range(0, len(text) - prefix_length + 1, SUFFIXES_PER_CHUNK):
        chunk = text[offset : offset + SUFFIXES_PER_CHUNK + prefix_length - 1]
        hashes = _rolling_hashes(chunk, prefix_length - num_ngrams + 1)
        anchors = _reduce_sliding_windows(hashes, 1, num_ngrams, np.minimum)
        continues_block = (anchors[1:] == anchors[:-1]) & (num_ngrams > 1)
        bounds = np.concatenate(
            [[0], np.flatnonzero(~continues_block) + 1, [len(anchors)]]
        )
        starts, ends = bounds[:-1], bounds[1:]
        repeat_positions = np.flatnonzero(
            continues_block & (hashes[: len(continues_block)] == anchors[:-1])
        )
        repeat_counts = np.searchsorted(repeat_positions, ends) - np.searchsorted(
            repeat_positions, starts
        )
        byte_ranges = zip(
            starts.tolist(), (ends + prefix_length - 1).tolist(), strict=True
        )
        digests = np.array(
            [xxhash.xxh3_64_intdigest(chunk[start:end]) for start, end in byte_ranges],
            np.uint64,
        )
        yield np.array(
            [
                anchors[starts].view(np.int64),
                digests.view(np.int64),
                starts + offset,
                ends - starts,
                repeat_counts + 1,
            ]
        )


def _rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes."""
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(
        (len(text) - word_size + 1,), f"<u{word_size}", text, strides=(1,)
    ).astype(np.uint64)
    return mix64(
        _reduce_sliding_windows(
            words, word_size, width, lambda left, right: mix64(left) + right
        )
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine windows of ``width`` positions into windows of ``target_width``, doubling the width at each step."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def sort_suffixes(
    text: np.ndarray, positions: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the given ascending positions.

    Suffixes are compared by their first ``prefix_length`` bytes, with ties broken by position. Each LCP value is
    relative to the previous entry.
    """
    windows = sliding_window_view(text, prefix_length)
    suffix_array = positions[
        np.argsort(windows[positions].view(f"V{prefix_length}").ravel(), kind="stable")
    ]
    sorted_prefixes = windows[suffix_array]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_diff = mismatches.argmax(axis=1)
    return suffix_array, np.concatenate(
        [
            [0],
            np.where(
                mismatches[np.arange(len(first_diff)), first_diff],
                first_diff,
                prefix_length,
            ),
        ]
    )


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each suffix array entry, the length of its longest prefix that also starts at an earlier position.

    The best earlier match is the nearest entry with a smaller position on either side (Crochemore and
    Ilie, "Computing longest previous factor in linear time and applications", 2008).
    """
    next_lcp = np.append(lcp[1:], 0)
    previous_smaller_lcp = _match_nearest_smaller(suffix_array, lcp)
    next_smaller_lcp = _match_nearest_smaller(suffix_array[::-1], next_lcp[::-1])[::-1]
    return np.maximum(previous_smaller_lcp, next_smaller_lcp)


def _match_nearest_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
