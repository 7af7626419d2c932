"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register hashes every element of a set to an exponentially distributed value and keeps the minimum, quantised
to a power of ``BASE``. The probability that a register is equal for two sets approximates their Jaccard similarity,
and the sketch of a union is the register-wise maximum of the sketches.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np

from beanmart.llm.batches import mix64

# Parameters from the paper for 16-bit registers.
BASE = 1.001
RATE = 20
REGISTER_TYPE = np.dtype("<u2")

_ELEMENT_BATCH_SIZE = 1024
_SEARCH_STEPS = 40


class SetSketcher:
    """Builds sketches with ``size`` registers from sets of 64-bit hashes."""

    def __init__(self, size: int):
        self.size = size
        self._multipliers = mix64(
            mix64(np.arange(1, size + 1, dtype=np.uint64))
        ).astype(np.uint32)[:, None]

    def sketch(self, elements: np.ndarray) -> np.ndarray:
        """Return a set's registers, all 0 for an empty set. Large sets are sketched in batches and merged."""
        batches = (
            elements[start : start + _ELEMENT_BATCH_SIZE]
            for start in range(0, len(elements), _ELEMENT_BATCH_SIZE)
        )
        return reduce(
            merge, map(self._sketch_part, batches), np.zeros(self.size, REGISTER_TYPE)
        )

    def _sketch_part(self, elements: np.ndarray) -> np.ndarray:
        hashes = self._multipliers * elements.astype(np.uint32)
        hashes += (elements >> np.uint64(32)).astype(np.uint32)
        minima = -np.log1p(-(hashes.min(axis=1) + 0.5) / 2**32) / RATE
        levels = np.floor(1 - np.log(minima) / math.log(BASE))
        return np.maximum(levels, 0).astype(REGISTER_TYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Joint likelihood of the sketches of pairs of non-empty sets, as a function of Jaccard similarity.

    The arguments have one row per pair. Unlike the fraction of equal registers, the likelihood also accounts for
    which side is greater in the unequal registers, and for the set cardinalities.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._counts = [
            (first > second).sum(axis=1),
            (first < second).sum(axis=1),
            (first == second).sum(axis=1),
        ]
        self._share = first_sizes / (first_sizes + second_sizes)
        self._highest = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater = _greater_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_smaller = _greater_register_probability(
            1 - self._share - self._share * similarity
        )
        probabilities = np.maximum(
            [p_greater, p_smaller, 1 - p_greater - p_smaller], np.finfo(float).tiny
        )
        return (self._counts * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, using ternary search since the log-likelihood is concave."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
