"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie. In its product with a Levenshtein automaton, each state is the set of trie nodes reachable
from the input so far, each paired with its minimum edit distance (Schulz and Mihov, "Fast string correction with
Levenshtein automata", 2002). The product is determinised lazily, so matching costs one table lookup per character
regardless of lexicon size, and most words reach the dead state within a few characters.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beanmart.llm.batches import get_bytes_and_offsets

NO_TERM = -1

# A term ending in this wildcard matches every word that starts with the preceding prefix.
SUFFIX_WILDCARD = "*"

# To bound memory, the state cache is reset before the next batch once it exceeds this size.
MAX_STATES = 100_000

_DEAD, _START, _UNEXPLORED = 0, 1, -1
_PAIR_FORMAT = "<IB"


def max_edit_distance(term: str) -> int:
    """Return the number of insertions, deletions, substitutions or adjacent transpositions allowed for a term.

    This is 0 for wildcard terms and terms of up to three characters, 2 for nine or more characters, and otherwise 1.
    """
    return (
        0
        if len(term) < 4 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 9 else 2
    )


class LexiconAutomaton:
    """Matches each word in a batch to the closest of ``terms``, within that term's ``max_edit_distance``."""

    def __init__(self, terms: Sequence[str]):
        # Encode the characters used in the terms as symbols starting at 1. All other characters map to 0.
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._symbol_of = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._term_edits = [max_edit_distance(term) for term in terms]

        # Per trie node: its children by symbol, and the maximum edit distance of any term passing through it.
        self._children: list[dict[int, int]] = [{}]
        self._budgets = [max(self._term_edits, default=0)]
        self._term_at: dict[int, int] = {}
        # Maps the last node of a prefix to a wildcard node that accepts any suffix, and that node to itself.
        self._endings: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            self._term_at.setdefault(self._insert(term), term_index)

        # Transpositions use an intermediate node outside the trie, which allows no other edit between the two characters.
        self._trie_size = len(self._children)
        self._swaps: dict[tuple[int, int], int] = {}
        for node in range(self._trie_size):
            self._add_swaps(node)

        self._start_afresh()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or ``NO_TERM``) and edit distance. Ties go to the first term."""
        if len(self._states) > MAX_STATES:
            self._start_afresh()
        lengths = pc.utf8_length(words).to_numpy()
        symbols = self._symbols(get_bytes_and_offsets(words)[0].tobytes().decode())
        starts = np.cumsum(lengths) - lengths
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        position = 0
        while len(
            active := active[(lengths[active] > position) & (states[active] != _DEAD)]
        ):
            states[active] = self._advance(
                states[active], symbols[starts[active] + position]
            )
            position += 1
        return self._accepted[states, 1], self._accepted[states, 0]

    def _start_afresh(self) -> None:
        """Reset the state cache: each state's packed (node, edits) pairs, transitions and accepted (edits, term)."""
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._transitions = np.full(
            (64, self._symbol_of.max() + 1), _UNEXPLORED, np.int32
        )
        self._accepted = np.zeros((64, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _symbols(self, text: str) -> np.ndarray:
        return self._symbol_of.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )

    def _new_node(self) -> int:
        self._children.append({})
        self._budgets.append(0)
        return len(self._children) - 1

    def _insert(self, term: str) -> int:
        node = 0
        for symbol in self._symbols(term.removesuffix(SUFFIX_WILDCARD)).tolist():
            if symbol not in self._children[node]:
                self._children[node][symbol] = self._new_node()
            node = self._children[node][symbol]
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        if not term.endswith(SUFFIX_WILDCARD):
            return node
        if node not in self._endings:
            wildcard_node = self._new_node()
            self._endings |= {node: wildcard_node, wildcard_node: wildcard_node}
        return self._endings[node]

    def _add_swaps(self, node: int) -> None:
        for first, child in self._children[node].items():
            for second, target in self._children[child].items():
                if (node, second) not in self._swaps:
                    self._swaps[node, second] = self._new_node()
                swap_node = self._swaps[node, second]
                self._children[swap_node][first] = target
                self._budgets[swap_node] = max(
                    self._budgets[swap_node], self._budgets[target]
                )

    def _can_edit(self, node: int, edits: int) -> bool:
        return node < self._trie_size and edits < self._budgets[node]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        num_symbols = self._transitions.shape[1]
        flat_indices = states * num_symbols + symbols
        for flat_index in np.unique(
            flat_indices[self._transitions.take(flat_indices) == _UNEXPLORED]
        ).tolist():
            state, symbol = divmod(flat_index, num_symbols)
            target = self._state_of(self._moves(state, symbol))
            self._transitions[state, symbol] = target
        return self._transitions.take(flat_indices)

    def _moves(self, state: int, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs reached on ``symbol`` by a match, substitution, insertion or transposition."""
        successors = []
        for node, edits in struct.iter_unpack(_PAIR_FORMAT, self._states[state]):
            children = self._children[node]
            if symbol in children:
                successors.append((children[symbol], edits))
            if self._endings.get(node) == node:
                successors.append((node, edits))
            if (node, symbol) in self._swaps:
                successors.append((self._swaps[node, symbol], edits + 1))
            if self._can_edit(node, edits):
                successors += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return successors

    def _state_of(self, pairs: list[tuple[int, int]]) -> int:
        """Return the state ID for the epsilon closure of ``pairs`` (deletions and wildcards), adding it if new."""
        min_edits: dict[int, int] = {}
        while pairs:
            node, edits = pairs.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if node in self._endings:
                    pairs.append((self._endings[node], edits))
                if self._can_edit(node, edits):
                    pairs += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        packed_state = b"".join(
            struct.pack(_PAIR_FORMAT, *pair) for pair in sorted(min_edits.items())
        )
        if packed_state not in self._numbers:
            self._add_state(packed_state)
        return self._numbers[packed_state]

    def _add_state(self, packed_state: bytes) -> None:
        state_id = self._numbers[packed_state] = len(self._states)
        self._states.append(packed_state)
        if state_id == len(self._transitions):
            self._transitions = np.concatenate(
                [self._transitions, np.full_like(self._transitions, _UNEXPLORED)]
            )
            self._accepted = np.concatenate([self._accepted, self._accepted])
        pairs = struct.iter_unpack(_PAIR_FORMAT, packed_state)
        candidates = [
            (edits, self._term_at[node])
            for node, edits in pairs
            if node in self._term_at
        ]
        matches = [
            (edits, term_index)
            for edits, term_index in candidates
            if edits <= self._term_edits[term_index]
        ]
        self._accepted[state_id] = min(matches, default=(0, NO_TERM))
