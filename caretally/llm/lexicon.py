"""Fuzzy matching of words against a lexicon.

A Levenshtein automaton is intersected with a trie of the terms. Each state of the product automaton
is the set of trie nodes reachable from the input so far, with the minimum edit distance to each.
States and transitions are built lazily and cached. Once cached, matching costs one table lookup per
character regardless of lexicon size, and most words are rejected within a few characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# The state cache is reset when it exceeds this size, to bound memory use.
_MAX_CACHED_STATES = 100_000


class Match(NamedTuple):
    """A matched term and its Levenshtein distance from the input word."""

    edits: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms require an exact match, since too many common words are one edit away.
    """
    return (len(term) >= 4) + (len(term) >= 9)


class _TrieNode:
    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        # Maximum edit distance allowed by any term in this node's subtree.
        self.allowance = 0


class _AutomatonState:
    def __init__(self, distances: dict[_TrieNode, int]) -> None:
        self.reached = distances
        self.after: dict[str, _AutomatonState] = {}
        candidates = (
            Match(edits, node.term) for node, edits in distances.items() if node.term
        )
        matches = (
            match
            for match in candidates
            if match.edits <= max_edit_distance(match.term)
        )
        self.match = min(matches, default=None)


class FuzzyLexicon:
    """A set of terms that supports fuzzy lookup by edit distance."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._terms = sorted(terms)
        self._root = _TrieNode()
        for term in self._terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.allowance = max(node.allowance, max_edit_distance(term))
        self._forget_states()

    def __reduce__(self) -> tuple:
        return FuzzyLexicon, (self._terms,)

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, or None. Ties break lexicographically."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.after.get(char) or self._step(state, char)
            if not state.reached:
                break
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.reached.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        state.after[char] = self._state(frontier)
        return state.after[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the epsilon closure (omitted characters) of ``frontier``."""
        distances: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.allowance + 1):
                distances[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(distances.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(distances)
        return self._states[key]
