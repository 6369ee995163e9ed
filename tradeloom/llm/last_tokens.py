"""Linear-time byte-pair encoding (BPE) of words without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix of a word therefore has exactly one valid last token: the one that ends at that position and is compatible
with the last token of the preceding prefix. An Aho-Corasick automaton enumerates the tokens ending at each position,
a dynamic programming table stores the valid one, and backtracking from the end of the word yields the token ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np

# Minimum number of active words for vectorised processing to be worthwhile.
_MANY_WORDS = 32
_TABLE_SLOTS = 524_287


class WordEncoder:
    """BPE encoder for words represented as sequences of single-character token ids."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        self._base = max(vocabulary.values()) + 1
        self._pair_rank: dict[int, int] = {}
        self._rank = [-1] * self._base
        self._parts: dict[int, tuple[int, int]] = {}

        last_merge_rank = {
            vocabulary[left + right]: rank for rank, (left, right) in enumerate(merges)
        }
        token_symbols = {
            token: (token,)
            for token in vocabulary.values()
            if token not in last_merge_rank
        }
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if (
                max(last_merge_rank.get(left, -1), last_merge_rank.get(right, -1))
                > rank
            ):
                raise ValueError(f"Merge {rank} uses a token that a later merge makes.")
            # A merge that is always pre-empted by an earlier one is unreachable, so its token must not be matched.
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right)
            ):
                self._pair_rank[left * self._base + right] = self._rank[token] = rank
                self._parts[token] = left, right
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._length = np.array(
            [len(token_symbols.get(token, ())) for token in range(self._base)]
        )
        self._build_automaton(token_symbols)
        self._steps, self._compatibles = _PairCache(self._step), _PairCache(
            self.compatible
        )

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie with suffix links, storing each state's longest match and each token's next shorter match."""
        self._next: dict[int, int] = {}
        trie_edges, token_by_state = [], {}
        for token, symbols in token_symbols.items():
            state = 0
            for depth, symbol in enumerate(symbols):
                parent = state
                state = self._next.setdefault(
                    state * self._base + symbol, len(self._next) + 1
                )
                if state > len(trie_edges):
                    trie_edges.append((depth, state, parent, symbol))
            token_by_state[state] = token
        self._suffix = [0] * (len(trie_edges) + 1)
        self._longest, self._shorter = np.full(len(trie_edges) + 1, -1), np.full(
            self._base, -1
        )
        for depth, state, parent, symbol in sorted(trie_edges):
            self._suffix[state] = (
                self._step(self._suffix[parent], symbol) if depth else 0
            )
            self._longest[state] = self._longest[self._suffix[state]]
            if state in token_by_state:
                self._longest[state], self._shorter[token_by_state[state]] = (
                    token_by_state[state],
                    self._longest[state],
                )

    def _step(self, state: int, symbol: int) -> int:
        while (next_state := self._next.get(state * self._base + symbol)) is None:
            state = self._suffix[state]
        return next_state

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = math.inf
        while self._pair_rank.get(left * self._base + right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words that ``offsets`` delimit in ``symbols``, returning token ids and word offsets into them."""
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(symbols), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (is_active := positions >= starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            is_token_end[positions] = True
            positions = positions - self._length[last_tokens[positions]]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last token of every word prefix, one symbol at a time, vectorised across words."""
        last_tokens = np.zeros(len(symbols), np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        states, depth = np.zeros(len(starts), np.int32), 0
        while True:
            is_active = starts + depth < ends
            starts = starts[is_active]
            ends = ends[is_active]
            states = states[is_active]
            if len(starts) < _MANY_WORDS:
                break
            positions = starts + depth
            states = self._steps(states, symbols[positions])
            tokens = self._longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                has_previous = self._length[tokens] <= depth
                positions = positions[has_previous]
                tokens = tokens[has_previous]
                is_incompatible = (
                    self._compatibles(
                        last_tokens[positions - self._length[tokens]], tokens
                    )
                    == 0
                )
                positions = positions[is_incompatible]
                tokens = self._shorter[tokens[is_incompatible]]
            depth += 1
        for start, end, state in zip(starts.tolist(), ends.tolist(), states.tolist()):
            self._finish_word(symbols[start:end], last_tokens[start:end], depth, state)
        return last_tokens

    def _finish_word(
        self, symbols: np.ndarray, last_tokens: np.ndarray, depth: int, state: int
    ) -> None:
        """Fill ``last_tokens`` in place for a single word, starting at position ``depth``."""
        for position in range(depth, len(symbols)):
            state = self._step(state, symbols.item(position))
            token = self._longest.item(state)
            while (previous_end := position - self._length.item(token)) >= 0:
                if self.compatible(last_tokens.item(previous_end), token):
                    break
                token = self._shorter.item(token)
            last_tokens[position] = token


class _PairCache:
    """Applies a function of two integers element-wise, memoising results in a fixed-size, direct-mapped cache."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._keys = np.full(_TABLE_SLOTS, -1)
        self._values = np.zeros(_TABLE_SLOTS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = keys % _TABLE_SLOTS
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.fromiter(
                map(
                    self._function,
                    (new_keys >> 32).tolist(),
                    (new_keys & 0xFFFFFFFF).tolist(),
                ),
                np.int32,
            )
            values[misses] = results[inverse]
            slots, first_indices = np.unique(new_keys % _TABLE_SLOTS, return_index=True)
            self._keys[slots], self._values[slots] = (
                new_keys[first_indices],
                results[first_indices],
            )
        return values
