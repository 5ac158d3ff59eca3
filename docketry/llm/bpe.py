"""Linear-time byte-pair encoding (BPE) of words, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's text alone would encode to the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder tries the longest token at each position and
accepts it if it is compatible with the previous token. Otherwise it tries shorter tokens or
backtracks. Only one compatible sequence reaches any position, so dead ends are never revisited.

Longest matches come from an Aho-Corasick automaton that scans each word right to left. The search
is vectorized with NumPy across the words in a batch.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_NONE = -1

# Longer words are encoded individually so that they don't prolong the whole batch's loop.
_MAX_VECTORIZED_LENGTH = 200


class _MergeRule(NamedTuple):
    """The BPE merge that produces a token."""

    rank: int
    left: int
    right: int


_NO_MERGE = _MergeRule(_NONE, _NONE, _NONE)


class BacktrackingEncoder:
    """BPE encoder for words represented as integer symbols.

    ``base_vocab`` maps each symbol to its token. ``merges`` contains ``(left, right, merged)``
    token triples in rank order.
    """

    def __init__(
        self, base_vocab: Mapping[int, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_to_text = {token: chr(symbol) for symbol, token in base_vocab.items()}
        self._alphabet = np.array(list(base_vocab))
        self._origins = dict.fromkeys(token_to_text, _NO_MERGE)
        self._ranks: dict[tuple[int, int], int] = {}
        defined_tokens = set(token_to_text)
        for rank, (left, right, token) in enumerate(merges):
            if not {left, right} <= defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(token)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart(left, right)
            ):
                token_to_text[token] = token_to_text[left] + token_to_text[right]
                self._origins[token] = _MergeRule(rank, left, right)
                self._ranks[left, right] = rank

        # The per-token arrays have an extra trailing entry, which _NONE (-1) indexes.
        text_to_token = {"": _NONE} | {
            text: token for token, text in token_to_text.items()
        }
        texts = [
            token_to_text.get(token, "") for token in range(max(token_to_text) + 2)
        ]
        self._lengths = np.array([len(text) for text in texts])
        self._shorter = np.array(
            [_longest_prefix(text[:-1], text_to_token) for text in texts]
        )
        self._compatible = _PairCache(self._stay_apart)

        # An automaton state is the longest prefix of the scanned text that is a token suffix.
        suffixes = sorted(
            {text[i:] for text in text_to_token for i in range(len(text) + 1)}
        )
        states = {text: state for state, text in enumerate(suffixes)}
        self._longest = np.array(
            [_longest_prefix(text, text_to_token) for text in suffixes]
        )
        self._next_state = _PairCache(
            lambda state, symbol: _longest_prefix(chr(symbol) + suffixes[state], states)
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words ``symbols[offsets[i]:offsets[i + 1]]`` into tokens and their offsets."""
        if not np.isin(symbols, self._alphabet).all():
            raise ValueError("a word has a symbol that the vocabulary lacks")
        starts = offsets[:-1]
        stops = offsets[1:]
        word_lengths = np.diff(offsets)
        is_long = word_lengths > _MAX_VECTORIZED_LENGTH
        is_batched = ~is_long & (word_lengths > 0)
        ending_at = self._walk_together(symbols, starts[is_batched], stops[is_batched])
        for start, stop in zip(starts[is_long], stops[is_long], strict=True):
            ending_at[start:stop] = self._walk_alone(symbols[start:stop].tolist())
        ends = np.flatnonzero(ending_at != _NONE)
        return ending_at[ends], np.searchsorted(ends, offsets)

    def _walk_together(
        self, symbols: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Encode a batch of words, returning the token that ends at each position, or ``_NONE``."""
        longest = np.full(len(symbols) + 1, _NONE)
        word_start = start
        pos = stop - 1
        state = np.zeros(len(stop), np.int64)
        while len(pos):
            state = self._next_state.many(state, symbols[pos])
            longest[pos] = self._longest[state]
            active = np.flatnonzero(pos > word_start)
            word_start = word_start[active]
            pos = pos[active] - 1
            state = state[active]

        ending_at = np.full(len(symbols), _NONE)
        dead_end = np.zeros(len(symbols), bool)
        pos, token = start, longest[start]
        while len(pos):
            prev = np.where(pos > start, ending_at[pos - 1], _NONE)
            end = pos + self._lengths[token]
            backtrack = token == _NONE
            accepted = (
                ~backtrack
                & ~dead_end[end - 1]
                & (self._compatible.many(prev, token) > 0)
            )
            ending_at[end[accepted] - 1] = token[accepted]
            ending_at[pos[backtrack] - 1], dead_end[pos[backtrack] - 1] = _NONE, True
            token = np.where(
                accepted, longest[end], self._shorter[np.where(backtrack, prev, token)]
            )
            pos = np.where(accepted, end, pos - backtrack * self._lengths[prev])
            active = np.flatnonzero(pos < stop)
            start = start[active]
            stop = stop[active]
            pos = pos[active]
            token = token[active]
        return ending_at

    def _walk_alone(self, word: list[int]) -> list[int]:
        """Encode a single word. This is the scalar equivalent of ``_walk_together``."""
        longest, state = [_NONE] * (len(word) + 1), 0
        for pos in reversed(range(len(word))):
            state = self._next_state.one(state, word[pos])
            longest[pos] = self._longest.item(state)

        # The extra last entry (index -1) is a sentinel for the first token's predecessor.
        ending_at = [_NONE] * (len(word) + 1)
        dead_ends = set()
        pos, token = 0, longest[0]
        while pos < len(word):
            prev = ending_at[pos - 1]
            end = pos + self._lengths.item(token)
            if token == _NONE:
                dead_ends.add(pos)
                ending_at[pos - 1] = _NONE
                pos = pos - self._lengths.item(prev)
                token = self._shorter.item(prev)
            elif end not in dead_ends and self._compatible.one(prev, token):
                ending_at[end - 1] = token
                pos, token = end, longest[end]
            else:
                token = self._shorter.item(token)
        return ending_at[:-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes both tokens' merges, latest first, and checks for an earlier merge across the token
        boundary. Among merges of equal rank, the leftmost applies first.
        """
        rank_limit = math.inf
        while _NONE not in (left, right):
            if self._ranks.get((left, right), math.inf) < rank_limit:
                return False
            left_merge = self._origins[left]
            right_merge = self._origins[right]
            if left_merge.rank > right_merge.rank:
                rank_limit = left_merge.rank
                left = left_merge.right
            else:
                rank_limit = right_merge.rank + 1
                right = right_merge.left
        return True


class _PairCache:
    """A fixed-size cache that memoizes a function of two small integers."""

    _SLOT_BITS = 20
    _MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self.one = lru_cache(1 << 16)(compute)
        self._keys = np.zeros(1 << self._SLOT_BITS, np.int64)
        self._values = np.zeros(1 << self._SLOT_BITS, np.int32)

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Either input may be -1. The offset keeps keys nonzero, since 0 marks an empty slot.
        keys = ((left.astype(np.int64) + 2) << 32) + right
        slots = (keys.view(np.uint64) * self._MIX >> (64 - self._SLOT_BITS)).view(
            np.int64
        )
        values = self._values[slots]
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            _, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new = misses[first_idx]
            computed = np.array(
                [*map(self._compute, left[new].tolist(), right[new].tolist())]
            )
            self._keys[slots[new]], self._values[slots[new]] = keys[new], computed
            values[misses] = computed[inverse]
        return values


def _longest_prefix(text: str, lookup: Mapping[str, int]) -> int:
    """Return the id of the longest prefix of ``text`` in ``lookup``, which must contain ``""``."""
    while text not in lookup:
        text = text[:-1]
    return lookup[text]
