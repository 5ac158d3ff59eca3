"""Estimate password strength in bits, based on Wheeler, "zxcvbn" (USENIX Security 2016).

The attacker is modelled as building guesses from dictionary words, dates, repeats, keyboard walks
and brute-force spans. Each segment has a cost, and a value's cost is that of its minimum-cost
segmentation. Only brute-force spans, repeats and walks have unbounded length, and those are
extended one character at a time, so the dynamic programming algorithm runs in linear time.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import inf, log2

import ahocorasick

# (start, end, guess cost in bits)
Segment = tuple[int, int, float]

# Per-segment overhead for choosing one of the five segment types.
_SEGMENT_BITS = log2(5)

_MAX_REPEAT_PERIOD = 12
_MIN_WALK_LENGTH = 3

_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_ALPHABET_BITS = {
    char: log2(len(alphabet)) for alphabet in _ALPHABETS for char in alphabet
}
_OTHER_BITS = 7.0

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maps leetspeak characters back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

# US keyboard rows as (unshifted, shifted) pairs.
_KEY_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEYBOARD_LAYOUT = {
    key: (row, column)
    for row, layers in enumerate(_KEY_ROWS)
    for keys in layers
    for column, key in enumerate(keys)
}
# Treat the alphabet as a single-row keyboard to match sequences such as "abc".
_ALPHABET_LAYOUT = {
    key: (0, index % 26) for index, key in enumerate(string.ascii_letters)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_OF_YEAR = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
_DATE_PATTERN_BITS = {
    re.compile(f"(?=({pattern}))"): log2(num_guesses)
    for pattern, num_guesses in (
        (_YEAR, 200),
        (f"{_YEAR}[-/._]?{_DAY_OF_YEAR}", 200 * 366 * 4),
        (f"{_DAY_OF_YEAR}[-/._]?{_YEAR}", 200 * 366 * 4),
        (f"{_DAY_OF_YEAR}[-/._]?[0-9]{{2}}", 100 * 366 * 4),
    )
}


class GuessCostEstimator:
    """Estimates guess cost for an attacker who tries the lowercase ``words`` in the given order."""

    def __init__(self, words: Iterable[str]):
        self._words = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys(words), start=1):
            self._words.add_word(word, (len(word), log2(rank)))
        self._words.make_automaton()

    def bits(self, value: str) -> float:
        segments_by_end = defaultdict(list)
        walks = chain(
            _match_keyboard_walks(value, _KEYBOARD_LAYOUT),
            _match_keyboard_walks(value, _ALPHABET_LAYOUT),
        )
        for start, end, bits in chain(
            self._known(value), _match_dates(value), _match_repeats(value), walks
        ):
            segments_by_end[end].append((start, bits))

        # Track the minimum cost of each prefix, and the minimum that ends in a brute-force span.
        min_costs, brute_force_cost = [0.0], inf
        for end, char in enumerate(value, start=1):
            brute_force_cost = min(brute_force_cost, min_costs[-1] + _SEGMENT_BITS)
            brute_force_cost += _ALPHABET_BITS.get(char, _OTHER_BITS)
            match_costs = (
                min_costs[start] + _SEGMENT_BITS + bits
                for start, bits in segments_by_end[end]
            )
            min_costs.append(min([brute_force_cost, *match_costs]))
        return min_costs[-1]

    def _known(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches.

        Each costs log2 of its rank, plus a bit per leet substitution and per minority-case letter.
        """
        lower = value.translate(_LOWER_CASE)
        for variant in (
            {lower, lower.translate(_LEET_SUBSTITUTIONS)} if len(self._words) else ()
        ):
            for last_idx, (length, rank_bits) in self._words.iter(variant):
                span = slice(last_idx + 1 - length, last_idx + 1)
                num_upper = sum(map(str.isupper, value[span]))
                num_substitutions = sum(map(str.__ne__, lower[span], variant[span]))
                case_bits = min(num_upper, length - num_upper + 1)
                yield span.start, span.stop, rank_bits + num_substitutions + case_bits


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERN_BITS.items():
        for match in pattern.finditer(value):
            yield *match.span(1), bits


def _match_repeats(value: str) -> Iterator[Segment]:
    """Yield runs that repeat the preceding characters, scored by period and length."""
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        start = period
        for is_repeat, run in groupby(map(str.__eq__, value[period:], value)):
            length = sum(1 for _ in run)
            if is_repeat and length >= period:
                yield start, start + length, log2(period * length)
            start += length


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length and number of turns."""
    start, turns, prev_step = 0, 0, None
    for pos, (prev_key, key) in enumerate(pairwise(map(layout.get, value)), start=1):
        step = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        if step not in _ADJACENT_KEY_OFFSETS:
            start, turns = pos, 0
        elif step != prev_step:
            turns += 1
        prev_step = step
        if (length := pos + 1 - start) >= _MIN_WALK_LENGTH:
            yield start, pos + 1, log2(len(layout) * length) + turns * log2(
                len(_ADJACENT_KEY_OFFSETS)
            )
