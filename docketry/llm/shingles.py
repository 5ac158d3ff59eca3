"""Compute word shingle sets and their MinHash signatures."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from docketry.llm.arrays import distinct
from docketry.llm.workers import apply_text_udf

Counts = TypeVar("Counts", Column, np.ndarray)

# Odd hash multipliers with well-mixed bits, derived from the golden ratio.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Shingling:
    """Shingle ``width`` in words, and the Jaccard ``similarity`` threshold for near-duplicates.

    Words are delimited by ASCII whitespace, and only A to Z are lower-cased. A text shorter than
    ``width`` words yields one shingle, and a text without words yields none. Each shingle is stored
    as a 64-bit hash.
    """

    similarity: float = 0.8
    width: int = 5

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.width < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and width at least 1"
            )

    def reached(self, numerator: Counts, denominator: Counts) -> Counts:
        """Check whether ``numerator / denominator >= similarity``, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def shingles_of(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(1, len(words) - self.width + 1)
        shingles = hashes[:n_shingles]
        for shift in range(1, min(self.width, len(words))):
            shingles = shingles * _MIX_64 + hashes[shift : shift + n_shingles]
        return distinct(shingles.view(np.int64))

    def sets(self, docs: DataFrame) -> Column:
        """Return the full shingle set of each row's ``text``."""
        return apply_text_udf(
            docs, lambda texts: list(map(self.shingles_of, texts)), "array<bigint>"
        )

    def sketches(self, docs: DataFrame, n_hashes: int) -> Column:
        """Return each shingle set's size, digest and MinHash signature (one byte per hash)."""
        multipliers = np.random.default_rng(0).integers(
            1 << 32, size=(n_hashes, 1), dtype=np.uint32
        )
        multipliers |= 1

        def compute_sketch(text: bytes) -> tuple[int, str, bytes]:
            shingles = self.shingles_of(text)
            return (
                len(shingles),
                xxh3_128_hexdigest(shingles),
                _minhash_signature(shingles, multipliers),
            )

        schema = "struct<n_shingles bigint, digest string, signature binary>"
        return apply_text_udf(
            docs, lambda texts: list(map(compute_sketch, texts)), schema
        )


def count_shared_shingles(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` shingle sets."""
    sides = (left, right)
    values = [side.flatten().to_numpy() for side in sides]
    row_ids = [
        np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        for side in sides
    ]
    common = np.intersect1d(*map(distinct, values), assume_unique=True)

    def build_incidence(side: int, shingles: np.ndarray) -> np.ndarray:
        in_range = np.flatnonzero(
            (values[side] >= shingles[0]) & (values[side] <= shingles[-1])
        )
        columns = np.searchsorted(shingles, values[side][in_range])
        found = shingles[columns] == values[side][in_range]
        matrix = np.zeros((len(sides[side]), len(shingles)), np.float32)
        matrix[row_ids[side][in_range[found]], columns[found]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
        shingles = common[start : start + _SHINGLE_BATCH_SIZE]
        counts += (
            build_incidence(0, shingles) @ build_incidence(1, shingles).T
        ).astype(np.int64)
    return counts


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature. Each odd multiplier permutes the odd 32-bit keys."""
    keys = (shingles >> 32).astype(np.uint32) | 1
    minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(minima, permuted.min(axis=1), out=minima)
    return (minima * _MIX_32 >> 24).astype(np.uint8).tobytes()
