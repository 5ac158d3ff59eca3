"""LSH by collision counting on sorted one-dimensional projections, calibrated to a target recall.

On a Gaussian projection, the difference between two unit vectors at distance d is normal with
standard deviation d. They *collide* if one lies in a window centred on the other (Huang et al.,
"Query-aware locality-sensitive hashing", VLDB 2015). Over independent projections the collision
count is binomial, which gives the threshold that a true pair reaches with a chosen probability.

Each window contains a fixed fraction of all vectors, so counting over a whole table would be
quadratic. Collisions are therefore counted within *cells*: buckets of vectors that have the same
signs on a few additional projections. Several independent *layouts* (hash tables) make it likely
that a true pair shares a cell. The false-negative budget is split evenly between the bucketing and
the collision threshold.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from statistics import NormalDist
from typing import Self

import numpy as np

# Probability that a pair exactly at the similarity threshold collides on one projection.
_COLLISION_PROBABILITY = 0.95

_MIN_SPLITS = 3


@dataclass(frozen=True)
class ProjectionIndex:
    count: int
    half_window: float
    min_collisions: int
    cuts: int
    layouts: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, recall: float, count: int, cells: float
    ) -> Self:
        """Build an index that finds a pair at ``min_cosine`` with probability >= ``recall``."""
        miss_budget = (1 - recall) / 2
        distance = math.sqrt(2 - 2 * min_cosine)
        half_window = distance * NormalDist().inv_cdf((1 + _COLLISION_PROBABILITY) / 2)
        collision_cdf = accumulate(
            math.comb(count, k)
            * _COLLISION_PROBABILITY**k
            * (1 - _COLLISION_PROBABILITY) ** (count - k)
            for k in range(count)
        )
        min_collisions = sum(
            probability <= miss_budget for probability in collision_cdf
        )

        n_splits = max(_MIN_SPLITS, math.ceil(math.log2(max(1, cells))))
        same_cell_probability = (1 - math.acos(min_cosine) / math.pi) ** n_splits
        n_layouts = math.ceil(
            math.log(miss_budget) / math.log1p(-same_cell_probability)
        )
        return cls(count, half_window, min_collisions, n_splits, n_layouts)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector in each layout."""
        signs = (
            vectors
            @ _random_directions(vectors.shape[1], self.layouts * self.cuts, seed=1)
            > 0
        )
        return signs.reshape(len(vectors), self.layouts, self.cuts) @ (
            1 << np.arange(self.cuts)
        )

    def collide_enough(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, unit vector) pairs that reach ``min_collisions``."""
        directions = _random_directions(vectors.shape[1], self.count, seed=2).T
        rank_type = np.min_scalar_type(len(vectors))
        ranks = np.empty(len(vectors), rank_type)
        collisions = np.zeros(
            (len(queries), len(vectors)), np.min_scalar_type(self.count)
        )
        for centres, values in zip(
            directions @ queries.T, directions @ vectors.T, strict=True
        ):
            order = np.argsort(values)
            ranks[order] = np.arange(len(vectors))
            bounds = [centres - self.half_window, centres + self.half_window]
            start, end = np.searchsorted(values[order], bounds).astype(rank_type)[
                :, :, None
            ]
            # Ranks are unsigned, so those below the window wrap around and fail the width check.
            collisions += (ranks - start < end - start).view(np.uint8)
        return collisions >= self.min_collisions


@lru_cache(maxsize=8)
def _random_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
