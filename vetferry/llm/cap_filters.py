"""Spherical locality-sensitive filters (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height, i.e. it lies in the
spherical cap around that direction. The directions are the codewords of a random product code, each combining one
codeword from each of three small codebooks. This lets millions of filters be searched without storing or scanning them.
"""

from __future__ import annotations

import math

import numpy as np

BLOCKS = 3
FILTERS_PER_CODE = 2

# Target mean number of unrelated vectors that a vector collides with per filter, assuming uniform directions.
RANDOM_COLLISION_RATE = 0.05

_CALIBRATION_PAIRS = 2000
_DECODED_CELLS = 2**17


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_area_fractions(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return cap heights in descending order and the fraction of the sphere's area above each."""
    heights = np.linspace(1, -1, 20_001)[1:-1]
    mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return heights, mass / mass[-1]


class CapFilters:
    """Filters for `rows` vectors, such that a pair at cosine similarity `threshold` collides with probability `recall`.

    More similar pairs are more likely to collide. Caps shrink as the row count grows, keeping the number of candidates
    per vector constant, but stay at least 1.5 times as wide as the search angle. A single code is calibrated on random
    pairs and then reused under as many random rotations as the target recall requires.
    """

    def __init__(
        self, dimension: int, rows: int, threshold: float, recall: float, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.dimension = BLOCKS * max(4, math.ceil(dimension / BLOCKS))
        heights, fractions = _cap_area_fractions(self.dimension)
        max_height = math.cos(min(1.5 * math.acos(threshold), math.pi / 2))
        self.height = min(
            float(np.interp(RANDOM_COLLISION_RATE / max(rows, 1), fractions, heights)),
            max_height,
        )
        self.words = math.ceil(
            (FILTERS_PER_CODE / np.interp(-self.height, -heights, fractions))
            ** (1 / BLOCKS)
        )
        codebooks = _l2_normalize(
            rng.normal(size=(BLOCKS, self.words, self.dimension // BLOCKS))
        ) / math.sqrt(BLOCKS)
        self.codebooks = codebooks.astype(np.float32)

        num_rotations = math.ceil(
            math.log(1 - recall) / math.log(1 - self._chance_to_meet(threshold, rng))
        )
        # Each rotation is an axis permutation with random sign flips, followed by one shared dense rotation.
        self._rotation = np.linalg.qr(
            rng.normal(size=(self.dimension, self.dimension))
        )[0].astype(np.float32)
        self._axes = [rng.permutation(self.dimension) for _ in range(num_rotations)]
        self._signs = rng.choice(
            np.array([-1, 1], np.float32), (num_rotations, self.dimension)
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter IDs, with one entry for every filter that each vector passes."""
        unit_vectors = unit_vectors.astype(np.float32)
        matches = []
        for rotation_idx, (axes, signs) in enumerate(zip(self._axes, self._signs)):
            rows, codewords = self.decode(
                (unit_vectors[:, axes] * signs) @ self._rotation
            )
            matches.append((rows, rotation_idx * self.words**BLOCKS + codewords))
        return tuple(map(np.concatenate, zip(*matches)))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode vectors, returning the row indices and codewords whose inner product is at least the cap height.

        A partial codeword is pruned unless the best codewords of the remaining blocks can bring it up to that height,
        so every retained prefix yields a match.
        """
        batch_size = max(1, _DECODED_CELLS // self.words)
        matches = []
        for start in range(0, len(unit_vectors), batch_size):
            blocks = (
                unit_vectors[start : start + batch_size]
                .reshape(-1, BLOCKS, self.dimension // BLOCKS)
                .swapaxes(0, 1)
            )
            products = blocks @ self.codebooks.swapaxes(1, 2)
            max_products = products.max(axis=2)
            slack = max_products.sum(axis=0) - self.height
            rows = np.flatnonzero(slack >= 0)
            slack = slack[rows]
            codewords = np.zeros(len(rows), np.int64)
            for block in range(BLOCKS):
                next_slack = (
                    products[block, rows] + (slack - max_products[block, rows])[:, None]
                )
                parent, suffix = np.divmod(np.flatnonzero(next_slack >= 0), self.words)
                rows = rows[parent]
                slack = next_slack[parent, suffix]
                codewords = codewords[parent] * self.words + suffix
            matches.append((start + rows, codewords))
        return tuple(map(np.concatenate, zip(*matches)))

    def _chance_to_meet(self, cosine: float, rng: np.random.Generator) -> float:
        """Conservatively estimate one code's collision probability for two vectors with this cosine similarity."""
        left, orthogonal = _l2_normalize(
            rng.normal(size=(2, _CALIBRATION_PAIRS, self.dimension))
        )
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_matches, right_matches = (
            set(zip(*self.decode(side.astype(np.float32)))) for side in (left, right)
        )
        collisions = len({row for row, _ in left_matches & right_matches})
        return max(collisions - math.sqrt(collisions), 1) / _CALIBRATION_PAIRS
