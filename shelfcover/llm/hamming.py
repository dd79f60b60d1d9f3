"""Learned binary codes and multi-index hashing for maximum inner product search.

See Gong and Lazebnik, "Iterative Quantization" (CVPR 2011), and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcover.llm.arrays import lengths_to_offsets

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors into binary codes, each a row of `substring_bits`-bit integers.

    Indexed vectors are centred and given an extra coordinate that places them on a sphere of the
    given `radius`. That coordinate is 0 for queries, so a larger inner product corresponds to a
    smaller angle and therefore a smaller Hamming distance.
    """

    centre: np.ndarray
    radius: float
    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def learn(
        cls, sample: np.ndarray, num_substrings: int, substring_bits: int, seed: int
    ) -> Quantizer:
        """Fit by iterative quantization: alternately binarize the sample and refit the rotation."""
        centre = sample.mean(axis=0)
        radius = float(np.linalg.norm(sample - centre, axis=1).max())
        points = _lift_to_sphere(sample - centre, radius)
        shape = (points.shape[1], num_substrings * substring_bits)
        rotation = _nearest_rotation(np.random.default_rng(seed).normal(size=shape))
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(points.T @ np.sign(points @ rotation))
        return cls(centre, radius, rotation, substring_bits)

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return binary codes for the vectors to be indexed."""
        return self._codes(
            _lift_to_sphere(vectors - self.centre, self.radius) @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return binary codes for query vectors."""
        return self._codes(vectors @ self.rotation[:-1])

    def _codes(self, rotated: np.ndarray) -> np.ndarray:
        bits = (rotated > 0).reshape(len(rotated), -1, self.substring_bits)
        return bits @ (1 << np.arange(self.substring_bits, dtype=np.uint16))


class MultiIndex:
    """Hamming search index with one hash table per code substring.

    With m substrings, a code within m * s + j bits of a query differs by at most s in one of the
    first j + 1 substrings, or by less than s in one of the others. Probing the buckets within those
    distances therefore finds every code within the radius.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._substrings = codes.shape[1]
        self._words = _to_uint64_words(codes).T.copy()
        masks = np.arange(2**substring_bits)
        self._flips = [
            masks[np.bitwise_count(masks) == n] for n in range(substring_bits + 1)
        ]

        # Store the hash tables contiguously, each as row indices sorted by bucket.
        self._first_buckets = np.arange(self._substrings) << substring_bits
        buckets = (codes + self._first_buckets).ravel()
        self._rows = buckets.argsort() // self._substrings
        self._sizes = np.bincount(buckets, minlength=self._substrings << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)

    def within(self, code: np.ndarray, radius: int, k: int | None = None) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance `radius`.

        If `k` is given and at least `k` codes match, return only the `k` nearest, including ties.
        """
        sentinel = len(self._flips) * self._substrings + radius + 1
        distances = np.full(self._words.shape[1], sentinel, np.int32)
        query_buckets = code + self._first_buckets
        query_words = _to_uint64_words(code[None])[0]
        for num_flips, flip_masks in enumerate(self._flips):
            num_tables = radius - num_flips * self._substrings + 1
            if num_tables <= 0:
                break
            is_candidate = self._probe(query_buckets[:num_tables, None] ^ flip_masks)
            new_candidates = np.flatnonzero(is_candidate & (distances == sentinel))
            differences = (
                self._words.take(new_candidates, axis=1) ^ query_words[:, None]
            )
            distances[new_candidates] = np.bitwise_count(differences).sum(
                axis=0, dtype=np.int32
            )
            if k is not None and k <= len(distances):
                radius = min(radius, np.partition(distances, k - 1)[k - 1])
        return np.flatnonzero(distances <= radius)

    def nearest(self, code: np.ndarray, k: int) -> np.ndarray:
        """Return row indices of the `k` nearest codes plus ties, or all rows if fewer exist."""
        return self.within(code, len(self._flips) * self._substrings, k)

    def _probe(self, buckets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets."""
        sizes = self._sizes[buckets.ravel()]
        starts = self._starts[buckets.ravel()]
        offsets = lengths_to_offsets(sizes)
        mask = np.zeros(self._words.shape[1], bool)
        mask[
            self._rows[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        ] = True
        return mask


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words to speed up Hamming distance computation."""
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)


def _lift_to_sphere(centred: np.ndarray, radius: float) -> np.ndarray:
    extra_coordinate = np.sqrt(
        np.maximum(radius**2 - np.square(centred).sum(axis=1), 0)
    )
    return np.column_stack([centred, extra_coordinate])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
