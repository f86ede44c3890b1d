"""The gap-weighted subsequence kernel of Lodhi et al. (2002) for short strings.

Similarity is based on shared four-character subsequences, which need not be contiguous. The weight of an occurrence
decays with each character it skips. The start and end of a string count as characters.

Feature vectors are not normalized to unit length. A word therefore keeps nearly all its similarity to another when
characters are inserted, but loses half when one is deleted, which distinguishes obfuscated spellings from merely
similar words. Only highly repetitive strings are damped, since they contain the same subsequences many times.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np

from panelmill.llm.kernels.arrays import chunk_by_size, to_code_points, concat_ranges

ORDER = 4
DECAY = 0.9
# Weight of an occurrence without gaps. Gives a seven-letter word a self-similarity of about 1.
UNIT = 1 / 8
# Damping applies when a string's characters occur in it more than this many times on average.
REPEATS = 2.5
END = "\n"

# Maximum base for encoding subsequences as integers. In larger alphabets, several characters share a digit.
_N_DIGITS = 64
_FEATURES_PER_BATCH = 1 << 16


@cache
def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat indices of each subsequence's first and last position pairs, and its weight."""
    first, second, third, last = (
        np.array(list(combinations(range(length), ORDER)), np.intp).reshape(-1, ORDER).T
    )
    return (
        first * length + second,
        third * length + last,
        (UNIT * DECAY ** (last - first + 1 - ORDER)).astype("f4"),
    )


class LandmarkKernel:
    """Evaluates the kernel between input strings and a fixed set of landmark strings."""

    def __init__(self, strings: Sequence[str]):
        self.strings = list(strings)
        alphabet = [
            ord(letter)
            for letter, _ in Counter(END + END.join(self.strings)).most_common()
        ]
        self._base = min(len(alphabet) + 1, _N_DIGITS)
        # Digit 0 is reserved for characters that do not occur in any landmark.
        self._digits = np.zeros(max(alphabet) + 2, np.intp)
        self._digits[alphabet] = np.arange(len(alphabet)) % (self._base - 1) + 1
        entries = [
            (
                features.T.ravel(),
                np.repeat(indices, len(weights)),
                np.outer(scales, weights).ravel(),
            )
            for indices, features, weights, scales in self._blocks(self.strings)
        ]
        features, landmark_ids, weights = map(np.concatenate, zip(*entries))
        keys, inverse = np.unique(
            features * len(self.strings) + landmark_ids, return_inverse=True
        )
        self._features, self._owners = np.divmod(keys, len(self.strings))
        self._weights = np.bincount(inverse, weights)

    def similarities(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        width = len(self.strings)
        matrix = np.zeros((len(strings), width), np.float32)
        indptr = np.zeros(self._base**ORDER + 1, np.int32)
        np.add.at(indptr, self._features + 1, np.int32(1))
        np.cumsum(indptr, out=indptr)
        for indices, features, weights, scales in self._blocks(strings):
            starts = indptr[features.T]
            counts = indptr[1:][features.T] - starts
            for chunk in chunk_by_size(counts.sum(axis=1), _FEATURES_PER_BATCH):
                n_rows = chunk.stop - chunk.start
                n_matches = counts[chunk].ravel()
                entries = concat_ranges(starts[chunk].ravel(), n_matches)
                cells = (
                    np.repeat(np.arange(n_rows) * width, counts[chunk].sum(axis=1))
                    + self._owners[entries]
                )
                products = (
                    np.repeat(np.outer(scales[chunk], weights).ravel(), n_matches)
                    * self._weights[entries]
                )
                matrix[indices[chunk]] = np.bincount(
                    cells, products, n_rows * width
                ).reshape(n_rows, width)
        return matrix

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem matrix that maps `similarities` to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.strings).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the vector with which `project` gives ``similarities @ coefficients`` at the cost of one landmark."""
        direction = np.zeros(self._base**ORDER, np.float32)
        np.add.at(
            direction,
            self._features,
            (self._weights * coefficients[self._owners]).astype(np.float32),
        )
        return direction

    def project(self, strings: Sequence[str], direction: np.ndarray) -> np.ndarray:
        """Return the dot product of each string's features with a direction vector from `combined`."""
        products = np.zeros(len(strings))
        for indices, features, weights, scales in self._blocks(strings):
            products[indices] = (
                np.einsum(
                    "ij,i->j", direction.take(features), weights, dtype=np.float64
                )
                * scales
            )
        return products

    def _blocks(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Batch strings by length and yield their indices, features (one column each), weights and damping factors."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        starts = np.cumsum(lengths - 1) - (lengths - 1)
        codes = to_code_points(END.join(["", *strings, ""]))
        for length in np.unique(lengths).tolist():
            first_pairs, last_pairs, weights = _enumerate_subsequences(length)
            bucket = np.flatnonzero(lengths == length)
            step = _FEATURES_PER_BATCH // (len(weights) + length**2) + 1
            for batch_start in range(0, len(bucket), step):
                indices = bucket[batch_start : batch_start + step]
                batch_codes = codes[starts[indices] + np.arange(length)[:, None]]
                mean_repeats = (batch_codes[:, None] == batch_codes).sum(
                    axis=(0, 1)
                ) / length
                digits = self._digits.take(batch_codes, mode="clip")
                pairs = (digits[:, None] * self._base + digits).reshape(length**2, -1)
                features = (pairs * self._base**2)[first_pairs]
                features += pairs[last_pairs]
                yield indices, features, weights, np.minimum(
                    REPEATS / mean_repeats, 1
                ) ** 2
