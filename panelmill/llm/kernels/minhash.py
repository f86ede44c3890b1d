"""Shingle sets, MinHash signatures, and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from panelmill.llm.kernels.arrays import (
    chunk_by_size,
    make_hash_multipliers,
    splitmix64_finalize,
)

SIGNATURE_TYPE = np.dtype("<u2")
SHINGLE_TYPE = np.dtype("<u8")

_SHINGLES_PER_BATCH = 512
_COMPARISON_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between shingle sets.
        shingle_words: Number of words per shingle.
        miss_probability: Upper bound on the false negative probability for a pair exactly at the threshold, split
            equally between LSH banding and pruning. It is much lower for more similar pairs.
        n_hashes: Number of hashes per signature.
        batch_size: Number of hashes compared between posterior checks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch_size: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the miss probability in (0, 1)"
            )
        if self.n_hashes % self.batch_size:
            raise ValueError("A signature must be a whole number of batches")

    @cached_property
    def bands(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest (most selective) bands that meet the false negative bound."""
        for width in range(self.n_hashes, 0, -1):
            for n_bands in range(1, self.n_hashes // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss_probability / 2:
                    return n_bands, width
        raise ValueError(
            f"{self.n_hashes} hashes are too few for this threshold and miss probability"
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior and m of n hashes matching, the posterior is Beta(m + 1, n - m + 1), and its mass above
        the threshold t is P(Binomial(n + 1, t) ≤ m). The chance that a pair with similarity t has m or fewer
        matches is at most 1 / (1 - t) times that probability, which determines the cutoff at each checkpoint.
        """
        checkpoints = range(self.batch_size, self.n_hashes + 1, self.batch_size)
        t = self.exact_threshold
        cutoff = self.miss_probability / 2 / len(checkpoints) * (1 - t)
        min_matches = []
        for n in checkpoints:
            cdf = np.cumsum(
                [
                    float(math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m))
                    for m in range(n)
                ]
            )
            min_matches.append(int((cdf <= cutoff).sum()))
        return min_matches

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _word_multipliers(self) -> np.ndarray:
        return make_hash_multipliers(self.shingle_words, np.uint64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return make_hash_multipliers(self.n_hashes, np.uint32)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles.

        Text with fewer than `shingle_words` words yields one shingle, or none if it has no words. Words are split on
        ASCII whitespace, and only A to Z are lowercased.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        terms = (
            hashes[offset : len(words) - width + 1 + offset]
            * self._word_multipliers[offset]
            for offset in range(width)
        )
        sorted_hashes = np.sort(splitmix64_finalize(sum(terms)))
        return sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ].astype(SHINGLE_TYPE, copy=False)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, XOR-folded to 16 bits. Collisions only make pruning more conservative."""
        min_hashes = np.full(self.n_hashes, 0xFFFFFFFF, np.uint32)
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = (
                values[start : start + _SHINGLES_PER_BATCH, None] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes ^ (min_hashes >> 16)).astype(SIGNATURE_TYPE)

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates (row indices into `signatures`) that pass Bayesian pruning after every batch."""
        matches = np.zeros(len(candidates), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = slice(
                batch_idx * self.batch_size, (batch_idx + 1) * self.batch_size
            )
            matches += (signatures[candidates, batch] == signature[batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def screen_tile(
        self, signatures: np.ndarray, components: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sets that `merge_tile` needs: those with at least one candidate left after pruning."""
        find_candidates = self._partners(signatures, sides)
        needs_verification = np.zeros(len(signatures), bool)
        for i in range(len(signatures) - 1):
            if len(
                candidates := find_candidates(
                    i,
                    (components != components[i])
                    & ~(needs_verification & needs_verification[i]),
                )
            ):
                needs_verification[i] = needs_verification[candidates] = True
        return needs_verification

    def merge_tile(
        self,
        shingle_sets: Sequence[np.ndarray],
        signatures: np.ndarray,
        components: np.ndarray,
        sides: np.ndarray,
    ) -> np.ndarray:
        """Link the near duplicates in a tile and return each set's connected component ID.

        Merged components keep the smallest ID. Candidates that pass pruning are verified by exact Jaccard similarity,
        using integer arithmetic. Sets already in the same component aren't compared.
        """
        find_candidates = self._partners(signatures, sides)
        t = self.exact_threshold
        components = components.copy()
        sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
        vocabulary, inverse = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_ids = np.split(inverse, np.cumsum(sizes)[:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        for i in range(len(shingle_sets) - 1):
            candidates = find_candidates(i, components != components[i])
            in_current_set[shingle_ids[i]] = True
            while len(candidates):
                batch = candidates[
                    next(chunk_by_size(sizes[candidates], _COMPARISON_BATCH_SIZE))
                ]
                is_shared = in_current_set.take(
                    np.concatenate([shingle_ids[j] for j in batch.tolist()])
                )
                intersection_sizes = np.add.reduceat(
                    is_shared, np.cumsum(sizes[batch]) - sizes[batch], dtype=np.int64
                )
                if len(
                    duplicates := batch[
                        intersection_sizes * t.denominator
                        >= (sizes[i] + sizes[batch] - intersection_sizes) * t.numerator
                    ]
                ):
                    merged_ids = components[np.append(duplicates, i)]
                    components[np.isin(components, merged_ids)] = merged_ids.min()
                candidates = candidates[len(batch) :]
                candidates = candidates[components[candidates] != components[i]]
            in_current_set[shingle_ids[i]] = False
        return components

    def _partners(
        self, signatures: np.ndarray, sides: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that finds a set's LSH candidates and prunes them with `survivors`.

        Candidates are eligible sets that come after it, share a band with it, and aren't on the same non-zero side.
        """
        n_bands, width = self.bands
        banded = signatures[:, : n_bands * width].reshape(
            len(signatures), n_bands, width
        )
        band_keys = (banded * make_hash_multipliers(width, np.uint32)).sum(
            axis=2, dtype=np.uint32
        )

        def find_candidates(i: int, is_eligible: np.ndarray) -> np.ndarray:
            eligible_indices = (
                i
                + 1
                + np.flatnonzero(
                    is_eligible[i + 1 :] & (sides[i + 1 :] * sides[i] <= 0)
                )
            )
            candidates = eligible_indices[
                (band_keys[eligible_indices] == band_keys[i]).any(axis=1)
            ]
            return self.survivors(signatures[i], signatures, candidates)

        return find_candidates
