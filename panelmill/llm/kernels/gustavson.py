"""L1 distances between smoothed sparse rows, using Gustavson's row-wise accumulation (1978).

Each row stores explicit values for some terms and defaults to its *baseline* for the rest. No value is below the
baseline. Two empty rows differ by their baseline difference at every term. This module computes corrections to that
baseline distance, first for terms stored in either row and then for terms stored in both.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelmill.llm.kernels.arrays import concat_ranges


@dataclass(frozen=True, eq=False)
class SparseRows:
    """Sparse rows in CSR layout. Row r holds the entries ``starts[r]:starts[r + 1]``, sorted by ascending value."""

    baselines: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        baselines: np.ndarray,
        row_indices: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
    ) -> "SparseRows":
        order = np.lexsort((values, row_indices))
        return cls(
            baselines,
            np.searchsorted(row_indices[order], np.arange(len(baselines) + 1)),
            terms[order],
            values[order],
        )

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for baseline, start, stop in zip(self.baselines, self.starts, self.starts[1:]):
            yield baseline, self.terms[start:stop], self.values[start:stop]


def _compute_baseline_corrections(
    rows: SparseRows, peer_baselines: np.ndarray
) -> np.ndarray:
    """Compute the distance correction for each row's stored terms against an empty row with each peer baseline."""
    corrections = np.empty((len(rows.baselines), len(peer_baselines)), np.int64)
    for row, (baseline, _, values) in enumerate(rows):
        prefix_sums = np.append(0, np.cumsum(values))
        n_below = np.searchsorted(values, peer_baselines)
        distances = (
            prefix_sums[-1]
            - 2 * prefix_sums[n_below]
            + (2 * n_below - len(values)) * peer_baselines
        )
        corrections[row] = distances - len(values) * abs(baseline - peer_baselines)
    return corrections


def compute_distance_corrections(rows: SparseRows, peers: SparseRows) -> np.ndarray:
    """Return the L1 distance for each row and peer, minus their baseline difference summed over all terms.

    Builds an inverted index of the peers by term. For each row, the postings of its terms are scatter-added into a
    dense accumulator with one cell per peer, correcting shared terms that were first treated as stored in only one row.
    """
    term_order = np.argsort(peers.terms, kind="stable")
    posting_terms = peers.terms[term_order]
    posting_values = peers.values[term_order]
    posting_peers = np.repeat(np.arange(len(peers.baselines)), np.diff(peers.starts))[
        term_order
    ]
    accumulators = (
        _compute_baseline_corrections(rows, peers.baselines)
        + _compute_baseline_corrections(peers, rows.baselines).T
    )
    for accumulator, (baseline, terms, values) in zip(accumulators, rows):
        starts = np.searchsorted(posting_terms, terms)
        lengths = np.searchsorted(posting_terms, terms, side="right") - starts
        postings = concat_ranges(starts, lengths)
        peer_indices = posting_peers[postings]
        p = np.repeat(values, lengths)
        q = posting_values[postings]
        peer_baselines = peers.baselines[peer_indices]
        np.add.at(
            accumulator,
            peer_indices,
            abs(p - q)
            - abs(p - peer_baselines)
            - abs(baseline - q)
            + abs(baseline - peer_baselines),
        )
    return accumulators
