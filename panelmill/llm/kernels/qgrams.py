"""Approximate search for many short passages: a q-gram filter over diagonal bands, then banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with that occurrence, and they lie on at most k + 1 adjacent diagonals. Bands
overlap by k diagonals, so one band contains all these hits and the filter has no false negatives (Rasmussen, Stoye
and Myers, 2006). Items too short for fuzzy matching are matched exactly, as a single q-gram of the item's length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from panelmill.llm.kernels.arrays import (
    SPACE,
    chunk_by_size,
    normalize_texts,
    make_hash_multipliers,
    concat_ranges,
)

_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 13
_SLOTS_PER_GRAM = 16
_NO_CHARACTER = 0
# Code point ranges of scripts written without spaces between words: Thai to Myanmar, Khmer, and East Asian scripts.
_UNSPACED = np.array(
    [0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items. Texts are normalized to lowercase words separated by single spaces.

    Attributes:
        passage_length: Items are split into passages of this many characters. A shorter item is one passage.
        stride: The offset between passages; an excerpt of ``passage_length + stride - 1`` always contains one.
        edit_rate: The insertions, deletions and substitutions allowed per character of a passage.
        q: The length of a q-gram.
        min_length: Shorter items must match exactly, on word boundaries, because fuzzy matches would occur by
            chance. Even single-letter items are searched for; remove them from the benchmark if they are meaningless.
    """

    passage_length: int = 64
    stride: int = 16
    edit_rate: float = 0.08
    q: int = 9
    min_length: int = 24

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_length <= self.passage_length and self.stride > 0
        ):
            raise ValueError(
                "Expected 0 < q <= min_length <= passage_length and a positive stride"
            )
        if (
            not 0
            <= int(self.edit_rate * self.passage_length)
            < self.passage_length // self.q
        ):
            raise ValueError(
                "At this edit rate a passage need not keep any q-gram; choose a smaller q"
            )

    @property
    def reach(self) -> int:
        """A strict upper bound on the number of characters an alignment can span."""
        return (
            self.passage_length
            + 6 * int(self.edit_budgets(np.array(self.passage_length)))
            + 8
        )

    def edit_budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each passage length, capped so that at least one q-gram stays intact."""
        return np.minimum(
            (lengths * self.edit_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset, multiplier in enumerate(make_hash_multipliers(q, np.uint32)):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


class HashedCorpus:
    """A batch of texts, normalized and hashed once for reuse across searches.

    Texts are separated by enough padding that no alignment can span two of them.
    """

    def __init__(self, texts: Sequence[str], tolerance: MatchConfig):
        codes, bounds = normalize_texts(list(texts), keep_digits=True)
        self.codes = np.insert(codes, np.repeat(bounds, tolerance.reach), _NO_CHARACTER)
        self.hashes = _hash_qgrams(self.codes, tolerance.q)
        self._limits = (
            bounds[1:]
            + tolerance.reach * np.arange(1, len(bounds))
            + tolerance.reach // 2
        )

    def numbers_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text at each position. Positions in the padding map to the nearest text."""
        return np.searchsorted(self._limits, positions)

    def word_breaks(self) -> np.ndarray:
        """Return a mask that is true at each position immediately preceded by a possible word boundary."""
        allows_break = (self.codes <= SPACE) | (
            np.searchsorted(_UNSPACED, self.codes, side="right") % 2 == 1
        )
        return np.append(True, allows_break[1:] | allows_break[:-1])


class PassageIndex:
    """An inverted index from q-grams to item passages. Hash collisions only add candidates, never false matches."""

    def __init__(self, items: Sequence[str], tolerance: MatchConfig):
        self._tolerance = tolerance
        self._codes, bounds = normalize_texts(list(items), keep_digits=True)
        item_lengths = np.diff(bounds) - 1
        self._bounds = bounds
        self._short = np.flatnonzero(
            (item_lengths > 0) & (item_lengths < tolerance.min_length)
        )
        excess = np.maximum(item_lengths - tolerance.passage_length, 0)
        counts = np.where(
            item_lengths >= tolerance.min_length, -(-excess // tolerance.stride) + 1, 0
        )
        self._items = np.repeat(np.arange(len(items)), counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * tolerance.stride,
            excess[self._items],
        )
        self._starts = bounds[self._items] + offsets
        self._lengths = np.minimum(item_lengths[self._items], tolerance.passage_length)
        self._budgets = tolerance.edit_budgets(self._lengths)
        self._needed = self._lengths + 1 - tolerance.q * (self._budgets + 1)
        self._overlap = int(self._budgets.max(initial=0))
        self._band_step = 2 * self._overlap + 4

        n_grams = self._lengths - tolerance.q + 1
        positions = concat_ranges(self._starts, n_grams)
        hashes = _hash_qgrams(self._codes, tolerance.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._passages = np.repeat(np.arange(len(n_grams), dtype=np.int32), n_grams)[
            order
        ]
        self._offsets = (positions[order] - self._starts[self._passages]).astype(
            np.int32
        )
        self._grams, self._first_postings, self._n_postings = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._shift = 32 - (len(self._grams) * _SLOTS_PER_GRAM + 1).bit_length()
        self._may_be_known = np.zeros(1 << (32 - self._shift), bool)
        self._may_be_known[self._grams >> self._shift] = True

    def search(self, corpus: HashedCorpus) -> np.ndarray:
        """Return one row per matching text and item: text index, item index, passage count, minimum edit distance."""
        return np.unique(
            np.concatenate([self._edited(corpus), *self._verbatim(corpus)]), axis=0
        )

    def _edited(self, corpus: HashedCorpus) -> np.ndarray:
        matches = [np.zeros((0, 3), np.int64)]
        for passages, diagonals in self._candidates(corpus):
            edits, ends = self._align(corpus.codes, passages, diagonals)
            is_match = edits <= self._budgets[passages]
            matches.append(
                np.unique(
                    np.stack([corpus.numbers_at(ends), passages, edits], axis=1)[
                        is_match
                    ],
                    axis=0,
                )
            )
        text_ids, passages, edits = np.unique(np.concatenate(matches), axis=0).T
        is_new_passage = (np.diff(text_ids, prepend=-1) != 0) | (
            np.diff(passages, prepend=-1) != 0
        )
        items = self._items[passages]
        starts = np.flatnonzero(
            (np.diff(text_ids, prepend=-1) != 0) | (np.diff(items, prepend=-1) != 0)
        )
        n_passages = np.add.reduceat(is_new_passage, starts, dtype=np.int64)
        return np.stack(
            [
                text_ids[starts],
                items[starts],
                n_passages,
                np.minimum.reduceat(edits, starts),
            ],
            axis=1,
        )

    def _verbatim(self, corpus: HashedCorpus) -> Iterator[np.ndarray]:
        """Yield exact matches of short items, extending a hash from each word start one character at a time."""
        if not len(self._short):
            return
        codes, breaks = corpus.codes, corpus.word_breaks()
        starts = np.flatnonzero(breaks & (codes > SPACE))
        item_starts = self._bounds[self._short]
        lengths = self._bounds[self._short + 1] - item_starts - 1
        text_hashes, item_hashes = np.zeros(len(starts), np.uint64), np.zeros(
            len(item_starts), np.uint64
        )
        for length, multiplier in enumerate(
            make_hash_multipliers(lengths.max(), np.uint64), 1
        ):
            text_hashes = (text_hashes + codes[starts + length - 1]) * multiplier
            item_hashes = (
                item_hashes + self._codes.take(item_starts + length - 1, mode="clip")
            ) * multiplier
            bucket = np.flatnonzero(lengths == length)
            bucket, ends = bucket[np.argsort(item_hashes[bucket])], np.flatnonzero(
                breaks[starts + length]
            )
            lo, hi = (
                np.searchsorted(item_hashes[bucket], text_hashes[ends], side)
                for side in ("left", "right")
            )
            positions = np.repeat(starts[ends], hi - lo)
            items = bucket[concat_ranges(lo, hi - lo)]
            offsets = np.arange(length)[:, None]
            is_equal = (
                codes[positions + offsets] == self._codes[item_starts[items] + offsets]
            ).all(axis=0)
            columns = (
                corpus.numbers_at(positions),
                self._short[items],
                np.ones_like(items),
                np.zeros_like(items),
            )
            yield np.stack(columns, axis=1)[is_equal]

    def _candidates(
        self, corpus: HashedCorpus
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate passages, each with the first diagonal of a band that has enough hits."""
        hashes = corpus.hashes
        max_span = self._tolerance.reach
        is_text = corpus.codes[: len(hashes)] != _NO_CHARACTER
        positions = np.flatnonzero(
            self._may_be_known.take(hashes >> self._shift) & is_text
        )
        grams = np.minimum(
            np.searchsorted(self._grams, hashes[positions]), len(self._grams) - 1
        )
        is_indexed = self._grams[grams] == hashes[positions]
        positions = positions[is_indexed]
        grams = grams[is_indexed]
        for chunk in chunk_by_size(self._n_postings[grams], _HITS_AT_ONCE):
            # Look ahead by the maximum span so that all of a band's hits are counted in the chunk where they begin.
            window = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + max_span),
            )
            counts = self._n_postings[grams[window]]
            postings = concat_ranges(self._first_postings[grams[window]], counts)
            bands, offsets = np.divmod(
                np.repeat(positions[window], counts) - self._offsets[postings],
                self._band_step,
            )
            keys = bands * len(self._starts) + self._passages[postings]
            keys = np.sort(
                np.append(keys, keys[offsets < self._overlap] - len(self._starts))
            )
            group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            bands, passages = np.divmod(keys[group_starts], len(self._starts))
            is_candidate = (
                np.diff(group_starts, append=len(keys)) >= self._needed[passages]
            )
            passages = passages[is_candidate]
            diagonals = bands[is_candidate] * self._band_step
            for start in range(0, len(passages), _ALIGNMENTS_AT_ONCE):
                yield passages[start : start + _ALIGNMENTS_AT_ONCE], diagonals[
                    start : start + _ALIGNMENTS_AT_ONCE
                ]

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end position of each passage's best alignment within its band.

        The band is widened by the edit budget on both sides to allow edits before the first hit and after the last.
        """
        band_offsets = np.arange(self._band_step + 3 * self._overlap, dtype=np.int16)[
            :, None
        ]
        lengths = self._lengths[passages]
        band_starts = diagonals - self._overlap
        text = codes.take(
            band_starts + np.arange(lengths.max() + len(band_offsets))[:, None],
            mode="clip",
        )
        patterns = self._codes.take(
            self._starts[passages] + np.arange(lengths.max())[:, None], mode="clip"
        )
        costs = np.zeros((len(band_offsets), len(passages)), np.int16)
        final_costs = costs.copy()
        for row, characters in enumerate(patterns):
            next_costs = costs + (text[row : row + len(band_offsets)] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            np.copyto(final_costs, costs, where=lengths == row + 1)
        return final_costs.min(axis=0).astype(
            np.int64
        ), band_starts + lengths + final_costs.argmin(axis=0)
