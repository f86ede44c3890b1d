"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard of token ids, with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelmill.llm.kernels.arrays import make_hash_multipliers

# A rule is stored as two symbols and a length, so it must replace more than three pairs to save space.
MIN_OCCURRENCES = 4

# Use the faster hash-based pair counts for this many passes, or until a pass replaces less than this fraction of
# the sequence. Then switch to exact counts.
_HASHED_PASSES, _HASHED_SHARE = 64, 0.02
_TIE_BITS = 12


@dataclass(frozen=True)
class Grammar:
    """A compressed shard. Symbols below ``len(alphabet)`` are terminals, and the rest map to the rules in order.

    Attributes:
        alphabet: The distinct token ids in the shard.
        rules: The two symbols that each nonterminal replaces.
        lengths: The number of tokens that each nonterminal expands to.
        sequence: The compressed symbol sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.lengths.astype(np.int64)]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._symbol_lengths.take(self.sequence)))

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        n_tokens = int(self._offsets[-1])
        n_terminals = len(self.alphabet)
        start = max(start, 0)
        stop = n_tokens if stop is None else min(stop, n_tokens)
        if start >= stop:
            return np.zeros(0, np.uint32)
        symbol_start = np.searchsorted(self._offsets, start, "right") - 1
        symbol_stop = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[symbol_start:symbol_stop].astype(np.intp)
        positions = self._offsets[symbol_start:symbol_stop] - start
        left_children, right_children = self.rules.T.astype(np.intp)
        terminals = np.empty(stop - start, np.intp)
        while len(symbols):
            if len(terminals) < n_tokens:
                overlaps = (positions < len(terminals)) & (
                    positions + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            # A nonterminal is a placeholder until its leftmost terminal overwrites it.
            terminals[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            left = left_children[rule_ids]
            symbols = np.append(left, right_children[rule_ids])
            positions = np.append(positions, positions + self._symbol_lengths[left])
        return self.alphabet.astype(np.uint32)[terminals]


def compress(tokens: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until no pair has `MIN_OCCURRENCES` non-overlapping occurrences.

    Classic Re-Pair replaces only the most frequent pair at each step. Here, each pass replaces every occurrence that
    is more frequent than its two overlapping neighbors, since the classic algorithm would replace those first.
    """
    is_used = np.bincount(tokens) > 0
    sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(tokens)
    alphabet = np.flatnonzero(is_used)
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(len(alphabet), np.int64)

    def apply_rules(
        positions: np.ndarray, rule_ids: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Add and apply the new rules. Return a mask of the positions retained from the previous sequence."""
        nonlocal sequence, lengths
        sequence[positions] = rule_ids + len(lengths)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[keep_mask]
        rules.append(pairs)
        lengths = np.append(lengths, lengths[pairs].sum(axis=1))
        return keep_mask

    for multipliers in make_hash_multipliers(2 * _HASHED_PASSES, np.uint32).reshape(
        -1, 2
    ):
        if len(sequence) < 2 * MIN_OCCURRENCES:
            break
        positions, rule_ids, pairs = _find_replacements(sequence, multipliers)
        apply_rules(positions, rule_ids, pairs)
        if len(positions) < _HASHED_SHARE * len(sequence):
            break

    # An infrequent pair can't become frequent, so only recount frequent pairs and pairs with a new symbol.
    is_candidate = np.ones(len(sequence), bool)
    while len(candidates := np.flatnonzero(is_candidate[:-1])):
        is_candidate[candidates], positions, rule_ids, pairs = _find_exact_replacements(
            sequence, candidates
        )
        is_candidate[np.maximum(positions - 1, 0)] = True
        is_candidate = is_candidate[apply_rules(positions, rule_ids, pairs)]
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _find_exact_replacements(
    sequence: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of frequent candidates, followed by the same outputs as `_find_replacements`, using exact counts.

    Distinct pairs never tie, so the top-ranked frequent pair is replaced everywhere, which guarantees progress.
    """
    pairs = sequence[candidates].astype(np.uint64) << 32 | sequence[candidates + 1]
    unique_pairs, pair_ids = np.unique(pairs, return_inverse=True)
    # In a run of identical symbols, count every other pair to avoid overlaps.
    in_run = np.append(False, (np.diff(candidates) == 1) & (pairs[1:] == pairs[:-1]))
    indices = np.arange(len(pairs))
    is_counted = (
        indices - np.maximum.accumulate(np.where(in_run, 0, indices))
    ) & 1 == 0
    counts = np.bincount(pair_ids[is_counted], minlength=len(unique_pairs))
    is_frequent = (counts >= MIN_OCCURRENCES)[pair_ids]

    positions = candidates[is_frequent & is_counted]
    pair_ids = pair_ids[is_frequent & is_counted]
    priority = counts[pair_ids] << 32 | pair_ids.astype(
        np.uint32
    ) * make_hash_multipliers(1, np.uint32)
    is_disjoint = np.diff(positions) > 1
    is_local_max = np.ones(len(positions), bool)
    is_local_max[1:] &= is_disjoint | (priority[1:] > priority[:-1])
    is_local_max[:-1] &= is_disjoint | (priority[:-1] > priority[1:])
    selected_pair_ids = np.flatnonzero(
        np.bincount(pair_ids[is_local_max]) >= MIN_OCCURRENCES
    )
    is_selected = is_local_max & np.isin(pair_ids, selected_pair_ids)
    new_rules = np.stack(
        [
            unique_pairs[selected_pair_ids] >> 32,
            unique_pairs[selected_pair_ids] & 0xFFFFFFFF,
        ],
        axis=1,
    ).astype(np.uint32)
    return (
        is_frequent,
        positions[is_selected],
        np.searchsorted(selected_pair_ids, pair_ids[is_selected]),
        new_rules,
    )


def _find_replacements(
    sequence: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the non-overlapping pairs to replace, the new rule index for each, and the new rules.

    Pairs are counted in a hash table. On a collision, one pair gets the rule and the other is deferred to the next
    pass, which uses a different hash function.
    """
    hash_bits = max(len(sequence).bit_length() - 1, 10)
    buckets = (
        (sequence[:-1] * multipliers[0] + sequence[1:]) * multipliers[1]
        >> (32 - hash_bits)
    ).astype(np.intp)
    counts = np.bincount(buckets)
    frequent_buckets = np.flatnonzero(counts >= MIN_OCCURRENCES)
    ranks = np.zeros(len(counts), np.uint32)
    capped_counts = np.minimum(counts[frequent_buckets], (1 << (32 - _TIE_BITS)) - 1)
    ranks[frequent_buckets] = capped_counts << _TIE_BITS | frequent_buckets << 1 & (
        (1 << _TIE_BITS) - 1
    )
    priority = ranks[buckets]
    # All pairs in a run of identical symbols tie, so select every other one.
    priority[::2] |= 1
    is_local_max = priority > 1
    is_local_max[1:] &= priority[1:] > priority[:-1]
    is_local_max[:-1] &= priority[:-1] > priority[1:]

    positions = np.flatnonzero(is_local_max)
    ranks[frequent_buckets] = np.arange(len(frequent_buckets))
    bucket_indices = ranks[buckets[positions]].astype(np.intp)
    pairs = sequence[positions].astype(np.uint64) << 32 | sequence[1:][positions]
    bucket_pairs = np.zeros(len(frequent_buckets), np.uint64)
    bucket_pairs[bucket_indices] = pairs
    matches_bucket = bucket_pairs[bucket_indices] == pairs
    meets_threshold = (
        np.bincount(bucket_indices[matches_bucket], minlength=len(frequent_buckets))
        >= MIN_OCCURRENCES
    )
    selected = np.flatnonzero(matches_bucket & meets_threshold[bucket_indices])
    new_rules = np.stack(
        [
            bucket_pairs[meets_threshold] >> 32,
            bucket_pairs[meets_threshold] & 0xFFFFFFFF,
        ],
        axis=1,
    ).astype(np.uint32)
    return (
        positions[selected],
        (np.cumsum(meets_threshold) - 1)[bucket_indices[selected]],
        new_rules,
    )
