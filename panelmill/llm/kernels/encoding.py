"""Tokenize text with the ``tokenizers`` library, caching each word's token ids on the worker.

The byte-level pre-tokenizer never merges a word with the space, comma or period that follows it. For such tokenizers,
texts are split at those boundaries into pieces whose concatenated ids exactly match those of the full text. Most
pieces are cache hits. All other tokenizers receive the texts unsplit.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelmill.llm.kernels.arrays import make_hash_multipliers, concat_ranges

# The cache key packs a piece's bytes and length into three 64-bit words.
_KEY_BYTES = 24
_KEY_MASKS = (
    np.where(np.arange(_KEY_BYTES) < np.arange(_KEY_BYTES + 1)[:, None], 255, 0)
    .astype(np.uint8)
    .view("<u8")
)
_KEY_MULTIPLIERS = make_hash_multipliers(_KEY_BYTES // 8, np.uint64)
_SLOT_BITS = 23
_MAX_CACHED_PIECES = 1 << 21
_IDS_PER_PIECE = 6
_PIECES_PER_CALL = 128


class TokenEncoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, capacity: int = _MAX_CACHED_PIECES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._capacity = capacity
        self._forget(0, 0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and the text boundary offsets."""
        if self._token_bytes is None:
            encoded = self._ask(texts)
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.cumsum(
                [0, *map(len, encoded)]
            )
        content, text_offsets = _to_utf8_buffer(texts)
        is_boundary = np.zeros(len(content), bool)
        is_boundary[_find_split_offsets(content)] = is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        entries = self._entries(content, piece_offsets)
        starts = self._offsets.take(entries)
        counts = self._offsets[1:].take(entries) - starts
        return (
            self._ids.take(concat_ranges(starts, counts)),
            np.append(0, np.cumsum(counts))[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def _forget(self, n_pieces: int, n_ids: int) -> None:
        """Reset the cache to fit at least `n_pieces` pieces and `n_ids` ids. Entry 0 is empty and never matches."""
        n_entries = max(self._capacity, n_pieces) + 1
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((n_entries, len(_KEY_MULTIPLIERS)), np.uint64)
        self._offsets = np.zeros(n_entries + 1, np.int64)
        self._ids = np.zeros(max(self._capacity * _IDS_PER_PIECE, n_ids), np.uint32)
        self._n_entries = 1

    def _entries(self, content: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """Return the cache entry index of each piece, inserting entries for cache misses."""
        sizes = np.diff(piece_offsets)
        n_stored = self._offsets[self._n_entries]
        if self._n_entries + len(sizes) > len(self._keys) or n_stored + piece_offsets[
            -1
        ] > len(self._ids):
            self._forget(len(sizes), piece_offsets[-1])
        windows = np.ndarray(
            len(content) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", content, strides=(1,)
        )
        keys = (
            windows[piece_offsets[:-1]].view("<u8").reshape(-1, len(_KEY_MULTIPLIERS))
        )
        keys &= _KEY_MASKS.take(sizes, axis=0, mode="clip")
        keys.view(np.uint8)[:, -1] = np.minimum(sizes, _KEY_BYTES)
        slots = (keys @ _KEY_MULTIPLIERS >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots).astype(np.intp)
        low, middle, high = (self._keys.take(entries, axis=0) ^ keys).T
        misses = np.flatnonzero(((low | middle | high) != 0) | (sizes >= _KEY_BYTES))
        if len(misses):
            new_pieces = (
                _to_string_array(content, piece_offsets)
                .take(misses)
                .dictionary_encode()
            )
            new_entries = self._n_entries + new_pieces.indices.to_numpy()
            entries[misses], self._slots[slots[misses]], self._keys[new_entries] = (
                new_entries,
                new_entries,
                keys[misses],
            )
            self._add(new_pieces.dictionary)
        return entries

    def _add(self, pieces: pa.Array) -> None:
        """Encode and cache pieces, batching them at safe split points and mapping ids back by byte length."""
        content, piece_offsets = _to_utf8_buffer(pieces)
        is_batch_boundary = ~np.isin(piece_offsets, _find_split_offsets(content))
        is_batch_boundary[::_PIECES_PER_CALL] = is_batch_boundary[-1] = True
        ids = np.fromiter(
            chain.from_iterable(
                self._ask(_to_string_array(content, piece_offsets[is_batch_boundary]))
            ),
            np.uint32,
        )
        n_stored = self._offsets[self._n_entries]
        start = self._n_entries + 1
        self._ids[n_stored : n_stored + len(ids)] = ids
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), piece_offsets[1:], side="right"
        )
        self._offsets[start : start + len(pieces)] = n_stored + ends
        self._n_entries += len(pieces)

    def _ask(self, texts: pa.Array) -> list[list[int]]:
        # Encode one text per call so that the library only uses the single core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes with trailing zero padding, and the text boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.append(content, np.zeros(_KEY_BYTES, np.uint8)), offsets - offsets[0]


def _to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _find_split_offsets(content: np.ndarray) -> np.ndarray:
    """Find the offsets of spaces and line feeds after known non-whitespace, and of ``,.`` after Latin letters."""
    candidates = np.flatnonzero(
        (content == 0x20) | (content == 0x0A) | (content | 2 == ord("."))
    )
    prev1, prev2, prev3 = (content.take(candidates - lag) for lag in (1, 2, 3))

    def in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return (values >= low) & (values <= high)

    # Non-ASCII whitespace has the lead byte C2 or E1-E3. Lead byte C3 encodes letters, except for U+00D7 and U+00F7.
    is_non_whitespace = (
        in_range(prev1, 0x21, 0x7E)
        | in_range(prev2, 0xC3, 0xDF)
        | in_range(prev3, 0xE4, 0xEF)
    )
    is_letter = in_range(prev1 | 0x20, ord("a"), ord("z")) | (prev2 == 0xC3) & (
        prev1 | 0x20 != 0xB7
    )
    return candidates[
        np.where(
            content.take(candidates) <= 0x20,
            is_non_whitespace | (prev3 == 0xE0),
            is_letter,
        )
    ]


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            delimiter in token["content"]
            for token in added_tokens
            for delimiter in " \n,."
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
