"""Term and document frequencies per group, computed directly on UTF-8 bytes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A term is a sequence of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# UTF-8 encodes non-ASCII characters using only non-ASCII bytes, so each byte can be classified independently.
_NORMALIZATION_TABLE = bytes(
    code if re.match(TERM_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()


def count_terms(texts: pa.Array, groups: np.ndarray) -> pa.Table:
    """Count occurrences (``n``) and documents (``n_docs``) per ``group`` and ``term``. Only A-Z is lowercased."""
    normalized = pa.array(
        [
            text.translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.binary(),
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = pc.dictionary_encode(tokens.flatten())
    vocab_size = max(len(terms.dictionary), 1)
    keys = (
        pc.list_parent_indices(tokens).to_numpy() * vocab_size
        + terms.indices.to_numpy()
    )
    doc_keys, occurrences = np.unique(keys, return_counts=True)
    group_keys, inverse, n_docs = np.unique(
        groups[doc_keys // vocab_size] * vocab_size + doc_keys % vocab_size,
        return_inverse=True,
        return_counts=True,
    )
    counts = pa.table(
        {
            "group": group_keys // vocab_size,
            "term": terms.dictionary.take(group_keys % vocab_size),
            "n": np.bincount(inverse, occurrences).astype(np.int64),
            "n_docs": n_docs,
        }
    )
    return counts.filter(pc.not_equal(counts["term"], ""))
