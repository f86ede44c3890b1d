"""Hierarchical language identification with linear SVMs over character n-grams: family first, then language."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from panelmill.llm.kernels.arrays import (
    SPACE,
    chunk_by_size,
    normalize_texts,
    make_hash_multipliers,
)
from panelmill.llm.kernels.svm import fit_svm, sigmoid

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_EXCERPT_LENGTHS = (12, 25, 50, 100)
_ITEMS_PER_BATCH = 1 << 20


def extract_ngram_features(texts: Sequence[str], hash_bits: int) -> np.ndarray:
    """Return a unit-norm row of square-rooted hashed n-gram frequencies per text, or zeros if it has no letters."""
    features = np.zeros((len(texts), 1 << hash_bits), np.float32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + features.shape[1]
    for batch in chunk_by_size(sizes, _ITEMS_PER_BATCH):
        code_points, offsets = normalize_texts(texts[batch], keep_digits=False)
        # Left-pad each text with spaces so that n-grams don't cross text boundaries.
        pad_width = _MAX_NGRAM_LENGTH - 1
        padded = np.insert(code_points, np.repeat(offsets[:-1], pad_width), SPACE)
        ngrams = np.empty((_MAX_NGRAM_LENGTH, len(padded) - pad_width), np.uint32)
        hashes = np.zeros(ngrams.shape[1], np.uint32)
        for lag, multiplier in enumerate(
            make_hash_multipliers(_MAX_NGRAM_LENGTH, np.uint32)
        ):
            hashes = (hashes + padded[pad_width - lag : len(padded) - lag]) * multiplier
            ngrams[lag] = hashes >> (32 - hash_bits)
        for i, row in enumerate(features[batch]):
            text_ngrams = ngrams[
                :, offsets[i] + pad_width * i : offsets[i + 1] + pad_width * i
            ]
            for start in range(0, text_ngrams.shape[1], _ITEMS_PER_BATCH):
                row += np.bincount(
                    text_ngrams[:, start : start + _ITEMS_PER_BATCH].ravel(),
                    minlength=len(row),
                )
            row /= max(text_ngrams.size, 1)
    return np.sqrt(features, out=features)


@dataclass(frozen=True)
class LanguageModel:
    """A two-level language classifier. Weight matrices have one row per feature, followed by a bias row.

    Attributes:
        families: The languages in each family.
        family_weights: One-vs-rest weights, with one column per family.
        pair_weights: One-vs-one weights for each family, with one column per language pair. A positive margin
            favours the first language.
    """

    hash_bits: int
    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and a confidence score in [0, 1] for each text.

        Select the family with the highest margin, then the language in it with the most one-vs-one votes. Ties are
        broken by the highest minimum pairwise margin, then alphabetically.
        """
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        features = extract_ngram_features(texts, self.hash_bits)
        has_letters = features.any(axis=1)
        family_margins = _margins(features, self.family_weights)
        for family_idx, (members, weights) in enumerate(
            zip(self.families, self.pair_weights, strict=True)
        ):
            rows = np.flatnonzero(
                has_letters & (family_margins.argmax(axis=1) == family_idx)
            )
            first, second = np.triu_indices(len(members), 1)
            pair_margins = np.full((len(rows), len(members), len(members)), np.inf)
            pair_margins[:, first, second] = _margins(features[rows], weights)
            pair_margins[:, second, first] = -pair_margins[:, first, second]
            min_pair_scores = sigmoid(3 * pair_margins.min(axis=2))
            best_indices = (
                (pair_margins > 0).sum(axis=2) + min_pair_scores / 2
            ).argmax(axis=1)
            languages[rows] = np.array(members, object)[best_indices]
            scores[rows] = (
                sigmoid(3 * family_margins[rows, family_idx])
                * min_pair_scores[np.arange(len(rows)), best_indices]
            )
        return languages, scores


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Use einsum rather than matmul so that a row's floating-point rounding doesn't depend on the rest of the batch.
    return (
        np.einsum("ij,kj->ik", features, np.ascontiguousarray(weights[:-1].T))
        + weights[-1]
    )


def fit_languages(
    texts: Sequence[str],
    languages: Sequence[str],
    family_by_language: Mapping[str, str],
    hash_bits: int,
    cost: float,
) -> LanguageModel:
    """Fit the family and language classifiers. A language with no family is treated as its own family.

    The training data is augmented with a short excerpt from the middle of each text, to fit the decision boundaries
    for short inputs.
    """
    excerpts = [
        text[len(text) // 2 :][: _EXCERPT_LENGTHS[i % len(_EXCERPT_LENGTHS)]]
        for i, text in enumerate(texts)
    ]
    features = extract_ngram_features([*texts, *excerpts], hash_bits)
    labels = np.array([*languages, *languages], object)
    has_letters = features.any(axis=1)
    languages_by_family: dict[tuple, list[str]] = {}
    for language in sorted(set(labels[has_letters])):
        languages_by_family.setdefault(
            (
                language in family_by_language,
                family_by_language.get(language, language),
            ),
            [],
        ).append(language)
    families = list(languages_by_family.values())

    def fit_classifiers(tasks: list[tuple[list[str], np.ndarray]]) -> np.ndarray:
        columns = [
            fit_svm(
                features,
                np.isin(labels, positive_labels),
                cost * (has_letters & row_mask),
            )
            for positive_labels, row_mask in tasks
        ]
        return (
            np.array(columns, np.float32).reshape(len(columns), features.shape[1] + 1).T
        )

    pair_tasks = [
        [
            ([first], np.isin(labels, [first, second]))
            for first, second in combinations(members, 2)
        ]
        for members in families
    ]
    family_weights = fit_classifiers([(members, has_letters) for members in families])
    return LanguageModel(
        hash_bits,
        families,
        family_weights,
        [fit_classifiers(tasks) for tasks in pair_tasks],
    )
