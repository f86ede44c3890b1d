"""Insult detection with a subsequence-kernel SVM trained on labelled sentences.

The SVM assigns a margin to every *span* of a text and takes the maximum, so surrounding clean text cannot dilute the
score. Spans are individual words, plus multi-word sequences that spell out a learned insult. Hard negative mining
reduces false positives by training on every clean span in the sample that still violates the margin.
"""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np

from panelmill.llm.kernels.arrays import to_code_points, make_hash_multipliers
from panelmill.llm.kernels.subsequences import LandmarkKernel
from panelmill.llm.kernels.svm import fit_svm, sigmoid

WINDOW = 18
SCORE_SLOPE = 3.0

_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")
_SPACED_LETTERS_PATTERN = re.compile(r" \w \w(?: \w\b)++")
_FRAGMENT_PATTERN = re.compile(r"[^\W_]+")
# Placeholder for an arbitrary inserted character. It never appears in a landmark.
_INSERTION = "\0"

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_PORTION_BITS = 3
_MARKER_PURITY = 0.98
_OBFUSCATION_COST = 0.05
_LOOK_ALIKE_COST = 4.0
_MAX_CACHED_TOKENS = 600_000


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM parameters. A span's margin is ``bias + Σ coefficient · kernel(span, landmark)``.

    A model without landmarks classifies nothing as toxic. ``insults`` holds the positive examples, which determine
    the multi-word sequences that are also scored as spans.
    """

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    insults: tuple[str, ...] = ()


def tokenize(text: str) -> list[str]:
    """Lowercase and split on whitespace, adding a joined token for each run of three or more single characters."""
    text = f" {text} ".lower().replace("\n", " ").replace(". ", " ").replace(", ", " ")
    return text.split() + [
        match.replace(" ", "") for match in _SPACED_LETTERS_PATTERN.findall(text)
    ]


def spans_of(token: str) -> list[str]:
    """Return the kernel inputs for a token: its alphanumeric fragments and their concatenation.

    Multi-word tokens are not split into fragments. Overlapping windows cover long strings, including text in scripts
    written without spaces.
    """
    if len(token) <= WINDOW and token.isalnum():
        return [token]
    fragments = [token] if " " in token else _FRAGMENT_PATTERN.findall(token)
    variants = [*fragments, "".join(fragments)] if len(fragments) > 1 else fragments
    step = WINDOW // 2
    return [
        variant[start : start + WINDOW]
        for variant in variants
        for start in range(0, max(len(variant) - step, 1), step)
    ]


class ObfuscatedInsultMatcher:
    """Finds insults split across words, allowing spaces and at most one other character between letters."""

    def __init__(self, insults: Sequence[str]):
        self._pattern = re.compile(f" (?=({self._spelling(insults, is_begun=False)}))")

    def __call__(self, text: str) -> list[str]:
        return [
            match
            for match in self._pattern.findall(" " + text.lower().replace("\n", "\n "))
            if " " in match
        ]

    def _spelling(self, suffixes: Sequence[str], is_begun: bool = True) -> str:
        """Build a trie regex. Common prefixes share a branch, so matching time doesn't grow with the number of words."""
        suffixes_by_char = defaultdict(list)
        for suffix in sorted(filter(None, suffixes)):
            suffixes_by_char[re.escape(suffix[0])].append(suffix[1:])
        branches = [
            rf" ?+[^{char}., \n]?+ ?+" * is_begun + char + self._spelling(children)
            for char, children in suffixes_by_char.items()
        ]
        return f"(?:{'|'.join(branches + [r'\b'] * ('' in suffixes))})"


class ToxicityScorer:
    """Scores batches of texts using a bounded cache of token margins. The model must have landmarks."""

    def __init__(self, model: ToxicityModel):
        self._bias = model.bias
        self._landmarks = LandmarkKernel(model.landmarks)
        self._runs = ObfuscatedInsultMatcher(model.insults)
        self._direction = self._landmarks.combined(np.array(model.coefficients))
        self._margins: dict[str, float] = {}

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return toxicity scores in [0, 1], with the decision boundary at 0.5. Texts with no spans score 0."""
        return sigmoid(SCORE_SLOPE * self.margins(texts))

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Return the maximum span margin for each text, or negative infinity if it has no spans."""
        tokens_per_text = [tokenize(text) + self._runs(text) for text in texts]
        cache = self._margins
        uncached_tokens = list(
            set(chain.from_iterable(tokens_per_text)).difference(cache)
        )
        cache.update(
            zip(uncached_tokens, self._token_margins(uncached_tokens).tolist())
        )
        max_margins = np.array(
            [
                max(map(cache.__getitem__, tokens), default=-math.inf)
                for tokens in tokens_per_text
            ],
            np.float32,
        )
        for token in list(
            islice(reversed(cache), max(len(cache) - _MAX_CACHED_TOKENS, 0))
        ):
            del cache[token]
        return max_margins

    def _token_margins(self, tokens: list[str]) -> np.ndarray:
        spans = [spans_of(token) for token in tokens]
        token_indices = np.repeat(
            np.arange(len(tokens)), np.fromiter(map(len, spans), np.int64, len(spans))
        )
        max_projections = np.full(len(tokens), -np.inf)
        np.maximum.at(
            max_projections,
            token_indices,
            self._landmarks.project(list(chain.from_iterable(spans)), self._direction),
        )
        return max_projections + self._bias


def fit_texts(
    texts: Sequence[str], is_toxic: Sequence[bool], n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit a toxicity model on labelled sentences or documents."""
    return fit_sentences(
        label_sentences(_deduplicate_examples(texts, is_toxic)), n_landmarks, cost
    )


@dataclass(frozen=True)
class TrainingExample:
    """A labelled text with the distinct spans of each of its previously unseen sentences."""

    text: str
    is_toxic: bool
    sentences: list[tuple[str, ...]]


def _deduplicate_examples(
    texts: Sequence[str], is_toxic: Sequence[bool]
) -> list[TrainingExample]:
    """Drop texts that mostly duplicate earlier ones, so ordinary words in repeated texts aren't learned as insults."""
    seen, interned, examples = set(), {}, []

    def get_distinct_spans(sentence: str) -> tuple[str, ...]:
        spans = dict.fromkeys(chain.from_iterable(map(spans_of, tokenize(sentence))))
        return tuple(interned.setdefault(span, span) for span in spans)

    for text, label in zip(texts, is_toxic, strict=True):
        sentences = [
            part
            for part in dict.fromkeys(_SENTENCE_END_PATTERN.split(text))
            if _FRAGMENT_PATTERN.search(part)
        ]
        unseen = [sentence for sentence in sentences if (sentence, label) not in seen]
        seen.update((sentence, label) for sentence in unseen)
        if 2 * sum(map(len, unseen)) > sum(map(len, sentences)):
            examples.append(
                TrainingExample(
                    text,
                    label,
                    [spans for spans in map(get_distinct_spans, unseen) if spans],
                )
            )
    return examples


@dataclass(frozen=True)
class LabelledSentences:
    """Spans of clean and toxic sentences, log-likelihood ratios (`evidence`) for the latter, and the clean texts."""

    clean: list[tuple[str, ...]]
    toxic: list[tuple[str, ...]]
    evidence: dict[str, float]
    clean_texts: Sequence[str] = ()


def label_sentences(examples: Sequence[TrainingExample]) -> LabelledSentences:
    """Derive sentence labels from text labels.

    All sentences in a clean text are clean. A sentence in a toxic text is toxic if one of its spans is significantly
    associated with toxicity, and is left unlabelled otherwise.
    """
    clean, candidates = [], []
    for example in examples:
        (candidates if example.is_toxic else clean).extend(example.sentences)
    log_ratios = _compute_log_likelihood_ratios(
        Counter(chain.from_iterable(candidates)), Counter(chain.from_iterable(clean))
    )
    threshold = min(
        max(log_ratios.values(), default=0) / 2, math.log(len(log_ratios) + 1)
    )
    toxic = [
        spans
        for spans in candidates
        if max(map(log_ratios.get, spans)) > max(threshold, 0)
    ]
    return LabelledSentences(
        clean,
        toxic,
        log_ratios,
        [example.text for example in examples if not example.is_toxic],
    )


def _compute_log_likelihood_ratios(
    toxic_counts: Counter, clean_counts: Counter
) -> dict[str, float]:
    """For each span in toxic text, compute the log-likelihood ratio that it or one of its stems indicates toxicity.

    Spans that are at least as frequent in clean text get 0. Stem scores use the square root of each word's count;
    otherwise every substring of a single frequent insult would qualify as a stem.
    """
    if not toxic_counts:
        return {}
    toxic_prior = min(
        toxic_counts.total() / (toxic_counts.total() + clean_counts.total()), 0.9
    )
    toxic_weight = math.log(_MARKER_PURITY / toxic_prior)
    clean_weight = math.log((1 - _MARKER_PURITY) / (1 - toxic_prior))
    spans = [*toxic_counts, *(clean_counts.keys() - toxic_counts.keys())]
    n_toxic, n_clean = (
        np.array([counts.get(span, 0) for span in spans])
        for counts in (toxic_counts, clean_counts)
    )
    code_points = to_code_points(f" {'  '.join(spans)} ")
    span_indices = np.repeat(
        np.arange(len(spans), dtype=np.int32), [len(span) + 2 for span in spans]
    )
    log_ratios = n_toxic * toxic_weight + n_clean * clean_weight
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    stem_contributions = (
        np.sqrt(n_toxic) * toxic_weight + np.sqrt(n_clean) * clean_weight
    )
    for length, multiplier in enumerate(
        make_hash_multipliers(max(_STEM_LENGTHS), np.uint32), 1
    ):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * multiplier
        within_span = span_indices[: len(hashes)] == span_indices[length - 1 :]
        for partition in range(1 << _PORTION_BITS) if length in _STEM_LENGTHS else ():
            positions = np.flatnonzero(
                within_span & (hashes >> (32 - _PORTION_BITS) == partition)
            )
            stem_ids = np.unique(hashes[positions], return_inverse=True)[1]
            stem_span_indices = span_indices[positions]
            np.maximum.at(
                log_ratios,
                stem_span_indices,
                np.bincount(stem_ids, stem_contributions[stem_span_indices])[stem_ids],
            )
    log_ratios[n_toxic * (1 - toxic_prior) <= n_clean * toxic_prior] = 0
    return dict(zip(toxic_counts, log_ratios.tolist()))


def _generate_obfuscations(
    insult: str, rng: random.Random, letters: Sequence[str]
) -> list[str]:
    """Generate variants of an insult by inserting a space, one or two letters, or a filler after every character."""

    def insert_randomly(*characters: str) -> str:
        chars = list(insult)
        for character in characters:
            chars.insert(rng.randrange(1, max(len(chars), 2)), character)
        return "".join(chars)

    insertions = [
        " ",
        " ",
        *(rng.choices(letters, k=n_letters) for n_letters in (1, 2, 2)),
    ]
    padded = [
        filler.join([*insult, ""])[:WINDOW]
        for filler in (_INSERTION, rng.choice(letters))
    ]
    return [insert_randomly(*characters) for characters in insertions] + padded


def fit_sentences(
    sentences: LabelledSentences, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit a multiple-instance SVM: clean sentences must have no positive span, and toxic ones at least one.

    Each toxic sentence is represented by its span with the highest log-likelihood ratio, augmented with low-cost
    variants from `_generate_obfuscations`. Each iteration adds the hardest negatives (clean spans that violate the
    margin) until none remain. The landmarks are the most frequent insults and the hardest negatives from the first
    iterations.
    """
    insult_counts = Counter(
        max(spans, key=lambda span: (sentences.evidence[span], span))
        for spans in sentences.toxic
    )
    insults = sorted(insult_counts, key=lambda span: (-insult_counts[span], span))
    if not insults:
        return ToxicityModel()
    clean_matches = chain.from_iterable(
        map(ObfuscatedInsultMatcher(insults), sentences.clean_texts)
    )
    clean_counts = Counter(
        chain.from_iterable(chain(sentences.clean, map(spans_of, clean_matches)))
    )
    costs = {span: cost * math.log2(1 + insult_counts[span]) for span in insults}
    rng = random.Random(0)
    letters = sorted(set("".join(insults)))
    for insult in insults:
        for _ in range(math.isqrt(insult_counts[insult] // 4) + 1):
            for obfuscation in _generate_obfuscations(insult, rng, letters):
                costs.setdefault(obfuscation, _OBFUSCATION_COST * costs[insult])
    # Seed with a negative that matches no landmark, so such spans (most words in an unseen language) score as clean.
    n_positives = len(costs)
    examples = [*costs, _INSERTION]
    costs = [*costs.values(), sum(costs.values())]

    landmarks = LandmarkKernel(insults[: max(n_landmarks // 2, 1)])
    negative_pool = np.array(sorted(clean_counts), object)
    coefficients = np.ones(len(landmarks.strings))
    bias = 0.0
    features = None
    while True:
        margins = (
            landmarks.project(negative_pool, landmarks.combined(coefficients)) + bias
        )
        hardest_indices = np.argsort(-margins, kind="stable")[
            : min(len(examples) // 2 + 1, (margins > -1).sum())
        ]
        if features is not None and not len(hardest_indices):
            return ToxicityModel(
                tuple(landmarks.strings),
                tuple(coefficients.tolist()),
                bias,
                tuple(insults),
            )
        hard_negatives, negative_pool = negative_pool[
            hardest_indices
        ].tolist(), np.delete(negative_pool, hardest_indices)
        examples += hard_negatives
        costs += [
            _LOOK_ALIKE_COST * cost * math.log2(1 + clean_counts[span])
            for span in hard_negatives
        ]
        if features is None or len(landmarks.strings) < n_landmarks:
            landmarks = LandmarkKernel(
                (landmarks.strings + hard_negatives[: n_landmarks // 4 + 1])[
                    :n_landmarks
                ]
            )
            feature_map = landmarks.nystroem_map()
            features = landmarks.similarities(examples) @ feature_map
        else:
            features = np.vstack(
                [features, landmarks.similarities(hard_negatives) @ feature_map]
            )
        *weights, bias = fit_svm(
            features, np.arange(len(costs)) < n_positives, np.array(costs)
        ).tolist()
        coefficients = feature_map @ weights
