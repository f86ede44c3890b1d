"""Test hierarchical language identification on synthetic languages."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from panelmill.llm.kernels.arrays import make_hash_multipliers
from panelmill.llm.kernels.languages import LanguageModel, fit_languages
from panelmill.llm.language import identify_language, train_language_model
from panelmill.runtime.frames import local_frame
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, edge_case_rows, generate_text
from tests.support import assert_rows, executed_plan


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (100 + n, generate_text(rng, 40, language), language, "s")
        for n, language in enumerate(list(SYLLABLES) * 25)
    ]
    return train_language_model(
        local_frame(spark, rows + edge_case_rows(), DOCUMENT_SCHEMA)
    )


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    """Return the language and score from naive n-gram counts and one-vs-one voting within the predicted family."""
    normalized = "   " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    counts = Counter()
    for end in range(3, len(normalized)):
        ngram_hash = 0
        for offset, multiplier in enumerate(
            make_hash_multipliers(4, np.uint32).tolist()
        ):
            ngram_hash = (
                (ngram_hash + ord(normalized[end - offset])) * multiplier % 2**32
            )
            counts[ngram_hash >> (32 - model.hash_bits)] += 1

    def compute_margin(weights: np.ndarray) -> float:
        return float(
            weights[-1]
            + sum(
                weights[bucket] * math.sqrt(n / counts.total())
                for bucket, n in counts.items()
            )
        )

    family_margin, family = max(
        (compute_margin(weights), i) for i, weights in enumerate(model.family_weights.T)
    )
    margins = defaultdict(list)
    for (lang_a, lang_b), weights in zip(
        combinations(model.families[family], 2), model.pair_weights[family].T
    ):
        margins[lang_a].append(compute_margin(weights))
        margins[lang_b].append(-compute_margin(weights))
    predicted = max(
        sorted(margins),
        key=lambda lang: (
            sum(margin > 0 for margin in margins[lang]),
            min(margins[lang]),
        ),
    )
    return predicted, 1 / (1 + math.exp(-3 * family_margin)) / (
        1 + math.exp(-3 * min(margins[predicted]))
    )


def test_predictions_match_reference_implementation(frame, model):
    rng = random.Random(4)
    texts = [
        " ".join(
            generate_text(rng, 2, language)
            for language in rng.choices(list(SYLLABLES), k=3)
        )
        for _ in range(80)
    ]
    predicted = identify_language(frame(zip(texts), "text string"), model)
    assert_rows(
        predicted,
        [(text, *reference_prediction(model, text)) for text in texts],
        tolerance=1e-4,
    )


@pytest.mark.parametrize(
    ("ab_ac_bc", "winner"),
    [([0, 0, 0], "a"), ([1, -1, 1], "a"), ([0.5, -1, 1], "b"), ([1, -0.1, -0.1], "c")],
)
def test_ties_break_by_highest_minimum_margin_then_alphabetically(ab_ac_bc, winner):
    model = LanguageModel(
        1,
        [["a", "b", "c"]],
        np.zeros((3, 1)),
        [np.array([[0.0] * 3, [0.0] * 3, ab_ac_bc])],
    )
    assert (
        model.predict(["word"])[0][0]
        == reference_prediction(model, "word")[0]
        == winner
    )


def test_pairwise_classifiers_are_trained_only_within_families(model):
    assert model.families == [["de", "en"], ["es", "fr"]]
    assert [
        weights.shape[1] for weights in (model.family_weights, *model.pair_weights)
    ] == [2, 1, 1]


def test_identifies_short_held_out_texts(frame, model):
    rng = random.Random(1)
    held_out_rows = [
        (generate_text(rng, rng.randint(3, 30), language), language)
        for language in list(SYLLABLES) * 100
    ]
    predicted = identify_language(
        frame(held_out_rows, "text string, truth string"), model
    )
    assert (
        predicted.where("lang_pred != truth OR NOT score BETWEEN 0 AND 1").count() <= 2
    )
    assert "Exchange" not in executed_plan(predicted)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(2)
    mostly_french = (
        generate_text(rng, 1000, "de") + " " + generate_text(rng, 9000, "fr")
    )
    languages, scores = model.predict(["ñ", mostly_french, ""])
    assert (languages[1], scores[1]) == tuple(
        values[0] for values in model.predict([mostly_french])
    )
    assert languages[1] == "fr"


def test_pairwise_classifiers_separate_dialects_that_differ_in_one_word():
    rng = random.Random(3)
    markers = {"north": "aye", "south": "yup", "west": "okk"}
    labels = list(markers) * 60
    texts = [
        " ".join(f"{generate_text(rng, 8)} {markers[label]}" for _ in range(4))
        for label in labels
    ]
    model = fit_languages(
        texts[:120],
        labels[:120],
        dict.fromkeys(markers, "one family"),
        hash_bits=12,
        cost=4.0,
    )
    assert model.predict(texts[120:])[0].tolist() == labels[120:]


def test_handles_edge_case_rows(on_odd_rows, model):
    for row in on_odd_rows(
        lambda docs: identify_language(docs, model), replaced="score"
    ):
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif len(row.text) > 100:
            assert row.lang_pred == row.lang


@pytest.mark.parametrize(
    ("examples", "answer"), [([], "und"), ([(1, "word", "xx", "s")], "xx")]
)
def test_handles_empty_or_single_language_training_data(frame, examples, answer):
    model = train_language_model(frame(examples, DOCUMENT_SCHEMA))
    predicted = identify_language(frame([("text",), ("12 !",)], "text string"), model)
    assert_rows(predicted.drop("score"), [("text", answer), ("12 !", "und")])
