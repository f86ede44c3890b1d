"""Tests for the subsequence kernel and the toxicity model. The insults are invented words."""

import math
import random
import re
import string
import zlib
from collections import Counter
from functools import cache, lru_cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelmill.llm.jobs import build_toxicity_model
from panelmill.llm.kernels import subsequences
from panelmill.llm.kernels.insults import (
    ToxicityScorer,
    LabelledSentences,
    ToxicityModel,
    fit_sentences,
)
from panelmill.llm.kernels.svm import fit_svm
from panelmill.llm.tables import read_table
from panelmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from panelmill.runtime.frames import local_frame
from tests.llm.corpus import generate_text
from tests.support import assert_rows, executed_plan

INSULTS = ["blorkmuz", "skuvvap", "mopzuck", "fubzark"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text(rng: random.Random, is_toxic: bool) -> str:
    tokens = generate_text(rng, rng.randint(6, 60)).split()
    for _ in range(is_toxic * rng.randint(1, 2)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@lru_cache
def features(span: str) -> Counter:
    """Return the weight of each four-character subsequence, summed over all its occurrences."""
    span, weights = f"\n{span}\n", Counter()
    damping = min(2.5 * len(span) / sum(map(span.count, span)), 1) ** 2
    for indices, subsequence in zip(
        combinations(range(len(span)), 4), combinations(span, 4)
    ):
        weights[subsequence] += 0.9 ** (indices[-1] - indices[0] - 3) * damping / 8
    return weights


def reference_scores(model: ToxicityModel, texts: list[str | None]) -> list[float]:
    """Score each text by its most toxic span, evaluating the kernel against every landmark."""
    weights = Counter()
    for landmark, coefficient in zip(model.landmarks, model.coefficients):
        weights.update(
            {
                subsequence: coefficient * weight
                for subsequence, weight in features(landmark).items()
            }
        )
    insult_patterns = [
        re.compile(
            rf"(?<![^ \n])(?=({insult[0]}{''.join(rf' ?+[^{char}., \n]?+ ?+{char}' for char in insult[1:])})\b)"
        )
        for insult in model.insults
    ]

    @cache
    def compute_margin(span: str) -> float:
        return model.bias + sum(
            weights[subsequence] * weight
            for subsequence, weight in features(span).items()
        )

    def score_text(text: str) -> float:
        candidates = [
            match
            for pattern in insult_patterns
            for match in pattern.findall(text)
            if " " in match
        ]
        normalized = " " + re.sub(r"[.,]?[ \n]", " ", text + " ")
        for token in normalized.split() + [
            match.replace(" ", "") for match in re.findall(r"(?: \w\b){3,}", normalized)
        ]:
            fragments = re.findall(r"[^\W_]+", token)
            candidates += [*fragments, "".join(fragments)]
        spans = [
            candidate[i : i + 18]
            for candidate in candidates
            if candidate
            for i in range(0, max(len(candidate) - 9, 1), 9)
        ]
        return (
            1 / (1 + math.exp(-3 * max(map(compute_margin, spans)))) if spans else 0.0
        )

    return [score_text((text or "").lower()) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [(n, make_text(rng, n % 4 == 0)) for n in range(240)] + [
        (None, "x"),
        (300, None),
        (301, "y"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (None, 1),
        (300, 1),
        (301, None),
        (0, 1),
    ]
    return train_toxicity(
        local_frame(spark, docs, "doc_id bigint, text string"),
        local_frame(spark, labels, LABEL_SCHEMA),
    )


def test_learns_rare_insult_in_large_vocabulary():
    # All of these words are made up for the test.
    rng = random.Random(3)
    common_insults = sorted(
        {"".join(rng.choices("abcdefgh", k=7)) for _ in range(1100)}
    )
    toxic = [(word,) for word in [*common_insults, *common_insults, "zyxwuv"]]
    clean = [("".join(rng.choices("ijklmnop", k=7)),) for _ in range(300)]
    model = fit_sentences(
        LabelledSentences(clean, toxic, {word: 1.0 for (word,) in toxic}),
        n_landmarks=2400,
        cost=4.0,
    )
    rare_margin, clean_margin = ToxicityScorer(model).margins(["zyxwuv", clean[0][0]])
    assert rare_margin > 0 > clean_margin


def test_kernel_matches_brute_force_subsequence_sum():
    strings = ["a", "cat", "cart", "aaaaaaa", "banana", "band and a banana", "größe"]
    expected = np.array(
        [
            [sum(w * features(b)[u] for u, w in features(a).items()) for b in strings]
            for a in strings
        ]
    )
    kernel = subsequences.LandmarkKernel(strings)
    assert np.allclose(kernel.similarities(strings), expected, atol=1e-5)
    embeddings = expected @ kernel.nystroem_map()
    coefficients = np.arange(7.0)
    assert np.allclose(embeddings @ embeddings.T, expected, atol=1e-4)
    assert np.allclose(
        kernel.project(strings, kernel.combined(coefficients)),
        expected @ coefficients,
        atol=1e-4,
    )


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    costs = rng.random(200)
    labels = np.sign(features[:, 0] + rng.normal(size=200))
    weights = fit_svm(features, labels > 0, costs)
    design_matrix = np.column_stack([features, np.ones(200)])
    gradient = (
        weights
        - 2
        * (costs * labels * np.maximum(1 - labels * (design_matrix @ weights), 0))
        @ design_matrix
    )
    assert np.abs(gradient).max() < 0.05


def test_classifies_held_out_texts_accurately(frame, model):
    rng = random.Random(1)
    held_out_df = frame(
        [(make_text(rng, n % 2 == 1), n % 2) for n in range(400)],
        "text string, toxic int",
    )
    assert score_toxicity(held_out_df, model).where("predicted != toxic").count() <= 4


def test_detects_insults_obfuscated_by_inserted_characters(frame, model):
    obfuscated = [
        "b l o r k m u z",
        "s.k.u.v.v.a.p",
        "mop-zuck",
        "BLORKXMUZ",
        "fubz4ark",
        "mopzuuck",
        "you,fubzark!",
    ]
    obfuscated += ["blork muz", "sk uv vap", "mqopzuxck", "fu bzxark"]
    docs = frame(
        [(f"Theran {insult} ingly.",) for insult in obfuscated] + [("Theran ingly.",)],
        "text string",
    )
    assert_rows(drop_toxic(docs, model), [("Theran ingly.",)])


def test_detects_insults_at_end_of_long_text(frame, model):
    long_text = generate_text(random.Random(2), 5000)
    scored_df = score_toxicity(
        frame(
            [(0, long_text), (1, " ".join([long_text, *INSULTS * 15]))],
            "toxic int, text string",
        ),
        model,
    )
    assert_rows(scored_df.select("toxic", "predicted"), [(0, 0), (1, 1)])
    assert (
        "Exchange" not in executed_plan(scored_df)
        and executed_plan(scored_df).count("toxicity(") == 1
    )


def test_detects_toxic_passage_embedded_in_clean_text(frame, model):
    clean_words = generate_text(random.Random(3), 100_000).split()
    rows = [
        (1, " ".join([*clean_words[:i], *INSULTS, *clean_words[i:]]))
        for i in (0, 298, 51_234, len(clean_words))
    ]
    scored_df = score_toxicity(
        frame([*rows, (0, " ".join(clean_words))], "toxic int, text string"), model
    )
    assert_rows(scored_df.select("toxic", "predicted"), [(0, 0), *[(1, 1)] * 4])


def test_scores_match_reference(frame, model):
    rng = random.Random(4)
    edge_cases = [
        None,
        "",
        "?!",
        "a",
        "m o p z u c k",
        "Blork muz.",
        "fub-zark",
        "x" * 40,
        "中文" * 20,
    ]
    texts = [make_text(rng, n % 2 == 1) for n in range(60)] + [
        *edge_cases,
        "mop\nzuck",
        "fu bzxark",
    ]
    scored_df = score_toxicity(
        frame(enumerate(texts), "number int, text string"), model
    )
    assert_rows(
        scored_df.select("number", "score"),
        enumerate(reference_scores(model, texts)),
        tolerance=1e-4,
    )


def test_repeated_letters_are_not_toxic(model):
    letters = sorted(set("".join(INSULTS)))
    assert (
        ToxicityScorer(model)
        .margins([(a + b) * 12 for a in letters for b in letters])
        .max()
        < 0
    )


def test_detects_obfuscated_and_diluted_insults_in_held_out_data(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    model = build_toxicity_model(
        spark, read_table(spark, dataset_dir, "documents"), dataset_dir
    )
    table = pq.read_table(dataset_dir / "documents.parquet").join(
        pq.read_table(dataset_dir / "labels.parquet"), "doc_id"
    )
    held_out = [
        row
        for row in table.sort_by("doc_id").to_pylist()
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    clean, toxic = (
        [row["text"] for row in held_out if row["toxic"] == label] for label in (0, 1)
    )
    scorer = ToxicityScorer(model)
    rng = random.Random(0)
    assert np.mean(scorer.margins(clean) >= 0) <= 0.02

    def insert_chars(word: str, chars: list[str]) -> str:
        for char in chars:
            i = rng.randrange(1, len(word))
            word = word[:i] + char + word[i:]
        return word

    def compute_recall(obfuscate) -> float:
        texts = [
            re.sub(
                rf"\b({'|'.join(model.insults)})\b",
                lambda match: obfuscate(match[0]),
                text,
            )
            for text in toxic
        ]
        return np.mean(scorer.margins(texts) >= 0)

    assert compute_recall(lambda word: insert_chars(word, [" "])) >= 0.8
    assert (
        compute_recall(
            lambda word: insert_chars(word, rng.choices(string.ascii_lowercase, k=2))
        )
        >= 0.8
    )
    clean_words = " ".join(
        text for text, margin in zip(clean, scorer.margins(clean)) if margin < 0
    ).split()[:2000]
    assert scorer.margins([" ".join(clean_words)]) < 0
    assert (
        np.mean(scorer.margins([" ".join([*clean_words, text]) for text in toxic]) >= 0)
        >= 0.9
    )


def test_handles_edge_case_rows(on_odd_rows, model):
    rows = on_odd_rows(lambda docs: score_toxicity(docs, model), replaced="score")
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert all(row.score == 0 for row in rows if not (row.text or "").strip())


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no_labels", "only_clean"])
def test_score_is_zero_without_toxic_training_examples(frame, labels):
    docs = frame([(1, "blorkmuz")], "doc_id bigint, text string")
    assert (
        score_toxicity(docs, train_toxicity(docs, frame(labels, LABEL_SCHEMA)))
        .first()
        .score
        == 0
    )
