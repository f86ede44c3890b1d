"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from panelmill.llm import near_duplicates
from panelmill.llm.kernels.minhash import SimilarityConfig
from panelmill.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import words
from tests.support import assert_rows, work_done

TEXT_SCHEMA = "doc_id bigint, text string"


def shingle_set(text: str | None) -> set:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def all_pairs_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
            and component[a] != component[b]
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("block_nodes", [512, 12], ids=["one_block", "many_blocks"])
def test_groups_match_all_pairs_reference(frame, block_nodes):
    rng = random.Random(0)
    base = words(rng, 150)
    template = words(rng, 90)
    at_threshold = words(rng, 24)
    edit_chain = [words(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        base,
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)),
        *edit_chain,
    ]
    texts += [template + words(rng, rng.randint(4, 14)) for _ in range(60)]
    texts += [
        at_threshold,
        at_threshold[:21],
        at_threshold[4:],
        ["One", "two"],
        ["one\ttwo"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    rng.shuffle(texts)
    rows = [(i * 3, " ".join(text)) for i, text in enumerate(texts)]
    result_df = find_near_duplicates(
        frame(rows, TEXT_SCHEMA),
        SimilarityConfig(threshold=0.85),
        block_nodes=block_nodes,
    )
    assert_rows(result_df.drop("text"), all_pairs_groups(rows, 85))


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Record the node count of every tile processed during the test."""
    tile_sizes = []

    def record_tile_sizes(tiles, *args, original=near_duplicates._mergers):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_mergers", record_tile_sizes)
    return tile_sizes


def test_large_duplicate_group_scales_linearly_with_bounded_tiles(frame, sizes):
    rng = random.Random(1)
    base = words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 1))) for doc_id in range(2000)
    ]
    outliers = [
        (doc_id, " ".join(base[:150] + words(rng, 10))) for doc_id in range(2000, 2010)
    ]
    result_df = find_near_duplicates(
        frame(rows + outliers, TEXT_SCHEMA), block_nodes=50
    )
    assert_rows(result_df.groupBy("component_id").count(), [(0, 2000), (2000, 10)])
    assert sum(sizes) < 5 * len(rows) and max(sizes) < 300


def test_templated_pages_scale_linearly_without_missing_duplicates(frame, sizes):
    rng = random.Random(3)
    template = words(rng, 104)
    pages = [template + [f"page{i}word{j}" for j in range(17)] for i in range(600)]
    # With four more words in common, two pages share exactly 104 of 130 shingles. With three they are just below the threshold.
    pages += [
        page[: 107 + i % 2] + words(rng, 14 - i % 2)
        for i, page in enumerate(pages[:60])
    ]
    rows = [(doc_id, " ".join(page)) for doc_id, page in enumerate(pages)]
    expected = all_pairs_groups(rows, 80)
    assert sum(not is_kept for *_, is_kept in expected) == 30
    assert_rows(
        find_near_duplicates(frame(rows, TEXT_SCHEMA), block_nodes=20).drop("text"),
        expected,
    )
    assert sum(sizes) < 4 * len(rows)


def make_form_pages(n_pages: int, words_per_field: int) -> list[tuple]:
    """Generate pages from a form with 16 fields of 6 possible values each, so even the rarest shingles are frequent."""
    rng = random.Random(4)
    labels = [" ".join(words(rng, words_per_field)) for _ in range(16)]
    return [
        (doc_id, " ".join(f"{label} value{rng.randrange(6)}" for label in labels))
        for doc_id in range(n_pages)
    ]


def test_form_page_groups_match_all_pairs_reference(frame):
    rows = make_form_pages(500, words_per_field=20)
    expected = all_pairs_groups(rows, 80)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 490
    assert_rows(
        find_near_duplicates(frame(rows, TEXT_SCHEMA), block_nodes=12).drop("text"),
        expected,
    )


def test_shuffle_bytes_scale_linearly_with_form_pages(spark, frame):
    shuffle_bytes = []
    for n_pages in (2000, 4000):
        with work_done(spark) as metrics:
            find_near_duplicates(
                frame(make_form_pages(n_pages, words_per_field=12), TEXT_SCHEMA)
            ).where("kept").count()
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert shuffle_bytes[1] <= 2.5 * shuffle_bytes[0]


def test_screen_tile_selects_only_sets_with_unpruned_candidates():
    rng, config = random.Random(5), SimilarityConfig()
    base = words(rng, 400)
    texts = [apply_random_edits(rng, base, n_edits) for n_edits in (0, 2, 40, 40)]
    signatures = np.array(
        [config.signature(config.shingles(" ".join(text).encode())) for text in texts]
    )
    assert config.screen_tile(signatures, np.arange(4), np.zeros(4)).tolist() == [
        True,
        True,
        False,
        False,
    ]
    assert not config.screen_tile(signatures, np.array([0, 0, 2, 3]), np.zeros(4)).any()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    config = SimilarityConfig(threshold, miss_probability=1e-3)
    n_bands, rows_per_band = config.bands
    prune_probability = sum(
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        for n, min_matches in zip(range(32, 257, 32), config.least_matches, strict=True)
        for m in range(min_matches)
    )
    assert (1 - threshold**rows_per_band) ** n_bands + prune_probability <= 1e-3


def test_signatures_estimate_jaccard_and_prune_dissimilar_pairs():
    rng, config = random.Random(2), SimilarityConfig()
    base = words(rng, 400)
    shingle_sets = [
        config.shingles(" ".join(apply_random_edits(rng, base, n_edits)).encode())
        for n_edits in (0, 5, 40)
    ]
    signatures = np.array([config.signature(shingles) for shingles in shingle_sets])
    for shingles, signature in zip(shingle_sets, signatures):
        jaccard = len(np.intersect1d(shingle_sets[0], shingles)) / len(
            np.union1d(shingle_sets[0], shingles)
        )
        assert abs((signature == signatures[0]).mean() - jaccard) < 0.1
    assert config.survivors(signatures[0], signatures, np.array([1, 2])).tolist() == [1]


def test_handles_edge_case_rows(on_odd_rows):
    rows = on_odd_rows(find_near_duplicates, replaced="kept")
    assert all(row.component_id == row.doc_id for row in rows)
    assert [(row.doc_id, row.lang) for row in rows if not row.kept] == [(4, "en")]
    assert all(row.n_shingles == len(shingle_set(row.text)) for row in rows)
