"""Test benchmark decontamination against brute-force alignment. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from panelmill.llm import decontamination
from panelmill.llm.decontamination import drop_contaminated, find_contamination
from panelmill.llm.kernels import qgrams
from panelmill.llm.kernels.qgrams import HashedCorpus, PassageIndex, MatchConfig
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import assert_rows, work_done

ITEMS = "item_id bigint, text string"
TEXTS = "doc_id bigint, text string"


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, using the full DP table."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        candidate_costs = np.append(
            row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return int(costs.min())


def brute_force_contamination(texts: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compute the expected `find_contamination` output at the default tolerance by aligning full passages and texts."""

    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    def get_match_distances(item: str, text: str) -> list[int]:
        if len(item) < 24:
            return [0] if item and f" {item} " in f" {text} " else []
        passages = [
            item[start : start + 64]
            for start in {*range(0, len(item) - 64, 16), max(len(item) - 64, 0)}
        ]
        max_edits = min(int(0.08 * len(item[:64])), len(item[:64]) // 9 - 1)
        # Prefilter for speed: each edit affects at most one of a passage's non-overlapping q-grams.
        candidates = [
            p
            for p in passages
            if sum(qgram not in text for qgram in re.findall(".{8}", p)) <= max_edits
        ]
        return [
            distance
            for p in candidates
            if (distance := min_substring_edit_distance(p, text)) <= max_edits
        ]

    report, items = [], [(item_id, normalize(item)) for item_id, item in items]
    for doc_id, text in ((doc_id, normalize(text)) for doc_id, text in texts):
        item_distances = [
            (item_id, get_match_distances(item, text)) for item_id, item in items
        ]
        matches = sorted(
            (-len(edits), min(edits), item_id)
            for item_id, edits in item_distances
            if edits
        )
        best_match = (
            (matches[0][2], -matches[0][0], matches[0][1]) if matches else (None,) * 3
        )
        report.append((doc_id, bool(matches), len(matches), *best_match))
    return report


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("alphabet", "hits_at_once"), [("ab", 1 << 20), ("abcd", 1 << 20), ("abc", 200)]
)
def test_qgram_filter_has_no_false_negatives_and_banded_distance_is_exact(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    config = MatchConfig(
        passage_length=30, stride=10, edit_rate=0.17, q=5, min_length=12
    )

    def random_string(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    items = [random_string(length) for length in (5, 12, 20, 30, 47, 60)]
    quotes = [
        apply_random_edits(rng, rng.choice(items[1:]), rng.randrange(9), alphabet)
        for _ in range(100)
    ]
    texts = [
        "",
        *(
            random_string(rng.choice([0, 40]))
            + quote
            + random_string(rng.choice([0, 40]))
            for quote in quotes
        ),
    ]
    expected = []
    for text_idx, text in enumerate(texts):
        for item_idx, item in list(enumerate(items))[1:]:
            starts = {*range(0, len(item) - 30, 10), max(len(item) - 30, 0)}
            max_edits = min(int(0.17 * len(item[:30])), len(item[:30]) // 5 - 1)
            distances = [
                min_substring_edit_distance(item[start : start + 30], text)
                for start in starts
            ]
            if min(distances) <= max_edits:
                expected.append(
                    [
                        text_idx,
                        item_idx,
                        sum(distance <= max_edits for distance in distances),
                        min(distances),
                    ]
                )
    assert (
        len(expected) > 30
        and PassageIndex(items, config).search(HashedCorpus(texts, config)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "block_chars", [500_000, 500], ids=["one_block", "several_blocks"]
)
def test_detects_exact_and_modified_quotes_and_keeps_clean_documents(
    frame, block_chars
):
    rng = random.Random(1)
    items = [generate_text(rng, 40) for _ in range(4)]
    quotes = [
        items[0],
        items[1].upper().replace(" ", " ,\n"),
        apply_random_edits(rng, items[2], 12, "xyz"),
        items[3][50:140],
    ]
    contaminated_rows = [
        (doc_id, f"{generate_text(rng, 3000)} {quote}")
        for doc_id, quote in enumerate(quotes)
    ]
    clean_rows = [
        (doc_id, generate_text(rng, 300) + " " + items[0][:30])
        for doc_id in range(10, 30)
    ]
    docs = frame(contaminated_rows + clean_rows, TEXTS)
    benchmark = frame(enumerate(items), ITEMS)
    actual = find_contamination(docs, benchmark, block_chars=block_chars)
    assert_rows(
        actual.where("contaminated").select("doc_id", "closest_item", "n_items"),
        [(n, n, 1) for n in range(4)],
    )
    assert_rows(drop_contaminated(docs, benchmark, block_chars=block_chars), clean_rows)


def test_short_items_match_on_word_boundaries(frame):
    question = "下列哪一项是中国古代四大发明之一请选出正确项"
    benchmark = frame([(1, "Who wrote Moby Dick?"), (2, question), (3, "2+2=?")], ITEMS)
    contaminated = {
        "Who wrote Moby Dick?": 1,
        "Quiz: WHO wrote\n'Moby-Dick'!": 1,
        "2 + 2": 3,
    }
    contaminated |= {question: 2, f"考题{question}如下": 2}
    clean = dict.fromkeys(
        [
            "Who wrote Moby Dickens?",
            "Who wrote Moby Duck?",
            question[:-1],
            "12+2=?",
            "2+22",
        ]
    )
    actual = find_contamination(
        frame(enumerate(contaminated | clean), TEXTS), benchmark
    )
    assert dict(actual.select("text", "closest_item").collect()) == contaminated | clean


@pytest.mark.parametrize(
    ("block_chars", "broadcast_bytes"),
    [(500_000, 1 << 20), (100, 400)],
    ids=["whole", "parts"],
)
def test_matches_brute_force_alignment(
    frame, monkeypatch, block_chars, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    items = [generate_text(rng, n_words) for n_words in (1, 2, 3, 4, 6, 9, 14, 20, 20)]
    pairs = [rng.sample(items[1:], 2) for _ in range(60)]
    quotes = [
        " ".join(
            apply_random_edits(rng, item, rng.randrange(3) ** 2, "xy ") for item in pair
        )
        for pair in pairs
    ]
    texts = [
        (doc_id, f"{generate_text(rng, 9)} {quote} {generate_text(rng, 5)}")
        for doc_id, quote in enumerate(quotes)
    ]
    actual = find_contamination(
        frame(texts, TEXTS), frame(enumerate(items), ITEMS), block_chars=block_chars
    )
    assert_rows(
        actual.drop("text"), brute_force_contamination(texts, list(enumerate(items)))
    )


def test_multiple_benchmark_blocks_do_not_add_corpus_scans(spark, frame, tmp_path):
    rng, rows_read = random.Random(3), []
    frame(
        [(doc_id, generate_text(rng, 3)) for doc_id in range(5000)], TEXTS
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    benchmark = frame([(n, generate_text(rng, 40)) for n in range(30)], ITEMS)
    for block_chars in (500_000, 300):
        with work_done(spark) as metrics:
            drop_contaminated(docs, benchmark, block_chars=block_chars).count()
        rows_read.append(metrics["rows_read"])
    assert rows_read[0] == rows_read[1] >= 5000


def test_handles_edge_case_rows_and_benchmark_items(on_odd_rows, frame):
    quote = edge_case_rows()[3][1]
    suffix = edge_case_rows()[8][1][-100:]
    benchmark = frame(
        [
            (8, quote),
            (8, quote),
            (9, quote),
            (None, suffix),
            (1, None),
            (2, ""),
            (3, "x"),
        ],
        ITEMS,
    )
    rows = on_odd_rows(
        lambda docs: find_contamination(docs, benchmark), replaced="edits"
    )
    actual = sorted(
        (row.doc_id, row.n_items, row.closest_item, row.edits)
        for row in rows
        if row.contaminated
    )
    assert actual == [(-7, 1, None, 0), (4, 3, 8, 0), (4, 3, 8, 0), (2**62, 1, 3, 0)]


def test_empty_benchmark_keeps_all_documents(frame):
    assert_rows(
        drop_contaminated(
            frame([(1, "some text " * 20)], TEXTS), frame([], ITEMS)
        ).select("doc_id"),
        [(1,)],
    )


def test_rejects_edit_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="smaller q"):
        MatchConfig(edit_rate=0.2)
