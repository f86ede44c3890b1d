"""Tests for quality signals and boilerplate line removal against a pure-Python reference."""

import random
import re
from collections import Counter

from panelmill.llm.quality import SIGNALS, QualityThresholds, apply_quality_rules
from tests.llm.corpus import generate_text
from tests.support import assert_rows, executed_plan

TEXT_SCHEMA = "doc_id bigint, text string, source string"


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_signals(text: str | None) -> tuple:
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_and_removed_lines_match_reference(frame):
    rng = random.Random(0)
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.02)
    fragments = [*"aaab     \n\n\t\r\x0b#<É\xa0", "A ", "7", "12", "a b a b a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(600)]
    rows = [
        (doc_id, text, rng.choice(["x", "x", "y", None]))
        for doc_id, text in enumerate(texts)
    ]

    def normalize(line: str) -> tuple:
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    distinct_docs = {(text, host) for _, text, host in rows}
    docs_per_host = Counter(host for _, host in distinct_docs)
    doc_freq = Counter(
        (host, line)
        for text, host in distinct_docs
        for line in {*map(normalize, text.split("\n"))}
        if line
    )
    expected = []
    for doc_id, text, host in rows:
        clean_lines = [
            line
            for line in text.split("\n")
            if doc_freq[host, normalize(line)] <= max(2, 0.02 * docs_per_host[host])
        ]
        expected.append(
            (
                doc_id,
                *reference_signals(text),
                text.count("\n") + 1 - len(clean_lines),
                "\n".join(clean_lines),
            )
        )
    result_df = apply_quality_rules(frame(rows, TEXT_SCHEMA), thresholds)
    assert_rows(
        result_df.select("doc_id", *SIGNALS, "n_removed_lines", "clean_text"), expected
    )


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(frame, any_scale):
    rng = random.Random(1)
    footer = "Page {} of our site, where  ALL rights are most firmly reserved"
    bodies = [generate_text(rng, 20) for _ in range(8)]
    rows = [
        (doc_id, f"{bodies[doc_id]}\n\n{footer.format(doc_id)}", "big")
        for doc_id in range(3)
    ]
    rows.append((3, f"{footer.format(3).lower()}\nHardly anything else", "big"))
    rows += [
        (doc_id, f"{bodies[doc_id]}\n{footer.format(doc_id)}", "small")
        for doc_id in range(4, 7)
    ]
    rows.append((7, " ".join([bodies[7]] * 2), "small"))
    result_df = apply_quality_rules(frame(rows, TEXT_SCHEMA))
    assert_rows(
        result_df.select(
            "doc_id", "clean_text", "n_removed_words", "base_failed", "depleted", "kept"
        ),
        [
            *[
                (doc_id, f"{bodies[doc_id]}\n", 12, False, False, True)
                for doc_id in range(3)
            ],
            (3, "Hardly anything else", 12, False, True, False),
            *[(doc_id, text, 0, False, False, True) for doc_id, text, _ in rows[4:7]],
            (7, rows[7][1], 0, True, False, False),
        ],
    )
    assert not re.search("Python|Arrow", executed_plan(result_df))


def test_duplicate_texts_count_as_one_document(frame):
    rng = random.Random(2)
    footer = "Follow us for more"
    bodies = [generate_text(rng, 20) for _ in range(4)]
    rows = [(doc_id, f"{body}\n{footer}", "x") for doc_id, body in enumerate(bodies)]
    rows += [rows[0]] * 5 + [(doc_id, *rows[1][1:]) for doc_id in range(10, 30)]
    result_df = apply_quality_rules(frame(rows, TEXT_SCHEMA)).select(
        "doc_id", "clean_text", "kept"
    )
    assert_rows(
        result_df, [(doc_id, text.split("\n")[0], True) for doc_id, text, _ in rows]
    )


def test_handles_edge_case_rows(on_odd_rows):
    for row in on_odd_rows(apply_quality_rules, replaced="n_words"):
        assert tuple(row[name] for name in SIGNALS) == reference_signals(row.text)
        assert row.kept == (row.n_words >= 10) and row.clean_text == (row.text or "")
