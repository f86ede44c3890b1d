"""Tests for literal multi-phrase search against a regex reference."""

import random
import re

import pytest

from panelmill.operators import phrases
from panelmill.operators.filters import search_any
from panelmill.operators.phrases import count_phrases, search_phrases
from panelmill.plans.conform import Sources
from panelmill.settings import SUPPLY_PHRASES, Scope
from panelmill.sources.tables import LandedTables
from tests.support import assert_rows, executed_plan

# Includes letters with irregular Unicode case mappings, as well as regex metacharacters.
LETTERS = "abAB .*(éÉßẞſsKkİiıIσςΣ\U00010400\U00010428"


def test_search_with_ten_thousand_phrases_matches_regex(frame):
    rng = random.Random(0)
    search_terms = [
        "".join(rng.choices(LETTERS, k=rng.randint(5, 9))) for _ in range(10_000)
    ]
    df = frame(
        [(None,), ("",), *(("".join(rng.choices(LETTERS, k=25)),) for _ in range(400))],
        "`a.b` string",
    )
    matched_df = search_phrases(df, "a.b", search_terms)
    expected = search_any(df, "a.b", list(map(re.escape, search_terms))).collect()
    assert 50 < len(expected) < 350 and "Exchange" not in executed_plan(matched_df)
    assert_rows(matched_df, expected)


@pytest.mark.parametrize("few", [8, -1], ids=["pattern", "automaton"])
@pytest.mark.parametrize(
    ("wanted", "found"),
    [([], []), (["", "x"], ["", "a.C", "abc"]), ([".c", ".c"], ["a.C"])],
)
def test_regex_and_automaton_agree_on_edge_cases(
    frame, monkeypatch, few, wanted, found
):
    monkeypatch.setattr(phrases, "FEW_PHRASES", few)
    df = frame([(None,), ("",), ("a.C",), ("abc",)], "text string")
    assert_rows(search_phrases(df, "text", wanted), zip(found))


def test_counts_all_occurrences_for_each_case_variant(frame):
    df = frame([(1, "Banana band"), (2, None), (3, "none")], "id int, text string")
    counts_df = count_phrases(df, "text", ["ana", "ANA", "ana", "ban", "", "bandit"])
    assert_rows(counts_df.drop("text"), [(1, "ana", 2), (1, "ANA", 2), (1, "ban", 2)])
    assert executed_plan(counts_df).count("phrase_search(") == 1


def test_scope_supports_large_phrase_lists(spark, made_up_dir):
    tables = LandedTables(spark, made_up_dir)
    search_terms = (*SUPPLY_PHRASES, *(f"absent {i}" for i in range(5000)))
    matched_df = Sources(tables, Scope(supply_phrases=search_terms)).supply_indicators()
    assert_rows(matched_df, Sources(tables).supply_indicators().collect())
