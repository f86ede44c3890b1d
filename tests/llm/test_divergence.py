"""Test the source divergence audit against a reference implementation that uses dense term distributions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from panelmill.llm.divergence import Smoothing, audit_sources
from panelmill.llm.kernels.gustavson import SparseRows, compute_distance_corrections
from panelmill.llm.kernels.terms import TERM_PATTERN, count_terms
from tests import support
from tests.llm.conftest import EXTRA_COLUMNS
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, words
from tests.support import assert_rows, work_done


def dense_audit(
    rows: list[tuple], min_documents: int, n_terms: int = 50
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for _, text, lang, source in rows:
        terms = re.findall(TERM_PATTERN, (text or "").encode().lower().decode())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, counts_by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        shares = {}
        for source, counts in {
            **counts_by_source,
            None: sum(counts_by_source.values(), Counter()),
        }.items():
            total = sum(counts[term] + 5 for term in vocab)
            shares[source] = {
                term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab
            }
        q = shares.pop(None)
        for source, p in shares.items():
            distances = {
                other: sum(abs(p[t] - shares[other][t]) for t in vocab)
                for other in shares
                if other != source
            }
            terms = {
                t: p[t] - q[t]
                for t in vocab
                if counts_by_source[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, n_terms),
            ):
                ranking = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                report += [
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranking, 1)
                ]
    return report


def make_sparse_rows(excess: np.ndarray, baselines: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(excess)
    return SparseRows.of(baselines, rows, terms, excess[rows, terms] + baselines[rows])


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (7, 9), elements=st.sampled_from([0, 0, 0, 1, 4, 30])),
    arrays(np.int64, 7, elements=st.integers(1, 40)),
)
def test_corrected_baseline_distance_matches_dense_l1_distance(excess, baselines):
    dense = excess + baselines[:, None]
    corrections = compute_distance_corrections(
        make_sparse_rows(excess[:3], baselines[:3]),
        make_sparse_rows(excess[3:], baselines[3:]),
    )
    assert (
        corrections + 9 * abs(baselines[:3, None] - baselines[3:])
        == abs(dense[:3, None] - dense[3:]).sum(axis=2)
    ).all()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.text("aAzZ@[`{ 1\0\n\x7f\x85\xa0Éİ\u2003\U0001d538") | st.text(),
        )
    )
)
def test_byte_level_term_counts_match_regex_tokenization(rows):
    term_counts, doc_freqs = Counter(), Counter()
    for group, text in rows:
        keys = [
            (group, term)
            for term in re.findall(TERM_PATTERN, text.encode().lower().decode())
        ]
        term_counts.update(keys)
        doc_freqs.update(set(keys))
    actual = count_terms(
        pa.array([row[1] for row in rows], pa.string()),
        np.array([row[0] for row in rows], np.int64),
    )
    assert_rows(
        zip(*actual.to_pydict().values()),
        [(*key, n, doc_freqs[key]) for key, n in term_counts.items()],
    )


@pytest.mark.parametrize(
    ("block_groups", "limits"),
    [
        (1024, {}),
        (
            3,
            {
                "spark.panelmill.rowsPerTask": "40",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ),
    ],
    ids=["one_tile", "many_tiles"],
)
def test_audit_matches_dense_reference(spark, frame, block_groups, limits):
    rng = random.Random(0)
    vocab = [*words(rng, 60), "Éa", "éa", "ÉA", "\U0001d538", "￮", "x_y", "a1b"]
    sources = ["hot"] * 5 + [f"s{i}" for i in range(9)] + [None]
    rows = [
        (
            n,
            " ".join(rng.choices(vocab, k=rng.randrange(12))),
            rng.choice(["en", "en", None]),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    rows += [
        (1, "12 34", "en", "no terms"),
        (2, None, "en", "no text"),
        (3, "rare", "xx", "a"),
        (4, "once", "xx", "b"),
    ]
    with support.settings(spark, limits):
        actual = audit_sources(
            frame(rows, DOCUMENT_SCHEMA),
            Smoothing(min_documents=6),
            n_terms=8,
            block_groups=block_groups,
        )
        assert_rows(actual, dense_audit(rows, min_documents=6, n_terms=8))


def test_posting_pairs_are_not_shuffled(spark, frame):
    n_sources = 40
    text = " ".join(sorted(set(words(random.Random(1), 700)))[:500])
    with work_done(spark) as metrics:
        audit_sources(
            frame([(n, text, "en", str(n)) for n in range(n_sources)], DOCUMENT_SCHEMA)
        ).collect()
    assert metrics["rows_shuffled"] < 5 * n_sources * 500


def test_shares_are_exact_when_intermediate_values_exceed_int64(frame):
    counts = frame(
        [(10**15 + 1, 3 * 10**15 + 7, 10**8)], "n bigint, total bigint, n_terms bigint"
    )
    expected = 1 + 10**9 * (10**15 + 6) // (3 * 10**15 + 7 + 5 * 10**8)
    assert_rows(counts.select(Smoothing().share("n", "total")), [(expected,)])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(frame, rows):
    docs = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("extra") for name in (*EXTRA_COLUMNS, "term", "rank", "n")}
    )
    assert_rows(
        audit_sources(docs, Smoothing(min_documents=1)),
        dense_audit(rows, min_documents=1),
    )
