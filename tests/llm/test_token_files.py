"""Tests for grammar compression, token encoding and token files against the reference tokenizer output."""

import os
import random
from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelmill.llm.kernels.encoding import TokenEncoder
from panelmill.llm.kernels.grammar import MIN_OCCURRENCES, compress
from panelmill.llm.token_files import (
    read_token_files,
    read_token_range,
    resolve_tokenizer_path,
    write_token_files,
)
from tests import support
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, generate_text

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def reference_token_ids(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=80),
    st.integers(1, 12),
    st.data(),
)
def test_grammar_round_trips_any_token_range(pattern, repeats, data):
    tokens = np.array(pattern * repeats, np.uint32)
    grammar = compress(tokens)
    start, stop = (data.draw(st.integers(0, len(tokens) + 2)) for _ in range(2))
    assert grammar.tokens().tolist() == tokens.tolist()
    assert grammar.tokens(start, stop).tolist() == tokens[start:stop].tolist()


def test_builds_nested_rules_for_repeats_and_no_rules_for_noise():
    grammar = compress(np.full(1 << 16, 7, np.uint32))
    assert len(grammar.rules) + len(grammar.sequence) < 30 and grammar.lengths[
        :3
    ].tolist() == [2, 4, 8]
    noise = np.random.default_rng(0).permutation(5000).astype(np.uint32)
    assert len(compress(noise).rules) == 0
    assert len(compress(np.tile(noise, 20)).sequence) < 1000


def test_compresses_repeated_passage_in_mostly_unique_input():
    noise = np.random.default_rng(0).permutation(50_000).astype(np.uint32)
    tokens = np.concatenate(
        [np.append(part, noise[:200]) for part in np.split(noise[200:], 4)]
    )
    grammar = compress(tokens)
    assert (
        len(grammar.sequence) == 49_800 + 4
        and grammar.tokens().tolist() == tokens.tolist()
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 30), st.integers(1, 3000), st.integers(0, 1000))
def test_compression_replaces_all_frequent_pairs(n_symbols, length, seed):
    tokens = np.random.default_rng(seed).integers(
        n_symbols, size=length, dtype=np.uint32
    )
    grammar = compress(tokens)
    counts = Counter()
    last_index = {}
    for i, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if last_index.get(pair) != i - 1:
            counts[pair], last_index[pair] = counts[pair] + 1, i
    assert (
        max(counts.values(), default=0) < MIN_OCCURRENCES
        and grammar.tokens().tolist() == tokens.tolist()
    )


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    fragments = [
        *"     \n\n\t\r..,,'é×÷ßя中क1\0\x1c\x85\xa0 　\U0001d538",
        "'s",
        "word",
        "x" * 23,
        "<|endoftext|>",
    ]
    encoder = TokenEncoder(
        resolve_tokenizer_path(name).read_text(encoding="utf-8"), capacity=4000
    )
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, texts)


@needs_tokenizers
def test_token_files_preserve_document_order_and_support_range_reads(
    spark, frame, tmp_path
):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(80)) for _ in range(300)]
    docs = frame(rng.sample(list(enumerate(texts)), 300), "doc_id bigint, text string")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            docs,
            tmp_path,
            resolve_tokenizer_path("byte_bpe_50k.json"),
            2,
            shard_tokens=1500,
        )
    assert manifest.count() > manifest.select("file").distinct().count() > 1

    expected = [[*ids, 2] for ids in reference_token_ids("byte_bpe_50k.json", texts)]
    rows = sorted(read_token_files(spark, tmp_path).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]
    parts = sorted(read_token_range(spark, tmp_path, 1234, 7001).collect())
    assert parts[0].start == 1234
    assert (
        list(chain.from_iterable(part.ids for part in parts))
        == list(chain.from_iterable(expected))[1234:7001]
    )


@needs_tokenizers
def test_handles_edge_case_rows_and_empty_table(spark, frame, tmp_path):
    docs = frame(edge_case_rows(), DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS part"
    )
    for name, df in (("odd", docs), ("empty", frame([], DOCUMENT_SCHEMA))):
        write_token_files(
            df, tmp_path / name, resolve_tokenizer_path("byte_bpe_50k.json"), 2
        )
    assert read_token_files(spark, tmp_path / "empty").collect() == []

    rows = sorted(
        read_token_files(spark, tmp_path / "odd").collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [-7, 1, 2, 3, 4, 4, 4, 2**62, None, None]
    expected = zip(
        edge_case_rows(),
        reference_token_ids(
            "byte_bpe_50k.json", [row[1] or "" for row in edge_case_rows()]
        ),
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter((row[0], *ids, 2) for row, ids in expected)
    n_bytes = sum(
        path.stat().st_size for path in Path(tmp_path, "odd", "files").iterdir()
    )
    assert n_bytes < 1.5 * sum(row.n_tokens for row in rows)
