"""Tests for proportionate-fair source mixing against a slot-by-slot reference scheduler."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmill.llm.kernels.deadlines import PeriodicSchedule
from panelmill.llm.mixing import (
    OTHER_SOURCES,
    compute_balanced_quotas,
    mix_sources,
    compute_period_slots,
    schedule_sources,
    to_integer_shares,
)
from tests import support

SOURCE_SCHEMA = "doc_id bigint, source string"


def make_corpus(**sizes: int) -> list[tuple]:
    return list(
        enumerate(source for source, size in sizes.items() for _ in range(size))
    )


def reference_schedule(
    weights: dict[str, Fraction], n_blocks: dict[str, int]
) -> list[str]:
    order, served = [], Counter()
    while True:
        released = [
            source
            for source in sorted(weights)
            if math.floor(served[source] / weights[source]) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((served[source] + 1) / weights[source]),
        )
        if served[source] == n_blocks[source]:
            return order
        order.append(source)
        served[source] += 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(shares):
    period = sum(shares)
    slots = compute_period_slots(shares)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, slots):
        assert all(
            abs(sum(slot < t for slot in source_slots) * period - share * t) < period
            for t in range(period)
        )


def test_converts_weights_to_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [1 / 3, 1 / 6]
    ) == [2, 1]
    assert (
        to_integer_shares([1, 1e-7]) == [10**7, 1]
        and to_integer_shares([1, 1e-300])[1] == 1
    )
    pi_share, e_share, unit_share = to_integer_shares([math.pi, math.e, 1])
    assert (pi_share / unit_share, e_share / unit_share) == (math.pi, math.e)


@pytest.mark.parametrize(
    "weights",
    [{"a": math.pi, "b": math.e, "c": 1.0}, {"a": 1.0, "b": 1e-7, "c": 1e-300}],
)
def test_long_period_weights_are_not_rounded(frame, weights):
    sizes = {"a": 300, "b": 200, "c": 100}
    total = sum(map(Fraction, weights.values()))
    stream = mix_sources(frame(make_corpus(**sizes), SOURCE_SCHEMA), weights).collect()
    assert [row.source for row in stream] == reference_schedule(
        {s: Fraction(w) / total for s, w in weights.items()}, sizes
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_schedule_matches_earliest_deadline_first(frame, block_size):
    sizes = {"a": 400, "b": 61, "c": 41}
    weights = {"a": Fraction(5, 10), "b": Fraction(3, 10), "c": Fraction(2, 10)}
    docs = frame(make_corpus(**sizes, unwanted=5), SOURCE_SCHEMA)
    target_weights = {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 9.0}
    rows = schedule_sources(docs, target_weights, block_size).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    assert [row.position for row in stream] == list(range(len(stream)))
    expected = reference_schedule(
        weights, {source: -(-size // block_size) for source, size in sizes.items()}
    )
    assert list(dict.fromkeys((row.slot, row.source) for row in stream)) == list(
        enumerate(expected)
    )
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == target_weights[row.source]
        for row in stream
    )
    assert len(rows) == 507 and all(
        row.slot is None for row in rows if row.source == "unwanted"
    )
    assert mix_sources(docs.repartition(3), target_weights, block_size).collect() == [
        row[:2] for row in stream
    ]


def test_balanced_quotas_downsample_only_large_sources(frame):
    docs = frame([*make_corpus(hot=60, warm=28, small=11), (99, None)], SOURCE_SCHEMA)
    quotas = compute_balanced_quotas(docs, keep_share=0.62)
    expected = {None: 1, "small": 11, "warm": 25, "hot": 25}
    assert (
        dict(quotas.collect())
        == Counter(row.source for row in mix_sources(docs, quotas).collect())
        == expected
    )
    # Plain weights set no budget, so the stream continues into a second period until the small source is due again.
    assert Counter(
        row.source for row in mix_sources(docs, expected).collect()
    ) == expected | {"warm": 27, "hot": 27}


@pytest.mark.parametrize(
    ("sizes", "keep_share", "block_size", "budget"),
    [
        ([50] * 20, 0.8, 1, 800),
        ([1000, 1010, 1020, 1030], 0.5, 1, 2030),
        ([1] * 100, 0.07, 1, 7),
        ([90, 31, 9], 0.5, 4, 65),
    ],
    ids=["equal", "nearly_equal", "singletons", "in_blocks"],
)
def test_quota_schedule_matches_budget_exactly(
    frame, sizes, keep_share, block_size, budget
):
    docs = frame(
        make_corpus(**{f"s{i}": size for i, size in enumerate(sizes)}), SOURCE_SCHEMA
    )
    rows = (
        schedule_sources(docs, compute_balanced_quotas(docs, keep_share), block_size)
        .where("selected")
        .collect()
    )
    assert sorted(row.position for row in rows) == list(range(budget))


def test_stream_ends_early_when_source_cannot_fill_quota(frame):
    quotas = frame([("a", 10), ("b", 10)], "source string, quota int")
    assert [
        row.source
        for row in mix_sources(
            frame(make_corpus(a=20, b=3), SOURCE_SCHEMA), quotas
        ).collect()
    ] == list("abababa")


def test_small_sources_are_pooled_under_other_sources(frame):
    docs = frame(
        make_corpus(hot=200, **{f"tiny{i}": 1 for i in range(100)}), SOURCE_SCHEMA
    )
    assert (
        mix_sources(docs, {OTHER_SOURCES: 10, "hot": 10})
        .select("source")
        .distinct()
        .count()
        == 101
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 4)), min_size=1, max_size=6),
    st.integers(1, 50),
)
def test_concatenated_segments_match_full_period(groups, step):
    schedule = PeriodicSchedule(groups)
    shares = [share for share, size in groups for _ in range(size)]
    order, served = [], schedule.trial(0, 0)
    for start, stop in pairwise([*range(0, schedule.length, step), schedule.length]):
        order += [
            first + n
            for _, first, _, _, length in schedule.runs(start, stop, served)
            for n in range(length)
        ]
        served = schedule.state_at(stop, served, schedule.trial(start, stop))
    assert [
        [slot for slot, source in enumerate(order) if source == n]
        for n in range(len(shares))
    ] == compute_period_slots(shares)


def test_long_tail_sources_are_fully_retained(frame):
    tail_sizes = {f"small{i}": 1 + i % 40 for i in range(4400)}
    docs = frame(make_corpus(hot=49_800, **tail_sizes), SOURCE_SCHEMA)
    counts = dict(
        mix_sources(docs, compute_balanced_quotas(docs))
        .groupBy("source")
        .count()
        .collect()
    )
    assert sum(counts.values()) == 112_000
    assert {source: counts.get(source) for source in tail_sizes} == tail_sizes


def test_distributed_quota_schedule_matches_earliest_deadline_first(spark, frame):
    sizes = {"a": 1, "b": 1, "c": 7, "d": 7, "e": 30, "f": 200, "g": 154}
    quotas = sizes | {"f": 136, "g": 137}
    docs = frame(make_corpus(**sizes), SOURCE_SCHEMA)
    with support.settings(
        spark,
        {
            "spark.panelmill.rowsPerTask": "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows = (
            schedule_sources(docs, compute_balanced_quotas(docs, keep_share=0.797))
            .where("selected")
            .collect()
        )
    expected = reference_schedule(
        {source: Fraction(quota, 319) for source, quota in quotas.items()}, sizes
    )
    assert sorted((row.position, row.source) for row in rows) == list(
        enumerate(expected[:319])
    )
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == quotas[row.source] / 319
        for row in rows
    )


def test_handles_edge_case_rows(on_odd_rows):
    rows = on_odd_rows(
        lambda docs: schedule_sources(
            docs, compute_balanced_quotas(docs, keep_share=1)
        ),
        replaced="slot",
    )
    assert sorted(row.position for row in rows) == list(range(len(rows)))
