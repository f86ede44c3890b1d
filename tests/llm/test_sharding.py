"""Tests for shard assignment by balanced label propagation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import array, col, length

from panelmill.llm.sharding import assign_shards, build_group_links
from tests.support import assert_rows

LINK_SCHEMA = "a bigint, b bigint"


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_group_links_form_star_graphs(frame):
    docs = frame(
        [
            (3, ["x", "y"]),
            (1, ["x", None]),
            (2, ["x", None]),
            (4, ["y"]),
            (None, ["x"]),
            (5, None),
        ],
        "doc_id int, g array<string>",
    )
    assert_rows(build_group_links(docs, col("g")), [(2, 1), (3, 1), (4, 3)])


def test_colocates_small_groups_and_splits_oversized_group_to_balance_load(frame):
    rng = random.Random(0)
    groups = ["huge"] * 700 + [f"small {i // 5}" for i in range(300)] + [None] * 1000
    rng.shuffle(groups)
    docs = frame(
        [(n, group, rng.randint(1, 50)) for n, group in enumerate(groups)],
        "doc_id long, g string, size int",
    )
    rows = assign_shards(
        docs, build_group_links(docs, array("g")), 6, weight="size"
    ).collect()
    loads = Counter()
    shards_by_group = defaultdict(set)
    for row in rows:
        loads[row.shard] += row.size
        shards_by_group[row.g].add(row.shard)
    assert len(rows) == 2000 and all(
        abs(loads[shard] - loads.total() / 6) <= 50 for shard in range(6)
    )
    assert sum(len(shards_by_group[f"small {i}"]) == 1 for i in range(60)) >= 55
    assert_contiguous_slots(rows)


def test_full_shards_swap_documents_to_reduce_edge_cut(frame):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 803)
    links = [
        pair
        for start in range(0, 803, 10)
        for pair in combinations(ids[start : start + 10], 2)
    ]
    docs = frame([(doc_id,) for doc_id in ids], "doc_id bigint")
    rows = assign_shards(docs, frame(links, LINK_SCHEMA), 4).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sorted(Counter(shard_by_doc.values()).values()) == [200, 201, 201, 201]
    # Random shard assignment would cut three quarters of the links.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.3 * len(links)


def test_label_propagation_converges_to_local_optimum(frame):
    rng = random.Random(2)
    neighbour_shards = defaultdict(list)
    links = rng.sample(list(combinations(range(300), 2)), 330)
    docs = frame([(doc_id,) for doc_id in range(1000)], "doc_id bigint")
    shard_by_doc = {
        row.doc_id: row.shard
        for row in assign_shards(docs, frame(links, LINK_SCHEMA), 4).collect()
    }
    for a, b in links:
        neighbour_shards[a].append(shard_by_doc[b])
        neighbour_shards[b].append(shard_by_doc[a])
    assert all(
        shards.count(shard_by_doc[doc_id]) == max(Counter(shards).values())
        for doc_id, shards in neighbour_shards.items()
    )


def bisect_documents(
    frame, links: list[tuple]
) -> tuple[frozenset, dict[frozenset, int]]:
    """Split 14 documents into two shards; return the IDs in shard 0 and the cut size of every balanced split."""
    rows = assign_shards(
        frame(zip(range(14)), "doc_id bigint"), frame(links, LINK_SCHEMA), 2
    ).collect()
    cut_sizes = {
        frozenset(half): sum((a in half) != (b in half) for a, b in links)
        for half in combinations(range(14), 7)
    }
    return frozenset(row.doc_id for row in rows if row.shard == 0), cut_sizes


def test_small_star_graphs_reach_minimum_bisection(frame):
    shard, cut_sizes = bisect_documents(
        frame, [(1, 0), (2, 0), (4, 3), (5, 3), (7, 6), (9, 8)]
    )
    assert cut_sizes[shard] == min(cut_sizes.values())


def test_cliques_competing_for_one_shard_end_with_no_feasible_move(frame):
    links = [
        *combinations(range(4), 2),
        *combinations(range(4, 8), 2),
        (3, 4),
        (0, 8),
        (7, 9),
    ]
    shard, _ = bisect_documents(frame, links)
    link_gains = {(a, b): 1 if (a in shard) != (b in shard) else -1 for a, b in links}
    gains = {
        doc: sum(gain for link, gain in link_gains.items() if doc in link)
        for doc in range(10)
    }
    target_sides = {doc not in shard for doc, gain in gains.items() if gain > 0}
    # Any remaining positive-gain moves must target the same shard, which is already full of linked documents.
    assert len(target_sides) <= 1 and all(
        sum((doc in shard) == side for doc in gains) == 7 for side in target_sides
    )


def test_handles_edge_case_rows_and_links(on_odd_rows, frame):
    links = frame([(1, 2), (2, 1), (3, 3), (None, 1), (4, 12345), (4, -7)], LINK_SCHEMA)
    rows = on_odd_rows(
        lambda docs: assign_shards(docs, links, 16, length("text"), max_passes=1),
        replaced="shard",
    )
    assert all(0 <= row.shard < 16 for row in rows)
    assert_contiguous_slots(rows)
