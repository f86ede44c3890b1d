"""Tests for row keys, cumulative offsets, training samples and connected components."""

import random
from itertools import accumulate

from pyspark.sql.functions import col

from panelmill.llm.support.components import STARS_SCHEMA, connected_components
from panelmill.llm.support.offsets import with_offsets
from panelmill.llm.support.rows import KeyedTable, filter_by_keys, sanitize_text
from panelmill.llm.support.training import sample_labelled_texts
from panelmill.operators.lookup import ROWS_PER_TASK_SETTING
from tests.support import LARGE_DATA_SETTINGS, assert_rows, settings


def test_keys_are_ordered_by_id_with_nulls_last(frame):
    keyed = KeyedTable(frame([("b",), (None,), ("a",), ("b",)], "name string"), "name")
    assert_rows(
        keyed.select(name=col("name")), [(1, "a"), (2, "b"), (3, "b"), (4, None)]
    )


def test_filter_by_keys_distinguishes_adjacent_and_boundary_keys(frame):
    listed = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    unlisted = [-64, -2, 1, 62, 64, 127]
    df, keys_df = (
        frame([(key,) for key in keys], "key long")
        for keys in (listed + unlisted, listed * 2)
    )
    assert sorted(row.key for row in filter_by_keys(df, keys_df).collect()) == listed
    assert (
        sorted(row.key for row in filter_by_keys(df, keys_df, listed=False).collect())
        == unlisted
    )


def test_sanitize_text_replaces_invalid_utf8(frame):
    assert (
        frame([(b"a\xffb",)], "raw binary").select(sanitize_text("raw")).first()[0]
        == "a�b"
    )


def test_offsets_are_running_totals_regardless_of_partitioning(spark):
    df = spark.range(300).selectExpr(
        "id AS key", "int(id % 3 > 0) AS kind", "id % 7 + 1 AS size"
    )
    rows = with_offsets(df, ["kind"], col("size"), 300, seed=1).collect()
    for kind in (0, 1):
        group = sorted((row.offset, row.size) for row in rows if row.kind == kind)
        assert [offset for offset, _ in group] == [
            0,
            *accumulate(size for _, size in group[:-1]),
        ]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            with_offsets(df.repartition(5), ["kind"], col("size"), 300, seed=1), rows
        )


def test_sample_is_bounded_deterministic_and_retains_rare_label(spark):
    texts = spark.range(2000).selectExpr(
        "id", "repeat(lpad(string(id), 10, '0'), if(id = 3, 1000, 1)) AS text"
    )
    labels = spark.range(2000).selectExpr(
        "id", "CASE WHEN id < 10 THEN 'rare' WHEN id < 1900 THEN 'usual' END AS label"
    )
    sample = sample_labelled_texts(texts, labels, max_rows=100, max_bytes=600)
    assert (len(sample), sample["label"].to_pylist().count("rare")) == (60, 9)
    assert (
        sample_labelled_texts(texts.repartition(3), labels.repartition(5), 100, 600)
        == sample
    )


def test_connected_components_of_long_paths_with_small_partitions(spark, frame):
    shuffled = random.Random(0).sample(range(100, 140), 40)
    links = [*zip(range(39), range(1, 40)), *zip(shuffled, shuffled[1:])]
    stars = [(node, min(link)) for link in links for node in link]
    with settings(spark, {ROWS_PER_TASK_SETTING: "30"}):
        components_df = connected_components(frame(stars, STARS_SCHEMA))
    assert_rows(
        components_df,
        [*[(node, 0) for node in range(40)], *[(node, 100) for node in shuffled]],
    )
