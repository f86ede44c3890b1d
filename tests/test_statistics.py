"""Quantiles, ranks, splits and correlations, validated against NumPy and pandas."""

import hashlib
import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, spark_partition_id

from panelmill.operators.correlation import pairwise_correlations
from panelmill.operators.quantiles import summarize
from panelmill.operators.ranking import (
    batch_keys,
    number_rows,
    number_within_groups,
    tile_index,
)
from panelmill.operators.sampling import holdout_split, kfold_assign, sample_per_group
from panelmill.operators.statistics import (
    describe_columns,
    estimate_distinct,
    group_median,
    value_range,
)
from tests.support import INF, NAN, assert_rows, executed_plan, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_summary_stats(values: list) -> tuple:
    finite = np.array(
        [value for value in values if value is not None and math.isfinite(value)]
    )
    if not len(finite):
        return len(values), 0, *[None] * 7
    stddev = float(finite.std(ddof=1)) if len(finite) > 1 else None
    quartiles = np.quantile(finite, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return (
        len(values) - len(finite),
        len(finite),
        float(finite.mean()),
        stddev,
        *quartiles,
    )


def test_summaries_are_exact_for_edge_case_distributions(frame, any_scale):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "constant": [0.1] * 50,
        "only missing": [None, NAN, INF, -INF],
        "around zero": [-0.0, 0.0, 5e-324, -5e-324, -1.0, 1.0, None],
        "one hot value": [7.0] * 100 + [rng.gauss(7, 0.01) for _ in range(200)],
        "many magnitudes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-100, 100) for _ in range(101)
        ],
        None: [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
    }
    df = frame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    assert_rows(
        summarize(df.repartition(5), ["key"]),
        [(key, *reference_summary_stats(values)) for key, values in groups.items()],
    )


def test_median_is_exact_when_values_share_one_bucket(frame, any_scale):
    values = [1.0 + step * 2**-50 for step in range(200)] + [1.001]
    assert group_median(
        frame([(value,) for value in values], "value double"), []
    ).collect() == [(values[100],)]


@examples(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.lists(strategies.none() | strategies.floats(-1e6, 1e6), min_size=1),
        min_size=5,
    )
)
def test_summaries_match_numpy(frame, groups):
    df = frame(
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, value double",
    )
    assert_rows(
        summarize(df, ["key"]),
        [(key, *reference_summary_stats(values)) for key, values in enumerate(groups)],
    )


def test_describe_columns_returns_one_row_per_numeric_column(frame):
    df = frame(
        [(n, "x", None) for n in (1, 2, 3, 4, 5, 100, None)],
        "`a.b` int, name string, empty double",
    )
    expected = [
        ("a.b", 1, 6, 19.166667, 39.625329, 1.0, 2.25, 3.5, 4.75, 100.0),
        ("empty", 7, 0, *[None] * 7),
    ]
    assert_rows(describe_columns(df), expected, tolerance=1e-7)
    assert value_range(df, ["a.b", "empty"]) == {"a.b": (1, 100), "empty": (None, None)}


def test_distinct_estimate_counts_empty_strings_but_not_nulls(frame):
    assert frame([("",), ("a",), ("a",), ("A",), (None,)], "text string").agg(
        estimate_distinct("text")
    ).first() == (3,)


def test_number_rows_splits_hot_key_across_range_partitions(spark, frame):
    rows = [("hot" if n % 3 else f"k{n % 7}", n) for n in range(600)]
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df, n_rows = number_rows(
            frame(rows, "key string, n int").repartition(7), ["key", "n"]
        )
    assert n_rows == 600
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


def test_each_group_is_numbered_from_one(spark, frame, any_scale):
    rows = [
        (key, n)
        for key, size in (("hot", 90), ("cold", 2), (None, 8))
        for n in range(size)
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(
            number_within_groups(frame(rows, "key string, n int"), ["key"], ["n"]),
            [(k, n, n + 1) for k, n in rows],
        )


@pytest.mark.parametrize(
    ("n_rows", "n_tiles"), [(12, 5), (10, 5), (3, 5), (1, 1), (101, 25)]
)
def test_tiles_are_balanced_with_larger_tiles_first(spark, n_rows, n_tiles):
    expected = [
        (int(n), index)
        for index, tile in enumerate(np.array_split(range(1, n_rows + 1), n_tiles))
        for n in tile
    ]
    assert_rows(
        spark.range(1, n_rows + 1).select("id", tile_index("id", n_rows, n_tiles)),
        expected,
    )


def test_batch_keys_preserves_order_across_chunks(spark):
    df = spark.range(10_001).selectExpr("id", "string(id) AS key").repartition(5)
    expected = [
        (n, len(keys), "+".join(map(str, keys)))
        for n, keys in enumerate(np.array_split(range(10_001), 2), 1)
    ]
    assert_rows(batch_keys(df, "key", ["id"], 2), expected)
    assert batch_keys(df, "key", ["id"], 2, max_keys=1000).agg(
        count("*"), F.max("n_keys")
    ).first() == (11, 910)


@pytest.mark.parametrize(("n_rows", "n_test"), [(11, 3), (15, 3), (1, 1), (0, 0)])
def test_holdout_split_has_exact_size_and_uses_hash_order(frame, n_rows, n_test):
    names = [f"Zoë {n}" for n in range(n_rows)]
    names_by_hash = sorted(
        names, key=lambda name: hashlib.md5(f"10:{name}".encode()).hexdigest()
    )
    split_df = holdout_split(
        frame([(name,) for name in names], "name string").repartition(3), "name"
    )
    assert_rows(
        split_df, [(name, index < n_test) for index, name in enumerate(names_by_hash)]
    )


def test_kfold_assigns_contiguous_folds(spark):
    folds = kfold_assign(spark.range(12).repartition(5), ["id"]).orderBy("id").collect()
    assert [row.fold for row in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_group_sample_is_partition_independent_and_limited_before_shuffle(spark):
    df = spark.range(3000).selectExpr("if(id < 4, 'small', 'hot') AS kind", "id")
    sample_df = sample_per_group(df, ["kind"], "id", 100)
    assert_rows(sample_df.groupBy("kind").count(), [("small", 4), ("hot", 100)])
    assert_rows(
        sample_per_group(df.repartition(3), ["kind"], "id", 100), sample_df.collect()
    )
    assert abs(sample_df.where("kind = 'hot'").agg(avg("id")).first()[0] - 1500) < 300
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in executed_plan(sample_df).splitlines()
    )


def test_correlations_use_pairwise_complete_observations(spark, frame):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(120, 3)), columns=["a", "b", "far"]).mask(
        rng.random((120, 3)) < 0.3
    )
    pdf["far"] += 1e6
    pdf["twin"] = pdf.a
    pdf["constant beside a"] = np.where(pdf.a.notna(), 0.1, rng.normal(size=120))
    pdf["rare"] = [1.0, 2.0] + [NAN] * 118
    counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    correlations = pdf.corr().astype(object).where(pdf.corr().notna(), None)
    expected = [
        (a, b, counts.iat[a, b], correlations.iat[a, b])
        for a in range(6)
        for b in range(a + 1, 5)
    ]

    wide_df = frame(
        pdf.values.tolist(), ", ".join(f"`{name}` double" for name in pdf)
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for block_size in (256, 2):
            assert_rows(
                pairwise_correlations(wide_df, array("*"), block=block_size), expected
            )
    assert expected[3][3] is None


def test_wide_table_correlations_match_pandas(frame):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(60, 800)) + rng.normal(size=(60, 1))).mask(
        rng.random((60, 800)) < 0.2
    )
    df = frame(
        [(cells,) for cells in pdf.values.tolist()], "cells array<double>"
    ).repartition(2)
    actual = pairwise_correlations(df, "cells").toArrow().to_pandas()
    assert len(actual) == 800 * 799 // 2
    assert np.allclose(
        actual.correlation, pdf.corr().values[actual.a, actual.b], rtol=0, atol=1e-10
    )
