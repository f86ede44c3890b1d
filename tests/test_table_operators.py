"""Tests for column, filter, join and reshape operators."""

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DoubleType

from panelmill.functions.numbers import parse_decimal, parse_year
from panelmill.operators import columns, filters, joins
from panelmill.operators.changes import apply_changes, changed_cells
from panelmill.operators.latest import latest_per_key
from panelmill.operators.lookup import Lookup, salted_join
from panelmill.operators.panel import Indicator, Panel, make_indicators
from panelmill.operators.reshape import pivot_sum, unpivot_values
from panelmill.runtime.scratch import pin
from panelmill.runtime.sizes import broadcast_limit
from tests.support import (
    LARGE_DATA_SETTINGS,
    INF,
    NAN,
    assert_rows,
    executed_plan,
    settings,
)


def test_parse_decimal_accepts_only_finite_decimal_literals(frame):
    expected = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1.2E+03": 1200.0}
    expected |= dict.fromkeys(
        [
            "",
            ".",
            "n/a",
            "NaN",
            "Infinity",
            "1,204.5",
            " 1",
            "1\n",
            "1d",
            "0x1p3",
            "1e999",
            "١",
        ]
    )
    df = frame([(text,) for text in expected], "text string")
    assert_rows(df.select("text", parse_decimal("text")), expected.items())


def test_parse_year_accepts_only_four_ascii_digits(frame):
    expected = {"2017": 2017, "0001": 1} | dict.fromkeys(
        ["2017.0", "2017Q1", "2017\n", " 201", "+201", "٢٠١٧", ""]
    )
    assert_rows(
        frame([(text,) for text in expected], "text string").select(
            "text", parse_year("text")
        ),
        expected.items(),
    )


def test_columns_are_selected_dropped_and_renamed_by_name_or_position(frame):
    df = frame([(1, 2, 3)], "A int, `b.c` int, `d``e` int")
    assert columns.project_columns(df, keep=[-1, "b.c"]).first() == (3, 2)
    assert columns.project_columns(df, drop=[0]).columns == ["b.c", "d`e"]
    assert columns.rename_columns(df, {"A": "b.c", 1: "A"}).columns == [
        "b.c",
        "A",
        "d`e",
    ]
    assert columns.rename_columns(df, str.lower).columns == ["a", "b.c", "d`e"]


def test_flatten_struct_preserves_column_order(frame):
    df = frame(
        [("x", {"id": "B1", "#text": "Low"}, 1), ("y", None, 2)],
        "id string, band struct<id:string, `#text`:string>, n int",
    )
    flat_df = columns.flatten_struct(df, "band", prefix="band_")
    assert flat_df.columns == ["id", "band_id", "band_#text", "n"]
    assert_rows(flat_df, [("x", "B1", "Low", 1), ("y", None, None, 2)])


def test_select_by_pattern_is_case_sensitive(frame):
    df = frame(
        [],
        "id int, `Account (%)` double, `No account (%)` double, `Account name` string",
    )
    assert columns.select_by_pattern(df, "Account").columns == [
        "Account (%)",
        "Account name",
    ]
    assert columns.select_by_pattern(df, "Account", ["id"], DoubleType).columns == [
        "id",
        "Account (%)",
    ]


def test_row_filters_handle_nulls_and_blank_strings(frame):
    df = frame(
        [
            ("X",),
            ("",),
            (None,),
            (" ",),
            ("Automated Teller Machines",),
            ("2017",),
            ("2017Q1",),
        ],
        "text string",
    )
    assert filters.filter_non_empty(df, "text").count() == 5
    assert filters.filter_not_null(df, "text").count() == 6
    assert {
        row.text
        for row in df.exceptAll(filters.filter_not_equal(df, "text", "X")).collect()
    } == {"X"}
    assert_rows(
        filters.search_any(df, "text", ["teller machines", "^x$"]),
        [("X",), ("Automated Teller Machines",)],
    )
    assert_rows(filters.search_any(df, "text", []), [])
    assert_rows(filters.filter_period(df, "text", 2017), [("2017",)])


def test_sparse_rows_and_empty_columns_are_dropped(frame):
    rows = [("a", 1, None, None), ("b", 1, NAN, INF), ("", 1, 0.0, NAN)]
    df = frame(rows, "name string, year int, x double, y double")
    assert_rows(
        filters.drop_empty_columns(filters.drop_sparse_rows(df, 3)), [("", 1, 0.0)]
    )


def test_wide_panel_columns_can_be_renamed_after_dropping_sparse_rows(frame):
    wide_df = pin(
        frame(
            [[value] * 300 for value in (None, 1.0, 2.0, 3.0)],
            ", ".join(f"c{n} double" for n in range(300)),
        )
    )
    renamed_df = columns.rename_columns(filters.drop_sparse_rows(wide_df, 3), str.upper)
    assert renamed_df.where("C0 > 1").count() == 2


def test_joins_never_match_null_keys(frame, any_scale):
    fact_df = frame([("NA", 1), ("NA", 2), ("zz", 3), (None, 4)], "code string, n int")
    dim_df = frame(
        [("NA", "One"), ("NA", "Two"), (None, "None"), ("YY", "Unused")],
        "code string, description string",
    )
    matched = [(n, name) for n in (1, 2) for name in ("One", "Two")]
    assert_rows(
        joins.filter_by_dimension(fact_df, dim_df, "code", skewed=True),
        [("NA", 1), ("NA", 2)],
    )
    assert_rows(joins.translate_key(fact_df, dim_df, "code", "description"), matched)
    assert_rows(
        joins.label_codes(fact_df, dim_df).drop("code"),
        [*matched, (3, None), (4, None)],
    )
    assert_rows(joins.merge_sources([fact_df, dim_df], "code").drop("code"), matched)
    unmatched = [(3, None), (4, None), (None, "None"), (None, "Unused")]
    assert_rows(
        joins.align_columns([fact_df, dim_df], "code").drop("code"),
        [*matched, *unmatched],
    )


def test_merge_sources_rejects_duplicate_column_names(frame):
    df = frame([], "key int, value double")
    with pytest.raises(ValueError, match="value"):
        joins.merge_sources([df, df], "key")


def test_append_batches_unions_by_name_and_keeps_duplicates(frame):
    assert_rows(
        joins.append_batches(
            [frame([(1, 2)], "a int, b int"), frame([(2, 1)], "b int, a int")]
        ),
        [(1, 2), (1, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    fact_df = frame(
        [("hot", 0)] * 40 + [(None, 1)] * 10 + [("cold", 2), ("unlisted", 3)],
        "key string, n int",
    )
    dim_df = frame(
        [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
        "key string, label string",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            salted_join(fact_df, dim_df, ["key"], how),
            fact_df.join(dim_df, "key", how).collect(),
        )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    fact_df = spark.range(90_000).selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = salted_join(
            fact_df, spark.range(90_000).toDF("key"), ["key"], "left"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_dimension_key_across_partitions(spark, how):
    dim_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS code", "id AS name"
    )
    fact_df = spark.range(-2, 8).selectExpr("id div 2 AS code", "id AS fact")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = salted_join(fact_df, dim_df, ["code"], how, row_key="fact")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert joined_df.exceptAll(fact_df.join(dim_df, "code", how)).isEmpty()
    assert sum(partition_sizes) == fact_df.join(dim_df, "code", how).count()
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    fact_df = spark.range(5000).selectExpr("id % 2 AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert broadcast_limit(spark) == 10240
        small_lookup = Lookup(spark.range(10))
        large_lookup = Lookup(
            spark.range(10).selectExpr("id", "repeat('x', 2000) AS note")
        )
        assert small_lookup.is_small and "_salt" not in executed_plan(
            small_lookup.join(fact_df, ["id"])
        )
        assert not large_lookup.is_small and "_salt" in executed_plan(
            large_lookup.join(fact_df, ["id"])
        )


def test_latest_per_key_keeps_latest_row_even_if_value_is_null(frame):
    rows = [
        ("a", 1, 9, 1.0),
        ("a", 2, 0, None),
        ("a", 2, 0, None),
        ("b", 1, 1, 2.0),
        ("b", 1, 0, 3.0),
    ]
    df = frame(rows, "key string, major int, minor int, value double")
    assert_rows(
        latest_per_key(df, ["key"], ["major", "minor"]),
        [("a", 2, 0, None), ("b", 1, 1, 2.0)],
    )


def test_pivot_sums_duplicates_numerically_and_sorts_columns(frame):
    rows = [
        ("a", "y.2", "1"),
        ("a", "y.2", "2"),
        ("b", "x", "5"),
        ("a", None, "7"),
        (None, "x", "7"),
        ("c", "x", "n/a"),
    ]
    wide_df = pivot_sum(
        frame(rows, "area string, title string, value string"),
        ["area"],
        "title",
        "value",
    )
    assert wide_df.columns == ["area", "x", "y.2"]
    assert_rows(wide_df, [("a", None, 3.0), ("b", 5.0, None)])


@pytest.mark.parametrize("width", [3, 40])
def test_pivot_unpivot_round_trip(frame, width):
    cells = [
        (row, f"c.{n}", float(row * n))
        for row in range(4)
        for n in range(width)
        if (row + n) % 3
    ]
    wide_df = pivot_sum(
        frame(cells, "row int, title string, value double"), ["row"], "title", "value"
    )
    assert_rows(unpivot_values(wide_df, ["row"]), cells)


def test_panel_is_built_from_cells_and_reshaped(frame):
    cells = [
        ("x", "s", "c", 3.0),
        ("x", "s", "a", 1.0),
        ("y", "s", "b", None),
        ("z", "s", "other", 9.0),
    ]
    df = frame(cells, "name string, source string, indicator string, value double")
    panel = Panel.from_cells(df, make_indicators("s", "abcd"))
    assert_rows(panel.frame, [("x", {0: 1.0, 2: 3.0}), ("y", {})])
    assert_rows(
        panel.frame.select("name", panel.dense()),
        [("x", [1.0, None, 3.0, None]), ("y", [None] * 4)],
    )
    assert_rows(panel.cells(), cells[:2])
    assert_rows(
        panel.with_values().arranged(make_indicators("s", "cza")).titled(),
        [("x", 3.0, None, 1.0)],
    )
    assert panel.without_empty_indicators().indicators == make_indicators("s", "ac")


def test_changes_are_detected_and_applied_across_different_column_layouts(frame):
    schema = "name string, s_0 double, s_1 double"
    old_panel = Panel.from_columns(
        frame([("same", 1.0, None), ("gone", 2.0, None), ("edited", 3.0, 4.0)], schema),
        make_indicators("s", ["a", "b"]),
    )
    new_panel = Panel.from_columns(
        frame(
            [("same", None, 1.0 + 1e-12), ("edited", 5.0, 3.5), ("new", None, 6.0)],
            schema,
        ),
        make_indicators("s", ["c", "a"]),
    )
    changes_df = changed_cells(old_panel, new_panel)
    assert_rows(
        changes_df.drop("source"),
        [
            ("gone", "a", "deleted", 2.0, None),
            ("edited", "a", "updated", 3.0, 3.5),
            ("edited", "b", "deleted", 4.0, None),
            ("edited", "c", "inserted", None, 5.0),
            ("new", "a", "inserted", None, 6.0),
        ],
    )
    updated_panel = apply_changes(old_panel, new_panel, changes_df)
    assert updated_panel.indicators == (Indicator("s", "c"), Indicator("s", "a"))
    assert_rows(
        updated_panel.titled(),
        [("same", None, 1.0), ("edited", 5.0, 3.5), ("new", None, 6.0)],
        tolerance=0,
    )
