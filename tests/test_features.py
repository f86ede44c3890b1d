"""Tests for theme ranking and feature preparation."""

import math

import pytest
from pyspark.sql.functions import col

from panelmill.operators import features
from panelmill.operators.panel import Indicator, Panel, make_indicators
from panelmill.operators.themes import (
    EmptyThemeError,
    Theme,
    indicator_statistics,
    rank_by_median,
    require_members,
    top_indicator_per_theme,
)
from panelmill.runtime.scratch import pin
from tests.support import NAN, assert_rows

THEMES = (
    Theme("Account", "account"),
    Theme("Machines (all)", "machines", log_in_charts=True),
)
GDP = Indicator("s", "GDP")


@pytest.fixture
def panel(frame) -> Panel:
    rows = [
        ("a", 1, 10.0, 20.0, 1.0, math.e),
        ("b", 1, 20.0, 40.0, 100.0, 0.0),
        ("c", 1, None, None, None, 1.0),
    ]
    df = frame(
        rows, "name string, year int, s_0 double, s_1 double, s_2 double, s_3 double"
    )
    return Panel.from_columns(
        df,
        make_indicators(
            "s", ["Account, low (%)", "Account (%)", "Machines (all)", "GDP"]
        ),
    )


def test_ranking_breaks_ties_by_ordinal_and_allows_overlapping_themes(frame):
    rows = [
        (1, "Account Machines (all)", 5.0),
        (0, "Z Account", 5.0),
        (2, "No account", 9.0),
        (3, "Machines all", 9.0),
    ]
    ranked_df = rank_by_median(
        frame(rows, "ordinal int, indicator string, median_value double"), THEMES
    )
    assert_rows(
        ranked_df.select("theme_no", "ordinal", "median_rank", "n_members"),
        [(1, 0, 1, 2), (1, 1, 2, 2), (2, 1, 1, 1)],
    )


def test_theme_supports_custom_pattern(frame):
    stats_df = frame(
        [(0, "Account", 1.0), (1, "No account", 2.0)],
        "ordinal int, indicator string, median_value double",
    )
    top_df = top_indicator_per_theme(
        stats_df, [Theme("Any", "any", pattern="[Aa]ccount$")]
    )
    assert_rows(top_df.select("theme", "indicator"), [("Any", "No account")])


def test_empty_theme_error_includes_theme_name():
    with pytest.raises(EmptyThemeError, match="Machines"):
        require_members(THEMES, {"Account"})


def test_missing_values_are_imputed_before_log_transform(panel):
    expected = [
        ("a", 1, 20.0, 0.0, 1.0),
        ("b", 1, 40.0, math.log(100), None),
        ("c", 1, 30.0, math.log(50.5), 0.0),
    ]
    top_df = top_indicator_per_theme(
        indicator_statistics(panel, ["year"]), THEMES, ["year"]
    ).transform(pin)
    assert_rows(features.feature_matrix(panel, THEMES, top_df.collect(), GDP), expected)
    assert_rows(
        features.feature_matrix_by_group(panel, THEMES, top_df, GDP, ["year"]), expected
    )
    assert_rows(
        features.feature_matrix_by_group(
            panel, THEMES, top_df.where("theme_no = 1"), GDP, ["year"]
        ),
        [],
    )


def test_exploration_features_reapply_log_transform_unless_disabled(frame):
    features_df = frame([(5.0, 0.0), (6.0, math.e)], "account double, machines double")
    assert features.exploration_features(features_df, THEMES).columns == [
        "account",
        "log_machines",
    ]
    assert_rows(
        features.exploration_features(features_df, THEMES), [(5.0, None), (6.0, 1.0)]
    )
    assert_rows(
        features.exploration_features(features_df, THEMES, relog=False),
        features_df.collect(),
    )


def test_imputation_preserves_mean_and_log_transform_skips_percentages(frame):
    df = frame(
        [(1.0, 1.0, None), (100.0, 3.0, NAN), (NAN, None, None)],
        "level double, `share. (%)` double, empty double",
    )
    imputed_df = features.impute_mean(df, df.columns)
    expected = [
        (0.0, 1.0, None),
        (math.log(100), 3.0, None),
        (math.log(50.5), 2.0, None),
    ]
    assert_rows(features.log_levels(imputed_df, df.columns), expected)


def test_standardize_fits_on_training_rows_only(frame):
    rows = [(True, 1.0, 0.1, None), (True, 3.0, 0.1, NAN), (False, 1000.0, 2.1, 4.0)]
    df = frame(rows, "train boolean, x double, constant double, unseen double")
    scaled_df = features.standardize(
        df, ["x", "constant", "unseen"], fit_on=col("train")
    )
    assert_rows(
        scaled_df,
        [(True, -1.0, 0.0, None), (True, 1.0, 0.0, None), (False, 998.0, 2.0, None)],
    )


def test_polynomial_term_order_is_deterministic(frame):
    df = features.polynomial_features(
        frame([(2.0, 3.0), (1.0, NAN)], "a double, b double"), [], ["a", "b"]
    )
    assert_rows(
        df,
        [
            (0, "1", 1.0),
            (1, "a", 2.0),
            (2, "b", 3.0),
            (3, "a*a", 4.0),
            (4, "a*b", 6.0),
            (5, "b*b", 9.0),
        ],
    )
