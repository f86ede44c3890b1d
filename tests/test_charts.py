"""Tests for chart tables against directly computed reference values."""

import numpy as np
import pytest

from panelmill.charts.boxes import compute_box_stats, build_strip_plot_points
from panelmill.charts.calibration import (
    compute_bootstrap_band,
    compute_calibration_line,
)
from panelmill.charts.density import APPROX_SERIES_TERMS, estimate_group_density
from panelmill.charts.maps import compute_choropleth_values
from panelmill.charts.pairs import compute_pairwise_histograms, pair_points
from panelmill.operators.lookup import Lookup
from panelmill.operators.quantiles import summarize
from panelmill.operators.themes import Theme, rank_by_median
from tests.support import NAN, assert_rows, reference_density, reference_bootstrap_band


def test_whiskers_end_at_the_most_extreme_values_within_iqr_fences(frame):
    rows = [("Level", v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0)] + [
        ("Share %", v) for v in (0.0, 1.0, 2.0, 3.0, 6.0)
    ]
    df = frame(rows, "indicator string, value double")
    themes = [Theme("Level", "level"), Theme("All", "all", pattern=".")]
    ranked = Lookup(
        rank_by_median(summarize(df, ["indicator"]), themes, tie_break="indicator")
    )
    box_stats = compute_box_stats(df, ranked, ["indicator"])
    assert_rows(
        box_stats.select(
            "theme",
            "indicator",
            "whisker_low",
            "whisker_high",
            "n_outliers",
            "median_rank",
            "log_axis",
        ),
        [
            ("Level", "Level", 1.0, 5.0, 1, 1, True),
            ("All", "Level", 1.0, 5.0, 1, 1, False),
            ("All", "Share %", 0.0, 6.0, 0, 2, False),
        ],
    )
    outliers = build_strip_plot_points(df, ranked, ["indicator"]).where("is_outlier")
    assert_rows(outliers.select("theme", "value"), [("Level", 100.0), ("All", 100.0)])


def test_colour_positions_are_scaled_per_map(frame):
    rows = [
        (1, 0.0, 1.0, 5.0),
        (2, 25.0, 10.0, 5.0),
        (3, 100.0, 100.0, None),
        (4, None, 0.0, None),
    ]
    geo_df = frame(rows, "shape int, share double, level double, flat double")

    def collect_positions(map_name, **options):
        map_df = compute_choropleth_values(
            geo_df, ["share", "level", "flat"], ["level", "flat"], **options
        )
        return [
            row.colour_position
            for row in map_df.where(f"map_name = '{map_name}'")
            .orderBy("shape")
            .collect()
        ]

    assert collect_positions("share") == [0, 0.25, 1, None]
    assert collect_positions("level") == pytest.approx([0, 0.5, 1, None])
    assert collect_positions("flat") == [None] * 4
    assert collect_positions("flat", bounds_from="level")[0] == pytest.approx(
        np.log(5) / np.log(100)
    )


def test_pairs_require_both_values_and_last_bin_includes_upper_bound(frame):
    df = frame(
        [("g", 100.0, 4.9, NAN), ("g", 99.0, 0.0, 101.0), (None, 1.0, None, 1.0)],
        "hue string, x double, y double, z double",
    )
    assert_rows(
        pair_points(df.where("hue IS NULL"), ["x", "y", "z"]), [("x", "z", 1.0, 1.0)]
    )
    assert_rows(
        compute_pairwise_histograms(df, ["x", "y", "z"], "hue"),
        [("x", "y", "g", 19, 0, 2)],
    )


@pytest.fixture
def samples() -> dict:
    rng = np.random.default_rng(2)
    return {
        "bell": rng.normal(size=400),
        "two": np.array([1.0, 2.0]),
        "outlier": np.r_[np.full(900, 3.0), rng.random(99), 1e4],
    }


def collect_curves(frame, samples, **options) -> dict:
    rows = [
        (key, value) for key, values in samples.items() for value in values.tolist()
    ]
    rows += [("constant", 0.1)] * 5 + [
        (None, 1.0),
        (None, 2.0),
        ("bell", NAN),
        ("bell", None),
    ]
    curves = estimate_group_density(
        frame(rows, "key string, value double"), ["key"], **options
    ).toPandas()
    assert set(curves.key) == set(samples)
    return dict(list(curves.sort_values("grid_no").groupby("key")))


def test_densities_match_reference_kde_including_far_tails(frame, samples):
    for key, curve in collect_curves(frame, samples).items():
        bandwidth, x, density = reference_density(samples[key])
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(curve.density, density, rtol=1e-11, atol=1e-30)
        np.testing.assert_allclose(curve.density, density, rtol=1e-7, atol=1e-300)


def test_approximate_density_error_is_within_a_thousandth_of_the_peak(frame, samples):
    for key, curve in collect_curves(
        frame, samples, n_terms=APPROX_SERIES_TERMS
    ).items():
        density = reference_density(samples[key])[2]
        np.testing.assert_allclose(curve.density, density, atol=density.max() / 1000)
        assert curve.density.min() >= 0


def test_calibration_line_requires_three_rows_and_nonzero_variance(frame):
    rows = [("off by one", x, x + 1) for x in (1.0, 2.0, 3.0)] + [
        ("short", 1.0, 1.0),
        ("short", 2.0, 2.0),
    ]
    rows += [("flat", 0.1, float(n)) for n in range(5)]
    line = compute_calibration_line(
        frame(rows, "model string, actual double, prediction double"), n_points=3
    )
    assert_rows(
        line,
        [("off by one", n, n + 1.0, 1.0, 1.0, *[n + 2.0] * 3) for n in range(3)],
        tolerance=1e-7,
    )


def test_bootstrap_band_approximates_reference_and_is_deterministic(frame):
    rng = np.random.default_rng(4)
    actual = rng.normal(9, 1, 150)
    prediction = 0.8 * actual + rng.normal(0, 0.1 + 0.3 * abs(actual - 9))
    rows = [
        ("m", n, *pair)
        for n, pair in enumerate(zip(actual.tolist(), prediction.tolist(), strict=True))
    ]
    df = frame(rows, "model string, id int, actual double, prediction double")
    band = compute_bootstrap_band(df, "id").orderBy("grid_no").toPandas()
    low, high = reference_bootstrap_band(actual, prediction, band.x.to_numpy())
    assert (abs(band.band_low - low) < 0.15 * (high - low)).all()
    assert (abs(band.band_high - high) < 0.15 * (high - low)).all()
    assert_rows(
        compute_bootstrap_band(df.repartition(5), "id"), band.itertuples(index=False)
    )
