"""Compare jobs that have no SQL equivalent with brute-force references, within their documented error bounds."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from panelmill.models.linear import LeastSquares
from panelmill.plans import archive_models, indicators, loads_sql, reports, reports_sql
from panelmill.plans.archive import FEATURES, LEVELS, SHARES
from panelmill.plans.conform_sql import SOURCES, finite, log
from panelmill.settings import MODELS, SURVEY_THEMES, Method
from tests.support import (
    assert_rows,
    reference_density,
    connect_duckdb,
    reference_bootstrap_band,
    settings,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, made_up_dir) -> str:
    return str(
        made_up_dir
        if request.param == "awkward"
        else request.getfixturevalue("data_dir") / "sf0.01"
    )


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).df()


def archive_features(folder: str) -> pd.DataFrame:
    columns = [*map(finite, SHARES), *map(log, [*LEVELS, "gdp_per_capita"])]
    return run_sql(f"SELECT {', '.join(columns)} FROM panel_archive", folder).set_axis(
        [*FEATURES, "label"], axis=1
    )


def quantile_bounds(values: pd.Series, quantile: float) -> tuple[float, float]:
    """Return the lower and upper bounds of a quantile, allowing a relative rank error of 0.001."""
    sorted_values, n = np.sort(values), len(values)
    low_rank = max(math.floor((quantile - 0.001) * n), 1)
    high_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
    return sorted_values[low_rank - 1], sorted_values[high_rank - 1]


def leading_components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, vectors = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    return np.array(
        [vector * np.sign(vector[abs(vector).argmax()]) for vector in vectors[:2]]
    ), singular_values**2 / (len(x) - 1)


def test_pca_by_income_group(spark, folder):
    countries = run_sql(reports_sql.THEME_FEATURE_MATRIX, folder).merge(
        run_sql(reports_sql.HOLDOUT_SPLIT, folder)
    )
    training = countries[~countries.is_test].merge(
        run_sql(loads_sql.COUNTRY_DIMENSION_LOAD, folder)
    )
    x = training[Method().features].to_numpy()
    scores = (x - x.mean(axis=0)) @ leading_components(x)[0].T
    expected = zip(training.country_name, training.income_group, *scores.T, strict=True)
    assert_rows(reports.pca_by_income_group(spark, folder), expected)


def test_indicator_components(spark, folder):
    observations = run_sql(
        f"FROM ({loads_sql.SURVEY_PANEL_LOAD}) WHERE year = 2017", folder
    )
    names = (
        run_sql(loads_sql.SURVEY_CATALOG_LOAD, folder)
        .sort_values("ordinal")
        .indicator.unique()
    )
    wide = observations.pivot(
        index="country_name", columns="indicator", values="value"
    ).reindex(columns=names)
    centred = (wide - wide.mean()).fillna(0)
    loadings, variances = leading_components(
        (centred / centred.std()).fillna(0).to_numpy()
    )
    expected = [
        (n + 1, name, loadings[n, index], variances[n], variances[n] / variances.sum())
        for n in range(2)
        for index, name in enumerate(names)
    ]
    assert_rows(
        indicators.indicator_components(spark, folder), expected, tolerance=1e-7
    )


def test_polynomial_degree_search(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = archive_features(folder).set_index(
        run_sql("SELECT row_id FROM panel_archive", folder).row_id
    )
    rows = rows.dropna().sort_index().to_numpy()
    x = (rows[:, :-1] - rows[:, :-1].mean(axis=0)) / rows[:, :-1].std(axis=0)
    y = rows[:, -1]
    cv_mse = {}
    for degree in archive_models.DEGREES:
        terms = [
            term
            for power in range(degree + 1)
            for term in combinations_with_replacement(range(6), power)
        ]
        design_matrix = np.column_stack([x[:, term].prod(axis=1) for term in terms])
        fold_mse = []
        for fold in np.array_split(np.arange(len(y)), 5):
            weights = np.linalg.lstsq(
                np.delete(design_matrix, fold, axis=0), np.delete(y, fold)
            )[0]
            fold_mse.append(np.mean((design_matrix[fold] @ weights - y[fold]) ** 2))
        cv_mse[degree, len(terms) - 1] = np.mean(fold_mse)
    expected = [
        (*model, mse, mse == min(cv_mse.values())) for model, mse in cv_mse.items()
    ]
    assert_rows(
        archive_models.polynomial_degree_search(spark, folder), expected, tolerance=1e-7
    )


def test_pca_components(spark, folder):
    loadings, variances = leading_components(
        archive_features(folder)[list(FEATURES)].dropna().to_numpy()
    )
    expected = [
        (
            n + 1,
            feature,
            loadings[n, index],
            variances[n],
            variances[n] / variances.sum(),
        )
        for n in range(2)
        for index, feature in enumerate(FEATURES)
    ]
    assert_rows(archive_models.pca_components(spark, folder), expected)


def test_gradient_descent_regression(spark, folder):
    complete_rows = archive_features(folder).dropna()
    x = complete_rows[list(FEATURES)].to_numpy()
    y = complete_rows.label.to_numpy()
    z = np.c_[(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))]

    def objective(weights):
        return np.mean((z @ weights - y) ** 2) / 2 + 0.00005 * weights[:6] @ weights[:6]

    optimal_weights = np.linalg.solve(
        z.T @ z / len(z) + np.diag([0.0001] * 6 + [0]), z.T @ y / len(z)
    )
    result = (
        archive_models.gradient_descent_regression(spark, folder)
        .toPandas()
        .set_index("term")
    )
    final_objective = objective(result.coefficient[[*FEATURES, "intercept"]].to_numpy())
    assert final_objective <= 1.001 * objective(optimal_weights)
    assert list(result.objective) == pytest.approx([final_objective] * 7)
    assert set(result.n_rows) == {len(z)} and result.n_passes.max() <= 1000


def test_bootstrap_calibration_band(spark, folder):
    bands = reports.bootstrap_calibration_band(spark, folder).toPandas()
    columns = ["model", "grid_no", "x", "fitted"]
    assert_rows(
        bands[columns].values.tolist(),
        run_sql(reports_sql.HOLDOUT_CALIBRATION, folder)[columns].values.tolist(),
        1e-7,
    )
    for model, rows in (
        run_sql(reports_sql.HOLDOUT_PREDICTIONS, folder)
        .sort_values("country_name")
        .groupby("model")
    ):
        band = bands[bands.model == model]
        low, high = reference_bootstrap_band(
            rows.actual.to_numpy(), rows.prediction.to_numpy(), band.x.to_numpy()
        )
        tolerance = (0.15 if len(rows) >= 100 else 0.4) * (high - low)
        assert (abs(band.band_low - low) <= tolerance).all() and (
            abs(band.band_high - high) <= tolerance
        ).all()


def test_custom_models_use_same_holdout_split_and_folds(spark, made_up_dir):
    folder = str(made_up_dir)
    holdout = (
        run_sql(reports_sql.HOLDOUT_PREDICTIONS, folder)
        .eval("mse = (prediction - actual) ** 2")
        .groupby("model")
    )
    folds = run_sql(reports_sql.CROSS_VALIDATION_FOLDS, folder).groupby("model")
    scores = {
        name: (
            holdout.mse.mean()[name],
            folds.neg_mse.mean()[name],
            folds.r2.mean()[name],
        )
        for name in MODELS
    }
    expected = [(name, False, *score) for name, score in scores.items()]
    expected += [
        ("Estimator", True, *scores["Linear Regression"]),
        ("Square", True, *scores["Polynomial Regression"]),
    ]
    custom_models = {"Estimator": LinearRegression(), "Square": LeastSquares(degree=2)}
    comparison_df = reports.custom_model_comparison(spark, folder, models=custom_models)
    assert_rows(
        comparison_df.select("model", "is_custom", "mse", "cv_neg_mse", "cv_r2"),
        expected,
        1e-7,
    )
    with pytest.raises(ValueError, match="Linear Regression"):
        reports.custom_model_comparison(
            spark, folder, models={"Linear Regression": LeastSquares()}
        )


def test_default_custom_models_predict_holdout_countries(spark, data_dir):
    comparison = reports.custom_model_comparison(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    assert (
        len(comparison),
        comparison.is_custom.sum(),
        comparison.n_test.nunique(),
    ) == (5, 2, 1)
    assert comparison.cv_r2.min() > 0.5


def test_approx_indicator_quartiles(spark, folder):
    groups = (
        run_sql("FROM wb_observations WHERE isfinite(obs_value)", folder)
        .groupby("indicator_id")
        .obs_value
    )
    rows = indicators.approx_indicator_quartiles(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group(row.indicator_id)
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            low, high = quantile_bounds(values, quantile)
            assert low <= estimate <= high


def test_approx_reporting_countries(spark, folder):
    exact_counts = run_sql(
        """SELECT indicator_id, obs_date, count(*) AS n_rows, count(DISTINCT country.value) AS n_countries
        FROM wb_observations WHERE indicator_id || obs_date || country.value IS NOT NULL AND isfinite(obs_value)
        GROUP BY ALL""",
        folder,
    )
    joined = (
        indicators.approx_reporting_countries(spark, folder)
        .toPandas()
        .merge(exact_counts, how="outer")
    )
    assert (
        abs(joined.approx_countries - joined.n_countries)
        <= np.maximum(2, 0.05 * joined.n_countries)
    ).all()


def test_approx_theme_winners(spark, folder):
    observations = run_sql(loads_sql.SURVEY_PANEL_LOAD, folder)
    rows_by_key = {
        (row.year, row.theme): row
        for row in indicators.approx_theme_winners(spark, folder).collect()
    }
    for theme in SURVEY_THEMES:
        for year, members in observations[
            observations.indicator.str.contains(theme.name)
        ].groupby("year"):
            bounds = {
                name: quantile_bounds(values, 0.5)
                for name, values in members.groupby("indicator").value
            }
            row = rows_by_key.pop((year, theme.name))
            assert row.n_members == len(bounds)
            assert (
                max(low for low, _ in bounds.values())
                <= row.approx_median
                <= bounds[row.indicator][1]
            )
    assert not rows_by_key


def test_approx_indicator_density(spark, folder):
    groups = (
        run_sql(loads_sql.SURVEY_PANEL_LOAD, folder)
        .query("year == 2017")
        .groupby("indicator")
        .value
    )
    curves = (
        indicators.approx_indicator_density(spark, folder)
        .toPandas()
        .sort_values("grid_no")
    )
    assert set(curves.indicator) == {
        name for name, values in groups if values.nunique() > 1
    }
    for name, curve in curves.groupby("indicator"):
        bandwidth, x, density = reference_density(groups.get_group(name).to_numpy())
        assert set(curve.n_values) == {len(groups.get_group(name))}
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(curve.density, density, atol=density.max() / 100)


def test_strip_points_sample(spark, folder):
    groups = run_sql(
        f"{SOURCES} FROM current_values WHERE year = 2017", folder
    ).groupby("indicator_id")
    samples = (
        indicators.strip_points_sample(spark, folder).toPandas().sort_values("slot")
    )
    assert set(samples.indicator_id) == set(groups.groups)
    for indicator, sample in samples.groupby("indicator_id"):
        population = groups.get_group(indicator).set_index("country_name").value
        assert list(sample.slot) == list(range(1, min(len(population), 100) + 1))
        assert list(sample.country_name) == sorted(set(sample.country_name))
        assert set(sample.n_values) == {len(population)} and list(sample.value) == list(
            population[sample.country_name]
        )
        ecdfs = [
            np.searchsorted(np.sort(x), population, "right") / len(x)
            for x in (sample.value, population)
        ]
        assert abs(ecdfs[0] - ecdfs[1]).max() <= 0.3
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            indicators.strip_points_sample(spark, folder), samples.values.tolist()
        )
