"""Tests for regression and PCA against NumPy reference fits on the raw rows."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.regression import LinearRegression

from panelmill.models import evaluation, linear
from panelmill.models.descent import gradient_descent
from panelmill.models.grouped import regress_by_group
from panelmill.models.linear import LeastSquares
from panelmill.models.moments import collect_moments_by_group, collect_moments
from panelmill.models.pca import fit_pca, pca_project
from tests.support import NAN, assert_rows

FEATURES = ["a", "b", "c"]
RNG = np.random.default_rng(5)
X = RNG.normal(size=(90, 3)) * [1, 20, 0.1] + [0, 50, 8]
Y = 1 + X @ [2, -0.1, 3] + 0.5 * X[:, 0] ** 2 + RNG.normal(size=90)
FOLDS = np.arange(90) // 30


@pytest.fixture
def table(frame):
    def make_df(x=X, y=Y):
        rows = [(i, int(FOLDS[i]), *x[i].tolist(), float(y[i])) for i in range(len(x))]
        return frame(
            rows, "id int, fold int, a double, b double, c double, y double"
        ).repartition(3)

    return make_df


def expand_polynomial_features(x: np.ndarray, degree: int) -> np.ndarray:
    terms = [
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(range(x.shape[1]), size)
    ]
    return np.column_stack([x[:, term].prod(axis=1) for term in terms])


def numpy_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, model: LeastSquares
) -> np.ndarray:
    terms = expand_polynomial_features(x, model.degree)
    test_terms = expand_polynomial_features(x_test, model.degree)
    mean = terms.mean(axis=0)
    scale = terms.std(axis=0)
    design_matrix = np.vstack(
        [(terms - mean) / scale, math.sqrt(model.alpha * len(x)) * np.eye(len(mean))]
    )
    weights = np.linalg.lstsq(design_matrix, np.r_[y - y.mean(), np.zeros(len(mean))])[
        0
    ]
    return y.mean() + (test_terms - mean) / scale @ weights


def collect_predictions(model, df) -> list[float]:
    return [row.prediction for row in model.transform(df).orderBy("id").collect()]


@pytest.mark.parametrize("n_terms", [1, 2, 3, 4])
def test_pooled_fold_moments_match_full_dataset(table, n_terms):
    values = np.c_[X, Y][:, :n_terms]
    first, second, third = collect_moments_by_group(
        table(), [*FEATURES, "y"][:n_terms], ["fold"]
    ).values()
    pooled = first + second + third
    assert pooled.n == 90
    np.testing.assert_allclose(pooled.mean, values.mean(axis=0))
    np.testing.assert_allclose(
        pooled.covariance, np.atleast_2d(np.cov(values.T, ddof=0))
    )


@pytest.mark.parametrize("gap", [None, NAN])
def test_rejects_null_and_nan_model_inputs(frame, gap):
    with pytest.raises(PySparkException, match="must be finite"):
        collect_moments(frame([(1.0,), (gap,)], "a double"), ["a"])


def test_linear_regression_recovers_exact_coefficients(table):
    model = linear.linear_regression(table(y=1 + X @ [2, -3, 0]), FEATURES, "y")
    assert model.coefficients() == pytest.approx(
        {"a": 2, "b": -3, "c": 0, "intercept": 1}, abs=1e-9
    )


def test_ridge_and_polynomial_fits_match_numpy(table):
    df = table()
    ridge = linear.ridge_regression(df, FEATURES, "y", 0.7)
    cubic = linear.polynomial_regression(df, FEATURES, "y", 3)
    np.testing.assert_allclose(
        collect_predictions(ridge, df),
        numpy_predictions(X, Y, X, LeastSquares(alpha=0.7)),
    )
    np.testing.assert_allclose(
        collect_predictions(cubic, df),
        numpy_predictions(X, Y, X, LeastSquares(degree=3)),
    )


def test_polynomial_predictions_are_invariant_to_feature_shift_and_scale(table):
    df = table(X * [1e-6, 1e6, 1] + [0, 0, 1e6])
    model = linear.polynomial_regression(df, FEATURES, "y")
    np.testing.assert_allclose(
        collect_predictions(model, df),
        numpy_predictions(X, Y, X, LeastSquares(degree=2)),
        rtol=1e-7,
    )


@pytest.mark.parametrize("degree", [1, 2])
def test_constant_and_duplicate_features_do_not_affect_predictions(table, degree):
    df = table(np.c_[X[:, 0], X[:, 0], np.full(90, 0.1)])
    model = LeastSquares(degree).fit(df, FEATURES, "y")
    np.testing.assert_allclose(
        collect_predictions(model, df),
        numpy_predictions(X[:, :1], Y, X[:, :1], LeastSquares(degree)),
    )


def test_underdetermined_fit_is_exact_and_empty_input_returns_no_model(table):
    df = table(X[:4], Y[:4])
    np.testing.assert_allclose(
        collect_predictions(linear.polynomial_regression(df, FEATURES, "y"), df), Y[:4]
    )
    assert linear.polynomial_regression(df.limit(0), FEATURES, "y") is None
    assert_rows(
        evaluation.fit_predict(
            df.limit(0), df, {"plain": LeastSquares()}, FEATURES, "y"
        ),
        [],
    )


def test_model_parquet_round_trip_is_lossless(spark, table, tmp_path):
    model = linear.polynomial_regression(table(), FEATURES, "y")
    linear.model_to_frame(spark, model).write.parquet(str(tmp_path / "model"))
    assert linear.model_from_frame(spark.read.parquet(str(tmp_path / "model"))) == model


def test_fits_one_regression_per_group(table):
    x = X.copy()
    x[FOLDS == 1, 1] = 0.1
    x[FOLDS == 2, 2] = 3 * x[FOLDS == 2, 0] - 1
    fits = regress_by_group(table(x), FEATURES, "y", ["fold"]).collect()
    assert len(fits) == 3
    for fit in fits:
        design_matrix = np.c_[np.ones(30), x[FOLDS == fit.fold]]
        labels = Y[FOLDS == fit.fold]
        expected = design_matrix @ np.linalg.lstsq(design_matrix, labels)[0]
        np.testing.assert_allclose(
            design_matrix @ [fit.intercept, *fit.weights], expected
        )
        mse = np.mean((expected - labels) ** 2)
        assert (fit.n_rows, fit.mse, fit.r2) == pytest.approx(
            (30, mse, 1 - mse / labels.var())
        )


def test_cross_validation_refits_each_model_on_training_folds(table):
    models = {
        "plain": LeastSquares(),
        "ridge": LeastSquares(alpha=0.5),
        "square": LeastSquares(degree=2),
    }
    expected = []
    for name, model in (models | {"estimator": models["plain"]}).items():
        for fold in range(3):
            is_test = FOLDS == fold
            mse = np.mean(
                (
                    numpy_predictions(X[~is_test], Y[~is_test], X[is_test], model)
                    - Y[is_test]
                )
                ** 2
            )
            expected.append((name, fold, 30, -mse, 1 - mse / Y[is_test].var()))
    assert_rows(
        evaluation.cross_validate(
            table(), models | {"estimator": LinearRegression()}, FEATURES, "y", 3
        ),
        expected,
    )
    assert_rows(evaluation.cross_validate(table(), models, FEATURES, "y", 5), [])


def test_fit_predict_supports_mixing_estimators_and_least_squares(table):
    models = {
        "first": LinearRegression(),
        "plain": LeastSquares(),
        "second": LinearRegression(),
    }
    scored_df = evaluation.fit_predict(
        table().where("id >= 5"), table().where("id < 5"), models, FEATURES, "y", ["id"]
    )
    expected = numpy_predictions(X[5:], Y[5:], X[:5], LeastSquares())
    assert_rows(
        scored_df, [(name, i, Y[i], expected[i]) for name in models for i in range(5)]
    )


def test_r2_can_be_negative_and_is_null_for_constant_label(frame):
    rows = [
        ("off", 1.0, 2.0),
        ("off", 2.0, 3.0),
        ("off", 3.0, 4.0),
        *[("flat", 0.1, 2.1)] * 3,
    ]
    metrics_df = evaluation.compute_regression_metrics(
        frame(rows, "model string, actual double, prediction double"), ["model"]
    )
    assert_rows(
        metrics_df, [("off", 3, 1.0, 1.0, 1.0, -0.5), ("flat", 3, 2.0, 4.0, 2.0, None)]
    )


def test_cv_report_uses_unweighted_mean_and_half_even_rounding(frame):
    rows = [
        ("a", 0, 99, -0.25, 0.5),
        ("a", 1, 1, 0.0, 0.25),
        ("b", 0, 1, -1.0, None),
        ("b", 1, 1, -1.0, 0.5),
    ]
    report_df = evaluation.build_cv_report(
        frame(rows, "model string, fold int, n_test bigint, neg_mse double, r2 double")
    )
    assert_rows(report_df, [("a", 100, -0.12, 0.38), ("b", 2, -1.0, None)])


@pytest.mark.parametrize(
    "x",
    [X, np.c_[X[:, 0], X[:, 0] + 1e-3 * X[:, 1], X[:, 0]]],
    ids=["plain", "collinear"],
)
def test_gradient_descent_converges_to_minimum(table, x):
    z = (x - x.mean(axis=0)) / x.std(axis=0)

    def objective(weights, intercept):
        return np.mean((z @ weights + intercept - Y) ** 2) / 2 + 0.00005 * np.dot(
            weights, weights
        )

    optimal_weights = np.linalg.solve(z.T @ z / 90 + 0.0001 * np.eye(3), z.T @ Y / 90)
    result = gradient_descent(table(x), FEATURES, "y", alpha=0.0001)
    *weights, intercept = result.coefficients.values()
    assert result.objective == pytest.approx(objective(weights, intercept))
    assert result.objective == pytest.approx(
        objective(optimal_weights, Y.mean()), rel=1e-4
    )
    assert result.n_passes < 12


@pytest.mark.parametrize("label", [0.0, 9.5])
def test_gradient_descent_stops_when_minimum_is_zero(table, label):
    result = gradient_descent(table(y=np.full(90, label)), FEATURES, "y", alpha=0.0001)
    assert result.coefficients["intercept"] == pytest.approx(label)
    assert result.n_passes < 12


def test_pca_scores_are_centred_with_deterministic_sign(frame):
    scores_df = pca_project(
        frame([(1.0, -1.0), (2.0, -2.0), (3.0, -3.0)], "a double, b double"), ["a", "b"]
    )
    assert_rows(
        scores_df.select("a", "pca1", "pca2"),
        [(1.0, -math.sqrt(2), 0.0), (2.0, 0.0, 0.0), (3.0, math.sqrt(2), 0.0)],
    )


def test_pca_handles_constant_and_empty_input(frame):
    constant_df = frame([(0.1, 7.0)] * 9, "a double, b double")
    assert fit_pca(constant_df, ["a", "b"]).total_variance == 0
    assert pca_project(constant_df.limit(0), ["a", "b"]).columns == [
        "a",
        "b",
        "pca1",
        "pca2",
    ]
