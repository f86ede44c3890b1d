"""Models of log GDP per capita on the full archive. A row is complete if its features and label are finite."""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from panelmill.models.descent import gradient_descent
from panelmill.models.evaluation import compute_fold_scores
from panelmill.models.grouped import unpivot_coefficients, regress_by_group
from panelmill.models.linear import (
    LeastSquares,
    model_from_frame,
    model_to_frame,
    polynomial_regression,
    with_prediction,
)
from panelmill.models.pca import fit_pca
from panelmill.operators.features import LABEL, monomials
from panelmill.operators.filters import filter_not_null
from panelmill.operators.sampling import kfold_assign
from panelmill.plans.archive import FEATURES, is_training_row, read_archive, with_logs
from panelmill.runtime.frames import local_frame
from panelmill.runtime.scratch import new_folder
from panelmill.settings import RIDGE_PENALTY
from panelmill.storage.tables import StoredTable

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
DEGREES = (1, 2, 3, 4)


def _read_complete_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_not_null(with_logs(read_archive(spark, input_dir)), *FEATURES, LABEL)


def linear_regression_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit least squares on all complete rows and return the coefficients and R-squared.

    The result is empty if there are fewer rows than coefficients.
    """
    fit_df = regress_by_group(
        _read_complete_rows(spark, input_dir), FEATURES, LABEL, by=[]
    )
    return unpivot_coefficients(
        fit_df.where(f"n_rows > {len(FEATURES)}"), FEATURES, by=[]
    ).drop("mse")


def regression_by_income_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares model for each income group and year with more rows than coefficients."""
    by = ["income_group", "obs_year"]
    fits_df = regress_by_group(
        filter_not_null(_read_complete_rows(spark, input_dir), *by), FEATURES, LABEL, by
    )
    return unpivot_coefficients(
        fits_df.where(f"n_rows > {len(FEATURES) + 1}"), FEATURES, by
    ).drop("r2")


def polynomial_regression_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a degree-2 model on the training years, save it as ``model``, and return predictions for all years."""
    df = _read_complete_rows(spark, input_dir).withColumn("is_train", is_training_row())
    model_table = StoredTable(
        spark, f"{output_dir or new_folder(spark, 'polynomial')}/model"
    )
    model_table.write(
        model_to_frame(
            spark, polynomial_regression(df.where("is_train"), FEATURES, LABEL)
        )
    )
    model = model_from_frame(model_table.read())
    predictions_df = with_prediction(df if model else df.limit(0), model)
    return predictions_df.selectExpr(
        "row_id", "is_train", f"{LABEL} AS actual", "prediction"
    )


def _validation_errors(
    spark: SparkSession,
    input_dir: str,
    models: Mapping[float, LeastSquares],
    n_folds: int,
) -> dict[float, float]:
    """Return each model's cross-validated MSE over contiguous folds, or an empty dict if any fold is empty."""
    folds = kfold_assign(
        _read_complete_rows(spark, input_dir).select("row_id", *FEATURES, LABEL),
        ["row_id"],
        n_folds,
    )
    scores = compute_fold_scores(
        folds,
        {str(key): model for key, model in models.items()},
        FEATURES,
        LABEL,
        n_folds,
    )
    return {
        key: fmean(-score.neg_mse for score in scores if score.model == str(key))
        for key in models
        if scores
    }


def polynomial_degree_search(
    spark: SparkSession,
    input_dir: str,
    degrees: Sequence[int] = DEGREES,
    n_folds: int = 5,
) -> DataFrame:
    """Return the cross-validated MSE of polynomial regression for each degree. Ties go to the lower degree.

    High-order terms are nearly collinear, so all degrees and folds are solved from one QR factor per fold.
    """
    errors = _validation_errors(
        spark, input_dir, {degree: LeastSquares(degree) for degree in degrees}, n_folds
    )
    best_degree = min(sorted(errors), key=errors.get, default=None)
    rows = [
        (degree, len(monomials(FEATURES, degree)), mse, degree == best_degree)
        for degree, mse in errors.items()
    ]
    return local_frame(
        spark, rows, "degree int, n_terms int, cv_mse double, is_best boolean"
    )


def ridge_penalty_search(
    spark: SparkSession,
    input_dir: str,
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Return the cross-validated MSE of ridge regression for each penalty. Ties go to the smaller penalty."""
    errors = _validation_errors(
        spark,
        input_dir,
        {alpha: LeastSquares(alpha=alpha) for alpha in penalties},
        n_folds,
    )
    best_alpha = min(sorted(errors), key=errors.get, default=None)
    rows = [
        (index, alpha, mse, alpha == best_alpha)
        for index, (alpha, mse) in enumerate(errors.items(), 1)
    ]
    return local_frame(
        spark, rows, "penalty_no int, alpha double, cv_mse double, is_best boolean"
    )


def gradient_descent_regression(
    spark: SparkSession, input_dir: str, alpha: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit ridge regression on standardized features by running gradient descent until convergence."""
    result = gradient_descent(
        _read_complete_rows(spark, input_dir), FEATURES, LABEL, alpha
    )
    weights = result.coefficients if result else {}
    rows = [
        (term, weight, result.n_rows, result.n_passes, result.objective)
        for term, weight in weights.items()
    ]
    return local_frame(
        spark,
        rows,
        "term string, coefficient double, n_rows bigint, n_passes int, objective double",
    )


def pca_components(
    spark: SparkSession, input_dir: str, n_components: int = 2
) -> DataFrame:
    """Return loadings and explained variance of the top principal components, or no rows if no feature varies."""
    model = fit_pca(
        filter_not_null(with_logs(read_archive(spark, input_dir)), *FEATURES),
        FEATURES,
        n_components,
    )
    schema = "component int, feature string, loading double, explained_variance double, explained_share double"
    return local_frame(spark, model.table() if model else [], schema)
