"""Evaluate and compare regression models on held-out data.

A model is a `LeastSquares` or any ``pyspark.ml`` estimator that reads ``features`` and ``label`` and writes
``prediction``. All `LeastSquares` models in a comparison share one aggregation, regardless of the number of models
and folds. Estimators are fitted directly on the rows, once per fold.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.models.linear import Design, LeastSquares, LinearModel, fit_together
from panelmill.models.tall_qr import regression_moments
from panelmill.runtime.frames import local_frame
from panelmill.runtime.threads import run_concurrently

Model = LeastSquares | Estimator
FittedModel = LinearModel | Transformer


class FoldScore(NamedTuple):
    """Scores on one held-out fold for a model fitted on the others. `r2` is None if the fold's label is constant."""

    model: str
    fold: int
    n_test: int
    neg_mse: float
    r2: float | None


def _filter_least_squares_models(
    models: Mapping[str, Model],
) -> dict[str, LeastSquares]:
    return {
        name: model for name, model in models.items() if isinstance(model, LeastSquares)
    }


def _fit_estimator(
    estimator: Estimator, train: DataFrame, features: Sequence[str], label: str
) -> Transformer:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator.copy()]).fit(
        train.withColumn("label", column(label))
    )


def fit_models(
    train: DataFrame, models: Mapping[str, Model], features: Sequence[str], label: str
) -> dict[str, FittedModel]:
    """Fit all models on the same training data. Returns an empty dict if `train` is empty."""
    least_squares_models = _filter_least_squares_models(models)
    fitted_models: dict[str, FittedModel] = dict(
        fit_together(least_squares_models, train, features, label)
    )
    estimator_names = [name for name in models if name not in least_squares_models]
    if estimator_names and not train.isEmpty():
        jobs = [
            partial(_fit_estimator, models[name], train, features, label)
            for name in estimator_names
        ]
        fitted_models.update(
            zip(
                estimator_names,
                run_concurrently(train.sparkSession, *jobs),
                strict=True,
            )
        )
    return fitted_models


def predict(
    df: DataFrame,
    fitted_models: Mapping[str, FittedModel],
    ids: Sequence[str],
    label: str,
) -> DataFrame:
    """Return ``model``, `ids`, ``actual`` and ``prediction`` for each model and input row, in a single scan."""
    scored_df = df
    for i, model in enumerate(fitted_models.values()):
        scored_df = model.transform(scored_df).selectExpr(
            *map(quoted, scored_df.columns), f"prediction AS _by_{i}"
        )
    predictions_sql = f"cast(array({', '.join(f'_by_{i}' for i in range(len(fitted_models)))}) AS array<double>)"
    exploded_df = scored_df.selectExpr(
        "*", f"posexplode({predictions_sql}) AS (_place, prediction)"
    )
    model_name = typed_literal(list(fitted_models), "array<string>")[col("_place")]
    return exploded_df.select(
        model_name.alias("model"),
        *map(column, ids),
        column(label).alias("actual"),
        "prediction",
    )


def fit_predict(
    train: DataFrame,
    test: DataFrame,
    models: Mapping[str, Model],
    features: Sequence[str],
    label: str,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Fit the models on `train` and run `predict` on `test`."""
    return predict(test, fit_models(train, models, features, label), ids, label)


def compute_regression_metrics(
    df: DataFrame,
    by: Sequence[str],
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows``, ``mae``, ``mse``, ``rmse`` and ``r2`` per group.

    ``r2`` is the coefficient of determination relative to the group's mean, not a squared correlation. It can be
    negative, and is null if the actual values are constant.
    """
    actual_sql = quoted(actual)
    error_sql = f"({quoted(prediction)} - {actual_sql})"
    mse_sql = f"avg({error_sql} * {error_sql})"
    return df.groupBy(*map(column, by)).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"avg(abs({error_sql})) AS mae"),
        F.expr(f"{mse_sql} AS mse"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr(
            f"if(min({actual_sql}) < max({actual_sql}), 1 - try_divide({mse_sql}, var_pop({actual_sql})), NULL) AS r2"
        ),
    )


def build_error_report(predictions: DataFrame, digits: int | None = 2) -> DataFrame:
    """Summarise the output of `predict` as ``n_test``, ``mae``, ``mse`` and ``rmse`` per model."""
    metric_exprs = [
        f"{_round_sql(name, digits)} AS {name}" for name in ("mae", "mse", "rmse")
    ]
    return compute_regression_metrics(predictions, ["model"]).selectExpr(
        "model", "n_rows AS n_test", *metric_exprs
    )


def compute_fold_scores(
    df: DataFrame,
    models: Mapping[str, Model],
    features: Sequence[str],
    label: str,
    n_folds: int,
) -> list[FoldScore]:
    """Hold out each ``fold`` in turn, refit the scaling and model on the rest, and score the held-out fold.

    The training moments are the sum of the other folds' moments, and the squared error is computed from the
    held-out fold's moments. Returns an empty list if any fold is empty.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    least_squares_models = _filter_least_squares_models(models)
    design = Design.around(
        df,
        features,
        max((model.degree for model in least_squares_models.values()), default=1),
    )
    grouped_moments = regression_moments(df, [*design.terms(), quoted(label)], ["fold"])
    moments = {fold: fold_moments for (fold,), fold_moments in grouped_moments.items()}
    if len(moments) < n_folds:
        return []

    def score_fold(name: str, fold: int) -> FoldScore:
        if name in least_squares_models:
            train_moments = reduce(
                add,
                (
                    moments[train_fold]
                    for train_fold in sorted(moments)
                    if train_fold != fold
                ),
            )
            mse, r2 = (
                least_squares_models[name]
                .solve(design, train_moments)
                .score(moments[fold])
            )
        else:
            is_held_out = col("fold") == fold
            model = _fit_estimator(
                models[name], df.where(~is_held_out), features, label
            )
            metrics = compute_regression_metrics(
                model.transform(df.where(is_held_out)), [], label
            ).first()
            mse, r2 = metrics.mse, metrics.r2
        return FoldScore(name, fold, moments[fold].n, -mse, r2)

    least_squares_scores = [
        score_fold(name, fold)
        for name in least_squares_models
        for fold in sorted(moments)
    ]
    jobs = [
        partial(score_fold, name, fold)
        for name in models
        if name not in least_squares_models
        for fold in sorted(moments)
    ]
    return least_squares_scores + run_concurrently(df.sparkSession, *jobs)


def cross_validate(
    df: DataFrame,
    models: Mapping[str, Model],
    features: Sequence[str],
    label: str,
    n_folds: int = 5,
) -> DataFrame:
    """Return the results of `compute_fold_scores` as a DataFrame."""
    scores = compute_fold_scores(df, models, features, label, n_folds)
    return local_frame(
        df.sparkSession,
        scores,
        "model string, fold int, n_test bigint, neg_mse double, r2 double",
    )


def build_cv_report(scores: DataFrame, digits: int | None = 2) -> DataFrame:
    """Return ``n_rows`` and the unweighted mean fold scores per model. ``r2`` is null if it is null for any fold."""
    return scores.groupBy("model").agg(
        F.expr("sum(n_test) AS n_rows"),
        F.expr(f"{_round_sql('avg(neg_mse)', digits)} AS neg_mse"),
        F.expr(
            f"if(count(r2) = count(*), {_round_sql('avg(r2)', digits)}, NULL) AS r2"
        ),
    )


def _round_sql(expr: str, digits: int | None) -> str:
    return expr if digits is None else f"bround({expr}, {digits})"
