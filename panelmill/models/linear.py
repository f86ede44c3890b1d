"""Linear and polynomial least squares regression with an optional ridge penalty."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelmill.functions.expressions import double_sql, quoted
from panelmill.models.moments import Moments
from panelmill.models.tall_qr import regression_moments
from panelmill.operators.features import column_means, monomials
from panelmill.runtime.frames import local_frame

# Standardised terms are treated as collinear along directions with less than this fraction of the largest variance.
COLLINEAR_TOLERANCE = 1e-13
# The corresponding cutoff for the square root of the covariance matrix, in terms of standard deviations.
ROOT_TOLERANCE = 1e-11

INTERCEPT = "intercept"
_MODEL_SCHEMA = """
    features array<string>, origin array<double>, degree int, weights array<double>, intercept double, n_rows bigint"""


@dataclass(frozen=True)
class Design:
    """A model's polynomial terms: all products of up to `degree` features, each centred on its `origin`.

    Products of raw features are nearly collinear with the features themselves. Mean-centring avoids this
    while spanning the same function space.
    """

    features: tuple[str, ...]
    origin: tuple[float, ...]
    degree: int

    @classmethod
    def around(cls, df: DataFrame, features: Sequence[str], degree: int) -> "Design":
        """Build a design centred on the feature means of `df`. Degree 1 has no products, so it skips the scan."""
        means = column_means(df, features) if degree > 1 else {}
        return cls(
            tuple(features), tuple(means.get(name) or 0.0 for name in features), degree
        )

    def terms(self) -> list[str]:
        """Return the SQL expression for each term. The terms of a lower degree are a prefix of any higher degree's."""
        factor_sql = {
            name: f"({quoted(name)} - {double_sql(origin)})" if origin else quoted(name)
            for name, origin in zip(self.features, self.origin, strict=True)
        }
        return [
            " * ".join(factor_sql[name] for name in term)
            for term in monomials(self.features, self.degree)
        ]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per design term."""

    design: Design
    weights: tuple[float, ...]
    intercept: float
    n_rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if any feature is null. Supports streaming DataFrames."""
        weighted_terms = [
            f"{double_sql(w)} * {term}"
            for w, term in zip(self.weights, self.design.terms(), strict=True)
        ]
        return df.withColumn(
            "prediction",
            expr(" + ".join([double_sql(self.intercept), *weighted_terms])),
        )

    def coefficients(self) -> dict[str, float]:
        """Return the weight of each raw feature and the intercept. Requires a model of degree 1."""
        if self.design.degree != 1:
            raise ValueError("Only a model of degree one has a coefficient per feature")
        intercept = self.intercept - float(np.dot(self.weights, self.design.origin))
        return {
            **dict(zip(self.design.features, self.weights, strict=True)),
            INTERCEPT: intercept,
        }

    def score(self, moments: Moments) -> tuple[float, float | None]:
        """Compute the MSE and R-squared from a dataset's moments. R-squared is None if the label is constant."""
        coefs = np.zeros(len(moments.mean))
        coefs[: len(self.weights)], coefs[-1] = self.weights, -1
        bias = self.intercept + coefs @ moments.mean
        residual_var = (
            coefs @ moments.covariance @ coefs
            if moments.root is None
            else ((moments.root @ coefs) ** 2).sum()
        )
        mse = float(bias**2 + max(residual_var, 0))
        return mse, (
            1 - mse / float(moments.covariance[-1, -1]) if moments.varies[-1] else None
        )


@dataclass(frozen=True)
class LeastSquares:
    """Minimises the mean squared error plus `alpha` times the sum of the squared weights.

    The penalty applies to terms standardised by their mean and population standard deviation; the intercept is not
    penalised. If the solution isn't unique, the one with minimum-norm standardised weights is chosen. A nearly
    collinear design is solved from its QR factor, which takes an extra pass over the data.
    """

    degree: int = 1
    alpha: float = 0.0

    def fit(
        self, df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel | None:
        """Fit the model on `df`. Returns None if `df` is empty."""
        return fit_together({"only": self}, df, features, label).get("only")

    def solve(self, design: Design, moments: Moments) -> LinearModel:
        """Fit from the moments of the design's terms followed by the label. `design` must have at least this degree."""
        n_terms = len(monomials(design.features, self.degree))
        selected = np.flatnonzero(moments.varies[:n_terms] & moments.varies[-1])
        scale = np.sqrt(np.diag(moments.covariance)[selected])
        if moments.root is None:
            lhs = moments.covariance[np.ix_(selected, selected)] / np.outer(
                scale, scale
            ) + self.alpha * np.eye(len(selected))
            rhs = moments.covariance[selected, -1] / scale
            tolerance = COLLINEAR_TOLERANCE
        else:
            lhs = np.vstack(
                [
                    moments.root[:, selected] / scale,
                    np.sqrt(self.alpha) * np.eye(len(selected)),
                ]
            )
            rhs = np.append(moments.root[:, -1], np.zeros(len(selected)))
            tolerance = ROOT_TOLERANCE
        weights = np.zeros(n_terms)
        weights[selected] = np.linalg.lstsq(lhs, rhs, tolerance)[0] / scale
        intercept = float(moments.mean[-1] - weights @ moments.mean[:n_terms])
        model_design = Design(design.features, design.origin, self.degree)
        return LinearModel(model_design, tuple(weights.tolist()), intercept, moments.n)


def fit_together(
    models: Mapping[str, LeastSquares],
    df: DataFrame,
    features: Sequence[str],
    label: str,
) -> dict[str, LinearModel]:
    """Fit multiple models from one shared set of moments. Returns an empty dict if `df` is empty."""
    if not models:
        return {}
    design = Design.around(df, features, max(model.degree for model in models.values()))
    moments = regression_moments(df, [*design.terms(), quoted(label)]).get(())
    return (
        {}
        if moments is None
        else {name: model.solve(design, moments) for name, model in models.items()}
    )


def linear_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept."""
    return LeastSquares().fit(df, features, label)


def ridge_regression(
    df: DataFrame, features: Sequence[str], label: str, alpha: float
) -> LinearModel | None:
    """Fit least squares with an L2 penalty on the standardised weights."""
    return LeastSquares(alpha=alpha).fit(df, features, label)


def polynomial_regression(
    df: DataFrame, features: Sequence[str], label: str, degree: int = 2
) -> LinearModel | None:
    """Fit least squares on all polynomial and interaction terms up to `degree`."""
    return LeastSquares(degree=degree).fit(df, features, label)


def model_to_frame(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialise a model to a single-row DataFrame for storage. The DataFrame is empty if `model` is None."""
    if model is None:
        return local_frame(spark, [], _MODEL_SCHEMA)
    design = model.design
    row = (
        design.features,
        design.origin,
        design.degree,
        model.weights,
        model.intercept,
        model.n_rows,
    )
    return local_frame(spark, [row], _MODEL_SCHEMA)


def model_from_frame(model_df: DataFrame) -> LinearModel | None:
    """Deserialise a model from the output of `model_to_frame`. Returns None if the DataFrame is empty."""
    row = model_df.first()
    if row is None:
        return None
    design = Design(tuple(row.features), tuple(row.origin), row.degree)
    return LinearModel(design, tuple(row.weights), row.intercept, row.n_rows)


def with_prediction(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Apply `LinearModel.transform`, or add a null ``prediction`` column if `model` is None."""
    return (
        df.withColumn("prediction", lit(None).cast("double"))
        if model is None
        else model.transform(df)
    )
