"""PCA by covariance eigendecomposition for narrow tables and by subspace iteration for wide tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, raise_error, when, zip_with

from panelmill.functions.expressions import double_sql, typed_literal, quoted
from panelmill.functions.numbers import is_finite
from panelmill.models.moments import NOT_FINITE_MESSAGE, collect_moments
from panelmill.models.subspace import CentredRows, leading_eigenvectors

# Up to this many features, the covariance matrix is no larger than the iteration state and needs only one pass.
MAX_NARROW_FEATURES = 64


@dataclass(frozen=True, eq=False)
class Components:
    """Unit eigenvectors of the sample covariance matrix, one per row of `loadings`, sorted by descending variance."""

    features: tuple[str, ...]
    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def signed(
        cls,
        features: Sequence[str],
        mean: np.ndarray,
        vectors: np.ndarray,
        variances: np.ndarray,
        total_variance: float,
    ) -> "Components":
        """Build components, resolving sign ambiguity by making each vector's first largest-magnitude entry positive."""
        loadings = vectors.T
        max_indices = np.isclose(
            abs(loadings), abs(loadings).max(axis=1, keepdims=True), rtol=1e-12, atol=0
        ).argmax(axis=1)
        loadings = (
            loadings * np.sign(loadings[np.arange(len(loadings)), max_indices])[:, None]
        )
        return cls(
            tuple(features), mean, loadings, np.maximum(variances, 0), total_variance
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one score column per component: ``pca1``, ``pca2`` and so on."""
        return df.withColumns(
            {
                f"pca{component_no}": self._score(loading)
                for component_no, loading in enumerate(self.loadings, 1)
            }
        )

    def table(self) -> list[tuple]:
        """Return (component number, feature name, loading, variance, explained variance ratio) tuples."""
        return [
            (component_no, name, loading, variance, variance / self.total_variance)
            for component_no, (loadings, variance) in enumerate(
                zip(self.loadings, self.variances, strict=True), 1
            )
            for name, loading in zip(self.features, loadings, strict=True)
            if self.total_variance > 0
        ]

    def _score(self, loading: np.ndarray) -> Column:
        """Build the score expression for one component.

        Wide inputs use an array aggregate, because Spark can't plan a sum of many hundreds of terms.
        """
        if len(self.features) <= MAX_NARROW_FEATURES:
            centred = [
                f"({quoted(name)} - {double_sql(mean)})"
                for name, mean in zip(self.features, self.mean)
            ]
            return expr(
                " + ".join(
                    f"{double_sql(w)} * {term}" for w, term in zip(loading, centred)
                )
            )
        mean_loading_pairs = typed_literal(
            np.column_stack([self.mean, loading]).tolist(), "array<array<double>>"
        )
        products = zip_with(
            _feature_array(self.features),
            mean_loading_pairs,
            lambda x, pair: (x - pair[0]) * pair[1],
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _feature_array(features: Sequence[str]) -> Column:
    return expr(f"cast(array({', '.join(map(quoted, features))}) AS array<double>)")


def fit_pca(
    df: DataFrame, features: Sequence[str], n_components: int = 2
) -> Components | None:
    """Fit PCA on centred, unscaled features. Returns None for empty input and raises on missing values."""
    if len(features) > MAX_NARROW_FEATURES:
        validated_vector = F.transform(
            _feature_array(features),
            lambda x: when(is_finite(x), x).otherwise(raise_error(NOT_FINITE_MESSAGE)),
        )
        return fit_wide_pca(df, validated_vector, features, n_components)
    moments = collect_moments(df, list(map(quoted, features)))
    if moments is None:
        return None
    covariance = (
        moments.covariance
        * np.outer(moments.varies, moments.varies)
        * moments.n
        / max(moments.n - 1, 1)
    )
    variances, vectors = (
        part[..., ::-1][..., :n_components] for part in np.linalg.eigh(covariance)
    )
    return Components.signed(
        features, moments.mean, vectors, variances, float(np.trace(covariance))
    )


def fit_wide_pca(
    df: DataFrame,
    vector: Column,
    features: Sequence[str],
    n_components: int = 2,
    standardise: bool = False,
) -> Components | None:
    """Fit PCA on an array column with one element per feature, such as `Panel.dense`.

    Missing values are imputed with the feature mean. With `standardise`, features are divided by their standard
    deviations, and rows must be scaled the same way before they are transformed. The full covariance matrix is never
    materialised. Returns None if there are no rows or no features.
    """
    centred_rows = CentredRows(df, vector, len(features), standardise)
    if not centred_rows.n_rows:
        return None
    variances, vectors = leading_eigenvectors(
        centred_rows.covariance_times, len(features), n_components
    )
    return Components.signed(
        features,
        centred_rows.mean / centred_rows.scale,
        vectors,
        variances,
        centred_rows.total_variance,
    )


def pca_project(
    df: DataFrame, features: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Fit PCA on the DataFrame and add each row's component scores."""
    components = fit_pca(df, features, n_components)
    if components is None:
        return df.withColumns(
            {f"pca{n}": lit(None).cast("double") for n in range(1, n_components + 1)}
        )
    return components.transform(df)
