"""Means and covariances: the sufficient statistics for least squares, ridge regression and PCA."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from panelmill.functions.expressions import column, quoted

# A term is treated as constant if its range relative to its magnitude is within this rounding tolerance.
CONSTANT_TOLERANCE = 1e-13

NOT_FINITE_MESSAGE = "Model inputs must be finite; drop or fill missing values first"


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means, ranges and population covariance matrix of a set of terms.

    ``root`` is an optional triangular factor such that ``root.T @ root`` is the covariance matrix. It retains twice
    as many significant digits as the covariance matrix in low-variance directions.
    """

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    covariance: np.ndarray
    root: np.ndarray | None = None

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        root = np.linalg.qr(matrix - mean, mode="r") / np.sqrt(len(matrix))
        return cls(
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            root.T @ root,
            root,
        )

    @classmethod
    def from_ring(cls, terms: Sequence[Row]) -> "Moments":
        covariance = np.empty((len(terms), len(terms)))
        for term in terms:
            paired_indices = (term.place + np.arange(len(term.ahead))) % len(terms)
            covariance[term.place, paired_indices] = covariance[
                paired_indices, term.place
            ] = term.ahead
        mean, low, high = (
            np.array([term[name] for term in terms]) for name in ("mean", "low", "high")
        )
        return cls(terms[0].n, mean, low, high, covariance)

    def __add__(self, other: "Moments") -> "Moments":
        """Return the pooled moments of both sets of rows."""
        n = self.n + other.n
        fraction = other.n / n
        delta = other.mean - self.mean
        within = (1 - fraction) * self.covariance + fraction * other.covariance
        between = fraction * (1 - fraction) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        root = None
        if self.root is not None and other.root is not None:
            weights = np.sqrt([1 - fraction, fraction, fraction * (1 - fraction)])
            root = np.linalg.qr(
                np.vstack(
                    [
                        w * part
                        for w, part in zip(weights, (self.root, other.root, delta))
                    ]
                ),
                "r",
            )
        return Moments(
            n, self.mean + fraction * delta, low, high, within + between, root
        )

    def condition(self, n_terms: int) -> float:
        """Return the condition number of the first `n_terms` terms after standardisation.

        Without `root`, values above 1e7 are unreliable.
        """
        varying = np.flatnonzero(self.varies[:n_terms])
        if not len(varying):
            return 1.0
        scale = np.sqrt(np.diag(self.covariance)[varying])
        if self.root is None:
            return float(
                np.sqrt(
                    np.linalg.cond(
                        self.covariance[np.ix_(varying, varying)]
                        / np.outer(scale, scale)
                    )
                )
            )
        return float(np.linalg.cond(self.root[:, varying] / scale))

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant terms. Uses the range, since a computed variance is rarely exactly zero."""
        return self.high - self.low > CONSTANT_TOLERANCE * np.maximum(
            abs(self.low), abs(self.high)
        )


def _aggregate_term_moments(
    df: DataFrame, terms: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate one ``_term`` struct per group and term in a single pass. `terms` are SQL expressions.

    One aggregate per pair of terms would produce hundreds of columns, too many for Spark's code generation. Instead,
    each term is exploded into its own row, and ``ahead`` holds its covariances with itself and the next half of the
    terms in cyclic order.
    A null, NaN or infinite term raises an error, since dropping it would bias some covariances and not others.
    """
    n_terms = len(terms)
    values_sql = ", ".join(f"coalesce(double({term}), double('nan'))" for term in terms)
    exploded_df = df.selectExpr(
        *map(quoted, by), f"array({values_sql}) AS _values"
    ).selectExpr("*", "posexplode_outer(_values) AS (_place, _value)")
    covariances_sql = ", ".join(
        f"covar_pop(_value, get(_values, (_place + {offset}) % {n_terms}))"
        for offset in range(n_terms // 2 + 1)
    )
    error_sql = f"raise_error('{NOT_FINITE_MESSAGE}')"
    term_sql = f"""struct(
        _place AS place, if(abs(avg(_value)) < double('inf'), count(*), {error_sql}) AS n,
        avg(_value) AS mean, min(_value) AS low, max(_value) AS high, array({covariances_sql}) AS ahead)"""
    return (
        exploded_df.groupBy(*map(column, by), "_place")
        .agg(expr(f"{term_sql} AS _term"))
        .drop("_place")
    )


def collect_moments_by_group(
    df: DataFrame, terms: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Collect the moments of a bounded number of groups, such as folds. For unbounded groups, use `moment_table`."""
    terms_by_group = defaultdict(list)
    for *key, term in _aggregate_term_moments(df, terms, by).collect():
        terms_by_group[tuple(key)].append(term)
    return {
        key: Moments.from_ring(sorted(term_rows))
        for key, term_rows in terms_by_group.items()
    }


def collect_moments(df: DataFrame, terms: Sequence[str]) -> Moments | None:
    """Return the moments over all rows, or None if the DataFrame is empty."""
    return collect_moments_by_group(df, terms, []).get(())


def moment_table(df: DataFrame, terms: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return one row per group with the `Moments` fields as arrays, without collecting to the driver."""
    n_terms = len(terms)
    grouped_df = (
        _aggregate_term_moments(df, terms, by)
        .groupBy(*map(column, by))
        .agg(expr("sort_array(collect_list(_term)) AS _ring"))
    )
    entry_sql = f"coalesce(get(_ring[i].ahead, pmod(j - i, {n_terms})), get(_ring[j].ahead, pmod(i - j, {n_terms})))"
    indices_sql = f"sequence(0, {n_terms - 1})"
    return grouped_df.where("size(_ring) > 0").selectExpr(
        *map(quoted, by),
        "_ring[0].n AS n",
        "_ring.mean",
        "_ring.low",
        "_ring.high",
        f"transform({indices_sql}, i -> transform({indices_sql}, j -> {entry_sql})) AS covariance",
    )
