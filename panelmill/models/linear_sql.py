"""Least squares in DuckDB SQL, used by the reference queries that validate the model jobs."""


def with_products(features: str) -> str:
    """Return SQL that extends a list of six features with their 21 degree-2 products."""
    products = ", ".join(
        f"{features}[{i}] * {features}[{j}]" for i in range(1, 7) for j in range(i, 7)
    )
    return f"({features} || [{products}])"


# Must follow a CTE ``design(fit, alpha, row_key, is_train, terms, actual)`` in a recursive ``WITH``. Each ``fit`` is
# solved by Gauss-Jordan elimination on its covariance matrix, with the label as term 0.
LEAST_SQUARES = """
term_values AS (
    SELECT fit, alpha, row_key, is_train, actual, unnest(range(len(terms) + 1)) AS i, unnest([actual] || terms) AS x
    FROM design
), covariances AS (
    SELECT fit, a.i, b.i AS j, avg(a.x) AS mean, count(*) AS n_rows,
        covar_pop(a.x, b.x) * CASE WHEN a.i = b.i THEN 1 + any_value(a.alpha) ELSE 1 END AS entry
    FROM term_values AS a JOIN term_values AS b USING (fit, row_key) WHERE a.is_train GROUP BY fit, a.i, b.i
), elimination AS (
    SELECT fit, i, j, entry, entry AS at_start, 1 AS k FROM covariances
    UNION ALL
    SELECT fit, i, j,
        CASE
            WHEN corner <= 1e-12 * corner_at_start THEN CASE WHEN i = k THEN 0 ELSE entry END
            WHEN i = k THEN entry / corner
            ELSE entry - in_row * in_column / corner
        END,
        at_start, k + 1
    FROM (
        SELECT *, max(entry) FILTER (i = k AND j = k) OVER (PARTITION BY fit) AS corner,
            max(at_start) FILTER (i = k AND j = k) OVER (PARTITION BY fit) AS corner_at_start,
            max(entry) FILTER (j = k) OVER (PARTITION BY fit, i) AS in_row,
            max(entry) FILTER (i = k) OVER (PARTITION BY fit, j) AS in_column
        FROM elimination)
    WHERE corner IS NOT NULL
), weights AS (
    SELECT fit, i, arg_max(entry, k) AS weight FROM elimination WHERE j = 0 AND i > 0 GROUP BY fit, i
), intercepts AS (
    SELECT fit, sum(mean * coalesce(-weight, 1)) AS intercept, any_value(n_rows) AS n_rows
    FROM covariances LEFT JOIN weights USING (fit, i) WHERE j = 0 GROUP BY fit
), coefficients AS (
    SELECT fit, i, weight AS coefficient FROM weights UNION ALL SELECT fit, -1, intercept FROM intercepts
), predicted AS (
    SELECT fit, row_key, is_train, actual, intercept + sum(weight * x) AS prediction, prediction - actual AS miss
    FROM term_values JOIN weights USING (fit, i) JOIN intercepts USING (fit)
    GROUP BY fit, row_key, is_train, actual, intercept
), scores AS (
    SELECT fit, is_train, count(*) AS n_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
        CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2
    FROM predicted GROUP BY fit, is_train
)"""
