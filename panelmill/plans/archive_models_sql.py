"""DuckDB reference queries for the least-squares jobs in `archive_models`."""

from panelmill.models.linear_sql import LEAST_SQUARES, with_products
from panelmill.plans.archive import FEATURES, LEVELS, SHARES
from panelmill.plans.conform_sql import finite, log

_USABLE = f"""
WITH RECURSIVE usable AS (
    SELECT row_id, income_group, obs_year, [{", ".join([*map(finite, SHARES), *map(log, LEVELS)])}] AS features,
        {log("gdp_per_capita")} AS actual
    FROM panel_archive WHERE list_count(features) = 6 AND actual IS NOT NULL
)"""
_TERM = f"{[*FEATURES, 'intercept']}[i] AS term"

LINEAR_REGRESSION_FIT = f"""{_USABLE}, design AS (
    SELECT 0 AS fit, 0 AS alpha, row_id AS row_key, true AS is_train, features AS terms, actual FROM usable
), {LEAST_SQUARES}
SELECT {_TERM}, coefficient, n_rows, r2 FROM coefficients JOIN scores USING (fit) WHERE n_rows >= 7"""

REGRESSION_BY_INCOME_GROUP = f"""{_USABLE}, design AS (
    SELECT struct_pack(income_group, obs_year) AS fit, 0 AS alpha, row_id AS row_key, true AS is_train,
        features AS terms, actual
    FROM usable WHERE income_group IS NOT NULL AND obs_year IS NOT NULL
), {LEAST_SQUARES}
SELECT fit.income_group, fit.obs_year, {_TERM}, coefficient, n_rows, mse
FROM coefficients JOIN scores USING (fit) WHERE n_rows >= 8"""

POLYNOMIAL_REGRESSION_SCORES = f"""{_USABLE}, design AS (
    SELECT 0 AS fit, 0 AS alpha, row_id AS row_key, coalesce(obs_year < 2010, false) AS is_train,
        {with_products("features")} AS terms, actual
    FROM usable
), {LEAST_SQUARES}
SELECT row_key AS row_id, is_train, actual, prediction FROM predicted"""

RIDGE_PENALTY_SEARCH = f"""{_USABLE}, trials AS (
    SELECT *, ntile(5) OVER (ORDER BY row_id) - 1 AS fold, unnest(range(25)) AS fit FROM usable
), design AS (
    SELECT fit, [0.0001, 0.001, 0.01, 0.1, 1][fit // 5 + 1]::DOUBLE AS alpha, row_id AS row_key,
        fold <> fit % 5 AS is_train, features AS terms, actual
    FROM trials
), {LEAST_SQUARES}
SELECT (fit // 5 + 1)::INT AS penalty_no, alpha, avg(mse) AS cv_mse,
    row_number() OVER (ORDER BY avg(mse), alpha) = 1 AS is_best
FROM scores JOIN (SELECT DISTINCT fit, alpha FROM design) USING (fit)
WHERE NOT is_train GROUP BY 1, 2 HAVING count(*) = 5"""
