"""DuckDB SQL equivalents of the jobs in `robustness`."""

from panelmill.models.linear_sql import LEAST_SQUARES
from panelmill.plans.conform_sql import SOURCES, source_ctes
from panelmill.plans.reports_sql import FEATURE_STEPS

_FIT_PER_TRIAL = f"""{FEATURE_STEPS}, design AS (
    SELECT trial AS fit, 0 AS alpha, country_name AS row_key, is_learned AS is_train,
        features AS terms, log_gdp AS actual
    FROM modelled
), {LEAST_SQUARES}"""

STUDY_BY_YEAR = f"""{SOURCES}, trial_cells AS (
    SELECT year AS trial, country_name, source, indicator, value, true AS is_learned FROM covered_facts
), {_FIT_PER_TRIAL}
SELECT trial AS year, theme, indicator, median_value, weight AS coefficient, intercept, n_rows AS n_countries
FROM weights JOIN intercepts USING (fit) JOIN winners ON fit = trial AND i = theme_no
WHERE n_rows >= 7"""

LONE_OBSERVATION_IMPACT = f"""{SOURCES}, trial_cells AS MATERIALIZED (
    SELECT 'kept' AS trial, *, true AS is_learned FROM cross_section
    UNION ALL (WITH {source_ctes(singletons=False)} SELECT 'dropped', *, true FROM cross_section)
), {FEATURE_STEPS}, design AS (
    SELECT trial AS fit, 0 AS alpha, country_name AS row_key, features AS terms, log_gdp AS actual,
        row_number() OVER (PARTITION BY trial ORDER BY md5('10:' || country_name), country_name)
            > (count(*) OVER (PARTITION BY trial) + 4) // 5 AS is_train
    FROM modelled
), {LEAST_SQUARES}, sizes AS (
    SELECT trial, count(DISTINCT country_name) AS n_countries, count(*) FILTER (source = 'supply') AS n_supply_cells
    FROM trial_cells GROUP BY trial
)
SELECT trial AS handling, theme, source, indicator, median_value, n_values, weight AS coefficient, n_countries,
    n_supply_cells
FROM winners JOIN sizes USING (trial) LEFT JOIN weights ON fit = trial AND i = theme_no"""

LEAK_FREE_CROSS_VALIDATION = f"""{SOURCES}, trials AS (
    SELECT country_name, ntile(5) OVER (ORDER BY country_name) - 1 AS fold, unnest(range(5))::INT AS trial
    FROM cross_section WHERE source = 'gdp' AND value > 0
), trial_cells AS (
    SELECT trial, country_name, source, indicator, value, fold <> trial AS is_learned
    FROM cross_section JOIN trials USING (country_name)
), {_FIT_PER_TRIAL}
SELECT fold, (SELECT count(*) FROM design WHERE fit = fold AND is_train) AS n_train,
    (SELECT count(*) FROM design WHERE fit = fold AND NOT is_train) AS n_test,
    (SELECT mse FROM scores WHERE fit = fold AND NOT is_train) AS mse
FROM (SELECT unnest(range(5))::INT AS fold)"""
