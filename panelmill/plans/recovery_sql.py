"""DuckDB SQL equivalents of the jobs in `recovery`."""

from panelmill.plans.conform_sql import SOURCES, log, source_ctes
from panelmill.plans.reports_sql import CROSS_VALIDATION_FOLDS, model_comparison_ctes

RECONCILED_CROSS_SECTION = f"""
WITH listed AS ({SOURCES} SELECT * FROM countries), respelled AS (
    SELECT wb_observations.* REPLACE (
        struct_pack(id := country.id, value := coalesce(country_name, sole_name)) AS country)
    FROM wb_observations LEFT JOIN listed ON country.value = country_name
    LEFT JOIN (
        SELECT iso2code AS code, min(country_name) AS sole_name FROM listed GROUP BY ALL HAVING count(*) = 1
    ) ON country.id = code AND code <> ''
)
SELECT *, country_name NOT IN ({SOURCES} SELECT country_name FROM cross_section) AS is_recovered
FROM (WITH {source_ctes(records="respelled")} SELECT * FROM cross_section)"""

_TRAINED_AND_SCORED = f"""
    SELECT country_name, log_gdp, features, 0 AS held_out, true AS is_train FROM modelled
    UNION ALL
    SELECT country_name, NULL,
        list(CASE WHEN contains(indicator, '%') THEN filled ELSE {log("filled")} END ORDER BY theme_no), 0, false
    FROM unlabelled_cells GROUP BY country_name"""

_UNLABELLED_CELLS = """unlabelled_cells AS (
    SELECT country_name, theme_no, indicator, value, coalesce(value, mean_value) AS filled
    FROM (
        SELECT country_name, year, 0 AS trial FROM facts WHERE year = 2017 GROUP BY ALL
        HAVING count(DISTINCT source) = 2 AND NOT bool_or(source = 'gdp'))
    JOIN winners USING (trial) LEFT JOIN facts USING (country_name, year, source, indicator)
),"""

MISSING_GDP_ESTIMATES = f"""
WITH best AS (
    SELECT model, sum(n_test)::BIGINT AS n_train FROM ({CROSS_VALIDATION_FOLDS})
    GROUP BY model ORDER BY avg(neg_mse) DESC, model LIMIT 1
), estimates AS (
    {model_comparison_ctes(_TRAINED_AND_SCORED, _UNLABELLED_CELLS)}
    SELECT country_name, fit.model, (6 - count(value))::INT AS n_gaps,
        CASE WHEN bool_and(contains(indicator, '%') OR filled > 0) THEN prediction END AS prediction
    FROM predicted JOIN unlabelled_cells ON row_key = country_name GROUP BY country_name, fit, prediction
)
SELECT country_name, model, n_train, n_gaps, prediction FROM estimates JOIN best USING (model)"""
