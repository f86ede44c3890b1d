"""DuckDB SQL equivalents of the jobs in `reports`."""

from itertools import combinations

from panelmill.models.linear_sql import LEAST_SQUARES, with_products
from panelmill.plans.conform_sql import SOURCES, log, summary
from panelmill.settings import MAPS, MODELS, THEMES

_THEME_NAMES = [theme.name for theme in THEMES]
_VARIABLES = [
    "account",
    "institution_account",
    "no_account",
    "used_internet",
    "log_geo_outreach",
    "log_use_of_services",
    "log_gdp",
]

# Requires a preceding CTE ``trial_cells(trial, country_name, source, indicator, value, is_learned)``. Each trial
# derives its top indicator per theme and its imputation means from its training cells (``is_learned``) only.
FEATURE_STEPS = f"""
themes AS (
    SELECT unnest({_THEME_NAMES}) AS theme, unnest(range(1, 7))::INT AS theme_no
), members AS (
    SELECT *, row_number() OVER (
        PARTITION BY trial, theme ORDER BY median_value DESC, source = 'supply', first_ordinal, indicator
    )::INT AS median_rank
    FROM (
        SELECT trial, source, indicator, {summary("value")}
        FROM trial_cells WHERE is_learned AND source <> 'gdp' GROUP BY ALL)
    JOIN themes ON contains(indicator, theme)
    LEFT JOIN (SELECT 'survey' AS source, indicator, min(ordinal) AS first_ordinal FROM survey_catalog GROUP BY ALL)
        USING (source, indicator)
), winners AS (
    FROM members WHERE median_rank = 1
), trial_features AS (
    SELECT trial, country_name, is_learned, {log("gdp")} AS log_gdp,
        list(CASE WHEN contains(indicator, '%') THEN filled ELSE {log("filled")} END ORDER BY theme_no) AS features
    FROM (
        SELECT trial, country_name, labels.is_learned, gdp, theme_no, indicator, coalesce(value, mean_value) AS filled
        FROM (SELECT trial, country_name, is_learned, value AS gdp FROM trial_cells WHERE source = 'gdp') AS labels
        JOIN winners USING (trial) LEFT JOIN trial_cells USING (trial, country_name, source, indicator))
    GROUP BY trial, country_name, is_learned, gdp
), modelled AS (
    FROM trial_features WHERE list_count(features) = 6 AND log_gdp IS NOT NULL
)"""

_PAIRS = " UNION ALL ".join(
    f"SELECT country_name, '{x}' AS x_var, '{y}' AS y_var, {x} AS x, {y} AS y, income_group FROM exploration"
    for x, y in combinations(_VARIABLES, 2)
)
_MAPS = [
    {"map_name": name, "source": item.source, "indicator": item.name}
    for name, item in MAPS.items()
]

_STUDY = f"""{SOURCES}, trial_cells AS (
    SELECT 0 AS trial, *, true AS is_learned FROM cross_section
), {FEATURE_STEPS}, feature_matrix AS (
    SELECT country_name, {", ".join(f"features[{n}] AS {theme.feature}" for n, theme in enumerate(THEMES, 1))}, log_gdp
    FROM trial_features
), exploration AS (
    SELECT country_name, income_group, account, institution_account, no_account, used_internet,
        {log("geo_outreach")} AS log_geo_outreach, {log("use_of_services")} AS log_use_of_services, log_gdp
    FROM feature_matrix JOIN countries USING (country_name)
), feature_summary AS (
    SELECT variable, {summary("value")}
    FROM (
        SELECT unnest({[*_THEME_NAMES, "gdppercap"]}) AS variable, unnest(features || [log_gdp]) AS value
        FROM trial_features)
    GROUP BY variable
), map_cells AS (
    SELECT shape_id, map_name, country_name, value,
        CASE WHEN map_name = 'account' THEN value ELSE {log("value")} END AS f
    FROM (
        SELECT shape_id, iso_a3, unnest({_MAPS}, recursive := true)
        FROM country_shapes WHERE continent IS DISTINCT FROM 'Antarctica')
    LEFT JOIN (
        SELECT country_id AS iso_a3, min(country_name) AS country_name
        FROM countries SEMI JOIN cross_section USING (country_name) GROUP BY ALL) USING (iso_a3)
    LEFT JOIN cross_section USING (country_name, source, indicator)
), world_map_values AS (
    SELECT shape_id, map_name, country_name, value, value IS NULL AS is_missing,
        (f - min(f) OVER one_map) / nullif(max(f) OVER one_map - min(f) OVER one_map, 0) AS colour_position
    FROM map_cells WINDOW one_map AS (PARTITION BY map_name)
), theme_strip_points AS (
    SELECT theme, source, indicator, country_name, value, median_rank,
        value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM cross_section JOIN members USING (source, indicator)
), theme_box_stats AS (
    SELECT theme, source, indicator, n_values, q1, median_value, q3, whisker_low, whisker_high, n_outliers, median_rank,
        NOT bool_or(contains(indicator, '%')) OVER (PARTITION BY theme) AS log_axis
    FROM members JOIN (
        SELECT theme, source, indicator, min(value) FILTER (NOT is_outlier) AS whisker_low,
            max(value) FILTER (NOT is_outlier) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
        FROM theme_strip_points GROUP BY ALL) USING (theme, source, indicator)
), pair_points AS (
    FROM ({_PAIRS}) WHERE x IS NOT NULL AND y IS NOT NULL
), grouped_values AS (
    SELECT variable, income_group, value
    FROM exploration UNPIVOT (value FOR variable IN ({", ".join(_VARIABLES)})) WHERE income_group IS NOT NULL
), density_grid AS (
    SELECT *, low + grid_no * (high - low) / 199 AS x
    FROM (
        SELECT variable, income_group, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
            min(value) - 3 * bandwidth AS low, max(value) + 3 * bandwidth AS high, unnest(range(200))::INT AS grid_no
        FROM grouped_values GROUP BY variable, income_group HAVING count(DISTINCT value) > 1)
), income_group_density AS (
    SELECT variable, income_group, grid_no, x,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / sqrt(2 * pi()) / bandwidth AS density, bandwidth
    FROM density_grid JOIN grouped_values USING (variable, income_group)
    GROUP BY variable, income_group, grid_no, x, bandwidth
), split AS (
    SELECT *,
        row_number() OVER (ORDER BY md5('10:' || country_name), country_name) <= (count(*) OVER () + 4) // 5
            AS is_test,
        (ntile(5) OVER (ORDER BY country_name) - 1)::INT AS fold
    FROM modelled
)"""


def model_comparison_ctes(trials_sql: str, extra_ctes: str = "") -> str:
    """Return the study CTEs plus CTEs that fit each model on the training rows of `trials_sql` and predict all rows."""
    return f"""{_STUDY}, {extra_ctes} design AS (
        SELECT struct_pack(model, held_out) AS fit, CASE WHEN model LIKE 'Stochastic%' THEN 0.0001 ELSE 0 END AS alpha,
            country_name AS row_key, is_train, log_gdp AS actual,
            CASE WHEN model LIKE 'Polynomial%' THEN {with_products("features")} ELSE features END AS terms
        FROM (SELECT *, unnest({list(MODELS)}) AS model FROM ({trials_sql}))
    ), {LEAST_SQUARES}"""


_HOLDOUT = f"""{model_comparison_ctes("SELECT *, 0 AS held_out, NOT is_test AS is_train FROM split")}, holdout_predictions AS (
    SELECT fit.model, row_key AS country_name, actual, prediction FROM predicted WHERE NOT is_train
), holdout_report AS (
    SELECT fit.model, n_rows AS n_test, round_even(mae, 2) AS mae, round_even(mse, 2) AS mse,
        round_even(sqrt(scores.mse), 2) AS rmse
    FROM scores WHERE NOT is_train
), holdout_coefficients AS (
    SELECT {[*_THEME_NAMES, "intercept"]}[i] AS variable, coefficient, n_rows AS n_train
    FROM coefficients JOIN intercepts USING (fit) WHERE fit.model = 'Linear Regression'
), calibration_lines AS (
    SELECT model, slope, intercept, count(*) AS n, avg(actual) AS m, var_pop(actual) * count(*) AS sxx,
        sum(pow(prediction - intercept - slope * actual, 2)) / (count(*) - 2) AS s2,
        min(actual) AS low, max(actual) AS high, unnest(range(100))::INT AS grid_no
    FROM holdout_predictions JOIN (
        SELECT model, regr_slope(prediction, actual) AS slope, regr_intercept(prediction, actual) AS intercept
        FROM holdout_predictions GROUP BY model) USING (model)
    GROUP BY model, slope, intercept HAVING n >= 3 AND low < high
), holdout_calibration AS (
    SELECT model, grid_no, x, slope, intercept, fitted, fitted - margin AS band_low, fitted + margin AS band_high
    FROM (
        SELECT *, low + grid_no * (high - low) / 99 AS x, intercept + slope * x AS fitted,
            1.96 * sqrt(s2 * (1 / n + pow(x - m, 2) / sxx)) AS margin
        FROM calibration_lines)
)"""

_FOLD_TRIALS = "SELECT *, fold <> held_out AS is_train FROM (SELECT *, unnest(range(5))::INT AS held_out FROM split)"
_FOLDS = f"""{model_comparison_ctes(_FOLD_TRIALS)}, fold_scores AS (
    SELECT fit.model, fit.held_out AS fold, n_rows AS n_test, -mse AS neg_mse, r2
    FROM scores WHERE NOT is_train AND (SELECT count(*) FROM split) >= 5
)"""

THEME_WINNERS = f"{_STUDY} SELECT theme, theme_no, source, indicator, median_value, n_values FROM winners"

THEME_FEATURE_MATRIX = f"{_STUDY} SELECT * FROM feature_matrix"

EXPLORATION_TABLE = f"{_STUDY} SELECT * FROM exploration"

FEATURE_SUMMARY = f"{_STUDY} SELECT * FROM feature_summary"

FEATURE_IMPUTATION_REPORT = f"""{_STUDY}
SELECT theme, indicator, count(*) AS n_countries, count(*) - count(value) AS n_filled, avg(value) AS filled_with,
    count(*) - count(features[theme_no]) AS n_undefined
FROM trial_features JOIN winners USING (trial) LEFT JOIN cross_section USING (country_name, source, indicator)
GROUP BY theme, indicator"""

INCOME_GROUP_PROFILE = f"""{SOURCES}
SELECT source, indicator, income_group, count(*) AS n_countries, avg(value) AS mean_value,
    median(value) AS median_value, overall_median
FROM (SELECT *, median(value) OVER (PARTITION BY source, indicator) AS overall_median FROM cross_section)
JOIN countries USING (country_name) WHERE income_group IS NOT NULL GROUP BY ALL"""

WORLD_MAP_VALUES = f"{_STUDY} SELECT * FROM world_map_values"

THEME_BOX_STATS = f"{_STUDY} SELECT * FROM theme_box_stats"

THEME_STRIP_POINTS = f"{_STUDY} SELECT * FROM theme_strip_points"

PAIR_POINTS = f"{_STUDY} SELECT * FROM pair_points"

FEATURE_CORRELATIONS = f"""{_STUDY}
SELECT x_var, y_var, count(*) AS n_countries,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pair_points GROUP BY x_var, y_var"""

INCOME_GROUP_DENSITY = f"{_STUDY} SELECT * FROM income_group_density"

HOLDOUT_SPLIT = f"{_STUDY} SELECT country_name, is_test FROM split"

HOLDOUT_PREDICTIONS = f"{_HOLDOUT} SELECT * FROM holdout_predictions"

HOLDOUT_REPORT = f"{_HOLDOUT} SELECT * FROM holdout_report"

HOLDOUT_ERRORS_BY_INCOME_GROUP = f"""{_HOLDOUT}
SELECT model, income_group, count(*) AS n_test, avg(abs(prediction - actual)) AS mae,
    avg(pow(prediction - actual, 2)) AS mse, sqrt(mse) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - mse / var_pop(actual) END AS r2
FROM holdout_predictions JOIN countries USING (country_name) GROUP BY model, income_group"""

HOLDOUT_COEFFICIENTS = f"{_HOLDOUT} SELECT * FROM holdout_coefficients"

HOLDOUT_CALIBRATION = f"{_HOLDOUT} SELECT * FROM holdout_calibration"

CROSS_VALIDATION_FOLDS = f"{_FOLDS} SELECT * FROM fold_scores"

CROSS_VALIDATION_REPORT = f"""{_FOLDS}
SELECT model, sum(n_test)::BIGINT AS n_countries, round_even(avg(neg_mse), 2) AS neg_mse,
    CASE WHEN count(r2) = 5 THEN round_even(avg(r2), 2) END AS r2
FROM fold_scores GROUP BY model"""

_OUTPUT_ROWS = {
    "clean_cross_section": "cross_section",
    "feature_summary": "feature_summary",
    "world_map_values": "world_map_values",
    "theme_box_stats": "theme_box_stats",
    "theme_strip_points": "theme_strip_points",
    "pair_points": "pair_points",
    "income_group_density": "density_grid",
    "pca_by_income_group": "split WHERE NOT is_test",
    "cross_validation_report": "range(3) WHERE (SELECT count(*) FROM split) >= 5",
    "holdout_report": "holdout_report",
    "holdout_calibration": "holdout_calibration",
    "holdout_coefficients": "holdout_coefficients",
}

FULL_STUDY_RUN = _HOLDOUT + " UNION ALL ".join(
    f"\nSELECT '{name}' AS output_name, count(*) AS n_rows FROM {relation}"
    for name, relation in _OUTPUT_ROWS.items()
)
