"""DuckDB SQL equivalents of the exact jobs in `indicators`."""

from panelmill.plans.conform_sql import SOURCES, summary

INDICATOR_YEAR_SUMMARY = f"""{SOURCES}
SELECT *, row_number() OVER (PARTITION BY year ORDER BY median_value DESC, indicator_id)::INT AS median_rank
FROM (SELECT indicator_id, year, {summary("value")} FROM current_values GROUP BY ALL)"""

CARRY_FORWARD_METRICS = f"""{SOURCES}, pairs AS (
    SELECT indicator_id, value AS actual,
        lag(value) OVER (PARTITION BY indicator_id, country_name ORDER BY year) - value AS miss
    FROM current_values QUALIFY year = 2017 AND miss IS NOT NULL
)
SELECT indicator_id, count(*) AS n_pairs, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - mse / var_pop(actual) END AS r2
FROM pairs GROUP BY indicator_id"""

INDICATOR_GDP_SCREEN = f"""{SOURCES}, pairs AS (
    SELECT indicator_id, year, value AS x, ln(gdp_per_capita) AS y
    FROM current_values JOIN gdp_cells USING (country_name, year)
    WHERE indicator_id <> 'NY.GDP.PCAP.PP.KD' AND gdp_per_capita > 0
)
SELECT indicator_id, year, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM pairs GROUP BY indicator_id, year HAVING count(*) >= 3"""

INDICATOR_CORRELATIONS = f"""{SOURCES}
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS n_pairs,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM survey_cells AS a JOIN survey_cells AS b USING (country_name, year)
WHERE year = 2017 AND a.indicator < b.indicator
GROUP BY 1, 2 HAVING count(*) >= 3"""
