"""DuckDB SQL reference queries for the jobs in `conformed`."""

from panelmill.plans.conform_sql import SOURCES, log

YEARLY_CROSS_SECTIONS = f"{SOURCES} SELECT * FROM covered_facts"

INDICATOR_CHANGE_REPORT = f"""{SOURCES}, scaled AS (
    SELECT *, CASE WHEN contains(indicator, '%') THEN value ELSE {log("value")} END AS level FROM facts
), pairs AS (
    SELECT country_name, source, indicator, lag(year) OVER history AS from_year, year AS to_year,
        level - lag(level) OVER history AS change
    FROM scaled WHERE source <> 'gdp' WINDOW history AS (PARTITION BY country_name, source, indicator ORDER BY year)
), with_growth AS (
    SELECT pairs.*, later.level - earlier.level AS growth
    FROM pairs
    LEFT JOIN scaled AS earlier
        ON earlier.source = 'gdp' AND earlier.country_name = pairs.country_name AND earlier.year = from_year
    LEFT JOIN scaled AS later
        ON later.source = 'gdp' AND later.country_name = pairs.country_name AND later.year = to_year
    WHERE change IS NOT NULL
)
SELECT source, indicator, from_year, to_year, count(*) AS n_countries, avg(change) AS mean_change,
    quantile_cont(change, 0.5) AS median_change, count(growth) AS n_with_growth,
    CASE WHEN count(growth) >= 3 AND count(DISTINCT growth) > 1
        AND count(DISTINCT change) FILTER (growth IS NOT NULL) > 1 THEN corr(change, growth) END AS correlation
FROM with_growth GROUP BY source, indicator, from_year, to_year"""
