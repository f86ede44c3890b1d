"""DuckDB reference queries for the jobs in `audits`."""

from panelmill.plans.conform_sql import (
    CODE_RECORDS,
    DIMENSION_RECORDS,
    PAGE_RECORDS,
    SERIES_RECORDS,
    SOURCES,
    node,
)

_COUNTED_RESPONSES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, payload_id, body, coalesce(len({records}), 0)::INT AS n_records FROM {table}"
    for table, records in {
        "wb_sources": PAGE_RECORDS,
        "wb_indicators": PAGE_RECORDS,
        "wb_countries": PAGE_RECORDS,
        "sdmx_structure": DIMENSION_RECORDS,
        "sdmx_codes": CODE_RECORDS,
        "sdmx_areas": CODE_RECORDS,
        "sdmx_data": SERIES_RECORDS,
    }.items()
)

RESPONSE_VALIDATION = f"""
SELECT table_name, payload_id,
    CASE
        WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed'
        WHEN n_records = 0 THEN 'empty' ELSE 'ok'
    END AS status,
    n_records
FROM ({_COUNTED_RESPONSES})"""

MISSING_COUNTRY_PAGES = f"""
WITH responses AS (
    SELECT request, TRY_CAST({node("$[0].page")} AS INT) AS page, TRY_CAST({node("$[0].pages")} AS INT) AS n_pages,
        len({PAGE_RECORDS}) > 0 AND json_type({node("$[0].page")}) LIKE '%BIGINT'
            AND json_type({node("$[0].pages")}) LIKE '%BIGINT' AS is_good
    FROM wb_countries
), listings AS (
    SELECT request, count(*) AS n_responses, count(*) FILTER (is_good) AS n_good,
        max(n_pages) FILTER (is_good) AS pages_announced, coalesce(list(DISTINCT page) FILTER (is_good), []) AS landed
    FROM responses GROUP BY request
)
SELECT request, n_responses, n_good, pages_announced, len(landed)::INT AS pages_landed,
    coalesce(array_to_string([n FOR n IN range(1, pages_announced + 1) IF NOT list_contains(landed, n)], ','), '')
        AS missing_pages,
    n_good > 0 AND missing_pages = '' AS is_complete
FROM listings"""

MISSING_COUNTRY_PAGE_RANGES = f"""
SELECT request, min(page) AS first_page, max(page) AS last_page
FROM (
    SELECT *, page - row_number() OVER (PARTITION BY request ORDER BY page) AS run
    FROM (
        SELECT request, unnest(string_split(nullif(missing_pages, ''), ','))::INT AS page
        FROM ({MISSING_COUNTRY_PAGES})))
GROUP BY request, run"""

SUPPLY_REPEAT_AUDIT = f"""{SOURCES}
SELECT freq, area, code, time_period, count(*) AS n_deliveries, count(DISTINCT value) AS n_distinct,
    sum(value) AS summed_value, arg_max(value, (payload_id, series_no, obs_no)) AS latest_value
FROM delivered WHERE freq || area || code || time_period IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

SOURCE_ALIGNMENT = f"""{SOURCES}, surveyed AS (
    SELECT country_name, count(*) AS n_surveyed FROM survey_cells WHERE year = 2017 GROUP BY ALL
), supplied AS (
    SELECT area AS iso2code, count(*) AS n_supplied FROM supply_cells WHERE year = 2017 GROUP BY ALL
), spellings AS (
    SELECT country_name FROM countries
    UNION SELECT country_name FROM surveyed
    UNION SELECT country_name FROM gdp_snapshot
)
SELECT country_name, capital IS NOT NULL AS in_dimension, coalesce(n_surveyed, 0)::INT AS n_survey_cells,
    coalesce(n_supplied, 0)::INT AS n_supply_cells, gdp_per_capita,
    country_name IN (SELECT country_name FROM cross_section) AS in_study
FROM spellings LEFT JOIN countries USING (country_name) LEFT JOIN surveyed USING (country_name)
    LEFT JOIN supplied USING (iso2code) LEFT JOIN gdp_snapshot USING (country_name)"""

COUNTRY_NAME_VARIANTS = f"""{SOURCES}, spellings AS (
    SELECT country.value AS spelling, country.id AS iso2code, count(*) AS n_rows
    FROM wb_observations WHERE country.value NOT IN (SELECT country_name FROM countries) GROUP BY ALL
)
SELECT spelling, iso2code, min(country_name) AS listed_name, count(*) AS n_listed_names, n_rows
FROM spellings JOIN countries USING (iso2code) GROUP BY ALL"""

SUPPLY_TRANSLATION_AUDIT = f"""{SOURCES}
SELECT area, min(country_name) AS country_name,
    CASE count(DISTINCT country_name) WHEN 0 THEN 'lost' WHEN 1 THEN 'kept' ELSE 'multiplied' END AS outcome,
    count(DISTINCT (payload_id, series_no, obs_no)) AS n_rows, count(DISTINCT country_name) AS n_translations,
    count(country_name) AS n_translated_rows
FROM annual LEFT JOIN countries ON area = iso2code GROUP BY area"""

INDICATOR_COVERAGE = f"""{SOURCES}, expected AS (
    SELECT DISTINCT indicator, unnest((SELECT list(DISTINCT year) FROM survey_cells)) AS year FROM survey_catalog
)
SELECT indicator, year, count(value) AS n_countries,
    count(value) / nullif((SELECT count(*) FROM countries), 0) AS coverage
FROM expected LEFT JOIN (FROM survey_cells SEMI JOIN countries USING (country_name)) USING (indicator, year)
GROUP BY indicator, year"""
