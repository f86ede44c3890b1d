"""DuckDB reference queries for the jobs in `adoption`."""

from panelmill.plans.conform_sql import SOURCES, decimal
from panelmill.plans.decoding_sql import csv_field_ctes

CACHED_PANEL_ADOPTION = rf"""WITH {csv_field_ctes("<=")}, numbers AS (
    SELECT regexp_extract(file_name, '^(survey|supply)', 1) AS source, fields[entity_no] AS entity,
        TRY_CAST(regexp_extract(fields[entity_no + 1], '^([0-9]{{4}})(\.0)?$', 1) AS INT) AS year,
        title AS indicator, {decimal("field")} AS value, (file_id, line_no, column_no) AS place
    FROM csv_fields JOIN csv_exports USING (file_id) WHERE line_no > 1 AND column_no > entity_no + 1
)
SELECT source, entity, year, indicator, arg_max(value, place) AS value
FROM numbers WHERE source <> '' AND entity <> '' AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""

CLEAN_CSV_HANDOVER = f"""{SOURCES}, titles AS (
    SELECT 1 AS section, 0 AS place, 'year' AS source, 'date' AS indicator
    UNION ALL SELECT 2, min(ordinal), 'survey', indicator
    FROM survey_catalog SEMI JOIN (FROM facts WHERE source = 'survey' AND year = 2017) USING (indicator) GROUP BY ALL
    UNION ALL SELECT 3, 0, 'year', 'Year'
    UNION ALL SELECT DISTINCT 4, 0, 'supply', indicator FROM supply_cells WHERE year IN (2017, 2018)
    UNION ALL SELECT 5, 0, 'gdp', 'GDP per Capita'
), header AS (
    SELECT source, indicator, (2 + row_number() OVER (ORDER BY section, place, indicator))::INT AS column_no FROM titles
)
SELECT country_name, column_no, indicator AS column_name, CASE WHEN source = 'year' THEN 2017 ELSE value END AS value
FROM (
    SELECT country_name, unnest((SELECT list(header) FROM header), recursive := true)
    FROM cross_section WHERE source = 'gdp'
) LEFT JOIN cross_section USING (country_name, source, indicator)"""
