"""DuckDB SQL reference queries for the jobs in `decoding`."""

from panelmill.plans.conform_sql import SOURCES, decimal, finite, is_year

COUNTRY_PAGE_RECORDS = f"{SOURCES} SELECT * FROM country_records"

SDMX_DIMENSIONS = f"{SOURCES} SELECT * FROM dimension_records"

SDMX_CODE_LISTS = f"""{SOURCES}
SELECT list_id, code, arg_max_null(description, place) AS description,
    row_number() OVER (PARTITION BY list_id ORDER BY min(place)) AS ordinal
FROM code_records GROUP BY list_id, code"""

SDMX_OBSERVATIONS = f"{SOURCES} SELECT * FROM delivered"

SDMX_LABELLED_SLICE = f"""{SOURCES}
SELECT payload_id, series_no, obs_no, country_name, year, code, description, value
FROM annual JOIN countries ON area = iso2code LEFT JOIN supply_codes USING (code)
WHERE year BETWEEN 2014 AND 2016 AND ends_with(code, '_CNT')
    AND income_group IN ('Lowest income band', 'Lower income band')"""

PIVOT_YEARS_SUM = f"""{SOURCES}
SELECT area, code, {", ".join(f"sum(value) FILTER (year = {year}) AS y{year}" for year in range(2014, 2019))}
FROM annual WHERE area IS NOT NULL AND code IS NOT NULL AND year BETWEEN 2014 AND 2018
GROUP BY area, code"""


def csv_field_ctes(comparison_op: str = "=") -> str:
    """Build the CTEs up to ``csv_fields``, filtering lines on ``<field count> <comparison_op> <header field count>``."""
    return rf"""
lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_exports WHERE body <> '')
), split AS (
    SELECT file_id, line_no, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
    WHERE (line <> '' OR line_no = 1) AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*')
), accepted AS (
    SELECT file_id, line.line_no, line.fields, header.fields AS titles, 1 + (header.fields[1] = '')::INT AS entity_no
    FROM split AS line JOIN split AS header USING (file_id)
    WHERE header.line_no = 1 AND len(line.fields) {comparison_op} len(header.fields)
), csv_fields AS (
    SELECT *, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field, unnest(titles) AS title
    FROM accepted
)"""


CSV_PANEL_SCAN = f"""WITH {csv_field_ctes()}
SELECT file_id, line_no, column_no, nullif(fields[entity_no], '') AS entity,
    CASE WHEN {is_year("fields[entity_no + 1]")} THEN fields[entity_no + 1]::INT END AS year,
    title AS indicator, {decimal("field")} AS value
FROM csv_fields WHERE line_no > 1 AND column_no > entity_no + 1 AND field <> ''"""

CSV_HISTORY_FACTS = f"""{SOURCES}, last_fields AS (
    SELECT regexp_extract(file_name, '^(survey|supply)_', 1) AS source, entity, year, indicator, value
    FROM ({CSV_PANEL_SCAN}) JOIN csv_exports USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY source, entity, year, indicator ORDER BY file_id DESC, line_no DESC, column_no DESC) = 1
), entities AS (
    SELECT country_name, unnest(['survey', 'supply']) AS source, unnest([country_name, iso2code]) AS entity
    FROM countries
)
SELECT country_name, year, source, indicator, value
FROM last_fields JOIN entities USING (source, entity) WHERE year IS NOT NULL AND value IS NOT NULL"""

CSV_TYPE_INFERENCE = f"""WITH {csv_field_ctes()}
SELECT file_id, column_no, title AS column_name, count(filled) AS n_filled, count(*) - 1 - count(filled) AS n_empty,
    CASE
        WHEN count(filled) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(filled, '[+-]?[0-9]+')) THEN 'integer'
        WHEN count({decimal("filled")}) = count(filled) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT *, CASE WHEN line_no > 1 THEN nullif(field, '') END AS filled FROM csv_fields)
GROUP BY file_id, column_no, title"""

CSV_ROUND_TRIP = f"""
SELECT record_id, nullif(indicator_id, '') AS indicator_id, nullif(country.id, '') AS country_code,
    nullif(country.value, '') AS country_name, nullif(obs_date, '') AS obs_date, {finite("obs_value")} AS obs_value
FROM wb_observations"""

ATTACH_GEOMETRY = f"""{SOURCES}
SELECT shape_id, iso_a3, continent, geometry_wkb, country_name, income_group, gdp_per_capita
FROM country_shapes LEFT JOIN countries ON iso_a3 = country_id LEFT JOIN gdp_snapshot USING (country_name)"""

CSV_BUNDLE_ROUND_TRIP = CSV_PANEL_SCAN

CSV_INDICATOR_MENTIONS = f"""{SOURCES}, names AS (
    SELECT indicator FROM survey_catalog UNION SELECT description FROM supply_codes
)
SELECT file_id, indicator, len(string_split(lower(body), lower(indicator))) - 1 AS n_occurrences
FROM csv_exports JOIN names ON indicator <> '' AND contains(lower(body), lower(indicator))"""
