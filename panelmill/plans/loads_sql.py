"""DuckDB SQL equivalents of the jobs in `loads`."""

from panelmill.plans.conform_sql import SOURCES

COUNTRY_DIMENSION_LOAD = f"{SOURCES} SELECT * FROM countries"

SURVEY_CATALOG_LOAD = f"{SOURCES} SELECT * FROM survey_catalog"

GDP_SNAPSHOT_LOAD = f"{SOURCES} SELECT * FROM gdp_snapshot"

SUPPLY_INDICATOR_SEARCH = f"{SOURCES} SELECT * FROM found_codes"

SUPPLY_REQUEST_BATCHES = f"""{SOURCES}
SELECT batch_no, count(*) AS n_areas, string_agg(area, '+' ORDER BY place) AS area_keys,
    (SELECT coalesce(string_agg(code, '+' ORDER BY ordinal), '') FROM found_codes) AS indicator_keys
FROM (SELECT *, ntile(25) OVER (ORDER BY place)::INT AS batch_no FROM supply_areas)
GROUP BY batch_no"""

SURVEY_PANEL_LOAD = f"{SOURCES} SELECT * FROM survey_cells"

SUPPLY_PANEL_LOAD = f"{SOURCES} SELECT * FROM supply_cells WHERE year IN (2017, 2018)"

CLEAN_CROSS_SECTION = f"{SOURCES} SELECT * FROM cross_section"
