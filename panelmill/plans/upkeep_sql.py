"""DuckDB SQL equivalents of the jobs in `upkeep`."""

from panelmill.plans.conform_sql import SOURCES, source_ctes

UNIFIED_FACT_TABLE = f"{SOURCES} SELECT * FROM facts"

OBSERVATION_UPSERT = f"""{SOURCES}, first_load AS (
    SELECT indicator_id, country_name, year, max(record_id) AS first_record_id
    FROM yearly_records WHERE fetched_at < TIMESTAMPTZ '2020-02-01 00:00:00+00' GROUP BY ALL
)
SELECT indicator_id, country_name, year, record_id, value,
    CASE WHEN first_record_id IS NULL THEN 'inserted' WHEN first_record_id < record_id THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM current_cells LEFT JOIN first_load USING (indicator_id, country_name, year)"""

CROSS_SECTION_REFRESH = f"""
WITH earlier AS (WITH {source_ctes("2020-02-15 00:00:00+00")} SELECT * FROM cross_section),
    later AS (WITH {source_ctes()} SELECT * FROM cross_section)
SELECT country_name, source, indicator,
    CASE WHEN earlier.value IS NULL THEN 'inserted' WHEN later.value IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    earlier.value AS old_value, later.value AS new_value
FROM earlier FULL JOIN later USING (country_name, source, indicator)
WHERE coalesce(abs(later.value - earlier.value) > 1e-9 * greatest(abs(later.value), abs(earlier.value)), true)"""
