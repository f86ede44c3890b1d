"""DuckDB SQL equivalent of the job in `history`."""

from panelmill.plans.conform_sql import SOURCES

OBSERVATION_HISTORY = f"""{SOURCES}, instants AS (
    SELECT indicator_id, country_name, year, instant.fetched_at AS valid_from, max(known.record_id) AS record_id,
        arg_max_null(known.value, known.record_id) AS value
    FROM yearly_records AS instant JOIN yearly_records AS known USING (indicator_id, country_name, year)
    WHERE known.fetched_at <= instant.fetched_at GROUP BY ALL
), openers AS (
    FROM instants WINDOW cell AS (PARTITION BY indicator_id, country_name, year ORDER BY valid_from)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT indicator_id, country_name, year, row_number() OVER cell::INT AS version_no, valid_from::TIMESTAMP AS valid_from,
    lead(valid_from::TIMESTAMP) OVER cell AS valid_to, value, record_id
FROM openers WINDOW cell AS (PARTITION BY indicator_id, country_name, year ORDER BY valid_from)"""
