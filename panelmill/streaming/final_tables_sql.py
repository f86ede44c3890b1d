"""DuckDB reference queries for each streaming job's expected output after all input has been processed."""

from panelmill.models.linear_sql import LEAST_SQUARES
from panelmill.plans.archive import FEATURES
from panelmill.plans.archive_sql import N_GAPS, imputed_features_sql
from panelmill.plans.conform_sql import SOURCES, finite

STREAM_SDMX_INGEST = f"""{SOURCES}
SELECT freq, area, code, time_period, value, payload_id
FROM delivered WHERE freq || area || code || time_period IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY freq, area, code, time_period ORDER BY payload_id DESC, series_no DESC, obs_no DESC) = 1"""

STREAM_INCOME_GROUP_MEANS = f"""{SOURCES}
SELECT indicator_id, year, income_group, count(*) AS n_countries, avg(value) AS mean_value
FROM current_values JOIN countries USING (country_name) WHERE income_group IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_INDICATOR_STATS = f"""
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, indicator_id, count(*) AS n_records,
    count(*) - count(value) AS n_missing, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT record_id, fetched_at, indicator_id, {finite("obs_value")} AS value FROM wb_observations)
WHERE indicator_id IS NOT NULL GROUP BY ALL"""

STREAM_MODEL_SCORING = f"""
WITH RECURSIVE filled AS (
    SELECT row_id, obs_year, {N_GAPS} AS n_gaps, {imputed_features_sql("obs_year < 2010")} FROM panel_archive
), design AS (
    SELECT 0 AS fit, 0 AS alpha, row_id AS row_key,
        coalesce(obs_year < 2010 AND log_gdp IS NOT NULL, false) AS is_train,
        [{", ".join(FEATURES)}] AS terms, log_gdp AS actual
    FROM filled WHERE list_count(terms) = 6
), {LEAST_SQUARES}
SELECT row_id, n_gaps, prediction FROM filled LEFT JOIN predicted ON row_id = row_key"""
