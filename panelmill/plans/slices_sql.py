"""DuckDB SQL equivalent of the job in `slices`."""

from panelmill.plans.conform_sql import SOURCES, is_year

SDMX_FREQUENCY_ROLLUP = f"""{SOURCES}, last_deliveries AS (
    SELECT *, TRY_CAST(time_period[1:4] AS INT) AS year
    FROM delivered WHERE area IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL AND {is_year("time_period[1:4]")}
    QUALIFY row_number() OVER (
        PARTITION BY freq, area, code, time_period ORDER BY payload_id DESC, series_no DESC, obs_no DESC) = 1
)
SELECT area, code, year, freq, count(*) AS n_periods, avg(value) AS mean_value, max(time_period) AS last_period,
    arg_max(value, time_period) AS last_value, any_value(annual_value) AS annual_value
FROM last_deliveries LEFT JOIN (
    SELECT area, code, year, value AS annual_value FROM last_deliveries WHERE freq = 'A' AND {is_year("time_period")}
) USING (area, code, year)
WHERE freq IN ('Q', 'M') GROUP BY area, code, year, freq"""
