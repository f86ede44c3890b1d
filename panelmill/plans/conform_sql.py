"""DuckDB SQL common table expressions (CTEs) that decode the landed tables and conform the sources."""

from panelmill.settings import SUPPLY_PHRASES


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def log(number: str) -> str:
    return f"ln(CASE WHEN isfinite({number}) AND {number} > 0 THEN {number} END)"


def is_year(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]{{4}}')"


def decimal(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite(f'TRY_CAST({expr} AS DOUBLE)')} END"


def summary(value: str) -> str:
    return f"""count({value}) AS n_values, avg({value}) AS mean_value, stddev_samp({value}) AS std_value,
        min({value}) AS min_value, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median_value,
        quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value"""


def node(path: str) -> str:
    return f"json_extract(CASE WHEN json_valid(body) THEN body END, '{path}')"


def as_list(value: str) -> str:
    return f"CASE json_type({value}) WHEN 'ARRAY' THEN json_extract({value}, '$[*]') WHEN 'OBJECT' THEN [{value}] END"


def _records(table: str, array_expr: str, *extra_columns: str) -> str:
    return f"""(
        SELECT * EXCLUDE (listed), generate_subscripts(listed, 1)::INT - 1 AS record_no, unnest(listed) AS record
        FROM (SELECT {', '.join(['payload_id', *extra_columns])}, {array_expr} AS listed FROM {table}))"""


PAGE_RECORDS = node("$[1][*]")
DIMENSION_RECORDS = as_list(
    node("$.Structure.KeyFamilies.KeyFamily.Components.Dimension")
)
CODE_RECORDS = as_list(node("$.Structure.CodeLists.CodeList.Code"))
SERIES_RECORDS = as_list(node("$.CompactData.DataSet.Series"))

_LIST_ID = node('$.Structure.CodeLists.CodeList."@id"') + " ->> '$' AS list_id"
_DATASET_ID = node('$.Structure.KeyFamilies.KeyFamily."@id"') + " ->> '$' AS dataset_id"
_HAS_PHRASE = " OR ".join(
    f"contains(lower(description), '{phrase.lower()}')" for phrase in SUPPLY_PHRASES
)


def source_ctes(
    fetched_before: str = "infinity",
    records: str = "wb_observations",
    singletons: bool = True,
) -> str:
    """Build the CTEs from raw responses to ``cross_section``, using observations fetched before the given timestamp."""
    cutoff_predicate = f"fetched_at < TIMESTAMPTZ '{fetched_before}'"
    return f"""
country_records AS (
    SELECT payload_id, record_no, TRY_CAST(page AS INT) AS page_no, record ->> 'id' AS country_id,
        record ->> 'iso2Code' AS iso2code, record ->> 'name' AS country_name, record ->> 'capitalCity' AS capital,
        record ->> '$.incomeLevel.id' AS income_id, record ->> '$.incomeLevel.iso2code' AS income_iso2code,
        record ->> '$.incomeLevel.value' AS income_group
    FROM {_records("wb_countries", PAGE_RECORDS, node("$[0].page") + " AS page")}
), countries AS (
    SELECT country_name, country_id, iso2code, capital, income_group
    FROM country_records
    WHERE country_name IS NOT NULL AND capital <> ''
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY payload_id DESC, record_no DESC) = 1
), survey_dataset AS (
    SELECT record ->> 'id' AS source_id
    FROM {_records("wb_sources", PAGE_RECORDS)}
    WHERE lower(record ->> 'name') = 'household finance survey'
    ORDER BY payload_id DESC, record_no DESC LIMIT 1
), survey_catalog AS (
    SELECT record ->> 'id' AS indicator_id, source_id, arg_max(record ->> 'name', (payload_id, record_no)) AS indicator,
        row_number() OVER (ORDER BY min((payload_id, record_no)))::INT AS ordinal
    FROM {_records("wb_indicators", PAGE_RECORDS)} JOIN survey_dataset ON (record ->> '$.source.id') = source_id
    WHERE (record ->> 'id') IS NOT NULL AND (record ->> 'name') IS NOT NULL
    GROUP BY 1, 2
), dimension_records AS (
    SELECT payload_id, record_no AS dimension_no, dataset_id, record ->> '@conceptRef' AS concept,
        record ->> '@codelist' AS list_id
    FROM {_records("sdmx_structure", DIMENSION_RECORDS, _DATASET_ID)}
), code_records AS (
    SELECT table_no, list_id, record ->> '@value' AS code, record ->> '$.Description."#text"' AS description,
        row_number() OVER (ORDER BY table_no, payload_id, record_no) AS place
    FROM (
        FROM {_records("sdmx_codes", CODE_RECORDS, _LIST_ID, "0 AS table_no")}
        UNION ALL FROM {_records("sdmx_areas", CODE_RECORDS, _LIST_ID, "1 AS table_no")})
    WHERE list_id IS NOT NULL AND (record ->> '@value') IS NOT NULL
), supply_codes AS (
    SELECT code, arg_max_null(description, place) AS description, row_number() OVER (ORDER BY min(place)) AS ordinal
    FROM code_records WHERE table_no = 0 AND list_id = 'CL_INDICATOR_FAS' GROUP BY code
), found_codes AS (
    FROM supply_codes WHERE {_HAS_PHRASE}
), supply_areas AS (
    SELECT code AS area, min(place) AS place
    FROM code_records WHERE table_no = 1 AND list_id = 'CL_AREA_FAS' GROUP BY code
), delivered AS (
    SELECT payload_id, record_no AS series_no, obs_no, record ->> '@FREQ' AS freq, record ->> '@REF_AREA' AS area,
        record ->> '@INDICATOR' AS code, obs ->> '@TIME_PERIOD' AS time_period,
        {decimal("obs ->> '@OBS_VALUE'")} AS value
    FROM (
        SELECT payload_id, record_no, record, generate_subscripts(listed, 1)::INT - 1 AS obs_no, unnest(listed) AS obs
        FROM (
            SELECT *, {as_list("(record -> 'Obs')")} AS listed
            FROM {_records(f"sdmx_data WHERE {cutoff_predicate}", SERIES_RECORDS)}
            WHERE {singletons} OR json_type(record -> 'Obs') = 'ARRAY'))
    WHERE (obs ->> '@OBS_VALUE') IS NOT NULL
), annual AS (
    SELECT *, TRY_CAST(time_period AS INT) AS year
    FROM delivered WHERE freq = 'A' AND {is_year("time_period")} AND value IS NOT NULL
), supply_cells AS (
    SELECT area, year, description AS indicator, sum(value) AS value
    FROM annual JOIN found_codes USING (code) JOIN supply_areas USING (area) GROUP BY ALL
), yearly_records AS (
    SELECT indicator_id, country.value AS country_name, TRY_CAST(obs_date AS INT) AS year, record_id, fetched_at,
        {finite("obs_value")} AS value
    FROM {records}
    WHERE indicator_id IS NOT NULL AND country.value IS NOT NULL AND {is_year("obs_date")} AND {cutoff_predicate}
), current_cells AS (
    FROM yearly_records
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_name, year ORDER BY record_id DESC) = 1
), current_values AS (
    FROM current_cells WHERE value IS NOT NULL
), survey_cells AS (
    SELECT country_name, year, indicator, value
    FROM yearly_records JOIN survey_catalog USING (indicator_id)
    QUALIFY row_number() OVER (PARTITION BY country_name, year, indicator ORDER BY record_id DESC) = 1
        AND value IS NOT NULL
), gdp_cells AS (
    SELECT country_name, year, value AS gdp_per_capita FROM current_cells WHERE indicator_id = 'NY.GDP.PCAP.PP.KD'
), gdp_snapshot AS (
    SELECT country_name, gdp_per_capita FROM gdp_cells WHERE year = 2017
), facts AS (
    SELECT country_name, year, 'survey' AS source, indicator, value
    FROM survey_cells JOIN countries USING (country_name)
    UNION ALL
    SELECT country_name, year, 'supply', indicator, value FROM supply_cells JOIN countries ON area = iso2code
    UNION ALL
    SELECT country_name, year, 'gdp', 'GDP per Capita', gdp_per_capita
    FROM gdp_cells JOIN countries USING (country_name) WHERE gdp_per_capita IS NOT NULL
), covered_facts AS (
    FROM facts QUALIFY count(DISTINCT source) OVER (PARTITION BY country_name, year) = 3
), cross_section AS (
    SELECT country_name, source, indicator, value FROM covered_facts WHERE year = 2017
)"""


SOURCES = f"WITH RECURSIVE {source_ctes()}"
