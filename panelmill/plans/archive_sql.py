"""DuckDB reference queries for the jobs in `archive`."""

from itertools import combinations, combinations_with_replacement

from panelmill.plans.archive import LEVELS, MEASURES, SHARES
from panelmill.plans.conform_sql import finite, log, summary

_ALL_SHARES = (
    "account_pct",
    "account_rural_pct",
    "institution_pct",
    "no_account_pct",
    "internet_pct",
    "internet_rural_pct",
    "cheque_pct",
)
_ALL_MEASURES = (
    *_ALL_SHARES,
    "atms",
    "branches",
    "deposits",
    "loans",
    "gdp_per_capita",
)

N_GAPS = f"(6 - list_count([{', '.join(map(finite, MEASURES))}]))::INT"


def imputed_features_sql(fit_on: str) -> str:
    """Build the SELECT list of features and label, imputing features with the means of rows matching `fit_on`."""
    imputed = {
        name: f"coalesce({finite(name)}, avg({finite(name)}) FILTER ({fit_on}) OVER ())"
        for name in MEASURES
    }
    share_exprs = [f"{imputed[name]} AS {name}" for name in SHARES]
    level_exprs = [f"{log(imputed[name])} AS log_{name}" for name in LEVELS]
    return ", ".join(
        [*share_exprs, *level_exprs, f"{log('gdp_per_capita')} AS log_gdp"]
    )


PANEL_UNPIVOT = """
SELECT row_id, indicator, country_name, obs_year, value
FROM panel_archive
    UNPIVOT (value FOR indicator IN (account_pct, account_rural_pct, no_account_pct, internet_pct, internet_rural_pct))
WHERE isfinite(value)"""

_PRUNED_CELLS = {"country_name": "country_name", "obs_year": "obs_year"} | {
    name: finite(name) for name in _ALL_SHARES
}
_KEPT_NAMES = [
    f"CASE WHEN count({expr}) OVER () > 0 THEN '{name}' END"
    for name, expr in _PRUNED_CELLS.items()
]

PANEL_PRUNE = f"""
SELECT row_id, country_name, {" + ".join(f"({expr} IS NOT NULL)::INT" for expr in _PRUNED_CELLS.values())} AS n_present,
    concat_ws(',', {", ".join(_KEPT_NAMES)}) AS kept_columns
FROM panel_archive WHERE obs_year = 2010 AND n_present >= 3"""

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(value) AS n_missing, {summary("value")}
    FROM (SELECT {finite(name)} AS value FROM panel_archive)"""
    for name in _ALL_MEASURES
)

IMPUTE_AND_LOG = f"SELECT row_id, {imputed_features_sql('true')}, {N_GAPS} AS n_gaps FROM panel_archive"

KFOLD_ASSIGN = """
SELECT row_id, row_number() OVER ordered AS row_no, (ntile(5) OVER ordered - 1)::INT AS fold
FROM panel_archive WINDOW ordered AS (ORDER BY country_name NULLS LAST, obs_year NULLS LAST, row_id)"""


def _standardize_sql(name: str) -> str:
    train_window = f"(CASE WHEN is_train THEN {finite(name)} END) OVER ()"
    stddev = f"CASE WHEN min{train_window} < max{train_window} THEN stddev_pop{train_window} ELSE 1 END"
    return f"({finite(name)} - avg{train_window}) / {stddev} AS {name}"


STANDARDIZE_FEATURES = f"""
SELECT row_id, is_train, {", ".join(map(_standardize_sql, MEASURES))}
FROM (SELECT *, coalesce(obs_year < 2010, false) AS is_train FROM panel_archive)"""

_TERMS = ["1", *MEASURES, *map("*".join, combinations_with_replacement(MEASURES, 2))]

POLYNOMIAL_FEATURES = f"""
SELECT row_id, unnest(range(28))::INT AS term_no, unnest({_TERMS}) AS term, unnest([{", ".join(_TERMS)}]) AS value
FROM panel_archive WHERE {N_GAPS} = 0"""

PAIR_GRID_COUNTS = " UNION ALL ".join(
    f"""SELECT '{x}' AS x_var, '{y}' AS y_var, income_group, least(floor({x} / 5), 19)::INT AS x_bin,
        least(floor({y} / 5), 19)::INT AS y_bin, count(*) AS n_points
    FROM panel_archive
    WHERE income_group IS NOT NULL AND isfinite({x} + {y}) AND {x} BETWEEN 0 AND 100 AND {y} BETWEEN 0 AND 100
    GROUP BY income_group, x_bin, y_bin"""
    for x, y in combinations(SHARES, 2)
)
