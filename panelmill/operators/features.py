"""Feature engineering: transform indicators into model inputs.

Statistics are fitted in a single aggregation and then applied as literals, so applying them needs no shuffle
and also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.functions.numbers import finite_or_null, finite_log
from panelmill.operators.columns import with_expensive_column
from panelmill.operators.filters import filter_not_null
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import CELLS, SHARE_SIGN, Indicator, Panel
from panelmill.operators.themes import Theme

LABEL = "log_gdp"


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values, or None if it has none."""
    return dict(
        zip(
            columns,
            df.agg(*[avg(finite_or_null(name)) for name in columns]).first(),
            strict=True,
        )
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values in each given column with its fill value."""
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column's missing values with its mean over the whole table."""
    return fill_missing(df, column_means(df, columns))


def log_levels(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Replace columns with their natural logs and prefix their names. Non-positive values become null.

    Columns whose name marks them as shares are left unchanged.
    """
    level_columns = [name for name in columns if SHARE_SIGN not in name]
    return df.select(
        *[
            finite_log(n).alias(prefix + n) if n in level_columns else column(n)
            for n in df.columns
        ]
    )


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Centre columns and divide them by their population standard deviation, or by 1 if they are constant.

    The statistics are fitted on the rows matching `fit_on` (default: all rows). Missing values become null.
    """
    values = {name: finite_or_null(name) for name in columns}
    aggregates = [
        when(
            F.min(value) < F.max(value), array(avg(value), stddev_pop(value))
        ).otherwise(array(F.min(value), lit(1.0)))
        for value in values.values()
    ]
    stats = (df if fit_on is None else df.where(fit_on)).agg(*aggregates).first()
    return df.withColumns(
        {
            name: try_divide(value - lit(centre), lit(scale))
            for (name, value), (centre, scale) in zip(
                values.items(), stats, strict=True
            )
        }
    )


def monomials(features: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """Return the factors of every monomial of degree 1 to `degree`, in ascending order of degree."""
    return [
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(features, size)
    ]


def polynomial_features(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str], degree: int = 2
) -> DataFrame:
    """Expand each complete input row into one row per polynomial term.

    Returns `id_columns`, ``term_no``, ``term`` and ``value``. Term 0 is the constant ``1``.
    """
    terms = monomials(columns, degree)
    products_sql = ", ".join(
        " * ".join(f"double({quoted(factor)})" for factor in term) for term in terms
    )
    term_names = typed_literal(["1", *map("*".join, terms)], "array<string>")
    exploded_df = filter_not_null(df, *columns).selectExpr(
        *map(quoted, id_columns),
        f"posexplode(array(1D, {products_sql})) AS (term_no, value)",
    )
    return exploded_df.select(
        *map(column, id_columns),
        "term_no",
        term_names[col("term_no")].alias("term"),
        "value",
    )


def feature_matrix(
    panel: Panel,
    themes: Sequence[Theme],
    top_indicators: Sequence[Row],
    label: Indicator,
) -> DataFrame:
    """Build a feature matrix with the panel's ID columns, one feature per theme and the log of the label.

    `top_indicators` are the rows of `top_indicator_per_theme`. Order matters: missing values are imputed with
    the indicator's mean on the raw scale before levels are log-transformed.
    """
    by_theme = {row.theme: row for row in top_indicators}
    by_feature = {theme.feature: by_theme[theme.name] for theme in themes}
    indicators = {
        feature: Indicator(row.source, row.indicator)
        for feature, row in by_feature.items()
    }
    selected_df = panel.frame.select(
        *map(column, panel.id_columns),
        *[
            panel.value_of(indicator).alias(feature)
            for feature, indicator in indicators.items()
        ],
        panel.value_of(label).alias(LABEL),
    )
    imputed_df = fill_missing(
        selected_df, {feature: row.mean_value for feature, row in by_feature.items()}
    )
    return log_levels(
        imputed_df,
        [LABEL, *[name for name, item in indicators.items() if not item.is_share]],
    )


def feature_matrix_by_group(
    panel: Panel,
    themes: Sequence[Theme],
    top_indicators_df: DataFrame,
    label: Indicator,
    by: Sequence[str],
) -> DataFrame:
    """Build a `feature_matrix` with separate top indicators and means for each group, such as a year or a fold.

    Groups that lack a top indicator for one or more themes are dropped.
    """
    spec_sql = (
        f"struct(theme_no, mean_value, contains(indicator, '{SHARE_SIGN}') AS is_share)"
    )
    indicator_keys = typed_literal(
        [[item.source, item.name] for item in panel.indicators], "array<array<string>>"
    )
    ordinal = (
        array_position(indicator_keys, array("source", "indicator")).cast("int") - 1
    )
    feature_specs_df = top_indicators_df.groupBy(*by).agg(
        sort_array(collect_list(expr(spec_sql).withField("place", ordinal))).alias(
            "_recipe"
        )
    )
    joined_df = Lookup(feature_specs_df.where(f"size(_recipe) = {len(themes)}")).join(
        panel.frame, by
    )

    joined_df = with_expensive_column(joined_df, "_cells", col(CELLS))
    imputed_sql = "coalesce(_cells[winner.place], winner.mean_value)"
    feature_values = expr(
        f"transform(_recipe, winner -> if(winner.is_share, {imputed_sql}, ln({imputed_sql})))"
    )
    return with_expensive_column(joined_df, "_features", feature_values).select(
        *map(column, panel.id_columns),
        *[
            col("_features")[index].alias(theme.feature)
            for index, theme in enumerate(themes)
        ],
        finite_log(panel.value_of(label)).alias(LABEL),
    )


def exploration_features(
    features_df: DataFrame, themes: Sequence[Theme], relog: bool = True
) -> DataFrame:
    """Prepare the feature matrix for exploratory charts, prefixing log-scale themes with ``log_``.

    Levels are already log-transformed in the feature matrix and are transformed again here unless `relog` is false.
    """
    log_columns = [theme.feature for theme in themes if theme.log_in_charts]
    if relog:
        return log_levels(features_df, log_columns, prefix="log_")
    return features_df.withColumnsRenamed({name: f"log_{name}" for name in log_columns})
