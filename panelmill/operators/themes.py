"""Group indicators into themes by name and select a representative indicator for each theme.

These operators take *indicator statistics*: one row per indicator, with its name in ``indicator`` and its
``median_value``. Window partitions are therefore bounded by the size of the catalog.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, inline, regexp_like, row_number

from panelmill.functions.expressions import column, typed_literal
from panelmill.operators.panel import Indicator, Panel, decode_ordinals
from panelmill.operators.quantiles import summarize


@dataclass(frozen=True)
class Theme:
    """A group of indicators that measure a similar concept.

    Attributes:
        name: The title used in reports. Without `pattern`, indicators match if their name contains it.
        feature: The name of the theme's column in the feature matrix.
        pattern: A regular expression to search for in indicator names. Matching is case-sensitive.
        log_in_charts: Whether the exploratory charts show the log of the feature.
    """

    name: str
    feature: str
    pattern: str | None = None
    log_in_charts: bool = False

    @property
    def regex(self) -> str:
        return re.escape(self.name) if self.pattern is None else self.pattern


class EmptyThemeError(ValueError):
    """Raised when a theme matches no indicator that has values."""


def require_members(themes: Sequence[Theme], matched_names: Collection[str]) -> None:
    """Raise `EmptyThemeError` listing any themes that are not in `matched_names`."""
    unmatched = [theme.name for theme in themes if theme.name not in matched_names]
    if unmatched:
        raise EmptyThemeError(
            f"No indicator with values belongs to the theme {', '.join(map(repr, unmatched))}"
        )


def in_any_theme(indicator_col: str, themes: Sequence[Theme]) -> Column:
    """Return a predicate that is true when the name in `indicator_col` matches any of the themes."""
    return column(indicator_col).rlike(
        "|".join(f"(?:{theme.regex})" for theme in themes)
    )


def select_theme_indicators(
    panel: Panel, themes: Sequence[Theme], label: Indicator | None = None
) -> Panel:
    """Filter the panel to indicators that match a theme, excluding the label."""
    return panel.only(
        lambda item: item != label
        and any(re.search(theme.regex, item.name) for theme in themes)
    )


def indicator_statistics(panel: Panel, by: Sequence[str] = ()) -> DataFrame:
    """Return `summarize` statistics for each non-empty indicator, with its ``ordinal``, ``source`` and name."""
    return decode_ordinals(
        summarize(panel.values(), [*by, "ordinal"]), panel.indicators
    )


def theme_members(stats_df: DataFrame, themes: Sequence[Theme]) -> DataFrame:
    """Return one row per indicator and matching theme, adding ``theme`` and a 1-based ``theme_no``."""
    theme_array = typed_literal(
        [
            {"theme": theme.name, "theme_no": index, "regex": theme.regex}
            for index, theme in enumerate(themes, 1)
        ],
        "array<struct<theme:string, theme_no:int, regex:string>>",
    )
    matching_themes = F.filter(
        theme_array, lambda theme: regexp_like("indicator", theme["regex"])
    )
    return stats_df.select("*", inline(matching_themes)).drop("regex")


def rank_by_median(
    stats_df: DataFrame,
    themes: Sequence[Theme],
    by: Sequence[str] = (),
    tie_break: str = "ordinal",
) -> DataFrame:
    """Return `theme_members` with a 1-based ``median_rank`` (highest median first) and ``n_members`` per theme."""
    window = Window.partitionBy(*by, "theme_no")
    return theme_members(stats_df, themes).withColumns(
        {
            "median_rank": row_number().over(
                window.orderBy(desc("median_value"), tie_break)
            ),
            "n_members": count("*").over(window).cast("int"),
        }
    )


def top_indicator_per_theme(
    stats_df: DataFrame,
    themes: Sequence[Theme],
    by: Sequence[str] = (),
    tie_break: str = "ordinal",
) -> DataFrame:
    """Select the indicator with the highest median in each theme. An indicator may represent several themes."""
    return (
        rank_by_median(stats_df, themes, by, tie_break)
        .where("median_rank = 1")
        .drop("median_rank")
    )
