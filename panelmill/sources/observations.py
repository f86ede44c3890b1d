"""Deduplication of the observation feed, in which a cell may be resent, revised or withdrawn.

A cell is keyed by indicator, country name and year. The record with the highest ``record_id`` is the latest and
takes precedence, even if its value is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from panelmill.functions.expressions import typed_literal
from panelmill.functions.numbers import finite_or_null, is_year
from panelmill.operators.filters import filter_not_null, filter_period
from panelmill.operators.latest import latest_per_key
from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.operators.panel import Panel, make_indicators
from panelmill.operators.partitions import KeyStatistics
from panelmill.operators.reshape import index_in

CELL_COLUMNS = ("indicator_id", "country_name", "year")
CELL_SCHEMA = (
    "indicator_id string, country_name string, year int, record_id bigint, value double"
)
# Records arrive grouped by country, so stored cells are clustered by country.
CELL_KEY = ("country_name", "indicator_id", "year")

_PANEL_ROW_KEY = ("country_name", "year")


def yearly_records(
    observations: DataFrame, year: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the records with a valid cell key, optionally filtered to one year.

    The output columns are `CELL_COLUMNS`, ``record_id``, ``value`` and those listed in `keep`.
    """
    keyed = observations.where("indicator_id IS NOT NULL AND country.value IS NOT NULL")
    yearly = (
        keyed.where(is_year("obs_date"))
        if year is None
        else filter_period(keyed, "obs_date", year)
    )
    key_exprs = [
        "indicator_id",
        "country.value AS country_name",
        "try_cast(obs_date AS int) AS year",
    ]
    return yearly.withColumn("value", finite_or_null("obs_value")).selectExpr(
        *key_exprs, "record_id", "value", *keep
    )


def current_cells(
    records: DataFrame,
    indicator_col: str = "indicator_id",
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate `yearly_records` to the latest record per cell. Withdrawn cells are kept with a null value.

    Set `together` to the subset of key columns used by a downstream aggregation or join to avoid another shuffle.
    """
    key = [indicator_col, "country_name", "year"]
    return KeyStatistics(records, together or key).gather(
        records, lambda df: latest_per_key(df, key, ["record_id"])
    )


def current_values(observations: DataFrame, year: int | None = None) -> DataFrame:
    """Return `CELL_COLUMNS` and ``value`` for cells whose latest value is non-null, optionally for one year."""
    return filter_not_null(
        current_cells(yearly_records(observations, year)), "value"
    ).drop("record_id")


def wb_indicator_snapshot(
    observations: DataFrame, indicator_id: str, year: int | None
) -> DataFrame:
    """Return one indicator's latest ``value`` per ``country_name`` and ``year``. Withdrawn cells are kept as null."""
    records = yearly_records(
        observations.where(col("indicator_id") == indicator_id), year
    )
    return latest_per_key(records, ["country_name", "year"], ["record_id"]).select(
        "country_name", "year", "value"
    )


def wb_indicator_cells(
    observations: DataFrame, catalog: Lookup, year: int | None = None
) -> DataFrame:
    """Return the non-null cells of a catalog's indicators: ``country_name``, ``year``, ``indicator`` and ``value``.

    Cells are keyed by indicator name, so ids with the same name are deduplicated together.
    """
    records = catalog.join(yearly_records(observations, year), ["indicator_id"])
    cells = filter_not_null(current_cells(records, "indicator"), "value")
    return cells.select("country_name", "year", "indicator", "value")


def distinct_indicator_names(catalog: DataFrame) -> DataFrame:
    """Return each distinct ``indicator`` name with its earliest ``first_seen`` position in the catalog."""
    return catalog.groupBy("indicator").agg(F.min("first_seen").alias("first_seen"))


def wb_indicator_panel(
    observations: DataFrame, catalog: Lookup, source: str, year: int | None = None
) -> Panel:
    """Return `wb_indicator_cells` pivoted to one row per country and year and one column per name in catalog order."""
    names = _collect_ordered_names(catalog)
    cells = current_cells(
        _encode_indicator_ids(yearly_records(observations, year), catalog, names),
        "ordinal",
        _PANEL_ROW_KEY,
    )
    return Panel.from_values(
        cells.select(*_PANEL_ROW_KEY, "ordinal", "value"),
        make_indicators(source, names),
    )


def _collect_ordered_names(catalog: Lookup) -> list[str]:
    return [
        row.indicator
        for row in sorted(
            distinct_indicator_names(catalog.frame).collect(),
            key=lambda row: row.first_seen,
        )
    ]


def _encode_indicator_ids(
    records: DataFrame, catalog: Lookup, names: list[str]
) -> DataFrame:
    """Filter records to the catalog's indicators and replace each id with the ``ordinal`` of its name."""
    ordinals = catalog.select(
        "indicator_id", index_in(names, "indicator").alias("ordinal")
    )
    return ordinals.join(records, ["indicator_id"]).drop("indicator_id")


def revised_cells(
    new_observations: DataFrame, observations: DataFrame, catalog: Lookup
) -> DataFrame:
    """Recompute `wb_indicator_cells` for only the cells affected by new observations, including withdrawn cells.

    A late-arriving record can only be superseded by a higher ``record_id``, so observations below the minimum new
    id are filtered out in the scan. Small batches select their candidate records with a semi join; large batches
    flag the affected cells in the same shuffle that finds the latest records.
    """
    names = _collect_ordered_names(catalog)
    key = [*_PANEL_ROW_KEY, "ordinal"]
    updates = _encode_indicator_ids(yearly_records(new_observations), catalog, names)
    n_updates, min_id = updates.agg(count("*"), F.min("record_id")).first()
    candidates = _encode_indicator_ids(
        yearly_records(observations.where(col("record_id") >= lit(min_id))),
        catalog,
        names,
    )
    if n_updates <= rows_per_task(new_observations.sparkSession):
        cells = current_cells(
            Lookup(updates.select(*key).distinct()).join(candidates, key, "left_semi"),
            "ordinal",
        )
    else:
        combined = candidates.unionByName(
            updates.selectExpr(*key, "true AS is_named"), allowMissingColumns=True
        )
        agg_exprs = [
            "max(record_id) AS record_id",
            "max_by(value, record_id) AS value",
            "max(is_named) AS is_named",
        ]
        latest = KeyStatistics(combined, key).gather(
            combined, lambda df: df.groupBy(*key).agg(*map(expr, agg_exprs))
        )
        cells = latest.where("is_named AND record_id IS NOT NULL")
    return cells.select(
        *_PANEL_ROW_KEY,
        get(typed_literal(names, "array<string>"), "ordinal").alias("indicator"),
        "value"
    )
