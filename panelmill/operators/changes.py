"""Detect changes between two editions or two years of a panel, and apply them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lag, last, log, when

from panelmill.functions.expressions import column, double_sql, typed_literal, quoted
from panelmill.operators.columns import project_columns
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import (
    CELLS,
    Indicator,
    Panel,
    decode_ordinals,
    encode_indicators,
)
from panelmill.operators.partitions import KeyStatistics


def changed_cells(old: Panel, new: Panel, tolerance: float = 1e-9) -> DataFrame:
    """Return one row per changed cell: the ID columns, ``source``, ``indicator``, ``change_type`` and both values.

    ``change_type`` is ``inserted``, ``deleted`` or ``updated``. Values within `tolerance`, relative to the
    larger magnitude, are treated as equal, since floating-point sums depend on summation order.
    The editions are joined at row level before being exploded into cells.
    """
    indicators = list(dict.fromkeys(old.indicators + new.indicators))
    old_df = old.arranged(indicators).frame.withColumnRenamed(CELLS, "_old")
    new_df = new.arranged(indicators).frame.withColumnRenamed(CELLS, "_new")
    changed_rows_df = old_df.join(new_df, new.id_columns, "full").where(
        "NOT (map_entries(_old) <=> map_entries(_new))"
    )
    maps_sql = ", ".join(
        f"coalesce({name}, cast(map() AS map<int, double>))"
        for name in ("_old", "_new")
    )
    zipped_sql = f"map_zip_with({maps_sql}, (ordinal, old_value, new_value) -> struct(old_value, new_value))"
    id_columns = list(map(quoted, new.id_columns))
    cells_df = changed_rows_df.selectExpr(
        *id_columns, f"explode({zipped_sql}) AS (ordinal, _pair)"
    ).selectExpr(*id_columns, "ordinal", "_pair.*")
    change_type_sql = f"""CASE
        WHEN old_value IS NULL AND new_value IS NOT NULL THEN 'inserted'
        WHEN old_value IS NOT NULL AND new_value IS NULL THEN 'deleted'
        WHEN abs(new_value - old_value) > {double_sql(tolerance)} * greatest(abs(old_value), abs(new_value))
            THEN 'updated'
    END"""
    changes_df = cells_df.selectExpr("*", f"{change_type_sql} AS change_type").where(
        "change_type IS NOT NULL"
    )
    decoded_df = decode_ordinals(changes_df, indicators)
    return project_columns(
        decoded_df,
        [
            *new.id_columns,
            "source",
            "indicator",
            "change_type",
            "old_value",
            "new_value",
        ],
    )


def changes_over_time(panel: Panel) -> DataFrame:
    """Compute each cell's change since the previous observation of its entity and ``ordinal``, across any year gap.

    The ``change`` from ``from_year`` to ``to_year`` is a difference for shares and a log difference for levels.
    Level pairs with a non-positive value are dropped. Window size is bounded because an entity has at most one row per
    year, and no shuffle is needed if the panel is already partitioned by entity.
    """
    series_keys = [
        *(column(name) for name in panel.id_columns if name != "year"),
        "ordinal",
    ]
    is_share = get(
        typed_literal(
            [indicator.is_share for indicator in panel.indicators], "array<boolean>"
        ),
        "ordinal",
    )
    scaled_df = panel.values().withColumn(
        "value", when(is_share, col("value")).otherwise(log("value"))
    )
    window = Window.partitionBy(*series_keys).orderBy("year")
    return scaled_df.select(
        *series_keys,
        lag("year").over(window).alias("from_year"),
        col("year").alias("to_year"),
        (col("value") - lag("value").over(window)).alias("change"),
    ).where("change IS NOT NULL")


def apply_changes(old: Panel, new: Panel, changes_df: DataFrame) -> Panel:
    """Insert, update or delete the rows of `old` identified by `changed_cells`, using the columns of `new`.

    All other rows keep their values bit for bit.
    """
    id_columns = new.id_columns
    changed_keys_df = Lookup(project_columns(changes_df, id_columns).distinct()).hinted
    unchanged_df = old.arranged(new.indicators).frame.join(
        changed_keys_df, id_columns, "left_anti"
    )
    return new.with_frame(
        unchanged_df.unionByName(
            new.frame.join(changed_keys_df, id_columns, "left_semi")
        )
    )


def merge_cells(
    panel: Panel, cells_df: DataFrame, indicators: Sequence[Indicator], add: bool
) -> Panel:
    """Upsert long-format cells into the panel, aligned to `indicators`. Only the affected rows are rebuilt.

    With `add`, each value is added to the existing one. Otherwise it overwrites it, and null deletes the cell.
    """
    id_columns = panel.id_columns
    encoded_df = encode_indicators(cells_df, indicators)
    value_agg = (F.sum("value") if add else last("value")).alias("value")
    cell_updates_df = KeyStatistics(cells_df, id_columns).gather(
        project_columns(encoded_df, [*id_columns, "ordinal", "value"]),
        lambda df: df.groupBy(*map(column, id_columns), "ordinal").agg(value_agg),
    )
    map_agg = expr("map_from_entries(collect_list(struct(ordinal, value))) AS _new")
    updates = Lookup(cell_updates_df.groupBy(*map(column, id_columns)).agg(map_agg))
    target = panel.arranged(indicators)

    maps_sql = ", ".join(
        f"coalesce({name}, cast(map() AS map<int, double>))" for name in (CELLS, "_new")
    )
    merge_sql = (
        "coalesce(old + new, old, new)"
        if add
        else "if(map_contains_key(_new, ordinal), new, old)"
    )
    non_null_cells_sql = f"map_filter(map_zip_with({maps_sql}, (ordinal, old, new) -> {merge_sql}), (ordinal, cell) -> cell IS NOT NULL)"
    merged_cells = expr(
        f"if(_new IS NULL, {CELLS}, map_from_entries(sort_array(map_entries({non_null_cells_sql}))))"
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        return (
            df.join(updates.frame, id_columns, "full")
            .withColumn(CELLS, merged_cells)
            .drop("_new")
        )

    if not updates.is_small:
        return target.with_frame(apply_updates(target.frame))
    unmatched_df, matched_df = (
        target.frame.join(updates.select(*id_columns).hinted, id_columns, how)
        for how in ("left_anti", "left_semi")
    )
    return target.with_frame(unmatched_df.unionByName(apply_updates(matched_df)))
