"""SCD Type 2 history of observation values, for point-in-time queries on the study's inputs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from panelmill.operators.latest import latest_per_key
from panelmill.operators.lookup import Lookup
from panelmill.operators.partitions import KeyStatistics, repartition_by_keys
from panelmill.runtime.scratch import new_folder, pin
from panelmill.sources.observations import CELL_COLUMNS, CELL_KEY, yearly_records
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredTable

_SPAN = [*CELL_COLUMNS, "span"]


def cell_versions(observations: DataFrame) -> DataFrame:
    """Return one row per cell and contiguous interval with an unchanged value, treating null as a value.

    A cell's current record is the one with the highest ``record_id`` fetched so far. Hot keys too large for one task
    are split into one-minute spans, and the highest record and version count are carried forward between spans.
    """
    records = yearly_records(observations, keep=["fetched_at"])
    key_stats = KeyStatistics(records, CELL_COLUMNS)
    versions = _build_unskewed_versions(
        repartition_by_keys(
            records.where(~key_stats.is_hot), CELL_COLUMNS, key_stats.n_rows
        )
    )
    return (
        versions.unionByName(_build_hot_key_versions(records.where(key_stats.is_hot)))
        if key_stats.hot_keys
        else versions
    )


def _build_unskewed_versions(records: DataFrame) -> DataFrame:
    """Build versions for non-skewed keys, sharing one sort between both windows.

    On timestamp ties the highest ``record_id`` sorts first, so the other records never start a version.
    """
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("fetched_at", desc("record_id"))
    previous_record = F.max(struct("record_id", "value")).over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _select_version_columns(
        _filter_value_changes(records, previous_record),
        row_number().over(cell_window),
        lead("fetched_at").over(cell_window),
    )


def _build_hot_key_versions(records: DataFrame) -> DataFrame:
    deduplicated_df = pin(
        latest_per_key(records, [*CELL_COLUMNS, "fetched_at"], ["record_id"])
    )
    spans_df = deduplicated_df.withColumn(
        "span", expr("unix_seconds(fetched_at) div 60")
    )

    def join_span_aggregates(
        df: DataFrame, agg_exprs: list, window_exprs: list
    ) -> DataFrame:
        span_lookup = Lookup(
            df.groupBy(*_SPAN).agg(*agg_exprs).select(*_SPAN, *window_exprs)
        )
        return df.join(span_lookup.hinted, _SPAN, "left")

    within_span = Window.partitionBy(*_SPAN).orderBy("fetched_at")
    across_spans = Window.partitionBy(*CELL_COLUMNS).orderBy("span")
    record = struct("record_id", "value")
    preceding_spans = across_spans.rowsBetween(Window.unboundedPreceding, -1)
    enriched_df = join_span_aggregates(
        spans_df,
        [F.max(record).alias("top")],
        [F.max("top").over(preceding_spans).alias("carried")],
    )
    previous_record = greatest(
        "carried",
        F.max(record).over(within_span.rowsBetween(Window.unboundedPreceding, -1)),
    )
    changes_df = join_span_aggregates(
        _filter_value_changes(enriched_df, previous_record),
        [count("*").alias("n_versions"), F.min("fetched_at").alias("first")],
        [
            F.sum("n_versions").over(preceding_spans).alias("n_before"),
            lead("first").over(across_spans).alias("next"),
        ],
    )
    version_no = row_number().over(within_span) + zeroifnull("n_before")
    return _select_version_columns(
        changes_df, version_no, coalesce(lead("fetched_at").over(within_span), "next")
    )


def _filter_value_changes(records: DataFrame, previous_record: Column) -> DataFrame:
    """Keep records that change their cell's value. `previous_record` is the preceding record with the highest ID."""
    return records.withColumn("before", previous_record).where(
        "before IS NULL OR record_id > before.record_id AND NOT value <=> before.value"
    )


def _select_version_columns(
    changes_df: DataFrame, version_no: Column, valid_to: Column
) -> DataFrame:
    return changes_df.select(
        *CELL_COLUMNS,
        version_no.cast("int").alias("version_no"),
        col("fetched_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        "value",
        "record_id",
    )


def cells_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each cell's ``value`` at `as_of` and the ``record_id`` that set it. Withdrawn cells have a null value."""
    is_unexpired = col("valid_to").isNull() | (col("valid_to") > lit(as_of))
    return history.where((col("valid_from") <= lit(as_of)) & is_unexpired).select(
        *CELL_COLUMNS, "record_id", "value"
    )


def observation_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `cell_versions` of all observation records to the ``history`` table and return it."""
    table = StoredTable(spark, f"{output_dir or new_folder(spark, 'history')}/history")
    return table.write(
        cell_versions(LandedTables(spark, input_dir).read("wb_observations"))
    )
