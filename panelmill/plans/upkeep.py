"""Idempotent jobs that keep stored tables in sync with the source feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from panelmill.plans.conform import Sources
from panelmill.plans.loads import Loader
from panelmill.plans.refresh import refresh_cross_section
from panelmill.runtime.scratch import new_folder
from panelmill.sources.observations import (
    CELL_KEY,
    CELL_SCHEMA,
    current_cells,
    yearly_records,
)
from panelmill.sources.tables import LandedTables
from panelmill.storage.keyed import KeyedTable
from panelmill.storage.tables import StoredTable

# By default, each table's initial load contains the records fetched before these timestamps.
FIRST_LOAD_CUTOFF = datetime(2020, 2, 1, tzinfo=UTC)
FIRST_CROSS_SECTION_CUTOFF = datetime(2020, 2, 15, tzinfo=UTC)


def unified_fact_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write survey, supply-side and GDP data to one long-format ``facts`` table partitioned by year, and return it."""
    table = StoredTable(spark, f"{output_dir or new_folder(spark, 'facts')}/facts")
    return table.write(
        Sources(LandedTables(spark, input_dir)).facts(), partition_by=["year"]
    )


def cell_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored table of current cells. ``merge_action`` records the last operation applied to each row."""
    return KeyedTable(
        spark, f"{folder}/cells", f"{CELL_SCHEMA}, merge_action string", CELL_KEY
    )


def merge_observations(table: KeyedTable, observations: DataFrame) -> int:
    """Upsert records into a `cell_table` and return the number of changed cells.

    Rows from the initial load are marked ``kept``; later ones ``inserted`` or ``updated``. A record never
    overwrites a newer one, and a withdrawn cell is retained as a tombstone so that an older record can't restore it.
    """
    action = (
        lit("kept")
        if table.current() is None
        else expr("if(replaced IS NULL, 'inserted', 'updated')")
    )
    upserts = table.newer_rows(
        current_cells(yearly_records(observations)), ["record_id"]
    )
    return table.apply(
        upserts.withColumn("merge_action", action), n_rows=observations.count()
    )


def observation_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Load the cells fetched before the cutoff, upsert all later records, and return the stored table."""
    table = cell_table(spark, output_dir or new_folder(spark, "upsert"))
    observations = LandedTables(spark, input_dir).read("wb_observations")
    is_before_cutoff = col("fetched_at") < lit(cutoff)
    merge_observations(table, observations.where(is_before_cutoff))
    merge_observations(table, observations.where(~is_before_cutoff))
    return table.read()


def cross_section_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_CROSS_SECTION_CUTOFF,
) -> DataFrame:
    """Refresh the cross-section and return the changed cells. If none is stored, first build it as of the cutoff."""
    tables = LandedTables(spark, input_dir)
    return refresh_cross_section(
        Loader(tables.as_of(cutoff), output_dir or new_folder(spark, "refresh")), tables
    )
