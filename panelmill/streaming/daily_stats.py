"""Monitoring statistics for the observation feed, by day and indicator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from panelmill.functions.numbers import finite_or_null
from panelmill.operators.filters import filter_not_null
from panelmill.operators.partitions import KeyStatistics
from panelmill.runtime.scratch import new_folder
from panelmill.sources.tables import LandedTables
from panelmill.storage.keyed import KeyedTable, AffectedKeys
from panelmill.streaming.control import await_query, merge_and_summarize, start

_GROUP = ["fetch_day", "indicator_id"]
_SCHEMA = "fetch_day date, indicator_id string, n_records bigint, n_missing bigint, min_value double, max_value double"

# Derived from epoch seconds so that the date is independent of the session time zone.
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"


def stats_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/stats", _SCHEMA, _GROUP)


def update_stats(observations: DataFrame, folder: str) -> None:
    """Add a batch's new records to the statistics. Redelivered records are exact duplicates, including the day."""
    spark = observations.sparkSession
    seen = KeyedTable(
        spark,
        f"{folder}/records",
        "fetch_day date, record_id bigint",
        ["fetch_day", "record_id"],
    )
    stats = stats_table(spark, folder)

    def aggregate_changes(new_records: DataFrame) -> tuple[AffectedKeys, DataFrame]:
        affected_keys = AffectedKeys(new_records.select(*_GROUP).distinct(), _GROUP)
        record_stats = new_records.selectExpr(
            *_GROUP, "1L", "bigint(value IS NULL)", "value", "value"
        )
        return affected_keys, stats.read(affected_keys).union(record_stats).groupBy(
            *_GROUP
        ).agg(
            expr("sum(n_records) AS n_records"),
            expr("sum(n_missing) AS n_missing"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )

    records = filter_not_null(observations, "indicator_id").select(
        expr(f"{_UTC_DAY} AS fetch_day"),
        "indicator_id",
        "record_id",
        finite_or_null("obs_value").alias("value"),
    )
    deduplicated = KeyStatistics(records, ["record_id"]).gather(
        records, lambda df: df.distinct()
    )
    merge_and_summarize(deduplicated, seen, ["record_id"], stats, aggregate_changes)


def start_daily_indicator_stats(
    observations: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    return start(
        observations.writeStream.foreachBatch(
            lambda batch, _: update_stats(batch, folder)
        ),
        folder,
        interval,
    )


def stream_daily_indicator_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute record counts, missing counts and value ranges per UTC day and indicator, ignoring duplicates."""
    folder = f"{output_dir or new_folder(spark, 'stream')}/daily_stats"
    await_query(
        start_daily_indicator_stats(
            LandedTables(spark, input_dir).stream("wb_observations"), folder
        )
    )
    return stats_table(spark, folder).read()
