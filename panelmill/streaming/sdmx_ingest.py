"""Streaming ingestion that maintains the latest value of every SDMX observation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelmill.runtime.scratch import new_folder
from panelmill.sources.sdmx import (
    DELIVERY_ORDER,
    OBSERVATION_KEY,
    latest_observations,
    sdmx_observations,
)
from panelmill.sources.tables import LandedTables
from panelmill.storage.keyed import LatestRecordTable
from panelmill.streaming.control import await_query, start

_SCHEMA = "freq string, area string, code string, time_period string, value double, payload_id bigint"


def observation_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    return LatestRecordTable(
        spark, f"{folder}/observations", _SCHEMA, OBSERVATION_KEY, order=["payload_id"]
    )


def ingest_responses(responses: DataFrame, folder: str) -> None:
    """Upsert one batch. A response never spans batches, so ``payload_id`` is enough to order rows across them."""
    latest = latest_observations(sdmx_observations(responses)).drop(*DELIVERY_ORDER[1:])
    observation_table(responses.sparkSession, folder).apply(latest)


def start_sdmx_ingest(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    return start(
        responses.writeStream.foreachBatch(
            lambda batch, _: ingest_responses(batch, folder)
        ),
        folder,
        interval,
    )


def stream_sdmx_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse SDMX responses as they land. A late response inserts new observations but never overwrites newer values."""
    folder = f"{output_dir or new_folder(spark, 'stream')}/sdmx_ingest"
    await_query(
        start_sdmx_ingest(LandedTables(spark, input_dir).stream("sdmx_data"), folder)
    )
    return observation_table(spark, folder).read()
