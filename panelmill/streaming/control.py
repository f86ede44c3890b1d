"""Helpers for the streaming query lifecycle and exactly-once batch merges."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelmill.runtime.scratch import checkpoint_and_measure
from panelmill.storage.keyed import KeyedTable, AffectedKeys


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `folder`.

    With a trigger interval such as ``"5 minutes"``, the query runs until it is stopped. Without one, it
    terminates after processing all input that was available when it started.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_and_summarize(
    batch: DataFrame,
    detail_table: KeyedTable,
    order: Sequence[str],
    summary_table: KeyedTable,
    aggregate_changes: Callable[[DataFrame], tuple[AffectedKeys, DataFrame]],
) -> None:
    """Upsert a batch's newer rows into `detail_table` and replace the summary groups that `aggregate_changes` returns.

    The summary is committed first, tagged with the detail table's next version. A batch replayed after a failure
    between the two commits finds that tag and skips the summary; after both commits it finds no newer rows.
    """
    changes, metrics = checkpoint_and_measure(
        detail_table.newer_rows(batch, order), n_rows=count("*")
    )
    if metrics["n_rows"]:
        next_version = detail_table.latest_number() + 1
        if not summary_table.current_for(next_version):
            summary_table.replace_groups(
                *aggregate_changes(changes), basis=next_version
            )
        detail_table.apply(changes, n_rows=metrics["n_rows"])
