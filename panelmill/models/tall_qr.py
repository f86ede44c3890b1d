"""Moments computed by tall-and-skinny QR (TSQR), for ill-conditioned design matrices.

Forming covariances squares the condition number, so at 1e8 all precision in the lowest-variance direction is lost. The
R factor of a QR decomposition avoids this. Each task reduces its rows to an R factor, and the factors are stacked and
combined in a tree reduction (Demmel, Grigori, Hoemmen and Langou, 2012). Only the factors are shuffled.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.functions.expressions import quoted
from panelmill.models.moments import (
    NOT_FINITE_MESSAGE,
    Moments,
    collect_moments_by_group,
)
from panelmill.runtime.frames import get_shuffle_partitions
from panelmill.runtime.workers import ship_package

# Up to this condition number of the standardised design matrix, covariances give weights to about eight digits.
CONDITION_LIMIT = 1e4

# Above this many terms, a matrix routine in each task is faster than one aggregate per pair of terms.
_WIDE_TERM_THRESHOLD = 64
_MAX_REDUCERS = 64
_TASKS_PER_BRANCH = 64
_PARTIAL_SCHEMA = "task int, moments binary"
_GROUP_PARTIAL_SCHEMA = "group bigint, branch bigint, moments binary"


def regression_moments(
    df: DataFrame, terms: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect per-group moments, using QR if the design is wide or ill-conditioned. The last term is the label."""
    if len(terms) <= _WIDE_TERM_THRESHOLD:
        moments = collect_moments_by_group(df, terms, by)
        if (
            not moments
            or reduce(add, moments.values()).condition(len(terms) - 1)
            <= CONDITION_LIMIT
        ):
            return moments
    return factored_moments(df, terms, by)


def factored_moments(
    df: DataFrame, terms: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect per-group moments including the ``root`` factor. Use only for a small number of groups, such as folds."""
    ship_package(df.sparkSession)
    keys = [f"key{index}" for index in range(len(by))]
    width = len(terms)
    values_sql = f"array({', '.join(f'double({term})' for term in terms)})"
    vectors_df = df.selectExpr(
        "spark_partition_id()", *map(quoted, by), values_sql
    ).toDF("task", *keys, "values")

    def compute_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            matrix = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
            )
            if not np.isfinite(matrix).all():
                raise ValueError(NOT_FINITE_MESSAGE)
            indexed = pa.table(batch.drop_columns("values")).append_column(
                "row", [np.arange(len(batch))]
            )
            for group in (
                indexed.group_by(["task", *keys], use_threads=False)
                .aggregate([("row", "list")])
                .to_pylist()
            ):
                yield group["task"], {
                    tuple(group[key] for key in keys): Moments.of_matrix(
                        matrix[group["row_list"]]
                    )
                }

    def deserialise_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, dict]]:
        return (
            (row["task"], pickle.loads(row["moments"]))
            for batch in batches
            for row in batch.to_pylist()
        )

    partials_df = vectors_df.mapInArrow(
        lambda batches: _merge_partials_to_batch(compute_partials(batches)),
        _PARTIAL_SCHEMA,
    )
    repartitioned_df = partials_df.repartition(
        min(get_shuffle_partitions(df.sparkSession), _MAX_REDUCERS), "task"
    ).sortWithinPartitions("task")
    merged_df = repartitioned_df.mapInArrow(
        lambda batches: _merge_partials_to_batch(deserialise_partials(batches)),
        _PARTIAL_SCHEMA,
    )
    return _merge_partials(
        deserialise_partials(merged_df.toArrow().sort_by("task").to_batches())
    )[1]


def solve_groups(
    df: DataFrame, solve: Callable[[Moments], tuple], schema: str
) -> DataFrame:
    """Apply `solve` to the factored moments of each ``group``, returning the group ID and the columns in `schema`.

    ``values`` must be finite. Supports any number of groups of any size: each has its own tree reduction, and nothing
    is collected to the driver.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(f"group bigint, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            indexed = pa.table(batch.drop_columns("values")).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(["group", "branch"], use_threads=False).aggregate(
                [("row", "list")]
            )
            factors = [
                pickle.dumps(Moments.of_matrix(matrix[indices]))
                for indices in groups["row_list"].to_numpy()
            ]
            yield from groups.select(["group", "branch"]).append_column(
                "moments", [factors]
            ).to_batches()

    def merge_moments(partials: pa.Table) -> Moments:
        return reduce(add, map(pickle.loads, sorted(partials["moments"].to_pylist())))

    def merge_branch(partials: pa.Table) -> pa.Table:
        return (
            partials.select(["group", "branch"])
            .slice(0, 1)
            .append_column("moments", [[pickle.dumps(merge_moments(partials))]])
        )

    def solve_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            [
                [value]
                for value in (
                    partials["group"][0].as_py(),
                    *solve(merge_moments(partials)),
                )
            ],
            schema=arrow_schema,
        )

    keyed_df = df.selectExpr(
        "`group`", f"spark_partition_id() div {_TASKS_PER_BRANCH} AS branch", "`values`"
    )
    merged_df = (
        keyed_df.mapInArrow(compute_partials, _GROUP_PARTIAL_SCHEMA)
        .groupBy("group", "branch")
        .applyInArrow(merge_branch, _GROUP_PARTIAL_SCHEMA)
    )
    return merged_df.groupBy("group").applyInArrow(solve_group, spark_schema)


def _merge_partials(
    partials: Iterable[tuple[int, dict]],
) -> tuple[int, dict[tuple, Moments]]:
    task_id, merged = 0, {}
    for task_id, partial in partials:
        merged |= {
            key: merged[key] + moments if key in merged else moments
            for key, moments in partial.items()
        }
    return task_id, merged


def _merge_partials_to_batch(
    partials: Iterable[tuple[int, dict]],
) -> Iterator[pa.RecordBatch]:
    task_id, merged = _merge_partials(partials)
    yield pa.record_batch(
        {"task": pa.array([task_id], pa.int32()), "moments": [pickle.dumps(merged)]}
    )
