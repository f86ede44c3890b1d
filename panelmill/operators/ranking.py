"""Exact global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.operators.lookup import Lookup
from panelmill.runtime.scratch import checkpoint_and_measure

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
_KEYS_PER_CHUNK = 4096


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> tuple[DataFrame, int]:
    """Return `df` with one-based row numbers ordered by `order_by`, and the total row count.

    An unpartitioned ``row_number`` runs in a single task. Instead, the rows are sorted into range partitions and
    checkpointed, and each partition offsets its row indexes by the sizes of the preceding partitions. Only one count
    per partition is collected. `order_by` should be unique per row, which also lets a hot leading key span partitions.
    """
    partition_id = expr(f"int(shiftright({quoted(name)}, {_ROW_BITS}))")
    ordered, stats = checkpoint_and_measure(
        df.orderBy(*map(column, order_by)).withColumn(
            name, monotonically_increasing_id()
        ),
        n_rows=count("*"),
        last_range=F.max(partition_id),
    )
    sizes = (
        dict(ordered.groupBy(partition_id).count().collect())
        if stats["last_range"]
        else {0: stats["n_rows"]}
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    row_number = typed_literal(offsets, "array<bigint>")[partition_id] + column(
        name
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return ordered.withColumn(name, row_number), sum(sizes.values())


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def number_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "row_no",
) -> DataFrame:
    """Add one-based row numbers within each group. Large groups can span multiple partitions."""
    numbered, _ = number_rows(df, [*by, *order_by], name)
    grouped = numbered.withColumn("_group", struct(*map(column, by)))
    group_offsets = Lookup(
        grouped.groupBy("_group").agg(F.min(column(name)).alias("_start"))
    )
    return group_offsets.join(grouped, ["_group"]).selectExpr(
        *map(quoted, df.columns), f"{quoted(name)} - _start + 1 AS {quoted(name)}"
    )


def tile_index(row_no: str, n_rows: int, n_tiles: int) -> Column:
    """Map a one-based row number to a zero-based tile index. As with ``ntile``, the first tiles get the remainder."""
    if n_tiles < 1:
        raise ValueError(f"Cannot cut rows into {n_tiles} parts")
    size, n_larger = divmod(n_rows, n_tiles)
    row_index = f"({quoted(row_no)} - 1)"
    in_larger_tile = f"{row_index} < {n_larger * (size + 1)}"
    return expr(
        f"int(if({in_larger_tile}, {row_index} div {size + 1}, ({row_index} - {n_larger}) div {max(size, 1)}))"
    )


def concat_in_order(text_column: str, order_by: str, separator: str) -> Column:
    """Return an aggregate that concatenates a group's strings sorted by `order_by`, skipping nulls."""
    parts = sort_array(
        collect_list(struct(column(order_by), column(text_column).alias("part")))
    )
    return array_join(parts["part"], separator)


def batch_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    n_batches: int,
    separator: str = "+",
    max_keys: int | None = None,
) -> DataFrame:
    """Split ordered keys into balanced, consecutive batches: ``batch_no`` (one-based), ``n_keys`` and ``keys``.

    Each batch is one row with its keys as a delimited string. Keys are concatenated in chunks first, so the final
    aggregation only has to combine chunks. `max_keys` caps the batch size, increasing `n_batches` if necessary.
    """
    numbered, n_keys = number_rows(df, order_by)
    if max_keys is not None:
        n_batches = max(n_batches, -(-n_keys // max_keys))
    batch_no = (tile_index("row_no", n_keys, n_batches) + 1).alias("batch_no")
    chunks = numbered.groupBy(
        batch_no, expr(f"row_no div {_KEYS_PER_CHUNK} AS chunk_no")
    ).agg(
        count("*").alias("n_keys"),
        concat_in_order(key, "row_no", separator).alias("keys"),
    )
    return chunks.groupBy("batch_no").agg(
        F.sum("n_keys").alias("n_keys"),
        concat_in_order("keys", "chunk_no", separator).alias("keys"),
    )
