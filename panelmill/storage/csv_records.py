"""Read CSV records in parallel splits, even if quoted fields contain line breaks.

A task can't tell whether its first line starts a record or continues a quoted field, so reading takes three steps:

1. Each task summarizes its split for both cases: the final quote state, and how many records would start in it.
2. A prefix scan over each file's summaries, one row per split, resolves which case applies to each split.
3. Tasks reread their lines and assemble them into records. Only records that cross a split boundary are shuffled.

A quote opens a quoted field only at the start of the field. A field may span lines only if it is eventually closed,
right before a comma or a line end. Otherwise its line is a single malformed record, and later lines are preserved.
"""

from collections.abc import Iterator
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    desc,
    expr,
    lag,
    last,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelmill.functions.expressions import column
from panelmill.operators.lookup import Lookup
from panelmill.operators.ranking import concat_in_order
from panelmill.runtime.frames import repartition_evenly
from panelmill.runtime.sizes import hide_from_optimizer
from panelmill.runtime.workers import ship_package

# The ``stretch`` column identifies a logical split: a file split, or a chunk of about a million lines if the file
# split is longer than that, as it may be for a compressed file.
_STRETCH_BITS = 20

# Quote flags in each line's ``mark`` bitmask. If the line starts a record: it leaves a quoted field open (_OPENS). If
# it starts inside a quoted field: it ends that field (_ENDS), does so validly (_CLOSES), leaves another open (_REOPENS).
_OPENS, _ENDS, _CLOSES, _REOPENS = 1, 2, 4, 8
_INSIDE = '(?:[^"]++|"")*+'
_LEAVES_OPEN = rf'(?:(?:"{_INSIDE}"|(?!"))[^,]*+,)*+"{_INSIDE}\z'
_PATTERNS = {
    _OPENS: rf"\A{_LEAVES_OPEN}",
    _ENDS: rf'\A{_INSIDE}"',
    _CLOSES: rf'\A{_INSIDE}"(?:,|\r?\z)',
    _REOPENS: rf'\A{_INSIDE}",{_LEAVES_OPEN}',
}

_CASE = pa.struct(
    dict.fromkeys(["ends_inside", "n_starts", "first_start", "last_start"], pa.int64())
)
_SUMMARY = pa.schema(
    dict.fromkeys(["stretch", "file_no", "split", "place", "n_lines"], pa.int64())
    | {"closes": pa.bool_(), "cases": pa.list_(_CASE)}
)


def read_records(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Return one row per ``record`` of each file, including blank records, with a 1-based ``record_no``.

    The ``file`` struct holds the ``_path`` and any partition columns. Lines end in LF or CRLF unless `line_end` is
    given. This call eagerly scans the files once, and they must not change while the result is in use.
    """
    ship_package(spark)
    separator = line_end or "\n"
    text_df = spark.read.text(str(path), lineSep=separator)
    file_info = struct(
        col("_metadata.file_path").alias("_path"), *map(column, text_df.columns[1:])
    )
    indexed = text_df.select(
        file_info, "_metadata.file_block_start", monotonically_increasing_id(), "value"
    )
    lines = hide_from_optimizer(
        indexed.toDF("file", "split", "place", "line")
    ).withColumns(
        {
            "stretch": xxhash64(
                "file._path", "split", shiftright("place", _STRETCH_BITS)
            ),
            "mark": _mark("line"),
        }
    )
    line_flags = lines.select(
        "stretch", xxhash64("file._path").alias("file_no"), "split", "place", "mark"
    )
    summaries = line_flags.mapInArrow(_summarize_splits, from_arrow_schema(_SUMMARY))
    split_states = Lookup(
        _resolve_split_states(summaries), has_breaks=bool_or("has_breaks")
    )

    lines = lines.join(split_states.hinted, "stretch")
    if split_states.measures["has_breaks"]:
        if not split_states.is_small:
            lines = repartition_evenly(lines, "stretch", "split").sortWithinPartitions(
                "place"
            )
        records = _records_within_splits(lines, separator).union(
            _records_across_splits(lines, separator)
        )
    else:
        records = lines.selectExpr(
            "file", "n_before + place - first_start + 1 AS record_no", "line AS record"
        )
    if line_end is not None:
        return records
    return records.withColumn(
        "record",
        expr(r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"),
    )


def _mark(name: str) -> Column:
    line = col(name)
    flags = sum(
        line.rlike(pattern).cast("int") * flag for flag, pattern in _PATTERNS.items()
    )
    return when(line.contains('"'), flags).otherwise(0).cast("byte")


def _compute_quote_states(
    flags: np.ndarray, starts_inside: bool, is_closed_later: bool
) -> np.ndarray:
    """Return whether the start of the first line, and then the end of each line, is inside a quoted field.

    Each line sets, keeps or toggles the state, so the state is the last value set XOR the parity of the toggles since.
    """
    indices = np.arange(len(flags))
    ends_field = flags & _ENDS != 0
    valid_closes = np.append(flags[ends_field] & _CLOSES != 0, is_closed_later)
    can_span = valid_closes[np.cumsum(ends_field)]
    from_outside = can_span & (flags & _OPENS != 0)
    from_inside = can_span & (~ends_field | (flags & _REOPENS != 0))
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_set = np.maximum.accumulate(np.where(from_outside == from_inside, indices, -1))
    return np.append(
        starts_inside,
        np.append(from_outside ^ parity, starts_inside)[last_set] ^ parity,
    )


def _group_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def slice_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["stretch"])
            ends = runs.run_ends.to_pylist()
            yield from zip(
                runs.values.to_pylist(),
                (batch[start:end] for start, end in zip([0, *ends], ends)),
            )

    return (
        pa.Table.from_batches(map(itemgetter(1), group))
        for _, group in groupby(slice_batches(), itemgetter(0))
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per split.

    ``closes`` is whether its first quote validly closes a field. ``cases`` summarizes `_compute_quote_states` for all
    four combinations of `is_closed_later` and `starts_inside`.
    """
    for lines in _group_by_split(batches):
        flags, (first,), cases = lines["mark"].to_numpy(), lines[:1].to_pylist(), []
        for is_closed_later, starts_inside in product([False, True], repeat=2):
            in_quotes = _compute_quote_states(flags, starts_inside, is_closed_later)
            starts = first["place"] + np.flatnonzero(~in_quotes[:-1])
            first_start, last_start = (
                starts[[0, -1]] if len(starts) else [first["place"] + len(flags)] * 2
            )
            cases.append((int(in_quotes[-1]), len(starts), first_start, last_start))
        closes = next(map(bool, flags[flags & _ENDS != 0] & _CLOSES), None)
        yield pa.RecordBatch.from_pylist(
            [first | {"n_lines": len(flags), "closes": closes, "cases": cases}],
            _SUMMARY,
        )


def _resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Resolve which case applies to each split, and count the records that start before it."""
    forward_window = Window.partitionBy("file_no").orderBy("split", "place")
    reverse_window = Window.partitionBy("file_no").orderBy(desc("split"), desc("place"))
    next_closes = last("closes", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = summaries.withColumn(
        "is_closed_later", next_closes.eqNullSafe(True)
    ).selectExpr(
        "*",
        "cases[2 * int(is_closed_later)].ends_inside AS from_outside",
        "cases[2 * int(is_closed_later) + 1].ends_inside AS from_inside",
    )
    toggles = transitions.withColumn(
        "parity",
        bit_xor(expr("bigint(from_outside > from_inside)")).over(forward_window),
    )
    last_set = last(
        expr("if(from_outside = from_inside, from_outside ^ parity, NULL)"), True
    ).over(forward_window)
    states = toggles.withColumn(
        "ends_inside", zeroifnull(last_set).bitwiseXOR(col("parity")) == 1
    )
    resolved = states.withColumn(
        "starts_inside", lag("ends_inside", default=False).over(forward_window)
    ).withColumn("case", expr("cases[2 * int(is_closed_later) + int(starts_inside)]"))
    return resolved.select(
        "stretch",
        struct("starts_inside", "ends_inside", "is_closed_later").alias("state"),
        "case.n_starts",
        "case.first_start",
        "case.last_start",
        (F.sum("case.n_starts").over(forward_window) - col("case.n_starts")).alias(
            "n_before"
        ),
        (col("case.n_starts") < col("n_lines")).alias("has_breaks"),
    )


def _records_within_splits(lines: DataFrame, separator: str) -> DataFrame:
    """Assemble the records that start and end in the same split."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _group_by_split(batches):
            state = split["state"][0].as_py()
            n_before = split["n_before"][0].as_py()
            in_quotes = _compute_quote_states(
                split["mark"].to_numpy(),
                state["starts_inside"],
                state["is_closed_later"],
            )
            if len(offsets := np.flatnonzero(~in_quotes)) > 1:
                records = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, split["line"].combine_chunks()),
                    separator,
                )
                files = pa.repeat(split["file"][0], len(records))
                record_nos = n_before + 1 + np.arange(len(records))
                yield pa.record_batch(
                    {"file": files, "record_no": record_nos, "record": records}
                )

    schema = lines.selectExpr("file", "place AS record_no", "line AS record").schema
    return lines.select(
        "stretch", "file", "state", "n_before", "mark", "line"
    ).mapInArrow(assemble, schema)


def _records_across_splits(lines: DataFrame, separator: str) -> DataFrame:
    """Assemble the records that cross a split boundary."""
    fragments = lines.where(
        "place < first_start OR state.ends_inside AND place >= last_start"
    )
    record_no = expr("n_before + if(place < first_start, 0, n_starts) AS record_no")
    with_sort_key = fragments.withColumn("order", struct("split", "place"))
    return with_sort_key.groupBy("file", record_no).agg(
        concat_in_order("line", "order", separator).alias("record")
    )
