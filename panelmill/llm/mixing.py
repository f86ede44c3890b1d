"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

The output stream is a sequence of slots, each holding one block of documents. For a source with weight w, block j
(zero-based) is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. This meets every deadline, so after any t slots a source's block count
differs from w * t by less than one.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is computed, capped at
the number of slots the table could fill, with one slot range per task. Each document's slot is derived from its rank.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched, chain, pairwise
from types import EllipsisType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    when,
)

from panelmill.functions.expressions import column
from panelmill.llm.kernels.deadlines import PeriodicSchedule
from panelmill.llm.support.offsets import with_offsets
from panelmill.llm.support.rows import KeyedTable, temp_column_name
from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.operators.ranking import number_rows
from panelmill.runtime.frames import local_frame, get_shuffle_partitions
from panelmill.runtime.scratch import pin
from panelmill.runtime.workers import ship_package

# Slot indices must fit in 64 bits.
_MAX_PERIOD_LENGTH = 1 << 62
_RUNS_PER_BATCH = 10_000

# Weights key for all sources without an explicit weight. They are mixed as a single source.
OTHER_SOURCES = ...

Weights = Mapping[str | EllipsisType | None, float]


def compute_balanced_quotas(
    docs: DataFrame, keep_share: float = 0.8, source_column: str = "source"
) -> DataFrame:
    """Return a row ``quota`` per ``source`` that samples `keep_share` of the corpus evenly, without replacement.

    Small sources are kept in full and large sources split the remaining budget equally (Chung et al., 2023), with
    any remainder going to the smallest of them. Quotas sum to exactly `keep_share` of the row count, rounded up.
    Null is treated as a regular source. Only a histogram of source sizes is collected to the driver, so this scales
    to any number of sources.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must lie in (0, 1]")
    sizes = pin(
        docs.groupBy(column(source_column).cast("string").alias("source")).agg(
            count("*").alias("size")
        )
    )
    histogram = sorted(sizes.groupBy("size").count().collect())
    budget = math.ceil(
        _to_fraction(keep_share) * sum(size * n for size, n in histogram)
    )
    n_large = sum(n for _, n in histogram)
    for size, n_sources in histogram:
        if size * n_large > budget:
            break
        budget = budget - size * n_sources
        n_large = n_large - n_sources
    if not n_large:
        return sizes.withColumnRenamed("size", "quota")
    base_quota, remainder = divmod(budget, n_large)
    large_sources = _with_row_index(
        sizes.where(col("size") > base_quota), ["size", "source"], "rank"
    )
    capped = large_sources.select(
        "source", (base_quota + (col("rank") < remainder).cast("long")).alias("quota")
    )
    return capped.union(sizes.where(col("size") <= base_quota))


def compute_period_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Deadline ties are broken by source order."""
    sources = [source for source, share in enumerate(shares) if share]
    slots = [[] for _ in shares]
    period = PeriodicSchedule([(shares[source], 1) for source in sources])
    for group, _, _, slot, _ in period.runs(0, period.length, [0] * len(sources)):
        slots[sources[group]].append(slot)
    return slots


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with the same ratio.

    Shares that would overflow 64 bits are scaled down and rounded up, which changes each weight by less than 1e-18
    of the total.
    """
    exact_weights = list(map(_to_fraction, weights))
    total = sum(exact_weights)
    proportions = [weight / total for weight in exact_weights]
    period = min(
        math.lcm(*[proportion.denominator for proportion in proportions]),
        _MAX_PERIOD_LENGTH,
    )
    return [math.ceil(proportion * period) for proportion in proportions]


def schedule_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with its position in the longest stream that satisfies the target weights.

    Each source's rows are shuffled using `seed` and split into blocks of `block_size`; the last block may be partial.
    Adds the source's ``target_weight``, the row's ``block``, that block's ``release``, ``deadline`` and ``slot``, and
    a ``selected`` flag. The stream ends at the first slot whose source is exhausted. Selected rows get a contiguous,
    zero-based ``position``; surplus rows from the other sources get null.

    Weights are relative. The key None matches a null source, and `OTHER_SOURCES` matches all unlisted sources. Rows
    without a positive weight are neither selected nor scheduled. Empty sources are ignored and the remaining weights
    are renormalized. Deadline ties are broken by source name. Document text is not inspected. Each row is scheduled
    individually, including duplicates and rows with a null id.

    `weights` may also be a DataFrame with one row per ``source`` and an integer row ``quota``, as returned by
    `compute_balanced_quotas`. Quotas are not collected to the driver, and act as both weights and a budget: the
    stream ends once every source has exactly met its quota, unless one is exhausted first. In this mode, deadline
    ties go to the smaller quota first.

    A surplus block has a null ``slot`` if its offset within the period lies beyond the table's row count.
    """
    keyed = KeyedTable(docs, id_column)
    scheduled = keyed.attach(
        _build_schedule(keyed, weights, block_size, source_column, seed)
    )
    return scheduled.withColumn("selected", col("position").isNotNull())


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and in stream order."""
    keyed = KeyedTable(docs, id_column)
    position_column = temp_column_name()
    schedule = _build_schedule(keyed, weights, block_size, source_column, seed)
    positions = pin(
        schedule.select("key", col("position").alias(position_column)).dropna()
    )
    return (
        keyed.attach(positions)
        .where(col(position_column).isNotNull())
        .orderBy(position_column)
        .drop(position_column)
    )


def _to_fraction(number: float) -> Fraction:
    """Convert a float to the simple fraction it represents, such as 1/3 or 4/5."""
    exact = Fraction(number)
    candidates = (
        exact.limit_denominator(10**digits)
        for digits in range(18)
        if isinstance(number, float)
    )
    return next(
        (candidate for candidate in candidates if float(candidate) == number), exact
    )


def _with_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based row index, ordered by the `order_by` columns."""
    return number_rows(df, order_by, index_column)[0].withColumn(
        index_column, col(index_column) - 1
    )


def _source_label(source: Column) -> Column:
    """Encode a source name as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _build_schedule(
    keyed: KeyedTable,
    weights: Weights | DataFrame,
    block_size: int,
    source_column: str,
    seed: int,
) -> DataFrame:
    if block_size < 1:
        raise ValueError("Blocks need at least one row")
    if isinstance(weights, DataFrame):
        rows, sources, period = _plan_by_quotas(
            keyed, weights, source_column, block_size
        )
    else:
        rows, sources, period = _plan_by_weights(keyed, weights, source_column)
    slot_lookup = Lookup(
        _pattern(rows.sparkSession, period, min(period.length, keyed.n_rows))
    )

    def with_slots(blocks: DataFrame, row_key: str) -> DataFrame:
        turns = slot_lookup.join(
            blocks.withColumn("turn", expr("block % share")),
            ["source", "turn"],
            "left",
            row_key,
        )
        return turns.withColumn(
            "slot",
            expr(
                f"try_add(try_multiply(block div share, {period.length}), first_slot)"
            ),
        )

    first_missing_blocks = sources.frame.withColumn(
        "block", expr(f"(size + {block_size - 1}) div {block_size}")
    )
    (end_slot,) = (
        with_slots(first_missing_blocks.where("size < quota"), "source")
        .agg(F.min("slot"))
        .first()
    )

    source_rows = sources.join(rows, ["label"], row_key="key").select(
        "key", "source", "share", "quota"
    )
    ranked = with_offsets(source_rows, ["source"], lit(1), keyed.n_rows, seed)
    scheduled = with_slots(
        ranked.withColumn("block", expr(f"offset div {block_size}")), "key"
    )
    in_stream = expr(
        f"(offset < quota AND slot < {keyed.n_rows if end_slot is None else end_slot}) IS TRUE"
    )
    if block_size == 1:
        positioned = scheduled.withColumn("position", when(in_stream, col("slot")))
    else:
        # Any source's last block may be partial, so positions can't be derived from slots and need row numbering.
        scheduled = pin(scheduled)
        stream = _with_row_index(
            scheduled.where(in_stream), ["slot", "offset"], "position"
        )
        positioned = stream.unionByName(
            scheduled.where(~in_stream), allowMissingColumns=True
        )

    def compute_slot_bound(block_sql: str, rounding_sql: str) -> Column:
        """Compute a release or deadline slot, or null on overflow. Uses decimals as the product can exceed 64 bits."""
        product = f"{block_sql} * {period.length}BD + {rounding_sql}"
        return expr(
            f"if(double({product}) / share < {_MAX_PERIOD_LENGTH}, ({product}) div share, NULL)"
        )

    return positioned.select(
        "key",
        expr(f"try_divide(share, {period.length}) AS target_weight"),
        "block",
        compute_slot_bound("block", "0").alias("release"),
        compute_slot_bound("(block + 1)", "share - 1").alias("deadline"),
        "slot",
        "position",
    )


def _plan_by_quotas(
    keyed: KeyedTable, quotas: DataFrame, source_column: str, block_size: int
) -> tuple[DataFrame, Lookup, PeriodicSchedule]:
    """Build the scheduling inputs from per-source quotas.

    Returns the ``label`` of each ``key``, a lookup from label to ``source`` index, ``size``, ``quota`` and ``share``,
    and the periodic schedule.
    """
    rows = keyed.select(label=_source_label(column(source_column)))
    is_valid = expr("quota >= 0 AND quota = floor(quota)")
    quota = when(is_valid, col("quota").cast("long")).otherwise(
        raise_error("Quotas must be whole, from 0 on")
    )
    positive_quotas = quotas.select(
        _source_label(col("source")).alias("label"), quota.alias("quota")
    ).where("quota > 0")
    shares = positive_quotas.withColumn(
        "share", expr(f"(quota + {block_size - 1}) div {block_size}")
    )
    source_stats = (
        rows.groupBy("label").agg(count("*").alias("size")).join(shares, "label")
    )
    sources = Lookup(_with_row_index(source_stats, ["share", "label"], "source"))
    return (
        rows,
        sources,
        PeriodicSchedule(sorted(sources.frame.groupBy("share").count().collect())),
    )


def _plan_by_weights(
    keyed: KeyedTable, weights: Weights, source_column: str
) -> tuple[DataFrame, Lookup, PeriodicSchedule]:
    """Like `_plan_by_quotas`, but unlisted sources share one label and every quota exceeds its source's size."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    source_rows = keyed.select(name=column(source_column).cast("string"))
    spark = source_rows.sparkSession
    names = sorted(
        weights.keys() - {OTHER_SOURCES}, key=lambda name: (name is None, name)
    )
    label_weights = [*(weights[name] for name in names), weights.get(OTHER_SOURCES, 0)]
    label_lookup = broadcast(
        local_frame(spark, enumerate(names), "label int, listed string")
    )
    rows = source_rows.join(
        label_lookup, col("name").eqNullSafe(col("listed")), "left"
    ).selectExpr("key", f"coalesce(label, {len(names)}) AS label")
    sizes = {
        label: size
        for label, size in sorted(rows.groupBy("label").count().collect())
        if label_weights[label]
    }
    shares = to_integer_shares([label_weights[label] for label in sizes])
    source_stats = [
        (source, label, sizes[label], sizes[label] + 1, shares[source])
        for source, label in enumerate(sizes)
    ]
    sources = Lookup(
        local_frame(
            spark,
            source_stats,
            "source long, label int, size long, quota long, share long",
        )
    )
    return rows, sources, PeriodicSchedule([(share, 1) for share in shares])


def _pattern(spark: SparkSession, period: PeriodicSchedule, n_slots: int) -> DataFrame:
    """Return the ``first_slot`` for each ``source`` and ``turn`` within the first `n_slots` slots of the period.

    Slots are enumerated on the executors. Only one count per source group and slot range is collected to the driver.
    """
    ship_package(spark)
    n_ranges = min(-(-n_slots // rows_per_task(spark)), get_shuffle_partitions(spark))
    bounds = [0, *(n_slots * (i + 1) // n_ranges for i in range(n_ranges))]
    sc = spark.sparkContext
    states = [period.trial(0, 0)]
    if leading_ranges := list(pairwise(bounds[:-1])):
        trials = (
            sc.parallelize(leading_ranges, len(leading_ranges))
            .map(lambda slot_range: period.trial(*slot_range))
            .collect()
        )
        for (_, stop), trial in zip(leading_ranges, trials):
            states.append(period.state_at(stop, states[-1], trial))
    start_states = sc.broadcast(states)
    column_names = ["group", "source", "turn", "slot", "length"]

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for run_batch in batched(
                period.runs(bounds[i], bounds[i + 1], start_states.value[i]),
                _RUNS_PER_BATCH,
            ):
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*run_batch)],
                    column_names,
                )

    range_ids = spark.range(n_ranges, numPartitions=max(n_ranges, 1))
    runs = range_ids.mapInArrow(
        generate_runs, ", ".join(f"{name} long" for name in column_names)
    )
    exploded = runs.withColumn("step", expr("explode(sequence(0L, length - 1))"))
    return exploded.selectExpr(
        "source + step AS source", "turn", "slot + step AS first_slot"
    )
