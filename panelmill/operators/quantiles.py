"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. This implementation
shuffles only counts for most values:

1. One pass counts each group's values in logarithmic buckets. Cumulative counts identify the buckets that
   contain the quantile ranks. These become the candidate value *ranges*.
2. Any range too large for one task is split into equal-width subranges in another pass, repeated as needed.
   Each split narrows it about a thousandfold, so a few passes reach single values for any distribution.
3. A final pass sorts the values within the ranges, with a partition count based on their number, to find the
   exact value at each required rank. A range of identical values needs no sorting, regardless of its size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, zeroifnull

from panelmill.functions.expressions import column, double_sql, quoted
from panelmill.functions.numbers import finite_or_null
from panelmill.operators.lookup import Lookup, rows_per_task, apply_bloom_filter
from panelmill.operators.partitions import repartition_by_keys

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The bucket id is non-decreasing in the value. The log of a double is above -745, so the sign separates negative
# from positive values, and a group has fewer than 100,000 buckets for any distribution.
_BUCKET_SQL = "coalesce(bigint(signum(value) * (ln(abs(value)) + 746) * 32), if(value IS NULL, -1000000, 0))"
_SLICES = 1024

_RANGE_COLUMNS = ("_group", "bucket", "low", "high", "n", "n_below", "n_values")
_GROUP_STAT_COLUMNS = ("n_missing", "mean_value", "std_value", "min_value", "max_value")
_HAS_MULTIPLE_VALUES = "coalesce(low < high, false)"
_OVER_GROUP = "OVER (PARTITION BY _group)"
_CUMULATIVE_WINDOW = "ORDER BY low ROWS UNBOUNDED PRECEDING"


def summarize(
    df: DataFrame,
    by: Sequence[str],
    value: str = "value",
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact summary statistics per group. Null is a valid group key.

    Returns the `by` columns, ``n_missing``, ``n_values``, ``mean_value``, ``std_value`` (sample standard deviation),
    ``min_value``, one column per named quantile and ``max_value``. Null, NaN and infinite values count as missing.
    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values.

    `df` is read at least twice and must be deterministic; checkpoint it with `pin` if it is expensive or sums floats.
    """
    group = struct(*map(column, by)) if by else struct(lit(0))
    values = df.select(
        group.alias("_group"),
        finite_or_null(column(value).cast("double")).alias("value"),
    )
    values = values.selectExpr("*", f"{_BUCKET_SQL} AS bucket")
    limit = rows_per_task(df.sparkSession)
    is_candidate = " OR ".join(
        ["n_values = 0", *map(_contains_quantile_rank_sql, quantiles.values())]
    )

    def select_candidates(ranges: DataFrame) -> Lookup:
        n = expr(f"if({_HAS_MULTIPLE_VALUES}, n, 0)")
        return Lookup(
            ranges.where(is_candidate),
            largest=zeroifnull(F.max(n)),
            n_to_sort=zeroifnull(F.sum(n)),
        )

    ranges = select_candidates(_aggregate_buckets(values))
    while ranges.measures["largest"] > limit:
        ranges = select_candidates(_cut(values, ranges, limit))

    # Every range carries its group's statistics. A range of identical values also supplies the value for its ranks.
    range_stats = ranges.frame.withColumn(
        "low", expr(f"if({_HAS_MULTIPLE_VALUES}, NULL, low)")
    )
    ranked = range_stats.unionByName(
        _rank_values_in_ranges(values, ranges).where(is_candidate),
        allowMissingColumns=True,
    )
    # A quantile's position falls on one value or between two adjacent ones, so min and max give its bounds.
    bounds = [
        expr(
            f"{agg_name}(if({_contains_quantile_rank_sql(probability)}, low, NULL)) AS {agg_name}_{index}"
        )
        for index, probability in enumerate(quantiles.values())
        for agg_name in ("min", "max")
    ]
    # Adding zero normalizes -0.0 to 0.0.
    group_stats = [expr(f"max({name}) + 0 AS {name}") for name in _GROUP_STAT_COLUMNS]
    return (
        ranked.groupBy("_group", "n_values")
        .agg(*bounds, *group_stats)
        .selectExpr(
            *[f"_group.{quoted(name)}" for name in by],
            "n_missing",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *[
                f"{_interpolate_sql(probability, f'min_{index}', f'max_{index}')} AS {quoted(name)}"
                for index, (name, probability) in enumerate(quantiles.items())
            ],
            "max_value",
        )
    )


def _aggregate_buckets(values: DataFrame) -> DataFrame:
    """Return one range per bucket: bounds ``low`` and ``high``, count ``n`` and count of smaller values ``n_below``.

    Each range includes its group's statistics, merged from the buckets to avoid another pass. Missing values get
    their own bucket, which preserves groups that have no valid values.
    """
    bucket_stats = values.groupBy("_group", "bucket").agg(
        expr("count(value) AS n"),
        expr("count(*) AS n_rows"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(value) AS total"),
        expr("var_pop(value) AS variance"),
    )
    with_group_stats = bucket_stats.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY _group {_CUMULATIVE_WINDOW}) - n AS n_below",
        f"sum(n_rows - n) {_OVER_GROUP} AS n_missing",
        f"sum(n) {_OVER_GROUP} AS n_values",
        f"min(low) {_OVER_GROUP} AS min_value",
        f"max(high) {_OVER_GROUP} AS max_value",
        f"sum(total) {_OVER_GROUP} AS grand_total",
    )
    mean = "try_divide(grand_total, n_values)"
    sum_of_squares = (
        f"sum(n * (variance + pow(try_divide(total, n) - {mean}, 2))) {_OVER_GROUP}"
    )
    return with_group_stats.selectExpr(
        *_RANGE_COLUMNS,
        "n_missing",
        "min_value",
        "max_value",
        f"if(min_value = max_value, min_value, {mean}) AS mean_value",
        f"sqrt(try_divide(if(min_value = max_value, 0, {sum_of_squares}), n_values - 1)) AS std_value",
    )


def _cut(values: DataFrame, ranges: Lookup, limit: int) -> DataFrame:
    """Split ranges with more than `limit` values to sort into equal-width subranges, leaving the rest unchanged."""
    is_large = expr(f"{_HAS_MULTIPLE_VALUES} AND n > {limit}")
    subrange_id = expr(f"rint((value - low) / (high - low) * {_SLICES})")
    subranges = (
        _join_values_to_ranges(values, ranges.where(is_large))
        .groupBy("_group", "bucket", "n_values", "n_below", subrange_id)
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("count(value) AS n"),
            *[expr(f"first({name}) AS {name}") for name in _GROUP_STAT_COLUMNS],
        )
    )
    n_below = expr(
        f"n_below + sum(n) OVER (PARTITION BY _group, n_below {_CUMULATIVE_WINDOW}) - n"
    )
    return ranges.frame.where(~is_large).unionByName(
        subranges.withColumn("n_below", n_below).select(
            *_RANGE_COLUMNS, *_GROUP_STAT_COLUMNS
        )
    )


def _rank_values_in_ranges(values: DataFrame, ranges: Lookup) -> DataFrame:
    """Rank the values in ranges that have multiple distinct values, returning a single-value range for each."""
    values_in_range = _join_values_to_ranges(
        values, ranges.where(_HAS_MULTIPLE_VALUES).select(*_RANGE_COLUMNS)
    ).select("_group", "n_values", "n_below", "value")
    n_below = "n_below + row_number() OVER (PARTITION BY _group, n_below ORDER BY value) - 1 AS n_below"
    repartitioned = repartition_by_keys(
        values_in_range, ["_group", "n_below"], ranges.measures["n_to_sort"]
    )
    return repartitioned.selectExpr(
        "_group", "n_values", "value AS low", "1L AS n", n_below
    )


def _join_values_to_ranges(values: DataFrame, ranges: Lookup) -> DataFrame:
    """Inner join each value to the range that contains it."""
    on = ["_group", "bucket"]
    candidates = (
        values if ranges.is_small else apply_bloom_filter(values, ranges.frame, on)
    )
    return ranges.join(candidates, on).where("value >= low AND value <= high")


def _quantile_position_sql(share: float) -> str:
    if not 0 <= share <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {share}")
    return f"({double_sql(share)} * (n_values - 1D))"


def _contains_quantile_rank_sql(share: float) -> str:
    """Return a SQL predicate for whether a range's ranks include the floor or ceiling of a quantile's position."""
    return f"({_quantile_position_sql(share)} > n_below - 1D AND {_quantile_position_sql(share)} < n_below + double(n))"


def _interpolate_sql(share: float, lower: str, upper: str) -> str:
    weight = f"({_quantile_position_sql(share)} % 1D)"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
