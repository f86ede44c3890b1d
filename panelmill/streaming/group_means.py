"""Incremental indicator means per income group, with support for revised and retracted values.

Each batch subtracts the values it replaces and adds the new ones. In floating point, rounding errors would make
the result depend on arrival order. Values are therefore summed as decimals, separately for each magnitude
range, so that a subtraction exactly reverses an addition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from panelmill.operators.filters import filter_not_null
from panelmill.operators.lookup import Lookup
from panelmill.runtime.scratch import new_folder
from panelmill.sources.observations import (
    CELL_KEY,
    CELL_SCHEMA,
    current_cells,
    yearly_records,
)
from panelmill.sources.paged import wb_countries
from panelmill.sources.tables import LandedTables
from panelmill.storage.keyed import KeyedTable, AffectedKeys
from panelmill.streaming.control import await_query, merge_and_summarize, start

_SERIES = ["indicator_id", "year"]
_GROUP = [*_SERIES, "income_group"]
_SCHEMA = """
    indicator_id string, year int, income_group string, n_countries bigint, mean_value double,
    sums array<struct<power: int, n: bigint, total: decimal(38, 17)>>"""

# Each value is represented as a mantissa between 1 and 10^8, times ten to this power.
_POWER = "int(greatest(coalesce(floor(log10(abs(value)) / 8), 0), -38) * 8)"
_UNIT = "double(concat('1e', {}))"


def means_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/means", _SCHEMA, _GROUP)


def update_means(observations: DataFrame, income_groups: Lookup, folder: str) -> None:
    """Merge a batch into the stored cells and means, reading stored cells only for the countries in the batch."""
    spark = observations.sparkSession
    cells = KeyedTable(
        spark, f"{folder}/cells", f"{CELL_SCHEMA}, income_group string", CELL_KEY
    )
    means = means_table(spark, folder)

    def aggregate_changes(changes: DataFrame) -> tuple[AffectedKeys, DataFrame]:
        deltas = changes.selectExpr(
            *_GROUP, "stack(2, 1L, value, -1L, replaced.value) AS (n, value)"
        ).dropna()
        scaled_deltas = deltas.withColumn("power", expr(_POWER)).selectExpr(
            *_GROUP,
            "power",
            "n",
            f"cast(n * value / {_UNIT.format('power')} AS decimal(38, 17)) AS total",
        )
        affected_keys = AffectedKeys(changes.select(*_SERIES).distinct(), _SERIES)
        sums = (
            scaled_deltas.union(
                means.read(affected_keys).selectExpr(*_GROUP, "inline(sums)")
            )
            .groupBy(*_GROUP, "power")
            .agg(expr("sum(n) AS n"), expr("sum(total) AS total"))
            .where("n > 0")
            .groupBy(*_GROUP)
            .agg(
                expr("sum(n) AS n_countries"),
                expr("sort_array(collect_list(struct(power, n, total))) AS sums"),
            )
        )
        term = f"double(part.total) / n_countries * {_UNIT.format('part.power')}"
        return affected_keys, sums.withColumn(
            "mean_value", expr(f"aggregate(sums, 0D, (mean, part) -> mean + {term})")
        )

    partition_keys = [] if income_groups.is_small else ["country_name"]
    # Deduplicate first so that a country with very many records doesn't skew the join.
    incoming = current_cells(
        yearly_records(observations), together=partition_keys
    ).join(income_groups.hinted, "country_name")
    merge_and_summarize(incoming, cells, ["record_id"], means, aggregate_changes)


def start_income_group_means(
    observations: DataFrame,
    countries: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the means query. `countries` is a static lookup; to regroup countries, reprocess into a new folder."""
    groups = Lookup(
        filter_not_null(
            countries.select("country_name", "income_group"), "income_group"
        )
    )
    writer = observations.writeStream.foreachBatch(
        lambda batch, _: update_means(batch, groups, folder)
    )
    return start(writer, folder, interval)


def stream_income_group_means(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count and mean of the current cells per indicator, year and income group."""
    tables = LandedTables(spark, input_dir)
    folder = f"{output_dir or new_folder(spark, 'stream')}/group_means"
    countries = wb_countries(tables.read("wb_countries"))
    await_query(
        start_income_group_means(tables.stream("wb_observations"), countries, folder)
    )
    return means_table(spark, folder).read().drop("sums")
