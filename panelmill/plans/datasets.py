"""Load responses from multiple SDMX datasets that landed together, validating each against its own structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lit,
    struct,
    when,
)

from panelmill.operators.filters import filter_not_null
from panelmill.operators.latest import latest_per_key
from panelmill.operators.lookup import Lookup, apply_bloom_filter
from panelmill.operators.partitions import KeyStatistics
from panelmill.runtime.scratch import pin
from panelmill.runtime.threads import run_concurrently
from panelmill.sources import sdmx
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredTable

# Maps each concept that is validated against a code list to its observation column.
CHECKED_CONCEPTS = {"FREQ": "freq", "REF_AREA": "area", "INDICATOR": "code"}

_CELL_KEY = ("dataset_id", "freq", "area", "code", "time_period")


def load_datasets(
    responses: DataFrame, tables: LandedTables, base_dir: str
) -> DataFrame:
    """Sum the valid observations, write them to ``cells`` partitioned by dataset, and return the stored table.

    Each response is assigned to the dataset named in its request, and sums never span datasets. Invalid observations
    go to ``quarantine`` with their request and rejection reason. `tables` provides the structures and code lists.
    """
    spark = responses.sparkSession
    parsed_df = sdmx.sdmx_observations(responses, keep=["request"]).withColumn(
        "dataset_id", sdmx.requested_dataset()
    )
    dimensions = sdmx.sdmx_dimensions(tables.read("sdmx_structure"))
    codes = sdmx.sdmx_codelist(tables.read("sdmx_codes"), tables.read("sdmx_areas"))
    observations = pin(filter_not_null(parsed_df, *sdmx.OBSERVATION_KEY, "value"))
    checked_df = with_rejection_reason(observations, dimensions, codes)
    valid_df = checked_df.where("reason IS NULL").selectExpr(
        *_CELL_KEY, "1L AS n_observations", "value"
    )
    totals_df = KeyStatistics(observations, ["dataset_id", "area", "code"]).gather(
        valid_df, _sum_by_cell
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{base_dir}/cells").write(
            totals_df, partition_by=["dataset_id"]
        ),
        lambda: StoredTable(spark, f"{base_dir}/quarantine").write(
            checked_df.where("reason IS NOT NULL")
        ),
    )
    return read_datasets(spark, base_dir)


def _sum_by_cell(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CELL_KEY).agg(
        expr("sum(n_observations) AS n_observations"), expr("sum(value) AS value")
    )


def read_datasets(
    spark: SparkSession, base_dir: str, dataset_id: str | None = None
) -> DataFrame:
    """Read the stored cells of all datasets, or only the partition for `dataset_id`."""
    cells = StoredTable(spark, f"{base_dir}/cells").read()
    # Partition directory names can't distinguish an empty string from null, and no stored ID is null.
    filtered_df = (
        cells
        if dataset_id is None
        else cells.where(col("dataset_id").eqNullSafe(dataset_id or None))
    )
    return filtered_df.fillna({"dataset_id": ""})


def with_rejection_reason(
    observations: DataFrame, dimensions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add ``reason``: the first validation failure against the dataset's latest structure, or null for valid rows."""
    constraint = when(
        col("concept").isin(*CHECKED_CONCEPTS) & col("list_id").isNotNull(),
        struct("concept", "list_id"),
    )
    structure_versions = dimensions.groupBy("dataset_id", "payload_id").agg(
        collect_set(constraint).alias("demands")
    )
    structures = Lookup(
        latest_per_key(structure_versions, ["dataset_id"], ["payload_id"]).drop(
            "payload_id"
        )
    )
    constraints = structures.select(
        "dataset_id", expr("demands.concept AS concepts"), "demands"
    )
    code_lists = Lookup(
        constraints.frame.selectExpr("dataset_id", "concepts", "inline(demands)")
    )
    memberships = code_lists.join(
        codes.select("list_id", "code"), ["list_id"], row_key="code"
    )
    allowed_codes = Lookup(
        memberships.groupBy("dataset_id", "concepts", "concept", "code")
        .count()
        .where("count = size(filter(concepts, other -> other = concept))")
        .drop("concepts", "count")
    )

    df = constraints.select("dataset_id", "concepts").join(
        observations, ["dataset_id"], "left", row_key="payload_id"
    )
    reason = when(col("concepts").isNull(), "unknown dataset")
    for concept, column in CHECKED_CONCEPTS.items():
        concept_codes = allowed_codes.where(col("concept") == concept).select(
            "dataset_id", col("code").alias(column)
        )
        df = _with_membership(
            df,
            concept,
            concept_codes if concept_codes.is_small else Lookup(concept_codes.frame),
        )
        reason = reason.when(
            array_contains("concepts", concept) & ~col(f"has_{column}"),
            f"unlisted {column}",
        )
    return df.select(*observations.columns, reason.alias("reason"))


def _with_membership(df: DataFrame, concept: str, allowed_codes: Lookup) -> DataFrame:
    """Add a ``has_<column>`` flag: whether the row's code is in `allowed_codes`, for datasets that use `concept`.

    If the code list is too large to broadcast, it is joined to the distinct codes in `df` to find the invalid ones.
    Only rows that may contain an invalid code are ever shuffled.
    """
    column = CHECKED_CONCEPTS[concept]
    join_keys = ["dataset_id", column]
    match_marker = lit(True).alias("_mark")
    flag_column = f"has_{column}"
    if allowed_codes.is_small:
        joined_df = allowed_codes.select(*join_keys, match_marker).join(
            df, join_keys, "left"
        )
        return joined_df.withColumn(flag_column, col("_mark").isNotNull()).drop("_mark")
    distinct_codes = (
        df.where(array_contains("concepts", concept)).select(*join_keys).distinct()
    )
    # The optimizer would push an anti join below the aggregation, which would shuffle every row.
    checked_codes = distinct_codes.join(
        allowed_codes.select(*join_keys, match_marker).hinted, join_keys, "left"
    )
    invalid_codes = Lookup(
        checked_codes.where("_mark IS NULL").select(*join_keys, match_marker)
    )
    if invalid_codes.is_small:
        joined_df = invalid_codes.join(df, join_keys, "left")
    else:
        candidate_df, passthrough_df = (
            apply_bloom_filter(df, invalid_codes.frame, join_keys, keep_matches)
            for keep_matches in (True, False)
        )
        joined_df = invalid_codes.join(
            candidate_df, join_keys, "left", row_key="payload_id"
        ).unionByName(passthrough_df, allowMissingColumns=True)
    return joined_df.withColumn(
        flag_column, col("_mark").isNull() & col(column).isNotNull()
    ).drop("_mark")
