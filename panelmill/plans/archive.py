"""Cleaning, profiling and feature preparation for the wide-format country-year archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.types import DoubleType

from panelmill.charts.pairs import compute_pairwise_histograms
from panelmill.operators import features, sampling, statistics
from panelmill.operators.columns import columns_of_type, select_by_pattern
from panelmill.operators.features import LABEL
from panelmill.operators.filters import (
    count_present,
    drop_empty_columns,
    drop_sparse_rows,
    filter_period,
)
from panelmill.operators.reshape import unpivot_values
from panelmill.runtime.scratch import new_folder
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredTable

# Archive columns used as model inputs, and their feature names after log-transforming the levels.
SHARES = ("account_pct", "institution_pct", "no_account_pct", "internet_pct")
LEVELS = ("atms", "deposits")
MEASURES = (*SHARES, *LEVELS)
FEATURES = (*SHARES, *(f"log_{name}" for name in LEVELS))

# Models and scalers are fitted on the years before this cutoff.
LAST_YEAR = 2010


def read_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    return LandedTables(spark, input_dir).read("panel_archive")


def is_training_row() -> Column:
    return expr(f"coalesce(obs_year < {LAST_YEAR}, false)")


def with_gap_count(df: DataFrame) -> DataFrame:
    """Add ``n_gaps``, the number of missing `MEASURES` in each row."""
    return df.withColumn("n_gaps", len(MEASURES) - count_present(df, MEASURES))


def with_logs(df: DataFrame) -> DataFrame:
    """Log-transform `LEVELS` and GDP per capita to produce the `FEATURES` and the label."""
    return features.log_levels(
        df.withColumnRenamed("gdp_per_capita", "gdp"), [*LEVELS, "gdp"], prefix="log_"
    )


def panel_unpivot(
    spark: SparkSession, input_dir: str, pattern: str = "account|internet"
) -> DataFrame:
    """Unpivot the measures whose names match `pattern` to long format."""
    id_cols = ["row_id", "country_name", "obs_year"]
    long_df = unpivot_values(
        select_by_pattern(read_archive(spark, input_dir), pattern, id_cols, DoubleType),
        id_cols,
    )
    return long_df.select("row_id", "indicator", "country_name", "obs_year", "value")


def pruned_panel(archive_df: DataFrame, year: int, min_present: int = 3) -> DataFrame:
    """Select the percentage columns for one year, then drop sparse rows followed by empty columns.

    Country and year count towards `min_present`, so by default a row with both needs one non-missing percentage.
    """
    df = select_by_pattern(
        filter_period(archive_df, "obs_year", year),
        "_pct$",
        ["row_id", "country_name", "obs_year"],
    )
    data_cols = df.columns[1:]
    return drop_empty_columns(
        drop_sparse_rows(df, min_present, among=data_cols), among=data_cols
    )


def panel_prune(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Write `pruned_panel` to ``pruned`` and return each row's non-missing count and the retained column names."""
    table = StoredTable(spark, f"{output_dir or new_folder(spark, 'prune')}/pruned")
    pruned_df = table.write(pruned_panel(read_archive(spark, input_dir), year))
    retained_cols = pruned_df.columns[1:]
    return pruned_df.select(
        "row_id",
        (
            "country_name"
            if "country_name" in retained_cols
            else expr("string(NULL) AS country_name")
        ),
        count_present(pruned_df, retained_cols).alias("n_present"),
        lit(",".join(retained_cols)).alias("kept_columns"),
    )


def describe_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the missing count, mean, standard deviation, range and exact quartiles of each measure."""
    archive_df = read_archive(spark, input_dir)
    return statistics.describe_columns(
        archive_df, columns_of_type(archive_df, DoubleType)
    )


def impute_and_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing measures with column means, then log-transform the levels. The label is never imputed."""
    imputed_df = features.impute_mean(
        with_gap_count(read_archive(spark, input_dir)), MEASURES
    )
    return with_logs(imputed_df).select("row_id", *FEATURES, LABEL, "n_gaps")


def kfold_assign(spark: SparkSession, input_dir: str, n_folds: int = 5) -> DataFrame:
    """Number the rows in country, year and ID order and assign them to contiguous folds."""
    sort_keys = ["country_name", "obs_year", "row_id"]
    df = read_archive(spark, input_dir).select(*sort_keys)
    return sampling.kfold_assign(
        df, [asc_nulls_last(key) for key in sort_keys], n_folds
    ).select("row_id", "row_no", "fold")


def standardize_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize the measures in all rows using the mean and standard deviation of the training years."""
    df = read_archive(spark, input_dir).select(
        "row_id", is_training_row().alias("is_train"), *MEASURES
    )
    return features.standardize(df, MEASURES, fit_on=col("is_train"))


def polynomial_features(
    spark: SparkSession, input_dir: str, degree: int = 2
) -> DataFrame:
    """Generate polynomial features up to `degree` for rows with no missing measures."""
    return features.polynomial_features(
        read_archive(spark, input_dir), ["row_id"], MEASURES, degree
    )


def pair_grid_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pair plot counts for `SHARES` per income group, using bins of five percentage points."""
    return compute_pairwise_histograms(
        read_archive(spark, input_dir), SHARES, "income_group"
    )
