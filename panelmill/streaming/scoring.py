"""Streaming predictions of log GDP per capita for archive rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelmill.functions.expressions import typed_literal
from panelmill.models.linear import (
    linear_regression,
    model_from_frame,
    model_to_frame,
    with_prediction,
)
from panelmill.operators.features import LABEL, column_means, fill_missing
from panelmill.operators.filters import filter_not_null
from panelmill.plans.archive import (
    FEATURES,
    MEASURES,
    is_training_row,
    with_gap_count,
    with_logs,
)
from panelmill.runtime.scratch import new_folder
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import materialize
from panelmill.streaming.control import await_query, start

_SCHEMA = "row_id bigint, n_gaps int, prediction double"


def fit_scorer(train_df: DataFrame) -> DataFrame:
    """Fit a linear model and return it in one row with its imputation means, so that they are stored together."""
    means = column_means(train_df, MEASURES)
    features_df = filter_not_null(
        with_logs(fill_missing(train_df, means)), *FEATURES, LABEL
    )
    model = linear_regression(features_df, FEATURES, LABEL)
    return model_to_frame(train_df.sparkSession, model).withColumn(
        "fillers", typed_literal(means, "map<string, double>")
    )


def score_rows(df: DataFrame, scorer: DataFrame) -> DataFrame:
    """Return ``row_id``, ``n_gaps`` and ``prediction`` (null if a feature's log is undefined). `df` may be a stream."""
    scorer_row = scorer.select("fillers").first()
    imputed = (
        fill_missing(with_gap_count(df), scorer_row.fillers)
        if scorer_row
        else with_gap_count(df)
    )
    return with_prediction(with_logs(imputed), model_from_frame(scorer)).select(
        "row_id", "n_gaps", "prediction"
    )


def start_model_scoring(
    df: DataFrame, scorer: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends to ``predictions``. The file sink's metadata log commits each batch exactly once."""
    writer = (
        score_rows(df, scorer)
        .writeStream.format("parquet")
        .option("path", f"{folder}/predictions")
    )
    return start(writer, folder, interval)


def stream_model_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scorer on the training years and store it, then score every row. A restart reuses the stored scorer."""
    tables = LandedTables(spark, input_dir)
    folder = f"{output_dir or new_folder(spark, 'stream')}/scoring"
    scorer = materialize(
        spark,
        f"{folder}/scorer",
        lambda: fit_scorer(tables.read("panel_archive").where(is_training_row())),
    )
    await_query(start_model_scoring(tables.stream("panel_archive"), scorer, folder))
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/predictions")
