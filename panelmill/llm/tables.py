"""The corpus tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory) from `input_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(input_dir).rstrip('/')}/{name}.parquet"
    )
