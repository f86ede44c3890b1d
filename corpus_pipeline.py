"""Build training shards from raw documents: filter toxic content, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's output and is written to Parquet before the next begins. The first four preserve
the input schema and row values; the last overwrites any existing ``shard`` or ``slot`` column.

Null and empty texts pass all three filters, and long texts are never truncated. A null source is treated as a separate
source. Near-duplicate removal keeps the smallest id (nulls last), so the second stage also collapses identical rows
whose text contains words. Quota remainders are allocated by name among equally sized sources, and ordering ties in the
mixed stream or within a shard are broken by a deterministic hash. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, split, transform, xxhash64

from panelmill.llm.decontamination import drop_contaminated
from panelmill.llm.jobs import N_SHARDS, stored_size_bytes, build_toxicity_model
from panelmill.llm.mixing import compute_balanced_quotas, mix_sources
from panelmill.llm.near_duplicates import drop_near_duplicates
from panelmill.llm.sharding import assign_shards, build_group_links
from panelmill.llm.tables import read_table
from panelmill.llm.toxicity import drop_toxic
from panelmill.runtime.scratch import new_folder
from panelmill.storage.tables import StoredTable

# Shared lines shorter than this are treated as boilerplate and don't indicate that documents are related.
PASSAGE_BYTES = 200


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of texts that share at least 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and interleave 80% of the documents, balancing the sources as far as their sizes allow."""
    return mix_sources(docs, compute_balanced_quotas(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign byte-balanced shards, co-locating documents that share a long line, and sort by ``shard`` and ``slot``."""
    passages = F.filter(
        split("text", "\n"), lambda line: octet_length(line) >= PASSAGE_BYTES
    )
    links = build_group_links(docs, transform(passages, lambda line: xxhash64(line)))
    return assign_shards(docs, links, N_SHARDS, weight=stored_size_bytes()).orderBy(
        "shard", "slot"
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to a directory named after it.

    Return the final table, which is partitioned by shard, as read back from storage.
    """
    base_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        partition_cols = ["shard"] if stage is shard else []
        docs = StoredTable(spark, f"{base_dir}/{name}").write(
            stage(spark, docs, sf_dir), partition_by=partition_cols
        )
    return docs
