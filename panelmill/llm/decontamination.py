"""Detect benchmark contamination by exact or fuzzy matching of benchmark passages in documents.

The benchmark text is broadcast, and a single pass over the documents searches for its passages with a lossless q-gram
filter and banded alignment. An index is about 50 times the size of its text, so each task indexes only one benchmark
*block* at a time and searches each buffered chunk of hashed documents against every block.
The search never shuffles document text.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, struct, zeroifnull

from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.qgrams import HashedCorpus, PassageIndex, MatchConfig
from panelmill.llm.support.offsets import with_offsets
from panelmill.llm.support.rows import KeyedTable, sanitize_text
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.workers import ship_package

BLOCK_CHARS = 500_000
# Larger benchmarks are broadcast in parts, with one pass over the documents per part.
BROADCAST_BYTES = 128 << 20

_STRETCH_CHARS = 16 << 20
_MATCHES = "key long, item long, n_passages long, edits long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Annotate each row with a ``contaminated`` flag, the number of matched items (``n_items``) and its best match.

    ``closest_item`` is the id of the item with the most matching passages, ``n_passages`` is their count and
    ``edits`` is their minimum edit distance. Ties are broken by fewer edits, then by smaller id. All three are null
    for clean rows, including null and empty texts. Null items and items with no alphanumeric characters never
    match, and an empty benchmark leaves every row clean. Duplicate items are counted separately, and duplicate
    rows get the same result. `block_chars` limits per-task memory and doesn't affect the result.
    """
    keyed_docs = KeyedTable(docs, id_column)
    items = KeyedTable(benchmark, item_id_column)
    matches = _find_matches(
        keyed_docs, text_column, items, item_text_column, tolerance, block_chars
    )
    best_match = F.min(struct(-col("n_passages"), "edits", "item", "n_passages")).alias(
        "closest"
    )
    summary = (
        matches.groupBy("key")
        .agg(count("*").alias("n_items"), best_match)
        .selectExpr(
            "key",
            "true AS contaminated",
            "n_items",
            "closest.item AS closest_item",
            "closest.n_passages",
            "closest.edits",
        )
    )
    annotated = keyed_docs.attach(items.keys_to_ids(summary, "closest_item"))
    return annotated.withColumns(
        {"contaminated": col("n_items").isNotNull(), "n_items": zeroifnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    keyed_docs = KeyedTable(docs, id_column)
    items = KeyedTable(benchmark, item_id_column)
    return keyed_docs.without(
        _find_matches(
            keyed_docs, text_column, items, item_text_column, tolerance, block_chars
        )
    )


def _find_matches(
    docs: KeyedTable,
    text_column: str,
    items: KeyedTable,
    item_text_column: str,
    tolerance: MatchConfig,
    block_chars: int,
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    texts = docs.select(text=sanitize_text(text_column))
    item_texts = items.select(text=sanitize_text(item_text_column))
    ship_package(texts.sparkSession)
    items_with_offsets = with_offsets(
        item_texts, [], octet_length("text") + 16, items.n_rows, seed=0
    )
    parts, metrics = checkpoint_and_measure(
        items_with_offsets.withColumn("part", expr(f"offset div {BROADCAST_BYTES}")),
        last=zeroifnull(F.max("part")),
    )
    part_matches = []
    for part_no in range(metrics["last"] + 1):
        part = parts.where(col("part") == part_no).select("key", "text").toArrow()
        broadcast_part = texts.sparkSession.sparkContext.broadcast(part)
        part_matches.append(
            pin(
                _search_benchmark_passages(
                    texts, broadcast_part, tolerance, block_chars
                )
            )
        )
        broadcast_part.unpersist()
    return reduce(DataFrame.union, part_matches)


def _search_benchmark_passages(
    texts: DataFrame, benchmark: Broadcast, tolerance: MatchConfig, block_chars: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            benchmark.value[row_slice]
            for row_slice in chunk_texts(benchmark.value["text"], block_chars)
        ]

        @lru_cache(maxsize=1)
        def get_passage_index(block_no: int) -> PassageIndex:
            return PassageIndex(blocks[block_no]["text"].to_pylist(), tolerance)

        # With a single block the index stays cached, so there is no need to buffer documents.
        for chunk in _iter_corpus_chunks(
            batches, tolerance, _STRETCH_CHARS if len(blocks) > 1 else 0
        ):
            for block_no, block in enumerate(blocks):
                for keys, corpus in chunk:
                    doc_indices, item_indices, n_passages, edits = (
                        get_passage_index(block_no).search(corpus).T
                    )
                    match_arrays = [
                        keys[doc_indices],
                        block["key"].to_numpy()[item_indices],
                        n_passages,
                        edits,
                    ]
                    yield pa.record_batch(
                        match_arrays, ["key", "item", "n_passages", "edits"]
                    )

    return texts.mapInArrow(search_partition, _MATCHES)


def _iter_corpus_chunks(
    batches: Iterator[pa.RecordBatch], tolerance: MatchConfig, min_chars: int
) -> Iterator[list[tuple[np.ndarray, HashedCorpus]]]:
    """Buffer documents as (keys, hashed texts) pairs, flushing at `min_chars` characters and at the end of input."""
    chunk, n_chars = [], 0
    for batch in batches:
        for row_slice in chunk_texts(batch["text"], bytes_per_row=tolerance.reach):
            corpus = HashedCorpus(batch["text"][row_slice].to_pylist(), tolerance)
            chunk.append((batch["key"][row_slice].to_numpy(), corpus))
            n_chars += len(corpus.codes)
            if n_chars >= min_chars:
                yield chunk
                chunk, n_chars = [], 0
    yield chunk
