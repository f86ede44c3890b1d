"""Random-access binary files of token ids, compressed with one Re-Pair grammar per shard.

A file is a sequence of shards. Each shard is `MAGIC` followed by six arrays in NumPy's ``.npy`` format: the document
ids, their token counts, and the grammar's alphabet, rules, expansion lengths and sequence. All are little-endian,
and all but the document ids use the narrowest dtype that fits. The manifest records each shard's location and its
token range within the corpus.
"""

import io
import os
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from panelmill.functions.expressions import column, typed_literal
from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.encoding import TokenEncoder
from panelmill.llm.kernels.grammar import Grammar, compress
from panelmill.llm.support.files import (
    MANIFEST_DIR,
    RollingWriter,
    create_files_dir,
    open_file,
)
from panelmill.llm.support.rows import sanitize_text
from panelmill.runtime.frames import repartition_evenly
from panelmill.runtime.scratch import pin
from panelmill.runtime.workers import ship_package

MAGIC = b"REPAIR01"
SHARD_TOKENS = 1 << 19

_ID_TYPE = np.dtype("<u4")
_MANIFEST_SCHEMA = (
    "file string, offset long, n_bytes long, n_docs long, n_tokens long, start long"
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the tokens to a new directory, sorted by integer document id.

    Returns the manifest, with one row per shard: ``file``, ``offset``, ``n_bytes``, ``n_docs``, ``n_tokens`` and
    ``start``, its global token offset. A shard is closed once it reaches `shard_tokens`; documents are never split.
    Null and empty texts encode to just `end_id`. Every row is written: null ids come last, and rows with duplicate
    ids are ordered by text hash. The tokenizer file is read on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files_uri = create_files_dir(spark, output_dir)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    ordered = texts.orderBy(asc_nulls_last("id"), xxhash64("text")).withColumn(
        "part", spark_partition_id()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_rows, start = [], 0
        with closing(RollingWriter(files_uri, ".repair")) as writer:
            for partition_id, doc_ids, encoded in _iter_encoded_shards(
                batches, _get_cached_encoder(definition.value), end_id, shard_tokens
            ):
                content, n_tokens = _serialize_shard(doc_ids, encoded), sum(
                    map(len, encoded)
                )
                manifest_rows.append(
                    (
                        *writer.append(content),
                        len(content),
                        len(doc_ids),
                        n_tokens,
                        start,
                        partition_id,
                    )
                )
                start += n_tokens
        if manifest_rows:
            names = ["file", "offset", "n_bytes", "n_docs", "n_tokens", "start", "part"]
            yield pa.record_batch(
                [list(values) for values in zip(*manifest_rows)], names
            )

    shards = pin(ordered.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, part long"))
    sizes = dict(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    manifest = shards.withColumn(
        "start", col("start") + typed_literal(offsets, "array<bigint>")[col("part")]
    )
    manifest.drop("part").write.parquet(f"{output_dir}/{MANIFEST_DIR}")
    return _read_manifest(spark, output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` packed as little-endian uint32."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, non_null_ids, lengths, grammar in _read_shards(batches):
            offsets = np.append(0, np.cumsum(lengths))
            buffers = [
                None,
                pa.py_buffer(offsets * _ID_TYPE.itemsize),
                pa.py_buffer(grammar.tokens().astype(_ID_TYPE)),
            ]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
            doc_ids = pa.concat_arrays(
                [
                    pa.array(non_null_ids),
                    pa.nulls(len(lengths) - len(non_null_ids), pa.int64()),
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": packed,
                }
            )

    ship_package(spark)
    shards = repartition_evenly(_read_manifest(spark, input_dir), "start")
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus tokens in ``[start, stop)``, as one row per shard with ``start`` and an array of ``ids``.

    Only shards that overlap the range are opened, and the expansion lengths are used to seek to the symbols to expand.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, _, _, grammar in _read_shards(batches):
            tokens = grammar.tokens(start - shard_start, stop - shard_start).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "start": [max(start, shard_start)],
                    "ids": pa.array([tokens], pa.list_(pa.int64())),
                }
            )

    ship_package(spark)
    overlapping = _read_manifest(spark, input_dir).where(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return repartition_evenly(overlapping, "start").mapInArrow(
        read_partition, "start long, ids array<long>"
    )


def _read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/{MANIFEST_DIR}")


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TokenEncoder:
    """Return one encoder per Python worker, so its internal cache is reused across tasks."""
    return TokenEncoder(definition)


def _iter_encoded_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Tokenize a partition and yield the partition id, document ids and per-document token ids for each shard."""
    doc_ids, encoded, n_tokens = [], [], 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            partition_id = batch["part"][0].as_py()
            tokens, bounds = encoder.encode(batch["text"][chunk])
            terminated = np.split(
                np.insert(tokens, bounds[1:], end_id),
                bounds[1:] + np.arange(1, len(bounds)),
            )
            for doc_id, doc_tokens in zip(batch["id"][chunk].to_pylist(), terminated):
                doc_ids.append(doc_id)
                encoded.append(doc_tokens)
                n_tokens += len(doc_tokens)
                if n_tokens >= shard_tokens:
                    yield partition_id, doc_ids, encoded
                    doc_ids, encoded, n_tokens = [], [], 0
    if doc_ids:
        yield partition_id, doc_ids, encoded


def _serialize_shard(doc_ids: list[int | None], encoded: list[np.ndarray]) -> bytes:
    """Compress and serialize a shard. Null document ids must come last, as they are omitted from the id array."""
    grammar = compress(np.concatenate(encoded))
    lengths = np.array([len(tokens) for tokens in encoded])
    buffer = io.BytesIO()
    buffer.write(MAGIC)
    np.save(
        buffer, np.array([doc_id for doc_id in doc_ids if doc_id is not None], "<i8")
    )
    for values in (
        lengths,
        grammar.alphabet,
        grammar.rules,
        grammar.lengths,
        grammar.sequence,
    ):
        np.save(
            buffer,
            values.astype(
                np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
            ),
        )
    return buffer.getvalue()


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, Grammar]]:
    """Yield the shard's token offset, document ids, document lengths and grammar for each manifest row."""
    for batch in batches:
        for shard in batch.to_pylist():
            with open_file(shard["file"]) as file:
                buffer = io.BytesIO(file.read_at(shard["n_bytes"], shard["offset"]))
            if buffer.read(len(MAGIC)) != MAGIC:
                raise ValueError(
                    f"{shard['file']} has no shard at byte {shard['offset']:,}"
                )
            doc_ids, lengths, *grammar_arrays = (np.load(buffer) for _ in range(6))
            yield shard["start"], doc_ids, lengths.astype(np.int64), Grammar(
                *grammar_arrays
            )
