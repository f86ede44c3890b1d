"""Write web pages as WARC archives, and read archives in parallel splits.

A task that starts in the middle of a file can't distinguish a record from a payload that looks like one, so reading
takes three steps. First, each task emits every candidate record in its split with the offset of its successor. Next,
pointer jumping finds the candidates reachable from the start of the file, which are the actual records.
Finally, each split is decoded starting from its first actual record.
"""

import base64
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from panelmill.functions.expressions import column
from panelmill.llm.kernels.warc_records import (
    ArchiveSplit,
    find_chain_exits,
    encode_record,
    split_message,
)
from panelmill.llm.support.files import (
    TARGET_FILE_BYTES,
    MANIFEST_DIR,
    RollingWriter,
    create_files_dir,
    open_file,
)
from panelmill.llm.support.rows import KeyedTable
from panelmill.operators.lookup import Lookup
from panelmill.runtime.frames import repartition_evenly
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.workers import ship_package
from panelmill.storage.folders import Folder

SPLIT_BYTES = 8 << 20

# Extension fields that link records to their source rows. Values are percent-encoded.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_MANIFEST_SCHEMA = "file string, n_bytes long"
_CANDIDATES_SCHEMA = "file string, offset long, successor long, exit long"
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = TARGET_FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new folder and return its manifest (``file``, ``n_bytes``).

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id becomes a response record,
    and the others become revisit records that reference it and contain only its HTTP header. Text is stored as UTF-8
    and null payloads as empty. Rows with duplicate or null ids are still written; null ids sort last and
    omit ``Page-ID``. A null URL becomes ``about:blank``, and characters not allowed in a URI are percent-encoded.
    """
    spark = pages.sparkSession
    ship_package(spark)
    output_dir = create_files_dir(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(column(payload_column).cast("binary"), lit(b""))
    keyed_df = KeyedTable(pages, id_column).select(
        id=column(id_column).cast("string"),
        url=coalesce(column(url_column).cast("string"), lit("about:blank")),
        payload=payload,
        digest=unhex(sha1(payload)),
    )
    by_digest = keyed_df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    digests_df = by_digest.agg(
        F.min(struct("key", "id", "url")).alias("original"), count("*").alias("n_rows")
    )
    joined_df = Lookup(digests_df.where("n_rows > 1").drop("n_rows")).join(
        keyed_df, ["digest"], "left", row_key="key"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(
            RollingWriter(
                output_dir, ".warc" if gzip_level is None else ".warc.gz", file_bytes
            )
        ) as writer:
            for batch in batches:
                for page in batch.to_pylist():
                    writer.append(
                        encode_record(
                            *_page_to_record(page, output_dir, date), gzip_level
                        )
                    )
        if writer.sizes:
            yield pa.record_batch(
                {"file": list(writer.sizes), "n_bytes": list(writer.sizes.values())}
            )

    joined_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST_DIR}"
    )
    return list_archives(spark, folder)


def _page_to_record(page: dict, archive_uri: str, date: str) -> tuple[dict, bytes]:
    def build_record_id(row: dict) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_uri}#{row['key']}')}>"

    def percent_encode(text: str | None, safe: str = "") -> str | None:
        return text and quote(text, safe)

    original = page["original"] or page
    is_revisit = original["key"] != page["key"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        PAGE_ID: percent_encode(page["id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": percent_encode(
                original["url"], _URI_PUNCTUATION
            ),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: percent_encode(original["id"]),
        }
    return headers, _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file`` and ``n_bytes`` from the manifest, or else from a recursive ``.warc``/``.warc.gz`` listing."""
    if Folder(spark, folder).has(MANIFEST_DIR):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST_DIR}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(str(folder)).selectExpr(
        "_metadata.file_path AS file", "length AS n_bytes"
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read WARC archives into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``url``, ``headers``, ``http_headers`` and ``payload``.
    Header names are lowercased. The payload is the raw body for HTTP messages and the entire block for other
    records. An archive nested in a payload remains part of that payload. Empty files yield no records. A corrupt
    or truncated record raises an error if `strict` is set; otherwise that file is read only up to the bad
    record. `split_bytes` doesn't affect the result, and a record may span multiple splits.
    """
    ship_package(spark)
    files_df, metrics = checkpoint_and_measure(
        list_archives(spark, folder).where("n_bytes > 0"), longest=F.max("n_bytes")
    )
    splits_df = files_df.selectExpr(
        "file", f"explode(sequence(0L, n_bytes - 1, {split_bytes}L)) AS start"
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, _, split in _open_splits(batches, split_bytes):
            offsets, successors = split.candidates()
            columns = [
                pa.repeat(uri, len(offsets)),
                offsets,
                successors,
                find_chain_exits(offsets, successors),
            ]
            yield pa.record_batch(columns, ["file", "offset", "successor", "exit"])

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start, split in _open_splits(batches, split_bytes):
            yield pa.RecordBatch.from_pylist(
                [_record_to_row(uri, *entry) for entry in split.records(start)],
                _RECORDS_SCHEMA,
            )

    candidates_df = pin(
        repartition_evenly(splits_df, "file", "start").mapInArrow(
            scan_splits, _CANDIDATES_SCHEMA
        )
    )
    reachable_df = _find_reachable_offsets(
        files_df, candidates_df, n_splits=-(-(metrics["longest"] or 0) // split_bytes)
    )
    if strict:
        end_offsets_df = reachable_df.groupBy("file").agg(F.max("offset").alias("end"))
        if (
            corrupt_file := end_offsets_df.join(files_df, "file")
            .where("end != n_bytes")
            .first()
        ):
            raise ValueError(
                f"{corrupt_file['file']} has no intact record at byte {corrupt_file['end']:,}"
            )
    starts_df = reachable_df.join(
        candidates_df, ["file", "offset"], "left_semi"
    ).selectExpr("file", "offset AS start")
    # Checkpoint first, or Spark would reuse the join's partitioning and coalesce its small output into one task.
    return repartition_evenly(pin(starts_df), "file", "start").mapInArrow(
        decode_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _find_reachable_offsets(
    files_df: DataFrame, candidates_df: DataFrame, n_splits: int
) -> DataFrame:
    """Follow each file's record chain from byte 0, returning its first offset in each split and its end offset.

    The scan has already resolved each candidate to its split's ``exit`` offset. Each iteration extends the
    reachable set by one jump and then doubles the jump length, so a file with n splits takes log n iterations.
    """
    starts_df = files_df.selectExpr("file", "0L AS offset")
    targets_df = starts_df.union(candidates_df.select("file", "exit")).distinct()
    jumps_df = candidates_df.join(targets_df, ["file", "offset"]).select(
        "file", "offset", "exit"
    )
    reachable_df = starts_df
    for _ in range(n_splits.bit_length()):
        jumps_df = pin(jumps_df)
        reachable_df = pin(
            reachable_df.union(
                reachable_df.join(jumps_df, ["file", "offset"]).select("file", "exit")
            ).distinct()
        )
        next_jumps_df = jumps_df.selectExpr("file", "offset AS exit", "exit AS beyond")
        jumps_df = jumps_df.join(next_jumps_df, ["file", "exit"]).selectExpr(
            "file", "offset", "beyond AS exit"
        )
    return reachable_df


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, ArchiveSplit]]:
    """Open each ``file`` and yield its URI, ``start``, and the byte range from ``start`` to the end of that split."""
    for batch in batches:
        for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            with open_file(uri) as file:
                yield uri, start, ArchiveSplit(
                    file,
                    start,
                    min((start // split_bytes + 1) * split_bytes, file.size()),
                )


def _record_to_row(uri: str, offset: int, record: bytes) -> dict:
    headers, block = split_message(record)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = split_message(block) if is_http else ({}, block)
    values = (
        uri,
        offset,
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        headers,
        http_headers,
        payload,
    )
    return dict(zip(_RECORDS_SCHEMA.names, values, strict=True))
