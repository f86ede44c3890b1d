"""Tests for reading and writing WARC archives, using synthetic pages and intentionally corrupted files."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from panelmill.llm.kernels.warc_records import encode_record
from panelmill.llm.warc import read_warc, write_warc
from tests.support import assert_rows, settings

PAGE_SCHEMA = "page_id bigint, url string, html string"


def select_record_fields(records):
    return records.selectExpr(
        "headers['page-id']", "record_type", "headers['refers-to-page-id']", "payload"
    )


@pytest.mark.parametrize("gzip_level", [None, 0], ids=["plain", "stored_gzip"])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, frame, tmp_path, gzip_level
):
    rng = random.Random(0)
    decoy = encode_record(
        {"WARC-Type": "response", "Page-ID": "999"}, b"decoy", gzip_level
    )
    # Without its trailing blank line, an embedded record ends exactly where the outer one does, so real records follow.
    payloads = [
        decoy * 40,
        b"x" + decoy[:-4],
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
    ]
    payloads += [rng.randbytes(rng.randrange(1, 900)) + decoy for _ in range(30)]
    pages = frame(
        [(n, "http://a.example", body) for n, body in enumerate(payloads)],
        "page_id bigint, url string, html binary",
    )
    assert (
        write_warc(
            pages.coalesce(1), tmp_path, gzip_level=gzip_level, file_bytes=15_000
        ).count()
        > 1
    )
    expected = [(str(n), "response", None, body) for n, body in enumerate(payloads)]
    assert_rows(
        select_record_fields(read_warc(spark, tmp_path, split_bytes=701)), expected
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcasts", "shuffles"])
def test_split_decoding_is_distributed_across_tasks(spark, tmp_path, threshold):
    write_warc(
        spark.range(400).selectExpr(
            "id AS page_id", "'u' AS url", "sha2(string(id), 512) AS html"
        ),
        tmp_path,
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        },
    ):
        row_counts = Counter(
            read_warc(spark, tmp_path, split_bytes=2000)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert (
        row_counts.total() == 400
        and len(row_counts) >= 6
        and max(row_counts.values()) < 400 / 3
    )


def test_duplicate_payloads_become_revisit_records_unless_below_min_size(
    spark, frame, tmp_path
):
    rows = [
        (9, "u9", "größer"),
        (2, "u2", "größer"),
        (5, "u5", "größer"),
        (1, "u1", "ab"),
        (3, "u3", "ab"),
    ]
    write_warc(frame(rows, PAGE_SCHEMA), tmp_path, min_revisit_bytes=3)
    records = {
        row.headers["page-id"]: row for row in read_warc(spark, tmp_path).collect()
    }
    assert {
        page_id for page_id, row in records.items() if row.record_type == "revisit"
    } == {"5", "9"}
    revisit, response = records["9"], records["2"]
    assert (revisit.payload, revisit.http_headers["content-length"]) == (b"", "8")
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert revisit.headers["warc-refers-to-target-uri"] == "u2"
    digest = base64.b32encode(hashlib.sha1("größer".encode()).digest()).decode()
    assert (
        revisit.headers["warc-payload-digest"]
        == response.headers["warc-payload-digest"]
        == f"sha1:{digest}"
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(tmp_path, "files").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == 5


def test_writes_a_record_for_every_edge_case_row(spark, frame, tmp_path):
    long_html = "é" * 3_000_000
    rows = [
        (1, None, None),
        (2, "a b\r\nX: é", ""),
        (3, "u", long_html),
        (3, "u", long_html),
        (None, "u", "x"),
        (7, "", "x"),
    ]
    write_warc(
        frame(rows, PAGE_SCHEMA).selectExpr(
            "*", "1 AS key", "2 AS payload", "3 AS digest"
        ),
        tmp_path,
    )
    records = read_warc(spark, tmp_path)
    assert Counter(map(tuple, select_record_fields(records).collect())) == Counter(
        [
            ("1", "response", None, b""),
            ("2", "revisit", "1", b""),
            ("3", "response", None, long_html.encode()),
            ("3", "revisit", "3", b""),
            ("7", "response", None, b"x"),
            (None, "revisit", "7", b""),
        ]
    )
    assert {row.url for row in records.select("url").collect()} == {
        "about:blank",
        "a%20b%0D%0AX:%20%C3%A9",
        "u",
        "",
    }


def test_empty_archive_is_not_overwritten_and_orphan_files_are_ignored(
    spark, frame, tmp_path
):
    write_warc(frame([], PAGE_SCHEMA), tmp_path)
    Path(tmp_path, "files", "lost.warc").write_bytes(encode_record({}, b"stray", None))
    assert read_warc(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(frame([], PAGE_SCHEMA), tmp_path)


def test_corrupt_external_file_raises_in_strict_mode_and_is_partially_read_otherwise(
    spark, tmp_path
):
    first, second = (
        encode_record({"WARC-Type": "resource"}, body, None)
        for body in (b"one", b"two")
    )
    (tmp_path / "cut short.warc").write_bytes(first + second[:-9] + first)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(second))
    with pytest.raises(ValueError, match=f"no intact record at byte {len(first)}"):
        read_warc(spark, tmp_path)
    assert_rows(
        read_warc(spark, tmp_path, strict=False).select("payload"),
        [(b"one",), (b"two",)],
    )
