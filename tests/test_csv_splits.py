"""Tests for split-based CSV reads against Python's csv reader, using synthetic and deliberately malformed files."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from panelmill.storage import csv_records
from panelmill.storage.csv_files import read_csv, write_csv
from tests.support import assert_rows, executed_plan, settings, work_done

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    '",',
    ',"',
    '"\n',
    " ",
    "a",
    "é",
    "NA",
    "\\",
]


def with_split_size(spark, n_bytes: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(n_bytes),
            "spark.sql.files.openCostInBytes": "1",
        },
    )


def make_csv_content(n_records: int, line_end: str = "\r\n") -> str:
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["number", "two\nlines", "last"])
    for number in range(n_records):
        writer.writerow(
            [
                number,
                *(
                    "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(8)))
                    for _ in range(2)
                ),
            ]
        )
        if number % 50 == 0:
            buffer.write(f'{number},5" pipe,x{line_end}{line_end}')
    writer.writerow([-1, "a field that spans several splits\n" * 300, ""])
    return buffer.getvalue()


def parse_with_python(content: str) -> list[tuple]:
    _, *rows = filter(None, csv.reader(io.StringIO(content, newline=""), strict=True))
    return [
        (int(number), *(field or None for field in fields)) for number, *fields in rows
    ]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"], ids=["crlf", "lf"])
def test_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end):
    content = make_csv_content(2000, line_end)
    (tmp_path / "one.csv").write_bytes(content.encode())
    with with_split_size(spark, 3000):
        df = read_csv(spark, tmp_path / "one.csv")
    assert df.dtypes == [
        ("number", "int"),
        ("two\nlines", "string"),
        ("last", "string"),
    ]
    with work_done(spark) as metrics:
        rows = df.withColumn("task", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows], parse_with_python(content))
    assert len({row.task for row in rows}) >= 15 and metrics["rows_shuffled"] < 50


def test_compressed_file_is_read_in_bounded_chunks(
    spark, tmp_path, monkeypatch, any_scale
):
    monkeypatch.setattr(csv_records, "_STRETCH_BITS", 5)
    content = make_csv_content(300)
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(content.encode()))
    assert_rows(
        read_csv(spark, tmp_path, "number int, `two\nlines` string, last string"),
        parse_with_python(content),
    )


def test_malformed_files_match_whole_file_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "_STRETCH_BITS", 1)
    rng = random.Random(1)
    contents = {
        f"{number}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=150)) + "x"
        for number in range(30)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with with_split_size(spark, 2000):
        records_df = csv_records.read_records(spark, tmp_path, line_end="\n")
    # A field is correctly quoted, closed on the same line with any trailing text, unterminated (ends at the newline),
    # or unquoted.
    pattern = (
        r'(?>"(?:[^"]|"")*+"(?=,|\r?\n)\r?|"(?:[^"\n]|"")*+"[^,\n]*|"[^\n]*|[^,\n]*)'
    )
    parsed = {
        name: re.findall(f"({pattern}(?:,{pattern})*)\n", f"{content}\n")
        for name, content in contents.items()
    }
    expected = [
        (name, *record)
        for name, records in parsed.items()
        for record in enumerate(records, 1)
    ]
    assert_rows(
        records_df.selectExpr(
            "substring_index(file._path, '/', -1)", "record_no", "record"
        ),
        expected,
    )


def test_single_line_records_are_parsed_in_jvm_and_keep_partition_columns(
    spark, tmp_path
):
    source_df = spark.range(100).selectExpr(
        "id", "concat('\"a\", ', id) AS text", "int(id % 2) AS half"
    )
    write_csv(source_df, tmp_path / "out", folder_per=["half"])
    result_df = read_csv(spark, tmp_path / "out", "id bigint, text string")
    assert "Arrow" not in executed_plan(
        result_df
    ) and "hashpartitioning" not in executed_plan(result_df)
    assert_rows(result_df, source_df.collect())


def test_infers_schema_from_all_rows_and_renames_blank_or_duplicate_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(",big,x,X,flag,mixed,void\n0,1,1,1,true,1,\n")
    (tmp_path / "b.csv").write_text(
        ",big,x,X,flag,mixed,void\n1,3000000000,1e3,-inf,False,true,\n"
    )
    (tmp_path / "empty.csv").write_text("")
    df = read_csv(spark, tmp_path)
    assert (
        df.schema.toDDL()
        == "_c0 INT,big BIGINT,x2 DOUBLE,X3 DOUBLE,flag BOOLEAN,mixed STRING,void STRING"
    )
    assert_rows(
        df,
        [
            (0, 1, 1.0, 1.0, True, "1", None),
            (1, 3 * 10**9, 1000.0, None, False, "true", None),
        ],
    )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("a,c\n1,2\n", "Record 1 of .*bad.csv is not the header"),
        ('a,b\n1,"x\ny"\n2,"z\n', "Record 3 of .* leaves a quote open"),
        ("a,b\n1,2,3\n", "Record 2 of .* does not have 2 fields"),
        ("a,b\nx,2\n", "has no int under 'a'"),
    ],
)
def test_malformed_csv_raises_error_with_location(spark, tmp_path, content, problem):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        read_csv(spark, tmp_path, "a int, b string").collect()
