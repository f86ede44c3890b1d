"""Table storage: lossless round trips, failed writes and upserts."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from panelmill.operators.panel import Panel, make_indicators
from panelmill.storage import csv_files
from panelmill.storage.csv_files import read_csv, write_csv
from panelmill.storage.keyed import KeyedTable, LatestRecordTable, AffectedKeys
from panelmill.storage.tables import StoredPanel, StoredTable, materialize
from panelmill.storage.versions import VersionLog
from tests.support import INF, NAN, assert_rows

# Characters and tokens that CSV readers and writers often mishandle, used to generate test strings.
EDGE_CASE_FRAGMENTS = [
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "'",
    "\0",
    "\x85",
    " ",
    "﻿",
    "é",
    "\U0001d538",
    "NA",
    "null",
]


def edge_case_texts() -> list[str]:
    rng = random.Random(0)
    return sorted(
        {
            *EDGE_CASE_FRAGMENTS,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(2, 5)))
                for _ in range(3000)
            ),
        }
    )


def test_csv_round_trip_preserves_special_characters_and_float_precision(
    spark, frame, tmp_path
):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 2e23]
    rows = [(text, numbers[n % 5], text) for n, text in enumerate(edge_case_texts())]
    df = frame(
        [*rows, ("", NAN, None), (None, INF, "")],
        'first string, `Value, "as is" (%)` double, last string',
    )
    write_csv(df, tmp_path / "out")
    actual_df = read_csv(spark, tmp_path / "out", df.schema, line_end="\n")
    assert actual_df.columns == df.columns
    assert_rows(actual_df, [*rows, (None, None, None), (None, None, None)], tolerance=0)


def test_read_csv_infers_schema_and_line_endings(spark, tmp_path):
    (tmp_path / "panel.csv").write_bytes(
        b'Country,Year,"Share, a.b (%)"\r\nNA,2017,1.5\r\nZZ,2018,\r\nYY,2018,NaN\r\n'
    )
    df = read_csv(spark, tmp_path / "panel.csv")
    assert df.dtypes == [
        ("Country", "string"),
        ("Year", "int"),
        ("Share, a.b (%)", "double"),
    ]
    assert_rows(df, [("NA", 2017, 1.5), ("ZZ", 2018, None), ("YY", 2018, None)])


def test_write_csv_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        write_csv(spark.range(1), tmp_path)


@pytest.mark.parametrize("separate_columns", [200, 2], ids=["narrow", "wide"])
def test_stored_panel_preserves_ambiguous_column_names(
    spark, frame, tmp_path, monkeypatch, separate_columns
):
    monkeypatch.setattr(csv_files, "_SEPARATE_COLUMNS", separate_columns)
    monkeypatch.setattr(csv_files, "_CELLS_PER_FILE", 1500)
    titles = ["Club (%)", "club (%)", "name", "", ' a, "b"\nc ']
    rows = [
        (text, 1.0, None, 0.1 + 0.2, 4.0, None)
        for text in ["", "name", *edge_case_texts()]
    ]
    df = frame(rows, "name string, " + ", ".join(f"s_{n} double" for n in range(5)))
    stored_panel = StoredPanel(spark, tmp_path)
    stored_panel.write(
        Panel.from_columns(df.repartition(3), make_indicators("s", titles))
    )
    assert_rows(stored_panel.files().panel().titled(), rows, tolerance=0)
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="") as csv_file:
            assert next(csv.reader(csv_file)) == ["name", *titles]


def test_materialize_builds_once_per_cache_key(spark, tmp_path):
    assert (
        materialize(spark, tmp_path, lambda: spark.range(2), basis=(2017, 2018)).count()
        == 2
    )
    assert (
        materialize(
            spark, tmp_path, lambda: pytest.fail("built again"), basis=(2017, 2018)
        ).count()
        == 2
    )
    assert (
        materialize(spark, tmp_path, lambda: spark.range(0), basis=(2014, 2015)).count()
        == 0
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df)
    assert table.read().count() == 3


def test_previous_version_remains_readable_until_vacuumed(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.write(spark.range(3))
    previous_df = table.read()
    previous_location = table.location()
    table.write(spark.range(5))
    assert (previous_df.count(), table.read().count()) == (3, 5)
    assert table.unused_data() == [previous_location]


def test_version_log_finds_latest_version(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    for version in range(20):
        assert version_log.latest_number() == version
        version_log.publish([], basis=version)
        assert version_log.current_for(version)


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(
    spark, frame, tmp_path
):
    schema = "key int, version int, value double"
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    rng = random.Random(3)
    expected = {key: (key, 50, 0.0) for key in range(12)}
    table.apply(frame(expected.values(), schema))
    layouts = []
    for size in (4, 4, 4, 30, 4, 4):
        keys = rng.sample(range(size + 12), size)
        batch = [
            (key, rng.randrange(100), rng.choice([None, rng.random()])) for key in keys
        ]
        upserts = {
            row[0]: row
            for row in batch
            if row[0] not in expected or expected[row[0]][1] < row[1]
        }
        assert table.apply(table.newer_rows(frame(batch, schema), ["version"])) == len(
            upserts
        )
        expected |= upserts
        deleted_row = expected.pop(rng.choice(sorted(expected)))
        table.apply(frame([], schema), deletes=frame([deleted_row], schema))
        assert_rows(table.read(), expected.values())
        row_counts = table.current()["n_rows"]
        assert all(
            size > sum(row_counts[index + 1 :]) for index, size in enumerate(row_counts)
        )
        layouts.append(table.current()["data"])
    assert max(map(len, layouts)) >= 3
    assert len({layout[0] for layout in layouts}) > 1


def test_latest_record_is_kept_regardless_of_upsert_order(spark, frame, tmp_path):
    schema = "key int, version int, value double"
    table = LatestRecordTable(spark, tmp_path, schema, ["key"], ["version"])
    rng = random.Random(4)
    versions, all_rows = iter(rng.sample(range(1000), 100)), []
    for size in (20, 4, 4, 4, 4, 20, 4):
        batch = [
            (key, next(versions), rng.choice([None, rng.random()]))
            for key in rng.sample(range(24), size)
        ]
        table.apply(frame(batch, schema))
        all_rows += batch
        assert_rows(
            table.read(),
            {row[0]: row for row in sorted(all_rows, key=lambda row: row[1])}.values(),
        )


def test_replace_groups_overwrites_only_affected_groups(
    spark, frame, tmp_path, any_scale
):
    schema = "kind string, key int, value int"
    table = KeyedTable(spark, tmp_path, schema, ["kind", "key"])
    table.apply(frame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3), ("c", 1, 4)], schema))
    table.replace_groups(
        AffectedKeys(frame([("a",), ("c",)], "kind string"), ["kind"]),
        frame([("a", 2, 9)], schema),
    )
    assert_rows(table.read(), [("a", 2, 9), ("b", 1, 3)])
