"""Tests for importing external CSV files, using synthetic data with intentionally malformed lines."""

import csv
import math

import pytest

from panelmill import cli
from panelmill.plans.adoption import (
    cached_panel_adoption,
    clean_csv_handover,
    study_from_csv,
)
from panelmill.plans.loads import Loader
from panelmill.plans.study import OUTPUTS, Study
from panelmill.settings import MAPS, Method
from panelmill.sources.tables import LandedTables
from panelmill.storage import csv_files
from panelmill.storage.csv_files import read_csv_lines
from panelmill.storage.tables import StoredTable
from tests.made_up import EARLY, land_rows, make_page
from tests.support import assert_rows, settings


def read_line_reasons(spark, table_dir):
    return StoredTable(spark, table_dir).read().select("line_no", "reason")


def test_parses_each_file_with_its_own_header_and_reports_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "country,date,Account,Internet\nA,2017,1,2\nB,2017,3\n\nC,2017,1,2,3\n"
    )
    (tmp_path / "csv" / "b.csv").write_bytes(
        b',country,date,Internet,Account\r\n0,"D\nE",2017.0,4,5\r\n1,F,2017,"6\r\n2,A,2017,7,\r\n'
    )
    stored = Loader(LandedTables(spark, tmp_path), tmp_path / "study").adopt(
        "survey", tmp_path / "csv"
    )
    assert [indicator.name for indicator in stored.indicators] == [
        "Account",
        "Internet",
    ]
    assert_rows(
        stored.panel().titled(),
        [("A", 2017, 1.0, 7.0), ("B", 2017, 3.0, None), ("D\nE", 2017, 5.0, 4.0)],
    )
    assert_rows(
        read_line_reasons(spark, tmp_path / "study/quarantine/survey"),
        [(5, "too many fields"), (3, "open quote")],
    )
    assert_rows(
        read_line_reasons(spark, tmp_path / "study/short_lines/survey"), [(3, "short")]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no},x\n" for line_no in range(1, 301))
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_csv_lines(spark, tmp_path)
        assert_rows(
            lines.selectExpr("line_no", "int(fields[0])", "titles"),
            [(n, n, ["1", "x"]) for n in range(1, 301)],
        )


def test_cached_files_are_imported_as_stages_and_reused_by_later_runs(spark, tmp_path):
    files = [
        (
            1,
            "survey_1.csv",
            'country,date,a,b\nNA,2004,1,2\n,2004,1,1\nX,04,1,1\n5" pipe,2005,3\n',
        ),
        (2, "surveys", "country,date,b,a,a\nNA,2004.0,n/a,8,9\n"),
        (3, "supply_3.csv", ",Country,Year,a\n0,NA,2004,5\n1,NA,2004,6\n"),
        (4, "supply_4.csv", 'Country,Year,"a\nNA,2004,7\n'),
        (5, "Survey_5.csv", "country,date,a\nNA,2004,100\n"),
    ]
    land_rows(tmp_path, "csv_exports", files)
    survey = [
        ("NA", 2004, "a", 9.0),
        ("NA", 2004, "b", 2.0),
        ('5" pipe', 2005, "a", 3.0),
    ]
    assert_rows(
        cached_panel_adoption(spark, tmp_path, tmp_path / "study"),
        [*[("survey", *cell) for cell in survey], ("supply", "NA", 2004, "a", 6.0)],
    )
    assert_rows(
        read_line_reasons(spark, tmp_path / "study/quarantine/survey"),
        [(3, "no entity"), (4, "no valid year")],
    )
    assert_rows(
        read_line_reasons(spark, tmp_path / "study/quarantine/supply"),
        [(n, "open quote in the header") for n in (1, 2)],
    )
    assert_rows(
        Loader(LandedTables(spark, tmp_path), tmp_path / "study")
        .survey_panel()
        .cells()
        .drop("source"),
        survey,
    )


def test_study_runs_from_clean_csv_with_shared_map_scale(spark, tmp_path):
    survey_columns = [
        MAPS["account"].name,
        "Financial institution account %",
        "No account %",
        "Used the internet %",
        "Year",
    ]
    header = [
        "",
        "country",
        "date",
        *survey_columns,
        "Year",
        f'"{MAPS["branches"].name}"',
        "Use of Financial Services",
    ]
    lines = [
        f"{n},C{n},2017,{10 * n},{n * n},{9 - n},{n % 3},1,2017,{10 ** (n - 1)},{n + 1},{10**n}"
        for n in range(9)
    ]
    content = "\n".join([",".join([*header, "GDP per Capita"]), *lines])
    (tmp_path / "clean.csv").write_text(content)
    countries = [{"id": f"X{n}", "name": f"C{n}", "capitalCity": "X"} for n in range(9)]
    land_rows(tmp_path, "wb_countries", [(1, EARLY, "all", make_page(countries))])
    land_rows(
        tmp_path,
        "country_shapes",
        [(n, f"X{n}", "", "Antarctica" if n == 8 else "Asia", b"") for n in (0, 4, 8)],
    )

    study = study_from_csv(
        spark,
        tmp_path / "clean.csv",
        tmp_path,
        tmp_path / "study",
        Method(shared_map_scale="gdp"),
    )
    assert all(study.output(name).current() for name in OUTPUTS)
    assert [indicator.source for indicator in study.countries.indicators] == [
        "survey"
    ] * 5 + ["supply"] * 2 + ["gdp"]
    assert_rows(
        study.output("world_map_values")
        .read()
        .select("shape_id", "map_name", "colour_position"),
        [(0, "account", 0.0), (4, "account", 1.0), (0, "gdp", 0.0), (4, "gdp", 0.5)]
        + [(0, "branches", -1 / 8), (4, "branches", 3 / 8)],
    )
    summary = study.output("feature_summary").read().where("variable = 'gdppercap'")
    assert_rows(summary.select("n_values", "median_value"), [(9, 4 * math.log(10))])
    assert (tmp_path / "clean.csv").read_text() == content


def read_export(export_dir) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by an export's part files and their rows, sorted by the index column."""
    headers, rows = set(), []
    for path in export_dir.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            if records := list(csv.reader(file, strict=True)):
                headers.add(tuple(records[0]))
                rows += records[1:]
    (header,) = headers
    return list(header), sorted(rows, key=lambda row: int(row[0]))


def test_export_round_trips_through_a_second_study(
    spark, made_up_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_CELLS_PER_FILE", 500)
    clean_csv_handover(spark, made_up_dir, tmp_path)
    header, rows = read_export(tmp_path / "first_export")
    assert (
        header[:3] == ["", "country_name", "date"]
        and header.count("GDP per Capita") == 2
    )
    assert [row[0] for row in rows] == [str(index) for index in range(len(rows))]
    assert len(list((tmp_path / "first_export").glob("part-*"))) > 1
    cli.main(["export", str(made_up_dir), str(tmp_path), str(tmp_path / "by_command")])
    assert (
        read_export(tmp_path / "second_export")
        == read_export(tmp_path / "by_command")
        == (header, rows)
    )
    first, second = (
        Study(spark, made_up_dir, study_dir)
        for study_dir in (tmp_path, tmp_path / "second_study")
    )
    assert_rows(second.theme_feature_matrix(), first.theme_feature_matrix().collect())
    assert second.loader.actions == {
        "survey": "skipped",
        "supply": "skipped",
        "clean": "reused",
    }


def test_rejects_csv_that_is_not_a_cross_section(spark, tmp_path):
    (tmp_path / "other.csv").write_text("country,date,Account\nA,2017,1\n")
    with pytest.raises(ValueError, match="GDP per Capita"):
        Loader(LandedTables(spark, tmp_path), tmp_path / "study").adopt(
            "clean", tmp_path / "other.csv"
        )
