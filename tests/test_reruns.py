"""Persisted job outputs and rerun behavior."""

import csv
import shutil
from pathlib import Path

import pytest

from panelmill import cli
from panelmill.operators.themes import EmptyThemeError, Theme
from panelmill.plans import (
    archive,
    audits,
    loads,
    loads_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from panelmill.plans.conform_sql import SOURCES
from panelmill.plans.loads import Loader
from panelmill.plans.study import OUTPUTS, Study
from panelmill.settings import SUPPLY_PHRASES, Method, Scope
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredTable
from tests.made_up import LATE, SURVEY_INDICATORS, land_rows, make_record
from tests.support import assert_matches_sql, assert_rows


def get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_header(stage) -> list[str]:
    with next(
        Path(stage.path, *list(stage.files().folders.values())[:1]).glob("*.csv")
    ).open(newline="") as csv_file:
        return next(csv.reader(csv_file))


def test_load_resumes_after_interruption(spark, made_up_dir, tmp_path, monkeypatch):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    tables = LandedTables(spark, made_up_dir)
    interrupted = Loader(tables, tmp_path)
    monkeypatch.setattr(interrupted.stages["supply"], "publish", interrupt)
    with pytest.raises(InterruptedError):
        interrupted.load()
    survey_mtimes = get_file_mtimes(interrupted.stages["survey"].path)
    assert len(interrupted.stages["supply"].unused_data()) == 1

    resumed = Loader(tables, tmp_path)
    assert_matches_sql(
        resumed.cross_section().cells(), loads_sql.CLEAN_CROSS_SECTION, made_up_dir
    )
    assert resumed.actions == {"survey": "reused", "supply": "built", "clean": "built"}
    assert get_file_mtimes(interrupted.stages["survey"].path) == survey_mtimes

    all_mtimes = get_file_mtimes(tmp_path)
    without_sources = Loader(LandedTables(spark, tmp_path / "nowhere"), tmp_path)
    without_sources.load()
    assert without_sources.actions == {
        "survey": "skipped",
        "supply": "skipped",
        "clean": "reused",
    }
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_stored_panels_have_one_column_per_indicator(spark, made_up_dir):
    loader = Loader(LandedTables(spark, made_up_dir))
    loader.load()
    survey, supply, clean = (read_header(stage) for stage in loader.stages.values())
    ordered_indicators = list(
        dict.fromkeys([SURVEY_INDICATORS["s.institution"], *SURVEY_INDICATORS.values()])
    )
    assert survey == ["country_name", "year", *ordered_indicators]
    assert (
        supply[:2] == ["area", "year"]
        and supply[2:] == sorted(supply[2:])
        and supply.count(SUPPLY_PHRASES[3]) == 1
    )
    populated_indicators = [
        name for name in ordered_indicators if name != SURVEY_INDICATORS["s.void"]
    ]
    assert clean == [
        "country_name",
        *populated_indicators,
        *supply[2:],
        "GDP per Capita",
    ]


def test_external_csv_panels_override_landed_data(spark, made_up_dir, tmp_path):
    survey_csv = tmp_path / "survey.csv"
    supply_csv = tmp_path / "supply.csv"
    output_dir = tmp_path / "study"
    survey_csv.write_text(
        'country,date,"Club, a (%)","club, a (%)",Empty\nNA,2017,1.5,2,\nNA,2014,3,4,5\nLand 2,2017,6,,\n'
    )
    supply_csv.write_bytes(
        b",Country,Year,Machines\r\n0,C2,2017,7\r\n1,C18,2017,n/a\r\n"
    )
    cli.main(
        [
            "load",
            str(made_up_dir),
            str(output_dir),
            "--survey-csv",
            str(survey_csv),
            "--supply-csv",
            str(supply_csv),
        ]
    )
    loader = Loader(LandedTables(spark, made_up_dir), output_dir)
    assert_rows(
        loader.cross_section().cells().where("source != 'gdp'"),
        [
            ("NA", "survey", "Club, a (%)", 1.5),
            ("NA", "survey", "club, a (%)", 2.0),
            ("NA", "supply", "Machines", 7.0),
        ],
    )
    with pytest.raises(ValueError, match="already has a cross-section"):
        loader.adopt("survey", survey_csv)


@pytest.mark.parametrize(
    ("stage", "job"),
    [("survey", loads.survey_panel_load), ("supply", loads.supply_panel_load)],
)
def test_shared_stage_depends_only_on_its_own_input_files(
    spark, made_up_dir, tmp_path, stage, job
):
    for table in loads.STAGE_INPUTS[stage]:
        shutil.copytree(made_up_dir / f"{table}.parquet", tmp_path / f"{table}.parquet")
    assert_matches_sql(
        job(spark, tmp_path), getattr(loads_sql, job.__name__.upper()), made_up_dir
    )
    land_rows(tmp_path, "wb_countries", [])
    assert Loader(LandedTables(spark, tmp_path)).find(stage)

    input_file = next((tmp_path / f"{loads.STAGE_INPUTS[stage][-1]}.parquet").iterdir())
    input_file.write_bytes(input_file.read_bytes())
    assert not Loader(LandedTables(spark, tmp_path)).find(stage)


def test_full_rerun_writes_identical_tables(spark, made_up_dir, tmp_path, capsys):
    counts = reports.full_study_run(spark, made_up_dir, tmp_path).collect()
    stage_mtimes = get_file_mtimes(tmp_path / "stages")
    cli.main(["study", str(made_up_dir), str(tmp_path)])
    assert "Polynomial Regression" in capsys.readouterr().out
    assert get_file_mtimes(tmp_path / "stages") == stage_mtimes

    study = Study(spark, made_up_dir, tmp_path)
    assert_rows(counts, [(name, study.output(name).read().count()) for name in OUTPUTS])
    queries = vars(loads_sql) | vars(reports_sql)
    for name in OUTPUTS:
        if name == "pca_by_income_group":
            assert_rows(
                study.output(name).read(), study.pca_by_income_group().collect()
            )
        else:
            assert_matches_sql(
                study.output(name).read(), queries[name.upper()], made_up_dir
            )

    maps = study.output("maps")
    assert {path.name for path in Path(maps.location()).glob("map_name=*")} == {
        f"map_name={n}" for n in study.method.maps
    }
    shapes_sql = "SELECT shape_id, geometry_wkb FROM country_shapes WHERE continent IS DISTINCT FROM 'Antarctica'"
    assert_matches_sql(
        maps.read().select("shape_id", "geometry_wkb").distinct(),
        shapes_sql,
        made_up_dir,
    )


def test_changing_scope_or_method_invalidates_stored_results(
    spark, made_up_dir, tmp_path
):
    Study(spark, made_up_dir, tmp_path).theme_feature_matrix()
    method = Method(themes=(Theme("Account, rural", "rural"),))
    study = Study(
        spark,
        made_up_dir,
        tmp_path,
        Scope(year=2014, supply_years=(2014, 2014)),
        method,
    )
    expected_sql = f"""{SOURCES} SELECT country_name, coalesce(value, avg(value) OVER ()) AS rural FROM (
        SELECT country_name, max(value) FILTER (indicator LIKE 'Account, rural%') AS value
        FROM covered_facts WHERE year = 2014 GROUP BY ALL)"""
    assert_matches_sql(
        study.theme_feature_matrix().drop("log_gdp"), expected_sql, made_up_dir
    )


def test_study_raises_on_empty_theme(spark, made_up_dir):
    method = Method(themes=(Theme("Account", "account"), Theme("herders", "herders")))
    with pytest.raises(EmptyThemeError, match="herders"):
        Study(spark, made_up_dir, method=method).theme_winners()


def test_refresh_propagates_to_study_and_is_idempotent(spark, made_up_dir, tmp_path):
    landing_dir = shutil.copytree(made_up_dir, tmp_path / "landed")
    output_dir = tmp_path / "study"
    country = (
        Study(spark, landing_dir, output_dir)
        .theme_feature_matrix()
        .first()
        .country_name
    )
    land_rows(
        landing_dir,
        "wb_observations",
        [make_record(10**6, Scope.gdp_indicator_id, country, "2017", None, LATE)],
    )

    changes_df = upkeep.cross_section_refresh(spark, landing_dir, output_dir)
    assert_rows(
        changes_df.select("country_name", "change_type").distinct(),
        [(country, "deleted")],
    )
    study = Study(spark, landing_dir, output_dir)
    assert_matches_sql(
        study.loader.cross_section().cells(), loads_sql.CLEAN_CROSS_SECTION, landing_dir
    )
    assert_matches_sql(
        study.theme_feature_matrix(), reports_sql.THEME_FEATURE_MATRIX, landing_dir
    )

    output_mtimes = get_file_mtimes(output_dir)
    assert upkeep.cross_section_refresh(spark, landing_dir, output_dir).isEmpty()
    assert get_file_mtimes(output_dir) == output_mtimes


def test_observation_upsert_is_idempotent(spark, made_up_dir, tmp_path):
    upkeep.observation_upsert(spark, made_up_dir, tmp_path)
    initial_version = upkeep.cell_table(spark, tmp_path).current()
    assert_matches_sql(
        upkeep.observation_upsert(spark, made_up_dir, tmp_path),
        upkeep_sql.OBSERVATION_UPSERT,
        made_up_dir,
    )
    assert upkeep.cell_table(spark, tmp_path).current() == initial_version


def test_fact_table_is_partitioned_by_year_and_overwritten_on_rerun(
    spark, made_up_dir, tmp_path
):
    cli.main(["facts", str(made_up_dir), str(tmp_path)])
    assert_matches_sql(
        upkeep.unified_fact_table(spark, made_up_dir, tmp_path),
        upkeep_sql.UNIFIED_FACT_TABLE,
        made_up_dir,
    )
    partition_dirs = Path(StoredTable(spark, tmp_path / "facts").location()).glob(
        "year=*"
    )
    assert {path.name for path in partition_dirs} == {
        f"year={year}" for year in (2011, 2014, 2016, 2017, 2018)
    }


def test_invalid_responses_are_quarantined_with_their_bodies(
    spark, made_up_dir, tmp_path
):
    validation_df = audits.response_validation(spark, made_up_dir, tmp_path)
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert_rows(
        quarantine_df.select("table_name", "payload_id", "status"),
        validation_df.where("status != 'ok'").drop("n_records").collect(),
    )
    raw_df = LandedTables(spark, made_up_dir).read("sdmx_data")
    assert (
        quarantine_df.where("table_name = 'sdmx_data'")
        .select(raw_df.columns)
        .exceptAll(raw_df)
        .isEmpty()
    )


def test_pruned_panel_stores_only_retained_columns(spark, made_up_dir, tmp_path):
    retained_columns = (
        archive.panel_prune(spark, made_up_dir, tmp_path)
        .first()
        .kept_columns.split(",")
    )
    assert StoredTable(spark, tmp_path / "pruned").read().columns == [
        "row_id",
        *retained_columns,
    ]
    assert "cheque_pct" not in retained_columns
