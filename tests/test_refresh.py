"""Check that an incremental refresh matches a full rebuild of all three stages and reads only newly landed data."""

import shutil
from pathlib import Path

import pytest

from panelmill.plans import loads_sql
from panelmill.plans.loads import Loader
from panelmill.plans.refresh import refresh_cross_section
from panelmill.settings import Scope
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredPanel
from tests.made_up import (
    COUNTRY_CODES,
    LATE,
    COUNTRY_NAMES,
    make_codelist,
    make_dataset,
    land_rows,
    make_page,
    make_record,
    make_series,
)
from tests.support import assert_matches_sql, assert_rows, work_done


@pytest.fixture
def landed(made_up_dir, tmp_path) -> Path:
    return shutil.copytree(made_up_dir, tmp_path / "landed")


@pytest.fixture
def loader(spark, landed, tmp_path):
    """Return a factory for loaders that share the same study directory."""
    return lambda scope=Scope(): Loader(
        LandedTables(spark, landed), tmp_path / "study", scope
    )


@pytest.fixture
def refresh(spark, landed, loader):
    return lambda: refresh_cross_section(loader(), LandedTables(spark, landed))


def assert_matches_full_rebuild(loader: Loader, landing_dir: Path) -> None:
    assert_matches_sql(
        loader.survey_panel().cells().drop("source"),
        loads_sql.SURVEY_PANEL_LOAD,
        landing_dir,
    )
    assert_matches_sql(
        loader.supply_panel().cells().drop("source"),
        loads_sql.SUPPLY_PANEL_LOAD,
        landing_dir,
    )
    assert_matches_sql(
        loader.cross_section().cells(), loads_sql.CLEAN_CROSS_SECTION, landing_dir
    )
    assert set(loader.actions.values()) == {"reused"}


def test_late_data_is_merged_into_year_partitions_and_survives_scope_expansion(
    spark, landed, loader, refresh
):
    first, second, third = sorted(
        row.country_name for row in loader().cross_section().frame.collect()
    )[-3:]
    old_partitions = loader().find("survey").folders
    late_records = [
        make_record(10**6, "s.void", first, "2017", 1.0),
        make_record(10**6 + 1, "s.account", first, "2017", None),
        make_record(-1, "s.rural", "Land 5", "2017", 2.0),
        make_record(10**6 + 2, Scope.gdp_indicator_id, second, "2017", None),
        make_record(10**6 + 3, "s.account", "Land 6", "1999", 3.0),
    ]
    land_rows(landed, "wb_observations", late_records)
    land_rows(
        landed,
        "sdmx_data",
        [
            (
                -1,
                LATE,
                "r",
                make_dataset(
                    make_series(
                        COUNTRY_CODES[COUNTRY_NAMES.index(third)],
                        "ATM_CNT",
                        {"2017": 4},
                    )
                ),
            )
        ],
    )
    assert {first, second, third} <= {row.country_name for row in refresh().collect()}
    assert_matches_full_rebuild(loader(), landed)
    assert {
        year
        for year, _ in loader().find("survey").folders.items() - old_partitions.items()
    } == {"1999", "2017"}

    with work_done(spark) as metrics:
        assert refresh().collect() == []
    assert metrics["rows_read"] == 0
    expanded_loader = loader(Scope(supply_years=(2016, 2018)))
    assert_matches_sql(
        expanded_loader.cross_section().cells(), loads_sql.CLEAN_CROSS_SECTION, landed
    )


def test_refresh_detects_dimension_and_codelist_changes_and_replaced_files(
    landed, loader, refresh
):
    loader().load()
    updated_countries = [
        {"name": "Land 3", "iso2Code": "C9", "capitalCity": "X"},
        {"name": "World", "iso2Code": "C8", "capitalCity": "X"},
    ]
    land_rows(
        landed, "wb_countries", [(10**6, LATE, "r", make_page(updated_countries))]
    )
    assert "World" in {row.country_name for row in refresh().collect()}
    assert_matches_sql(
        loader().cross_section().cells(), loads_sql.CLEAN_CROSS_SECTION, landed
    )

    land_rows(
        landed,
        "sdmx_codes",
        [
            (
                10**6,
                LATE,
                "r",
                make_codelist(Scope.indicator_list, {"ATM_CNT": "Retired"}),
            )
        ],
    )
    shutil.copyfile(*sorted((landed / "wb_observations.parquet").iterdir())[:2])
    refresh()
    assert_matches_full_rebuild(loader(), landed)


def test_interrupted_refresh_resumes_without_duplicates(landed, loader, refresh):
    loader().load()
    land_rows(
        landed,
        "sdmx_data",
        [
            (
                -1,
                LATE,
                "r",
                make_dataset(
                    *[
                        make_series(area, "ATM_CNT", {"2017": 4})
                        for area in COUNTRY_CODES
                    ]
                ),
            )
        ],
    )

    def fail_on_cross_section_write(
        stage, *args, original_write=StoredPanel.write, **kwargs
    ):
        if stage.path.endswith("clean"):
            raise InterruptedError
        return original_write(stage, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredPanel, "write", fail_on_cross_section_write)
        refresh()
    assert not loader().find("clean")
    assert not refresh().isEmpty()
    assert_matches_full_rebuild(loader(), landed)


def test_imported_csv_values_persist_across_refreshes_and_scope_changes(
    landed, loader, refresh, tmp_path
):
    (tmp_path / "survey.csv").write_text("country,date,Club (%)\nNA,2017,1.5\n")
    (tmp_path / "supply.csv").write_text("Country,Year,Machines\nC2,2017,7\n")
    for stage in ("survey", "supply"):
        loader().adopt(stage, tmp_path / f"{stage}.csv")
    assert refresh().isEmpty()

    land_rows(
        landed, "wb_observations", [make_record(10**6, "s.hours", "NA", "2017", 9.0)]
    )
    assert_rows(
        refresh(), [("NA", "survey", "Used the internet, hours", "inserted", None, 9.0)]
    )
    df = (
        loader(Scope(supply_years=(2016, 2018)))
        .cross_section()
        .cells()
        .where("source != 'gdp'")
    )
    assert_rows(
        df.select("indicator", "value"),
        [("Club (%)", 1.5), ("Used the internet, hours", 9.0), ("Machines", 7.0)],
    )

    next((landed / "sdmx_data.parquet").iterdir()).touch()
    with pytest.raises(ValueError, match="changed after the supply panel was adopted"):
        refresh()
