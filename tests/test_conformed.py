"""Tests for bucketed tables and the conformed panels stored in them."""

import math
import shutil

import pytest

from panelmill.operators.changes import changes_over_time
from panelmill.operators.joins import merge_sources
from panelmill.operators.panel import Panel, make_indicators
from panelmill.plans.conformed import ConformedPanels
from panelmill.plans.loads import Loader
from panelmill.sources.tables import LandedTables
from panelmill.storage.bucketed import BucketedTable
from tests.made_up import LATE, make_dataset, land_rows, make_series
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    executed_plan,
    settings,
    work_done,
)


@pytest.fixture(scope="module")
def landed(made_up_dir, tmp_path_factory):
    return shutil.copytree(made_up_dir, tmp_path_factory.mktemp("conformed") / "landed")


@pytest.fixture(scope="module")
def panels(spark, landed) -> ConformedPanels:
    return ConformedPanels(LandedTables(spark, landed), landed.parent, n_buckets=3)


def test_co_bucketed_tables_join_without_shuffle_and_leave_no_catalog_entry(
    spark, tmp_path
):
    tables = [BucketedTable(spark, tmp_path / f"it's {name}") for name in "ab"]
    for table, name in zip(tables, "ab"):
        table.write(
            spark.range(600).selectExpr(
                "id div 3 AS key", "int(id % 3) AS year", f"id AS {name}"
            ),
            "key",
            5,
        )
    assert (
        tables[0].years() == [0, 1, 2]
        and len(list(tmp_path.rglob("*.parquet"))) == 2 * 3 * 5
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        merged = merge_sources([table.read(1).drop("year") for table in tables], "key")
        assert_rows(merged, [(key, 3 * key + 1, 3 * key + 1) for key in range(200)])
        assert "Exchange" not in executed_plan(merged)
        assert "1 out of 5" in executed_plan(
            tables[0].read().where("key = 7").groupBy("key").count()
        )
    assert tables[0].read(9).collect() == [] and tables[0].read().count() == 600
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_cross_section_is_joined_without_exchange(
    spark, panels, made_up_dir, any_scale
):
    merged = panels.cross_section(2017)
    expected = Loader(LandedTables(spark, made_up_dir)).cross_section()
    assert merged.indicators == expected.indicators
    assert_rows(merged.cells(), expected.cells().collect())
    assert "Exchange" not in executed_plan(merged.frame)
    assert all("in_year=2017" in file for file in merged.frame.inputFiles())


def test_changes_over_time_are_computed_without_shuffle(spark, panels):
    changes = panels.changes("supply")
    with work_done(spark) as metrics:
        assert changes.collect()
    assert metrics["rows_shuffled"] == 0


def test_cross_section_is_empty_for_year_missing_from_a_source(panels):
    assert (
        1999 not in panels.covered_years()
        and panels.cross_section(1999).frame.collect() == []
    )


def test_rebuilds_only_the_panel_with_changed_inputs_and_preserves_bucket_count(
    spark, panels, landed
):
    versions = {
        source: table.latest_number() for source, table in panels.stored.items()
    }
    land_rows(
        landed,
        "sdmx_data",
        [
            (
                9999,
                LATE,
                "more",
                make_dataset(make_series("C20", "ATM_CNT", {"1990": 4})),
            )
        ],
    )
    refreshed = ConformedPanels(LandedTables(spark, landed), landed.parent)
    assert {
        source: table.latest_number() for source, table in refreshed.stored.items()
    } == versions | {"supply": 2}
    assert refreshed.stored["supply"].required()["n_buckets"] == 3
    assert_rows(refreshed.panel("supply", 1990).cells().select("value"), [(4.0,)])


def test_changes_span_missing_values_but_not_nonpositive_levels(frame):
    rows = [
        ("A", 2010, 10.0, 1.0),
        ("A", 2011, None, 0.0),
        ("A", 2015, 0.0, 2.0),
        ("A", 2016, None, 8.0),
    ]
    wide_df = frame(
        [*rows, ("B", 2016, 1.0, 1.0)],
        "name string, year int, share double, level double",
    )
    changes = changes_over_time(
        Panel.from_columns(wide_df, make_indicators("s", ["Share (%)", "Level"]))
    )
    assert_rows(
        changes, [("A", 0, 2010, 2015, -10.0), ("A", 1, 2015, 2016, math.log(4))]
    )
