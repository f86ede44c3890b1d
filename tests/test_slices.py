"""Incremental decoding and slicing of SDMX observations, using synthetic responses."""

import re

import pytest

from panelmill.plans import slices
from panelmill.plans.robustness import lone_observation_impact
from panelmill.plans.slices import DecodedObservations, sdmx_frequency_rollup
from panelmill.plans.study import Study
from panelmill.settings import Scope
from panelmill.sources import sdmx
from panelmill.sources.tables import LandedTables
from tests.made_up import EARLY, make_dataset, land_rows, make_series
from tests.support import assert_rows, executed_plan, work_done

YEARS = {str(year): year - 2000 for year in range(2010, 2020)}


@pytest.fixture
def decoded(spark, tmp_path) -> DecodedObservations:
    edge_cases = [
        make_series("A", "X", {"2017": 1, "soon": 2, None: 3}, freq)
        for freq in ("a", "", None, "../A")
    ]
    quarterly_series = make_series(
        "A", "X", {"2017-Q1": 1, "2017-Q4": 4, "2021-Q2": 9, "2017-Q2": "n/a"}, "Q"
    )
    body = make_dataset(
        make_series("A", "X", YEARS),
        make_series("B", "Y", YEARS),
        quarterly_series,
        *edge_cases
    )
    land_rows(tmp_path, "sdmx_data", [(1, EARLY, "r", body)])
    return DecodedObservations(LandedTables(spark, tmp_path), tmp_path / "out")


def test_materialized_table_and_slices_match_direct_decoding(spark, decoded, tmp_path):
    expected_df = sdmx.sdmx_observations(
        LandedTables(spark, tmp_path).read("sdmx_data")
    )
    assert_rows(decoded.read(), expected_df.collect())
    cases = [
        {},
        {"freq": "Q", "years": (2017, 2017)},
        {"freq": "a"},
        {"freq": ""},
        {"areas": ["B"], "codes": ["Y"]},
    ]
    for filters in cases:
        assert_rows(
            decoded.slice(**filters),
            sdmx.filter_sdmx_observations(expected_df, **filters).collect(),
        )


def test_second_slice_skips_json_parsing_and_prunes_by_frequency_and_year(
    spark, decoded
):
    decoded.slice("Q").collect()
    with work_done(spark) as metrics:
        slice_df = decoded.slice(years=(2016, 2017))
        assert len(slice_df.collect()) == 4
    assert metrics["rows_read"] == 4 and not re.search(
        "json_object|from_json", executed_plan(slice_df)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*in_freq", executed_plan(slice_df))


def test_update_decodes_only_new_files_and_compacts_parts(
    spark, decoded, tmp_path, monkeypatch
):
    monkeypatch.setattr(slices, "MAX_PARTS", 2)
    (first_part,) = decoded.update()["data"]
    for n in (2, 3):
        land_rows(
            tmp_path,
            "sdmx_data",
            [(n, EARLY, "r", make_dataset(make_series("C", "X", {"2030": n})))],
        )
        with work_done(spark) as metrics:
            parts = decoded.update()["data"]
        assert parts[0] == first_part and len(parts) == 2 and metrics["rows_read"] <= 3
    assert_rows(decoded.slice(years=(2030, 2030)).select("value"), [(2.0,), (3.0,)])


def test_replaced_source_file_triggers_full_rebuild(decoded, tmp_path):
    decoded.update()
    land_rows(
        tmp_path / "other",
        "sdmx_data",
        [(7, EARLY, "r", make_dataset(make_series("C", "X", {"2017": 5})))],
    )
    part_file = "sdmx_data.parquet/part-0.parquet"
    (tmp_path / part_file).write_bytes((tmp_path / "other" / part_file).read_bytes())
    assert_rows(decoded.read().select("payload_id", "value"), [(7, 5.0)])


def test_quarterly_rollup_includes_matching_annual_value(spark, decoded, tmp_path):
    land_rows(
        tmp_path,
        "sdmx_data",
        [(2, EARLY, "r", make_dataset(make_series("A", "X", {"2017-Q1": 2}, "Q")))],
    )
    assert_rows(
        sdmx_frequency_rollup(spark, tmp_path),
        [
            ("A", "X", 2017, "Q", 2, 3.0, "2017-Q4", 4.0, 17.0),
            ("A", "X", 2021, "Q", 1, 9.0, "2021-Q2", 9.0, None),
        ],
    )


def test_results_are_stored_separately_for_each_singleton_mode(
    spark, made_up_dir, tmp_path
):
    counts = dict(
        lone_observation_impact(spark, made_up_dir, tmp_path)
        .select("handling", "n_supply_cells")
        .collect()
    )
    assert 0 < counts["dropped"] < counts["kept"]
    for mode, n_cells in counts.items():
        study = Study(
            spark, made_up_dir, tmp_path, Scope(keep_singletons=mode == "kept")
        )
        assert study.clean_cross_section().where("source = 'supply'").count() == n_cells
        assert all(
            study.loader.stages[name].latest_number() == 1
            for name in study.loader.stages
        )
