"""Check that every job with an exact result matches its reference SQL query."""

import os
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

from panelmill.plans import (
    adoption,
    adoption_sql,
    archive,
    archive_models,
    archive_models_sql,
    archive_sql,
    audits,
    audits_sql,
    conformed,
    conformed_sql,
    decoding,
    decoding_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    loads,
    loads_sql,
    recovery,
    recovery_sql,
    reports,
    reports_sql,
    robustness,
    robustness_sql,
    slices,
    slices_sql,
    upkeep,
    upkeep_sql,
)
from panelmill.sources.tables import SCHEMAS
from panelmill.streaming import (
    daily_stats,
    final_tables_sql,
    group_means,
    scoring,
    sdmx_ingest,
)
from tests.made_up import land_rows
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

SQL_MODULES = {
    loads: loads_sql,
    reports: reports_sql,
    robustness: robustness_sql,
    upkeep: upkeep_sql,
    conformed: conformed_sql,
    slices: slices_sql,
    adoption: adoption_sql,
    recovery: recovery_sql,
    history: history_sql,
    decoding: decoding_sql,
    audits: audits_sql,
    indicators: indicators_sql,
    archive: archive_sql,
    archive_models: archive_models_sql,
    **dict.fromkeys([sdmx_ingest, group_means, daily_stats, scoring], final_tables_sql),
}
JOBS = {
    name: (job, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}
NEED_THEME_WINNERS = {
    *vars(reports),
    "leak_free_cross_validation",
    "missing_gdp_estimates",
    "lone_observation_impact",
}
NEED_THEME_WINNERS -= {
    "income_group_profile",
    "world_map_values",
    "theme_box_stats",
    "theme_strip_points",
}
CASES = [
    (tables, name)
    for tables in ("awkward", "sample", "empty")
    for name in JOBS
    if tables != "empty" or name not in NEED_THEME_WINNERS
]


def check(spark, name, folder):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, str(folder)), sql, folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, made_up_dir, tmp_path_factory) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since single-threaded query planning dominates on tables this small."""
    folders = {"awkward": made_up_dir, "empty": tmp_path_factory.mktemp("empty")}
    if "TEST_DATA_DIR" in os.environ:
        folders["sample"] = request.getfixturevalue("data_dir") / "sf0.001"
    for table in SCHEMAS:
        land_rows(folders["empty"], table, [])
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    selected = [case for case in cases if case["tables"] in folders]
    with ThreadPoolExecutor(6) as pool:
        wait(
            [
                pool.submit(reports.theme_feature_matrix, spark, folders[dataset])
                for dataset in {c["tables"] for c in selected}
            ]
        )
        return {
            (c["tables"], c["name"]): pool.submit(
                check, spark, c["name"], folders[c["tables"]]
            )
            for c in selected
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_sql(request, outcomes, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_dir")
    outcomes[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "sdmx_labelled_slice",
            "attach_geometry",
            "unified_fact_table",
            "theme_box_stats",
            "world_map_values",
        ),
        *("indicator_change_report", "clean_csv_handover"),
    ],
)
def test_job_matches_sql_without_broadcast_joins(spark, made_up_dir, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        check(spark, name, made_up_dir)
