"""Tests for catalogs with thousands of synthetic indicators."""

import pytest

from panelmill.plans import audits, indicators, loads, upkeep
from panelmill.settings import SUPPLY_PHRASES, Scope
from tests.made_up import (
    EARLY,
    make_codelist,
    make_dataset,
    land_rows,
    make_page,
    make_record,
    make_series,
)
from tests.support import assert_rows

N_IDS = 10_001


def land_catalogs(landing_dir, n_names: int) -> None:
    """Write catalogs and observations for one country, with value n for the nth survey ID and supply code."""
    names = [f"{SUPPLY_PHRASES[0]} {index % n_names}" for index in range(N_IDS)]
    responses = {
        "wb_sources": make_page([{"id": "1", "name": Scope.survey_name}]),
        "wb_indicators": make_page(
            [
                {"id": f"i{n}", "name": name, "source": {"id": "1"}}
                for n, name in enumerate(names)
            ]
        ),
        "wb_countries": make_page(
            [{"name": "Aland", "iso2Code": "AL", "capitalCity": "X"}]
        ),
        "sdmx_codes": make_codelist(
            Scope.indicator_list, {f"i{n}": name for n, name in enumerate(names)}
        ),
        "sdmx_areas": make_codelist(Scope.area_list, {"AL": "Aland"}),
        "sdmx_data": make_dataset(
            *[make_series("AL", f"i{n}", {"2017": n}) for n in range(N_IDS)]
        ),
    }
    for table, body in responses.items():
        land_rows(landing_dir, table, [(1, EARLY, "all", body)])
    records = [make_record(n, f"i{n}", "Aland", "2017", float(n)) for n in range(N_IDS)]
    land_rows(
        landing_dir,
        "wb_observations",
        [*records, make_record(N_IDS, Scope.gdp_indicator_id, "Aland", "2017", 5.0)],
    )


@pytest.mark.parametrize("n_names", [3, N_IDS])
def test_wide_catalog_round_trip_preserves_all_cells(spark, tmp_path, n_names):
    land_catalogs(tmp_path, n_names)
    expected = [("gdp", "GDP per Capita", 5.0)]
    for name_index in range(n_names):
        values = list(map(float, range(name_index, N_IDS, n_names)))
        indicator_name = f"{SUPPLY_PHRASES[0]} {name_index}"
        expected += [
            ("survey", indicator_name, values[-1]),
            ("supply", indicator_name, sum(values)),
        ]
    assert_rows(
        loads.clean_cross_section(spark, tmp_path).drop("country_name"), expected
    )
    assert_rows(
        upkeep.unified_fact_table(spark, tmp_path).drop("country_name", "year"),
        expected,
    )
    assert_rows(
        audits.source_alignment(spark, tmp_path),
        [("Aland", True, n_names, n_names, 5.0, True)],
    )


def test_indicator_correlations_handles_many_ids_with_few_distinct_names(
    spark, tmp_path
):
    land_catalogs(tmp_path, 3)
    assert_rows(indicators.indicator_correlations(spark, tmp_path), [])
