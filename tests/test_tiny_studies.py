"""Tests for studies with too few countries to populate every output table."""

import shutil

import pytest

from panelmill.operators.themes import EmptyThemeError
from panelmill.plans.robustness import leak_free_scores, study_by_year
from panelmill.plans.study import Study
from panelmill.settings import Scope
from tests.made_up import (
    EARLY,
    SUPPLY_CODES,
    SURVEY_INDICATORS,
    make_dataset,
    land_rows,
    make_page,
    make_record,
    make_series,
)
from tests.support import assert_rows


@pytest.fixture
def study_of(spark, made_up_dir, tmp_path):
    """Return a factory that builds a study with one country per GDP value and every indicator populated."""

    def build_study(*gdp_values: float) -> Study:
        ignore_replaced_tables = shutil.ignore_patterns(
            "wb_countries.*", "wb_observations.*", "sdmx_data.*"
        )
        landing_dir = shutil.copytree(
            made_up_dir, tmp_path / "landed", ignore=ignore_replaced_tables
        )
        countries, observations, supply_series = [], [], []
        for index, gdp in enumerate(gdp_values, 1):
            name = f"C{index}"
            countries.append(
                {"id": f"X{name}", "iso2Code": name, "name": name, "capitalCity": "X"}
            )
            observations += [
                (indicator, name, "2017", 10.0 * index)
                for indicator in SURVEY_INDICATORS
            ]
            observations.append((Scope.gdp_indicator_id, name, "2017", gdp))
            supply_series += [
                make_series(name, code, {"2017": 100 * index}) for code in SUPPLY_CODES
            ]
        land_rows(
            landing_dir, "wb_countries", [(1, EARLY, "countries", make_page(countries))]
        )
        land_rows(
            landing_dir,
            "wb_observations",
            [make_record(index, *row) for index, row in enumerate(observations)],
        )
        land_rows(
            landing_dir,
            "sdmx_data",
            [(1, EARLY, "figures", make_dataset(*supply_series))],
        )
        return Study(spark, landing_dir, tmp_path / "study")

    return build_study


def test_study_without_countries_raises_error_listing_empty_themes(study_of):
    with pytest.raises(EmptyThemeError, match="'Account'.*'Use of Financial Services'"):
        study_of().run()


def test_single_country_produces_summaries_but_empty_model_reports(study_of):
    row_counts = dict(study_of(1000.0).run().collect())
    assert {name for name, n_rows in row_counts.items() if not n_rows} == {
        "income_group_density",
        "pca_by_income_group",
        "cross_validation_report",
        "holdout_report",
        "holdout_calibration",
        "holdout_coefficients",
    }
    assert (row_counts["feature_summary"], row_counts["pair_points"]) == (7, 21)


def test_four_modelled_countries_produce_holdout_but_no_cross_validation_or_calibration(
    spark, study_of
):
    study = study_of(1000.0, 1000.0, 1000.0, 1000.0, 0.0)
    assert_rows(study.holdout_report().drop("model"), [(1, 0.0, 0.0, 0.0)] * 3)
    for report_df in (
        study.cross_validation_report(),
        study.holdout_calibration(),
        study.bootstrap_calibration_band(),
    ):
        assert_rows(report_df, [])
    expected = [*[(fold, 3, 1, 0.0) for fold in range(4)], (4, 4, 0, None)]
    assert_rows(leak_free_scores(study.countries, study.method), expected)
    assert_rows(study_by_year(spark, study.tables.folder), [])


def test_cross_validation_r2_is_null_for_constant_labels(study_of):
    assert_rows(
        study_of(*[1000.0] * 11).cross_validation_report().drop("model"),
        [(11, 0.0, None)] * 3,
    )
