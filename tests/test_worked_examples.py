"""Tests for jobs on small synthetic datasets, with expected results computed by hand or with NumPy."""

import json
import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from panelmill.operators.themes import Theme
from panelmill.plans import (
    archive_models,
    audits,
    decoding,
    history,
    indicators,
    loads,
    recovery,
    robustness,
)
from panelmill.plans.datasets import load_datasets, read_datasets
from panelmill.plans.study import Study
from panelmill.settings import Method, Scope
from panelmill.sources.tables import SCHEMAS, LandedTables
from panelmill.storage.tables import StoredTable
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

GDP = "NY.GDP.PCAP.PP.KD"
MACHINES = "Automated Teller Machines"
METHOD = Method(
    themes=(Theme("Account", "account"), Theme("Teller", "machines")),
    test_size=0.4,
    n_folds=2,
)

# 2017 values per country: income group, account share, ATM count and log GDP.
# Each country's code is the first letter of its name.
COUNTRIES = {
    "Aria": ("Low", 10.0, 1, 7.0),
    "Bolia": ("Low", 20.0, 4, 7.5),
    "Coria": ("Low", None, 2, 8.5),
    "Doria": ("High", 40.0, 8, 9.0),
    "Elia": ("High", 50.0, 16, 10.5),
    "Foria": ("High", 60.0, 8, 10.0),
    "Galia": (None, 70.0, 32, 11.0),
    "Horia": (None, 30.0, 0, 8.0),
    "Ilia": ("Low", 25.0, 4, None),
}


def make_structure_response(dataset: str, *dimensions: tuple) -> str:
    dimension_entries = [
        {"@conceptRef": concept, "@codelist": codelist_id}
        for concept, codelist_id in dimensions
    ]
    return json.dumps(
        {
            "Structure": {
                "KeyFamilies": {
                    "KeyFamily": {
                        "@id": dataset,
                        "Components": {"Dimension": dimension_entries},
                    }
                }
            }
        }
    )


def land_responses(landing_dir, table: str, *bodies: str) -> None:
    land_rows(
        landing_dir,
        table,
        [
            (index, EARLY, "CompactData/FAS/all", body)
            for index, body in enumerate(bodies)
        ],
    )


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("worked")
    countries = [
        {
            "id": name[:3],
            "iso2Code": name[0],
            "name": name,
            "capitalCity": "X",
            "incomeLevel": {"value": group},
        }
        for name, (group, *_) in [
            *COUNTRIES.items(),
            ("Jolia", ["Low"]),
            ("Koria", ["Low"]),
            ("Kuria", ["Low"]),
        ]
    ]
    observations = [
        ("acc", name[0], name, "2017", share)
        for name, (_, share, _, _) in COUNTRIES.items()
    ]
    observations += [
        (GDP, name[0], name, "2017", row[3] and math.exp(row[3]))
        for name, row in COUNTRIES.items()
    ]
    observations += [
        ("old", "C", "Coria", "2017", 5.0),
        ("acc", "A", "Aria", "2011", 1.0),
        ("acc", "A", "Aria", "2014", 7.0),
    ]
    observations += [
        ("acc", "B", "Bolia", "2011", 24.0),
        ("acc", "J", "JOLIA", "2017", 1.0),
        ("acc", "J", None, "2017", 2.0),
    ]
    observations += [
        (GDP, "J", "Jolia", "2017", 3.0),
        ("old", "K", "Korea", "2014", 1.0),
    ]
    land_rows(
        landing_dir,
        "wb_observations",
        [
            (n, EARLY, indicator, {"id": code, "value": name}, *rest)
            for n, (indicator, code, name, *rest) in enumerate(observations)
        ],
    )
    indicator_names = {"acc": "Account %", "old": "Account, old %"}
    catalog = [
        {"id": key, "name": name, "source": {"id": "2"}}
        for key, name in indicator_names.items()
    ]
    atm_series = [
        make_series(name[0], "ATM", {"2017": row[2]}) for name, row in COUNTRIES.items()
    ]
    land_responses(landing_dir, "wb_countries", make_page(countries))
    land_responses(
        landing_dir,
        "wb_sources",
        make_page([{"id": "2", "name": "Household Finance Survey"}]),
    )
    land_responses(landing_dir, "wb_indicators", make_page(catalog))
    land_responses(
        landing_dir,
        "sdmx_codes",
        make_codelist("CL_INDICATOR_FAS", {"ATM": MACHINES}),
        make_codelist("AB", dict.fromkeys("ABZ")),
    )
    land_responses(
        landing_dir,
        "sdmx_areas",
        make_codelist("CL_AREA_FAS", dict.fromkeys("ABCDEFGHIJ")),
    )
    land_responses(
        landing_dir,
        "sdmx_data",
        make_dataset(*atm_series, make_series("J", "ATM", {"2017": 6})),
    )
    latest_dimensions = [
        ("REF_AREA", "CL_AREA_FAS"),
        ("REF_AREA", "AB"),
        ("INDICATOR", "CL_INDICATOR_FAS"),
        ("FREQ", None),
    ]
    land_responses(
        landing_dir,
        "sdmx_structure",
        make_structure_response("FAS", ("FREQ", "NONE")),
        make_structure_response("FAS", *latest_dimensions),
        make_structure_response("ANY", ("UNIT", "NONE")),
    )
    land_rows(
        landing_dir,
        "country_shapes",
        [
            (1, "Ari", "", "Asia", b"a"),
            (2, "Ili", "", None, b"i"),
            (3, "-99", "", "Asia", b"x"),
        ],
    )
    exports = [
        "country,date,a,b\nAria,2004,1,2\nAria,2004,n/a,\nNowhere,2004,1,1\n",
        "Country,Year,m\nK,2005,3\n",
    ]
    land_rows(
        landing_dir,
        "csv_exports",
        [(1, "survey_1.csv", exports[0]), (2, "supply_2.csv", exports[1])],
    )
    return landing_dir


@pytest.fixture(scope="module")
def study(spark, landed) -> Study:
    return Study(spark, landed, method=METHOD)


def modelled(country_names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return features (with an intercept column) and labels, imputing Coria's account share with the mean, 40."""
    rows = [COUNTRIES[name] for name in country_names]
    return np.array([[row[1] or 40.0, math.log(row[2]), 1] for row in rows]), np.array(
        [row[3] for row in rows]
    )


def least_squares(country_names: list[str]) -> np.ndarray:
    return np.linalg.lstsq(*modelled(country_names))[0]


MODELLED_COUNTRIES = list(COUNTRIES)[:7]


def test_gdp_snapshot_load_and_geometry_join(spark, landed):
    expected_gdp = [
        (name, row[3] and math.exp(row[3])) for name, row in COUNTRIES.items()
    ]
    assert_rows(loads.gdp_snapshot_load(spark, landed), [*expected_gdp, ("Jolia", 3.0)])
    assert_rows(
        decoding.attach_geometry(spark, landed),
        [
            (1, "Ari", "Asia", b"a", "Aria", "Low", math.exp(7)),
            (2, "Ili", None, b"i", "Ilia", "Low", None),
            (3, "-99", "Asia", b"x", None, None, None),
        ],
    )


def test_dimensions_are_listed_in_key_order(spark, landed):
    assert_rows(
        decoding.sdmx_dimensions(spark, landed).where(
            "payload_id != 1 OR dimension_no > 1"
        ),
        [
            (0, 0, "FAS", "FREQ", "NONE"),
            (1, 2, "FAS", "INDICATOR", "CL_INDICATOR_FAS"),
            (1, 3, "FAS", "FREQ", None),
            (2, 0, "ANY", "UNIT", "NONE"),
        ],
    )


def test_audits_report_excluded_countries_and_name_variants(spark, landed):
    assert_rows(
        audits.source_alignment(spark, landed).where("NOT in_study").drop("in_study"),
        [
            ("Ilia", True, 1, 1, None),
            ("Jolia", True, 0, 1, 3.0),
            ("JOLIA", False, 1, 0, None),
            ("Koria", True, 0, 0, None),
            ("Kuria", True, 0, 0, None),
        ],
    )
    assert_rows(
        audits.country_name_variants(spark, landed),
        [("JOLIA", "J", "Jolia", 1, 1), ("Korea", "K", "Koria", 2, 1)],
    )


def test_indicator_coverage_counts_only_valid_countries(spark, landed):
    counts = {"Account %": (2, 1, 8), "Account, old %": (0, 0, 1)}
    expected = [
        (name, year, n, n / 12)
        for name in counts
        for year, n in zip((2011, 2014, 2017), counts[name])
    ]
    assert_rows(audits.indicator_coverage(spark, landed), expected)


def test_csv_history_value_is_cleared_by_non_numeric_text_but_not_by_empty_field(
    spark, landed
):
    assert_rows(
        decoding.csv_history_facts(spark, landed),
        [
            ("Aria", 2004, "survey", "b", 2.0),
            ("Koria", 2005, "supply", "m", 3.0),
            ("Kuria", 2005, "supply", "m", 3.0),
        ],
    )


def test_carry_forward_uses_latest_prior_survey_wave(spark, landed):
    # Forward fill predicts 7 for Aria (actual 10) and 24 for Bolia (actual 20).
    assert_rows(
        indicators.carry_forward_metrics(spark, landed),
        [("acc", 2, 3.5, 12.5, math.sqrt(12.5), 0.5)],
    )


def test_gdp_screen_fits_linear_regression_per_indicator_and_year(spark, landed):
    x, y = np.array(
        [(row[1], row[3]) for row in COUNTRIES.values() if row[1] and row[3]]
    ).T
    expected = (
        "acc",
        2017,
        7,
        *np.polyfit(x, y, 1).tolist(),
        float(np.corrcoef(x, y)[0, 1]),
    )
    assert_rows(indicators.indicator_gdp_screen(spark, landed), [expected])


def test_feature_imputation_report_and_correlations(study):
    assert_rows(
        study.feature_imputation_report(),
        [("Account", "Account %", 8, 1, 40.0, 0), ("Teller", MACHINES, 8, 0, 8.875, 1)],
    )
    features, labels = modelled(MODELLED_COUNTRIES)
    account_shares = np.append(features[:, 0], 30.0)
    all_labels = np.append(labels, 8.0)
    assert_rows(
        study.feature_correlations(),
        [
            (
                "account",
                "machines",
                7,
                float(np.corrcoef(features[:, 0], features[:, 1])[0, 1]),
            ),
            (
                "account",
                "log_gdp",
                8,
                float(np.corrcoef(account_shares, all_labels)[0, 1]),
            ),
            (
                "machines",
                "log_gdp",
                7,
                float(np.corrcoef(features[:, 1], labels)[0, 1]),
            ),
        ],
    )


def test_income_group_profile_includes_overall_median(study):
    assert_rows(
        study.income_group_profile().where("source != 'gdp'").drop("source"),
        [
            ("Account %", "Low", 2, 15.0, 15.0, 40.0),
            ("Account %", "High", 3, 50.0, 50.0, 40.0),
            ("Account, old %", "Low", 1, 5.0, 5.0, 5.0),
            (MACHINES, "Low", 3, 7 / 3, 2.0, 6.0),
            (MACHINES, "High", 3, 32 / 3, 8.0, 6.0),
        ],
    )


def test_holdout_errors_by_income_group_match_numpy(study):
    is_test = dict(study.holdout_split().collect())
    weights = least_squares([name for name in MODELLED_COUNTRIES if not is_test[name]])
    expected = []
    for group in {COUNTRIES[name][0] for name in MODELLED_COUNTRIES if is_test[name]}:
        features, labels = modelled(
            [
                name
                for name in MODELLED_COUNTRIES
                if is_test[name] and COUNTRIES[name][0] == group
            ]
        )
        errors = features @ weights - labels
        mse = float(np.mean(errors**2))
        r2 = 1 - mse / float(labels.var()) if len(labels) > 1 else None
        expected.append(
            (group, len(labels), float(np.abs(errors).mean()), mse, math.sqrt(mse), r2)
        )
    actual_df = (
        study.holdout_errors_by_income_group()
        .where("model = 'Linear Regression'")
        .drop("model")
    )
    assert_rows(actual_df, expected, tolerance=1e-7)


def test_study_by_year_includes_only_years_covered_by_all_sources(spark, landed):
    account_coef, atm_coef, intercept = least_squares(MODELLED_COUNTRIES).tolist()
    assert_rows(
        robustness.study_by_year(spark, landed, METHOD),
        [
            (2017, "Account", "Account %", 40.0, account_coef, intercept, 7),
            (2017, "Teller", MACHINES, 6.0, atm_coef, intercept, 7),
        ],
    )


def test_stored_model_estimates_gdp_for_country_missing_only_gdp(
    spark, landed, tmp_path
):
    method = Method(
        METHOD.themes,
        {
            "Plain": METHOD.models["Linear Regression"],
            "Also plain": METHOD.models["Linear Regression"],
        },
    )
    prediction = float(least_squares(MODELLED_COUNTRIES) @ [25.0, math.log(4), 1])
    assert_rows(
        recovery.missing_gdp_estimates(spark, landed, tmp_path, method),
        [("Ilia", "Also plain", 7, 0, prediction)],
    )
    stored_model = StoredTable(spark, tmp_path / "outputs" / "gdp_model").read().first()
    assert sorted(feature.mean_value for feature in stored_model.winners) == [
        8.875,
        40.0,
    ]


def test_country_name_is_reconciled_only_if_code_maps_to_one_name(
    spark, landed, tmp_path
):
    reconciled_df = recovery.reconciled_cross_section(spark, landed, tmp_path)
    assert_rows(
        reconciled_df.where("is_recovered").select(
            "country_name", "indicator", "value"
        ),
        [
            ("Jolia", "Account %", 2.0),
            ("Jolia", MACHINES, 6.0),
            ("Jolia", "GDP per Capita", 3.0),
        ],
    )
    baseline_rows = loads.clean_cross_section(spark, landed, tmp_path).collect()
    assert_rows(
        reconciled_df.where("NOT is_recovered").drop("is_recovered"), baseline_rows
    )
    assert_rows(
        StoredTable(spark, tmp_path / "reconciled/replaced").read(),
        [(name, "J", "Jolia", 1) for name in ("JOLIA", None)],
    )
    assert_rows(
        StoredTable(spark, tmp_path / "reconciled/unresolved").read(),
        [("Korea", "K", 1)],
    )


def test_datasets_are_isolated_and_validated_against_latest_structure(
    spark, frame, landed, tmp_path
):
    body = make_dataset(
        *[
            make_series(area, code, {"2017": 2})
            for area, code in ("A ATM".split(), "C ATM".split(), "A X".split())
        ]
    )
    requests = [
        "CompactData/FAS/1",
        "CompactData/FAS/2",
        "CompactData/ANY",
        "CompactData/NEW/1",
        "bare",
    ]
    responses_df = frame(
        [(n, EARLY, request, body) for n, request in enumerate(requests)]
        + [(9, EARLY, "x/FAS", "{")],
        SCHEMAS["sdmx_data"],
    )
    unvalidated_rows = [
        ("ANY", "A", "ATM", 1, 2.0),
        ("ANY", "C", "ATM", 1, 2.0),
        ("ANY", "A", "X", 1, 2.0),
    ]
    cells_df = load_datasets(responses_df, LandedTables(spark, landed), tmp_path)
    assert_rows(
        cells_df.drop("freq", "time_period"),
        [("FAS", "A", "ATM", 2, 4.0), *unvalidated_rows],
    )
    assert_rows(
        read_datasets(spark, tmp_path, "ANY").drop("freq", "time_period"),
        unvalidated_rows,
    )
    reason_counts_df = (
        StoredTable(spark, tmp_path / "quarantine").read().groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [("unknown dataset", 6), ("unlisted area", 2), ("unlisted code", 2)],
    )

    def get_supply_value(dataset: str | None):
        sources = loads.Loader(
            LandedTables(spark, landed), scope=Scope(supply_dataset=dataset)
        ).sources
        return (
            sources.supply_cells(responses=responses_df)
            .where("area = 'A'")
            .first()
            .value
        )

    assert (get_supply_value("FAS"), get_supply_value(None)) == (4.0, 10.0)


def test_supply_audit_reports_duplicate_count_sum_and_latest_value(spark, tmp_path):
    first_payload = make_dataset(make_series("A", "X", {"2017": 2, "2018": 1}))
    second_payload = make_dataset(
        *[make_series("A", "X", {"2017": v}) for v in (2, 5, "n/a")]
    )
    land_responses(tmp_path, "sdmx_data", first_payload, second_payload)
    assert_rows(
        audits.supply_repeat_audit(spark, tmp_path),
        [("A", "A", "X", "2017", 3, 2, 9.0, 5.0)],
    )


def test_ridge_penalty_search_selects_lowest_cross_validation_error(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(23, 6))
    labels = features[:, 0] + rng.normal(size=23)
    rows = [
        (
            n,
            "Aria",
            2008,
            "Low",
            a,
            None,
            b,
            c,
            d,
            None,
            None,
            math.exp(e),
            None,
            math.exp(f),
            None,
            math.exp(label),
        )
        for n, (a, b, c, d, e, f, label) in enumerate(
            np.column_stack([features, labels]).tolist()
        )
    ]
    land_rows(tmp_path, "panel_archive", rows)

    def compute_fold_mse(alpha: float, fold: np.ndarray) -> float:
        x = np.delete(features, fold, axis=0)
        y = np.delete(labels, fold)
        train, test = (
            (split - x.mean(axis=0)) / x.std(axis=0) for split in (x, features[fold])
        )
        weights = np.linalg.solve(
            train.T @ train / len(y) + alpha * np.eye(6),
            train.T @ (y - y.mean()) / len(y),
        )
        return float(np.mean((test @ weights + y.mean() - labels[fold]) ** 2))

    folds = np.array_split(np.arange(23), 5)
    penalties = [0.0001, 0.001, 0.01, 0.1, 1.0]
    errors = [
        sum(compute_fold_mse(alpha, fold) for fold in folds) / 5 for alpha in penalties
    ]
    expected = [
        (n + 1, penalties[n], error, error == min(errors))
        for n, error in enumerate(errors)
    ]
    assert_rows(archive_models.ridge_penalty_search(spark, tmp_path), expected)


def test_new_cell_version_starts_only_when_value_changes(frame, any_scale):
    def make_timestamp(hours: float) -> datetime:
        return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(hours=hours)

    updates = [
        (0, 2, 1.0),
        (0, 2, 1.0),
        (1, 3, 1.0),
        (2, 5, 4.0),
        (2, 4, 9.0),
        (3, 1, 8.0),
        (4, 6, math.nan),
    ]
    updates += [(4.001, 7, None), (4.002, 8, 1.0)]
    records = [
        make_record(record_id, "i", "Aria", "2017", value, make_timestamp(hours))
        for hours, record_id, value in updates
    ]
    versions_df = history.cell_versions(
        frame(
            [*records, make_record(9, "i", "Bolia", "2017", None, make_timestamp(9))],
            SCHEMAS["wb_observations"],
        )
    )
    offset_exprs = [
        f"unix_seconds({column}) - {make_timestamp(0).timestamp():.0f}"
        for column in ("valid_from", "valid_to")
    ]
    assert_rows(
        versions_df.selectExpr(
            "country_name", "version_no", *offset_exprs, "value", "record_id"
        ),
        [
            ("Aria", 1, 0, 7200, 1.0, 2),
            ("Aria", 2, 7200, 14400, 4.0, 5),
            ("Aria", 3, 14400, 14407, None, 6),
            ("Aria", 4, 14407, None, 1.0, 8),
            ("Bolia", 1, 32400, None, None, 9),
        ],
    )
    assert_rows(
        history.cells_as_of(versions_df, make_timestamp(2)),
        [("i", "Aria", 2017, 5, 4.0)],
    )
