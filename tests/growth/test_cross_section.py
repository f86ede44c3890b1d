import pytest

from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel, make_indicators
from panelmill.operators.sampling import holdout_split
from panelmill.plans.conform import covered_countries
from tests.growth.conftest import N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, settings, work_done


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def sources(spark, n_countries):
    """Generate survey and supply panels and a country dimension. Random values prevent shuffle compression."""
    df = spark.range(n_countries).selectExpr(
        "concat('land ', id) AS country_name", "string(id) AS area"
    )
    share_exprs = [f"rand({100 * i}) AS share_{i}" for i in range(N_INDICATORS)]
    wide_df = df.selectExpr("country_name", "2017 AS year", *share_exprs)
    survey = Panel.from_columns(wide_df, make_indicators("survey", wide_df.columns[2:]))
    supply = Panel.from_columns(
        df.selectExpr("area", "2017 AS year", "1D AS n"),
        make_indicators("supply", ["banks"]),
    )
    return survey.pinned(), supply, Lookup(df.withColumnRenamed("area", "iso2code"))


def force_evaluation(df):
    df.write.format("noop").mode("overwrite").save()


def test_survey_values_are_shuffled_once_for_all_joins(spark):
    survey, supply, countries = sources(spark, N_COUNTRIES)
    with work_done(spark) as baseline:
        force_evaluation(survey.frame.repartition("country_name"))
    with work_done(spark) as metrics:
        covered = covered_countries(survey, supply, countries, 2017)
        force_evaluation(covered.frame)
    assert covered.values().count() == N_COUNTRIES * (N_INDICATORS + 1)
    assert metrics["bytes_shuffled"] < 1.5 * baseline["bytes_shuffled"]


def test_join_partition_count_scales_linearly_with_countries(spark):
    small, large = (
        covered_countries(*sources(spark, n), 2017).frame.rdd.getNumPartitions()
        for n in (30_000, 60_000)
    )
    assert large == 2 * small


def test_drops_survey_columns_without_values_for_covered_countries(spark, frame):
    _, supply, countries = sources(spark, 2)
    rows = [
        ("land 0", 2017, None, 1.0, None),
        ("World", 2017, 2.0, 2.0, None),
        ("land 1", 2014, None, None, 3.0),
    ]
    wide_df = frame(rows, "country_name string, year int, a double, b double, c double")
    covered = covered_countries(
        Panel.from_columns(wide_df, make_indicators("survey", "abc")),
        supply,
        countries,
        2017,
    )
    assert [indicator.name for indicator in covered.indicators] == ["b", "banks"]
    assert_rows(
        covered.cells(),
        [("land 0", "survey", "b", 1.0), ("land 0", "supply", "banks", 1.0)],
    )


def test_holdout_split_does_not_shuffle_hashes(spark):
    with work_done(spark) as metrics:
        assert (
            holdout_split(spark.range(N_COUNTRIES), "id").where("is_test").count()
            == N_COUNTRIES // 5
        )
    assert metrics["bytes_shuffled"] < 16 * N_COUNTRIES
