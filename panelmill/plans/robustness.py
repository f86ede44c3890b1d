"""Robustness checks that rerun the study for other years, without singleton series, and without data leakage.

Years and folds are grouping keys in a single plan, so the number of passes doesn't grow with them.
"""

import json
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    struct,
    to_json,
    zeroifnull,
)

from panelmill.models.grouped import regress_by_group
from panelmill.models.linear import Design, LeastSquares
from panelmill.models.tall_qr import regression_moments
from panelmill.operators.features import LABEL, feature_matrix_by_group
from panelmill.operators.filters import filter_not_null
from panelmill.operators.joins import append_batches, enrich
from panelmill.operators.panel import CELLS, Indicator, Panel
from panelmill.operators.quantiles import MEDIAN, summarize
from panelmill.operators.sampling import kfold_assign
from panelmill.operators.themes import (
    in_any_theme,
    indicator_statistics,
    require_members,
    select_theme_indicators,
    top_indicator_per_theme,
)
from panelmill.plans.conform import Sources
from panelmill.plans.study import Study
from panelmill.runtime.frames import local_frame
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import GDP, GDP_PER_CAPITA, SUPPLY, SURVEY, Method, Scope
from panelmill.sources.observations import distinct_indicator_names
from panelmill.sources.tables import LandedTables


def _build_complete_features(
    panel: Panel, winners: DataFrame, method: Method, by: str
) -> DataFrame:
    features = feature_matrix_by_group(
        panel, method.themes, winners, GDP_PER_CAPITA, [by]
    )
    return filter_not_null(features, *method.features, LABEL)


def study_by_year(
    spark: SparkSession, input_dir: str, method: Method | None = None
) -> DataFrame:
    """Return each theme's top indicator and its regression coefficient for every year covered by all sources.

    A year is excluded if any theme has no indicators, or if it has no more countries than features.
    """
    method = method or Method()
    sources = Sources(LandedTables(spark, input_dir))
    is_label = col("source") == GDP
    cells = pin(
        sources.covered_facts().where(
            is_label | in_any_theme("indicator", method.themes)
        )
    )
    survey_names = distinct_indicator_names(sources.indicator_names.frame).withColumn(
        "source", lit(SURVEY)
    )
    statistics = summarize(
        cells.where(~is_label), ["year", "source", "indicator"], quantiles=MEDIAN
    )
    stats_with_order = enrich(
        statistics, survey_names, ["source", "indicator"], ["first_seen"]
    ).withColumn(
        "column_order", struct(col("source") != SURVEY, "first_seen", "indicator")
    )
    winners, metrics = checkpoint_and_measure(
        top_indicator_per_theme(
            stats_with_order, method.themes, ["year"], tie_break="column_order"
        ),
        indicators=to_json(collect_set(array("source", "indicator"))),
    )
    panel = Panel.from_cells(
        cells, [*starmap(Indicator, json.loads(metrics["indicators"])), GDP_PER_CAPITA]
    )
    fits = regress_by_group(
        _build_complete_features(panel, winners, method, "year"),
        method.features,
        LABEL,
        ["year"],
    )
    return winners.join(
        fits.where(f"n_rows > {len(method.features)}"), "year"
    ).selectExpr(
        "year",
        "theme",
        "indicator",
        "median_value",
        "weights[theme_no - 1] AS coefficient",
        "intercept",
        "n_rows AS n_countries",
    )


def lone_observation_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method | None = None,
) -> DataFrame:
    """Compare the study results with single-observation SDMX series ``kept`` and ``dropped``.

    Returns one row per ``handling`` and theme, with that run's top indicator, its coefficient on the training set,
    and the country and supply-side cell counts of its cross-section. Both runs are persisted and share the survey
    panel and GDP data.
    """
    baseline, filtered = (
        Study(spark, input_dir, output_dir, Scope(keep_singletons=keep), method)
        for keep in (True, False)
    )
    run_concurrently(spark, baseline.loader.load, filtered.loader.supply_panel)

    def summarize_run(handling: str, study: Study) -> DataFrame:
        supply_df = study.countries.only(
            lambda indicator: indicator.source == SUPPLY
        ).frame
        n_countries, n_supply_cells = supply_df.agg(
            count("*"), zeroifnull(F.sum(size(CELLS)))
        ).first()
        winners = study.theme_winners().drop("theme_no")
        coefs = study.holdout_coefficients()
        return enrich(
            winners,
            coefs.withColumnRenamed("variable", "theme"),
            "theme",
            ["coefficient"],
        ).selectExpr(
            f"'{handling}' AS handling",
            "*",
            f"{n_countries}L AS n_countries",
            f"{n_supply_cells}L AS n_supply_cells",
        )

    return append_batches(
        run_concurrently(
            spark,
            partial(summarize_run, "kept", baseline),
            partial(summarize_run, "dropped", filtered),
        )
    )


def leak_free_cross_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method | None = None,
) -> DataFrame:
    """Cross-validate the linear model, fitting feature selection and mean imputation on each fold's training rows.

    The main study fits both on all countries before splitting, which makes its scores slightly optimistic.
    """
    study = Study(spark, input_dir, output_dir, method=method)
    return leak_free_scores(study.countries, study.method)


def leak_free_scores(cross_section: Panel, method: Method) -> DataFrame:
    """Return ``n_train``, ``n_test`` and ``mse`` per ``fold``. ``mse`` is null if the training or test set is empty."""
    panel = cross_section.only(
        {
            GDP_PER_CAPITA,
            *select_theme_indicators(cross_section, method.themes).indicators,
        }.__contains__
    )
    labelled = panel.frame.where(panel.value_of(GDP_PER_CAPITA) > 0).select(
        "country_name", CELLS
    )
    splits = kfold_assign(labelled, ["country_name"], method.n_folds).selectExpr(
        "*", f"explode(sequence(0, {method.n_folds - 1})) AS held_out"
    )
    splits = splits.withColumn("is_test", expr("fold = held_out"))

    candidates = select_theme_indicators(
        panel.with_frame(splits.where("NOT is_test")),
        method.themes,
        label=GDP_PER_CAPITA,
    )
    winners = pin(
        top_indicator_per_theme(
            indicator_statistics(candidates, ["held_out"]), method.themes, ["held_out"]
        )
    )
    themes_in_all_folds = (
        winners.groupBy("theme").count().where(f"count = {method.n_folds}")
    )
    require_members(method.themes, {row.theme for row in themes_in_all_folds.collect()})

    features_df = _build_complete_features(
        panel.with_frame(splits), winners, method, "held_out"
    )
    design = Design.around(features_df, method.features, degree=1)
    moments = regression_moments(
        features_df, [*design.terms(), LABEL], ["held_out", "is_test"]
    )
    scores = []
    for fold in range(method.n_folds):
        train = moments.get((fold, False))
        test = moments.get((fold, True))
        mse = (
            LeastSquares().solve(design, train).score(test)[0]
            if train and test
            else None
        )
        scores.append((fold, train.n if train else 0, test.n if test else 0, mse))
    return local_frame(
        features_df.sparkSession,
        scores,
        "fold int, n_train bigint, n_test bigint, mse double",
    )
